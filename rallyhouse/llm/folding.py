"""Normalisation of obfuscated words, such as `1D10T` or Cyrillic homoglyphs, to one spelling."""

import re
import unicodedata

import numpy as np

from rallyhouse.llm.characters import (
    build_category_table,
    code_points,
    normalise_word_spacing,
)

# Maps each Latin letter to the digits and the Cyrillic, Greek and other letters that resemble it.
# `1` can mean `i` or `l`, so both letters are normalised to `i`.
_HOMOGLYPHS = {
    "a": "4аαɑ",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "һн",
    "i": "1lıіӏι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "0оο",
    "p": "рρ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Symbols are treated as letters only inside or before a word. After a word, only `$` and `$$` are.
_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")
_SYMBOL_RUN = re.compile(r"[@$!](?:[@$!]?(?=\w)|(?<=\w\$)\$?(?!\$))")
_BREAK, _IN_WORD, _UNSEEN = range(3)
_COMBINING_ACCENTS = slice(0x300, 0x370)


class TextNormaliser:
    """Normalises text. The constructor builds lookup tables, so reuse one instance across texts."""

    def __init__(self) -> None:
        self._roles = build_category_table(
            lambda category: _UNSEEN if category == "Cf" else category[0] in "LMN"
        )
        self._roles[_COMBINING_ACCENTS] = _UNSEEN
        self._shifts = np.zeros(2 + ord(max("".join(_HOMOGLYPHS.values()))), np.uint32)
        for letter, homoglyphs in _HOMOGLYPHS.items():
            self._shifts[code_points(homoglyphs)] = code_points(homoglyphs) ^ ord(
                letter
            )

    def __call__(self, text: str) -> str:
        """Return the normalised words of `text`, separated and surrounded by single spaces.

        Case and letter styling are normalised; invisible characters and uncomposed accents are
        removed. Accents that compose into a letter are preserved, as they distinguish words in many
        languages.
        """
        normalised = unicodedata.normalize("NFKC", text).lower()
        codes = code_points(
            _SYMBOL_RUN.sub(
                lambda match: match[0].translate(_SYMBOL_TO_LETTER), normalised
            )
        )
        char_classes = self._roles.take(codes, mode="clip")
        codes = codes ^ self._shifts.take(codes, mode="clip")
        if (is_ignored := char_classes == _UNSEEN).any():
            codes = codes[~is_ignored]
            char_classes = char_classes[~is_ignored]
        return (
            normalise_word_spacing(codes, char_classes == _IN_WORD)
            .tobytes()
            .decode("utf-32-le")
        )
