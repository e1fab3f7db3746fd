"""Unicode code point arrays and lookup tables for classifying characters."""

import unicodedata
from collections.abc import Callable

import numpy as np

# Covers the first four Unicode planes. Higher planes contain no letters, digits or punctuation.
_TABLE_SIZE = 0x40000
SPACE = ord(" ")


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of 32-bit code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def build_category_table(classify: Callable[[str], int]) -> np.ndarray:
    """Build a lookup table by applying `classify` to each code point's category, such as `Lu`.

    Index it with `take(codes, mode="clip")` so that higher planes are treated as unassigned.
    """
    categories = list(map(unicodedata.category, map(chr, range(_TABLE_SIZE))))
    classes = {category: classify(category) for category in set(categories)}
    return np.frombuffer(bytearray(map(classes.get, categories)), np.uint8)


def normalise_word_spacing(codes: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Return the runs of `in_word` characters with one space before, between and after them."""
    space = np.array([SPACE], np.uint32)
    padded = np.concatenate([space, np.where(in_word, codes, space), space])
    non_space = padded != SPACE
    return padded[np.concatenate([[True], non_space[1:] | non_space[:-1]])]
