"""Document statistics that distinguish prose from lists, markup, all-caps and repetitive text."""

import numpy as np

from rallyhouse.llm.characters import build_category_table, code_points
from rallyhouse.llm.words import STOP_WORDS

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "stop_words",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)

_CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL, _PLAIN = range(5)
# Smooth ratios with this pseudocount of ordinary words, so short texts avoid extreme values.
_SMOOTHING_WORDS = 30
_PRIOR_WORD_LENGTH = 6
_PRIOR_STOP_WORD_RATIO = 0.3


def build_character_class_table() -> np.ndarray:
    """Build the lookup table from code point to character class for `compute_statistics`."""

    def classify_category(category: str) -> int:
        class_by_category = {"L": _PLAIN, "M": _PLAIN, "Z": _PLAIN, "N": _DIGIT}
        return (
            _CAPITAL
            if category == "Lu"
            else class_by_category.get(category[0], _SYMBOL)
        )

    table = build_category_table(classify_category)
    table[code_points("\t\n\r")] = _PLAIN
    table[code_points(".,;:?'’。，、")] = _SENTENCE_MARK
    return table


def compute_statistics(text: str, char_classes: np.ndarray) -> np.ndarray | None:
    """Return the `STATISTICS` of a text, or None if it has no words.

    Sizes are log-transformed and ratios square-rooted, so both are roughly normally distributed.
    """
    words = text.lower().split()
    if not words:
        return None
    lines = list(filter(None, text.split("\n")))
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    trigram_hashes = (hashes[:-2] * 31 + hashes[1:-1]) * 31 + hashes[2:]
    word_count = len(words) + _SMOOTHING_WORDS
    length = len(text) + _SMOOTHING_WORDS * _PRIOR_WORD_LENGTH
    class_counts = np.bincount(
        char_classes.take(code_points(text), mode="clip"), minlength=_PLAIN
    )
    word_feature_counts = [
        sum(map(STOP_WORDS.__contains__, words))
        + _SMOOTHING_WORDS * _PRIOR_STOP_WORD_RATIO,
        _count_adjacent_duplicates(np.sort(hashes)),
        _count_adjacent_duplicates(hashes),
        _count_adjacent_duplicates(np.sort(trigram_hashes)),
    ]
    duplicate_line_chars = sum(map(len, lines)) - sum(map(len, set(lines)))
    sizes = [word_count, length / word_count, word_count / len(lines)]
    ratios = [
        *class_counts[:_PLAIN] / length,
        *np.divide(word_feature_counts, word_count),
        duplicate_line_chars / length,
    ]
    return np.concatenate([np.log(sizes), np.sqrt(ratios)])


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])
