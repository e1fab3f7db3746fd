"""Tokenisation, shingling and stop words. Words are delimited by ASCII whitespace."""

from itertools import islice, repeat

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"
# Matches the seed of Spark's `xxhash64`, so the hashes can be reproduced in SQL.
_SEED = 42

# The most common function words in each language.
_FUNCTION_WORDS = {
    "en": """a about after all an and are as at be been but by can for from had has have he her
        his i if in into is it its more not of on or our she so than that the their there they
        this to was we were when which who will with would you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es für
        hat im in ist mit nach nicht oder sich sie sind und von war wie wird zu zum zur""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous on ou
        par pas plus pour que qui sa se ses son sont sur un une""",
    "es": """a al como con de del el en es esta este ha la las le lo los más no o para pero por
        que se sin sobre su sus un una y ya""",
}
STOP_WORDS = frozenset(
    word for words in _FUNCTION_WORDS.values() for word in words.split()
)


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined, ASCII-lowercased `shingle_words`-word shingle.

    Duplicates are included. A shorter text produces one shingle, and a text without words none.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    return np.fromiter(hashes, "<u8")
