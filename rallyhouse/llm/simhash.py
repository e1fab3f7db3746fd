"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

A fingerprint bit is 1 if it is set in more than half of the text's shingle hashes, so a tie gives
0. Null, empty and blank texts have fingerprint 0 and are matched like any other. Texts are never
truncated. Fingerprints are deduplicated before the search, so a large group of duplicates costs
no more than one document.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.clusters import with_component_roots
from rallyhouse.llm.frames import document_key, deduplicate_by_key, map_values
from rallyhouse.llm.hamming import BITS, find_hamming_edges
from rallyhouse.llm.words import shingle_hashes
from rallyhouse.operators.joins import prepare_for_skew_join
from rallyhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 65_535


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, hex `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Duplicate
    rows are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints, components = _find_fingerprint_components(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return fingerprints.join(prepare_for_skew_join(components), "node").select(
        F.col("key.id").alias(id_col),
        F.lower(F.lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_simhash` cluster, with all columns.

    Exactly one row per cluster is kept, even when ids are tied or null.
    """
    _, components = _find_fingerprint_components(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys = components.where(F.col("leader") == F.col("first")).select(
        F.col("first").alias("key")
    )
    deduplicated = deduplicate_by_key(docs, document_key(id_col, text_col))
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    hashes = shingle_hashes(text or b"", shingle_words)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _find_fingerprint_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the document fingerprints and their connected components.

    The first DataFrame has each row's `key` and fingerprint (`node`). The second has each
    fingerprint's smallest key (`first`) and the smallest key in its component (`leader`).
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    text = F.col(text_col).cast("binary")
    node = map_values(
        text, lambda: partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = materialize(
        docs.select(document_key(id_col, text_col), node).toDF("key", "node")
    )
    distinct = materialize(
        fingerprints.groupBy("node").agg(F.min("key").alias("first"))
    )
    edges = find_hamming_edges(
        distinct.select(F.col("node").alias("fingerprint")), max_distance
    )
    return fingerprints, with_component_roots(
        distinct.withColumn("leader", F.col("first")), edges
    )
