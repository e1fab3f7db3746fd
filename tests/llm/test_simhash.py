import random
import re

import pytest
import xxhash

from rallyhouse.llm.hamming import MAX_CELL_VARIANTS, find_hamming_edges
from rallyhouse.llm.simhash import drop_near_duplicates, fingerprint, cluster_by_simhash
from tests.llm import corpus


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def test_fingerprints_match_reference_implementation():
    texts = ["ÀB c\xa0d\x0ce\x1cf", "a tie of two shingles", corpus.generate_prose(1)]
    for text in texts + corpus.EDGE_CASE_TEXTS:
        assert fingerprint(text and text.encode()) % 2**64 == reference_simhash(text)


def test_clusters_match_brute_force(spark):
    texts = [
        f"{corpus.generate_prose(n % 6, 400)} {corpus.generate_prose(n, n % 17)}"
        for n in range(90)
    ]
    texts += corpus.EDGE_CASE_TEXTS
    fingerprints = {
        doc_id: fingerprint(text and text.encode()) % 2**64
        for doc_id, text in enumerate(texts)
    }
    edges = corpus.brute_force_edges(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert sum(fingerprints[a] != fingerprints[b] for a, b in edges) > 20
    components = corpus.reference_connected_components(fingerprints, edges)
    clusters_df = cluster_by_simhash(
        corpus.with_conflicting_columns(corpus.make_texts_df(spark, texts))
    )
    assert sorted(clusters_df.collect()) == [
        (n, f"{fingerprints[n]:016x}", components[n]) for n in fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "cell_variants"),
    [(1, MAX_CELL_VARIANTS), (3, MAX_CELL_VARIANTS), (4, 20_000)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, cell_variants
):
    rng = random.Random(distance)
    values = {0, -1, -(2**63), 2**63 - 1}
    for centre in (0, rng.getrandbits(63)):
        for num_flips in range(8):
            masks = (
                sum(1 << bit for bit in rng.sample(range(63), num_flips))
                for _ in range(25)
            )
            values |= {centre ^ mask for mask in masks}
    fingerprints_df = corpus.table(spark, zip(values), "fingerprint long")
    edges = find_hamming_edges(fingerprints_df, distance, cell_variants).collect()

    def is_within_distance(a: int, b: int) -> bool:
        return ((a ^ b) % 2**64).bit_count() <= distance

    reference_edges = corpus.brute_force_edges(
        {value: value for value in values}, is_within_distance
    )
    assert corpus.reference_connected_components(
        values, edges
    ) == corpus.reference_connected_components(values, reference_edges)


def test_keeps_one_row_per_cluster(spark):
    first, second, third = (corpus.generate_prose(seed) for seed in range(3))
    rows = [
        (7, first),
        (5, first.upper()),
        (5, first.upper()),
        (None, first),
        (7, second),
    ]
    rows += [(None, third), (None, third), (8, None), (9, "")]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, "doc_id long, text string")
    )
    actual = drop_near_duplicates(docs).collect()
    expected = [(5, first.upper()), (7, second), (None, third), (8, None)]
    assert len(actual) == 4 and set(actual) == {
        (*row, *corpus.CONFLICTING_COLUMNS) for row in expected
    }


def test_handles_empty_input(spark):
    assert cluster_by_simhash(corpus.make_texts_df(spark, [])).isEmpty()
