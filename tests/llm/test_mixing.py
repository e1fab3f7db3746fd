from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rallyhouse.llm.mix_targets import assign_cyclic_weights, with_targets
from rallyhouse.llm.mixing import Mix, MixConfig, _allocate_shard_slots
from rallyhouse.llm.numbering import permuted
from rallyhouse.llm.queries import standard_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
RECIPE = MixConfig(block_tokens=16, shard_blocks=10)
SIZES = {"big": [37] * 60, "mid": [5, 90, 41, 64, 100] * 2, "tiny": [7, 13]}
WEIGHTS = [("big", 1.0), ("mid", 1.0), ("tiny", 2.0)]


def make_numbered_documents() -> list[tuple]:
    """Build document rows in which each word has the form `doc_id:position`."""
    doc_specs = [(source, size) for source, sizes in SIZES.items() for size in sizes]
    return [
        (doc_id, source, " ".join(f"{doc_id}:{position}" for position in range(size)))
        for doc_id, (source, size) in enumerate(doc_specs)
    ]


@pytest.fixture(scope="module")
def weights(spark):
    return table(spark, WEIGHTS, "source string, weight double")


@pytest.fixture(scope="module")
def mix(spark, weights):
    return Mix(
        with_conflicting_columns(
            table(spark, make_numbered_documents(), DOCUMENT_SCHEMA)
        ),
        weights,
        RECIPE,
    )


@pytest.fixture(scope="module")
def usage(mix):
    return sorted(mix.usage().collect())


def test_each_source_meets_its_token_target(usage):
    tokens_by_source = Counter()
    for row in usage:
        tokens_by_source[row.source] += row.taken
        epochs = row.target / row.source_size
        assert (
            int(epochs) * row["size"]
            <= row.taken
            <= min(int(epochs) + 1, 3) * row["size"]
        )
    # Of 2,840 words, `tiny` is capped at 3 epochs of 20; the other two split the rest evenly.
    assert tokens_by_source == {"tiny": 60, "big": 1390, "mid": 1390}
    assert {row.source: row.target for row in usage} == tokens_by_source


def test_block_and_document_word_counts_match_usage(mix, usage):
    blocks = mix.blocks().collect()
    documents = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert (
        Counter(word for row in documents for word in row.text.split()) == word_counts
    )
    assert all(row[name] == name for row in documents for name in CONFLICTING_COLUMNS)

    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    length_counts = Counter(len(block.tokens) for block in blocks)
    assert max(length_counts) == 16 and len(blocks) - length_counts[16] <= 7
    shard_source_counts = [
        Counter(b.source for b in blocks if b.shard == shard) for shard in range(5)
    ]
    assert all(counts.total() == 10 for counts in shard_source_counts)
    assert len({counts["big"] for counts in shard_source_counts}) > 1


def test_sampling_plan_is_independent_of_row_order(spark, weights, usage):
    docs = table(
        spark, reversed(make_numbered_documents()), DOCUMENT_SCHEMA
    ).repartition(3)
    assert sorted(Mix(docs, weights, RECIPE).usage().collect()) == usage


def collect_shard_draws(spark, slot_counts: list[int], shard_blocks: int) -> list:
    sources_df = table(spark, enumerate(slot_counts), "source_no long, slots long")
    seeded_df = sources_df.withColumn("source_seed", F.xxhash64("source_no"))
    return _allocate_shard_slots(
        seeded_df, MixConfig(shard_blocks=shard_blocks)
    ).collect()


def test_shard_counts_match_multinomial_mean_and_variance(spark):
    probabilities = np.array([0.6, 0.3, 0.1])
    counts = np.zeros((900, 3))
    for draw in collect_shard_draws(spark, [60_000, 30_000, 10_000], shard_blocks=100):
        if draw.shard < len(counts):
            counts[draw.shard, draw.source_no] = draw.last - draw.first + 1
    assert (counts.sum(axis=1) == 100).all()
    assert counts.mean(axis=0) == pytest.approx(100 * probabilities, abs=0.6)
    assert counts.var(axis=0) == pytest.approx(
        100 * probabilities * (1 - probabilities), rel=0.2
    )


def test_many_small_sources_fill_each_slot_once_within_shard_capacity(spark):
    slot_counts = [3000, 0, *(1 + number % 4 for number in range(2000))]
    draws = collect_shard_draws(spark, slot_counts, shard_blocks=50)
    allocated_slots = [
        (draw, slot) for draw in draws for slot in range(draw.first, draw.last + 1)
    ]
    expected_slots = [
        (source, slot)
        for source, count in enumerate(slot_counts)
        for slot in range(count)
    ]
    assert (
        sorted((draw.source_no, slot) for draw, slot in allocated_slots)
        == expected_slots
    )
    assert max(Counter(draw.shard for draw, _ in allocated_slots).values()) == 50


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \n"),
        (3, None, "one\x0btwo\xa0still two"),
        (4, "b", LONG_TEXT),
        (4, "b", LONG_TEXT),
        (None, "b", "no id"),
    ]
    actual = standard_mix(table(spark, rows, DOCUMENT_SCHEMA)).usage().collect()
    expected_sizes = {1: 0, 2: 0, 3: 3, 4: 70_000, None: 2}
    assert (
        len(actual) == 5
        and {row.doc_id: row["size"] for row in actual} == expected_sizes
    )
    assert {row.source: row.target for row in actual} == {"a": 0, "b": 69_996, None: 9}
    assert sum(row.taken for row in actual) == 70_005


def test_mixes_token_arrays_and_excludes_unweighted_sources(spark):
    rows = [(1, "a", [1, 2, 3]), (2, "b", [9, 9, 9])]
    docs = table(spark, rows, "doc_id long, source string, ids array<int>")
    weights = table(
        spark, [("a", 1.0), ("b", float("nan"))], "source string, weight double"
    )
    blocks = (
        Mix(docs, weights, MixConfig(block_tokens=2), content_col="ids")
        .blocks()
        .collect()
    )
    assert sorted(block.tokens for block in blocks) == [[1, 2], [1, 2], [3], [3]]


def test_handles_empty_input(spark):
    mix = standard_mix(table(spark, [], DOCUMENT_SCHEMA))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()


def test_weights_cycle_over_sources_in_code_point_order(spark):
    docs = table(spark, zip(["é", None, "b", "Z", "b", "😀", "ｚ"]), "source string")
    actual = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert actual == {"Z": 5, "b": 2, "é": 1, "ｚ": 5, "😀": 2, None: 1}


def test_excess_is_redistributed_until_targets_are_within_epoch_cap(spark):
    sources_df = table(
        spark, [(10, 1.0), (120, 1.0), (870, 1.0)], "source_size long, weight double"
    )
    assert [row.target for row in with_targets(sources_df, 1, 3).collect()] == [
        30,
        360,
        610,
    ]
    assert [row.target for row in with_targets(sources_df, 5, 2).collect()] == [
        20,
        240,
        1740,
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutations_are_bijections_that_differ_by_key(spark, size):
    position_cols = [permuted(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)]
    first, second = zip(
        *spark.range(size).select(*position_cols).collect(), strict=True
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 10 or sum(a == b for a, b in zip(first, second, strict=True)) < 10
