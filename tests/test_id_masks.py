"""Check ID bitmasks against the sets they encode."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rallyhouse.operators import hot_keys, id_masks
from rallyhouse.schemas import INT, TEXT, schema_of
from rallyhouse.sources.literals import create_literal_table
from tests.compare import assert_same_rows
from tests.made_up import INT_MAX

IDS = {
    "scattered": random.Random(4).choices(range(-100, 300), k=600),
    "one long run": range(-40, 200),
    "whole words": [*range(32), *range(64, 96), *[70] * 300],
    None: [-INT_MAX - 1, -INT_MAX, INT_MAX - 1, INT_MAX],
}


@pytest.fixture
def masks(spark):
    rows = [(key, row_id) for key, ids in IDS.items() for row_id in ids]
    words = id_masks.group_by_word(
        create_literal_table(spark, rows, schema_of(key=TEXT, id=INT)), ["key"], "id"
    )
    return words.agg(
        id_masks.id_mask_where().alias("held"),
        id_masks.duplicate_id_mask().alias("repeated"),
    )


def decode_mask_ids(masks, mask_col):
    words = masks.select("key", "word", mask_col).collect()
    return {
        (key, word + n) for key, word, bits in words for n in range(64) if bits >> n & 1
    }


def test_masks_encode_present_and_duplicate_ids(masks):
    counts = Counter((key, row_id) for key, ids in IDS.items() for row_id in ids)
    assert decode_mask_ids(masks, "held") == set(counts)
    assert decode_mask_ids(masks, "repeated") == {
        item for item, count in counts.items() if count > 1
    }


def test_splits_rows_into_unique_and_duplicate_ids(spark):
    counts = Counter((key, row_id) for key, ids in IDS.items() for row_id in ids)
    df = create_literal_table(
        spark, [("no id", None), *counts.elements()], schema_of(key=TEXT, id=INT)
    )
    unique_df, duplicates_df = id_masks.split_duplicates(df, ["key"], "id")
    assert_same_rows(unique_df, [item for item in counts if counts[item] == 1])
    assert_same_rows(
        duplicates_df, [item for item in counts.elements() if counts[item] > 1]
    )


@pytest.mark.parametrize("steps", [0, 3, 32])
def test_shift_mask_carries_bits_across_word_boundaries(masks, steps):
    with_previous = id_masks.with_previous_word(masks, ["key"], ["held"])
    shifted_ids = decode_mask_ids(
        with_previous, id_masks.shift_mask(F.col("held"), steps)
    )
    assert shifted_ids == {(key, row_id + steps) for key in IDS for row_id in IDS[key]}


@pytest.mark.parametrize(
    "max_key_rows", [1000, 3], ids=["small groups", "split groups"]
)
def test_runs_are_merged_across_word_boundaries(masks, monkeypatch, max_key_rows):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", max_key_rows)
    expected = [
        (key, len(list(run)))
        for key, ids in IDS.items()
        for _, run in groupby(
            row_id - index for index, row_id in enumerate(sorted(set(ids)))
        )
    ]
    assert_same_rows(id_masks.compute_run_lengths(masks, ["key"], "held"), expected)
