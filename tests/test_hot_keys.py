"""Skew handling preserves results when a group is too large for a single task."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse import session
from rallyhouse.operators import hot_keys
from rallyhouse.operators.ordered_groups import build_ordered_groups
from rallyhouse.schemas import INT, TEXT, schema_of
from rallyhouse.session import temporary_settings
from rallyhouse.sources.literals import create_literal_table
from tests.compare import assert_same_rows

# Maps each query to a per-key row limit low enough that some of its groups exceed it.
GUARDED_QUERIES = {
    "missing_point_ranges": 5,
    "score_sequence_audit": 50,
    "set_scores": 50,
    "service_game_holds": 50,
    "longest_point_streaks": 5,
    "point_momentum": 50,
    "star_integrity_check": 50,
    "feed_lateness_report": 50,
    "point_revision_history": 4,
    "player_elo_by_month": 3,
}


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 400 + [None] * 200 + [str(n // 5) for n in range(200)]
    rows = [
        (key, step, rng.choice((None, rng.randrange(999))))
        for step, key in enumerate(keys)
    ]
    return create_literal_table(spark, rows, schema_of(key=TEXT, step=INT, value=INT))


@pytest.mark.parametrize("broadcast_keys", [1000, 1], ids=["broadcast", "shuffled"])
def test_splitting_hot_keys_preserves_window_results(
    skewed, monkeypatch, broadcast_keys
):
    def apply_windows():
        groups = build_ordered_groups(skewed, ["key"], ["step"]).with_earlier_max(
            "highest", "value"
        )
        groups = groups.where(~F.col("step").between(100, 250)).with_position(
            "position"
        )
        return groups.with_previous("before", "value").with_next("after", "value").rows

    expected = apply_windows().collect()
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 50)
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", broadcast_keys)
    assert_same_rows(apply_windows(), expected)


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(skewed, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 50)
    skewed_keys = hot_keys.find_hot_keys(skewed, ["key"])
    key_counts = skewed.groupBy("key").count()
    salted_counts = (
        skewed_keys.scattered(skewed).groupBy(*skewed_keys.join_keys).count()
    )
    assert salted_counts.agg(F.max("count")).first()[0] < 100
    assert_same_rows(
        skewed_keys.join(skewed, key_counts), skewed.join(key_counts, "key")
    )


@pytest.mark.parametrize("broadcast_keys", [1000, 1], ids=["broadcast", "shuffled"])
def test_shared_shuffle_keeps_hot_keys_distributed(
    spark, skewed, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 50)
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", broadcast_keys)
    duplicated = skewed.union(skewed)
    distinct = hot_keys.find_hot_keys(duplicated, ["key"]).in_one_shuffle(
        duplicated, DataFrame.distinct
    )
    assert_same_rows(distinct, skewed)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        key_partition_counts = Counter(
            distinct.select("key", F.spark_partition_id()).collect()
        )
    assert max(key_partition_counts.values()) < 100


def test_salt_count_scales_with_rows_per_key(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 10)
    df = spark.range(30_105).select(
        F.least(F.floor(F.col("id") / 20), F.lit(1500)).alias("key")
    )
    replicated = hot_keys.find_hot_keys(df, ["key"]).copied(
        spark.range(1502).toDF("key")
    )
    expected = dict.fromkeys(range(1500), 2) | {1500: 11, 1501: 1}
    assert Counter(row.key for row in replicated.collect()) == expected


@pytest.mark.parametrize("size", [2000, 8000])
def test_shared_shuffle_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, size
):
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 500)
    df = spark.range(size)
    distinct = hot_keys.find_hot_keys(df, ["id"]).in_one_shuffle(df, DataFrame.distinct)
    partition_counts = (
        distinct.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [count for _, count in partition_counts.collect()]
    assert sum(sizes) == size and max(sizes) < 600
