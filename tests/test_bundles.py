"""Tests that bundled repartitioning preserves rows and produces evenly sized partitions."""

from collections import Counter

from pyspark.sql import functions as F

from rallyhouse import session
from rallyhouse.operators import bundles
from rallyhouse.schemas import MATCH_COLUMNS
from rallyhouse.sources.datasets import zone_points
from tests.compare import assert_same_rows


def test_repartitioning_preserves_edge_case_rows(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(bundles, "BUFFER_BYTES", 1)
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 1000)
    points = zone_points(spark, odd_dir)
    assert_same_rows(bundles.rebalance_by_keys(points, ["round_code"]), points)
    assert_same_rows(
        bundles.repartition_by_range(points, F.unix_date("match_date"), MATCH_COLUMNS),
        points,
    )


def test_skewed_key_is_split_across_partitions_and_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(bundles, "MAX_KEY_ROWS", 100)
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 1000)
    df = spark.range(4000).selectExpr(
        "1 AS key", "nullif(id % 2000, 0) AS n", "id < 10 AS early"
    )
    deduplicated_df = bundles.repartition_by_range(
        df, F.lit(None), ["key"], flags=["early"]
    )
    assert_same_rows(deduplicated_df, [(1, n or None, n < 10) for n in range(2000)])
    partition_sizes = Counter(
        pid for (pid,) in deduplicated_df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 600
