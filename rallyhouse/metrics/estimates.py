"""Approximate metrics from sketches and samples, avoiding the shuffle cost of exact results."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.functions.keys import row_hash, uniform_hash
from rallyhouse.functions.rally import played_rally, stroke_count
from rallyhouse.functions.rates import percent
from rallyhouse.metrics.counters import count_points, select_fact_points
from rallyhouse.schemas import FACT_PARTITION_COLUMNS, MATCH_COLUMNS, ZONE_COLUMNS

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILE_PERCENTS = (25, 50, 75, 90, 99)
# The frequent-items sketch's count error is at most 3.5 / TRACKED_RALLIES of a season's rallies.
TRACKED_RALLIES = 10_000
MIN_RALLY_SUPPORT = 0.0015
SAMPLE_FRACTION = 0.1


def build_distinct_sketches(points: DataFrame) -> DataFrame:
    """Count points and build match, player and rally code HLL sketches per year and round group."""

    def build_sketch(value_hash: Column) -> Column:
        return F.hll_sketch_agg(value_hash, SKETCH_BITS)

    def build_union_sketch(*columns: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values first.
        return F.hll_union(
            *[build_sketch(F.when(F.isnotnull(c), F.xxhash64(c))) for c in columns]
        )

    return (
        select_fact_points(points)
        .groupBy(*FACT_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("points"),
            build_sketch(row_hash(MATCH_COLUMNS)).alias("matches"),
            build_union_sketch("player1_name", "player2_name").alias("players"),
            build_union_sketch("first_srv", "second_srv").alias("rally_codes"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll up `build_distinct_sketches` into estimates per partition, per year and overall."""
    sketch_columns = ("matches", "players", "rally_codes")
    return sketches.rollup(*FACT_PARTITION_COLUMNS).agg(
        F.sum("points").alias("points"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_columns
        ],
    )


def length_quantiles(
    points: DataFrame, percentiles: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Compute each season's quantiles of points per match and strokes per rally.

    Lengths have low cardinality, so a histogram is both exact and cheaper than a sketch.
    """
    fact_points = select_fact_points(points)
    matches = fact_points.groupBy("year", *MATCH_COLUMNS).agg(
        F.count("*").alias("length")
    )
    rallies = fact_points.withColumn(
        "length", stroke_count(played_rally()).cast("long")
    )
    lengths = matches.select(
        "year", F.lit("match_points").alias("measure"), "length"
    ).unionByName(
        rallies.select("year", F.lit("rally_strokes").alias("measure"), "length")
    )
    histogram_window = Window.partitionBy("year", "measure")
    return (
        lengths.groupBy("year", "measure", "length")
        .agg(F.count("length").alias("count"))
        .where(F.col("count") > 0)
        .withColumn("n", F.sum("count").over(histogram_window))
        .withColumn(
            "up_to_here", F.sum("count").over(histogram_window.orderBy("length"))
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .where(F.col("up_to_here") * 100 >= F.col("n") * F.col("pct"))
        .groupBy("year", "measure", "pct", "n")
        .agg(F.min("length").alias("estimate"))
    )


def frequent_rallies(
    points: DataFrame, min_support: float = MIN_RALLY_SUPPORT
) -> DataFrame:
    """Return the rallies whose estimated share of their season is at least `min_support`.

    Shuffles one sketch per season and task instead of the long tail of rare codes. At the default
    threshold, every rally above 0.2% is reported and none below 0.1%.
    """
    rallies = select_fact_points(points).select("year", played_rally().alias("rally"))
    most_frequent = F.call_function(
        "approx_top_k",
        F.col("rally"),
        F.lit(math.ceil(2 / min_support)),
        F.lit(TRACKED_RALLIES),
    )
    return (
        rallies.where(F.isnotnull("rally"))
        .groupBy("year")
        .agg(F.count("*").alias("year_points"), most_frequent.alias("top"))
        .select(
            "year", "year_points", F.inline("top").alias("rally", "estimated_points")
        )
        .where(F.col("estimated_points") >= F.col("year_points") * min_support)
        .select("year", "rally", "year_points", "estimated_points")
    )


def draw_sample(
    points: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Sample the fact table's points deterministically by hashing each full row.

    Unlike `DataFrame.sample`, this selects the same rows however the input is split into files.
    """
    return select_fact_points(points).where(uniform_hash(ZONE_COLUMNS, seed) < fraction)


def sample_estimates(sample: DataFrame, points: DataFrame) -> DataFrame:
    """Estimate tag rates per year and round group from the sample, with the exact point count."""
    rates = {
        "ace_pct": "aces",
        "second_serve_pct": "second_serves",
        "approach_pct": "approaches",
    }
    sample_counts = count_points(
        sample, FACT_PARTITION_COLUMNS, ["points", *rates.values()]
    )
    return (
        count_points(select_fact_points(points), FACT_PARTITION_COLUMNS, ["points"])
        .join(
            sample_counts.withColumnRenamed("points", "drawn"),
            list(FACT_PARTITION_COLUMNS),
            "left",
        )
        .select(
            *FACT_PARTITION_COLUMNS,
            "points",
            F.zeroifnull("drawn").alias("sample_points"),
            *[percent(counter, "drawn").alias(name) for name, counter in rates.items()],
        )
    )
