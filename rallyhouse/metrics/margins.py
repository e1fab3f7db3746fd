"""Margins of error and significance tests for differences between rates.

Points within a match share the same players and are not independent. Margins therefore use
standard errors clustered by match, and are null for groups with only one match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.rates import percent
from rallyhouse.metrics.counters import count_points, select_fact_points
from rallyhouse.metrics.drilldown import TRACKED_RATES, previous_year_value
from rallyhouse.schemas import FACT_PARTITION_COLUMNS, MATCH_COLUMNS

# Z-score for a 95% confidence interval.
MARGIN_Z_SCORE = 1.96


def compute_rates_with_margins(
    points: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute each tracked `rate` per group, with `matches` and a `margin` in percentage points."""
    rate_structs = [
        F.struct(
            F.lit(rate.name).alias("metric"),
            F.col(rate.numerator).cast("double").alias("num"),
            F.col(rate.denominator).cast("double").alias("den"),
        )
        for rate in TRACKED_RATES
    ]
    num = F.col("num")
    den = F.col("den")
    match_count = F.count("*")
    successes, trials = F.sum(num), F.sum(den)
    squared_residuals = (
        F.sum(num * num) * trials**2
        - 2 * F.sum(num * den) * successes * trials
        + F.sum(den**2) * successes**2
    ) / trials**2
    variance = F.abs(squared_residuals) * F.try_divide(match_count, match_count - 1)
    return (
        select_fact_points(count_points(points, MATCH_COLUMNS))
        .select(*group_columns, F.inline(F.array(*rate_structs)))
        .where(den > 0)
        .groupBy(*group_columns, "metric")
        .agg(
            match_count.alias("matches"),
            percent(successes, trials).alias("rate"),
            percent(MARGIN_Z_SCORE * F.sqrt(variance), trials).alias("margin"),
        )
    )


def compute_yoy_margins(points: DataFrame) -> DataFrame:
    """Compute tracked rates, year-over-year changes and margins per season and round group."""
    return (
        compute_rates_with_margins(points, FACT_PARTITION_COLUMNS)
        .withColumn("rate_change", F.col("rate") - previous_year_value("rate"))
        .withColumn("change_margin", F.hypot("margin", previous_year_value("margin")))
        .withColumn("beyond_chance", F.abs("rate_change") > F.col("change_margin"))
    )


def compute_rate_drift(delivery_points: DataFrame, zone_points: DataFrame) -> DataFrame:
    """Compare each tracked rate in a cleaned delivery with the zone's rate for the same season.

    Run before a load to detect swapped columns or notation changes that row-level checks miss.
    """
    join_keys = ["year", "metric"]
    delivery_rates, zone_rates = (
        compute_rates_with_margins(points, ["year"]).toDF(
            *join_keys, f"{prefix}_matches", f"{prefix}_rate", f"{prefix}_margin"
        )
        for prefix, points in [("delivery", delivery_points), ("zone", zone_points)]
    )
    return (
        delivery_rates.join(zone_rates, join_keys, "left")
        .withColumn("difference", F.col("delivery_rate") - F.col("zone_rate"))
        .withColumn("margin", F.hypot("delivery_margin", "zone_margin"))
        .withColumn("beyond_chance", F.abs("difference") > F.col("margin"))
        .drop("delivery_margin", "zone_margin")
    )
