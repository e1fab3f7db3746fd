"""Drill-downs of the standard counters by season, round group and tournament."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.functions.rates import column_totals
from rallyhouse.functions.rounds import ALL_ROUNDS
from rallyhouse.metrics.counters import (
    STANDARD_COUNTERS,
    count_points,
    select_fact_points,
)
from rallyhouse.metrics.report import Metric, aggregate_metrics
from rallyhouse.schemas import FACT_PARTITION_COLUMNS, MATCH_COLUMNS

TRACKED_RATES = (
    Metric("ace", ALL_ROUNDS, "aces", "points"),
    Metric("sv_success", ALL_ROUNDS, "sv_volleys", "sv_attempts"),
    Metric("second_serve_error", ALL_ROUNDS, "second_serve_errors", "second_serves"),
    Metric("approach_success", ALL_ROUNDS, "approaches_won", "approaches"),
)


def year_over_year(points: DataFrame) -> DataFrame:
    """Compare each tracked rate per season and round group with the previous calendar year."""
    counts = count_points(select_fact_points(points), FACT_PARTITION_COLUMNS)
    return (
        aggregate_metrics(counts, FACT_PARTITION_COLUMNS, TRACKED_RATES)
        .drop("scope")
        .withColumn("previous_rate", previous_year_value("rate"))
        .withColumn("rate_change", F.col("rate") - F.col("previous_rate"))
    )


def previous_year_value(column: str) -> Column:
    """Return `column` for the same round group and metric exactly one calendar year earlier."""
    year_window = Window.partitionBy("round_group", "metric").orderBy("year")
    return F.max(column).over(year_window.rangeBetween(-1, -1))


def counter_cube(points: DataFrame) -> DataFrame:
    """Aggregate matches and counters by season, round group and tournament, with all subtotals.

    Each match belongs to exactly one cell, so pre-aggregating per match makes `matches` additive,
    and the cube expands one row per cell instead of one per point.
    """
    dimensions = (*FACT_PARTITION_COLUMNS, "tournament")
    matches = select_fact_points(count_points(points, MATCH_COLUMNS))
    cells = matches.groupBy(*dimensions).agg(
        F.count("*").alias("matches"), *column_totals(STANDARD_COUNTERS)
    )
    return cells.cube(*dimensions).agg(*column_totals(["matches", *STANDARD_COUNTERS]))
