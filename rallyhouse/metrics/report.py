"""Phase 3: compute the standard count and rate metrics for each season in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.functions.rates import percent, total
from rallyhouse.functions.rounds import ALL_ROUNDS, EARLY_ROUND, LATE_ROUND
from rallyhouse.metrics.counters import count_points, pad_years
from rallyhouse.plans.star import fact_table
from rallyhouse.plans.star_schema import with_zone_column_names
from rallyhouse.schemas import (
    DOUBLE,
    FACT_PARTITION_COLUMNS,
    INT,
    LONG,
    TEXT,
    schema_of,
)

REPORT_YEARS = tuple(range(2021, 2026))
REPORT_SCHEMA = schema_of(
    year=INT, metric=TEXT, scope=TEXT, num=LONG, den=LONG, rate=DOUBLE
)


@dataclass(frozen=True)
class Metric:
    """A counter, or a ratio of two counters, scoped to one round group or to all rounds."""

    name: str
    scope: str
    numerator: str
    denominator: str | None = None


STANDARD_METRICS = (
    Metric("q1_points", ALL_ROUNDS, "points"),
    Metric("q2_aces", ALL_ROUNDS, "aces"),
    Metric("q3_late_points", LATE_ROUND, "points"),
    Metric("q4_sv_success", ALL_ROUNDS, "sv_volleys", "sv_attempts"),
    Metric("q5_second_serve_error", LATE_ROUND, "second_serve_errors", "second_serves"),
    Metric("q6_approach_documented", LATE_ROUND, "approaches_player1", "approaches"),
    Metric("q6_approach_documented", EARLY_ROUND, "approaches_player1", "approaches"),
    Metric("q6_approach_server", LATE_ROUND, "approaches_won", "approaches"),
    Metric("q6_approach_server", EARLY_ROUND, "approaches_won", "approaches"),
)


def build_yearly_report(
    spark: SparkSession, fact_path: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Compute the standard metrics for `years`; raise `TableError` on an unusable fact table."""
    return compute_metrics_by_year(read_fact_points(spark, fact_path), years)


def read_fact_points(spark: SparkSession, fact_path: str) -> DataFrame:
    """Check that the fact table is readable and load it with the column names the counters use."""
    fact = fact_table(spark, fact_path)
    fact.probe()
    return with_zone_column_names(fact.read())


def compute_metrics_by_year(
    points: DataFrame,
    years: Sequence[int],
    metrics: Sequence[Metric] = STANDARD_METRICS,
) -> DataFrame:
    """Return one row per year and metric, including years with no points.

    Partition pruning limits the scan to these years and the round groups the metrics need.
    """
    scopes = sorted({metric.scope for metric in metrics})
    if ALL_ROUNDS not in scopes:
        points = points.where(F.col("round_group").isin(scopes))
    counts = count_points(
        points, FACT_PARTITION_COLUMNS, get_required_counters(metrics)
    )
    return aggregate_metrics_for_years(counts, years, metrics)


def aggregate_metrics_for_years(
    counts: DataFrame, years: Sequence[int], metrics: Sequence[Metric]
) -> DataFrame:
    """Run `aggregate_metrics` for the given years only, including those with no counts."""
    filtered_counts = counts.where(F.col("year").isin(list(years)))
    return aggregate_metrics(pad_years(filtered_counts, years), ["year"], metrics)


def get_required_counters(metrics: Sequence[Metric]) -> list[str]:
    """Return the sorted names of the counters that the metrics need."""
    counter_names = {
        name for metric in metrics for name in (metric.numerator, metric.denominator)
    }
    return sorted(counter_names - {None})


def aggregate_metrics(
    counts: DataFrame, group_columns: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Sum counters into one row per group and metric, with `num`, `den` and a percentage `rate`."""
    metric_structs = [
        F.struct(
            F.lit(metric.name).alias("metric"),
            F.lit(metric.scope).alias("scope"),
            _sum_in_scope(metric.numerator, metric.scope).alias("num"),
            _sum_in_scope(metric.denominator, metric.scope).alias("den"),
        )
        for metric in metrics
    ]
    return (
        counts.groupBy(*group_columns)
        .agg(F.array(*metric_structs).alias("cells"))
        .select(*group_columns, F.inline("cells"))
        .withColumn("rate", percent("num", "den"))
    )


def _sum_in_scope(counter: str | None, scope: str) -> Column:
    if counter is None:
        return F.lit(None).cast("long")
    if scope == ALL_ROUNDS:
        return total(counter)
    return total(F.when(F.col("round_group") == scope, F.col(counter)))
