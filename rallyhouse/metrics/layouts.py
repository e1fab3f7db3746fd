"""Reconcile and benchmark the same queries across different physical storage layouts."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyhouse.functions.rates import percent, column_totals
from rallyhouse.functions.rounds import ALL_ROUNDS, EARLY_ROUND, LATE_ROUND
from rallyhouse.metrics.counters import (
    STANDARD_COUNTERS,
    count_points,
    select_fact_points,
    counter_conditions,
)
from rallyhouse.metrics.raw_files import TEXT_COLUMNS, count_by_year, parse_text_records
from rallyhouse.metrics.report import REPORT_YEARS, Metric, compute_metrics_by_year
from rallyhouse.operators.compaction import get_partition_file_stats
from rallyhouse.plans.star import fact_table
from rallyhouse.plans.star_schema import with_zone_column_names
from rallyhouse.schemas import (
    DOUBLE,
    FACT_PARTITION_COLUMNS,
    HEADER_NAMES,
    INT,
    LONG,
    TEXT,
    schema_of,
)
from rallyhouse.session import run_concurrently
from rallyhouse.sources.csv_files import export_csv, read_export, read_text_files
from rallyhouse.sources.literals import create_literal_table
from rallyhouse.sources.parquet_table import ParquetTable
from rallyhouse.sources.scratch import materialize
from rallyhouse.sources.storage import join

log = logging.getLogger(__name__)

BENCHMARK_SUITE = (
    Metric("Q1", ALL_ROUNDS, "points"),
    Metric("Q2", ALL_ROUNDS, "aces"),
    Metric("Q3", LATE_ROUND, "points"),
    Metric("Q4", ALL_ROUNDS, "sv_volleys", "sv_attempts"),
    Metric("Q5", LATE_ROUND, "second_serve_errors", "second_serves"),
    Metric("Q6", LATE_ROUND, "approaches_player1", "approaches"),
    Metric("Q6", EARLY_ROUND, "approaches_player1", "approaches"),
)
_QUERY_KEY_TYPES = {"year": INT, "query_id": TEXT, "scope": TEXT}
_RESULT_SCHEMA = schema_of(
    **_QUERY_KEY_TYPES, optimized_count=LONG, optimized_rate=DOUBLE, raw_count=LONG
)
_TIMING_SCHEMA = schema_of(
    **_QUERY_KEY_TYPES, optimized_seconds=DOUBLE, raw_seconds=DOUBLE, speedup=DOUBLE
)
# Reads the points from one storage layout.
_LayoutReader = Callable[[], DataFrame]


def compare_layouts(points: DataFrame, output_dir: str) -> DataFrame:
    """Write the points as CSV, unpartitioned Parquet and partitioned Parquet, and compare counts.

    `agrees` is true when all three give the same counts for a year and round group. CSV cannot
    distinguish empty strings from nulls, so empty codes are converted to null in every copy.
    """
    spark = points.sparkSession
    normalized_codes = {
        name: F.nullif(F.col(name), F.lit("")) for name in ("first_srv", "second_srv")
    }
    fact_points = select_fact_points(points).withColumns(normalized_codes)
    csv_path = join(output_dir, "csv")
    unpartitioned = ParquetTable(spark, join(output_dir, "parquet"), fact_points.schema)
    partitioned = ParquetTable(
        spark,
        join(output_dir, "partitioned"),
        fact_points.schema,
        FACT_PARTITION_COLUMNS,
    )
    run_concurrently(
        spark,
        lambda: export_csv(fact_points, csv_path),
        lambda: unpartitioned.overwrite(fact_points),
        lambda: partitioned.overwrite(partitioned.gathered(fact_points)),
    )
    return reconcile_counts(
        csv=read_export(spark, csv_path, fact_points.schema),
        parquet=unpartitioned.read(),
        partitioned=partitioned.read(),
    )


def reconcile_counts(**layout_dfs: DataFrame) -> DataFrame:
    """Compute the standard counters for each named layout and flag whether all layouts agree."""
    counts = [
        count_points(df, FACT_PARTITION_COLUMNS).select(
            F.lit(name).alias("layout"), "*"
        )
        for name, df in layout_dfs.items()
    ]
    counts_window = Window.partitionBy(*FACT_PARTITION_COLUMNS, *STANDARD_COUNTERS)
    agrees = F.count("*").over(counts_window) == len(layout_dfs)
    return reduce(DataFrame.unionByName, counts).withColumn("agrees", agrees)


def get_partition_pruning_stats(fact: ParquetTable) -> DataFrame:
    """Return the `rows`, `files` and `bytes` a query must scan for each season and round scope.

    `bytes_pct` is the share of the fact table scanned. Unlike timings, it is cluster-independent.
    """
    partition_stats = materialize(get_partition_file_stats(fact))
    (total_bytes,) = partition_stats.agg(F.sum("bytes")).first()
    return (
        partition_stats.withColumn(
            "scope", F.explode(F.array("round_group", F.lit(ALL_ROUNDS)))
        )
        .groupBy("year", "scope")
        .agg(*column_totals(["rows", "files", "bytes"]))
        .withColumn("bytes_pct", percent("bytes", F.lit(total_bytes)))
    )


@dataclass(frozen=True)
class BenchmarkResult:
    """Query results and timings for both layouts. A suite-level timing has null query keys."""

    answers: DataFrame
    timings: DataFrame

    def table(self) -> DataFrame:
        """Return the full outer join of the query results and timings."""
        return self.answers.join(self.timings, list(_QUERY_KEY_TYPES), "full")


def benchmark_layouts(
    spark: SparkSession,
    csv_path: str,
    fact_path: str,
    years: Sequence[int] = REPORT_YEARS,
    per_query: bool = False,
    exported: bool = False,
) -> BenchmarkResult:
    """Time the query suite on the raw CSV and on the partitioned fact table.

    By default the suite runs in one scan per layout; `per_query` times each query and year
    separately. The counts differ by design: the fact table gives each rate's denominator within
    its round scope, while the CSV gives its numerator over all uncleaned rows.
    """
    fact = fact_table(spark, fact_path)
    fact.probe()

    def read_fact() -> DataFrame:
        return with_zone_column_names(fact.read())

    def read_csv() -> DataFrame:
        columns = [F.col(HEADER_NAMES[name]).alias(name) for name in TEXT_COLUMNS]
        return parse_text_records(
            read_text_files(spark, csv_path, exported).select(*columns)
        )

    results, timings = (_benchmark_per_query if per_query else _benchmark_suite)(
        read_fact, read_csv, years
    )
    timings = [
        (*key, fact_secs, csv_secs, csv_secs / fact_secs)
        for *key, fact_secs, csv_secs in timings
    ]
    return BenchmarkResult(
        create_literal_table(spark, results, _RESULT_SCHEMA),
        create_literal_table(spark, timings, _TIMING_SCHEMA),
    )


def _benchmark_suite(
    fact: _LayoutReader, csv: _LayoutReader, years: Sequence[int]
) -> tuple[list, list]:
    numerators = {metric.name: metric.numerator for metric in BENCHMARK_SUITE}
    counters = sorted(set(numerators.values()))
    metric_rows, fact_secs = _time_call(
        lambda: compute_metrics_by_year(fact(), years, BENCHMARK_SUITE).collect()
    )
    counts, csv_secs = _time_call(
        lambda: count_by_year(csv(), years, counters).collect()
    )
    raw_counts_by_year = {row.year: row for row in counts}
    results = [
        (
            year,
            name,
            scope,
            num if den is None else den,
            rate,
            raw_counts_by_year[year][numerators[name]],
        )
        for year, name, scope, num, den, rate in metric_rows
    ]
    return results, [(None, None, None, fact_secs, csv_secs)]


def _benchmark_per_query(
    fact: _LayoutReader, csv: _LayoutReader, years: Sequence[int]
) -> tuple[list, list]:
    """Time each count on a fresh read of its layout. Rates come from a final, untimed scan."""

    def run_count(
        read_layout: _LayoutReader, year: int, scope: str, counter: str
    ) -> int:
        points = read_layout().where(
            (F.col("year") == year) & counter_conditions([counter])[counter]
        )
        if scope != ALL_ROUNDS:
            points = points.where(F.col("round_group") == scope)
        return points.count()

    counts, timings = {}, []
    for year, metric in product(years, BENCHMARK_SUITE):
        query_key = year, metric.name, metric.scope
        counter = metric.denominator or metric.numerator
        fact_count, fact_secs = _time_call(
            partial(run_count, fact, year, metric.scope, counter)
        )
        raw_count, csv_secs = _time_call(
            partial(run_count, csv, year, ALL_ROUNDS, metric.numerator)
        )
        counts[query_key] = fact_count, raw_count
        timings.append((*query_key, fact_secs, csv_secs))
        log.info("%d %s %s: fact %.3f s, CSV %.3f s", *timings[-1])
    rates = {
        row[:3]: row.rate
        for row in compute_metrics_by_year(fact(), years, BENCHMARK_SUITE).collect()
    }
    return [
        (*key, optimized, rates[key], raw_count)
        for key, (optimized, raw_count) in counts.items()
    ], timings


def _time_call(func: Callable[[], Any]) -> tuple[Any, float]:
    start_time = time.perf_counter()
    return func(), time.perf_counter() - start_time
