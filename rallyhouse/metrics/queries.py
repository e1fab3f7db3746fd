"""Entry points for running the metric queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rallyhouse.metrics import drilldown, estimates, layouts, margins, raw_files
from rallyhouse.metrics.counters import select_fact_points
from rallyhouse.metrics.file_counters import build_incremental_report
from rallyhouse.metrics.report import build_yearly_report
from rallyhouse.metrics.requests import (
    compute_requested_counts_all_rounds,
    compute_requested_counts,
)
from rallyhouse.plans.cleaning import clean_points, get_usable_points
from rallyhouse.plans.star import Star, build_star, fact_table, write_pairing_fact
from rallyhouse.plans.star_schema import build_match_dimension, build_point_fact
from rallyhouse.session import run_concurrently
from rallyhouse.sources import datasets
from rallyhouse.sources.csv_files import export_point_files
from rallyhouse.sources.line_archive import unpack_files
from rallyhouse.sources.parquet_table import ParquetTable
from rallyhouse.sources.scratch import (
    new_scratch_path,
    side_output_path,
    write_and_reload,
)


def yearly_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partitioned fact table and compute each season's standard metrics from it."""
    return build_yearly_report(spark, _write_fact_table(spark, data_dir).path)


def partition_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the fact table a query must scan for each season and round scope."""
    return layouts.get_partition_pruning_stats(_write_fact_table(spark, data_dir))


def layout_benchmark(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Run the query suite on the delivery both as raw CSV and as a partitioned fact table.

    Each layout is scanned once, and its total runtime is written to the `timings` side output.
    """
    benchmark = _run_benchmark(spark, data_dir, per_query=False)
    write_and_reload(benchmark.timings, side_output_path(spark, keep_in, "timings"))
    return benchmark.answers


def benchmark_speedup_table(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Time each query and season separately on both layouts, and write the `speedups` table."""
    benchmark = _run_benchmark(spark, data_dir, per_query=True)
    return write_and_reload(
        benchmark.table(), side_output_path(spark, keep_in, "speedups")
    )


def compare_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts across CSV, unpartitioned Parquet and partitioned Parquet copies."""
    points = datasets.zone_points(spark, data_dir)
    return layouts.compare_layouts(points, new_scratch_path(spark, "layouts"))


def requested_metric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points matching each request's year, round scope, serve and rally pattern."""
    points = select_fact_points(datasets.zone_points(spark, data_dir))
    return compute_requested_counts(datasets.metric_requests(spark, data_dir), points)


def raw_file_metric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counters from the uncleaned CSV files, resolving columns by header name."""
    return raw_files.count_by_year(_read_raw_points(spark, data_dir))


def requested_raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested count from the raw CSV files, across all rounds."""
    points = _read_raw_points(spark, data_dir)
    return compute_requested_counts_all_rounds(
        datasets.metric_requests(spark, data_dir), points
    )


def metric_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each counter between the raw delivery and its fact table."""
    return raw_files.build_counter_funnel(datasets.raw_points(spark, data_dir))


def metric_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each standard rate."""
    return drilldown.year_over_year(datasets.zone_points(spark, data_dir))


def metric_change_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statistically significant year-over-year changes in the standard rates."""
    return margins.compute_yoy_margins(datasets.zone_points(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statistically significant drift between the delivery's rates and the zone's."""
    delivery_points = clean_points(datasets.raw_points(spark, data_dir))
    return margins.compute_rate_drift(
        delivery_points, datasets.zone_points(spark, data_dir)
    )


def metric_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the counters by season, round group and tournament, with all subtotals."""
    return drilldown.counter_cube(datasets.zone_points(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct matches, players and rally codes from small stored HLL sketches."""
    sketches = estimates.build_distinct_sketches(datasets.zone_points(spark, data_dir))
    return estimates.estimate_distinct_counts(
        write_and_reload(sketches, new_scratch_path(spark, "sketches"))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's quantiles of match length and rally length."""
    return estimates.length_quantiles(datasets.zone_points(spark, data_dir))


def approx_frequent_rally_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each season's most frequent full rally codes."""
    return estimates.frequent_rallies(datasets.zone_points(spark, data_dir))


def sampled_metric_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of the fact points and estimate tag rates from it."""
    points = datasets.zone_points(spark, data_dir)
    sample = write_and_reload(
        estimates.draw_sample(points), new_scratch_path(spark, "sample")
    )
    return estimates.sample_estimates(sample, points)


def _run_benchmark(
    spark: SparkSession, data_dir: str, per_query: bool
) -> layouts.BenchmarkResult:
    """Benchmark both layouts. CSV reads empty strings as null, so the fact table nulls them too."""
    raw_df = datasets.raw_points(spark, data_dir)
    csv_path = new_scratch_path(spark, "inbox")
    fact = fact_table(spark, new_scratch_path(spark, "fact"))
    normalized_df = raw_df.replace("", None)
    matches = build_match_dimension(
        get_usable_points(normalized_df), round_in_key=False
    )
    run_concurrently(
        spark,
        lambda: export_point_files(raw_df, csv_path),
        lambda: write_pairing_fact(clean_points(normalized_df), matches, fact),
    )
    return layouts.benchmark_layouts(
        spark, csv_path, fact.path, per_query=per_query, exported=True
    )


def _write_fact_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    fact = fact_table(spark, new_scratch_path(spark, "fact"))
    fact.overwrite(
        fact.gathered(build_point_fact(datasets.zone_points(spark, data_dir)))
    )
    return fact


def _read_raw_points(spark: SparkSession, data_dir: str) -> DataFrame:
    inbox_path = new_scratch_path(spark, "inbox")
    unpack_files(datasets.point_lines(spark, data_dir), inbox_path)
    return raw_files.read_raw_points(spark, inbox_path)
