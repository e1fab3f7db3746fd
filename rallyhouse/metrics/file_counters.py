"""Incremental season report that stores counters per fact file, so only new files are scanned.

Fact files are immutable and their names are never reused. Loads, corrections and compaction only
add and remove files, so summing the counters of the current files always gives the correct
report. After a daily load, only that day's files need to be scanned.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.metrics.counters import count_points
from rallyhouse.metrics.report import (
    REPORT_YEARS,
    STANDARD_METRICS,
    get_required_counters,
    aggregate_metrics_for_years,
)
from rallyhouse.plans.star import fact_table
from rallyhouse.plans.star_schema import with_zone_column_names
from rallyhouse.schemas import FACT_PARTITION_COLUMNS, INT, LONG, TEXT, schema_of
from rallyhouse.sources.parquet_table import ParquetTable
from rallyhouse.sources.storage import require_disjoint_paths

log = logging.getLogger(__name__)

_COUNTERS = get_required_counters(STANDARD_METRICS)
_SCHEMA = schema_of(
    file=TEXT, year=INT, round_group=TEXT, **dict.fromkeys(_COUNTERS, LONG)
)


def build_incremental_report(
    spark: SparkSession,
    fact_path: str,
    counters_path: str,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Compute the standard metrics for `years`, scanning only files not yet in `counters_path`."""
    require_disjoint_paths(spark, fact_path, counters_path)
    fact = fact_table(spark, fact_path)
    counters = ParquetTable(spark, counters_path, _SCHEMA)
    files = fact.files()
    counters.create_if_absent()
    new_files = files.join(counters.read(), "file", "left_anti")
    new_file_count, min_written_at = new_files.agg(
        F.count("*"), F.min("written_at")
    ).first()
    if new_file_count:
        fact.probe()
        # Spark pushes the file timestamp filter down to the listing, so older files are not opened.
        points = with_zone_column_names(
            fact.read_with_file().where(F.col("written_at") >= min_written_at)
        )
        counts = count_points(points, ["file", *FACT_PARTITION_COLUMNS], _COUNTERS)
        counters.append(counts.join(counters.read(), "file", "left_anti"))
    log.info("counted %d new files of %s", new_file_count, fact_path)
    return aggregate_metrics_for_years(
        counters.read().join(files, "file", "left_semi"), years, STANDARD_METRICS
    )
