"""Phase 1: clean the source CSV files and load them into the raw zone."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rallyhouse.functions.csv_fields import header_status
from rallyhouse.plans.cleaning import (
    clean_points_with_counts,
    is_usable,
    with_rejection_reason,
)
from rallyhouse.plans.zone import cluster_by_match, zone_table
from rallyhouse.schemas import RAW_TYPES, TEXT, schema_of
from rallyhouse.session import run_concurrently
from rallyhouse.sources.csv_files import read_file_headers, read_point_files
from rallyhouse.sources.parquet_table import ParquetTable
from rallyhouse.sources.storage import require_disjoint_paths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Row counts and schemas before and after cleaning."""

    raw_rows: int
    cleaned_rows: int
    raw_schema: str
    cleaned_schema: str


@dataclass(frozen=True)
class StrictIngestReport:
    """Row counts for a strict ingestion.

    Accepted and rejected rows sum to the input; `cleaned_rows` is the count after deduplication.
    """

    input_rows: int
    accepted_rows: int
    rejected_rows: int
    cleaned_rows: int


def ingest_files(
    spark: SparkSession,
    input_path: str,
    zone_path: str,
    check_headers: bool = False,
    multi_line: bool = False,
) -> IngestReport:
    """Clean the CSV files at `input_path` and overwrite the zone with the result.

    Columns are mapped by position. With `check_headers`, an unexpected header fails the job before
    anything is written. `multi_line` allows line breaks inside quoted fields.
    """
    require_disjoint_paths(spark, input_path, zone_path)
    if check_headers:
        require_expected_headers(spark, input_path)
    return ingest(read_point_files(spark, input_path, multi_line=multi_line), zone_path)


def ingest(raw: DataFrame, zone_path: str) -> IngestReport:
    """Clean a typed batch and overwrite the zone, collecting row counts in the same pass."""
    observation = Observation()
    points = clean_points_with_counts(raw)
    # Observe after the shuffle; before it, a recomputed task's rows would be double-counted.
    observed = cluster_by_match(points).observe(
        observation, F.sum("raw_rows").alias("rows")
    )
    cleaned_rows = zone_table(raw.sparkSession, zone_path).overwrite(
        observed.where(is_usable())
    )
    schemas = (df.schema.simpleString() for df in (raw, points.drop("raw_rows")))
    report = IngestReport(observation.get["rows"] or 0, cleaned_rows, *schemas)
    log.info("ingested into %s: %s", zone_path, report)
    return report


def ingest_strictly(
    raw: DataFrame, zone_path: str, quarantine_path: str
) -> StrictIngestReport:
    """Ingest valid rows and quarantine, with a reason, those `ingest` would drop or misparse."""
    spark = raw.sparkSession
    flagged = with_rejection_reason(raw)
    accepted = flagged.where(F.isnull("reason"))
    rejected = flagged.where(F.isnotnull("reason"))
    ingest_report, rejected_rows = run_concurrently(
        spark,
        lambda: ingest(accepted.drop("reason"), zone_path),
        lambda: quarantine_table(spark, quarantine_path).overwrite(rejected),
    )
    report = StrictIngestReport(
        ingest_report.raw_rows + rejected_rows,
        ingest_report.raw_rows,
        rejected_rows,
        ingest_report.cleaned_rows,
    )
    log.info("quarantined into %s: %s", quarantine_path, report)
    return report


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table that stores rejected source rows unchanged, with their `reason`."""
    return ParquetTable(spark, path, schema_of(**RAW_TYPES, reason=TEXT))


def require_expected_headers(spark: SparkSession, input_path: str) -> None:
    """Raise `ValueError` unless every file's header lists the 14 columns in the expected order."""
    invalid_files = read_file_headers(spark, input_path).where(
        header_status(F.col("names")) != "ok"
    )
    count, example = invalid_files.agg(F.count("*"), F.min("file_path")).first()
    if count:
        raise ValueError(
            f"{count} file(s) have an unexpected header, among them {example}"
        )
