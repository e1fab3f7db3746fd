"""The raw zone: cleaned points stored as Parquet, partitioned by year."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.functions.rounds import with_season
from rallyhouse.operators.bundles import repartition_by_range
from rallyhouse.operators.incoming import Incoming, compared, incoming
from rallyhouse.schemas import (
    HEADER_NAMES,
    MATCH_COLUMNS,
    STORED_ZONE_SCHEMA,
    ZONE_COLUMNS,
)
from rallyhouse.sources import storage
from rallyhouse.sources.parquet_table import ParquetTable, TableError

# Unpartitioned zones written by other tools may use the CSV header names and these two short names.
_FLAT_ZONE_COLUMN_MAP = {"date": "match_date", "round": "round_code"} | {
    header: name for name, header in HEADER_NAMES.items()
}


def zone_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the zone table at `path`, which may not exist yet."""
    return ParquetTable(spark, path, STORED_ZONE_SCHEMA, ("year",))


def open_zone(spark: SparkSession, path: str) -> ParquetTable:
    """Open the zone at `path` for loading, creating an empty one if it does not exist."""
    if _is_unpartitioned(spark, path):
        raise TableError(
            f"the zone at {path} is not in folders by year; copy it with store_zone"
        )
    zone = zone_table(spark, path)
    zone.create_if_absent()
    zone.recover()
    return zone


def read_zone(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned points at `path`, which may be an unpartitioned Parquet file or directory."""
    return read_zone_with_year(spark, path).select(*ZONE_COLUMNS)


def read_zone_with_year(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_zone`, but include the `year` column for partition pruning."""
    if not _is_unpartitioned(spark, path):
        return zone_table(spark, path).read()
    unpartitioned = spark.read.parquet(path).withColumnsRenamed(_FLAT_ZONE_COLUMN_MAP)
    return with_season(unpartitioned.select(*ZONE_COLUMNS))


def store_zone(points: DataFrame, path: str) -> int:
    """Overwrite the zone with cleaned points and return the row count."""
    return zone_table(points.sparkSession, path).overwrite(
        repartition_by_date_range(points)
    )


def prepare_incoming_matches(
    df: DataFrame, reader_session: SparkSession | None = None
) -> AbstractContextManager[Incoming]:
    """Add `year` to any incoming rows and prepare them for match lookups in the zone or star."""
    return incoming(
        with_season(df), MATCH_COLUMNS, "year", "match_date", reader_session
    )


def cluster_by_match(points: DataFrame) -> DataFrame:
    """Add `year`, then range-partition and sort points by match for writing to the zone.

    Each file covers a contiguous date range, so a load reads and rewrites only the files for its
    dates. Co-locating a match's points makes the match columns compress very well and lets
    aggregations by match do nearly all their work map-side. A very large match spans several files.
    """
    partitioned = with_season(points).repartitionByRange(
        *MATCH_COLUMNS, "point_id", "first_srv"
    )
    return partitioned.sortWithinPartitions("year", *MATCH_COLUMNS, "point_id")


def repartition_by_date_range(points: DataFrame) -> DataFrame:
    """Like `cluster_by_match`, with a much smaller shuffle, for input that is cheap to rescan."""
    partitioned = repartition_by_range(
        points.select(*ZONE_COLUMNS), F.unix_date("match_date"), MATCH_COLUMNS
    )
    return with_season(partitioned).sortWithinPartitions(
        "year", *MATCH_COLUMNS, "point_id"
    )


def compare_with_zone(
    batch: Incoming, zone: ParquetTable
) -> AbstractContextManager[DataFrame]:
    """Return the distinct rows of the batch's matches with `delivered` and `stored` flags."""
    stored = batch.candidates(zone.read())
    return compared(batch.rows, stored, F.unix_date("match_date"), MATCH_COLUMNS)


def _is_unpartitioned(spark: SparkSession, path: str) -> bool:
    return any(
        not name.startswith("year=") for name in storage.list_visible_names(spark, path)
    )
