"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rallyhouse import schemas
from rallyhouse.sources.storage import join


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return join(data_dir, f"{name}.parquet")


def raw_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a new batch of raw points, typed but not cleaned."""
    return _read(spark, data_dir, "raw_points", schemas.RAW_SCHEMA)


def week_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a batch of raw points covering a few days, typed but not cleaned."""
    return _read(spark, data_dir, "week_points", schemas.RAW_SCHEMA)


def zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned points from previous loads."""
    return _read(spark, data_dir, "zone_points", schemas.ZONE_SCHEMA)


def point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files archived as one row per line."""
    return _read(spark, data_dir, "point_lines", schemas.LINE_SCHEMA)


def point_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed records: points, corrections and deletions."""
    return _read(spark, data_dir, "point_feed", schemas.FEED_SCHEMA)


def metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parameter sets for filtered count queries."""
    return _read(spark, data_dir, "metric_requests", schemas.REQUEST_SCHEMA)


def match_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the organisers' scheduled number of sets for each match."""
    return _read(spark, data_dir, "match_formats", schemas.FORMAT_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
