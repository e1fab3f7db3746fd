"""Cleaning rules that transform typed source rows into raw zone rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.match_ids import FIELD_COUNT, with_id_fields
from rallyhouse.schemas import ZONE_COLUMNS


def parse_points(raw: DataFrame) -> DataFrame:
    """Add all zone columns to the source rows without dropping anything."""
    return with_id_fields(raw).withColumn("point_id", F.col("pt"))


def has_date_and_tournament() -> Column:
    """Check that a parsed row has the date and tournament required to identify its match."""
    return F.isnotnull("match_date") & F.isnotnull("tournament")


def is_usable() -> Column:
    """Check that a parsed row has the winner, date and tournament required to pass cleaning."""
    return F.isnotnull("pt_winner") & has_date_and_tournament()


def get_usable_points(raw: DataFrame) -> DataFrame:
    """Return the parsed rows that pass cleaning, including duplicates."""
    return parse_points(raw).where(is_usable())


def clean_points(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated usable points of a batch.

    Rows that differ only in dropped columns count as duplicates. Columns named in `keep`, such as
    `gender` or `notes`, are retained and become part of the deduplication key.
    """
    return get_usable_points(raw).select(*ZONE_COLUMNS, *keep).distinct()


def clean_points_with_counts(raw: DataFrame) -> DataFrame:
    """Return the cleaned points with their source row count in `raw_rows`.

    Dropped rows are counted in one extra row whose zone columns are all null.
    """
    masked_cols = [
        F.when(is_usable(), F.col(name)).alias(name) for name in ZONE_COLUMNS
    ]
    return parse_points(raw).groupBy(*masked_cols).agg(F.count("*").alias("raw_rows"))


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add `reason`: why default cleaning would drop or misparse the row, or null if it is valid."""
    reason = (
        F.when(F.isnull("match_id"), "null_id")
        .when(F.col("field_count") != FIELD_COUNT, "field_count")
        .when(F.isnull("match_date"), "bad_date")
        .when(F.isnull("pt_winner"), "null_winner")
    )
    return with_id_fields(raw).select(*raw.columns, reason.alias("reason"))
