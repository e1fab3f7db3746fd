"""Audits of raw deliveries and of the rows that cleaning drops or deduplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.csv_fields import (
    parse_header,
    header_status,
    is_blank,
    split_fields,
)
from rallyhouse.functions.match_ids import FIELD_COUNT, TEXT_FIELDS, with_id_fields
from rallyhouse.functions.rates import conditional_counts, total
from rallyhouse.functions.rounds import season
from rallyhouse.functions.sides import has_both_names
from rallyhouse.operators.joins import find_duplicate_candidates
from rallyhouse.plans.cleaning import (
    has_date_and_tournament,
    is_usable,
    parse_points,
    get_usable_points,
)
from rallyhouse.schemas import HEADER_NAMES, MATCH_COLUMNS, RAW_COLUMNS, ZONE_COLUMNS
from rallyhouse.sources.line_archive import is_header


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each archived file's header status and counts of data, blank and malformed lines."""
    line = F.col("line_text")
    fields = F.when(~is_header() & ~is_blank(line), split_fields(line))
    conditions = {
        "blank_lines": ~is_header() & is_blank(line),
        "data_lines": F.isnotnull("fields"),
        "short_lines": F.array_size("fields") < len(RAW_COLUMNS),
        "long_lines": F.array_size("fields") > len(RAW_COLUMNS),
        "repeated_headers": F.get("fields", 0) == HEADER_NAMES["match_id"],
    }
    line_counts = (
        lines.withColumn("fields", fields)
        .groupBy("file_name")
        .agg(*conditional_counts(conditions))
    )
    headers = (
        lines.where(is_header())
        .withColumn("names", parse_header(line))
        .select("file_name", header_status(F.col("names")).alias("header_status"))
    )
    audited = line_counts.join(headers, "file_name", "left").fillna(
        {"header_status": "missing"}
    )
    return audited.select("file_name", "header_status", *conditions)


def audit_match_ids(raw: DataFrame) -> DataFrame:
    """Return each distinct match id with its parsed fields and row count.

    An id is well formed if it has six non-empty fields, including a valid date.
    """
    is_well_formed = (
        F.isnotnull("match_date")
        & (F.col("field_count") == FIELD_COUNT)
        & ~F.array_contains(F.array(*TEXT_FIELDS), "")
    )
    ids = with_id_fields(raw.groupBy("match_id").agg(F.count("*").alias("row_count")))
    return ids.withColumn("well_formed", is_well_formed).select(
        "match_id", "gender", *MATCH_COLUMNS, "field_count", "well_formed", "row_count"
    )


def build_row_funnel(raw: DataFrame) -> DataFrame:
    """Count rows per season that are dropped, are duplicates, lack names or reach the fact table."""
    row_count, usable = F.col("count"), is_usable()
    return (
        parse_points(raw)
        .groupBy(*ZONE_COLUMNS)
        .count()
        .groupBy(season())
        .agg(
            total(row_count).alias("raw_rows"),
            total(F.when(~has_date_and_tournament(), row_count)).alias(
                "missing_key_rows"
            ),
            total(F.when(has_date_and_tournament() & ~usable, row_count)).alias(
                "missing_winner_rows"
            ),
            total(F.when(usable, row_count - 1)).alias("duplicate_rows"),
            F.count_if(usable).alias("cleaned_rows"),
            F.count_if(usable & ~has_both_names()).alias("unnamed_rows"),
            F.count_if(usable & has_both_names()).alias("fact_rows"),
        )
    )


def audit_merged_duplicates(raw: DataFrame) -> DataFrame:
    """Return each cleaned row that had raw duplicates, with distinct counts of dropped columns."""
    dropped_columns = {
        "distinct_ids": "match_id",
        "distinct_tbsets": "tbset",
        "distinct_notes": "notes",
    }
    column_index = F.col("column")
    unpivoted = F.posexplode(F.array(*dropped_columns.values()))
    conditions = {
        name: column_index == index for index, name in enumerate(dropped_columns)
    }
    return (
        find_duplicate_candidates(get_usable_points(raw), ZONE_COLUMNS)
        .select(*ZONE_COLUMNS, unpivoted.alias("column", "value"))
        .groupBy(*ZONE_COLUMNS, column_index, "value")
        .count()
        .groupBy(*ZONE_COLUMNS)
        .agg(
            total(F.when(column_index == 0, F.col("count"))).alias("copies"),
            *conditional_counts(conditions)
        )
        .where(F.col("copies") > 1)
        .withColumn("exact_copies", F.greatest(*dropped_columns) == 1)
    )
