"""Counters computed directly from raw files, read as strings and before any cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.functions.match_ids import extract_year
from rallyhouse.functions.rates import total, column_totals
from rallyhouse.functions.sides import has_both_names
from rallyhouse.metrics.counters import (
    CODE_COUNTERS,
    count_points,
    counter_conditions,
    pad_years,
)
from rallyhouse.metrics.report import REPORT_YEARS
from rallyhouse.plans.cleaning import is_usable, parse_points
from rallyhouse.schemas import ZONE_COLUMNS
from rallyhouse.sources.csv_files import read_file_headers, read_by_header
from rallyhouse.sources.scratch import materialize

RAW_COUNTERS = (*CODE_COUNTERS, "approaches_player1")
TEXT_COLUMNS = ("match_id", "first_srv", "second_srv", "pt_winner")


def read_raw_points(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the files at `path`, resolving each file's columns from its own header."""
    headers = materialize(read_file_headers(spark, path))
    return parse_text_records(read_by_header(spark, path, headers, TEXT_COLUMNS))


def parse_text_records(records: DataFrame) -> DataFrame:
    """Derive `year` from the match ID prefix and parse `pt_winner` as an integer."""
    winner = F.regexp_extract("pt_winner", r"\A *0*([12]) *\z", 1).try_cast("int")
    return records.withColumns(
        {"year": extract_year(F.col("match_id")), "pt_winner": winner}
    )


def count_by_year(
    points: DataFrame,
    years: Sequence[int] = REPORT_YEARS,
    counters: Sequence[str] = RAW_COUNTERS,
) -> DataFrame:
    """Count `parse_text_records` output, including duplicates, with one row per requested year."""
    counts = count_points(
        points.where(F.col("year").isin(list(years))), ["year"], counters
    )
    return pad_years(counts, years).groupBy("year").agg(*column_totals(counters))


def build_counter_funnel(raw_df: DataFrame) -> DataFrame:
    """Reconcile raw file counts with fact table counts, per year and counter.

    `raw_count` breaks down into rows dropped by cleaning, duplicates, points missing a player
    name, and `fact_count`.
    """
    matched_counters = F.array(
        *[F.when(condition, name) for name, condition in counter_conditions().items()]
    )
    row_count = F.col("count")
    return (
        parse_points(raw_df)
        .groupBy(extract_year(F.col("match_id")).alias("year"), *ZONE_COLUMNS)
        .count()
        .withColumn("counter", F.explode(matched_counters))
        .where(F.isnotnull("year") & F.isnotnull("counter"))
        .groupBy("year", "counter")
        .agg(
            total(row_count).alias("raw_count"),
            total(F.when(~is_usable(), row_count)).alias("dropped"),
            total(F.when(is_usable(), row_count - 1)).alias("repeats"),
            F.count_if(is_usable() & ~has_both_names()).alias("unnamed"),
            F.count_if(is_usable() & has_both_names()).alias("fact_count"),
        )
    )
