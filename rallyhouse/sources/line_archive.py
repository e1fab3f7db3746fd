"""Unpack and parse source files archived as a table of (`file_name`, `line_no`, `line_text`)."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.functions.csv_fields import (
    is_blank,
    escape_line_breaks,
    split_fields,
    strict_int,
)
from rallyhouse.schemas import INT, RAW_COLUMNS, RAW_TYPES
from rallyhouse.session import temporary_settings
from rallyhouse.sources.csv_files import VISIBLE_CHARACTER
from rallyhouse.sources.scratch import materialized

LINES_PER_PART = 1_000_000
_RUNS_PER_PART = 4
# Replaces a missing or blank first line so that no data record is treated as the header.
_PLACEHOLDER_HEADER = ","
# Concurrent writers may re-sort a task's rows, losing the line order within a file.
_ONE_WRITER_PER_TASK = {"spark.sql.maxConcurrentOutputFileWriters": "0"}


def is_header() -> Column:
    """Return a predicate that matches the first line of each file."""
    return F.col("line_no") == 1


def unpack_files(lines: DataFrame, output_dir: str, min_parts: int = 1) -> None:
    """Write the archive as CSV files under `output_dir`, which must not exist yet.

    Each record is written under its source file's header. File sizes are heavily skewed, so small
    files with identical headers are combined and large files are split across tasks.
    Line breaks within a record are escaped; the `csv_files` readers restore them.
    """
    spark = lines.sparkSession
    partition_id = _assign_partition(lines, min_parts)
    lines = lines.withColumn("line_text", escape_line_breaks(F.col("line_text")))
    is_valid_header = is_header() & F.col("line_text").rlike(VISIBLE_CHARACTER)
    headers = lines.where(is_valid_header).select(
        "file_name", F.col("line_text").alias("header")
    )
    sort_keys = ("file_name", "line_no")
    is_first_in_bundle = (
        F.row_number().over(Window.partitionBy("bundle").orderBy(*sort_keys)) == 1
    )
    with materialized(headers) as header_lookup, temporary_settings(
        spark, _ONE_WRITER_PER_TASK
    ):
        bundles = (
            lines.where(~is_header())
            .join(header_lookup, "file_name", "left")
            .fillna({"header": _PLACEHOLDER_HEADER})
            .withColumn(
                "bundle",
                F.concat_ws("-", F.hex(partition_id), F.hex(F.xxhash64("header"))),
            )
            .withColumn("header", F.when(is_first_in_bundle, F.col("header")))
            .sortWithinPartitions("bundle", *sort_keys)
            .select("bundle", F.concat_ws("\n", "header", "line_text"))
        )
        bundles.write.option("maxRecordsPerFile", 0).partitionBy("bundle").text(
            output_dir
        )


def _assign_partition(lines: DataFrame, min_parts: int) -> Column:
    """Assign contiguous chunks of each file round-robin to enough partitions to use every core."""
    line_count = lines.count()
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min_parts, num_cores, math.ceil(line_count / LINES_PER_PART))
    chunk_id = F.floor(
        F.col("line_no") / max(1, line_count // (num_partitions * _RUNS_PER_PART))
    )
    return F.pmod(F.hash("file_name") + chunk_id % num_partitions, num_partitions)


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each record into its file name, line number, 14 typed columns and `malformed` flag.

    A record is malformed if it has the wrong number of fields or an invalid integer. Malformed
    records are kept, with nulls for missing or invalid values.
    """
    records = lines.where(~is_header() & ~is_blank(F.col("line_text")))
    fields_df = records.withColumn("fields", split_fields(F.col("line_text"))).select(
        "file_name",
        "line_no",
        *[
            F.nullif(F.get("fields", index), F.lit("")).alias(name)
            for index, name in enumerate(RAW_COLUMNS)
        ],
        (F.array_size("fields") != len(RAW_COLUMNS)).alias("malformed"),
    )
    int_columns = {
        name: strict_int(F.col(name))
        for name, dtype in RAW_TYPES.items()
        if dtype == INT
    }
    parse_errors = [
        F.isnotnull(name) & parsed.isNull() for name, parsed in int_columns.items()
    ]
    return fields_df.withColumns(
        {**int_columns, "malformed": reduce(or_, parse_errors, F.col("malformed"))}
    )
