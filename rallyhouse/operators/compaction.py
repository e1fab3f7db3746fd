"""Small-file compaction for partitioned tables."""

import logging
import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.session import temporary_settings
from rallyhouse.sources.parquet_table import ParquetTable, Partition

log = logging.getLogger(__name__)

MAX_FILE_ROWS = 1_000_000
# Spark would otherwise run a union of single-task scans as one task.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def get_partition_file_stats(table: ParquetTable) -> DataFrame:
    """Return one row per partition with its `rows`, `files`, `bytes` and `largest_file_rows`."""
    files = table.read().select(
        *table.partition_by, "_metadata.file_name", "_metadata.file_size"
    )
    return (
        files.groupBy(*files.columns)
        .count()
        .groupBy(*table.partition_by)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.max("count").alias("largest_file_rows"),
        )
    )


def compact(table: ParquetTable, max_file_rows: int = MAX_FILE_ROWS) -> list[Partition]:
    """Rewrite partitions that have an oversized file or at least twice the files they need.

    Returns the rewritten partitions; all others are left untouched. Row counts are validated
    before a partition is replaced. If a run is interrupted, rerunning completes the compaction.
    """
    if max_file_rows < 1:
        raise ValueError("max_file_rows must be positive")
    table.recover()
    is_fragmented = F.col("files") >= 2 * F.ceil(F.col("rows") / max_file_rows)
    to_compact = get_partition_file_stats(table).where(
        is_fragmented | (F.col("largest_file_rows") > max_file_rows)
    )
    row_counts = {
        tuple(key): n
        for *key, n in to_compact.select(*table.partition_by, "rows").collect()
    }
    df = _coalesce_partition_scans(table, row_counts, max_file_rows)
    with temporary_settings(table.spark, _DISABLE_UNION_PARTITIONING_CONF):
        table.rewrite(
            row_counts.keys(), df, expected_rows=row_counts, max_file_rows=max_file_rows
        )
    log.info("compacted %d partitions of %s", len(row_counts), table.path)
    return sorted(row_counts)


def _coalesce_partition_scans(
    table: ParquetTable, row_counts: Mapping[Partition, int], max_file_rows: int
) -> DataFrame:
    """Coalesce each partition's scan separately, which avoids a shuffle and preserves row order."""
    df = table.read()
    coalesced_scans = [
        df.where(table.within([partition])).coalesce(
            math.ceil(row_count / max_file_rows)
        )
        for partition, row_count in row_counts.items()
    ]
    return reduce(DataFrame.unionByName, coalesced_scans, df.limit(0))
