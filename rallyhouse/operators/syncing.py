"""Sync a partitioned table with a DataFrame by rewriting only the partitions that differ."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.keys import row_hash
from rallyhouse.sources.parquet_table import ParquetTable, Partition


def find_stale_partitions(table: ParquetTable, source_df: DataFrame) -> list[Partition]:
    """Return the partitions where the table differs from `source_df`, counting duplicates.

    Source row hashes are subtracted from the sum of the table's row hashes, so only one partial
    sum per task and partition is shuffled.
    """
    checksum = row_hash(table.schema.names).cast("decimal(20,0)")
    stored = table.read().select(*table.partition_by, checksum.alias("checksum"))
    expected = source_df.select(*table.partition_by, (-checksum).alias("checksum"))
    diffs = (
        stored.unionByName(expected).groupBy(*table.partition_by).agg(F.sum("checksum"))
    )
    return sorted(tuple(partition) for *partition, diff in diffs.collect() if diff)


def sync_table(table: ParquetTable, source_df: DataFrame) -> list[Partition]:
    """Update the table to match `source_df` and return the rewritten partitions."""
    stale = find_stale_partitions(table, source_df)
    table.rewrite(stale, table.gathered(source_df.where(table.within(stale))))
    return stale
