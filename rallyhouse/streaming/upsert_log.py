"""A keyed table that a stream updates by writing only the rows that changed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rallyhouse.operators.ranking import first_per_group
from rallyhouse.schemas import LONG
from rallyhouse.sources import storage
from rallyhouse.sources.literals import create_literal_table
from rallyhouse.sources.parquet_table import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER

# Every 8th partition compacts the previous 7 batches, every 64th the previous 63, and so on. This
# is part of the storage layout: do not change it for an existing table.
MERGE_EVERY = 8


@dataclass(frozen=True)
class UpsertLog:
    """One Parquet partition `batch=N` per batch. A key's current row has the highest `precedence`.

    Writes are idempotent: a replayed batch overwrites its own partition using the same earlier
    partitions, and readers skip an uncommitted one. Tiered compaction keeps both read and write
    amplification logarithmic in the number of batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    precedence: tuple[str, ...] = ("batch",)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, which must have unique keys."""
        rows = rows.select(*self.schema.names)
        if (first_batch_id := _first_included_batch_id(batch_id)) < batch_id:
            batch_df = rows.withColumn("batch", F.lit(batch_id))
            rows = self._winners(
                batch_df.unionByName(self._read(first_batch_id, batch_id - 1))
            )
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(batch_id), mode="overwrite"
        )

    def current(self, before: int | None = None) -> DataFrame:
        """Return the current row for each key, optionally using only batch ids below `before`."""
        return self._winners(self.versions(before))

    def versions(self, before: int | None = None) -> DataFrame:
        """Return current rows and uncompacted older versions, with their `batch` partition value."""
        return self._read(0, self._last_finished() if before is None else before - 1)

    def _read(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LONG)])
        paths = []
        while last_batch_id >= first_batch_id:
            paths.append(self._folder(last_batch_id))
            last_batch_id = _first_included_batch_id(last_batch_id) - 1
        if not paths:
            return create_literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        order = [F.desc_nulls_last(name) for name in self.precedence]
        return first_per_group(versions_df, self.keys, order).drop("batch")

    def _last_finished(self) -> int:
        names = storage.list_visible_names(self.spark, self.path)
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ]
        for batch_id in sorted(batch_ids, reverse=True):
            if storage.exists(
                self.spark, storage.join(self._folder(batch_id), SUCCESS_MARKER)
            ):
                return batch_id
        return -1

    def _folder(self, batch_id: int) -> str:
        return storage.join(self.path, f"batch={batch_id}")


def _first_included_batch_id(batch_id: int) -> int:
    """Return the id of the earliest batch included in this batch's partition."""
    num_batches = 1
    while (batch_id + 1) % (num_batches * MERGE_EVERY) == 0:
        num_batches *= MERGE_EVERY
    return batch_id + 1 - num_batches
