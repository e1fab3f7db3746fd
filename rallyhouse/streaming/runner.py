"""Source, trigger and checkpoint configuration for streaming queries."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from rallyhouse.session import (
    SHUFFLE_PARTITIONS,
    is_local,
    filter_unset_settings,
    shuffle_partitions,
    temporary_settings,
)
from rallyhouse.sources import storage

# Limits the size of a micro-batch, and therefore the largest group it can contain.
MAX_BATCH_BYTES = 16 * 2**30

# State never expires, so keep it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def inbox_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with recursive file lookup and a bounded batch size."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, recursiveFileLookup=True
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files that arrive in `input_dir` as a stream."""
    return inbox_reader(spark).schema(schema).parquet(input_dir)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings. Without `interval`, processes available data and stops."""

    checkpoint_path: str
    interval: str | None = None

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the stream. On restart, `process_batch` may get the last batch again."""
        spark = df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        settings = filter_unset_settings(spark, _STATE_SETTINGS)
        if is_local(spark):
            # Each partition commits a state store per batch, so exceeding the cores only adds cost.
            cores = spark.sparkContext.defaultParallelism
            settings[SHUFFLE_PARTITIONS] = str(min(cores, shuffle_partitions(spark)))
        with temporary_settings(spark, settings):
            return writer.start(
                checkpointLocation=storage.join(self.checkpoint_path, "progress")
            )

    def identity(self, spark: SparkSession) -> str:
        """Return a stream id tied to the checkpoint, since a new checkpoint resets batch ids."""
        path = storage.join(self.checkpoint_path, "stream.json")
        if not storage.exists(spark, path):
            storage.write_json_record(spark, path, {"id": uuid.uuid4().hex})
        return storage.read_json_record(spark, path)["id"]
