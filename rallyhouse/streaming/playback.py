"""Replays stored data into a stream's input directory, for backfills and restart testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rallyhouse.session import (
    ARTIFACT_SHARING_SETTINGS,
    filter_unset_settings,
    temporary_settings,
)
from rallyhouse.sources import storage
from rallyhouse.sources.csv_files import stream_point_files
from rallyhouse.sources.folder_writes import folders_kept_open
from rallyhouse.sources.line_archive import unpack_files
from rallyhouse.sources.scratch import temporary_folder
from rallyhouse.sources.storage import ManagedFolder, join
from rallyhouse.streaming.runner import StreamRun, inbox_reader, read_parquet_stream

DELIVERIES = 3

# Starts a streaming job on the given DataFrame.
Job = Callable[[DataFrame, StreamRun], StreamingQuery]


def replay_table(df: DataFrame, job: Job, num_deliveries: int = DELIVERIES) -> None:
    """Run `job` over `df`, split round-robin so that matches and duplicates span batches."""
    spark = df.sparkSession
    deliveries_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_deliveries
    )

    def stage_files(staging_dir: str) -> None:
        with folders_kept_open(spark):
            deliveries_df.write.parquet(staging_dir, partitionBy="delivery")

    _replay_deliveries(
        spark,
        stage_files,
        lambda input_dir, run: job(
            read_parquet_stream(spark, input_dir, df.schema), run
        ),
        num_deliveries,
    )


def replay_files(
    lines_df: DataFrame, job: Job, num_deliveries: int = DELIVERIES
) -> None:
    """Run `job` over the CSV files of a line archive, split across `num_deliveries` deliveries."""
    spark = lines_df.sparkSession
    _replay_deliveries(
        spark,
        lambda staging_dir: unpack_files(
            lines_df, staging_dir, min_parts=num_deliveries
        ),
        lambda input_dir, run: job(
            stream_point_files(inbox_reader(spark), input_dir), run
        ),
        num_deliveries,
    )


def _replay_deliveries(
    spark: SparkSession,
    stage_files: Callable[[str], None],
    start_query: Callable[[str, StreamRun], StreamingQuery],
    num_deliveries: int,
) -> None:
    """Run the stream to completion once per delivery, resuming from the same checkpoint."""
    with temporary_folder(spark, "playback") as temp_dir:
        staging_dir = join(temp_dir, "waiting")
        input_dir = ManagedFolder(spark, temp_dir, "inbox").path
        run = StreamRun(join(temp_dir, "checkpoint"))
        stage_files(staging_dir)
        parts = storage.list_visible_names(spark, staging_dir)
        for delivery in range(num_deliveries):
            for name in parts[delivery::num_deliveries]:
                storage.publish(
                    spark,
                    join(staging_dir, name),
                    join(input_dir, name.replace("=", "-")),
                )
            with temporary_settings(
                spark, filter_unset_settings(spark, ARTIFACT_SHARING_SETTINGS)
            ):
                start_query(input_dir, run).awaitTermination()
