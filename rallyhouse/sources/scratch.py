"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rallyhouse.session import is_local, parquet_codec
from rallyhouse.sources.storage import ManagedFolder, join

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be unset only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="rallyhouse-")).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for lazily read results. It is deleted when the application exits."""
    scratch_dir = ManagedFolder(spark, get_checkpoint_root(spark), label)
    scratch_dir.remove_on_exit()
    return join(scratch_dir.path, label)


def side_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a side output path under `output_dir`, falling back to a scratch path."""
    path = join(output_dir, name) if output_dir else new_scratch_path(spark, name)
    log.info("writing %s to %s", name, path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory and delete it when the context exits."""
    temp_dir = ManagedFolder(spark, get_checkpoint_root(spark), label)
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def write_and_reload(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet directory and reload them, in session `reader` if given."""
    rows.write.parquet(path, compression=parquet_codec(rows.sparkSession))
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute and store `rows` once, truncating lineage and giving the planner an accurate size."""
    return write_and_reload(rows, new_scratch_path(rows.sparkSession, "table"), reader)


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the stored data when the context exits."""
    with temporary_folder(rows.sparkSession, "table") as temp_dir:
        yield write_and_reload(rows, join(temp_dir, "rows"), reader)
