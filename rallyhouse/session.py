"""SparkSession helpers. Jobs use the caller's session and leave its configuration unchanged."""

import math
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Loops and streams rerun their plans in separate sessions; this lets them share generated code.
ARTIFACT_SHARING_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}
# Lets a derived session inherit Spark core settings that were set on its parent's builder.
_ALLOW_CORE_SETTINGS = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}

# At the maximum, a task can sort or aggregate its points in a few hundred MB.
# Below the minimum, the task overhead is not worthwhile.
MAX_TASK_ROWS, MIN_TASK_ROWS = 500_000, 20_000

_DEFAULTS = {
    **ARTIFACT_SHARING_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "rallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the launcher (e.g. spark-submit) sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the context and configuration of `spark`, overridden by `settings`."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (*_ALLOW_CORE_SETTINGS.items(), *inherited, *settings.items()):
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a shuffle task count for the given row count that keeps rows per task bounded."""
    min_tasks = shuffle_partitions(spark)
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    ):
        min_tasks = min(
            min_tasks, spark.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS
        )
    return max(1, min_tasks, math.ceil(rows / MAX_TASK_ROWS))


def parquet_codec(spark: SparkSession) -> str:
    """Return the explicitly configured Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
