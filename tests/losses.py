"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from rallyhouse.session import SHUFFLE_PARTITIONS, temporary_settings

# Give even small shuffles several partitions, so one can be lost while the others remain.
_MULTI_PARTITION_SETTINGS = {
    SHUFFLE_PARTITIONS: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_PAUSE_SECONDS = 0.004
_TASKS_BETWEEN_KILLS = 7


class FaultInjector:
    """Kills some running tasks and unregisters the first map output of each shuffle."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext._jsc.sc()
        self._outputs = self._context.env().mapOutputTracker()
        self._executor = self._context.env().blockManager().shuffleServerId()
        self._scheduler = self._context.taskScheduler()
        self._spared_until = self._scheduler.nextTaskId()
        self._passed = self._shuffles()
        self.lost_outputs = self.killed_tasks = 0

    def strike(self) -> None:
        """Inject faults at most once per shuffle and skip most tasks, so every job still finishes."""
        for shuffle_id in self._shuffles() - self._passed:
            # Spark may clean up a shuffle at any time.
            with suppress(Py4JJavaError):
                if (
                    not self._outputs.findMissingPartitions(shuffle_id)
                    .get()
                    .contains(0)
                ):
                    self._outputs.unregisterMapOutput(shuffle_id, 0, self._executor)
                    self._passed.add(shuffle_id)
                    self.lost_outputs += 1
        latest_task_id = self._scheduler.nextTaskId() - 1
        if latest_task_id >= self._spared_until and self._context.killTaskAttempt(
            latest_task_id, False, "lost"
        ):
            self._spared_until = latest_task_id + _TASKS_BETWEEN_KILLS
            self.killed_tasks += 1

    def _shuffles(self) -> set[int]:
        return set(
            map(int, self._outputs.shuffleStatuses().keys().mkString(" ").split())
        )


@contextmanager
def losing_work(spark: SparkSession) -> Iterator[FaultInjector]:
    """Inject faults into jobs run inside the block, and assert that at least one took effect."""
    injector = FaultInjector(spark)
    stop_event = threading.Event()

    def inject_until_stopped() -> None:
        while not stop_event.wait(_PAUSE_SECONDS):
            injector.strike()

    with temporary_settings(spark, _MULTI_PARTITION_SETTINGS), ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(inject_until_stopped)
        try:
            yield injector
        finally:
            stop_event.set()
    future.result()
    assert injector.lost_outputs + injector.killed_tasks, "no work was lost"
