"""Checkpointing, caching and session tuning for iterative algorithms."""

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rallyhouse.session import SHUFFLE_PARTITIONS, derive_session, shuffle_partitions
from rallyhouse.sources.scratch import materialize, write_and_reload, temporary_folder
from rallyhouse.sources.storage import join

# Hundreds of iterations run sequentially, so parallelise each as soon as it is worth the overhead.
ROWS_PER_PARTITION = 40_000

# Every iteration has the same known size, and the algorithms salt their own hot keys.
# Re-optimising the plan for hundreds of iterations would only add latency.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


class IterationContext:
    """Holds the materialized input `rows` in a session with shuffle partitions sized to them.

    If each iteration processes only one value of `part`, they are sized to the largest such group.
    """

    def __init__(
        self, rows: DataFrame, checkpoint_dir: str, part: Column | None = None
    ):
        self._caller = rows.sparkSession
        self._folder = checkpoint_dir
        self._numbers = itertools.count()
        self._cached = []
        path = self._next_path()
        input_df = write_and_reload(rows, path)
        self.size = rows_per_iteration = input_df.count()
        if part is not None:
            rows_per_iteration = (
                input_df.groupBy(part).count().agg(F.max("count")).first()[0] or 0
            )
        max_partitions = shuffle_partitions(self._caller)
        num_partitions = max(
            1, min(math.ceil(rows_per_iteration / ROWS_PER_PARTITION), max_partitions)
        )
        sizing_conf = {
            SHUFFLE_PARTITIONS: str(num_partitions),
            "spark.sql.codegen.wholeStage": str(self.size > ROWS_PER_PARTITION).lower(),
        }
        session = derive_session(self._caller, _LOOP_SETTINGS | sizing_conf)
        self.rows = session.read.schema(rows.schema).parquet(path)

    def keep(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> DataFrame:
        """Cache `rows` partitioned by `keys`, so that joins on those keys do not reshuffle them.

        Filters on `order` prune most cached batches. Blocks lost to an executor failure are
        recomputed from the materialized input.
        """
        self._cached.append(
            rows.repartition(*keys).sortWithinPartitions(*order, *keys).cache()
        )
        return self._cached[-1]

    def cut(self, state: DataFrame) -> DataFrame:
        """Checkpoint `state` to shared storage to truncate its lineage."""
        return write_and_reload(state, self._next_path())

    def cut_and_measure(
        self, state: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, Any]:
        """Checkpoint `state` and return it with a dict of `metrics` observed in the same pass."""
        observation = Observation()
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        return self.cut(state.observe(observation, *aggregates)), observation.get

    def finish(self, result: DataFrame) -> DataFrame:
        """Materialize `result` in the caller's session so that it outlives this context."""
        return materialize(result, self._caller)

    def release(self) -> None:
        """Unpersist all DataFrames cached by `keep`."""
        while self._cached:
            self._cached.pop().unpersist()

    def _next_path(self) -> str:
        return join(self._folder, f"step-{next(self._numbers)}")


@contextmanager
def loop_over(
    rows: DataFrame, part: Column | None = None
) -> Iterator[IterationContext]:
    """Yield an `IterationContext` and clean up its checkpoints and caches on exit."""
    with temporary_folder(rows.sparkSession, "loop") as checkpoint_dir:
        loop = IterationContext(rows, checkpoint_dir, part)
        try:
            yield loop
        finally:
            loop.release()
