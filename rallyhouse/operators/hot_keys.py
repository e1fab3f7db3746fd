"""Hot key detection and salting for skewed joins and aggregations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rallyhouse.session import shuffle_partitions, task_count
from rallyhouse.sources.scratch import materialize

MAX_KEY_ROWS = 20_000
# A table of this many hot keys takes about 30 MB. Larger tables use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000
# Use more splits than partitions so that hash partitioning distributes them evenly.
_SPLITS_PER_PARTITION = 4
_HASH = "_hot_hash"
_SALT = "_salt"
_SALTS = "_salts"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table. Falsy if there are none.

    `salts` is a materialized table of each hot key's hash and salt count. `pieces` is the number
    of splits across all hot keys. `table_rows` is the total row count, including non-hot keys.
    """

    keys: tuple[str, ...]
    salts: DataFrame
    pieces: int
    table_rows: int

    def __bool__(self) -> bool:
        return self.pieces > 0

    @property
    def join_keys(self) -> list[str]:
        """The columns for joining the outputs of `scattered` and `copied`."""
        return [*self.keys, _SALT] if self else list(self.keys)

    def divided(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with non-hot keys and those with hot keys."""
        return self._looked_up(rows, "left_anti"), self._looked_up(rows, "left_semi")

    def scattered(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Salt each hot-key row using a hash of the `by` columns (all columns by default)."""
        if not self:
            return rows
        salt = F.zeroifnull(F.pmod(F.hash(*(by or rows.columns)), _SALTS))
        return self._looked_up(rows, "left").withColumn(_SALT, salt).drop(_SALTS)

    def copied(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if not self:
            return rows
        salt = F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col(_SALTS) - 1)))
        return self._looked_up(rows, "left").withColumn(_SALT, salt).drop(_SALTS)

    def join(self, skewed: DataFrame, other: DataFrame) -> DataFrame:
        """Inner join on the keys, salting hot keys to distribute their rows across tasks."""
        left = self.scattered(skewed)
        if self:
            # Fix the partition count, since AQE coalesces by input size rather than output size.
            left = left.repartition(
                shuffle_partitions(skewed.sparkSession), *self.join_keys
            )
        return left.join(self.copied(other), self.join_keys).drop(_SALT)

    def in_one_shuffle(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform`, whose groupings must all include the keys, with one shared shuffle.

        Co-locating a key's rows compresses better than shuffling by a finer grouping. Hot keys
        bypass the shared shuffle: for them, each grouping aggregates map-side and shuffles the
        partial results.

        The task count is based on the row count, since compressed size is a poor estimate of
        memory use.
        """
        num_tasks = task_count(rows.sparkSession, self.table_rows)
        if not self:
            return transform(rows.repartition(num_tasks, *self.keys))
        non_hot_df, hot_df = self.divided(rows)
        return transform(non_hot_df.repartition(num_tasks, *self.keys)).unionByName(
            transform(hot_df)
        )

    def _looked_up(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.salts, F.xxhash64(*self.keys) == F.col(_HASH), how).drop(
            _HASH
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], pairing: bool = False, per: Sequence[str] = ()
) -> HotKeys:
    """Detect hot keys by counting rows per hash of `keys`.

    This reads only the grouping columns and shuffles very little data. With `pairing`, a key's
    cost is assumed to be quadratic in its row count. Use `per` when each value of those columns
    is processed separately; a key is then sized by its largest such subgroup.
    """
    load_factor = F.pow("count", 2 if pairing else 1) / MAX_KEY_ROWS
    max_splits = _SPLITS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    hot_stats = Observation()
    counts = rows.groupBy(F.xxhash64(*keys).alias(_HASH), *per).count()
    table_stats = Observation()
    counts = counts.withColumn("rows", F.col("count"))
    if per:
        max_count = F.max("count").alias("count")
        counts = counts.groupBy(_HASH).agg(max_count, F.sum("rows").alias("rows"))
    hot_counts = counts.observe(table_stats, F.sum("rows").alias("rows")).where(
        load_factor > 1
    )
    salts = hot_counts.select(
        _HASH, F.least(F.ceil(load_factor), F.lit(max_splits)).cast("int").alias(_SALTS)
    )
    metrics = F.count("*").alias("keys"), F.sum(_SALTS).alias("pieces")
    salt_lookup = materialize(salts.observe(hot_stats, *metrics))
    if hot_stats.get["keys"] <= MAX_BROADCAST_KEYS:
        salt_lookup = F.broadcast(salt_lookup)
    return HotKeys(
        tuple(keys),
        salt_lookup,
        min(hot_stats.get["pieces"] or 0, max_splits),
        table_stats.get["rows"] or 0,
    )
