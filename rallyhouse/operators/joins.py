"""Null-safe joins and helpers for joining aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.sources.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`, whose types must match."""
    right_keys = {key: f"_right_{key}" for key in keys}
    # A sort-merge join sorts by its first key. Leading with a hash avoids most comparisons of
    # long strings.
    conditions = [F.xxhash64(*keys) == F.xxhash64(*right_keys.values())]
    conditions += [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to skewed rows on its grouping keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would not be reshuffled, so this discards that partitioning.
    """
    return aggregated_df.hint("rebalance")


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate `keys`, plus rare false positives from hash collisions.

    Counting 8-byte hashes is cheap and filters out most rows before the expensive exact grouping.
    The duplicate hashes are materialized, so Spark knows their size and shuffles `df` only if
    there are too many to broadcast.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().where(F.col("count") > 1).drop("count")
    )
    return hashed.join(materialize(duplicate_hashes), "_hash", "left_semi").drop(
        "_hash"
    )
