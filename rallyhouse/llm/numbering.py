"""Cumulative sums and index permutations that need no global sort or materialized ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_SHUFFLE_PASSES = 64


def with_offsets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Add `offset`, the sum of `size_col` over preceding rows with the same non-null `keys`.

    Rows are ordered by `section`, then by `order_by`. Each section is a separate window partition,
    so skewed keys are spread across tasks. `df` is scanned twice.
    """
    section_keys = [*keys, "section"]

    def preceding_sum(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    totals = df.groupBy(*section_keys).agg(F.sum(size_col).alias("offset"))
    section_window = Window.partitionBy(*keys).orderBy("section")
    starts = totals.withColumn("offset", preceding_sum("offset", section_window))
    row_window = Window.partitionBy(*section_keys).orderBy(*order_by)
    return df.join(starts, section_keys).withColumn(
        "offset", F.col("offset") + preceding_sum(size_col, row_window)
    )


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `size` - 1, determined by `seed`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012). Each round pairs up all
    indices and swaps each pair based on a pseudorandom bit, so it is a bijection for any size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_no), size) - position, size)
        should_swap = F.xxhash64(seed, round_no, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_PASSES))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)
