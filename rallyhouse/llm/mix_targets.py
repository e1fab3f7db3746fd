"""Compute per-source token targets from source weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.numbering import with_offsets
from rallyhouse.sources.scratch import materialize


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each source a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranged = sources.repartitionByRange(F.col("source").asc_nulls_last())
    columns = {
        "section": F.spark_partition_id(),
        "unnamed": F.isnull("source"),
        "one": F.lit(1),
    }
    ranked = with_offsets(
        materialize(ranged.withColumns(columns)), [], ["unnamed", "source"], "one"
    )
    weight = F.lit([float(weight) for weight in cycle])[F.col("offset") % len(cycle)]
    return ranked.select(F.col("source").alias(source_col), weight.alias("weight"))


def with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's token `target`, based on its materialized `weight` and `source_size`.

    Allocates `budget` times the total size in proportion to weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed until no target exceeds
    its cap. If every weighted source is capped, the remaining budget is left unused.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining = F.col("source_size") * float(budget) - F.when(
            is_capped, cap
        ).otherwise(0)
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        next_scale = sources.agg(
            F.try_divide(F.sum(remaining), uncapped_weight)
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale
