"""Near-duplicate detection for embeddings, using an exact range join within each label."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.clusters import with_component_roots
from rallyhouse.llm.range_join import BLOCK_ROWS, range_join
from rallyhouse.sources.scratch import materialize


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster similar embeddings and return each row's id, `n_links`, `component_id` and `kept`.

    Two rows are linked if their labels are equal and their cosine similarity, in double precision,
    is at least `threshold`. Without `label_col`, all rows are compared. `component_id` is the
    smallest id in the connected component, and rows with that id are kept. A null id is never kept.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null
    or non-finite element. Vectors of different lengths are never linked. Duplicate rows are all
    returned and are linked to each other; identical vectors are deduplicated before the join, so
    they add no cost to it. Other columns are ignored, and empty input gives an empty result.
    `block_rows` limits memory per task and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    embeddings = df.select(id_col, label_col or F.lit(0), vector_col).toDF(
        "id", "label", "vector"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    valid = embeddings.where(is_valid)
    invalid = embeddings.where(~is_valid.eqNullSafe(True))
    aggregations = F.count("*").alias("copies"), F.min("id").alias("id")
    distinct_vectors = valid.groupBy("label", "vector").agg(*aggregations)
    points = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )

    clustered = materialize(
        _assign_components(
            points, materialize(range_join(points, threshold, block_rows))
        )
    )
    result_cols = ("id", "n_links", "leader")
    unique_rows = clustered.where(F.col("copies") == 1).select(*result_cols)
    # Only duplicated vectors need joining back to their rows. Materialize so their size is known.
    duplicate_vectors = points.where(F.col("copies") > 1).join(clustered, "node")
    duplicate_vectors = materialize(
        duplicate_vectors.select("label", "vector", "n_links", "leader")
    )
    duplicate_rows = valid.join(duplicate_vectors, ["label", "vector"]).select(
        *result_cols
    )
    invalid_rows = invalid.select("id", F.lit(0).cast("long"), "id")
    is_kept = F.coalesce(F.col("id") == F.col("leader"), F.lit(False))
    all_rows = unique_rows.union(duplicate_rows).union(invalid_rows)
    return all_rows.select("*", is_kept).toDF(id_col, "n_links", "component_id", "kept")


def _assign_components(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each point, without its vector, with `n_links` and its component's id as `leader`."""
    edges = (
        matches.where(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = points.select("node", "id", "copies", F.col("id").alias("leader"))
    clustered = with_component_roots(nodes, edges).join(degrees, "node", "left")
    return clustered.withColumn(
        "n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    )
