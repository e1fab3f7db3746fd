"""Approximate nearest neighbour search with a proven error bound and no all-pairs comparison."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.keys import uniform_hash
from rallyhouse.operators.cells import CellTree, search_cell
from rallyhouse.operators.ranking import top_n_per_group
from rallyhouse.schemas import DOUBLE, INT, schema_of
from rallyhouse.sources.literals import create_literal_table
from rallyhouse.sources.scratch import materialize

# Approximation factor: a result is at most this many times as far as the true neighbour of
# the same rank.
SLACK = 1.1
# Approximate number of candidates (per shard) and queries (per lane) a task compares at a time.
SHARD_ROWS, LANE_ROWS = 4_096, 65_536
# Limit the size of the tree, which is sent to every task, and of the sample used to fit it.
MAX_DEPTH, SAMPLE_PER_CELL = 14, 16


def find_nearest_neighbours(
    points: DataFrame, count: int, slack: float = SLACK
) -> DataFrame:
    """Return each `id`'s `count` nearest neighbours by `vector`: `place`, `neighbour`, `distance`.

    The space is partitioned into cells with similar point counts. Each point searches its own
    cell first, then probes only the cells that could contain a point `slack` times closer than
    its current results. A slack of 1 makes the search exact. To bound each task's input, large
    cells are split into shards and frequently probed cells are replicated across query
    buckets (lanes).
    """
    points = materialize(points.select("id", "vector"))
    size = points.count()
    id_type = points.schema["id"].dataType
    if not size:
        schema = schema_of(id=id_type, place=INT, neighbour=id_type, distance=DOUBLE)
        return create_literal_table(points.sparkSession, [], schema)
    tree = _fit_tree(points, size)

    @F.pandas_udf("int")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.home_cells(np.stack(vectors)))

    @F.pandas_udf("array<int>")
    def find_nearby_cells(vectors: pd.Series, radii: pd.Series) -> pd.Series:
        return pd.Series(tree.cells_within(np.stack(vectors), radii.to_numpy()))

    assigned = materialize(points.withColumn("cell", assign_cell("vector")))
    shard_counts = _count_splits_per_cell(assigned, "shards", SHARD_ROWS)
    sharded = assigned.join(shard_counts, "cell").withColumn(
        "shard", F.pmod(F.xxhash64("id"), "shards")
    )
    sharded = sharded.drop("shards")
    local_matches = materialize(
        _search_cells(sharded, sharded, ["cell", "shard"], count)
    )

    search_radius = F.when(F.count("*") == count, F.max("distance") / slack).alias(
        "reach"
    )
    probes = materialize(
        sharded.join(local_matches.groupBy("id").agg(search_radius), "id", "left")
        .fillna({"reach": math.inf})
        .where(F.col("reach") > 0)
        .withColumn("home", F.struct("cell", "shard"))
        .select(
            "id",
            "vector",
            "home",
            F.explode(find_nearby_cells("vector", "reach")).alias("cell"),
        )
    )
    matches = local_matches.unionByName(
        _search_other_cells(probes, sharded, shard_counts, count)
    )
    nearest = top_n_per_group(matches, ["id"], ["distance", "neighbour"], count)
    return nearest.select("id", "place", "neighbour", "distance")


def _fit_tree(points: DataFrame, size: int) -> CellTree:
    # Balance the number of probes (small cells) against the number of comparisons (large cells).
    rows_per_cell = min(8 * math.sqrt(size), SHARD_ROWS)
    depth = max(0, min(math.ceil(math.log2(size / rows_per_cell)), MAX_DEPTH))
    sample_size = SAMPLE_PER_CELL * 2**depth
    id_hash = uniform_hash(["id"])
    # Without the filter, every task would send up to `sample_size` rows.
    sample = (
        points.where(id_hash < 4 * sample_size / size)
        .orderBy(id_hash, "id")
        .take(sample_size)
    )
    return CellTree.fit(np.array([row.vector for row in sample]), depth)


def _count_splits_per_cell(
    rows: DataFrame, name: str, rows_per_split: int
) -> DataFrame:
    """Return the split count per cell. Tree depth bounds the result, so it is safe to broadcast."""
    return F.broadcast(
        rows.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_split).alias(name))
    )


def _search_other_cells(
    probes: DataFrame, candidates: DataFrame, shard_counts: DataFrame, count: int
) -> DataFrame:
    lane_counts = _count_splits_per_cell(probes, "lanes", LANE_ROWS)
    queries = (
        probes.join(shard_counts, "cell")
        .join(lane_counts, "cell")
        .withColumn("lane", F.pmod(F.hash("id"), "lanes"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .where(F.col("home") != F.struct("cell", "shard"))
    )
    lane_ids = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    replicated_candidates = candidates.join(lane_counts, "cell").withColumn(
        "lane", lane_ids
    )
    return _search_cells(
        queries, replicated_candidates, ["cell", "shard", "lane"], count
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, keys: list[str], count: int
) -> DataFrame:
    id_type = candidates.schema["id"].dataType
    columns = (*keys, "id", "vector")
    left, right = (df.select(*columns).toDF(*columns) for df in (queries, candidates))
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInPandas(
        lambda queries_pdf, candidates_pdf: search_cell(
            queries_pdf, candidates_pdf, count
        ),
        schema_of(id=id_type, neighbour=id_type, distance=DOUBLE),
    )
