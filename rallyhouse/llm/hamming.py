"""Meet-in-the-middle search for 64-bit fingerprints within a small Hamming distance.

Two fingerprints are within a given distance only if their Hamming balls of half that radius share
a variant. Each fingerprint therefore emits every variant in its ball, and equal variants are
grouped.

At distance 4 a ball has 2,081 variants, too many to shuffle individually. Variants are partitioned
by their low bits, their *cell*, and one row represents all variants of a fingerprint in one cell.
The task processing the cell expands and sorts them. An oversized cell, such as one containing a
large group of near duplicates, is split on additional bits until it fits.
"""

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.clusters import merge_roots
from rallyhouse.session import shuffle_partitions
from rallyhouse.sources.scratch import materialize

BITS = 64
MAX_CELL_VARIANTS = 2_000_000
# Initial cells are smaller than the limit by this factor, so only skewed cells need splitting.
_HEADROOM = 3
_SPLIT_BITS = 16


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_cell_variants: int = MAX_CELL_VARIANTS,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct, materialized `fingerprint` values.

    Each edge represents a path of verified pairs. The edges give the same connected components as
    all pairs within `max_distance` bits. `max_cell_variants` limits memory per task and does not
    affect the components.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    radius = math.ceil(max_distance / 2)
    ball = _hamming_ball(BITS, radius)

    def find_edges(cell: pa.Table) -> pa.Table:
        return _find_cell_edges(cell, ball, max_distance)

    cells = _assign_cells(fingerprints, radius, max_cell_variants)
    # Fix the partition count, or Spark would coalesce by input rows rather than expanded variants.
    repartitioned = cells.repartition(
        shuffle_partitions(cells.sparkSession), "depth", "cell"
    )
    return (
        repartitioned.groupBy("depth", "cell")
        .applyInArrow(find_edges, "a long, b long")
        .distinct()
    )


def _hamming_ball(num_bits: int, radius: int) -> np.ndarray:
    """Return all masks with up to `radius` of the lowest `num_bits` set, ordered by popcount."""
    bit_sets = (
        bits
        for size in range(radius + 1)
        for bits in combinations(range(num_bits), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


def _hamming_ball_size(num_bits: int, radius: int) -> Column:
    """Return, for each row, the number of ways to flip at most `spare` of `num_bits` bits."""
    sizes = np.cumsum([math.comb(num_bits, size) for size in range(radius + 1)])
    return F.lit(sizes)[F.col("spare")]


def _assign_cells(
    fingerprints: DataFrame, radius: int, max_cell_variants: int
) -> DataFrame:
    """Map each `fingerprint` to every reachable `cell` of `depth` bits, with `spare` flips left."""
    num_variants = fingerprints.count() * sum(
        math.comb(BITS, size) for size in range(radius + 1)
    )
    depth = min((num_variants * _HEADROOM // max_cell_variants).bit_length(), BITS)
    root_cell = fingerprints.withColumns(
        {"cell": F.lit(0).cast("long"), "spare": F.lit(radius)}
    )
    cells = _split(root_cell, 0, depth, radius)
    completed = []
    while depth < BITS:
        cell_sizes = cells.groupBy("cell").agg(
            F.sum(_hamming_ball_size(BITS - depth, radius)).alias("load")
        )
        oversized = materialize(
            cell_sizes.where(F.col("load") > max_cell_variants).select("cell")
        )
        if oversized.isEmpty():
            break
        completed.append(cells.join(oversized, "cell", "left_anti"))
        next_depth = min(depth + _SPLIT_BITS, BITS)
        cells = _split(
            materialize(cells.join(oversized, "cell", "left_semi")),
            depth,
            next_depth,
            radius,
        )
        depth = next_depth
    return reduce(DataFrame.unionByName, completed, cells)


def _split(cells: DataFrame, depth: int, next_depth: int, radius: int) -> DataFrame:
    flip_masks = (_hamming_ball(next_depth - depth, radius) << np.uint64(depth)).view(
        np.int64
    )
    added_bits = np.uint64((1 << next_depth) - (1 << depth)).view(np.int64)
    allowed_masks = F.slice(
        F.lit(flip_masks), 1, _hamming_ball_size(next_depth - depth, radius).cast("int")
    )
    flipped = (
        F.col("fingerprint").bitwiseAND(F.lit(added_bits)).bitwiseXOR(F.col("flip"))
    )
    return cells.withColumn("flip", F.explode(allowed_masks)).select(
        "fingerprint",
        F.lit(next_depth).alias("depth"),
        F.col("cell").bitwiseOR(flipped).alias("cell"),
        (F.col("spare") - F.bit_count("flip")).alias("spare"),
    )


def _find_cell_edges(cell: pa.Table, ball: np.ndarray, max_distance: int) -> pa.Table:
    """Link fingerprints that share a variant to the one nearest that variant, rather than pairwise.

    This preserves connectivity: two matching fingerprints share a variant within
    `max_distance // 2` of one of them. The fingerprint nearest that variant is at least as close to
    it, and is therefore within `max_distance` of both.
    """
    cell = cell.sort_by("fingerprint")
    members = cell["fingerprint"].to_numpy()
    fingerprints = members.view(np.uint64)
    variants, source_indices = _generate_variants(cell, fingerprints, ball)
    order = np.argsort(variants)
    is_duplicate = np.diff(variants[order]) == 0
    shared = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    distances = np.bitwise_count(
        variants[shared] ^ fingerprints[source_indices[shared]]
    )
    shared = shared[np.lexsort((shared, distances))]
    _, first_indices, inverse = np.unique(
        variants[shared], return_index=True, return_inverse=True
    )
    candidates = source_indices[shared]
    nearest = candidates[first_indices][inverse]
    is_match = (
        np.bitwise_count(fingerprints[nearest] ^ fingerprints[candidates])
        <= max_distance
    )
    roots = members[
        merge_roots(np.arange(len(members)), nearest[is_match], candidates[is_match])
    ]
    return pa.table({"a": roots, "b": members}).filter(roots != members)


def _generate_variants(
    cell: pa.Table, fingerprints: np.ndarray, ball: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return all variants in a cell and the index of each variant's source fingerprint."""
    cell_mask = np.uint64((1 << cell["depth"][0].as_py()) - 1)
    base_variants = fingerprints & ~cell_mask | cell["cell"].to_numpy().view(np.uint64)
    flip_masks = ball[ball & cell_mask == 0]
    remaining_flips = cell["spare"].to_numpy()
    variants, source_indices = [], []
    for max_flips in np.unique(remaining_flips):
        rows = np.flatnonzero(remaining_flips == max_flips)
        allowed_masks = flip_masks[np.bitwise_count(flip_masks) <= max_flips]
        variants.append(
            np.bitwise_xor.outer(base_variants[rows], allowed_masks).ravel()
        )
        source_indices.append(rows.astype(np.int32).repeat(len(allowed_masks)))
    return np.concatenate(variants), np.concatenate(source_indices)
