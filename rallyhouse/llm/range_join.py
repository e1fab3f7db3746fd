"""Exact cosine range join using pivots and the triangle inequality (Wang et al., KDD 2013).

Unit vectors with cosine similarity of at least t lie within r = sqrt(2 - 2t) of each other. Each
vector's home cell is that of its nearest pivot. A neighbour of x can belong to pivot p only if x
is at most 2r farther from p than from its own pivot, and at most r from the hyperplane bisecting
the two. x probes only those candidate cells numbered at or above its home cell, so every pair is
compared exactly once. Cells are then joined independently.

Small cells reduce comparisons but increase replication, so cells are grouped into bundles (Lu et
al., VLDB 2012): a vector is shuffled once per bundle, with a bitmask of the cells it probes there.

Large bundles are split into blocks, and each pair of blocks (a tile) is a task of bounded size.
Instead of pairs, tasks emit each vector's neighbour count and one edge that preserves connectivity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallyhouse.llm.clusters import merge_roots
from rallyhouse.llm.frames import uniform_hash
from rallyhouse.session import shuffle_partitions
from rallyhouse.sources.scratch import materialize

BLOCK_ROWS = 32_768
# Cap on vector components per block, so blocks of high-dimensional vectors have fewer rows.
_BLOCK_COMPONENTS = 1 << 22
# A bundle has one cell per bit of a long, and its home rows should fill this fraction of a block.
_CELLS_PER_BUNDLE = 64
_BUNDLE_FILL_FACTOR = 0.75
_MIN_CELL_ROWS = 8
_MAX_PIVOTS = 8192
_STRIP_ROWS = 128
# Prevents rounding error from pruning a cell that a vector should probe.
_TOLERANCE = 1e-6
_POINT_COLUMNS = ("space", "node", "copies", "vector")
_ASSIGNMENT_SCHEMA = "home int, visits array<struct<bundle: int, cells: long>>"


def range_join(
    points: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Self-join materialized `points` on `label`, dimension and cosine similarity >= `threshold`.

    Each point has a unique `node`, a finite, non-zero `vector`, and represents `copies` rows. The
    result may have several rows per matched `node`: their `links` sum to its number of matching
    rows, and their `root` edges give the same connected components as the full edge list.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be at least 1")

    def join_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold)

    assignments = materialize(
        _assign_cells(points, math.sqrt(2 - 2 * threshold), block_rows)
    )
    keys = ["space", "bundle", "left", "right"]
    # Fix the partition count, as Spark would coalesce by input size rather than by pair count.
    tiles = _assign_tiles(assignments).repartition(
        shuffle_partitions(points.sparkSession), *keys
    )
    return tiles.groupBy(*keys).applyInArrow(
        join_tile, "node long, links long, root long"
    )


def _assign_cells(points: DataFrame, radius: float, block_rows: int) -> DataFrame:
    """Assign each point a `home` cell and the cells to probe (`visits`), including its home.

    Label and dimension determine a point's `space` and its block capacity in rows (`room`).
    """

    def assign_chunk(members: pa.Table, pivots: pa.Table) -> pa.Table:
        home_cells, probes = _compute_cell_assignments(
            members["vector"], pivots.sort_by("cell")["at"], radius
        )
        assigned = members.drop_columns("chunk").append_column("home", home_cells)
        return assigned.append_column("visits", probes)

    with_length = points.withColumn("length", F.size("vector"))
    spaces = with_length.groupBy("label", "length").agg(
        F.min("node").alias("space"),
        F.count("*").alias("size"),
        F.least(F.ceil(_BLOCK_COMPONENTS / F.col("length")), F.lit(block_rows)).alias(
            "room"
        ),
    )
    with_space = with_length.join(materialize(spaces), ["label", "length"])
    with_space = with_space.withColumn("chunks", F.ceil(F.col("size") / F.col("room")))
    members = with_space.select(
        *_POINT_COLUMNS, "room", F.pmod(F.xxhash64("node"), "chunks").alias("chunk")
    )
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    pivots = _select_pivots(with_space).select("space", chunk_ids, "cell", "vector")
    pivots = pivots.toDF("of", "for", "cell", "at")
    cogrouped = members.groupBy("space", "chunk").cogroup(pivots.groupBy("of", "for"))
    schema = StructType(
        [*members.drop("chunk").schema, *StructType.fromDDL(_ASSIGNMENT_SCHEMA)]
    )
    return cogrouped.applyInArrow(assign_chunk, schema.toNullable())


def _select_pivots(points: DataFrame) -> DataFrame:
    """Sample at least one pivot per space and give each a `cell` number.

    Pivots are replicated to every chunk of their space, so they are capped at about one block.
    """
    size = F.col("size")
    block_capacity = F.col("room")
    num_pivots = F.least(
        _CELLS_PER_BUNDLE * F.ceil(size / block_capacity / _BUNDLE_FILL_FACTOR),
        F.ceil(size / _MIN_CELL_ROWS),
        F.greatest(block_capacity, F.lit(_CELLS_PER_BUNDLE)),
        F.lit(_MAX_PIVOTS),
    )
    # Sample first, so each window partition sorts only about twice as many rows as it has pivots.
    sampled = points.where(
        (uniform_hash("vector") * size < 2 * num_pivots)
        | (F.col("node") == F.col("space"))
    )
    cell = (
        F.row_number().over(
            Window.partitionBy("space").orderBy(uniform_hash("vector"), "node")
        )
        - 1
    )
    return sampled.withColumn("cell", cell).where(F.col("cell") < num_pivots)


def _compute_cell_assignments(
    vectors: pa.ChunkedArray, pivots: pa.ChunkedArray, radius: float
) -> tuple[pa.Array, pa.Array]:
    unit_vectors = _to_unit_vectors(_scale_vectors(vectors))
    unit_pivots = _to_unit_vectors(_scale_vectors(pivots))
    home_cells = np.zeros(len(unit_vectors), np.int32)
    masks = np.zeros(
        (len(unit_vectors), math.ceil(len(unit_pivots) / _CELLS_PER_BUNDLE)), "<i8"
    )
    for start in range(0, len(unit_vectors), _STRIP_ROWS):
        batch = slice(start, start + _STRIP_ROWS)
        home_cells[batch], is_candidate = _find_candidate_cells(
            unit_vectors[batch], unit_pivots, radius
        )
        packed = np.packbits(is_candidate, axis=1, bitorder="little")
        masks.view(np.uint8)[batch, : packed.shape[1]] = packed
    rows, bundles = np.nonzero(masks)
    fields = {"bundle": bundles.astype(np.int32), "cells": masks[rows, bundles]}
    offsets = np.searchsorted(rows, np.arange(len(unit_vectors) + 1))
    probes = pa.ListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
    return pa.array(home_cells), probes


def _find_candidate_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a boolean mask of the cells it must probe."""
    cosines = unit_vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1, keepdims=True)
    in_triangle_bound = (
        _cosine_to_euclidean(cosines)
        <= _cosine_to_euclidean(max_cosines) + 2 * radius + _TOLERANCE
    )
    in_plane_bound = (
        max_cosines - cosines
        <= radius * _cosine_to_euclidean(pivots[home_cells] @ pivots.T) + _TOLERANCE
    )
    return home_cells, in_triangle_bound & in_plane_bound & (
        np.arange(len(pivots)) >= home_cells[:, None]
    )


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate each point to its tiles in each bundle, with `home` relative to the bundle start.

    A tile's `left` block holds points whose home cell is in the bundle. Its `right` block is the
    same block, a later one, or a block of points that only probe the bundle.
    """
    bundle_points = assignments.select(
        *_POINT_COLUMNS, "room", "home", F.inline("visits")
    )
    bundle_points = bundle_points.withColumn(
        "home", F.col("home") - _CELLS_PER_BUNDLE * F.col("bundle")
    )
    is_home_bundle = F.col("home") >= 0
    block_counts = bundle_points.groupBy("space", "bundle").agg(
        F.ceil(F.count_if(is_home_bundle) / F.max("room")).alias("resident"),
        F.ceil(F.count_if(~is_home_bundle) / F.max("room")).alias("visiting"),
    )
    home_blocks = F.col("resident")
    probe_blocks = F.col("visiting")
    block = F.col("block")
    row_hash = F.xxhash64("bundle", "node")
    block_id = F.when(is_home_bundle, F.pmod(row_hash, home_blocks)).otherwise(
        home_blocks + F.pmod(row_hash, probe_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), home_blocks + F.when(is_home_bundle, probe_blocks).otherwise(0) - 1
    )
    with_counts = bundle_points.join(
        materialize(block_counts.where(home_blocks > 0)), ["space", "bundle"]
    )
    paired = with_counts.withColumn("block", block_id).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile_keys = F.least(block, "partner").alias("left"), F.greatest(
        block, "partner"
    ).alias("right")
    return paired.select(
        *_POINT_COLUMNS, "bundle", "home", "cells", *tile_keys, "block"
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by([("home", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _scale_vectors(tile["vector"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for home_idx, probe_idx in _prefilter_candidates(
        _iter_cell_indices(tile), _to_unit_vectors(vectors), threshold
    ):
        norm_products = np.sqrt(
            np.outer(squared_norms[home_idx], squared_norms[probe_idx])
        )
        is_edge = vectors[home_idx] @ vectors[probe_idx].T / norm_products >= threshold
        is_edge &= probe_idx < home_idx[:, None]
        degrees[home_idx] += is_edge @ copies[probe_idx]
        degrees[probe_idx] += copies[home_idx] @ is_edge
        rows, columns = np.nonzero(
            is_edge & (roots[home_idx, None] != roots[probe_idx])
        )
        roots = merge_roots(roots, home_idx[rows], probe_idx[columns])
    return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def _iter_cell_indices(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per cell, the indices of one block's home rows and the other block's probe rows."""
    home_cells, cell_masks, blocks = (
        tile[name].to_numpy() for name in ("home", "cells", "block")
    )
    left = tile["left"][0].as_py()
    right = tile["right"][0].as_py()
    for home_block, probe_block in {(left, right), (right, left)}:
        is_home_row = (blocks == home_block) & (home_cells >= 0)
        is_probe_row = blocks == probe_block
        for cell in np.unique(home_cells[is_home_row]):
            probes_cell = (cell_masks >> cell & 1) == 1
            yield np.flatnonzero(is_home_row & (home_cells == cell)), np.flatnonzero(
                is_probe_row & probes_cell
            )


def _prefilter_candidates(
    cell_indices: Iterator[tuple[np.ndarray, np.ndarray]],
    unit_vectors: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of home row indices, each with the earlier probe rows that may match it.

    Single precision prunes non-matches faster. The margin exceeds its worst-case rounding error.
    """
    vectors_f32 = unit_vectors.astype(np.float32)
    min_cosine = threshold - (vectors_f32.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    for home_idx, probe_idx in cell_indices:
        probe_vectors = vectors_f32[probe_idx]
        for start in range(0, len(home_idx), _STRIP_ROWS):
            batch = home_idx[start : start + _STRIP_ROWS]
            cosines = (
                vectors_f32[batch]
                @ probe_vectors[: np.searchsorted(probe_idx, batch[-1])].T
            )
            if len(candidates := np.flatnonzero(cosines.max(axis=0) >= min_cosine)):
                yield batch, probe_idx[candidates]


def _scale_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two so squaring cannot overflow."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(float)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(scaled: np.ndarray) -> np.ndarray:
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
