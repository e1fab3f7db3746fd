import math
from collections import Counter

import numpy as np
import pytest

from rallyhouse.llm.embedding_dedup import cluster_embeddings
from rallyhouse.llm.range_join import _assign_cells, _assign_tiles
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
POINT_SCHEMA = "node long, copies long, vector array<double>, label int"


def make_points_df(spark, vectors):
    return corpus.table(
        spark, [(n, 1, v, 0) for n, v in enumerate(vectors.tolist())], POINT_SCHEMA
    )


@pytest.mark.parametrize(("length", "block_rows"), [(3, 16), (24, 64)])
def test_degrees_and_components_match_brute_force(spark, length, block_rows):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(360, length))
    vectors[:120] = vectors[0] + rng.normal(scale=0.25, size=(120, length))
    vectors[120:150] = vectors[5]
    rows = {node: (vector.tolist(), node % 2) for node, vector in enumerate(vectors)}

    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        return a[1] == b[1] and np.dot(a[0], b[0]) >= 0.93 * math.hypot(
            *a[0]
        ) * math.hypot(*b[0])

    edges = corpus.brute_force_edges(rows, is_near_duplicate)
    degrees = Counter(np.ravel(edges))
    components = corpus.reference_connected_components(rows, edges)
    vectors_df = corpus.table(
        spark, [(node, *row) for node, row in rows.items()], VECTOR_SCHEMA
    )
    actual = cluster_embeddings(vectors_df, block_rows=block_rows).collect()
    assert sorted(actual) == [
        (node, degrees[node], components[node], components[node] == node)
        for node in rows
    ]


@pytest.mark.parametrize(("length", "threshold"), [(4, 0.98), (9, 0.93)])
def test_edges_are_not_lost_or_duplicated_across_cell_bundles(spark, length, threshold):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(2400, length))
    vectors[:800] = vectors[0] + rng.normal(scale=0.5, size=(800, length))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
    degrees = Counter(edges.ravel())
    components = corpus.reference_connected_components(range(2400), edges.tolist())
    points_df = make_points_df(spark, vectors)
    assert (
        _assign_cells(points_df, radius=0.2, block_rows=260)
        .where("home >= 192")
        .count()
        > 100
    )
    actual = cluster_embeddings(
        points_df, threshold, "node", "vector", block_rows=260
    ).collect()
    assert sorted(actual) == [
        (node, degrees[node], components[node], components[node] == node)
        for node in components
    ]


def test_threshold_comparison_uses_double_precision(spark):
    cosines = [0.93 + sign * 1e-12 for sign in (1, -1)]
    rows = [(n, [1.0, 0.0], n) for n in range(2)]
    rows += [
        (2 + n, [cosine, math.sqrt(1 - cosine**2)], n)
        for n, cosine in enumerate(cosines)
    ]
    actual = sorted(
        cluster_embeddings(corpus.table(spark, rows, VECTOR_SCHEMA)).collect()
    )
    assert [row.n_links for row in actual] == [1, 0, 1, 0]


def test_points_probe_only_cells_within_radius(spark):
    angles = np.linspace(0, 2 * math.pi, 400, endpoint=False)
    points_df = make_points_df(spark, np.column_stack([np.cos(angles), np.sin(angles)]))
    assignments = _assign_cells(points_df, radius=0.02, block_rows=40).collect()
    probe_count = sum(
        (probe.cells % 2**64).bit_count() for row in assignments for probe in row.visits
    )
    assert len({row.home for row in assignments}) > 25 and probe_count < 1.25 * len(
        angles
    )


def test_point_is_shuffled_once_per_cell_bundle(spark):
    points_df = make_points_df(spark, np.random.default_rng(0).normal(size=(600, 32)))
    assignments = (
        _assign_tiles(_assign_cells(points_df, radius=0.4, block_rows=1000))
        .select("home", "cells")
        .collect()
    )
    assert len(assignments) == 600 and len({row.home for row in assignments}) == 64
    assert sum((row.cells % 2**64).bit_count() for row in assignments) > 10 * len(
        assignments
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
        *[(31, [1.0, 1.0], 1)] * 2,
    ]
    expected += [(30, 3, 30, True), (None, 3, 30, False), *[(31, 3, 30, False)] * 2]
    vectors_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, VECTOR_SCHEMA)
    )
    assert Counter(cluster_embeddings(vectors_df).collect()) == Counter(expected)


def test_handles_empty_input(spark):
    assert cluster_embeddings(
        corpus.table(spark, [], VECTOR_SCHEMA), label_col=None
    ).isEmpty()
