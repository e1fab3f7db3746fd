"""Tests for nearest neighbours against brute-force search, and clusters against k-means invariants."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from rallyhouse.functions.rally import STROKE_LETTERS
from rallyhouse.models import queries
from rallyhouse.models.styles import STYLE_FEATURES
from rallyhouse.operators import neighbours
from rallyhouse.operators.kmeans import assign_clusters
from rallyhouse.schemas import DOUBLE, INT, schema_of
from rallyhouse.sources.literals import create_literal_table
from tests.compare import assert_matches_sql, run_named_statement


def assert_near_neighbours(actual, vectors, k, slack):
    neighbours_by_id = defaultdict(list)
    for vector_id, rank, neighbour, distance in sorted(actual.collect()):
        assert rank == len(neighbours_by_id[vector_id]) + 1 and neighbour != vector_id
        assert distance == pytest.approx(
            np.linalg.norm(vectors[vector_id] - vectors[neighbour])
        )
        neighbours_by_id[vector_id].append((distance, neighbour))
    all_vectors = np.array(list(vectors.values()))
    for vector_id, vector in vectors.items():
        exact_distances = np.sort(np.linalg.norm(all_vectors - vector, axis=1))[
            1 : k + 1
        ]
        assert neighbours_by_id[vector_id] == sorted(set(neighbours_by_id[vector_id]))
        for (distance, _), exact_distance in zip(
            neighbours_by_id[vector_id], exact_distances, strict=True
        ):
            assert distance <= slack * exact_distance + 1e-12


def test_similar_players_are_approximate_nearest_neighbours(spark, rich_dir):
    stroke_counts = defaultdict(Counter)
    for row in run_named_statement(rich_dir, "player_strokes"):
        stroke_counts[row.player_name][row.stroke] += 1
    profiles = {
        name: np.array([counts[letter] for letter in STROKE_LETTERS]) / counts.total()
        for name, counts in stroke_counts.items()
        if counts.total() >= 100
    }
    assert_near_neighbours(
        queries.similar_players(spark, rich_dir), profiles, 5, slack=1.1
    )


@pytest.mark.parametrize(("size", "slack"), [(900, 1.0), (900, 1.1), (3, 1.1)])
def test_neighbour_search_handles_duplicate_vectors(spark, monkeypatch, size, slack):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    monkeypatch.setattr(neighbours, "LANE_ROWS", 200)
    vectors = np.random.default_rng(5).normal(size=(size, 4))
    vectors[: size // 3] = vectors[0]
    schema = schema_of(id=INT, vector=ArrayType(DOUBLE))
    points = create_literal_table(spark, enumerate(vectors.tolist()), schema)
    actual = neighbours.find_nearest_neighbours(points, 4, slack)
    assert_near_neighbours(actual, dict(enumerate(vectors)), 4, slack)


def test_style_clusters_converge_with_lower_inertia_than_quartile_splits(
    spark, larger_dir
):
    clustered = queries.player_style_clusters(spark, larger_dir)
    assert_matches_sql(
        clustered.drop("cluster_id"), "server_style_features", larger_dir
    )
    servers = clustered.toPandas()
    features = servers[list(STYLE_FEATURES)].to_numpy()
    features, labels = features / features.std(axis=0), servers["cluster_id"].to_numpy()

    def squared_distances(assignments):
        centroids = np.array(
            [features[assignments == cluster].mean(axis=0) for cluster in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def inertia(assignments):
        return squared_distances(assignments)[
            np.arange(len(assignments)), assignments
        ].sum()

    assert len(labels) >= 20 and set(labels) == {0, 1, 2, 3}
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.98
    for feature in features.T:
        assert inertia(labels) <= inertia(
            feature.argsort().argsort() * 4 // len(feature)
        )


def test_clustering_handles_constant_feature_and_fewer_rows_than_clusters(spark):
    rows = [(1, 0.0, 7.0), (2, 0.0, 7.0), (3, 9.0, 7.0)]
    df = create_literal_table(spark, rows, schema_of(id=INT, x=DOUBLE, constant=DOUBLE))
    labels = dict(
        assign_clusters(df, "id", ["x", "constant"], 4)
        .select("id", "cluster_id")
        .collect()
    )
    assert labels[1] == labels[2] != labels[3]
