"""Check connected components and PageRank against reference results."""

import numpy as np
import pytest

from rallyhouse.models import queries
from rallyhouse.operators import hot_keys
from rallyhouse.operators.components import connected_components
from rallyhouse.operators.pagerank import pagerank
from rallyhouse.schemas import LONG, TEXT, schema_of
from rallyhouse.sources.literals import create_literal_table
from tests.compare import assert_same_rows, run_named_statement


def reference_pagerank(edges, damping=0.85):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores.tolist()))


def test_player_pagerank_matches_reference(spark, odd_dir):
    edges = [
        (
            *{match.player1_name, match.player2_name} - {match.winner_name},
            match.winner_name,
            1,
        )
        for match in run_named_statement(odd_dir, "match_summaries")
    ]
    losers, winners, _ = zip(*edges)
    expected = [
        (name, winners.count(name), losers.count(name), score)
        for name, score in reference_pagerank(edges).items()
    ]
    assert_same_rows(queries.player_pagerank(spark, odd_dir), expected, tolerance=1e-7)


def test_pagerank_handles_salted_hub_cycle_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 5)
    edges = [("hub", f"leaf{n}", n + 1) for n in range(30)]
    edges += [("leaf0", "hub", 2), ("x", "y", 1), ("y", "x", 3), ("z", "x", 1)]
    df = create_literal_table(
        spark, edges, schema_of(source=TEXT, target=TEXT, weight=LONG)
    )
    assert_same_rows(
        pagerank(df, 0.5), reference_pagerank(edges, 0.5).items(), tolerance=1e-7
    )


@pytest.mark.parametrize("extrapolated_jobs", [16, 0])
def test_pagerank_converges_on_long_cycle(spark, monkeypatch, extrapolated_jobs):
    monkeypatch.setattr(
        "rallyhouse.operators.pagerank.EXTRAPOLATED_JOBS", extrapolated_jobs
    )
    edges = [("outsider", "0", 1), *[(str(n), str((n + 1) % 23), 1) for n in range(23)]]
    df = create_literal_table(
        spark, edges, schema_of(source=TEXT, target=TEXT, weight=LONG)
    )
    assert_same_rows(
        pagerank(df, 0.6), reference_pagerank(edges, 0.6).items(), tolerance=1e-7
    )


def test_pagerank_requires_damping_below_one(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(spark.range(1), damping=1)


def test_long_path_forms_one_connected_component(spark):
    edges = spark.range(300).where("id <> 199").selectExpr("id AS a", "id + 1 AS b")
    labels = dict(connected_components(edges).collect())
    assert labels == {node: labels[0 if node < 200 else 300] for node in range(301)}
    assert labels[0] != labels[300]
