"""Tests comparing serve and return skill estimates with Newton's method on the full design matrix."""

from collections import Counter

import numpy as np
import pytest

from rallyhouse.models import queries, skills
from rallyhouse.operators import hot_keys
from tests.compare import assert_same_rows, run_named_statement
from tests.made_up import make_df, write_tables, zone_row


def logistic(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def reference_skills(data_dir):
    points = run_named_statement(data_dir, "attributed_points")
    serve_counts = Counter(p.server for p in points)
    return_counts = Counter(p.returner for p in points)
    offsets = {
        name: 1 + 2 * index for index, name in enumerate(serve_counts | return_counts)
    }
    design = np.zeros((len(points), 1 + 2 * len(offsets)))
    for row, point in enumerate(points):
        design[row, [0, offsets[point.server], offsets[point.returner] + 1]] = 1, 1, -1
    server_won = np.array([point.pt_winner == point.svr for point in points])
    penalty = np.diag([0] + [20] * 2 * len(offsets))
    weights = np.zeros(design.shape[1])
    for _ in range(10):
        probs = logistic(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - server_won) + penalty @ weights
        )
    intercept = weights[0]
    serve_probs = logistic(intercept + weights).tolist()
    return_probs = logistic(weights - intercept).tolist()
    return [
        (n, serve_counts[n], return_counts[n], serve_probs[i], return_probs[i + 1])
        for n, i in offsets.items()
    ]


def test_skills_minimise_regularised_loss(spark, rich_dir):
    actual = queries.serve_return_skill_model(spark, rich_dir)
    assert_same_rows(actual, reference_skills(rich_dir), tolerance=1e-6)


def test_skills_match_reference_with_hot_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 2)
    rows = [
        zone_row(
            point_id=n,
            svr=1 + n % 2,
            pt_winner=1 + (n % win_interval == 0),
            player2_name=opponent,
        )
        for opponent, win_interval in [("Bea", 3), ("Cy", 7)]
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path, {"zone_points": [*rows, zone_row(player2_name="Dot")]}
    )
    actual = queries.serve_return_skill_model(spark, data_dir)
    assert_same_rows(actual, reference_skills(data_dir), tolerance=1e-6)


@pytest.mark.parametrize("winner", [1, 2])
def test_probabilities_are_null_when_servers_win_all_or_no_points(spark, winner):
    actual = skills.estimate_player_skills(
        make_df(spark, "zone_points", [zone_row(pt_winner=winner)])
    )
    assert_same_rows(actual, [("Ann", 1, 0, None, None), ("Bea", 0, 1, None, None)])


def test_single_matchup_yields_observed_rate_for_both_players(spark):
    rows = [zone_row(point_id=n, pt_winner=1 + (n == 0)) for n in range(4)]
    actual = skills.estimate_player_skills(make_df(spark, "zone_points", rows))
    assert_same_rows(
        actual, [("Ann", 4, 0, 0.75, 0.25), ("Bea", 0, 4, 0.75, 0.25)], tolerance=1e-6
    )
