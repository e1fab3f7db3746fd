"""Tests of hold and win probabilities against value iteration and simulated matches."""

import random
from collections import Counter

import numpy as np
import pytest

from rallyhouse.models import leverage, queries
from rallyhouse.schemas import ZONE_COLUMNS
from rallyhouse.sources.datasets import zone_points
from tests.compare import assert_same_rows, run_named_statement
from tests.made_up import make_df, simulate_match, zone_row


def test_hold_probabilities_match_value_iteration(spark, data_dir):
    transitions = run_named_statement(data_dir, "game_calls")
    valid_scores = {transition.pts for transition in transitions}
    points = [
        p
        for p in run_named_statement(data_dir, "attributed_points")
        if p.pts in valid_scores
    ]
    played = Counter((p.server, p.pts) for p in points)
    won = Counter((p.server, p.pts) for p in points if p.pt_winner == p.svr)
    expected = {}
    for server in {point.server for point in points}:
        hold_probs = dict.fromkeys(valid_scores, 0.5)
        for score, after_win, after_loss in transitions * 500:
            counts = played[server, score], won[server, score]
            win_prob = (counts[1] + 1) / (counts[0] + 2)
            hold_if_won = hold_probs.get(after_win, 1.0)
            hold_if_lost = hold_probs.get(after_loss, 0.0)
            hold_probs[score] = win_prob * hold_if_won + (1 - win_prob) * hold_if_lost
            expected[server, score] = (
                server,
                score,
                *counts,
                hold_probs[score],
                hold_if_won - hold_if_lost,
            )
    assert_same_rows(
        queries.hold_probability_by_score(spark, data_dir), expected.values()
    )


@pytest.fixture(scope="module")
def swings(spark):
    rng = random.Random(11)
    rows = [
        row
        for match_no in range(300)
        for row in simulate_match(rng, tournament=str(match_no))
    ]
    pdf = leverage.compute_point_leverage(
        make_df(spark, "zone_points", rows)
    ).toPandas()
    pdf = pdf.sort_values(["tournament", "point_id"])
    pdf["chance"] = pdf.server_win_chance.where(pdf.svr == 1, 1 - pdf.server_win_chance)
    matches = pdf.groupby("tournament")
    pdf["outcome"] = (matches.pt_winner.transform("last") == 1).astype(float)
    pdf["next_chance"] = matches.chance.shift(-1).fillna(pdf.outcome)
    return pdf


def test_win_probability_change_equals_leverage_times_residual(swings):
    server_won = swings.pt_winner == swings.svr
    residual = server_won - (server_won.sum() + 1) / (len(swings) + 2)
    player1_delta = (swings.leverage * residual).where(
        swings.svr == 1, lambda delta: -delta
    )
    np.testing.assert_allclose(
        swings.next_chance - swings.chance, player1_delta, atol=1e-12
    )


def test_win_probabilities_are_calibrated(swings):
    assert swings.leverage.between(0, 1, inclusive="right").all()
    bins = swings.groupby((swings.chance * 3).astype(int))
    np.testing.assert_allclose(bins.chance.mean(), bins.outcome.mean(), atol=0.07)


def test_invalid_score_keeps_row_with_null_leverage(spark):
    rows = [
        zone_row(pts="50-0"),
        zone_row(gm1=9),
        zone_row(svr=None),
        zone_row(set1=-1),
    ]
    actual = leverage.compute_point_leverage(make_df(spark, "zone_points", rows))
    assert [row.leverage for row in actual.collect()] == [None] * 4


def test_sets_to_win_uses_listed_format_and_falls_back_to_scores(spark):
    # Per match: (sets won by player 1, listed best_of values, expected sets_to_win).
    cases = {
        "given up early": (0, [5, 5], 3),
        None: (0, [5, 4, None], 3),
        "wrongly scored": (2, [3], 2),
        "listed both ways, long": (2, [3, 5], 3),
        "listed both ways, short": (1, [3, 5], 2),
        "badly listed": (0, [0, 1, 4, *[None] * 4], 2),
        "not listed": (2, [], 3),
    }
    point_rows = []
    format_rows = [zone_row(round_code="never recorded", best_of=5)]
    for name, (sets_won, best_of_values, _) in cases.items():
        point_rows += [
            zone_row(round_code=name, set1=sets_won, point_id=point_id)
            for point_id in range(4)
        ]
        format_rows += [
            zone_row(round_code=name, best_of=best_of) for best_of in best_of_values
        ]
    points = make_df(spark, "zone_points", point_rows)
    formats = make_df(spark, "match_formats", format_rows)
    actual = leverage.compute_point_leverage(points, formats).select(
        "round_code", "sets_to_win"
    )
    assert_same_rows(
        actual, [(name, sets_to_win) for name, (_, _, sets_to_win) in cases.items()] * 4
    )


def test_match_format_join_neither_adds_nor_drops_points(spark, data_dir):
    leverage_df = queries.point_swings(spark, data_dir)
    common_columns = [name for name in leverage_df.columns if name in ZONE_COLUMNS]
    assert_same_rows(
        leverage_df.select(common_columns),
        zone_points(spark, data_dir).select(common_columns),
    )


def test_winner_of_high_leverage_points_ranks_first(spark):
    high_leverage = dict(set1=1, set2=1, gm1=5, gm2=5, pts="30-40")
    low_leverage = dict(gm1=5, pts="40-0")
    rows = [
        zone_row(point_id=n, svr=1 + n % 2, pt_winner=winner, **score)
        for winner, score in [(2, high_leverage), (1, low_leverage)]
        for n in range(10)
    ]
    ranking = leverage.rank_clutch_players(
        leverage.compute_point_leverage(make_df(spark, "zone_points", rows))
    )
    assert_same_rows(
        ranking.select("place", "player_name", "win_rate", "big_point_win_rate"),
        [(1, "Bea", 50.0, 100.0), (2, "Ann", 50.0, 0.0)],
    )


def test_ranking_orders_all_players_without_gaps(spark, odd_dir):
    ranking = sorted(queries.point_leverage(spark, odd_dir).collect())
    assert [row.place for row in ranking] == list(range(1, len(ranking) + 1))
    assert ranking == sorted(
        ranking, key=lambda row: (-row.clutch_score, row.player_name)
    )
    assert (
        sum(row.points for row in ranking)
        == 2 * sum(row.points_won for row in ranking)
        > 0
    )
