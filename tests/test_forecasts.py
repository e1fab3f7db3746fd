"""Trained models perform at least as well as simple baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import date
from statistics import mean

from rallyhouse.functions.rally import STROKE_LETTERS
from rallyhouse.models.in_play import forecast_season
from rallyhouse.models.winners import forecast_winners
from rallyhouse.schemas import MATCH_COLUMNS
from rallyhouse.sources.datasets import raw_points, zone_points
from tests.compare import assert_same_rows, run_sql, run_named_statement
from tests.made_up import make_df, raw_row, zone_row


def get_match_key(row):
    return tuple(getattr(row, name) for name in MATCH_COLUMNS)


def test_in_play_brier_score_is_within_tolerance_of_baseline(
    spark, larger_dir, tmp_path
):
    results = run_named_statement(larger_dir, "match_summaries")
    outcomes = {
        get_match_key(match): match.winner_name == match.player1_name
        for match in results
    }
    train_labels, holdout = defaultdict(list), []
    for p in run_named_statement(larger_dir, "named_points"):
        is_valid = None not in (
            p.point_id,
            p.set1,
            p.set2,
            p.gm1,
            p.gm2,
        ) and p.pt_winner in (1, 2)
        if is_valid and p.player1_name != p.player2_name:
            lead, won = (p.set1 - p.set2, p.gm1 - p.gm2), outcomes[get_match_key(p)]
            if p.year < 2025:
                train_labels[lead].append(won)
            else:
                holdout.append((lead, (*get_match_key(p), p.point_id, won)))
    baseline = mean(
        ((sum(train_labels[lead]) + 1) / (len(train_labels[lead]) + 2) - row[-1]) ** 2
        for lead, row in holdout
    )

    forecast = forecast_season(zone_points(spark, larger_dir), str(tmp_path / "model"))
    assert_same_rows(forecast.points.drop("win_chance"), [row for _, row in holdout])
    brier_score = mean(
        (row.win_chance - row.player1_won) ** 2 for row in forecast.points.collect()
    )
    assert brier_score <= baseline + 0.01
    assert_same_rows(
        [(forecast.model_error, forecast.baseline_error)], [(brier_score, baseline)]
    )


def test_in_play_probabilities_are_bounded_for_invalid_scores(spark, odd_dir, tmp_path):
    rows = forecast_season(
        zone_points(spark, odd_dir), str(tmp_path / "model")
    ).points.collect()
    assert rows and all(0 <= row.win_chance <= 1 for row in rows)


def test_win_probability_defaults_to_half_without_training_data(spark, tmp_path):
    points = make_df(
        spark, "zone_points", [zone_row(match_date=date(2025, 1, 1), set1=1)]
    )
    assert (
        forecast_season(points, str(tmp_path / "model")).points.first().win_chance
        == 0.5
    )


def test_winner_accuracy_is_within_tolerance_of_baseline(spark, rich_dir, tmp_path):
    def get_features(rally):
        return rally[-1:], sum(character in STROKE_LETTERS for character in rally) % 2

    votes = Counter()
    for p in run_named_statement(rich_dir, "grouped_points"):
        if p.rally is not None and {p.svr, p.pt_winner} <= {1, 2}:
            votes[get_features(p.rally)] += 1 if p.pt_winner == p.svr else -1
    zone_df = zone_points(spark, rich_dir)
    raw_df = raw_points(spark, rich_dir)
    forecast = forecast_winners(zone_df, raw_df, str(tmp_path / "model"))
    rows = forecast.points.collect()

    query = """SELECT match_id, pt, svr, coalesce(second_srv, first_srv) AS rally, pt_winner
              FROM raw_points WHERE svr IN (1, 2) AND rally IS NOT NULL"""
    assert_same_rows([row[:5] for row in rows], run_sql(rich_dir, query))
    probabilities = {row.rally: row.server_win_chance for row in rows}
    for row in rows:
        assert 0 <= row.server_win_chance == probabilities[row.rally] <= 1
        assert row.predicted_winner == (
            row.svr if row.server_win_chance >= 0.5 else 3 - row.svr
        )
    labelled = [row for row in rows if row.pt_winner in (1, 2)]
    baseline = mean(
        (votes[get_features(r.rally)] >= 0) == (r.pt_winner == r.svr) for r in labelled
    )
    accuracy = mean(row.predicted_winner == row.pt_winner for row in labelled)
    assert forecast.accuracy == accuracy >= baseline - 0.02


def test_winner_prediction_ignores_case_and_whitespace(spark, sample_dir, tmp_path):
    winners = {"4f1b2*": 1, "4F1B2* ": 1, "4f1*": 2, "5B3N@ ": 1, "4d": 2}
    raw_df = make_df(
        spark,
        "raw_points",
        [raw_row(second_srv=code, pt_winner=None) for code in winners],
    )
    forecast = forecast_winners(
        zone_points(spark, sample_dir), raw_df, str(tmp_path / "model")
    )
    assert (
        dict(forecast.points.select("rally", "predicted_winner").collect()) == winners
    )
    assert forecast.accuracy is None
