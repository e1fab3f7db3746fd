"""Tests of analytics queries on seven synthetic points against hand-computed results."""

from datetime import date
from hashlib import sha256

import pytest

from rallyhouse.analytics import queries
from rallyhouse.metrics.margins import compute_yoy_margins
from rallyhouse.metrics.raw_files import build_counter_funnel
from tests.compare import assert_same_rows
from tests.made_up import FINAL_MATCH, make_df, raw_row, write_tables, zone_row

# Ann holds with two aces, a serve and volley and a double fault. Bea's game has only the break point.
POINTS = [
    zone_row(point_id=1, pts="0-0", first_srv="4*"),
    zone_row(point_id=2, pts="15-0", first_srv="5+b2v1*"),
    zone_row(point_id=3, pts="30-0", first_srv="6n", second_srv="6d", pt_winner=2),
    zone_row(point_id=4, pts="30-15", first_srv="4w", second_srv="5f1n@"),
    zone_row(point_id=5, pts="40-15", first_srv="6f+1b2v3*", pt_winner=2),
    zone_row(point_id=6, pts="40-30", first_srv="c4*"),
    zone_row(point_id=10, pts="0-40", first_srv="4f2b1#", svr=2, gm1=1, gm_no=2),
]
MATCH = tuple(FINAL_MATCH.values())
DAY = FINAL_MATCH["match_date"]
LATE = (2024, "Late Round")
MATCH_KEY = sha256(b"2024-07-14|Open|F|Ann|Bea").hexdigest()

EXPECTED = {
    "ace_leaders": [(2024, 1, "Ann", 2, 4, 6)],
    "approach_success_by_role": [
        (*LATE, "serve_volley", 1, 1, 100.0),
        (*LATE, "returner", 1, 1, 100.0),
    ],
    "break_point_stats": [
        ("Ann", 0, 0, 1, 1, None, 100.0, 400 / 6),
        ("Bea", 1, 0, 0, 0, 0.0, None, None),
    ],
    "frequent_shot_sequences": [("Bea", 1, "fbv", 1, 1)],
    "head_to_head": [("Ann", "Bea", 1, 1, 0, 5, 2, DAY, DAY)],
    "longest_point_streaks": [("Ann", 2, 1, DAY), ("Bea", 1, 2, DAY)],
    "match_summaries": [(*MATCH, "Ann", 10, 5, 2, False, 2)],
    "player_rolling_form": [
        ("Ann", DAY, 6, 4, 1, 1, 400 / 6, 100.0),
        ("Bea", DAY, 1, 0, 6, 2, 0.0, 200 / 6),
    ],
    "player_season_stats": [
        (2024, "Ann", 1, 4, 3, 2, 1, 1, 1, 3.0),
        (2024, "Bea", 1, 1, 0, 0, 0, 6, 2, 1 / 3),
    ],
    "point_endings_by_player": [
        ("Ann", "b", 1, 0, 0, 0),
        ("Ann", "f", 1, 0, 0, 0),
        ("Ann", "v", 1, 1, 0, 0),
        ("Bea", "b", 2, 0, 0, 1),
        ("Bea", "f", 2, 0, 1, 0),
        ("Bea", "v", 1, 1, 0, 0),
    ],
    "point_momentum": [
        (2024, "WWL", 1, 1, 100.0),
        (2024, "WLW", 1, 0, 0.0),
        (2024, "LWL", 1, 1, 100.0),
    ],
    "rally_length_outcomes": [
        (2024, 1, 0, 2, 2, 100.0, 40.0),
        (2024, 1, 2, 2, 1, 50.0, 80.0),
        (2024, 1, 3, 1, 0, 0.0, 100.0),
        (2024, 2, 0, 1, 0, 0.0, 50.0),
        (2024, 2, 1, 1, 1, 100.0, 100.0),
    ],
    "second_serve_outcomes": [
        (*LATE, "double_fault", 1, 50.0),
        (*LATE, "returner_unforced", 1, 50.0),
    ],
    "serve_direction_patterns": [
        ("Ann", 1, "wide", 3, 2, 2, 50.0, 100.0),
        ("Ann", 1, "body", 1, 1, 1, 100 / 6, 100.0),
        ("Ann", 1, "centre", 2, 1, 0, 200 / 6, 0.0),
        ("Ann", 2, "body", 1, 1, 1, 50.0, 100.0),
        ("Ann", 2, "centre", 1, 1, 0, 50.0, 0.0),
        ("Bea", 1, "wide", 1, 1, 0, 100.0, 0.0),
    ],
    "serve_volley_by_player": [
        (2024, "Ann", 6, 1, 1, 1, 100 / 6, 100.0, 100.0),
        (2024, "Bea", 1, 0, 0, 0, 0.0, None, None),
    ],
    "service_game_holds": [(2024, "Open", 1, 1, 0, 50.0)],
    "set_scores": [(*MATCH, 1, 2, 0, False, False)],
    "shot_fact": [
        (MATCH_KEY, 2, 1, 1, "b", 2, 2, False, None, 2024),
        (MATCH_KEY, 2, 1, 2, "v", 1, 1, False, "*", 2024),
        (MATCH_KEY, 4, 2, 1, "f", 2, 1, False, "@", 2024),
        (MATCH_KEY, 5, 1, 1, "f", 2, 1, True, None, 2024),
        (MATCH_KEY, 5, 1, 2, "b", 1, 2, False, None, 2024),
        (MATCH_KEY, 5, 1, 3, "v", 2, 3, False, "*", 2024),
        (MATCH_KEY, 10, 1, 1, "f", 1, 2, False, None, 2024),
        (MATCH_KEY, 10, 1, 2, "b", 2, 1, False, "#", 2024),
    ],
    "tournament_editions": [(2024, "Open", DAY, DAY, 2, 1, 7, "Ann")],
}


@pytest.fixture(scope="module")
def match_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("match"), {"zone_points": POINTS})


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, match_dir, name):
    assert_same_rows(getattr(queries, name)(spark, match_dir), EXPECTED[name])


def test_funnel_accounts_for_every_raw_row(spark):
    rows = [
        *[raw_row()] * 3,
        raw_row(pt_winner=None),
        raw_row(match_id="20240714-W-Open-F-Ann"),
    ]
    rows += [raw_row(pt=2, first_srv="4n", second_srv="5d")]
    assert_same_rows(
        build_counter_funnel(make_df(spark, "raw_points", rows)),
        [
            (2024, "points", 6, 1, 2, 1, 2),
            (2024, "aces", 5, 1, 2, 1, 1),
            (2024, "second_serves", 1, 0, 0, 0, 1),
        ],
    )


def test_margins_of_error_reflect_between_match_variance(spark):
    ace_counts = {(2023, "A"): 1, (2023, "B"): 3, (2024, "A"): 4, (2024, "B"): 4}
    rows = [
        zone_row(
            match_date=date(year, 1, 1),
            tournament=name,
            first_srv="4" + "*#"[point >= count],
        )
        for (year, name), count in ace_counts.items()
        for point in range(4)
    ]
    # Each 2023 match is one ace from its expected count: margin = 1.96 * sqrt(2 * 2 / 1) / 8 = 49%.
    assert_same_rows(
        compute_yoy_margins(make_df(spark, "zone_points", rows)).where(
            "metric = 'ace'"
        ),
        [
            (2023, "Late Round", "ace", 2, 50.0, 49.0, None, None, None),
            (2024, "Late Round", "ace", 2, 100.0, 0.0, 50.0, 49.0, True),
        ],
    )
