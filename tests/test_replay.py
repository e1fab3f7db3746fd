"""Score replay restores correctly scored matches that were deliberately corrupted."""

import random

import pytest

from rallyhouse.operators import hot_keys
from rallyhouse.quality import replay
from rallyhouse.quality.queries import full_score_replay
from rallyhouse.schemas import SCORE_COLUMNS, ZONE_COLUMNS
from rallyhouse.session import temporary_settings
from rallyhouse.sources.datasets import zone_points
from tests.compare import assert_same_rows
from tests.inspection import explain_plan
from tests.made_up import make_df, simulate_match, zone_row


@pytest.fixture(scope="module")
def sound():
    rng = random.Random(2)
    rows = [
        row
        for n in range(8)
        for row in simulate_match(rng, 2 + n % 2, 0.7, tournament=str(n))
    ]
    assert any(row["gm1"] == row["gm2"] == 6 for row in rows)
    return rows


def assert_replayed(spark, input_rows, expected, statuses):
    actual = replay.repair_scores(make_df(spark, "zone_points", input_rows))
    assert_same_rows(
        actual.select(*ZONE_COLUMNS, "status", "repaired_columns"),
        [
            (*map(row.get, ZONE_COLUMNS), *status)
            for row, status in zip(expected, statuses)
        ],
    )


def test_repairs_and_reports_each_corrupted_column(spark, sound):
    columns = [*SCORE_COLUMNS, "pt_winner"]
    corrupted_rows = list(sound)
    statuses = [("confirmed", "")] * len(sound)
    for index in range(10, len(sound) - 5, 13):
        row, column = sound[index], columns[index % len(columns)]
        if row["point_id"] > 5 and sound[index + 5]["tournament"] == row["tournament"]:
            bad_value = "99-0" if column == "pts" else 3 - row[column]
            corrupted_rows[index] = row | {column: bad_value if index % 3 else None}
            statuses[index] = ("repaired", column)
    assert {column for _, column in statuses} == {"", *columns}
    assert_replayed(spark, corrupted_rows, sound, statuses)


def test_rebuilds_match_from_point_winners_and_first_server(spark, sound):
    null_scores = dict.fromkeys(SCORE_COLUMNS)
    input_rows = [row if row["point_id"] == 1 else row | null_scores for row in sound]
    actual = replay.repair_scores(make_df(spark, "zone_points", input_rows))
    assert_same_rows(actual.select(*ZONE_COLUMNS), make_df(spark, "zone_points", sound))


def test_valid_rows_after_gap_are_unchanged(spark, sound):
    input_rows = [row for row in sound if row["point_id"] not in (1, 2, 30, 50, 51, 52)]
    assert_replayed(
        spark, input_rows, input_rows, [("confirmed", "")] * len(input_rows)
    )


@pytest.mark.parametrize("stretch_points", [512, 1024, 4096])
def test_repairs_corruption_at_chunk_boundaries(spark, monkeypatch, stretch_points):
    monkeypatch.setattr(replay, "STRETCH_POINTS", stretch_points)
    valid_rows = simulate_match(random.Random(4), sets_to_win=40)[:3000]
    corruptions = dict.fromkeys([500, 501, 1024, 1025, 2047, 2048, 2049], "gm1")
    corruptions |= {511: "pt_winner", 1534: "pt_winner"} | dict.fromkeys(
        range(2500, 3001), "set2"
    )
    corrupted_rows = list(valid_rows)
    statuses = [("confirmed", "")] * 3000
    for point, column in corruptions.items():
        corrupted_rows[point - 1] = valid_rows[point - 1] | {
            column: 3 - valid_rows[point - 1][column]
        }
        statuses[point - 1] = ("repaired", column)
    assert_replayed(spark, corrupted_rows, valid_rows, statuses)


def test_results_are_independent_of_chunk_size(spark, odd_dir, monkeypatch):
    points = zone_points(spark, odd_dir).where("point_id < 12")
    expected = replay.repair_scores(points).collect()
    monkeypatch.setattr(replay, "STRETCH_POINTS", 2)
    assert_same_rows(replay.repair_scores(points), expected)


def test_fills_nulls_across_many_versions_of_same_point(spark, sound, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", 500)
    versions = [sound[20] | {"first_srv": str(n)} for n in range(500)]
    input_rows = sound + [row | {"gm_no": None} for row in versions]
    statuses = [("confirmed", "")] * len(sound) + [("repaired", "gm_no")] * len(
        versions
    )
    assert_replayed(spark, input_rows, sound + versions, statuses)


def test_unverifiable_rows_are_unchanged(spark):
    rows = [zone_row(point_id=point_id, pts="odd") for point_id in (None, -1, 500)]
    assert_replayed(spark, rows, rows, [("unverified", "")] * 3)


def test_recorded_columns_preserve_original_values(spark, data_dir):
    repaired = full_score_replay(spark, data_dir)
    recorded_cols = {
        name: repaired[f"recorded_{name}"] for name in (*SCORE_COLUMNS, "pt_winner")
    }
    restored = repaired.withColumns(recorded_cols).select(*ZONE_COLUMNS)
    assert_same_rows(restored, zone_points(spark, data_dir))


def test_repair_uses_shuffled_hash_join_without_sort(spark, sound):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(replay.repair_scores(make_df(spark, "zone_points", sound)))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
