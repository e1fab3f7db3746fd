"""Tests that star schema updates match a full rebuild and rewrite only the affected data."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from rallyhouse.functions.keys import match_key
from rallyhouse.functions.rounds import LATE_CODES
from rallyhouse.functions.sides import has_both_names
from rallyhouse.models.matching import conform_player_names
from rallyhouse.operators.joins import join_null_safe
from rallyhouse.plans.queries import star_rekey_players
from rallyhouse.plans.rekeying import rekey_players
from rallyhouse.plans.star import Star, write_star
from rallyhouse.plans.star_schema import (
    build_match_dimension,
    extract_player_names,
    build_point_fact,
)
from rallyhouse.schemas import MATCH_COLUMNS, PLAYER_COLUMNS
from rallyhouse.sources.datasets import zone_points
from tests.compare import assert_same_rows
from tests.inspection import list_data_files
from tests.made_up import make_df, write_tables, zone_row

EXISTING_ROWS = [
    zone_row(match_date=date(2021, 3, 1)),
    zone_row(match_date=date(2022, 3, 1), round_code="QF"),
    zone_row(gm1=None),
    zone_row(round_code="QF"),
    zone_row(round_code=None),
]
NEW_ROWS = [
    zone_row(),
    zone_row(match_date=date(2025, 1, 1), player2_name="Cy"),
    zone_row(player2_name=None),
]


@pytest.fixture
def star(spark, tmp_path):
    existing_star = Star(spark, str(tmp_path))
    write_star(make_df(spark, "zone_points", EXISTING_ROWS), existing_star)
    return existing_star


def assert_built_from(star, rows, late_codes=LATE_CODES):
    points = make_df(star.spark, "zone_points", rows)
    assert_same_rows(star.fact.read(), build_point_fact(points, late_codes))
    assert_same_rows(star.dim_match.read(), build_match_dimension(points, late_codes))
    assert_same_rows(
        star.dim_player.read().select("player_name"),
        extract_player_names(points).distinct(),
    )


def test_rekeying_merges_name_variants_idempotently(spark, tmp_path):
    star = Star(spark, str(tmp_path / "star"))
    name_variant = {"player1_name": "ann"}
    canonical_rows = [
        zone_row(),
        zone_row(point_id=2),
        zone_row(player2_name=None),
        EXISTING_ROWS[0],
    ]
    rows = [
        canonical_rows[0],
        *(row | name_variant for row in canonical_rows[:3]),
        EXISTING_ROWS[0],
    ]
    write_star(make_df(spark, "zone_points", rows), star)
    initial_players = set(star.dim_player.read().collect())
    unaffected_files = {
        file for file in list_data_files(star.path) if "year=2021" in file
    }
    name_mapping = spark.sql("SELECT 'ann' AS player_name, 'Ann' AS canonical_name")

    key_map = rekey_players(star, name_mapping, str(tmp_path / "first")).where(
        "year(match_date) = 2024"
    )
    key_unchanged = key_map.old_match_key == key_map.new_match_key
    assert_same_rows(
        key_map.select("player1_name", key_unchanged, "rows_before", "rows_after"),
        [("Ann", True, 1, 2), ("ann", False, 2, 2), ("ann", False, 0, 0)],
    )
    assert_built_from(star, canonical_rows)
    assert set(star.dim_player.read().collect()) < initial_players

    files_after_rekey = list_data_files(star.path)
    rekey_players(star, name_mapping, str(tmp_path / "second"))
    assert unaffected_files < files_after_rekey == list_data_files(star.path)


def test_key_map_matches_full_recomputation(spark, rich_dir):
    points = zone_points(spark, rich_dir)
    name_mapping = dict(
        conform_player_names(points).select("player_name", "canonical_name").collect()
    )
    old_match = F.struct(*MATCH_COLUMNS, match_key().alias("old_match_key"))
    renamed = points.withColumn("old", old_match).replace(
        name_mapping, subset=PLAYER_COLUMNS
    )
    rows_before, rows_after = (
        F.count_if(has_both_names()).alias(name) for name in ("before", "after")
    )
    original_counts = renamed.groupBy("old", *MATCH_COLUMNS).agg(rows_before)
    merged_counts = (
        renamed.drop("old").distinct().groupBy(*MATCH_COLUMNS).agg(rows_after)
    )
    expected = join_null_safe(original_counts, merged_counts, MATCH_COLUMNS, "inner")
    key_map = star_rekey_players(spark, rich_dir)
    assert_same_rows(key_map, expected.select("old.*", match_key(), "before", "after"))
    assert not key_map.where("old_match_key != new_match_key").isEmpty()
