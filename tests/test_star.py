"""Tests for building the star schema from the zone."""

import pytest

from rallyhouse.plans import queries
from rallyhouse.plans.star import (
    Star,
    StarReport,
    build_star,
    extract_partition,
    write_star,
)
from rallyhouse.plans.star_schema import build_point_fact
from rallyhouse.quality.star_audits import check_star, require_checks
from rallyhouse.schemas import HEADER_NAMES
from rallyhouse.sources import datasets
from rallyhouse.sources.parquet_table import TableError
from tests.compare import assert_matches_sql, assert_same_rows
from tests.inspection import list_data_files, explain_plan
from tests.made_up import make_df, write_table, zone_row

# The same matchup in two rounds, plus a point with a null player2_name.
POINTS = [
    zone_row(),
    zone_row(round_code="R16"),
    zone_row(player1_name="Cy", player2_name=None),
]


@pytest.fixture
def star(spark, tmp_path):
    return Star(spark, str(tmp_path / "star"))


@pytest.mark.parametrize(("round_in_key", "fact_rows"), [(True, 2), (False, 4)])
def test_repeated_matchup_fans_out_only_when_key_excludes_round(
    spark, tmp_path, star, round_in_key, fact_rows
):
    zone_path = write_table(tmp_path / "zone.parquet", "zone_points", POINTS)
    report = build_star(spark, zone_path, star.path, round_in_key=round_in_key)
    assert report == StarReport(matches=3, players=4, fact_rows=fact_rows)
    assert [table.read().count() for table in star.tables] == [3, 4, fact_rows]
    assert {file.rpartition("/")[0] for file in list_data_files(star.fact.path)} == {
        "year=2024/round_group=Early Round",
        "year=2024/round_group=Late Round",
    }


def test_rerun_overwrites_all_tables(spark, star):
    write_star(make_df(spark, "zone_points", POINTS), star)
    write_star(make_df(spark, "zone_points", POINTS[:1]), star)
    assert [table.read().count() for table in star.tables] == [1, 2, 1]


def test_accepts_unpartitioned_zone_with_csv_column_names(spark, tmp_path, star):
    points = make_df(spark, "zone_points", POINTS)
    zone_path = str(tmp_path / "zone")
    column_mapping = HEADER_NAMES | {"match_date": "date", "round_code": "round"}
    points.withColumnsRenamed(column_mapping).write.parquet(zone_path)
    build_star(spark, zone_path, star.path)
    assert_same_rows(star.fact.read(), build_point_fact(points))


def test_missing_zone_raises_table_error(spark, tmp_path, star):
    with pytest.raises(TableError, match="no finished table"):
        build_star(spark, str(tmp_path / "absent"), star.path)


def test_fact_table_is_built_without_join_or_shuffle(spark, sample_dir):
    plan = explain_plan(build_point_fact(datasets.zone_points(spark, sample_dir)))
    assert "Exchange" not in plan and "Join" not in plan


def test_extract_reads_only_requested_partition(spark, tmp_path, star):
    write_star(make_df(spark, "zone_points", POINTS), star)
    for file in tmp_path.glob("star/fact_point/*/round_group=Early Round/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    assert_same_rows(
        extract_partition(star, 2024, "Late Round").select("round_code"), [("F",)]
    )
    assert extract_partition(star, 1999, "Late Round").isEmpty()


def test_audit_detects_orphan_facts(spark, star):
    write_star(make_df(spark, "zone_points", POINTS[:1]), star)
    orphan_rows = [
        zone_row(tournament="Elsewhere", point_id=point_id) for point_id in (1, 2)
    ]
    star.fact.append(build_point_fact(make_df(spark, "zone_points", orphan_rows)))
    failed_checks = check_star(star).where("NOT passed")
    assert_same_rows(failed_checks, [("orphan_fact", 3, 2, False)])
    require_checks(star, ["duplicate_match_key"])
    with pytest.raises(TableError, match="orphan_fact"):
        require_checks(star, ["duplicate_match_key", "orphan_fact"])


def test_player_keys_and_ids_are_unique(spark, data_dir):
    players = queries.dim_player(spark, data_dir)
    assert_matches_sql(players.drop("player_id"), "player_keys", data_dir)
    ids = [row.player_id for row in players.collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 0
