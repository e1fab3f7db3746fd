"""Tests that file counts scale with data size and zone files cluster by date, even for shuffled input."""

from collections import Counter
from datetime import date, timedelta
from operator import itemgetter

import pytest

from rallyhouse.plans.cleaning import get_usable_points
from rallyhouse.plans.ingestion import ingest
from rallyhouse.plans.star import Star, write_star
from rallyhouse.plans.zone import read_zone, store_zone
from rallyhouse.plans.zone_loads import upsert_matches
from rallyhouse.schemas import MATCH_COLUMNS, ZONE_COLUMNS
from rallyhouse.session import SHUFFLE_PARTITIONS, temporary_settings
from rallyhouse.sources.datasets import week_points, zone_points
from tests.compare import assert_same_rows
from tests.inspection import list_data_files
from tests.made_up import make_df, raw_row

DAYS = [date(2023, 1, 1) + timedelta(12 * step) for step in range(60)]
TASKS = 16
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def delivery(days: list[date], **overrides: object) -> list[dict]:
    return [
        raw_row(
            match_id=f"{day:%Y%m%d}-W-Open{tournament_no}-{round_code}-Ann-Bea",
            pt=point_id,
            **overrides,
        )
        for day in days
        for tournament_no in range(4)
        for round_code in ("F", "R16")
        for point_id in range(5)
    ]


@pytest.fixture
def mixed(spark):
    return make_df(spark, "raw_points", delivery(DAYS)).repartition(TASKS)


def test_single_day_upsert_rewrites_at_most_two_files(spark, tmp_path, mixed):
    with temporary_settings(
        spark, NO_COALESCE_SETTINGS | {SHUFFLE_PARTITIONS: str(TASKS)}
    ):
        assert ingest(mixed, str(tmp_path)).raw_rows == len(delivery(DAYS))
    files_before = list_data_files(tmp_path)
    assert TASKS <= len(files_before) <= TASKS + 1
    updates_df = make_df(spark, "raw_points", delivery(DAYS[20:21], first_srv="5*"))
    upsert_matches(updates_df, str(tmp_path))
    assert 1 <= len(files_before - list_data_files(tmp_path)) <= 2


def test_weekly_upsert_replaces_matches_and_rewrites_few_files(
    spark, tmp_path, larger_dir
):
    zone_df = zone_points(spark, larger_dir)
    week_df = week_points(spark, larger_dir)
    with temporary_settings(
        spark, NO_COALESCE_SETTINGS | {SHUFFLE_PARTITIONS: str(TASKS)}
    ):
        store_zone(zone_df, str(tmp_path))
    files_before = list_data_files(tmp_path)
    upsert_matches(week_df, str(tmp_path))
    # The week may span two files, and a placeholder date falls in a third.
    assert (
        len(files_before) >= TASKS
        and 1 <= len(files_before - list_data_files(tmp_path)) <= 3
    )

    get_match_key = itemgetter(*MATCH_COLUMNS)
    upserted_rows = set(get_usable_points(week_df).select(*ZONE_COLUMNS).collect())
    upserted_keys = set(map(get_match_key, upserted_rows))
    unchanged_rows = [
        row for row in zone_df.collect() if get_match_key(row) not in upserted_keys
    ]
    assert_same_rows(read_zone(spark, str(tmp_path)), [*unchanged_rows, *upserted_rows])


@pytest.mark.parametrize("round_in_key", [True, False])
def test_small_star_schema_writes_one_file_per_directory(
    spark, tmp_path, mixed, round_in_key
):
    get_usable_points(mixed).write.parquet(str(tmp_path / "zone"))
    star = Star(spark, str(tmp_path / "star"))
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": str(2 * TASKS)}):
        points = spark.read.parquet(str(tmp_path / "zone"))
        assert points.rdd.getNumPartitions() >= TASKS
        write_star(points, star, round_in_key=round_in_key)
    files_per_dir = Counter(
        file.rpartition("/")[0] for file in list_data_files(star.path)
    )
    assert len(files_per_dir) == 7 and set(files_per_dir.values()) == {1}
