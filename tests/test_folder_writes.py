"""Partitioned writes skip the pre-write sort and restore the session configuration."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from rallyhouse.analytics.shots import build_shot_fact, explode_shots
from rallyhouse.session import temporary_settings
from rallyhouse.sources.folder_writes import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    folders_kept_open,
)
from rallyhouse.streaming.playback import replay_table
from tests.compare import assert_same_rows
from tests.made_up import FINAL_MATCH, make_df, zone_row


@pytest.fixture
def open_files(spark, monkeypatch):
    """Record the per-task open file limit for each Parquet write. A limit of 0 forces a sort."""
    limits = []
    original_write = DataFrameWriter.parquet

    def write_spy(*args, **kwargs):
        limits.append(int(spark.conf.get(OPEN_FILES_SETTING)))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return limits


@pytest.mark.parametrize("years", [3, MAX_OPEN_FILES + 2])
def test_shot_fact_uses_concurrent_partition_writers(
    spark, tmp_path, open_files, years
):
    dates = [
        FINAL_MATCH["match_date"].replace(year=1980 + i % years)
        for i in range(2 * years)
    ]
    rows = [zone_row(match_date=match_date, first_srv="4f1b2*") for match_date in dates]
    points = make_df(spark, "zone_points", rows).coalesce(1)
    assert_same_rows(
        build_shot_fact(points, str(tmp_path / "shots")).read(), explode_shots(points)
    )
    assert open_files == [MAX_OPEN_FILES]


def test_open_file_limit_stays_set_until_last_write_exits(spark):
    first = folders_kept_open(spark)
    second = folders_kept_open(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_existing_open_file_limit_is_not_overridden(spark):
    with temporary_settings(spark, {OPEN_FILES_SETTING: "0"}), folders_kept_open(spark):
        assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_replay_table_uses_concurrent_partition_writers(spark, open_files):
    job = mock.Mock()
    replay_table(
        make_df(spark, "zone_points", [zone_row(point_id=n) for n in range(30)]), job
    )
    assert open_files == [MAX_OPEN_FILES] and job.call_count == 3
