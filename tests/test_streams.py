"""Tests that streaming jobs apply feed retractions and recover from mid-batch failures."""

from dataclasses import dataclass
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from rallyhouse.plans.cleaning import parse_points
from rallyhouse.plans.star import Star, get_matches_with_fact_counts
from rallyhouse.plans.zone import read_zone
from rallyhouse.streaming import activity, conflicts, live, loads, upsert_log
from rallyhouse.streaming.runner import StreamRun, read_parquet_stream
from tests.compare import assert_same_rows
from tests.inspection import SimulatedCrash, explain_plan
from tests.made_up import SCHEMAS, feed_row, make_df, raw_row, write_table, zone_row


@dataclass(frozen=True)
class CrashBeforeCommitRun(StreamRun):
    """A run that crashes after processing a micro-batch but before committing it to the checkpoint."""

    def start(self, stream, process_batch, mode="append"):
        def process_then_crash(batch, batch_id):
            process_batch(batch, batch_id)
            raise SimulatedCrash("before the commit")

        return super().start(stream, process_then_crash, mode)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes input rows and processes them twice: in a crashing run and on restart."""
    input_dir = tmp_path / "inbox"
    checkpoint_dir = str(tmp_path / "checkpoint")

    def run_with_restart(job, table_name, rows, *paths):
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
        )
        stream = read_parquet_stream(spark, str(input_dir), SCHEMAS[table_name])
        with pytest.raises(StreamingQueryException, match="before the commit"):
            job(stream, CrashBeforeCommitRun(checkpoint_dir), *paths).awaitTermination()
        job(stream, StreamRun(checkpoint_dir), *paths).awaitTermination()

    return run_with_restart


def test_ingestion_deduplicates_across_batches(spark, deliver, path):
    deliver(loads.start_ingestion, "raw_points", [raw_row()], path)
    deliver(loads.start_ingestion, "raw_points", [raw_row(), raw_row(pt=2)], path)
    expected = make_df(spark, "zone_points", [zone_row(), zone_row(point_id=2)])
    assert_same_rows(read_zone(spark, path), expected)


def test_star_load_inserts_matches_players_and_points_exactly_once(
    spark, deliver, path
):
    star = Star(spark, path)
    deliver(loads.start_star_load, "zone_points", [zone_row()], path)
    initial_players = set(star.dim_player.read().collect())
    second_batch = [zone_row(point_id=2), zone_row(player2_name=None)]
    deliver(loads.start_star_load, "zone_points", second_batch, path)
    matches = get_matches_with_fact_counts(star).select("player2_name", "fact_rows")
    assert_same_rows(matches, [("Bea", 2), (None, 0)])
    players = star.dim_player.read().collect()
    assert (
        initial_players < set(players) and len({row.player_id for row in players}) == 3
    )


def test_deletes_roll_back_scoreboard_across_compactions(
    spark, deliver, path, monkeypatch
):
    monkeypatch.setattr(upsert_log, "MERGE_EVERY", 2)

    def update_scoreboard(*records):
        deliver(live.start_scoreboard, "point_feed", records, path)
        scoreboard = live.read_scoreboard(spark, path).select(
            "live_points", "last_pt", "pts"
        )
        return list(map(tuple, scoreboard.collect()))

    assert update_scoreboard(feed_row(1, 1), feed_row(2, 2, pt=2, pts="15-0")) == [
        (2, 2, "15-0")
    ]
    assert update_scoreboard(feed_row(3, 9, "delete", pt=2)) == [(1, 1, "0-0")]
    assert update_scoreboard(feed_row(4, 9, "delete")) == []
    assert update_scoreboard(feed_row(5, 5, pt=2), feed_row(6, 10, pts="0-15")) == [
        (1, 1, "0-15")
    ]


def test_season_counts_retract_corrected_and_deleted_points(spark, deliver, path):
    def update_counts(*records):
        deliver(live.start_season_counts, "point_feed", records, path)
        counts = live.read_season_counts(spark, path).select("year", "points", "aces")
        return list(map(tuple, counts.collect()))

    assert update_counts(feed_row(1, 1), feed_row(2, 2, pt=2)) == [(2024, 2, 2)]
    assert update_counts(feed_row(1, 1), feed_row(3, 3, first_srv="4#")) == [
        (2024, 2, 1)
    ]
    assert update_counts(feed_row(4, 4, "delete"), feed_row(5, 5, "delete", pt=2)) == []


def test_record_is_counted_once_in_each_of_four_sliding_windows(spark, deliver, path):
    deliver(activity.start_tag_counts, "point_feed", [feed_row(1, 15)] * 3, path)
    deliver(
        activity.start_tag_counts,
        "point_feed",
        [feed_row(1, 15), feed_row(2, 14.9)],
        path,
    )
    windows = sorted(activity.read_tag_counts(spark, path).collect())
    assert windows[0].window_start == datetime(2024, 7, 14, 11, 15)
    assert [window.winners for window in windows] == [1, 2, 2, 2, 1]


def test_late_record_merges_two_sessions(spark, deliver, path):
    def update_sessions(*records):
        deliver(activity.start_play_sessions, "point_feed", records, path)
        return [
            row.records
            for row in sorted(activity.read_play_sessions(spark, path).collect())
        ]

    assert update_sessions(feed_row(1, 0), feed_row(2, 60), feed_row(3, 90.001)) == [
        1,
        1,
        1,
    ]
    assert update_sessions(feed_row(4, 30), feed_row(1, 0)) == [3, 1]


def test_only_changed_and_invalid_records_are_queued_for_review(
    spark, tmp_path, deliver, path
):
    zone_path = write_table(tmp_path / "zone.parquet", "zone_points", [zone_row()])
    records = [feed_row(1, 1), feed_row(2, 2, gm1=None), feed_row(3, 3, pt=2)]
    for batch in (records, [*records, feed_row(4, 4, pt_winner=None)]):
        deliver(conflicts.start_conflict_check, "point_feed", batch, zone_path, path)
    assert conflicts.checked_records_table(spark, path).read().count() == 4
    review_queue = spark.read.parquet(f"{path}/queue=review").select(
        "feed_id", "status"
    )
    assert_same_rows(review_queue, [(2, "changed"), (4, "invalid")])


def test_conflict_check_does_not_broadcast_stored_points(spark, tmp_path):
    zone = spark.read.parquet(
        write_table(tmp_path / "zone.parquet", "zone_points", [zone_row()])
    )
    records = [feed_row(1, 0), feed_row(2, 0, pts="0-15"), feed_row(3, 0, pt=2)]
    classified = conflicts.with_status(
        parse_points(make_df(spark, "point_feed", records)), zone
    )
    broadcasts = [
        node
        for node in explain_plan(classified).split("\n\n")
        if ") BroadcastExchange" in node
    ]
    assert all("known_match" in node for node in broadcasts)
    expected = [(1, "same"), (2, "changed"), (3, "new_point")]
    assert_same_rows(classified.select("feed_id", "status"), expected)
