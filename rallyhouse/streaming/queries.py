"""Streaming queries that replay a data directory in three batches, restarting between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rallyhouse.plans.star import Star, get_matches_with_fact_counts
from rallyhouse.plans.zone import read_zone
from rallyhouse.sources.datasets import point_feed, point_lines, table_path, zone_points
from rallyhouse.sources.scratch import new_scratch_path
from rallyhouse.streaming import activity, conflicts, live, loads
from rallyhouse.streaming.playback import replay_files, replay_table


def stream_ingest_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into the raw zone as they arrive, deduplicating across batches."""
    zone_path = new_scratch_path(spark, "zone")
    replay_files(
        point_lines(spark, data_dir),
        partial(loads.start_ingestion, zone_path=zone_path),
    )
    return read_zone(spark, zone_path)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned points into the star schema and return its matches with their fact counts."""
    star = Star(spark, new_scratch_path(spark, "star"))
    replay_table(
        zone_points(spark, data_dir),
        partial(loads.start_star_load, star_path=star.path),
    )
    return get_matches_with_fact_counts(star)


def stream_yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain season counts from the feed, retracting corrected and deleted points."""
    path = new_scratch_path(spark, "season_counts")
    replay_table(
        point_feed(spark, data_dir), partial(live.start_season_counts, path=path)
    )
    return live.read_season_counts(spark, path)


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each match's latest score and point totals from the feed."""
    path = new_scratch_path(spark, "scoreboard")
    replay_table(point_feed(spark, data_dir), partial(live.start_scoreboard, path=path))
    return live.read_scoreboard(spark, path)


def stream_sliding_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points, winners, errors and approaches per tournament in sliding one-hour windows."""
    path = new_scratch_path(spark, "tag_counts")
    replay_table(
        point_feed(spark, data_dir), partial(activity.start_tag_counts, path=path)
    )
    return activity.read_tag_counts(spark, path)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each match's feed into activity sessions: play, resumptions and later edits."""
    path = new_scratch_path(spark, "sessions")
    replay_table(
        point_feed(spark, data_dir), partial(activity.start_play_sessions, path=path)
    )
    return activity.read_play_sessions(spark, path)


def stream_zone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming points against the stored zone and queue invalid or changed ones for review."""
    path = new_scratch_path(spark, "checked")
    zone_path = table_path(data_dir, "zone_points")
    job = partial(conflicts.start_conflict_check, zone_path=zone_path, path=path)
    replay_table(point_feed(spark, data_dir), job)
    checked_df = conflicts.checked_records_table(spark, path).read()
    return checked_df.select("feed_id", "match_id", "pt", "status")
