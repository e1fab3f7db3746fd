"""Tennis analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rallyhouse.analytics import matches, players, serving, shots
from rallyhouse.sources.datasets import zone_points
from rallyhouse.sources.scratch import new_scratch_path


def ace_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's top ten servers by true aces."""
    return serving.ace_leaders(zone_points(spark, data_dir))


def serve_volley_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's serve-and-volley attempt, volley and win rates."""
    return serving.serve_volley_rates(zone_points(spark, data_dir))


def second_serve_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count second-serve points by outcome, including double faults and unforced errors by side."""
    return serving.second_serve_outcomes(zone_points(spark, data_dir))


def approach_success_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net approach success rates by the approaching player's role."""
    return serving.approaches_by_role(zone_points(spark, data_dir))


def serve_direction_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's serve distribution and win rate by direction."""
    return serving.serve_directions(zone_points(spark, data_dir))


def shot_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode rally codes into a persisted fact table with one row per stroke."""
    return shots.build_shot_fact(
        zone_points(spark, data_dir), new_scratch_path(spark, "shot")
    ).read()


def rally_length_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rally length distribution and the server win rate by length."""
    return shots.rally_lengths(zone_points(spark, data_dir))


def point_endings_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's strokes, winners and errors by stroke type."""
    return shots.stroke_outcomes(zone_points(spark, data_dir))


def frequent_shot_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five most frequent three-stroke patterns."""
    return shots.top_stroke_patterns(zone_points(spark, data_dir))


def match_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll points up to one row per match, with its winner and point totals."""
    return matches.match_summaries(zone_points(spark, data_dir))


def tournament_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll matches up to one row per season and tournament, with its totals and champion."""
    return matches.tournament_editions(zone_points(spark, data_dir))


def set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the final score of every set from the running scores."""
    return matches.set_scores(zone_points(spark, data_dir))


def service_game_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service hold rate per season and tournament."""
    return matches.service_holds(zone_points(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record per player pair, regardless of listing order."""
    return matches.head_to_head(zone_points(spark, data_dir))


def longest_point_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's longest streak of consecutive points won."""
    return matches.longest_streaks(zone_points(spark, data_dir))


def point_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the server win rate conditioned on the outcomes of the previous three points."""
    return matches.momentum(zone_points(spark, data_dir))


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's serve and return statistics per season."""
    return players.season_stats(zone_points(spark, data_dir))


def break_point_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's break point save and conversion rates."""
    return players.break_points(zone_points(spark, data_dir))


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's serve and return statistics over a rolling 52-week window."""
    return players.rolling_form(zone_points(spark, data_dir))
