"""Rating and model queries over a data directory. Side outputs are written to `output_dir`."""

from pyspark.sql import DataFrame, SparkSession

from rallyhouse.models import (
    elo,
    holds,
    in_play,
    leverage,
    matching,
    rivalries,
    skills,
    stroke_sequences,
    styles,
    winners,
)
from rallyhouse.sources.datasets import match_formats, raw_points, zone_points
from rallyhouse.sources.scratch import side_output_path, write_and_reload


def player_elo_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate players over time by their match results, in monthly Elo rating periods."""
    return elo.compute_monthly_ratings(zone_points(spark, data_dir))


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all players by the quality of their wins, using PageRank."""
    return rivalries.compute_player_pagerank(zone_points(spark, data_dir))


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into the connected components of the opponent graph."""
    return rivalries.find_opponent_components(zone_points(spark, data_dir))


def dim_player_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a player's name to its canonical name."""
    return matching.conform_player_names(zone_points(spark, data_dir))


def near_duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that are stored twice under different ids."""
    return matching.find_duplicate_matches(zone_points(spark, data_dir))


def hold_probability_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's hold probability at every game score."""
    return holds.compute_hold_probabilities(zone_points(spark, data_dir))


def point_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the server's match win probability and the leverage for every point.

    The match format is taken from the organisers' list where available.
    """
    return leverage.compute_point_leverage(
        zone_points(spark, data_dir), match_formats(spark, data_dir)
    )


def point_leverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every point's leverage, and rank players by performance on high-leverage points.

    Reads only the zone, as the match format is inferred from the scores.
    """
    points = leverage.compute_point_leverage(zone_points(spark, data_dir))
    return leverage.rank_clutch_players(
        write_and_reload(points, side_output_path(spark, output_dir, "swings"))
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by stroke profile."""
    return styles.find_similar_players(zone_points(spark, data_dir))


def player_style_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster servers into four playing styles, and write each cluster's feature means."""
    clustered = styles.cluster_server_styles(zone_points(spark, data_dir))
    write_and_reload(
        styles.style_means(clustered),
        side_output_path(spark, output_dir, "style_means"),
    )
    return clustered


def serve_return_skill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's serve and return skill, adjusted for opponent strength."""
    return skills.estimate_player_skills(zone_points(spark, data_dir))


def in_play_win_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the in-play model, and predict win probabilities for the latest season's points."""
    model_path = side_output_path(spark, output_dir, "in_play_model")
    return in_play.forecast_season(zone_points(spark, data_dir), model_path).points


def missing_winner_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model that predicts point winners from rally codes, and score the raw points."""
    zone = zone_points(spark, data_dir)
    raw = raw_points(spark, data_dir)
    return winners.forecast_winners(
        zone, raw, side_output_path(spark, output_dir, "winner_model")
    ).points


def shot_sequence_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a stroke n-gram model, and score the latest season's matches by cross-entropy."""
    model_path = side_output_path(spark, output_dir, "stroke_chances")
    return stroke_sequences.score_season(zone_points(spark, data_dir), model_path)
