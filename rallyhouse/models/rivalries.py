"""Graph analysis of players' opponents and head-to-head results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.analytics.matches import player_results
from rallyhouse.functions.rates import conditional_counts, column_totals
from rallyhouse.functions.sides import has_distinct_players
from rallyhouse.operators.components import connected_components
from rallyhouse.operators.joins import prepare_for_skew_join
from rallyhouse.operators.pagerank import pagerank
from rallyhouse.schemas import PLAYER_COLUMNS
from rallyhouse.sources.scratch import materialize


def compute_player_pagerank(points: DataFrame) -> DataFrame:
    """Return each player's wins, losses and PageRank `score`, with edges from loser to winner."""
    won = F.col("won")
    records = player_results(points).groupBy("player_name", "opponent")
    records = materialize(
        records.agg(*conditional_counts({"wins": won, "losses": ~won}))
    )
    defeats = records.where(F.col("losses") > 0).select(
        "player_name", "opponent", "losses"
    )
    scores = pagerank(defeats.toDF("source", "target", "weight")).toDF(
        "player_name", "score"
    )
    players = records.groupBy("player_name").agg(*column_totals(["wins", "losses"]))
    return players.join(scores, "player_name")


def find_opponent_components(points: DataFrame) -> DataFrame:
    """Find the opponent graph's connected components. Ratings are comparable only within one."""
    pair = F.least(*PLAYER_COLUMNS).alias("a"), F.greatest(*PLAYER_COLUMNS).alias("b")
    edges = materialize(points.where(has_distinct_players()).select(*pair).distinct())
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"))
    labels = connected_components(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        endpoints.groupBy("node")
        .agg(F.count("*").alias("opponents"))
        .join(labels, "node")
        .join(prepare_for_skew_join(components), "label")
        .select(
            F.col("node").alias("player_name"),
            "opponents",
            "component",
            "component_size",
        )
    )
