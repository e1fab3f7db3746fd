"""Playing styles: stroke profile similarity and server clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.analytics.selections import attributed_points
from rallyhouse.analytics.shots import stroke_outcomes
from rallyhouse.functions import rally
from rallyhouse.functions.rates import total
from rallyhouse.operators.kmeans import assign_clusters
from rallyhouse.operators.neighbours import find_nearest_neighbours

MIN_STROKES = MIN_SERVE_POINTS = 100
STYLE_FEATURES = ("winner_share", "sv_share", "net_share", "slice_share")


def build_stroke_profiles(points: DataFrame) -> DataFrame:
    """Build a `vector` of relative stroke frequencies per player with at least `MIN_STROKES`."""
    hits = F.col("strokes_hit")
    counts = [
        total(F.when(F.col("stroke") == letter, hits))
        for letter in rally.STROKE_LETTERS
    ]
    return (
        stroke_outcomes(points)
        .groupBy("player_name")
        .agg(F.sum(hits).alias("strokes"), F.array(*counts).alias("counts"))
        .where(F.col("strokes") >= MIN_STROKES)
        .withColumn(
            "vector", F.transform("counts", lambda count: count / F.col("strokes"))
        )
        .select("player_name", "vector")
    )


def find_similar_players(points: DataFrame, k: int = 5) -> DataFrame:
    """Find each player's `k` nearest neighbours by stroke profile."""
    nearest = find_nearest_neighbours(
        build_stroke_profiles(points).toDF("id", "vector"), k
    )
    return nearest.toDF("player_name", "place", "neighbour_name", "distance")


def cluster_server_styles(points: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster frequent servers by their rates of winners, serve-and-volleys, volleys and slices."""
    code = rally.played_rally()
    conditions = (
        code.contains(rally.WINNER),
        rally.is_serve_volley(code),
        rally.has_any_tag(code, rally.VOLLEY_LETTERS),
        rally.has_any_tag(code, rally.SLICE_LETTERS),
    )
    shares = [
        F.avg(cond.cast("int")).alias(name)
        for name, cond in zip(STYLE_FEATURES, conditions)
    ]
    servers = (
        attributed_points(points)
        .where(code.isNotNull())
        .groupBy(F.col("server").alias("player_name"))
        .agg(F.count("*").alias("serve_points"), *shares)
        .where(F.col("serve_points") >= MIN_SERVE_POINTS)
    )
    return assign_clusters(servers, "player_name", STYLE_FEATURES, num_clusters)


def style_means(clustered: DataFrame) -> DataFrame:
    """Return the size and feature means of each cluster from `cluster_server_styles`."""
    means = [F.avg(name).alias(name) for name in STYLE_FEATURES]
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("players"), *means)
