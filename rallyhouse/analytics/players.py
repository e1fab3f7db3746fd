"""Serve and return statistics per player, whether listed as player 1 or player 2."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.analytics.selections import attributed_points
from rallyhouse.functions.rates import percent, column_totals
from rallyhouse.functions.rounds import season
from rallyhouse.functions.scores import BREAK_POINTS
from rallyhouse.functions.sides import server_won
from rallyhouse.schemas import MATCH_COLUMNS


def player_match_stats(
    points: DataFrame, on_serve: Mapping[str, Column], on_return: Mapping[str, Column]
) -> DataFrame:
    """Count the serve and return points matching each condition, per match and player.

    Points are aggregated per match before exploding by player to avoid duplicating point rows.
    """

    def build_stats(side: int) -> Column:
        is_server = F.col("svr") == side
        return F.struct(
            F.col(f"player{side}_name").alias("player_name"),
            *[
                F.count_if(is_server & cond).alias(name)
                for name, cond in on_serve.items()
            ],
            *[
                F.count_if(~is_server & cond).alias(name)
                for name, cond in on_return.items()
            ],
        )

    by_match = attributed_points(points).groupBy(*MATCH_COLUMNS)
    match_stats = by_match.agg(F.array(build_stats(1), build_stats(2)).alias("lines"))
    return match_stats.select(*MATCH_COLUMNS, F.inline("lines"))


def season_stats(points: DataFrame) -> DataFrame:
    """Aggregate serve and return points per season and player.

    `dominance_ratio` is the share of return points won divided by the share of serve points lost.
    """
    is_first_serve = F.isnull("second_srv")
    won = server_won()
    on_serve = {
        "first_serve_points": is_first_serve,
        "first_serve_won": is_first_serve & won,
        "second_serve_points": ~is_first_serve,
        "second_serve_won": ~is_first_serve & won,
    }
    on_return = {"return_points": F.lit(True), "return_won": ~won}
    serve_points = F.col("first_serve_points") + F.col("second_serve_points")
    serve_points_lost = (
        serve_points - F.col("first_serve_won") - F.col("second_serve_won")
    )
    return_win_rate = F.try_divide("return_won", "return_points")
    dominance_ratio = F.try_divide(
        return_win_rate, F.try_divide(serve_points_lost, serve_points)
    )
    return (
        player_match_stats(points, on_serve, on_return)
        .groupBy(season(), "player_name")
        .agg(F.count("*").alias("matches"), *column_totals([*on_serve, *on_return]))
        .withColumn("dominance_ratio", dominance_ratio)
    )


def break_points(points: DataFrame) -> DataFrame:
    """Compute break point save and conversion rates, plus the win rate on other serve points."""
    is_break_point = F.coalesce(F.col("pts").isin(*BREAK_POINTS), F.lit(False))
    won = server_won()
    on_serve = {"faced": is_break_point, "saved": is_break_point & won}
    on_other_serve = {
        "other_points": ~is_break_point,
        "other_won": ~is_break_point & won,
    }
    on_return = {"chances": is_break_point, "converted": is_break_point & ~won}
    rates = {
        "save_rate": percent("saved", "faced"),
        "conversion_rate": percent("converted", "chances"),
        "other_serve_rate": percent("other_won", "other_points"),
    }
    return (
        player_match_stats(points, on_serve | on_other_serve, on_return)
        .groupBy("player_name")
        .agg(*column_totals([*on_serve, *on_return, *on_other_serve]))
        .withColumns(rates)
        .drop(*on_other_serve)
    )


def rolling_form(points: DataFrame, days: int = 52 * 7) -> DataFrame:
    """Compute serve and return statistics over the trailing `days` per player and match date.

    Rows are pre-aggregated by day, so the window size is bounded regardless of match volume.
    """
    on_serve = {"serve_points": F.lit(True), "serve_won": server_won()}
    on_return = {"return_points": F.lit(True), "return_won": ~server_won()}
    count_cols = [*on_serve, *on_return]
    window = Window.partitionBy("player_name").orderBy(F.unix_date("match_date"))
    return (
        player_match_stats(points, on_serve, on_return)
        .groupBy("player_name", "match_date")
        .agg(*column_totals(count_cols))
        .withColumns(
            {
                name: F.sum(name).over(window.rangeBetween(1 - days, 0))
                for name in count_cols
            }
        )
        .withColumn("serve_rate", percent("serve_won", "serve_points"))
        .withColumn("return_rate", percent("return_won", "return_points"))
    )
