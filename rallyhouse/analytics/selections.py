"""Validity filters for analytics. The raw zone retains bad rows that each analysis must exclude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.rounds import with_season_and_group
from rallyhouse.functions.sides import (
    has_both_names,
    is_side,
    player_name_for_side,
    opponent_name_for_side,
    has_distinct_players,
)
from rallyhouse.schemas import MATCH_COLUMNS


def decided_points(points: DataFrame) -> DataFrame:
    """Keep points with both names and a valid server and winner; add `year` and `round_group`."""
    return with_season_and_group(
        points.where(has_both_names() & is_side("svr") & is_side("pt_winner"))
    )


def attributed_points(points: DataFrame) -> DataFrame:
    """Return `decided_points` between distinct players, adding `server` and `returner` names."""
    role_cols = {
        "server": player_name_for_side(F.col("svr")),
        "returner": opponent_name_for_side(F.col("svr")),
    }
    return decided_points(points).where(has_distinct_players()).withColumns(role_cols)


def scored_points(points: DataFrame) -> DataFrame:
    """Keep points usable for match results: distinct players, a `point_id` and a valid winner."""
    return points.where(
        has_distinct_players() & F.isnotnull("point_id") & is_side("pt_winner")
    )


def unambiguous_points(points: DataFrame) -> DataFrame:
    """Keep rows whose `point_id` occurs exactly once in their match."""
    key_cols = (*MATCH_COLUMNS, "point_id")
    value_aggs = [
        F.max(name).alias(name) for name in points.columns if name not in key_cols
    ]
    return (
        points.where(F.isnotnull("point_id"))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("versions"), *value_aggs)
        .where(F.col("versions") == 1)
        .drop("versions")
    )
