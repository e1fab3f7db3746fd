"""Each player's probability of holding serve from every game score."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.analytics.selections import attributed_points
from rallyhouse.functions.scores import (
    ADVANTAGE_IN,
    ADVANTAGE_OUT,
    DEUCE,
    GAME_CALLS,
    call_after,
)
from rallyhouse.functions.sides import server_won


def compute_hold_probabilities(points: DataFrame) -> DataFrame:
    """Compute points played and won, hold probability and point importance per server and score.

    The point win probability is the server's Laplace-smoothed win rate at that score. `importance`
    is the hold probability after winning the point minus the hold probability after losing it.
    """
    score_stats = F.struct(
        F.count("*").alias("points"), F.count_if(server_won()).alias("won")
    )
    servers = (
        attributed_points(points)
        .where(F.col("pts").isin(*GAME_CALLS))
        .groupBy(F.col("server").alias("player_name"), "pts")
        .agg(score_stats.alias("record"))
        .groupBy("player_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("pts", "record"))).alias(
                "records"
            )
        )
    )
    smoothed_rates = F.transform_values(
        "records", lambda _, stats: (stats["won"] + 1) / (stats["points"] + 2)
    )
    score_structs = [
        F.struct(
            F.lit(call).alias("pts"),
            _hold_probability(call).alias("hold_probability"),
            (
                _hold_probability_after_point(call, True)
                - _hold_probability_after_point(call, False)
            ).alias("importance"),
        )
        for call in GAME_CALLS
    ]
    observed_stats = F.try_element_at("records", "pts")
    return (
        _with_hold_probabilities(servers.withColumn("chances", smoothed_rates))
        .select("player_name", "records", F.inline(F.array(*score_structs)))
        .withColumns(
            {name: F.zeroifnull(observed_stats[name]) for name in ("points", "won")}
        )
        .select("player_name", "pts", "points", "won", "hold_probability", "importance")
    )


def _with_hold_probabilities(servers: DataFrame) -> DataFrame:
    """Add a hold probability column per score, by backward induction from deuce's closed form."""
    p_win_both = _point_win_probability(DEUCE) * _point_win_probability(ADVANTAGE_IN)
    p_lose_both = (1 - _point_win_probability(DEUCE)) * (
        1 - _point_win_probability(ADVANTAGE_OUT)
    )
    servers = servers.withColumn(DEUCE, p_win_both / (p_win_both + p_lose_both))
    calls_descending = sorted(
        GAME_CALLS.keys() - {DEUCE}, key=_points_played, reverse=True
    )
    for _, calls in groupby(calls_descending, _points_played):
        servers = servers.withColumns(
            {call: _hold_probability_recurrence(call) for call in calls}
        )
    return servers


def _hold_probability_recurrence(call: str) -> Column:
    p_win = _point_win_probability(call)
    return p_win * _hold_probability_after_point(call, True) + (
        1 - p_win
    ) * _hold_probability_after_point(call, False)


def _points_played(call: str) -> int:
    return sum(GAME_CALLS[call])


def _point_win_probability(call: str) -> Column:
    return F.coalesce(F.try_element_at("chances", F.lit(call)), F.lit(0.5))


def _hold_probability(call: str) -> Column:
    return F.col(call)


def _hold_probability_after_point(call: str, server_wins: bool) -> Column:
    next_call = call_after(call, server_wins)
    return _hold_probability(next_call) if next_call else F.lit(float(server_wins))
