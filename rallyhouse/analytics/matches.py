"""Match, set and game results, plus point streak and momentum statistics."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.analytics.selections import scored_points
from rallyhouse.functions.rates import conditional_counts, percent
from rallyhouse.functions.rounds import FINAL, season
from rallyhouse.functions.scores import (
    BREAK_POINTS,
    GAME_POINTS,
    GAMES_PER_SET,
    in_tiebreak,
)
from rallyhouse.functions.sides import (
    by_side,
    is_side,
    player_name_for_side,
    opponent_name_for_side,
    server_won,
    has_distinct_players,
)
from rallyhouse.operators import id_masks
from rallyhouse.operators.ranking import first_per_group
from rallyhouse.schemas import MATCH_COLUMNS, PLAYER_COLUMNS
from rallyhouse.sources.scratch import materialize


def match_results(points: DataFrame) -> DataFrame:
    """Return one row per match with point totals and `winner`, the side that won the last point.

    Conflicting duplicates of the last point are resolved in favour of player 1.
    """
    player1_won = F.col("pt_winner") == 1
    # Use a numeric key rather than a struct so Spark can use hash instead of sort aggregation.
    ordering_key = F.col("point_id").cast("long") * 2 + player1_won.cast("long")
    conditions = {
        "player1_points": player1_won,
        "player2_points": ~player1_won,
        "second_serves": F.isnotnull("second_srv"),
    }
    return (
        scored_points(points)
        .groupBy(*MATCH_COLUMNS)
        .agg(
            F.max_by("pt_winner", ordering_key).alias("winner"),
            F.max("point_id").alias("last_point_id"),
            *conditional_counts(conditions),
        )
    )


def player_results(points: DataFrame) -> DataFrame:
    """Return one row per match and player, with `player_name`, `opponent` and a `won` flag."""
    side = F.col("side")
    return (
        match_results(points)
        .withColumn("side", F.explode(F.lit([1, 2])))
        .select(
            "match_date",
            player_name_for_side(side).alias("player_name"),
            opponent_name_for_side(side).alias("opponent"),
            (F.col("winner") == side).alias("won"),
        )
    )


def match_summaries(points: DataFrame) -> DataFrame:
    """Return `match_results` with the winner's name and a flag for winning with fewer points."""
    winner = F.col("winner")
    points1 = F.col("player1_points")
    points2 = F.col("player2_points")
    return match_results(points).select(
        *MATCH_COLUMNS,
        player_name_for_side(winner).alias("winner_name"),
        "last_point_id",
        points1,
        points2,
        by_side(winner, points1 < points2, points2 < points1).alias(
            "won_with_fewer_points"
        ),
        "second_serves",
    )


def head_to_head(points: DataFrame) -> DataFrame:
    """Return the head-to-head record per player pair; `player_a` is the name that sorts first."""
    side_a = F.when(F.col("player1_name") < F.col("player2_name"), 1).otherwise(2)
    points1 = F.col("player1_points")
    points2 = F.col("player2_points")
    pair = F.least(*PLAYER_COLUMNS).alias("player_a"), F.greatest(
        *PLAYER_COLUMNS
    ).alias("player_b")
    a_won = F.col("winner") == side_a
    return (
        match_results(points)
        .groupBy(*pair)
        .agg(
            *conditional_counts(
                {"matches": F.lit(True), "wins_a": a_won, "wins_b": ~a_won}
            ),
            F.sum(by_side(side_a, points1, points2)).alias("points_a"),
            F.sum(by_side(side_a, points2, points1)).alias("points_b"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )


def tournament_editions(points: DataFrame) -> DataFrame:
    """Return one row per season and tournament with its date range, totals and `champion`.

    `champion` is null unless a final was recorded and all its records agree on the winner.
    """
    side = F.col("side")
    won_final = F.col("won_final")
    won = F.col("winner") == side
    entrants = (
        match_results(points)
        .withColumn("side", F.explode(F.lit([1, 2])))
        .groupBy(
            season(), "tournament", player_name_for_side(side).alias("player_name")
        )
        .agg(
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.count_if(won).alias("matches_won"),
            F.sum(
                by_side(side, F.col("player1_points"), F.col("player2_points"))
            ).alias("points"),
            F.bool_or(won & (F.col("round_code") == FINAL)).alias("won_final"),
        )
    )
    champion = F.when(
        F.count_if(won_final) == 1, F.max(F.when(won_final, F.col("player_name")))
    )
    return entrants.groupBy("year", "tournament").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("*").alias("players"),
        F.sum("matches_won").alias("matches"),
        F.sum("points").alias("points"),
        champion.alias("champion"),
    )


def set_scores(points: DataFrame) -> DataFrame:
    """Compute each set's final score by adding one game for the winner of its last point."""
    set_no = F.col("set1").cast("long") + F.col("set2") + 1
    has_score = F.isnotnull("gm1") & F.isnotnull("gm2") & is_side("pt_winner")
    points_with_set = points.withColumn("set_no", F.when(has_score, set_no))
    last_points = _last_points(points_with_set, "set_no", ["gm1", "gm2", "pt_winner"])
    games1, games2 = (
        F.col(f"gm{n}") + (F.col("pt_winner") == n).cast("long") for n in (1, 2)
    )
    max_games = F.greatest(games1, games2)
    min_games = F.least(games1, games2)
    won_by_two = (max_games >= GAMES_PER_SET) & (max_games - min_games >= 2)
    won_by_tiebreak = (max_games == GAMES_PER_SET + 1) & (min_games == GAMES_PER_SET)
    return last_points.select(
        *MATCH_COLUMNS,
        "set_no",
        games1.alias("games1"),
        games2.alias("games2"),
        in_tiebreak().alias("tiebreak"),
        (won_by_two | won_by_tiebreak).alias("finished"),
    )


def service_holds(points: DataFrame) -> DataFrame:
    """Count holds, breaks and undecided games per season and tournament.

    Each game is classified by its last point.
    """
    outcomes = {
        "holds": server_won() & F.col("pts").isin(*GAME_POINTS),
        "breaks": ~server_won() & F.col("pts").isin(*BREAK_POINTS),
    }
    valid = is_side("svr") & is_side("pt_winner")
    flagged_points = points.withColumns(
        {
            name: F.coalesce(valid & condition, F.lit(False))
            for name, condition in outcomes.items()
        }
    )
    held, broken = F.col("holds"), F.col("breaks")
    return (
        _last_points(flagged_points, "gm_no", list(outcomes))
        .groupBy(season(), "tournament")
        .agg(
            *conditional_counts(
                {"holds": held, "breaks": broken, "undecided": ~held & ~broken}
            )
        )
        .withColumn("hold_rate", percent(held, held + broken))
    )


def longest_streaks(points: DataFrame) -> DataFrame:
    """Return each player's longest streak of points won, its occurrence count and first date."""
    win_masks = materialize(
        _point_bitmasks(
            points.where(has_distinct_players()), _side_conditions("won", "pt_winner")
        )
    )
    by_winner = win_masks.select(
        "*", F.posexplode(F.array("won1", "won2")).alias("index", "won")
    )
    streaks = id_masks.compute_run_lengths(by_winner, [*MATCH_COLUMNS, "index"], "won")
    player = player_name_for_side(F.col("index") + 1).alias("player_name")
    streak_counts = streaks.groupBy(
        player, F.col("length").alias("longest_streak")
    ).agg(F.count("*").alias("times_reached"), F.min("match_date").alias("first_date"))
    return first_per_group(streak_counts, ["player_name"], [F.desc("longest_streak")])


def momentum(points: DataFrame, lookback: int = 3) -> DataFrame:
    """Compute server win rate by season and win/loss pattern of the previous `lookback` points."""
    valid = is_side("svr") & is_side("pt_winner")
    conditions = _side_conditions("served", "svr") | _side_conditions(
        "won", "pt_winner"
    )
    masks = _point_bitmasks(
        points, {name: cond & valid for name, cond in conditions.items()}
    )
    histories = ["".join(outcomes) for outcomes in product("WL", repeat=lookback)]
    server_masks = F.array(
        F.array("served1", "won1", "won2"), F.array("served2", "won2", "won1")
    )
    served, won, lost = (F.col("server")[index] for index in range(3))

    pattern_mask = id_masks.shift_mask(served, 0)
    for lag in range(1, lookback + 1):
        outcome_mask = F.when(F.substring("history", -lag, 1) == "W", won).otherwise(
            lost
        )
        pattern_mask = pattern_mask.bitwiseAND(id_masks.shift_mask(outcome_mask, lag))
    count_masks = {
        "points": pattern_mask,
        "server_won": pattern_mask.bitwiseAND(id_masks.shift_mask(won, 0)),
    }
    return (
        id_masks.with_previous_word(masks, MATCH_COLUMNS, list(conditions))
        .withColumn("server", F.explode(server_masks))
        .withColumn("history", F.explode(F.lit(histories)))
        .groupBy(season(), "history")
        .agg(
            *[
                F.sum(F.bit_count(mask)).alias(name)
                for name, mask in count_masks.items()
            ]
        )
        .where(F.col("points") > 0)
        .withColumn("server_win_rate", percent("server_won", "points"))
    )


def _last_points(points: DataFrame, group_col: str, value_cols: list[str]) -> DataFrame:
    """Return `value_cols` from the last point per match and non-null `group_col`.

    Points with a duplicated `point_id` are excluded.
    """
    unique_points, _ = id_masks.split_duplicates(points, MATCH_COLUMNS, "point_id")
    grouped = unique_points.where(F.isnotnull(group_col)).groupBy(
        *MATCH_COLUMNS, group_col
    )
    return grouped.agg(*[F.max_by(name, "point_id").alias(name) for name in value_cols])


def _side_conditions(prefix: str, column: str) -> dict[str, Column]:
    return {f"{prefix}{side}": F.col(column) == side for side in (1, 2)}


def _point_bitmasks(points: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Build a point bitmask per match, bitmap word and condition, excluding duplicated ids."""
    masks = [
        id_masks.id_mask_where(cond).alias(name) for name, cond in conditions.items()
    ]
    return (
        id_masks.group_by_word(
            points.where(F.isnotnull("point_id")), MATCH_COLUMNS, "point_id"
        )
        .agg(*masks, id_masks.duplicate_id_mask().alias("repeated"))
        .withColumns(
            {
                name: id_masks.mask_difference(F.col(name), F.col("repeated"))
                for name in conditions
            }
        )
        .drop("repeated")
    )
