"""Compute point leverage and rank players by their performance on high-leverage points.

A point's leverage is the server's match win probability after winning it, minus that after
losing it (Morris, 1977). The probabilities assume two equal players who each win their serve
points at the overall rate. Leverage therefore depends on the score and not on the players, so
it can be used to compare them.
"""

from functools import cache
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.analytics.selections import attributed_points, decided_points
from rallyhouse.functions.rates import percent, total, column_totals
from rallyhouse.functions.scores import (
    GAME_CALLS,
    GAMES_PER_SET,
    POINTS_PER_GAME,
    POINTS_PER_TIEBREAK,
    in_tiebreak,
    call_to_points,
)
from rallyhouse.functions.sides import by_side, server_won
from rallyhouse.operators.joins import join_null_safe
from rallyhouse.operators.ordered_groups import build_ordered_groups
from rallyhouse.schemas import (
    DOUBLE,
    INT,
    MATCH_COLUMNS,
    PLAYER_COLUMNS,
    SCORE_COLUMNS,
    schema_of,
)
from rallyhouse.sources.literals import create_literal_table
from rallyhouse.sources.scratch import materialize

# Minimum leverage for a big point. About one point in eight reaches it.
HIGH_LEVERAGE_THRESHOLD = 0.1

_STATE_COLUMNS = (
    "sets_to_win",
    "sets",
    "rival_sets",
    "games",
    "rival_games",
    "held",
    "rival_held",
)
_WIN_PROBABILITY_SCHEMA = schema_of(
    **dict.fromkeys(_STATE_COLUMNS, INT), server_win_chance=DOUBLE, leverage=DOUBLE
)


def build_win_probability_table(serve_rate: float) -> list[tuple]:
    """Return the win probability and leverage of every score, from the server's perspective."""

    def expected_value(if_won: float, if_lost: float) -> float:
        return serve_rate * if_won + (1 - serve_rate) * if_lost

    @cache
    def prob_win_set(games: int, opp_games: int, points: int, opp_points: int) -> float:
        if max(games, opp_games) >= GAMES_PER_SET and abs(games - opp_games) >= 2:
            return float(games > opp_games)
        lead = points - opp_points
        if games == opp_games == GAMES_PER_SET:
            if max(points, opp_points) >= POINTS_PER_TIEBREAK and abs(lead) >= 2:
                return float(lead > 0)
            if points == opp_points >= POINTS_PER_TIEBREAK - 1:
                return 0.5
        else:
            after_hold = 1 - prob_win_set(opp_games, games + 1, 0, 0)
            after_break = 1 - prob_win_set(opp_games + 1, games, 0, 0)
            if max(points, opp_points) >= POINTS_PER_GAME and abs(lead) >= 2:
                return after_hold if lead > 0 else after_break
            if points == opp_points >= POINTS_PER_GAME - 1:
                hold_prob = serve_rate**2 / (serve_rate**2 + (1 - serve_rate) ** 2)
                return hold_prob * after_hold + (1 - hold_prob) * after_break
        return expected_value(*probs_after_point(games, opp_games, points, opp_points))

    def probs_after_point(
        games: int, opp_games: int, points: int, opp_points: int
    ) -> list[float]:
        next_scores = [(points + 1, opp_points), (points, opp_points + 1)]
        if games == opp_games == GAMES_PER_SET and (points + opp_points) % 2 == 0:
            return [
                1 - prob_win_set(games, games, opp, own) for own, opp in next_scores
            ]
        return [
            prob_win_set(games, opp_games, *next_score) for next_score in next_scores
        ]

    @cache
    def prob_win_match(needed: int, opp_needed: int) -> float:
        if not needed or not opp_needed:
            return float(not needed)
        return (
            prob_win_match(needed - 1, opp_needed)
            + prob_win_match(needed, opp_needed - 1)
        ) / 2

    table = []
    for to_win, score in product((2, 3), _enumerate_set_scores()):
        if_won, if_lost = probs_after_point(*score)
        for sets, opp_sets in product(range(to_win), repeat=2):
            if_set_lost = prob_win_match(to_win - sets, to_win - opp_sets - 1)
            set_leverage = (
                prob_win_match(to_win - sets - 1, to_win - opp_sets) - if_set_lost
            )
            win_prob = if_set_lost + set_leverage * expected_value(if_won, if_lost)
            table.append(
                (
                    to_win,
                    sets,
                    opp_sets,
                    *score,
                    win_prob,
                    set_leverage * (if_won - if_lost),
                )
            )
    return table


def _enumerate_set_scores() -> list[tuple[int, int, int, int]]:
    n_games = GAMES_PER_SET
    n_points = POINTS_PER_TIEBREAK
    game_scores = [
        *product(range(n_games), repeat=2),
        (n_games, n_games - 1),
        (n_games - 1, n_games),
    ]
    tiebreak_scores = [
        *product(range(n_points), repeat=2),
        (n_points, n_points - 1),
        (n_points - 1, n_points),
    ]
    regular_scores = [
        (*games, *points) for games in game_scores for points in GAME_CALLS.values()
    ]
    return regular_scores + [(n_games, n_games, *points) for points in tiebreak_scores]


def find_best_of_five_matches(
    points: DataFrame, formats: DataFrame | None = None
) -> DataFrame:
    """Return the matches played as best of five.

    `formats` takes precedence if it lists a match with a `best_of` of 3 or 5, but not both. Any
    other match qualifies if at least `POINTS_PER_GAME` rows show a player with two sets. This
    fallback misses matches that were abandoned early.
    """
    two_set_rows = points.where(F.greatest("set1", "set2") == 2).select(*MATCH_COLUMNS)
    evidence = two_set_rows.withColumn("best_of", F.lit(None).cast(INT))
    if formats is not None:
        evidence = evidence.union(
            formats.where(F.col("best_of").isin(3, 5)).select(*evidence.columns)
        )
    declared = F.when(F.min("best_of") == F.max("best_of"), F.max("best_of") == 5)
    inferred = F.count_if(F.isnull("best_of")) >= POINTS_PER_GAME
    matches = evidence.groupBy(*MATCH_COLUMNS).agg(
        F.coalesce(declared, inferred).alias("is_long")
    )
    return matches.where("is_long").drop("is_long")


def compute_point_leverage(
    points: DataFrame, formats: DataFrame | None = None
) -> DataFrame:
    """Return each point with its `server_win_chance` and `leverage`, null for an invalid score.

    Matches not returned by `find_best_of_five_matches` are treated as best of three.
    """
    smoothed_rate = (F.count_if(server_won()) + 1) / (F.count("*") + 2)
    (serve_rate,) = decided_points(points).agg(smoothed_rate).first()
    win_probs = create_literal_table(
        points.sparkSession,
        build_win_probability_table(serve_rate),
        _WIN_PROBABILITY_SCHEMA,
    )
    best_of_five = materialize(find_best_of_five_matches(points, formats)).withColumn(
        "is_long", F.lit(True)
    )

    def order_server_first(player1_col: str, player2_col: str) -> list:
        player1 = F.col(player1_col)
        player2 = F.col(player2_col)
        return [
            by_side(F.col("svr"), player1, player2),
            by_side(F.col("svr"), player2, player1),
        ]

    # Tiebreak scores beyond 6-6 reduce to the equivalent state at or next to 6-6.
    excess = F.greatest(
        F.least("held", "rival_held") - (POINTS_PER_TIEBREAK - 1), F.lit(0)
    )
    state = [
        F.when(F.col("is_long"), 3).otherwise(2),
        *order_server_first("set1", "set2"),
        *order_server_first("gm1", "gm2"),
        *call_to_points(F.col("pts"), in_tiebreak()),
    ]
    output_columns = (
        *MATCH_COLUMNS,
        "point_id",
        *SCORE_COLUMNS,
        "pt_winner",
        "sets_to_win",
    )
    return (
        join_null_safe(points, best_of_five, MATCH_COLUMNS, "left")
        .withColumns(dict(zip(_STATE_COLUMNS, state)))
        .withColumns({name: F.col(name) - excess for name in ("held", "rival_held")})
        .join(F.broadcast(win_probs), list(_STATE_COLUMNS), "left")
        .select(*output_columns, "server_win_chance", "leverage")
    )


def rank_clutch_players(
    points: DataFrame, threshold: float = HIGH_LEVERAGE_THRESHOLD
) -> DataFrame:
    """Rank all players by how much their performance improves with leverage.

    `clutch_wins` is the total leverage of the points a player won, minus the total expected from
    their own serve and return win rates: the matches gained by timing alone. `place` is based on
    its z-score, `clutch_score`, so that small samples do not dominate the ranking.
    """
    leverage, won = F.col("leverage"), F.col("won")
    player_points = attributed_points(points.where(leverage.isNotNull())).select(
        "*", F.posexplode(F.array(*PLAYER_COLUMNS)).alias("index", "player_name")
    )
    side = F.col("index") + 1
    role_stats = (
        player_points.withColumn("won", F.col("pt_winner") == side)
        .groupBy("player_name", F.col("svr") == side)
        .agg(
            F.count("*").alias("points"),
            F.count_if(won).alias("points_won"),
            F.count_if(leverage >= threshold).alias("big_points"),
            F.count_if((leverage >= threshold) & won).alias("big_points_won"),
            (F.count("*") * F.covar_pop(leverage, won.cast("int"))).alias(
                "clutch_wins"
            ),
            (F.count("*") * F.var_pop(leverage) * F.var_pop(won.cast("int"))).alias(
                "variance"
            ),
        )
    )
    count_columns = ["points", "points_won", "big_points", "big_points_won"]
    z_score = F.zeroifnull(
        F.try_divide(total("clutch_wins"), F.sqrt(total("variance")))
    )
    players = role_stats.groupBy("player_name").agg(
        *column_totals([*count_columns, "clutch_wins"]),
        F.round(z_score, 9).alias("clutch_score"),
    )
    rank_input = materialize(
        players.withColumns({"field": F.lit(0), "behind": -F.col("clutch_score")})
    )
    ranked = build_ordered_groups(
        rank_input, ["field"], ["behind", "player_name"]
    ).with_position("place")
    return ranked.rows.select(
        "place",
        "player_name",
        *count_columns,
        percent("points_won", "points").alias("win_rate"),
        percent("big_points_won", "big_points").alias("big_point_win_rate"),
        "clutch_wins",
        "clutch_score",
    )
