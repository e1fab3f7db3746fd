"""Elo ratings in monthly rating periods."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.analytics.matches import player_results
from rallyhouse.functions.rates import column_totals
from rallyhouse.operators.hot_keys import HotKeys, find_hot_keys
from rallyhouse.operators.iteration import IterationContext, loop_over

INITIAL_RATING = 1500.0
# A lead of this many rating points means odds of ten to one.
ELO_SCALE = 400
# Maximum K-factor per match, and maximum total K-factor across a player's matches in a month.
MATCH_WEIGHT, MONTH_WEIGHT = 32.0, 700.0
MONTHS_PER_JOB = 6


def compute_monthly_ratings(points: DataFrame) -> DataFrame:
    """Compute each player's `matches`, `wins` and closing `rating` for every month they played.

    Each month depends on the previous one, so months run sequentially while players are rated in
    parallel. Several months are batched into one job between checkpoints.
    """
    # String literals are not inlined by codegen, so every month's filter reuses the same code.
    month = F.trunc("match_date", "month").cast("string").alias("month")
    matchups = player_results(points).groupBy("player_name", "opponent", month)
    matchups = matchups.agg(
        F.count("*").alias("matches"), F.count_if("won").alias("wins")
    )
    calendar_month = F.year(F.to_date("month")) * 12 + F.month(F.to_date("month"))
    with loop_over(matchups, part=F.floor(calendar_month / MONTHS_PER_JOB)) as loop:
        months = sorted(
            row.month for row in loop.rows.select("month").distinct().collect()
        )
        month_index = (
            F.array_position(F.lit(months).cast("array<string>"), F.col("month")) - 1
        )
        monthly_totals = loop.rows.groupBy("player_name", "month").agg(
            *column_totals(["matches", "wins"])
        )
        monthly_totals = monthly_totals.withColumn(
            "span", F.floor(month_index / MONTHS_PER_JOB)
        )
        history = monthly_totals.join(
            _compute_closing_ratings(loop, monthly_totals, months),
            ["player_name", "span"],
        )
        month_start = F.to_date("month").alias("month_start")
        rating = F.get("closings", (month_index % MONTHS_PER_JOB).cast("int")).alias(
            "rating"
        )
        return loop.finish(
            history.select("player_name", month_start, "matches", "wins", rating)
        )


def _compute_closing_ratings(
    loop: IterationContext, monthly_totals: DataFrame, months: list[str]
) -> DataFrame:
    """Return month-end ratings as `closings` for each `span` (batch of months) and active player.

    A span's final rating is tagged with the player's next active span, so idle players are skipped.
    """
    hot = find_hot_keys(loop.rows, ["player_name"], per=["month"])
    salted_matchups = loop.keep(
        hot.scattered(loop.rows), hot.join_keys, order=["month"]
    )
    player_spans = monthly_totals.groupBy("player_name").agg(
        F.sort_array(F.collect_set("span")).alias("ahead")
    )
    next_span_columns = {"due": F.get("ahead", 0)}
    pending_ratings = loop.cut(
        player_spans.withColumns(next_span_columns | {"rating": F.lit(INITIAL_RATING)})
    )
    empty_closings = F.array().cast("array<double>")
    closing_ratings = pending_ratings.limit(0).select(
        "player_name", F.lit(0), empty_closings
    )
    update_ratings = _monthly_step(hot)
    for span, start in enumerate(range(0, len(months), MONTHS_PER_JOB)):
        initial_state = {
            "closings": empty_closings,
            "ahead": F.slice("ahead", 2, F.size("ahead")),
        }
        ratings = pending_ratings.where(F.col("due") == span).withColumns(initial_state)
        for month in months[start : start + MONTHS_PER_JOB]:
            ratings = update_ratings(
                ratings, salted_matchups.where(F.col("month") == month)
            )
        ratings = loop.cut(
            ratings.withColumns(next_span_columns).sortWithinPartitions("due")
        )
        pending_ratings = pending_ratings.unionByName(ratings.drop("closings"))
        closing_ratings = closing_ratings.union(
            ratings.select("player_name", F.lit(span), "closings")
        )
    return closing_ratings.toDF("player_name", "span", "closings")


def _monthly_step(hot: HotKeys) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a function that updates `rating` from a month's matchups and appends it to `closings`.

    Each matchup emits the player's rating twice, keyed by player and by opponent. This takes one
    shuffle, whereas a second join would take two and double the query plan size every month.
    """
    player = F.col("player_name")
    opponent = F.col("opponent")
    rating = F.col("rating")
    to_self = F.col("to_self")
    from_opponent = ~F.col("to_self")
    message_columns = {
        "player_name": F.when(to_self, player).otherwise(opponent),
        "opponent": F.when(to_self, opponent).otherwise(player),
        "closings": F.when(to_self, F.col("closings")),
        "ahead": F.when(to_self, F.col("ahead")),
    }
    own_rating = F.max(F.when(to_self, rating)).over(Window.partitionBy(*hot.join_keys))
    opponent_expected_wins = F.col("matches") / (
        1 + F.pow(10.0, (F.col("own") - rating) / ELO_SCALE)
    )
    wins_above_expected = F.sum(
        F.when(from_opponent, opponent_expected_wins - F.col("wins"))
    )
    match_count = F.sum(F.when(from_opponent, F.col("matches")))
    k_factor = F.least(F.lit(MATCH_WEIGHT), MONTH_WEIGHT / match_count)
    closing_rating = F.max("own") + F.zeroifnull(k_factor * wins_above_expected)
    closings = F.array_append(F.first("closings", ignorenulls=True), closing_rating)
    remaining_spans = F.first("ahead", ignorenulls=True)
    state_columns = (
        closing_rating.alias("rating"),
        closings.alias("closings"),
        remaining_spans.alias("ahead"),
    )
    to_self_flags = F.explode(
        F.when(opponent.isNull(), F.lit([True])).otherwise(F.lit([True, False]))
    )

    def update_ratings(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
        rated_matchups = hot.copied(ratings).join(matchups, hot.join_keys, "left")
        messages = rated_matchups.withColumn("to_self", to_self_flags).withColumns(
            message_columns
        )
        salted_messages = hot.scattered(messages, by=["opponent"]).withColumn(
            "own", own_rating
        )
        return salted_messages.groupBy(player).agg(*state_columns)

    return update_ratings
