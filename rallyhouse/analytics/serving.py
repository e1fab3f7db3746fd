"""Serve and net play statistics: aces, serve directions, net approaches and success rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.analytics.selections import attributed_points, decided_points
from rallyhouse.functions import rally
from rallyhouse.functions.rates import conditional_counts, percent
from rallyhouse.functions.sides import server_won
from rallyhouse.metrics.counters import counter_conditions
from rallyhouse.operators.ranking import top_n_per_group
from rallyhouse.schemas import FACT_PARTITION_COLUMNS


def ace_leaders(points: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each season's top servers by true aces; `star_points` counts any first-serve winner."""
    conditions = {
        "aces": rally.is_ace(rally.played_rally()),
        "star_points": counter_conditions()["aces"],
        "serve_points": F.lit(True),
    }
    servers = _count_by_season_and_server(points, conditions).where(F.col("aces") > 0)
    ranked = top_n_per_group(
        servers, ["year"], [F.desc("aces"), "serve_points", "player_name"], top_n
    )
    return ranked.select("year", "place", "player_name", *conditions)


def serve_volley_rates(points: DataFrame) -> DataFrame:
    """Compute serve-and-volley attempt, volley and win rates per season and server."""
    base_conditions = counter_conditions()
    conditions = {
        "serve_points": F.lit(True),
        "attempts": base_conditions["sv_attempts"],
        "volleys": base_conditions["sv_volleys"],
        "attempts_won": base_conditions["sv_attempts"] & server_won(),
    }
    return _count_by_season_and_server(points, conditions).withColumns(
        {
            "attempt_rate": percent("attempts", "serve_points"),
            "volley_rate": percent("volleys", "attempts"),
            "win_rate": percent("attempts_won", "attempts"),
        }
    )


def second_serve_outcomes(points: DataFrame) -> DataFrame:
    """Count second-serve points by outcome: double fault, unforced error by side, or other."""
    code = F.col("second_srv")
    has_unforced_error = code.contains(rally.UNFORCED_ERROR)
    has_fault = rally.has_any_tag(code, rally.FAULT_LETTERS)
    outcome = (
        F.when(has_unforced_error & server_won(), "returner_unforced")
        .when(has_unforced_error, "server_unforced")
        .when(server_won(), "other_won")
        .when(
            has_fault & ~rally.has_any_tag(code, rally.STROKE_LETTERS), "double_fault"
        )
        .otherwise("other_lost")
    )
    return (
        decided_points(points)
        .where(code.isNotNull())
        .groupBy(*FACT_PARTITION_COLUMNS, outcome.alias("outcome"))
        .agg(F.count("*").alias("points"))
        .withColumn("share_pct", _percent_of_group("points", *FACT_PARTITION_COLUMNS))
    )


def approaches_by_role(points: DataFrame) -> DataFrame:
    """Compute net approach success rates by player role, using each rally's first approach."""
    code = rally.played_rally()
    stroke_no = F.col("stroke_no")
    approach_by = (
        F.when(stroke_no == 0, "serve_volley")
        .when(rally.hit_by_server(stroke_no), "server")
        .otherwise("returner")
    )
    conditions = {
        "approaches": F.lit(True),
        "won": rally.hit_by_server(stroke_no) == server_won(),
    }
    return (
        decided_points(points)
        .where(code.contains(rally.APPROACH))
        .withColumn(
            "stroke_no", rally.stroke_count(F.substring_index(code, rally.APPROACH, 1))
        )
        .groupBy(*FACT_PARTITION_COLUMNS, approach_by.alias("approach_by"))
        .agg(*conditional_counts(conditions))
        .withColumn("success_rate", percent("won", "approaches"))
    )


def serve_directions(points: DataFrame) -> DataFrame:
    """Compute each player's first- and second-serve distribution and win rate by direction.

    The win rate only includes the serve on which each point was played out.
    """
    serves = (
        attributed_points(points)
        .select(
            "*", F.posexplode(F.array("first_srv", "second_srv")).alias("index", "code")
        )
        .where(F.isnotnull("code"))
        .withColumns({"player_name": F.col("server"), "serve_no": F.col("index") + 1})
    )
    marker = F.substring(F.ltrim("code", F.lit(rally.LET)), 1, 1)
    direction = (
        F.when(marker == "4", "wide")
        .when(marker == "5", "body")
        .when(marker == "6", "centre")
    )
    is_deciding = F.col("serve_no") == rally.serve_number()
    conditions = {
        "serves": F.lit(True),
        "deciding": is_deciding,
        "won": is_deciding & server_won(),
    }
    return (
        serves.groupBy(
            "player_name", "serve_no", direction.otherwise("unknown").alias("direction")
        )
        .agg(*conditional_counts(conditions))
        .withColumn("share_pct", _percent_of_group("serves", "player_name", "serve_no"))
        .withColumn("win_rate", percent("won", "deciding"))
    )


def _count_by_season_and_server(
    points: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    grouped = attributed_points(points).groupBy(
        "year", F.col("server").alias("player_name")
    )
    return grouped.agg(*conditional_counts(conditions))


def _percent_of_group(count_col: str, *group_cols: str) -> Column:
    """Return `count_col` as a percentage of its group total. Intended for small groups."""
    return percent(count_col, F.sum(count_col).over(Window.partitionBy(*group_cols)))
