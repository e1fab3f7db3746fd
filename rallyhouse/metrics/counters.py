"""Point counters underlying all metrics, shared by every layout and stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions import rally
from rallyhouse.functions.rates import conditional_counts
from rallyhouse.functions.rounds import with_season_and_group
from rallyhouse.functions.sides import has_both_names, server_won
from rallyhouse.schemas import INT, schema_of
from rallyhouse.sources.literals import create_literal_table

# Counters that depend only on the two rally codes.
CODE_COUNTERS = (
    "points",
    "aces",
    "sv_attempts",
    "sv_volleys",
    "second_serves",
    "second_serve_errors",
    "approaches",
)
STANDARD_COUNTERS = (*CODE_COUNTERS, "approaches_won")


def counter_conditions(names: Sequence[str] = STANDARD_COUNTERS) -> dict[str, Column]:
    """Return the condition a point must satisfy to count towards each named counter.

    `aces` is intentionally broad: it counts any winner in a first-serve rally. `approaches_player1`
    credits player 1 regardless of who served, while `approaches_won` credits the server.
    """
    first_serve = F.col("first_srv")
    second_serve = F.col("second_srv")
    has_approach = first_serve.contains(rally.APPROACH)
    conditions = {
        "points": F.lit(True),
        "aces": first_serve.contains(rally.WINNER),
        "sv_attempts": rally.is_serve_volley(first_serve)
        | rally.is_serve_volley(second_serve),
        "sv_volleys": rally.reaches_volley(first_serve)
        | rally.reaches_volley(second_serve),
        "second_serves": second_serve.isNotNull(),
        "second_serve_errors": second_serve.contains(rally.UNFORCED_ERROR),
        "approaches": has_approach,
        "approaches_won": has_approach & server_won(),
        "approaches_player1": has_approach & (F.col("pt_winner") == 1),
    }
    return {name: conditions[name] for name in names}


def select_fact_points(zone_points: DataFrame) -> DataFrame:
    """Select the zone rows that belong in the fact table, adding `year` and `round_group`."""
    return with_season_and_group(zone_points.where(has_both_names()))


def count_points(
    points: DataFrame,
    group_cols: Sequence[str],
    names: Sequence[str] = STANDARD_COUNTERS,
) -> DataFrame:
    """Aggregate the named counters for each group in a single pass."""
    return points.groupBy(*group_cols).agg(
        *conditional_counts(counter_conditions(names))
    )


def pad_years(counts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Append an otherwise null row per year, so every year appears when aggregating by year."""
    placeholders = create_literal_table(
        counts.sparkSession, [(year,) for year in years], schema_of(year=INT)
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)
