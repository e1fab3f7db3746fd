"""Seasons and round groups, used to partition the fact table and group its reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATE_ROUND = "Late Round"
EARLY_ROUND = "Early Round"
ALL_ROUNDS = "All Rounds"
ROUND_GROUPS = (LATE_ROUND, EARLY_ROUND)

# Every round code in use, from qualifying to the final.
ROUND_CODES = ("Q1", "Q2", "R128", "R64", "R32", "R16", "RR", "QF", "Q", "SF", "F")
FINAL = "F"
# Finals, semi-finals and quarter-finals. Scorers also record quarter-finals as QF.
LATE_CODES = ("F", "SF", "Q")
LATE_CODES_WITH_QF = (*LATE_CODES, "QF")
# By default, models are trained on the seasons before this one.
LATEST_SEASON = 2025


def season() -> Column:
    """Return the calendar year of the match, aliased as `year`."""
    return F.year("match_date").alias("year")


def is_since_season(start_year: int) -> Column:
    """Check whether the match is in `start_year` or later. Supports predicate pushdown."""
    return F.col("match_date") >= date(start_year, 1, 1)


def round_group(late_codes: Sequence[str] = LATE_CODES) -> Column:
    """Classify rounds in `late_codes` as late and all others, including null, as early."""
    return F.when(F.col("round_code").isin(*late_codes), LATE_ROUND).otherwise(
        EARLY_ROUND
    )


def with_season(df: DataFrame) -> DataFrame:
    """Add the `year` column."""
    return df.withColumn("year", season())


def with_season_and_group(
    df: DataFrame, late_codes: Sequence[str] = LATE_CODES
) -> DataFrame:
    """Add the `year` and `round_group` columns."""
    return df.withColumns({"year": season(), "round_group": round_group(late_codes)})
