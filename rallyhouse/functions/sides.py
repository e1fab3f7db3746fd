"""Expressions for the two sides of a match. `svr` and `pt_winner` identify a player as 1 or 2."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_side(column: str) -> Column:
    """Check whether the column is 1 or 2. Null input returns null."""
    return F.col(column).isin(1, 2)


def other_side(side: Column) -> Column:
    """Return the opposing side, or null if `side` is not 1 or 2."""
    return by_side(side, F.lit(2), F.lit(1))


def by_side(side: Column, side1_value: Column, side2_value: Column) -> Column:
    """Return `side1_value` for side 1, `side2_value` for side 2, and null otherwise."""
    return F.when(side == 1, side1_value).when(side == 2, side2_value)


def player_name_for_side(side: Column) -> Column:
    """Return the name of the player on the given side."""
    return by_side(side, F.col("player1_name"), F.col("player2_name"))


def opponent_name_for_side(side: Column) -> Column:
    """Return the name of the given side's opponent."""
    return by_side(side, F.col("player2_name"), F.col("player1_name"))


def has_both_names() -> Column:
    """Check whether both player names are non-null, as required for rows in the fact table."""
    return F.isnotnull("player1_name") & F.isnotnull("player2_name")


def has_distinct_players() -> Column:
    """Check whether the names are non-null and distinct, as required for per-player metrics."""
    return F.col("player1_name") != F.col("player2_name")


def server_won() -> Column:
    """Check whether the recorded point winner is the recorded server."""
    return F.col("pt_winner") == F.col("svr")
