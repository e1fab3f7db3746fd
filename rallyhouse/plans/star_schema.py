"""Transformations that build the match dimension, player dimension and point fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.keys import key_shape, match_key, pairing_key, player_key
from rallyhouse.functions.rounds import LATE_CODES, with_season_and_group
from rallyhouse.functions.sides import has_both_names, by_side
from rallyhouse.schemas import (
    FACT_COLUMN_MAP,
    MATCH_COLUMNS,
    PAIRING_COLUMNS,
    PLAYER_COLUMNS,
    STORED_FACT_SCHEMA,
)


def build_match_dimension(
    points: DataFrame, late_codes: Sequence[str] = LATE_CODES, round_in_key: bool = True
) -> DataFrame:
    """Return one row per match, with `match_key`, `year` and `round_group`."""
    matches = points.select(*MATCH_COLUMNS).distinct()
    keyed = matches.withColumn(
        "match_key", match_key() if round_in_key else pairing_key()
    )
    return with_season_and_group(keyed, late_codes)


def extract_player_names(df: DataFrame) -> DataFrame:
    """Unpivot both player columns into `player_name` in one pass, keeping duplicates and nulls."""
    return df.select(F.explode(F.array(*PLAYER_COLUMNS)).alias("player_name"))


def build_player_dimension(names: DataFrame, first_id: int = 0) -> DataFrame:
    """Return one row per distinct `player_name`, with its key and an id of at least `first_id`.

    Ids are unique but not consecutive, since that would require a global sort.
    """
    return names.distinct().select(
        "player_name",
        player_key("player_name").alias("player_key"),
        (F.monotonically_increasing_id() + first_id).alias("player_id"),
    )


def build_point_fact(
    points: DataFrame, late_codes: Sequence[str] = LATE_CODES
) -> DataFrame:
    """Return one fact row per point that has both player names.

    The key, year and round group are derived from the point's own columns, so the largest table
    is built without a join or a shuffle.
    """
    valid_points = with_season_and_group(points.where(has_both_names()), late_codes)
    return _to_fact_schema(valid_points.withColumn("match_key", match_key()))


def find_multi_round_pairings(dim_match: DataFrame) -> DataFrame:
    """Return one row per round, with its round group, for pairings listed in multiple rounds."""
    multi_round = dim_match.groupBy(*PAIRING_COLUMNS).count().where(F.col("count") > 1)
    pairing_rounds = dim_match.select(
        *PAIRING_COLUMNS, F.col("round_group").alias("listed_group")
    )
    return pairing_rounds.join(multi_round, list(PAIRING_COLUMNS), "left_semi")


def build_pairing_fact(
    points: DataFrame,
    multi_round_pairings: DataFrame,
    late_codes: Sequence[str] = LATE_CODES,
) -> DataFrame:
    """Build the fact table keyed without the round: one row per point and round of its pairing.

    Equivalent to an inner join of points and the match dimension on date, tournament and names.
    Only the rows from `find_multi_round_pairings` cause fan-out, so only that small subset of the
    dimension is joined.
    """
    valid_points = with_season_and_group(points.where(has_both_names()), late_codes)
    joined = valid_points.join(multi_round_pairings, list(PAIRING_COLUMNS), "left")
    group = F.coalesce("listed_group", "round_group")
    return _to_fact_schema(
        joined.withColumns({"match_key": pairing_key(), "round_group": group})
    )


def derive_point_player_keys(points: DataFrame) -> DataFrame:
    """Derive the player dimension keys of each fact row's server, returner and winner."""
    keyed = points.where(has_both_names()).withColumns(
        {"key1": player_key("player1_name"), "key2": player_key("player2_name")}
    )
    key1, key2 = F.col("key1"), F.col("key2")
    return keyed.select(
        match_key().alias("match_key"),
        "point_id",
        by_side(F.col("svr"), key1, key2).alias("server_key"),
        by_side(F.col("svr"), key2, key1).alias("returner_key"),
        by_side(F.col("pt_winner"), key1, key2).alias("winner_key"),
    )


def with_key_shape(matches: DataFrame) -> DataFrame:
    """Add `key_shape`, which with `match_key` forms the join key between matches and facts."""
    return matches.withColumn("key_shape", key_shape())


def with_zone_column_names(fact: DataFrame) -> DataFrame:
    """Rename the fact columns to the zone column names that the metric definitions use."""
    return fact.withColumnsRenamed(
        {fact_col: zone_col for zone_col, fact_col in FACT_COLUMN_MAP.items()}
    )


def _to_fact_schema(keyed_points: DataFrame) -> DataFrame:
    renamed = with_key_shape(keyed_points).withColumnsRenamed(FACT_COLUMN_MAP)
    return renamed.select(*STORED_FACT_SCHEMA.names)
