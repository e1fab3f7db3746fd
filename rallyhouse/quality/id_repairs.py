"""Proposes repairs for match ids that positional parsing gets wrong.

A hyphen inside a tournament or player name shifts the later fields. The round code marks the end
of the tournament, but nothing in the id marks the end of the first player's name. Every hyphen is
therefore tried as the split point, and the split whose names are best supported by the rest of
the delivery is selected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.functions.match_ids import SEPARATOR, id_date
from rallyhouse.functions.rounds import ROUND_CODES
from rallyhouse.quality.deliveries import audit_match_ids
from rallyhouse.schemas import MATCH_COLUMNS, PLAYER_COLUMNS, ZONE_COLUMNS
from rallyhouse.sources.scratch import materialize

_DELIMITED_DATE_PATTERN = r"\A([0-9]{4})[-/.]([0-9]{2})[-/.]([0-9]{2})-"
_ROUND_SPLIT_PATTERN = rf"(?i)\A[0-9]{{8}}-[^-]+-(.+?)-({'|'.join(ROUND_CODES)})-(.+)\z"


def propose_repairs(raw: DataFrame) -> DataFrame:
    """Return one proposed repair per id that is malformed or has a lowercase round code.

    `status` is `repaired`, `ambiguous` if several name splits are equally likely (the names are
    then null), or `unreadable` if the id lacks a field or a valid date.
    """
    is_valid = F.col("well_formed") & (F.col("round_code") == F.upper("round_code"))
    ids = materialize(
        audit_match_ids(raw).select("match_id", "row_count", is_valid.alias("sound"))
    )
    splits = _generate_candidate_splits(ids)
    best_splits = _select_best_splits(
        splits.where(~F.col("sound")), materialize(_score_candidate_names(splits))
    )
    status = (
        F.when(F.isnull("match_date"), "unreadable")
        .when(F.isnull("player1_name"), "ambiguous")
        .otherwise("repaired")
    )
    invalid_ids = ids.where(~F.col("sound")).join(best_splits, "match_id", "left")
    return invalid_ids.select(
        "match_id", status.alias("status"), *MATCH_COLUMNS, "row_count"
    )


def recover_quarantined_points(rejected: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the id repairs to quarantined rows and return the distinct zone rows recovered."""
    repaired_ids = repairs.where(F.col("status") == "repaired").select(
        "match_id", *MATCH_COLUMNS
    )
    points_with_winner = rejected.where(F.isnotnull("pt_winner")).withColumnRenamed(
        "pt", "point_id"
    )
    return (
        points_with_winner.join(materialize(repaired_ids), "match_id")
        .select(*ZONE_COLUMNS)
        .distinct()
    )


def _generate_candidate_splits(ids: DataFrame) -> DataFrame:
    """Return one row per id and hyphen that could separate the two player names."""
    normalized_id = F.regexp_replace(
        F.trim("match_id"), _DELIMITED_DATE_PATTERN, "$1$2$3-"
    )
    tournament, round_code, names = (
        F.regexp_extract("tidy", _ROUND_SPLIT_PATTERN, n) for n in (1, 2, 3)
    )
    fields = {
        "match_date": id_date(F.col("tidy")),
        "tournament": tournament,
        "round_code": F.upper(round_code),
        "parts": F.split(names, SEPARATOR),
    }
    split_at = F.col("cut")
    num_parts = F.array_size("parts")
    return (
        ids.withColumn("tidy", normalized_id)
        .withColumns(fields)
        .where(
            F.isnotnull("match_date") & (num_parts > 1) & ~F.array_contains("parts", "")
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(1), num_parts - 1)))
        .withColumn(
            "player1_name", F.array_join(F.slice("parts", 1, split_at), SEPARATOR)
        )
        .withColumn(
            "player2_name",
            F.array_join(F.slice("parts", split_at + 1, num_parts), SEPARATOR),
        )
    )


def _score_candidate_names(splits: DataFrame) -> DataFrame:
    """Score each candidate name from 0 to 2 by how well the delivery supports it.

    A wrong split attaches part of one player's name to the other's. Both incorrect names then
    appear in only one role, and the extended name's only opponent is the truncated one.
    """
    player1, player2 = PLAYER_COLUMNS
    sides = F.arrays_zip(
        F.array(player1, player2), F.array(player2, player1), F.lit([1, 2])
    )
    is_confirmed = F.bool_or(F.array_size("parts") == 2) | (
        F.min("role") != F.max("role")
    )
    score = (
        F.when(is_confirmed, 2)
        .when(F.min("opponent") != F.max("opponent"), 1)
        .otherwise(0)
    )
    names = splits.select("parts", F.inline(sides).alias("name", "opponent", "role"))
    return names.groupBy("name").agg(score.alias("evidence"))


def _select_best_splits(splits: DataFrame, name_scores: DataFrame) -> DataFrame:
    """Select the split with the highest total name score per id; a tie leaves the names null."""
    for role in PLAYER_COLUMNS:
        splits = splits.join(name_scores.toDF(role, f"{role}_evidence"), role)
    total_score = sum(F.col(f"{role}_evidence") for role in PLAYER_COLUMNS)
    rank = F.rank().over(Window.partitionBy("match_id").orderBy(total_score.desc()))
    return (
        splits.withColumn("place", rank)
        .where(F.col("place") == 1)
        .groupBy("match_id", "match_date", "tournament", "round_code")
        .agg(
            *[
                F.when(F.count("*") == 1, F.max(role)).alias(role)
                for role in PLAYER_COLUMNS
            ]
        )
    )
