"""Rekey a star schema with canonical player names, merging records split by spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.keys import match_key
from rallyhouse.functions.sides import has_both_names
from rallyhouse.operators.incoming import incoming
from rallyhouse.operators.joins import join_null_safe
from rallyhouse.operators.syncing import sync_table
from rallyhouse.plans.star import Star, get_matches_with_fact_counts
from rallyhouse.plans.star_schema import extract_player_names, with_key_shape
from rallyhouse.plans.star_upkeep import add_players, in_key_order
from rallyhouse.schemas import (
    DIM_MATCH_SCHEMA,
    MATCH_COLUMNS,
    MATCH_JOIN_KEYS,
    PLAYER_COLUMNS,
)
from rallyhouse.sources.scratch import materialized, write_and_reload


def rekey_players(star: Star, name_map: DataFrame, map_path: str) -> DataFrame:
    """Replace each `player_name` in `name_map` with its single `canonical_name` in all tables.

    Matches that become identical are merged and their points deduplicated. Only fact files that
    contain an affected match are rewritten, and canonical names keep their id. Returns each
    original match's old and new key and its fact row counts before and after, and writes this
    mapping to a new directory at `map_path`. The table updates are idempotent, and a rerun
    completes an interrupted run.
    """
    star.late_codes()
    name_variants = name_map.where(F.col("player_name") != F.col("canonical_name"))
    with (
        materialized(
            name_variants.select("player_name", "canonical_name").distinct()
        ) as renames,
        materialized(_rekey_matches(star, renames)) as matches,
    ):
        add_players(star.dim_player, extract_player_names(matches))
        _rekey_fact(star, matches.where(has_both_names()))
        sync_table(star.dim_match, matches.select(*DIM_MATCH_SCHEMA.names).distinct())
        players = star.dim_player
        files = players.files_with(
            lambda df: df.join(renames, "player_name", "left_semi")
        )
        retained = players.read_files(files).join(renames, "player_name", "left_anti")
        players.replace_files(files, retained)
        fact_counts = get_matches_with_fact_counts(star).select(
            *MATCH_COLUMNS, F.col("fact_rows").alias("rows_after")
        )
        key_map = join_null_safe(matches, fact_counts, MATCH_COLUMNS, "inner").select(
            *[f"old.{name}" for name in MATCH_COLUMNS],
            F.col("old.match_key").alias("old_match_key"),
            F.col("match_key").alias("new_match_key"),
            F.col("old.fact_rows").alias("rows_before"),
            "rows_after",
        )
        return write_and_reload(key_map, map_path)


def _rekey_matches(star: Star, renames: DataFrame) -> DataFrame:
    """Return matches with new names and keys, keeping each original row in the `old` struct."""
    matches = with_key_shape(get_matches_with_fact_counts(star)).withColumn(
        "old", F.struct("*")
    )
    for name_col in PLAYER_COLUMNS:
        matches = matches.join(renames.toDF(name_col, "canonical"), name_col, "left")
        matches = matches.withColumn(name_col, F.coalesce("canonical", name_col)).drop(
            "canonical"
        )
    return with_key_shape(matches.withColumn("match_key", match_key()))


def _rekey_fact(star: Star, matches: DataFrame) -> None:
    """Rekey and deduplicate the fact rows of renamed matches and the matches they merge into."""
    old_names = F.struct(*[f"old.{name_col}" for name_col in PLAYER_COLUMNS])
    renamed = matches.where(F.struct(*PLAYER_COLUMNS) != old_names).select(
        *MATCH_JOIN_KEYS
    )
    affected = join_null_safe(matches, renamed, MATCH_JOIN_KEYS, "left_semi").select(
        *[f"old.{name}" for name in MATCH_JOIN_KEYS],
        F.struct(*MATCH_JOIN_KEYS).alias("new"),
        "year",
    )
    with incoming(affected, MATCH_JOIN_KEYS, "year") as key_updates:
        files = star.fact.files_with(key_updates.narrow)
        stored = star.fact.read_files(files)
        matched = join_null_safe(
            stored, key_updates.rows.drop("year"), MATCH_JOIN_KEYS, "inner"
        )
        updated = matched.withColumns(
            {name: F.col("new")[name] for name in MATCH_JOIN_KEYS}
        )
        merged = key_updates.passed_over(stored).unionByName(
            updated.drop("new").distinct()
        )
        with materialized(merged) as rekeyed:
            star.fact.replace_files(files, in_key_order(rekeyed))
