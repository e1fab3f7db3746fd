"""Key, referential integrity and value range checks for the star schema."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.functions.keys import pairing_key
from rallyhouse.functions.rates import conditional_counts, total, column_totals
from rallyhouse.functions.sides import has_both_names, is_side
from rallyhouse.operators import id_masks
from rallyhouse.plans.star import Star, build_star
from rallyhouse.schemas import MATCH_COLUMNS, PAIRING_COLUMNS
from rallyhouse.session import run_concurrently
from rallyhouse.sources.parquet_table import TableError
from rallyhouse.sources.storage import join

# Maps each check to the row count column of the table it validates.
CHECKS = {
    "duplicate_match_key": "match_rows",
    "orphan_fact": "fact_rows",
    "match_without_facts": "match_rows",
    "null_player_key": "player_rows",
    "duplicate_point": "fact_rows",
    "bad_server": "fact_rows",
    "bad_winner": "fact_rows",
}
# Maps each key form to whether its match key includes the round.
KEY_FORMS = {"as_written": False, "by_round": True}


def find_pairing_key_collisions(points: DataFrame) -> DataFrame:
    """Find match keys that collide when the round is excluded, and count the extra fact rows."""
    pairings = (
        points.groupBy(*MATCH_COLUMNS)
        .count()
        .groupBy(*PAIRING_COLUMNS)
        .agg(
            F.count("*").alias("matches"),
            F.collect_list("round_code").alias("rounds"),
            F.sum("count").alias("points"),
        )
    )
    rounds = F.sort_array(F.array_distinct(F.flatten(F.collect_list("rounds"))))
    surplus_rows = F.when(has_both_names(), F.col("points") * (F.col("matches") - 1))
    return (
        pairings.groupBy(pairing_key().alias("match_key"))
        .agg(
            F.sum("matches").alias("matches"),
            F.array_join(rounds, ",").alias("rounds"),
            F.sum("points").alias("points"),
            total(surplus_rows).alias("surplus_fact_rows"),
        )
        .where(F.col("matches") > 1)
    )


def check_star(star: Star) -> DataFrame:
    """Return one row per check with the rows `checked`, `violations` and whether it `passed`."""
    player_counts = star.dim_player.read().agg(
        *conditional_counts(
            {"player_rows": F.lit(True), "null_player_key": F.isnull("player_key")}
        )
    )
    findings = _compute_findings_per_key(star).unionByName(
        player_counts, allowMissingColumns=True
    )
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            total(count_column).alias("checked"),
            total(name).alias("violations"),
        )
        for name, count_column in CHECKS.items()
    ]
    return (
        findings.agg(F.array(*checks).alias("checks"))
        .select(F.inline("checks"))
        .withColumn("passed", F.col("violations") == 0)
    )


def require_checks(star: Star, check_names: Collection[str]) -> None:
    """Raise `TableError` if any named check fails, so downstream jobs do not read invalid data."""
    violations = {row.check_name: row.violations for row in check_star(star).collect()}
    if failed := {name: violations[name] for name in check_names if violations[name]}:
        raise TableError(f"the star at {star.path} has violations: {failed}")


def check_both_key_forms(
    spark: SparkSession, zone_path: str, output_dir: str
) -> DataFrame:
    """Build the star schema from the zone in both key forms under `output_dir`, and check each."""
    stars = {form: Star(spark, join(output_dir, form)) for form in KEY_FORMS}
    builds = [
        partial(build_star, spark, zone_path, star.path, round_in_key=KEY_FORMS[form])
        for form, star in stars.items()
    ]
    run_concurrently(spark, *builds)
    checks = [
        check_star(s).select(F.lit(form).alias("star"), "*")
        for form, s in stars.items()
    ]
    return reduce(DataFrame.unionByName, checks)


def _compute_findings_per_key(star: Star) -> DataFrame:
    """Count rows and violations per match key.

    The fact and dimension are unioned and aggregated, so a duplicate key cannot cause join fan-out.
    """
    fact_conditions = {
        "fact_rows": F.lit(True),
        "bad_server": F.isnull("server_id") | ~is_side("server_id"),
        "bad_winner": F.isnull("point_winner_id") | ~is_side("point_winner_id"),
    }
    fact_rows = F.col("fact_rows")
    match_rows = F.col("match_rows")
    fact_counts = id_masks.group_by_word(
        star.fact.read(), ["match_key"], "point_id"
    ).agg(
        *conditional_counts(fact_conditions),
        F.bit_count(id_masks.duplicate_id_mask()).alias("duplicate_point"),
    )
    matches = star.dim_match.read().select("match_key", F.lit(1).alias("match_rows"))
    return (
        fact_counts.unionByName(matches, allowMissingColumns=True)
        .groupBy("match_key")
        .agg(*column_totals([*fact_conditions, "duplicate_point", "match_rows"]))
        .withColumns(
            {
                "duplicate_match_key": (match_rows > 1).cast("long"),
                "orphan_fact": F.when(match_rows == 0, fact_rows),
                "match_without_facts": F.when(fact_rows == 0, match_rows),
            }
        )
    )
