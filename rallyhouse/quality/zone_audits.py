"""Data quality audits of cleaned points: round codes, conflicts, ID gaps and invalid scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.analytics.selections import unambiguous_points
from rallyhouse.functions.rates import percent
from rallyhouse.functions.rounds import round_group
from rallyhouse.functions.scores import in_tiebreak, next_call
from rallyhouse.functions.sides import is_side, server_won
from rallyhouse.operators import id_masks
from rallyhouse.operators.ordered_groups import build_ordered_groups
from rallyhouse.schemas import MATCH_COLUMNS, POINT_VALUE_COLUMNS
from rallyhouse.sources.scratch import materialize


def count_by_round_code(points: DataFrame) -> DataFrame:
    """Count matches and points per round code to find mislabeled quarter-finals and shifted IDs."""
    points_with_group = points.withColumn("round_group", round_group())
    group_totals = points_with_group.groupBy("round_group").agg(
        F.count("*").alias("group_points")
    )
    return (
        points_with_group.groupBy("round_group", *MATCH_COLUMNS)
        .count()
        .groupBy("round_code", "round_group")
        .agg(F.count("*").alias("matches"), F.sum("count").alias("points"))
        .join(F.broadcast(group_totals), "round_group")
        .withColumn("share_pct", percent("points", "group_points"))
        .select("round_code", "round_group", "matches", "points", "share_pct")
    )


def find_conflicting_versions(points: DataFrame) -> DataFrame:
    """Return each duplicated point with its version count and the columns that differ."""
    _, duplicates = id_masks.split_duplicates(points, MATCH_COLUMNS, "point_id")
    differing_columns = F.concat_ws(
        ",",
        *[F.when(_has_conflicting_values(name), name) for name in POINT_VALUE_COLUMNS],
    )
    versions = duplicates.groupBy(*MATCH_COLUMNS, "point_id")
    return versions.agg(
        F.count("*").alias("versions"), differing_columns.alias("differing_columns")
    )


def _has_conflicting_values(column: str) -> Column:
    is_partially_null = F.count(column).between(1, F.count("*") - 1)
    return is_partially_null | (F.min(column) != F.max(column))


def find_point_id_gaps(points: DataFrame) -> DataFrame:
    """Return the ranges of missing point IDs below each match's maximum ID.

    Gaps are derived from adjacent ranges of existing IDs, so a very large ID adds no extra cost.
    """
    words = id_masks.group_by_word(
        points.where(F.col("point_id") >= 1), MATCH_COLUMNS, "point_id"
    )
    masks = words.agg(id_masks.id_mask_where().alias("stored"))
    id_ranges = materialize(id_masks.find_runs_in_words(masks, MATCH_COLUMNS, "stored"))
    first = F.zeroifnull("before.last") + 1
    last = F.col("first") - 1
    gap_columns = {
        "first_missing": first,
        "last_missing": last,
        "missing_points": last - first + 1,
    }
    return (
        build_ordered_groups(id_ranges, MATCH_COLUMNS, ["first"])
        .with_previous("before", "last")
        .rows.where(first <= last)
        .select(
            *MATCH_COLUMNS,
            *[expr.cast("int").alias(name) for name, expr in gap_columns.items()],
        )
    )


def find_invalid_score_transitions(points: DataFrame) -> DataFrame:
    """Return non-tiebreak points whose winner is inconsistent with the next point's score."""
    is_consecutive = F.col("next.point_id") == F.col("point_id").cast("long") + 1
    expected = F.col("expected_pts")
    actual = F.col("next_pts")
    return (
        build_ordered_groups(
            points, MATCH_COLUMNS, ["point_id"], condense=unambiguous_points
        )
        .with_next("next", "point_id", "pts")
        .rows.where(
            is_consecutive & is_side("svr") & is_side("pt_winner") & ~in_tiebreak()
        )
        .select(
            *MATCH_COLUMNS,
            "point_id",
            "pts",
            next_call(F.col("pts"), server_won()).alias("expected_pts"),
            F.col("next.pts").alias("next_pts"),
        )
        .where(expected.isNotNull() & ~expected.eqNullSafe(actual))
    )
