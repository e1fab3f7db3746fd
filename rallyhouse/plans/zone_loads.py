"""Incremental loads into the raw zone.

Each load is idempotent. It reads only the affected dates, compares only the stored rows of the
incoming matches, and rewrites only the files that contain those rows.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rallyhouse.functions.rates import conditional_counts
from rallyhouse.operators.incoming import Incoming
from rallyhouse.operators.joins import join_null_safe
from rallyhouse.plans.cleaning import (
    has_date_and_tournament,
    parse_points,
    get_usable_points,
)
from rallyhouse.plans.feed import RECENCY_COLUMNS, is_upsert, filter_point_changes
from rallyhouse.plans.zone import (
    compare_with_zone,
    repartition_by_date_range,
    prepare_incoming_matches,
    open_zone,
)
from rallyhouse.schemas import MATCH_COLUMNS, POINT_VALUE_COLUMNS, ZONE_COLUMNS
from rallyhouse.sources.parquet_table import ParquetTable
from rallyhouse.sources.scratch import (
    materialize,
    materialized,
    write_and_reload,
    temporary_folder,
)
from rallyhouse.sources.storage import join

log = logging.getLogger(__name__)

_POINT_KEY = (*MATCH_COLUMNS, "point_id")


@dataclass(frozen=True)
class AppendReport:
    """Counts of the delivery's cleaned rows that were appended or already stored."""

    rows_added: int
    rows_known: int


@dataclass(frozen=True)
class MergeReport:
    """Counts of the points inserted, replaced and deleted by a feed merge."""

    inserted: int
    replaced: int
    deleted: int


def append_new_points(
    raw: DataFrame, zone_path: str, audit_path: str | None = None
) -> AppendReport:
    """Append the delivery's cleaned rows that are not yet in the zone, as new files.

    If `audit_path` is given, all cleaned rows are written to a new folder there, with a `stored`
    flag marking those that already existed.
    """
    spark = raw.sparkSession
    observation = Observation()
    zone = open_zone(spark, zone_path)
    with (
        prepare_incoming_matches(
            get_usable_points(raw).select(*ZONE_COLUMNS)
        ) as incoming,
        compare_with_zone(incoming, zone) as comparison,
        temporary_folder(spark, "append") as temp_dir,
    ):
        rows = comparison.where("delivered")
        rows = rows.drop("delivered").observe(
            observation, F.count_if("stored").alias("known")
        )
        rows = write_and_reload(rows, audit_path or join(temp_dir, "rows"))
        rows_added = zone.append(
            repartition_by_date_range(rows.where(~F.col("stored")))
        )
    report = AppendReport(rows_added, observation.get["known"])
    log.info("appended to %s: %s", zone_path, report)
    return report


def upsert_matches(raw: DataFrame, zone_path: str) -> DataFrame:
    """Upsert each delivered match as a whole and return one outcome row per match.

    `action` is `inserted`, `unchanged` or `replaced`. Use `with_retained_matches` to add the
    stored matches that were not in the delivery.
    """
    zone = open_zone(raw.sparkSession, zone_path)
    with (
        prepare_incoming_matches(
            get_usable_points(raw).select(*ZONE_COLUMNS)
        ) as incoming,
        compare_with_zone(incoming, zone) as comparison,
        materialized(comparison) as rows,
    ):
        outcomes = materialize(_compute_match_outcomes(rows))
        with (
            prepare_incoming_matches(
                outcomes.where(F.col("action") != "unchanged")
            ) as changed,
            prepare_incoming_matches(
                outcomes.where(F.col("action") == "unchanged")
            ) as unchanged,
        ):
            changed_rows, maybe_unchanged_rows = unchanged.divided(
                rows.where("delivered")
            )
            upsert_rows = changed_rows.unionByName(
                unchanged.passed_over(maybe_unchanged_rows)
            )
            _rewrite_match_files(zone, changed, changed.passed_over, upsert_rows)
    return outcomes


def with_retained_matches(outcomes: DataFrame, zone_points: DataFrame) -> DataFrame:
    """Add a `kept` row to a load's outcomes for every match in the zone that was not delivered."""
    row_counts = zone_points.groupBy(*MATCH_COLUMNS).agg(
        F.count("*").alias("rows_before")
    )
    retained = join_null_safe(
        row_counts, outcomes, MATCH_COLUMNS, "left_anti"
    ).withColumns(
        {
            "action": F.lit("kept"),
            "rows_after": F.col("rows_before"),
            "rows_added": F.lit(0),
            "rows_removed": F.lit(0),
        }
    )
    return outcomes.unionByName(retained)


def merge_feed(feed: DataFrame, zone_path: str) -> MergeReport:
    """Merge each point's latest feed record, replacing or deleting all of the point's rows.

    The zone stores no record timestamps, so `feed` must include the latest record for each point
    it contains.
    """
    zone = open_zone(feed.sparkSession, zone_path)
    records = parse_points(filter_point_changes(feed)).where(has_date_and_tournament())
    is_valid_upsert = (is_upsert() & F.isnotnull("pt_winner")).alias("stays")
    with (
        prepare_incoming_matches(
            records.select(*ZONE_COLUMNS, *RECENCY_COLUMNS, is_valid_upsert)
        ) as incoming,
        prepare_incoming_matches(
            _get_effective_changes(incoming.rows, incoming.candidates(zone.read()))
        ) as changes,
    ):
        counts = dict(changes.rows.groupBy("effect").count().collect())
        exclude_changed = partial(
            join_null_safe, right=changes.rows, keys=_POINT_KEY, how="left_anti"
        )
        _rewrite_match_files(
            zone, changes, exclude_changed, changes.rows.where("stays")
        )
    report = MergeReport(
        *(counts.get(effect, 0) for effect in ("inserted", "replaced", "deleted"))
    )
    log.info("merged the feed into %s: %s", zone_path, report)
    return report


def _compute_match_outcomes(comparison: DataFrame) -> DataFrame:
    """Return each delivered match's action and its before, after, added and removed row counts."""
    is_stored = F.col("stored")
    is_delivered = F.col("delivered")
    conditions = {
        "rows_before": is_stored,
        "rows_after": is_delivered,
        "rows_added": ~is_stored,
        "rows_removed": ~is_delivered,
    }
    action = (
        F.when(F.col("rows_before") == 0, "inserted")
        .when(F.col("rows_added") + F.col("rows_removed") == 0, "unchanged")
        .otherwise("replaced")
    )
    return (
        comparison.groupBy(*MATCH_COLUMNS)
        .agg(*conditional_counts(conditions))
        .where(F.col("rows_after") > 0)
        .select(*MATCH_COLUMNS, action.alias("action"), *conditions)
    )


def _get_effective_changes(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each point's latest feed record with its `effect` on the zone, excluding no-ops."""
    values = F.struct(*POINT_VALUE_COLUMNS)
    is_feed_record = F.isnotnull("feed_id")
    record = F.struct(*RECENCY_COLUMNS, "stays", *POINT_VALUE_COLUMNS)
    version_count = F.col("versions")
    is_valid_upsert = F.col("stays")
    effect = (
        F.when(is_valid_upsert & (version_count == 0), "inserted")
        .when(~is_valid_upsert & (version_count > 0), "deleted")
        .when(
            is_valid_upsert & ((version_count > 1) | (F.col("held") != values)),
            "replaced",
        )
    )
    return (
        records.unionByName(stored, allowMissingColumns=True)
        .groupBy(*_POINT_KEY)
        .agg(
            F.max(F.when(is_feed_record, record)).alias("latest"),
            F.max(F.when(~is_feed_record, values)).alias("held"),
            F.count_if(~is_feed_record).alias("versions"),
        )
        .select(*_POINT_KEY, "latest.*", "held", version_count)
        .select(*ZONE_COLUMNS, is_valid_upsert, effect.alias("effect"))
        .where(F.isnotnull("effect"))
    )


def _rewrite_match_files(
    zone: ParquetTable,
    changed: Incoming,
    filter_retained: Callable[[DataFrame], DataFrame],
    new_rows: DataFrame,
) -> None:
    """Replace the changed matches' files with their retained rows plus `new_rows`, in one step.

    Most rows in those files belong to other matches and bypass the join in `filter_retained`.
    """
    files = zone.files_with(changed.candidates)
    unaffected, candidates = changed.divided(
        zone.read_files(files).select(*ZONE_COLUMNS)
    )
    with materialized(
        filter_retained(candidates).unionByName(new_rows.select(*ZONE_COLUMNS))
    ) as merged:
        zone.replace_files(
            files, repartition_by_date_range(unaffected.unionByName(merged))
        )
