"""Tests for incremental zone loads: output rows, load reports and idempotency."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from rallyhouse.plans import zone_loads
from rallyhouse.plans.zone import read_zone, store_zone
from rallyhouse.plans.zone_loads import AppendReport, MergeReport
from rallyhouse.session import temporary_settings
from rallyhouse.sources import storage
from rallyhouse.sources.parquet_table import TableError
from tests.compare import assert_same_rows
from tests.inspection import (
    SimulatedCrash,
    list_data_files,
    shuffled_operators,
    stopping,
    written_plans,
)
from tests.made_up import (
    FINAL_MATCH_ID,
    feed_row,
    make_df,
    raw_row,
    write_table,
    zone_row,
)

OTHER_MATCHES = [zone_row(match_date=date(2021, 3, 1)), zone_row(round_code="SF")]
FINAL_MATCH_ROWS = [
    zone_row(gm1=None),
    zone_row(point_id=2),
    zone_row(point_id=2, pt_winner=2),
]


@pytest.fixture(params=["10m", "-1"], ids=["few keys", "too many to broadcast"])
def zone(spark, tmp_path, request):
    store_zone(
        make_df(spark, "zone_points", OTHER_MATCHES + FINAL_MATCH_ROWS), str(tmp_path)
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield str(tmp_path)


def assert_zone_rows(spark, zone, expected_rows):
    assert_same_rows(
        read_zone(spark, zone), make_df(spark, "zone_points", expected_rows)
    )


def test_append_adds_only_new_rows_without_rewriting_files(spark, zone):
    raw = make_df(spark, "raw_points", [raw_row(gm1=None), raw_row(), raw_row()])
    initial_files = list_data_files(zone)
    assert zone_loads.append_new_points(raw, zone) == AppendReport(
        rows_added=1, rows_known=1
    )
    assert_zone_rows(spark, zone, [*OTHER_MATCHES, *FINAL_MATCH_ROWS, zone_row()])

    files_after_append = list_data_files(zone)
    assert zone_loads.append_new_points(raw, zone) == AppendReport(
        rows_added=0, rows_known=2
    )
    assert initial_files < files_after_append == list_data_files(zone)


def test_upsert_replaces_all_rows_of_existing_match(spark, zone):
    semi_final = raw_row(match_id=FINAL_MATCH_ID.replace("-F-", "-SF-"))
    raw = make_df(spark, "raw_points", [semi_final, raw_row(pt=2), raw_row(pt=3)])
    unaffected_files = {file for file in list_data_files(zone) if "year=2021" in file}
    outcomes = zone_loads.upsert_matches(raw, zone)
    assert_same_rows(
        outcomes.select("round_code", "action", "rows_added", "rows_removed"),
        [("F", "replaced", 1, 2), ("SF", "unchanged", 0, 0)],
    )
    assert_zone_rows(
        spark, zone, [*OTHER_MATCHES, zone_row(point_id=2), zone_row(point_id=3)]
    )

    files_after_upsert = list_data_files(zone)
    zone_loads.upsert_matches(raw, zone)
    assert unaffected_files < files_after_upsert == list_data_files(zone)


def test_merge_applies_latest_feed_record_per_point(spark, zone):
    records = [
        feed_row(1, minute=5, change_kind="delete"),
        feed_row(2, minute=None),
        feed_row(3, minute=1, pt=2, pts="15-0"),
        feed_row(4, minute=1, pt=2, pts="0-15"),
        feed_row(5, minute=2, pt=3),
        feed_row(6, minute=2, pt=9, change_kind="delete"),
    ]
    feed = make_df(spark, "point_feed", records * 2)
    assert zone_loads.merge_feed(feed, zone) == MergeReport(
        inserted=1, replaced=1, deleted=1
    )
    merged_rows = [zone_row(point_id=2, pts="0-15"), zone_row(point_id=3)]
    assert_zone_rows(spark, zone, OTHER_MATCHES + merged_rows)

    files_after_merge = list_data_files(zone)
    assert zone_loads.merge_feed(feed, zone) == MergeReport(0, 0, 0)
    assert list_data_files(zone) == files_after_merge


def test_correction_rewrites_only_affected_file(spark, tmp_path):
    zone = str(tmp_path)
    store_zone(make_df(spark, "zone_points", OTHER_MATCHES), zone)
    unaffected_files = list_data_files(zone)
    zone_loads.append_new_points(
        make_df(spark, "raw_points", [raw_row(), raw_row(pt=2)]), zone
    )
    files_after_append = list_data_files(zone)

    zone_loads.merge_feed(
        make_df(spark, "point_feed", [feed_row(1, minute=1, pts="0-15")]), zone
    )
    assert_zone_rows(
        spark, zone, [*OTHER_MATCHES, zone_row(pts="0-15"), zone_row(point_id=2)]
    )
    assert list_data_files(zone) & files_after_append == unaffected_files


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_upsert_is_atomic_per_match(spark, tmp_path, renames):
    zone = str(tmp_path)
    raw = make_df(spark, "raw_points", [raw_row(pt=3)])
    store_zone(make_df(spark, "zone_points", OTHER_MATCHES + FINAL_MATCH_ROWS), zone)
    with stopping(storage, "publish", renames), pytest.raises(SimulatedCrash):
        zone_loads.upsert_matches(raw, zone)
    assert_zone_rows(
        spark,
        zone,
        OTHER_MATCHES + ([zone_row(point_id=3)] if renames else FINAL_MATCH_ROWS),
    )
    zone_loads.upsert_matches(raw, zone)
    assert_zone_rows(spark, zone, [*OTHER_MATCHES, zone_row(point_id=3)])


def test_append_rejects_unpartitioned_zone(spark, tmp_path):
    write_table(tmp_path / "points.parquet", "zone_points", FINAL_MATCH_ROWS)
    with pytest.raises(TableError, match="not in folders by year"):
        zone_loads.append_new_points(
            make_df(spark, "raw_points", [raw_row()]), str(tmp_path)
        )


def test_file_rewrite_shuffles_unchanged_matches_only_as_arrow_batches(spark, zone):
    with written_plans() as plans:
        zone_loads.merge_feed(
            make_df(spark, "point_feed", [feed_row(1, minute=1, pt=3)]), zone
        )
    assert shuffled_operators(plans[-1]) == {"MapInArrow"}
    assert_zone_rows(
        spark, zone, [*OTHER_MATCHES, *FINAL_MATCH_ROWS, zone_row(point_id=3)]
    )


def test_merge_looks_up_matches_with_broadcast_join(spark, zone):
    with written_plans() as plans:
        zone_loads.merge_feed(
            make_df(spark, "point_feed", [feed_row(1, minute=1, pt=3)]), zone
        )
    (comparison_plan,) = [
        plan for plan in plans if "Aggregate" in plan and "feed_id" in plan
    ]
    assert (
        "BroadcastHashJoin" in comparison_plan
        and "SortMergeJoin" not in comparison_plan
    )


def test_upsert_shuffles_zone_only_as_arrow_batches(spark, zone):
    semi_final = raw_row(match_id=FINAL_MATCH_ID.replace("-F-", "-SF-"))
    with written_plans() as plans:
        zone_loads.upsert_matches(
            make_df(spark, "raw_points", [semi_final, raw_row()]), zone
        )
    assert shuffled_operators(plans[-1]) == {"MapInArrow"}
    assert_zone_rows(spark, zone, [*OTHER_MATCHES, zone_row()])
