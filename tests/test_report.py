"""Tests for the yearly report, filtered counts and layout comparisons, using hand-computed results."""

from datetime import date

import pytest

from rallyhouse.metrics import layouts, queries, requests
from rallyhouse.metrics.counters import select_fact_points
from rallyhouse.metrics.margins import compute_rate_drift
from rallyhouse.metrics.report import read_fact_points, build_yearly_report
from rallyhouse.plans.cleaning import clean_points
from rallyhouse.plans.star import fact_table
from rallyhouse.plans.star_schema import build_point_fact
from rallyhouse.sources.datasets import zone_points
from rallyhouse.sources.parquet_table import TableError
from tests.compare import assert_matches_sql, assert_same_rows
from tests.inspection import explain_plan
from tests.made_up import FINAL_MATCH_ID, make_df, raw_row, write_csv, zone_row

POINTS = [
    raw_row(pt=1, first_srv="4*"),
    raw_row(pt=2, first_srv="4+b1v2*", svr=2, pt_winner=2),
    raw_row(pt=3, first_srv="5+n", second_srv="6f1v2d@", pt_winner=2),
    raw_row(pt=4, first_srv="6d", second_srv="4b2n#"),
    raw_row(
        match_id=FINAL_MATCH_ID.replace("-F-", "-QF-"), first_srv="c4f+1b3w#", svr=2
    ),
    raw_row(match_id=FINAL_MATCH_ID.replace("2024", "2019")),
]


@pytest.fixture
def fact_path(spark, tmp_path):
    fact = fact_table(spark, str(tmp_path / "fact"))
    fact.overwrite(build_point_fact(clean_points(make_df(spark, "raw_points", POINTS))))
    return fact.path


def test_report_computes_standard_metrics(spark, fact_path):
    assert_same_rows(
        build_yearly_report(spark, fact_path, [2024]).drop("year"),
        [
            ("q1_points", "All Rounds", 5, None, None),
            ("q2_aces", "All Rounds", 2, None, None),
            ("q3_late_points", "Late Round", 4, None, None),
            ("q4_sv_success", "All Rounds", 1, 2, 50.0),
            ("q5_second_serve_error", "Late Round", 1, 2, 50.0),
            ("q6_approach_documented", "Late Round", 0, 2, 0.0),
            ("q6_approach_documented", "Early Round", 1, 1, 100.0),
            ("q6_approach_server", "Late Round", 1, 2, 50.0),
            ("q6_approach_server", "Early Round", 0, 1, 0.0),
        ],
    )


def test_year_without_points_has_zero_counts_and_null_rates(spark, fact_path):
    assert_same_rows(
        build_yearly_report(spark, fact_path, [1999]).select("num", "rate"),
        [(0, None)] * 9,
    )


def test_report_prunes_partitions_and_columns_in_single_scan(spark, fact_path):
    plan = explain_plan(build_yearly_report(spark, fact_path, [2023, 2024]))
    (partition_filters,) = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert "IN (2023,2024)" in partition_filters and "match_key" not in plan


def test_missing_table_or_schema_mismatch_raises_table_error(spark, tmp_path):
    with pytest.raises(TableError, match="no finished table"):
        build_yearly_report(spark, str(tmp_path / "other"))
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(TableError, match="lacks the columns"):
        build_yearly_report(spark, str(tmp_path / "other"))


def test_corrupt_fact_table_raises_table_error(spark, tmp_path, fact_path):
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    with pytest.raises(TableError, match="cannot be read"):
        build_yearly_report(spark, fact_path)


def test_requests_share_single_partition_pruned_scan(spark, fact_path):
    filters = {"target_year": 2024, "target_round": "Late Round"}
    rows = [{"request_id": n, "rally_pattern": str(n), **filters} for n in range(2000)]
    points = read_fact_points(spark, fact_path)
    counts = requests.compute_requested_counts(
        make_df(spark, "metric_requests", rows), points
    )
    (partition_filters,) = [
        line for line in explain_plan(counts).splitlines() if "PartitionFilters" in line
    ]
    assert "= 2024" in partition_filters and "= Late Round" in partition_filters
    # Only first serves are searched: 4*, 4+b1v2*, 5+n and 6d.
    assert dict(counts.collect()) == dict.fromkeys(range(2000), 0) | {
        1: 1,
        2: 1,
        4: 2,
        5: 1,
        6: 1,
    }


def test_per_query_benchmark_matches_combined_results(spark, tmp_path, fact_path):
    csv_path = write_csv(tmp_path / "points.csv", POINTS * 2)
    combined = layouts.benchmark_layouts(spark, csv_path, fact_path, [2024])
    per_query = layouts.benchmark_layouts(
        spark, csv_path, fact_path, [2024], per_query=True
    )
    assert_same_rows(per_query.answers, combined.answers)
    assert (2024, "Q1", "All Rounds", 5, None, 10) in combined.answers.collect()
    timings = per_query.timings.collect()
    assert len(timings) == 7
    assert all(
        row.speedup == row.raw_seconds / row.optimized_seconds for row in timings
    )


def test_yearly_scan_stats_sum_to_fact_table_totals(spark, data_dir):
    scan_stats = queries.partition_pruning_report(spark, data_dir)
    assert_matches_sql(
        scan_stats.select("year", "scope", "rows"), "rows_per_scope", data_dir
    )
    seasons = scan_stats.where("scope = 'All Rounds'").collect()
    assert sum(season.bytes_pct for season in seasons) == pytest.approx(100)


def test_scan_stats_count_files_in_selected_partitions(spark, tmp_path, fact_path):
    sizes = [
        file.stat().st_size for file in tmp_path.glob("fact/year=2024/*/*.parquet")
    ]
    scan_stats = layouts.get_partition_pruning_stats(fact_table(spark, fact_path)).drop(
        "bytes_pct"
    )
    assert (2024, "All Rounds", 5, len(sizes), sum(sizes)) in scan_stats.collect()


def test_reconciliation_detects_missing_and_modified_points(spark):
    rows = [zone_row(match_date=date(year, 1, 1)) for year in (2021, 2022, 2023)]
    corrupt_rows = [rows[0], rows[1] | {"first_srv": "4#"}]
    good, bad = (
        select_fact_points(make_df(spark, "zone_points", data))
        for data in (rows, corrupt_rows)
    )
    reconciliation = (
        layouts.reconcile_counts(good=good, bad=bad).select("year", "agrees").distinct()
    )
    assert_same_rows(reconciliation, [(2021, True), (2022, False), (2023, False)])


def test_swapped_serve_columns_are_detected_as_drift(spark, larger_dir):
    zone = zone_points(spark, larger_dir).where("year(match_date) = 2024")
    swapped = zone.withColumns(
        {"first_srv": zone.second_srv, "second_srv": zone.first_srv}
    )
    assert compute_rate_drift(zone, zone).where("beyond_chance").isEmpty()
    assert (
        compute_rate_drift(swapped, zone).where("metric = 'ace'").first().beyond_chance
    )
