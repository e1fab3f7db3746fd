"""Tests that the report built from per-file counters matches a full scan as the fact table changes."""

import os

import pytest

from rallyhouse.metrics.file_counters import build_incremental_report
from rallyhouse.metrics.report import build_yearly_report
from rallyhouse.operators.compaction import compact
from rallyhouse.plans.star import fact_table
from rallyhouse.plans.star_schema import build_point_fact
from rallyhouse.sources import storage
from rallyhouse.sources.parquet_table import TableError
from tests.compare import assert_same_rows
from tests.inspection import SimulatedCrash, stopping
from tests.made_up import make_df, zone_row


@pytest.fixture
def points(spark):
    rows = [zone_row(), zone_row(round_code="R16", first_srv="4+b1v2*")]
    return build_point_fact(make_df(spark, "zone_points", rows))


@pytest.fixture
def fact(spark, tmp_path, points):
    table = fact_table(spark, str(tmp_path / "fact"))
    table.overwrite(points)
    return table


@pytest.fixture
def report(spark, tmp_path, fact):
    return lambda: build_incremental_report(
        spark, fact.path, str(tmp_path / "counters")
    ).collect()


def test_report_reflects_appends_compaction_and_deletes(spark, fact, points, report):
    report()
    fact.append(points)
    assert_same_rows(report(), build_yearly_report(spark, fact.path))
    compact(fact)
    fact.rewrite([(2024, "Late Round")], points.limit(0))
    assert_same_rows(report(), build_yearly_report(spark, fact.path))


def test_counted_files_are_not_rescanned(tmp_path, report):
    initial_report = report()
    for file in tmp_path.glob("fact/*/*/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    assert_same_rows(report(), initial_report)


def test_scans_only_new_files_after_append(tmp_path, fact, points, report, monkeypatch):
    report()
    for file in tmp_path.glob("fact/*/*/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
        os.utime(file, (0, 0))
    fact.append(points)
    monkeypatch.setattr(type(fact), "probe", lambda _: None)
    assert (2024, "q1_points", "All Rounds", 4, None, None) in report()


def test_rejects_partially_rewritten_fact_table(fact, points, report):
    with stopping(storage, "publish", after_calls=2), pytest.raises(SimulatedCrash):
        fact.rewrite(fact.partition_rows(), points)
    with pytest.raises(TableError, match="being replaced"):
        report()
