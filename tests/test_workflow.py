"""Tests for which of the three workflow phases are skipped or rerun on restart."""

import pytest

from rallyhouse.sources.parquet_table import ParquetTable
from rallyhouse.workflow import Warehouse, run_workflow
from tests.inspection import SimulatedCrash, stopping
from tests.made_up import raw_row, write_csv


@pytest.fixture
def base(tmp_path):
    write_csv(tmp_path / "inbox" / "first.csv", [raw_row(), raw_row(), raw_row(pt=2)])
    return tmp_path


def run_and_list_executed_phases(spark, base, **options):
    return [
        result.phase
        for result in run_workflow(spark, str(base), **options)
        if not result.skipped
    ]


def read_reported_point_count(spark, base):
    report = Warehouse(spark, str(base)).report.read()
    return report.where("year = 2024 AND metric = 'q1_points'").first().num


def test_restart_skips_completed_phases_and_preserves_counts(spark, base):
    assert run_and_list_executed_phases(spark, base, stop_after="ingest") == ["ingest"]
    assert run_and_list_executed_phases(spark, base) == ["star", "report"]
    ingest, star, report = run_workflow(spark, str(base))
    assert ingest.skipped and star.skipped and report.skipped
    counts = ingest.report["raw_rows"], star.report["fact_rows"], report.report["rows"]
    assert counts == (3, 2, 45)


def test_restart_reruns_interrupted_phase(spark, base):
    with stopping(ParquetTable, "overwrite", after_calls=2), pytest.raises(
        SimulatedCrash
    ):
        run_workflow(spark, str(base))
    assert run_and_list_executed_phases(spark, base) == ["star", "report"]
    assert read_reported_point_count(spark, base) == 2


def test_change_reruns_affected_and_downstream_phases(spark, base):
    run_workflow(spark, str(base))
    assert run_and_list_executed_phases(spark, base, years=[2024]) == ["report"]

    (base / "star" / "dim_player" / "_SUCCESS").unlink()
    assert run_and_list_executed_phases(spark, base, years=[2024]) == ["star", "report"]

    write_csv(base / "inbox" / "second.csv", [raw_row(pt=3)])
    assert run_and_list_executed_phases(spark, base, years=[2024]) == [
        "ingest",
        "star",
        "report",
    ]
    assert read_reported_point_count(spark, base) == 3


def test_missing_inbox_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_workflow(spark, str(tmp_path))
