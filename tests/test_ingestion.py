"""Tests for CSV ingestion into the raw zone. The malformed records are synthetic."""

import gzip
from itertools import groupby

import pytest
from pyspark.errors import AnalysisException

from rallyhouse.plans.cleaning import clean_points
from rallyhouse.plans.ingestion import ingest_files, ingest_strictly, quarantine_table
from rallyhouse.plans.zone import read_zone
from rallyhouse.schemas import RAW_COLUMNS
from rallyhouse.sources import datasets
from rallyhouse.sources.csv_files import export_point_files, read_point_files
from rallyhouse.sources.line_archive import parse_records, unpack_files
from tests.compare import assert_same_rows
from tests.inspection import explain_plan
from tests.made_up import (
    FINAL_MATCH_ID,
    HEADER,
    csv_line,
    make_df,
    raw_row,
    write_csv,
    zone_row,
)


@pytest.fixture
def zone(tmp_path):
    return str(tmp_path / "zone")


def test_malformed_input_nulls_fields_or_drops_rows_without_failing(
    spark, tmp_path, zone
):
    duplicates = [
        raw_row(),
        raw_row(notes="again"),
        raw_row(match_id=FINAL_MATCH_ID.replace("-W-", "-M-")),
    ]
    accepted = [raw_row(pt=2, gm1="3 (1)"), raw_row(pt=3, match_id="20240714-W-Open-F")]
    dropped = [
        raw_row(pt_winner="n/a"),
        raw_row(match_id="20241399-W-Open"),
        raw_row(match_id=""),
    ]
    report = ingest_files(
        spark, write_csv(tmp_path / "in.csv", duplicates + accepted + dropped), zone
    )

    assert (report.raw_rows, report.cleaned_rows) == (8, 3)
    assert "notes" in report.raw_schema and "notes" not in report.cleaned_schema
    null_players_row = zone_row(point_id=3, player1_name=None, player2_name=None)
    expected = [zone_row(), zone_row(point_id=2, gm1=None), null_players_row]
    assert_same_rows(read_zone(spark, zone), make_df(spark, "zone_points", expected))


def test_points_are_clustered_by_match_and_sorted_by_id(spark, tmp_path, zone):
    rows = [
        raw_row(pt=-n, match_id=FINAL_MATCH_ID + suffix)
        for n in range(20)
        for suffix in "abcdef"
    ]
    ingest_files(spark, write_csv(tmp_path / "in.csv", rows), zone)
    matches = groupby(read_zone(spark, zone).collect(), lambda row: row.player2_name)
    assert [[row.point_id for row in match] for _, match in matches] == [
        list(range(-19, 1))
    ] * 6


def test_rerun_overwrites_all_year_partitions(spark, tmp_path, zone):
    old_row = raw_row(match_id=FINAL_MATCH_ID.replace("2024", "2021"))
    ingest_files(spark, write_csv(tmp_path / "old.csv", [old_row]), zone)
    ingest_files(spark, write_csv(tmp_path / "new.csv", [raw_row()]), zone)
    assert_same_rows(
        read_zone(spark, zone), make_df(spark, "zone_points", [zone_row()])
    )


def test_batch_without_valid_rows_produces_empty_zone(spark, tmp_path, zone):
    report = ingest_files(
        spark, write_csv(tmp_path / "in.csv", [raw_row(pt_winner=None)]), zone
    )
    assert (report.raw_rows, report.cleaned_rows, read_zone(spark, zone).count()) == (
        1,
        0,
        0,
    )


def test_empty_batch_produces_empty_zone(spark, tmp_path, zone):
    report = ingest_files(spark, write_csv(tmp_path / "in.csv", []), zone)
    assert (report.raw_rows, report.cleaned_rows, read_zone(spark, zone).count()) == (
        0,
        0,
        0,
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_multi_line_files_keep_records_with_quoted_line_breaks(
    spark, tmp_path, zone, end
):
    lines = [
        HEADER,
        *(csv_line(raw_row(pt=pt, notes=f"rain,{pt}")) for pt in (1, 2, 3)),
    ]
    text = (
        end.join([*lines, ""])
        .replace("rain,1", f"rain{end}1")
        .replace("rain,2", "rain\n\n2")
    )
    (tmp_path / "in.csv").write_bytes(text.encode())
    report = ingest_files(spark, str(tmp_path / "in.csv"), zone, multi_line=True)
    assert (report.raw_rows, report.cleaned_rows) == (3, 3)
    expected = [zone_row(point_id=pt) for pt in (1, 2, 3)]
    assert_same_rows(read_zone(spark, zone), make_df(spark, "zone_points", expected))


def test_compressed_files_are_read(spark, tmp_path, zone):
    (tmp_path / "in.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{csv_line(raw_row())}".encode())
    )
    assert ingest_files(spark, str(tmp_path / "in.csv.gz"), zone).cleaned_rows == 1


def test_missing_input_raises_and_leaves_zone_unchanged(spark, tmp_path, zone):
    ingest_files(spark, write_csv(tmp_path / "in.csv", [raw_row()]), zone)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_files(spark, str(tmp_path / "absent.csv"), zone)
    assert read_zone(spark, zone).count() == 1


def test_rejects_input_path_inside_zone(spark, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        ingest_files(spark, write_csv(tmp_path / "in.csv", [raw_row()]), str(tmp_path))
    assert (tmp_path / "in.csv").exists()


def test_header_validation_is_opt_in(spark, tmp_path, zone):
    csv_path = write_csv(
        tmp_path / "swapped.csv", [raw_row()], HEADER.replace("1st,2nd", "2nd,1st")
    )
    with pytest.raises(ValueError, match="swapped.csv"):
        ingest_files(spark, csv_path, zone, check_headers=True)
    assert ingest_files(spark, csv_path, zone).cleaned_rows == 1


def test_strict_ingestion_reconciles_row_counts_and_is_idempotent(
    spark, tmp_path, zone
):
    rejected = {
        "null_id": raw_row(match_id=None),
        "field_count": raw_row(match_id=FINAL_MATCH_ID + "-Lee"),
        "bad_date": raw_row(match_id=FINAL_MATCH_ID.replace("0714", "0732")),
        "null_winner": raw_row(pt_winner=None),
    }
    raw_df = make_df(spark, "raw_points", [raw_row(), raw_row(), *rejected.values()])
    quarantine = quarantine_table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        report = ingest_strictly(raw_df, zone, quarantine.path)
        assert (report.input_rows, report.accepted_rows, report.rejected_rows) == (
            6,
            2,
            4,
        )
    assert sorted(row.reason for row in quarantine.read().collect()) == sorted(rejected)
    assert_same_rows(
        read_zone(spark, zone), make_df(spark, "zone_points", [zone_row()])
    )


def test_deduplication_includes_retained_columns(spark):
    rows = [raw_row(), raw_row(match_id=FINAL_MATCH_ID.replace("-W-", "-M-"))]
    assert (
        clean_points(make_df(spark, "raw_points", rows), keep=["gender"]).count() == 2
    )


def test_cleaning_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, sample_dir
):
    plan = explain_plan(clean_points(datasets.raw_points(spark, sample_dir)))
    assert "IsNotNull(pt_winner)" in plan and "notes" not in plan
    assert plan.count(") HashAggregate") == 2


def test_unpacked_files_match_archive_when_split_into_parts(spark, odd_dir, tmp_path):
    lines = datasets.point_lines(spark, odd_dir)
    unpack_files(lines, str(tmp_path / "files"), min_parts=12)
    # The CSV reader also treats tab-only lines as blank. They contain no point data.
    records = parse_records(lines.where(lines.line_text != "\t")).select(*RAW_COLUMNS)
    assert_same_rows(read_point_files(spark, str(tmp_path / "files")), records)


def test_csv_export_round_trip(spark, odd_dir, tmp_path):
    raw_df = datasets.raw_points(spark, odd_dir)
    export_dir = str(tmp_path / "files")
    export_point_files(raw_df, export_dir)
    assert_same_rows(
        read_point_files(spark, export_dir, exported=True), raw_df.replace("", None)
    )
