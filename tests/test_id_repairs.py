"""Tests for recovering the intended fields from deliberately malformed match IDs."""

from datetime import date

from rallyhouse.quality.id_repairs import propose_repairs
from rallyhouse.quality.queries import quarantine_recovery
from tests.compare import assert_same_rows
from tests.made_up import FINAL_MATCH_ID, make_df, raw_row, write_tables, zone_row

DAY = date(2024, 7, 14)
UNREADABLE = ("unreadable", None, None, None, None, None)
REPAIRS = {
    "20240714-W-Mid-Coast-SF-Ann-Bea": (
        "repaired",
        DAY,
        "Mid-Coast",
        "SF",
        "Ann",
        "Bea",
    ),
    "20240714-W-Open-F-Ann-Cy-Lee": ("repaired", DAY, "Open", "F", "Ann", "Cy-Lee"),
    "20240714-W-Open-F-Cy-Lee-Bea": ("repaired", DAY, "Open", "F", "Cy-Lee", "Bea"),
    "20240714-W-Open-F-Cy-Lee-Dot": ("repaired", DAY, "Open", "F", "Cy-Lee", "Dot"),
    "20240714-W-Open-qf-Ann-Bea": ("repaired", DAY, "Open", "QF", "Ann", "Bea"),
    "2024-07-14-W-Open-F-Ann-Bea": ("repaired", DAY, "Open", "F", "Ann", "Bea"),
    "20240714-W-Open-F-Eve-Fay-Gil": ("ambiguous", DAY, "Open", "F", None, None),
    "20240732-W-Open-F-Ann-Bea": UNREADABLE,
    "20240714-W-Open-F-Ann": UNREADABLE,
    None: UNREADABLE,
}


def test_proposes_most_likely_repair_for_each_malformed_id(spark):
    raw_df = make_df(
        spark,
        "raw_points",
        [raw_row(match_id=raw_id) for raw_id in (FINAL_MATCH_ID, *REPAIRS)] * 2,
    )
    assert_same_rows(
        propose_repairs(raw_df),
        [(raw_id, *repair, 2) for raw_id, repair in REPAIRS.items()],
    )


def test_recovers_quarantined_points_with_repaired_ids(spark, tmp_path):
    rows = [raw_row(match_id=raw_id) for raw_id in (FINAL_MATCH_ID, *REPAIRS)] * 2
    rows += [row | {"pt": 2, "pt_winner": None} for row in rows]
    expected = [
        zone_row(),
        zone_row(tournament="Mid-Coast", round_code="SF"),
        zone_row(player2_name="Cy-Lee"),
        zone_row(player1_name="Cy-Lee"),
        zone_row(player1_name="Cy-Lee", player2_name="Dot"),
    ]
    recovered = quarantine_recovery(spark, write_tables(tmp_path, {"raw_points": rows}))
    assert_same_rows(recovered, make_df(spark, "zone_points", expected))
