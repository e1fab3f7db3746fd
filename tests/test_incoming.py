"""Filtering a large table by an incoming batch's keys prunes the scan without losing rows."""

from datetime import date, timedelta
from rallyhouse.plans.zone import (
    prepare_incoming_matches,
    read_zone_with_year,
    store_zone,
)
from tests.compare import assert_same_rows
from tests.inspection import explain_plan
from tests.made_up import make_df, zone_row


def check_pruning_and_get_plan(spark, zone_path, first_date):
    """Assert that a batch with two dates selects only its own rows, and return the query plan."""
    dates = [first_date, date(2024, 7, 14), date(2024, 7, 15), date(2025, 1, 1)]
    rows = [zone_row(match_date=match_date) for match_date in dates]
    store_zone(make_df(spark, "zone_points", rows), zone_path)
    with prepare_incoming_matches(make_df(spark, "zone_points", rows[:2])) as batch:
        pruned = batch.narrow(read_zone_with_year(spark, zone_path))
        assert_same_rows(pruned, batch.rows)
        return explain_plan(pruned)


def test_batch_year_and_date_filters_are_pushed_down(spark, tmp_path):
    plan = check_pruning_and_get_plan(spark, str(tmp_path), date(2021, 3, 1))
    assert "IN (2021,2024)" in plan and "LessThanOrEqual(match_date,2021-03-01)" in plan


def test_pruning_handles_date_in_gregorian_cutover_gap(spark, tmp_path):
    assert "IN (1582,2024)" in check_pruning_and_get_plan(
        spark, str(tmp_path), date(1582, 10, 10)
    )


def test_date_filter_is_pushed_down_for_many_dates(spark, tmp_path):
    rows = [
        zone_row(match_date=date(2021, 1, 1) + timedelta(offset))
        for offset in range(600)
    ]
    store_zone(make_df(spark, "zone_points", rows), str(tmp_path))
    with prepare_incoming_matches(make_df(spark, "zone_points", rows[30::3])) as batch:
        pruned = batch.narrow(read_zone_with_year(spark, str(tmp_path)))
        assert_same_rows(pruned, batch.rows)
        assert "GreaterThanOrEqual(match_date,2021-01-31)" in explain_plan(pruned)
