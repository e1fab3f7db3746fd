"""Tests that an Elo period's task count scales with its own matches, not the full history."""

from datetime import date
from unittest import mock

import pytest

from rallyhouse.models import elo
from rallyhouse.operators import hot_keys, iteration
from rallyhouse.session import shuffle_partitions
from tests.compare import assert_same_rows
from tests.made_up import make_df, zone_row


@pytest.mark.parametrize(("key_rows", "is_hot"), [(4, False), (3, True)])
def test_long_history_does_not_increase_monthly_shuffle_partitions(
    spark, monkeypatch, key_rows, is_hot
):
    rows = [
        zone_row(match_date=date(year, 3, 1), player2_name=opponent)
        for year in (2021, 2022, 2023)
        for opponent in ("Bea", "Cy", "Di", "Eve")
    ]
    points = make_df(spark, "zone_points", rows)
    expected = elo.compute_monthly_ratings(points).collect()
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", key_rows)
    monkeypatch.setattr(iteration, "ROWS_PER_PARTITION", 4)
    with mock.patch.object(elo, "_monthly_step", wraps=elo._monthly_step) as step_spy:
        assert_same_rows(elo.compute_monthly_ratings(points), expected)
    (skewed_keys,) = step_spy.call_args.args
    assert (bool(skewed_keys), shuffle_partitions(skewed_keys.salts.sparkSession)) == (
        is_hot,
        2,
    )
