"""Jobs produce the same tables and row counts after task failures and shuffle file loss."""

import pytest
from rallyhouse.plans.cleaning import clean_points
from rallyhouse.plans.ingestion import ingest
from rallyhouse.plans.zone import read_zone
from rallyhouse.sources import datasets
from tests.compare import assert_same_rows
from tests.losses import losing_work


def test_ingestion_counts_each_row_once(spark, sample_dir, tmp_path):
    raw_df = datasets.raw_points(spark, sample_dir)
    zone_path = str(tmp_path / "zone")
    with losing_work(spark):
        report = ingest(raw_df, zone_path)
    cleaned = clean_points(raw_df).collect()
    assert (report.raw_rows, report.cleaned_rows) == (raw_df.count(), len(cleaned))
    assert_same_rows(read_zone(spark, zone_path), cleaned)
