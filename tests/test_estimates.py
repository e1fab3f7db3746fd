"""Tests that approximate metrics stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from rallyhouse.metrics import estimates, queries
from rallyhouse.schemas import MATCH_COLUMNS
from rallyhouse.sources.datasets import zone_points
from tests.compare import assert_same_rows, run_named_statement


@pytest.fixture(scope="module")
def points(rich_dir):
    return run_named_statement(rich_dir, "named_points")


def group_points(points, *keys):
    groups = defaultdict(list)
    for point in points:
        for key in keys:
            groups[key(point)].append(point)
    return groups


def partition_of(point):
    return point.year, point.round_group


def match_of(point):
    return tuple(getattr(point, name) for name in MATCH_COLUMNS)


def test_distinct_counts_roll_up_to_years_and_grand_total(spark, rich_dir, points):
    groups = group_points(
        points, partition_of, lambda p: (p.year, None), lambda p: (None, None)
    )
    rows = queries.approx_distinct_counts(spark, rich_dir).collect()
    assert Counter(map(partition_of, rows)) == Counter(groups.keys())
    for row in rows:
        group = groups[partition_of(row)]
        distinct_values = {
            "matches": set(map(match_of, group)),
            "players": {
                name for p in group for name in (p.player1_name, p.player2_name)
            },
            "rally_codes": {code for p in group for code in (p.first_srv, p.second_srv)}
            - {None},
        }
        assert row.points == len(group)
        for name, values in distinct_values.items():
            assert row[name] == pytest.approx(len(values), rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, rich_dir, points):
    lengths = {}
    for year, group in group_points(points, lambda p: p.year).items():
        lengths[year, "match_points"] = list(Counter(map(match_of, group)).values())
        lengths[year, "rally_strokes"] = [
            len(p.letters) for p in group if p.rally is not None
        ]
    rows = queries.approx_length_quantiles(spark, rich_dir).collect()
    assert len(rows) == 5 * len(lengths)
    for year, measure, pct, n, estimate in rows:
        values = lengths[year, measure]
        assert n == len(values) and estimate in values
        assert 100 * sum(value < estimate for value in values) <= (pct + 1) * n
        assert 100 * sum(value <= estimate for value in values) >= (pct - 1) * n


def test_reports_frequent_rallies_and_excludes_rare_ones(spark, rich_dir, points):
    exact_counts = Counter((p.year, p.rally) for p in points if p.rally is not None)
    totals = Counter(p.year for p in points if p.rally is not None)
    rows = queries.approx_frequent_rally_codes(spark, rich_dir).collect()
    frequent_keys = {
        key for key, count in exact_counts.items() if count >= 0.002 * totals[key[0]]
    }
    assert frequent_keys <= {(row.year, row.rally) for row in rows}
    for year, rally, year_points, estimate in rows:
        assert (
            year_points == totals[year]
            and exact_counts[year, rally] >= 0.001 * year_points
        )
        assert abs(estimate - exact_counts[year, rally]) <= 0.0005 * year_points


def test_finds_frequent_rally_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 40 * estimates.TRACKED_RALLIES
    df = spark.range(num_rows).selectExpr(
        "if(id % 500 = 0, '4*', if(id % 1001 = 1, '6*', string(id))) first_srv",
        "string(NULL) second_srv",
        "date '2024-01-01' match_date",
        "'F' round_code",
        "'Ann' player1_name",
        "'Bea' player2_name",
    )
    (actual,) = estimates.frequent_rallies(df).collect()
    assert (
        actual.rally == "4*"
        and abs(actual.estimated_points - num_rows / 500) <= 0.0005 * num_rows
    )


def test_sampled_rates_approximate_exact_rates(spark, rich_dir, points):
    groups = group_points(points, partition_of)
    predicates = {
        "ace_pct": lambda p: "*" in (p.first_srv or ""),
        "second_serve_pct": lambda p: p.second_srv is not None,
        "approach_pct": lambda p: "+" in (p.first_srv or ""),
    }
    rows = queries.sampled_metric_estimates(spark, rich_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[partition_of(row)]
        sample_size = row.sample_points
        assert row.points == len(group)
        assert abs(sample_size - len(group) / 10) <= 1.5 * math.sqrt(len(group)) + 2
        for name, predicate in predicates.items():
            exact_pct = 100 * sum(map(predicate, group)) / len(group)
            assert (
                abs(row[name] - exact_pct) <= 250 / math.sqrt(sample_size)
                if sample_size
                else row[name] is None
            )


def test_sample_is_independent_of_input_partitioning(spark, sample_dir):
    zone_df = zone_points(spark, sample_dir)
    assert_same_rows(
        estimates.draw_sample(zone_df), estimates.draw_sample(zone_df.repartition(5))
    )
