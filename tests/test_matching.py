"""Check fuzzy name matching and near-duplicate detection against brute-force pairwise results."""

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rallyhouse.models import queries
from rallyhouse.operators import hot_keys
from rallyhouse.operators.set_similarity import find_similar_sets
from rallyhouse.schemas import INT, schema_of
from rallyhouse.sources.literals import create_literal_table
from tests.compare import assert_same_rows, run_named_statement


def folded(name):
    characters = unicodedata.normalize("NFD", name).lower()
    return "".join(
        c for c in characters if unicodedata.category(c).startswith(("L", "Nd"))
    )


def is_within_one_edit(first, second):
    shorter, longer = sorted((folded(first), folded(second)), key=len)
    if len(shorter) < 8:
        return shorter == longer != ""
    offset = 1 if len(shorter) == len(longer) else 0
    return any(
        longer[:n] + longer[n + 1 :] == shorter[:n] + shorter[n + offset :]
        for n in range(len(longer))
    )


def reference_similar_pairs(sets, threshold, min_size):
    keys = sorted(key for key, items in sets.items() if len(items) >= min_size)
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(keys, 2)]
    pairs = [(a, b, n, n / (len(sets[a]) + len(sets[b]) - n)) for a, b, n in overlaps]
    return [pair for pair in pairs if pair[-1] >= threshold]


def test_name_variants_resolve_transitively_to_most_frequent_spelling(spark, rich_dir):
    points = run_named_statement(rich_dir, "grouped_points")
    counts = Counter(
        name for point in points for name in (point.player1_name, point.player2_name)
    )
    del counts[None]
    clusters = {name: {name} for name in counts}
    for first, second in combinations(counts, 2):
        if is_within_one_edit(first, second):
            merged = clusters[first] | clusters[second]
            clusters |= dict.fromkeys(merged, merged)
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda variant: (-counts[variant], variant)),
            len(cluster),
        )
        for name, cluster in clusters.items()
    ]
    assert max(map(len, clusters.values())) > 1
    assert_same_rows(queries.dim_player_conformed(spark, rich_dir), expected)


def test_finds_all_near_duplicate_matches(spark, rich_dir):
    points_by_match = defaultdict(set)
    for point in run_named_statement(rich_dir, "named_points"):
        points_by_match[point.match_key].add(
            (point.point_id, point.first_srv, point.second_srv)
        )
    expected = reference_similar_pairs(points_by_match, threshold=0.5, min_size=20)
    assert expected
    assert_same_rows(queries.near_duplicate_matches(spark, rich_dir), expected)


@pytest.mark.parametrize(
    ("threshold", "max_key_rows"), [(0.5, 9), (0.3, 1000), (1.0, 1000)]
)
def test_set_similarity_handles_high_overlap_duplicates_and_threshold_boundary(
    spark, monkeypatch, threshold, max_key_rows
):
    monkeypatch.setattr(hot_keys, "MAX_KEY_ROWS", max_key_rows)
    rng = random.Random(3)
    sets = {
        key: set(rng.sample([None, *range(15)], rng.randint(1, 12)))
        for key in range(60)
    }
    sets |= {key: sets[key % 3] for key in range(60, 75)}
    rows = [(key, item) for key, items in sets.items() for item in items] * 2
    df = create_literal_table(spark, rows, schema_of(key=INT, item=INT))
    actual = find_similar_sets(df, "key", ["item"], threshold, min_size=2)
    assert_same_rows(actual, reference_similar_pairs(sets, threshold, min_size=2))
