"""An exact Jaccard similarity join by prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.keys import row_hash
from rallyhouse.operators.hot_keys import find_hot_keys
from rallyhouse.operators.joins import prepare_for_skew_join
from rallyhouse.operators.ordered_groups import build_ordered_groups
from rallyhouse.sources.scratch import materialize

# Loosens the filters so rounding cannot prune a valid pair. Not applied to the final comparison.
_ROUNDING_MARGIN = 1 - 1e-9
_SIGNATURE_COLUMNS = ("size", "hash1", "hash2")


def find_similar_sets(
    df: DataFrame,
    key_col: str,
    element_cols: Sequence[str],
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Return all key pairs, `a` < `b`, whose sets have a Jaccard similarity >= `threshold`.

    Each pair has its `shared` element count and `similarity`. Elements are shuffled as 64-bit
    hashes. Identical sets are deduplicated by a 128-bit fingerprint and compared through one
    representative. Other sets become candidates only if they share one of their rarest elements,
    so a frequent element never causes a cross join of all sets that contain it.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    hashed = df.select(
        F.col(key_col).alias("key"), row_hash(element_cols).alias("element")
    )
    items = materialize(
        find_hot_keys(hashed, ["key"]).in_one_shuffle(hashed, DataFrame.distinct)
    )
    members = materialize(_assign_representatives(items, min_size))
    representatives = members.where(F.col("id") == F.col("stand_in")).drop("stand_in")
    ranked = materialize(
        _rank_shared_elements(items.join(representatives, "key").drop("key"))
    )
    pairs = materialize(
        _verify_candidates(
            _generate_candidate_pairs(ranked, threshold), ranked, threshold
        )
    )
    return _expand_to_member_pairs(pairs, members)


def _assign_representatives(items: DataFrame, min_size: int) -> DataFrame:
    """Assign an `id` and a representative to each set with at least `min_size` elements.

    The representative, `stand_in`, is the lowest id among identical sets.
    """
    fingerprint = [
        F.bit_xor(row_hash(["element"], seed)).alias(f"hash{seed}") for seed in (1, 2)
    ]
    sets = items.groupBy("key").agg(F.count("*").alias("size"), *fingerprint)
    eligible_sets = sets.where(F.col("size") >= min_size)
    # Materialize immediately: the ids are nondeterministic and could change on a task retry.
    numbered = materialize(
        eligible_sets.withColumn("id", F.monotonically_increasing_id())
    )
    min_ids = numbered.groupBy(*_SIGNATURE_COLUMNS).agg(F.min("id").alias("stand_in"))
    return numbered.join(
        prepare_for_skew_join(min_ids), list(_SIGNATURE_COLUMNS)
    ).select("key", "id", "size", "stand_in")


def _rank_shared_elements(items: DataFrame) -> DataFrame:
    """Keep elements found in multiple sets and `rank` them within each set, most frequent first."""
    counts = items.groupBy("element").count().where(F.col("count") > 1)
    rarity_scores = counts.select("element", (-F.col("count")).alias("rarity"))
    shared = materialize(items.join(prepare_for_skew_join(rarity_scores), "element"))
    return (
        build_ordered_groups(shared, ["id"], ["rarity", "element"])
        .with_position("rank")
        .rows
    )


def _generate_candidate_pairs(ranked: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs using prefix and positional filtering.

    The rank of a pair's rarest shared element is an upper bound on its overlap.
    """
    overlap_ratio = threshold / (1 + threshold) * _ROUNDING_MARGIN

    def select_prefix(side: str, min_rank_ratio: float) -> DataFrame:
        prefix = ranked.where(F.col("rank") >= F.col("size") * min_rank_ratio)
        suffixed_cols = [
            F.col(name).alias(f"{name}_{side}") for name in ("id", "size", "rank")
        ]
        return prefix.select("element", *suffixed_cols)

    smaller = select_prefix("a", 2 * overlap_ratio)
    larger = select_prefix("b", threshold * _ROUNDING_MARGIN)
    is_ordered = F.struct("size_a", "id_a") < F.struct("size_b", "id_b")
    min_overlap = (F.col("size_a") + F.col("size_b")) * overlap_ratio
    return (
        find_hot_keys(larger, ["element"], pairing=True)
        .join(larger, smaller)
        .where(is_ordered & (F.least("rank_a", "rank_b") >= min_overlap))
        .select("id_a", "id_b", "size_a", "size_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, ranked: DataFrame, threshold: float
) -> DataFrame:
    items_a, items_b = (
        ranked.select(F.col("id").alias(side), "element") for side in ("id_a", "id_b")
    )
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return (
        candidates.join(items_a, "id_a")
        .join(items_b, ["id_b", "element"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .select("id_a", "id_b", "shared", similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def _expand_to_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand representative pairs into member key pairs, including pairs of identical sets."""
    duplicates = (
        members.where(F.col("id") != F.col("stand_in"))
        .select("stand_in", "size")
        .distinct()
    )
    self_pairs = duplicates.select("stand_in", "stand_in", "size", F.lit(1.0))
    hot_keys = find_hot_keys(members, ["stand_in"], pairing=True)
    expanded = pairs.union(self_pairs).withColumn(
        "twins", F.col("id_a") == F.col("id_b")
    )
    for side in "ab":
        keys = members.select("stand_in", F.col("key").alias(side))
        expanded = expanded.withColumnRenamed(f"id_{side}", "stand_in")
        expanded = hot_keys.join(keys, expanded).drop("stand_in")
    return expanded.where(~F.col("twins") | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        "shared",
        "similarity",
    )
