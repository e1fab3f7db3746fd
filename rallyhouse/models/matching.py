"""Entity resolution for player name variants and near-duplicate matches."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.keys import match_key
from rallyhouse.functions.sides import has_both_names
from rallyhouse.operators.components import connected_components
from rallyhouse.operators.joins import find_duplicate_candidates, prepare_for_skew_join
from rallyhouse.operators.set_similarity import find_similar_sets
from rallyhouse.plans.star_schema import extract_player_names
from rallyhouse.sources.scratch import materialize

# Below this length, names one edit apart are as likely to be different people as typos.
MIN_TYPO_LENGTH = 8
MIN_MATCH_POINTS, MIN_MATCH_SIMILARITY = 20, 0.5


def conform_player_names(points: DataFrame) -> DataFrame:
    """Map each spelling to a `canonical_name`, the most frequent spelling in its group.

    Names are linked if they are at most one edit apart after normalising case, accents and
    punctuation. Each group is a connected component of those links.
    """
    names = (
        extract_player_names(points)
        .where(F.isnotnull("player_name"))
        .groupBy("player_name")
    )
    names = names.agg(F.count("*").alias("appearances"))
    names = materialize(names.withColumn("node", _normalise_name(F.col("player_name"))))
    labels = connected_components(
        _build_fuzzy_match_edges(names.select("node").distinct())
    )
    # Names without letters or digits all normalise to "", and must not be grouped together.
    default_label = F.when(F.col("node") == "", F.col("player_name")).otherwise(
        F.col("node")
    )
    labelled = names.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", default_label)
    )
    most_frequent = F.min_by(
        "player_name", F.struct(-F.col("appearances"), "player_name")
    )
    groups = labelled.groupBy("label").agg(
        most_frequent.alias("canonical_name"), F.count("*").alias("spellings")
    )
    return labelled.join(prepare_for_skew_join(groups), "label").drop("label", "node")


def _normalise_name(name: Column) -> Column:
    """Keep letters and digits, lowercased. Uses a UDF as Spark lacks Unicode decomposition."""

    def normalise(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text).lower()
        return "".join(c for c in decomposed if c.isalpha() or c.isdecimal())

    @F.pandas_udf("string")
    def normalise_udf(names: pd.Series) -> pd.Series:
        return names.map(normalise)

    return normalise_udf(name)


def _build_fuzzy_match_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all normalised names that are one edit apart.

    Two names are one edit apart if and only if they share a pattern made by substituting or
    inserting a wildcard. Names that share a pattern belong to the same component, so each is
    linked only to the pattern's minimum name, which avoids enumerating all pairs.
    """
    name, position = F.col("node"), F.col("place")
    replaced, inserted = (
        F.overlay(name, F.lit("?"), position, F.lit(length)) for length in (1, 0)
    )
    patterns = (
        names.where(F.length(name) >= MIN_TYPO_LENGTH)
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(name) + 1)))
        .select(
            name.alias("a"), F.explode(F.array(replaced, inserted)).alias("pattern")
        )
    )
    candidates = find_duplicate_candidates(patterns, ["pattern"])
    min_names = candidates.groupBy("pattern").agg(F.min("a").alias("b"))
    return candidates.join(prepare_for_skew_join(min_names), "pattern").where(
        F.col("a") != F.col("b")
    )


def find_duplicate_matches(
    points: DataFrame, min_similarity: float = MIN_MATCH_SIMILARITY
) -> DataFrame:
    """Return the key pairs of near-duplicate matches, compared by point id and rally codes."""
    keyed = points.where(has_both_names()).withColumn("match_key", match_key())
    content_columns = ("point_id", "first_srv", "second_srv")
    pairs = find_similar_sets(
        keyed, "match_key", content_columns, min_similarity, MIN_MATCH_POINTS
    )
    return pairs.toDF("match_key_a", "match_key_b", "shared_points", "similarity")
