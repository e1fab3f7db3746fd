"""An n-gram model of stroke sequences, used to score how unusual each match is."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallyhouse.functions.rally import (
    STROKE_LETTERS,
    letter_ngrams,
    played_rally,
    stroke_letters,
)
from rallyhouse.functions.rounds import LATEST_SEASON, is_since_season
from rallyhouse.schemas import LONG, MATCH_COLUMNS, TEXT, schema_of
from rallyhouse.sources.literals import create_literal_table
from rallyhouse.sources.scratch import write_and_reload

CONTEXT_LENGTH = 2


def score_season(
    points: DataFrame, model_path: str, season: int = LATEST_SEASON
) -> DataFrame:
    """Train on the points before `season`, save the model, and score the remaining matches."""
    is_held_out = is_since_season(season)
    return compute_cross_entropy(
        points.where(is_held_out),
        write_and_reload(stroke_chances(points.where(~is_held_out)), model_path),
    )


def stroke_chances(points: DataFrame) -> DataFrame:
    """Estimate each `stroke`'s probability (`chance`) per `context`, with add-one smoothing."""
    lengths = range(1, CONTEXT_LENGTH + 2)
    all_ngrams = [
        ("".join(ngram), 1)
        for n in lengths
        for ngram in product(STROKE_LETTERS, repeat=n)
    ]
    pseudocounts = create_literal_table(
        points.sparkSession, all_ngrams, schema_of(run=TEXT, count=LONG)
    )
    ngram, weight = F.col("run"), F.col("weight")
    context = F.left(ngram, F.length(ngram) - 1)
    stroke = F.right(ngram, F.lit(1))
    probability = weight / F.sum(weight).over(Window.partitionBy("context"))
    return (
        _extract_stroke_ngrams(points)
        .groupBy("run")
        .count()
        .unionByName(pseudocounts)
        .groupBy(context.alias("context"), stroke.alias("stroke"))
        .agg(F.sum("count").alias("weight"))
        .select(
            "context", "stroke", (weight - 1).alias("seen"), probability.alias("chance")
        )
    )


def compute_cross_entropy(points: DataFrame, model: DataFrame) -> DataFrame:
    """Compute each match's cross-entropy, in bits per stroke, under a `stroke_chances` model."""
    # Safe to broadcast: the stroke alphabet fixes this table at 6,174 rows.
    surprisal = model.select(F.concat("context", "stroke"), -F.log2("chance")).toDF(
        "run", "bits"
    )
    return (
        _extract_stroke_ngrams(points)
        .join(F.broadcast(surprisal), "run")
        .groupBy(*MATCH_COLUMNS)
        .agg(F.count("*").alias("strokes"), F.avg("bits").alias("mean_bits"))
    )


def _extract_stroke_ngrams(points: DataFrame) -> DataFrame:
    """Return one row per stroke, with the n-gram that ends at that stroke in `run`."""
    padded = F.concat(F.lit(" " * CONTEXT_LENGTH), stroke_letters(played_rally()))
    ngrams = F.explode(letter_ngrams(F.col("padded"), CONTEXT_LENGTH + 1))
    exploded = points.withColumn("padded", padded).withColumn("run", ngrams)
    return exploded.select(*MATCH_COLUMNS, F.ltrim("run").alias("run"))
