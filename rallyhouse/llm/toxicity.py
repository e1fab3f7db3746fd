"""Toxicity scoring based on weighted lexicon matches per word of normalised text.

A logistic function maps that density to a score. The lexicon and the logistic coefficients can be
supplied or learned.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.examples import sample_labelled_texts
from rallyhouse.llm.folding import TextNormaliser
from rallyhouse.llm.frames import map_values, text_or_empty, with_struct_fields
from rallyhouse.llm.lexicon import Lexicon, LexiconMatcher
from rallyhouse.llm.lexicon_learning import learn_lexicon
from rallyhouse.llm.words import shingle_hashes
from rallyhouse.operators.joins import prepare_for_skew_join
from rallyhouse.sources.scratch import materialized

MAX_EXAMPLES = 50_000
MAX_TERMS = 10_000

# Common abusive English terms, with exceptions for phrases in which a rude word is harmless.
SEED_LEXICON = Lexicon(
    dict.fromkeys(
        "asshole*, bastard*, cretin*, dumbass*, fuck*, go to hell, idiot*, imbecile*, "
        "kill yourself, moron*, piece of shit, scumbag*, you suck".split(", "),
        1.0,
    ),
    frozenset(
        "bastard sword, cretinism, idiot proof, idiot savant, pond scum, soap scum, trash bag*, "
        "trash bin*, trash can, trash cans".split(", ")
    ),
)

# Added to the word count when computing density, so one match does not dominate a short text.
_SMOOTHING_WORDS = 100
_SHINGLE_WORDS = 5
# Each odd multiplier defines a different permutation of the shingle hashes.
_MINHASH_MULTIPLIERS = np.array(
    [1, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration: log odds are linear in sqrt(match weight per 100 words)."""

    lexicon: Lexicon = SEED_LEXICON
    intercept: float = -5.0
    slope: float = 7.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Extend and calibrate `base_model` on the documents for at most `max_examples` labels.

    A label of 1 means toxic, and null labels are skipped. Near duplicates are down-weighted to
    count as one example, so ordinary words in a heavily duplicated text are not learned as toxic.
    With no labels, the result equals `base_model`.
    """
    normaliser = TextNormaliser()

    def preprocess(text: str) -> tuple[str, np.ndarray]:
        normalised = normaliser(text)
        permuted_hashes = np.outer(
            _MINHASH_MULTIPLIERS, shingle_hashes(normalised.encode(), _SHINGLE_WORDS)
        )
        return normalised, permuted_hashes.max(axis=1, initial=0).view(np.int64)

    texts = sample_labelled_texts(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    fields = map_values(
        F.col("text"), lambda: preprocess, "folded string, marks array<long>"
    )
    with_ids = with_struct_fields(texts, fields).withColumn(
        "example", F.monotonically_increasing_id()
    )
    with materialized(with_ids.drop("text")) as preprocessed, materialized(
        _with_sample_weights(preprocessed)
    ) as sample_weights:
        examples = preprocessed.join(F.broadcast(sample_weights), "example")
        learned = learn_lexicon(examples, max_terms)
        term_weights = {**learned.weights, **base_model.lexicon.weights}
        lexicon = Lexicon(
            term_weights, learned.exceptions | base_model.lexicon.exceptions
        )
        matcher = LexiconMatcher(lexicon, normaliser)

        def compute_strength_bin(normalised: str) -> float:
            return round(_match_strength(matcher.hits(normalised), normalised), 2)

        binned = examples.withColumn(
            "bin", map_values(F.col("folded"), lambda: compute_strength_bin, "double")
        )
        histogram = binned.groupBy("bin", "label").sum("weight").collect()
    return ToxicityModel(
        lexicon, *_fit_calibration(np.array(histogram).reshape(-1, 3), base_model)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, `predicted` (1 if the score >= `threshold`) and the distinct matched `terms`.

    Runs in one pass without a shuffle and never truncates text. Null or empty text scores the same
    as text with no matches. Existing columns with these names are replaced; other columns,
    duplicate rows and empty tables pass through.
    """
    normaliser = TextNormaliser()
    matcher = LexiconMatcher(model.lexicon, normaliser)
    intercept = model.intercept
    slope = model.slope

    def score_text(text: str) -> tuple[float, int, list[str]]:
        normalised = normaliser(text)
        matches = matcher.hits(normalised)
        score = float(
            _logistic(intercept + slope * _match_strength(matches, normalised))
        )
        return score, int(score >= threshold), sorted({term for _, term in matches})

    result_schema = "score double, predicted int, terms array<string>"
    return with_struct_fields(
        docs, map_values(text_or_empty(text_col), lambda: score_text, result_schema)
    )


def _match_strength(matches: list[tuple[float, str]], normalised: str) -> float:
    word_count = normalised.count(" ") - 1 + _SMOOTHING_WORDS
    return math.sqrt(100 * max(sum(weight for weight, _ in matches), 0) / word_count)


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Compute each example's `weight` as 1 / the size of its largest same-label MinHash bucket."""
    minhashes = examples.select(
        "example", "label", F.explode(F.array_distinct("marks")).alias("mark")
    )
    bucket_sizes = minhashes.groupBy("label", "mark").count()
    with_counts = minhashes.join(prepare_for_skew_join(bucket_sizes), ["label", "mark"])
    return with_counts.groupBy("example").agg((1 / F.max("count")).alias("weight"))


def _fit_calibration(histogram: np.ndarray, base_model: ToxicityModel) -> list[float]:
    """Fit logistic regression on (strength, label, weight), regularised towards `base_model`."""
    strengths, labels, weights = histogram.T
    design = np.column_stack([np.ones_like(strengths), strengths])
    coefficients = prior = np.array([base_model.intercept, base_model.slope])
    for _ in range(_NEWTON_STEPS):
        probabilities = _logistic(design @ coefficients)
        gradient = (
            design.T @ (weights * (probabilities - labels)) + coefficients - prior
        )
        hessian = (
            design.T * weights * probabilities * (1 - probabilities)
        ) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return coefficients.tolist()
