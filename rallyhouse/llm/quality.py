"""Document quality classification using regularised discriminant analysis (Friedman, JASA 1989).

Good and bad documents are each modelled as a multivariate normal over their text statistics. The
score is the posterior probability of the good class, computed from the log-likelihood ratio.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.examples import sample_labelled_texts
from rallyhouse.llm.frames import map_values, slice_batches, text_or_empty
from rallyhouse.llm.text_statistics import (
    STATISTICS,
    build_character_class_table,
    compute_statistics,
)

MAX_EXAMPLES = 100_000
# Variance floor for every feature, including those that are constant in the training data.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Normal:
    """A multivariate normal distribution, with covariance stored as its inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_volume: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Normal":
        """Factor the covariance once, so each density evaluation needs only one matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), float(np.log(factor.diagonal()).sum()))

    def log_density(self, point: np.ndarray) -> float:
        """Compute the log density, up to a constant, from the squared Mahalanobis distance."""
        whitened = self.inverse_factor @ (point - self.mean)
        return -(whitened @ whitened) / 2 - self.log_volume


@dataclass(frozen=True)
class QualityModel:
    """The two class-conditional distributions and the prior log odds of the good class."""

    bad: Normal
    good: Normal
    prior: float

    def chance(self, features: np.ndarray | None) -> float:
        """Return the probability of the good class, or 0 if `features` is None."""
        if features is None:
            return 0.0
        log_odds = (
            self.good.log_density(features)
            - self.bad.log_density(features)
            + self.prior
        )
        return math.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.2,
    shrinkage: float = 0.2,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on the documents for up to `max_examples` labels, where 1 means good.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards its own
    diagonal by `shrinkage`. Tasks emit only fixed-size partial sums. Null labels and texts without
    words are skipped. If either class has no examples, every text with words is scored as the
    smoothed fraction of good examples, which is 0.5 for an empty training set.
    """
    char_classes = build_character_class_table()
    width = 1 + len(STATISTICS)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width, width))
        for batch in slice_batches(batches):
            for text, label in zip(*batch.to_pydict().values(), strict=True):
                if (features := compute_statistics(text, char_classes)) is not None:
                    augmented = np.append(1.0, features)
                    sums[label] += np.outer(augmented, augmented)
        yield pa.record_batch({"cell": np.arange(sums.size), "sum": sums.ravel()})

    examples = sample_labelled_texts(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    cells = (
        examples.mapInArrow(sum_moments, "cell long, sum double")
        .groupBy("cell")
        .sum("sum")
    )
    totals = np.zeros((2, width, width))
    for cell, total in cells.collect():
        totals.flat[cell] = total
    return _fit_discriminant(totals, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score` >= `threshold`) in one pass without a shuffle.

    Each row is scored independently on its full text. Null, empty and blank texts score 0. Existing
    columns with these names are overwritten; other columns, duplicate rows and empty tables pass
    through.
    """
    char_classes = build_character_class_table()

    def score(text: str) -> float:
        return model.chance(compute_statistics(text, char_classes))

    scored = docs.withColumn(
        "score", map_values(text_or_empty(text_col), lambda: score, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Keep rows with a quality score of at least `threshold`, leaving their columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        score_quality(packed, model, threshold)
        .where(F.col("predicted") == 1)
        .select("row.*")
    )


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from each class's summed outer products of `[1, *features]`."""
    counts = moments[:, 0, 0]
    n_features = len(STATISTICS)
    prior = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        standard_normal = Normal.of(np.zeros(n_features), np.eye(n_features))
        return QualityModel(standard_normal, standard_normal, prior)
    averages = moments / counts[:, None, None]
    means = averages[:, 0, 1:]
    covariances = averages[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    blended = (1 - pooling) * covariances + pooling * covariances.mean(axis=0)
    shrunk = (1 - shrinkage) * blended + (shrinkage * blended + _MIN_VARIANCE) * np.eye(
        n_features
    )
    return QualityModel(*map(Normal.of, means, shrunk), prior)
