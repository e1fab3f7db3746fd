import numpy as np
import pytest

from rallyhouse.llm.examples import sample_labelled_texts
from rallyhouse.llm.quality import drop_low_quality, fit_quality, score_quality
from rallyhouse.llm.text_statistics import (
    build_character_class_table,
    compute_statistics,
)
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate prose degraded by symbol noise, uppercase exclamations or repetition."""
    words = corpus.generate_prose(seed).split()
    return [" ### ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 40)][
        seed % 3
    ]


TEXTS = [
    (
        generate_low_quality_text(doc_id)
        if doc_id % 4 == 0
        else corpus.generate_prose(doc_id, 5 + 3 * doc_id)
    )
    for doc_id in range(120)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]
    labels += [(1, 1), (2, None), (None, 0), (3, 7), (120, 0), (999, 1)]
    docs = corpus.with_conflicting_columns(corpus.make_texts_df(spark, [*TEXTS, None]))
    return fit_quality(
        docs, corpus.table(spark, labels, LABEL_SCHEMA), pooling=0.3, shrinkage=0.1
    )


def test_log_densities_match_reference_formula(model):
    char_classes = build_character_class_table()
    features = np.array([compute_statistics(text, char_classes) for text in TEXTS])
    class_samples = features[::4], np.delete(features, np.s_[::4], axis=0)
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    for gaussian, samples, class_cov in zip(
        (model.bad, model.good), class_samples, covariances, strict=True
    ):
        blended_cov = 0.7 * class_cov + 0.3 * sum(covariances) / 2
        shrunk_cov = 0.9 * blended_cov + np.diag(0.1 * blended_cov.diagonal() + 1e-4)
        for offset in features[:8] - samples.mean(axis=0):
            deviance = (
                offset @ np.linalg.solve(shrunk_cov, offset)
                + np.linalg.slogdet(shrunk_cov)[1]
            )
            assert gaussian.log_density(offset + samples.mean(axis=0)) == pytest.approx(
                -deviance / 2
            )


def test_drops_unseen_low_quality_texts_and_preserves_columns(spark, model):
    texts = [
        (
            generate_low_quality_text(seed)
            if seed % 2
            else corpus.generate_prose(seed, seed - 495)
        )
        for seed in range(500, 560)
    ]
    docs = corpus.with_conflicting_columns(corpus.make_texts_df(spark, texts))
    assert drop_low_quality(docs, model).collect() == docs.collect()[::2]


def test_scores_edge_case_texts(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, corpus.EDGE_CASE_TEXTS)
    )
    rows = score_quality(docs, model).collect()
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[6].score == rows[
        7
    ].score
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert score_quality(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = corpus.make_texts_df(spark, TEXTS[:3])
    scored_df = score_quality(
        docs, fit_quality(docs, corpus.table(spark, labels, LABEL_SCHEMA))
    )
    assert (
        scored_df.select("score", "predicted").collect()
        == [(pytest.approx(score), 1)] * 3
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = corpus.make_texts_df(spark, TEXTS)
    labels_df = corpus.table(
        spark, [(doc_id, 1) for doc_id in range(120)], LABEL_SCHEMA
    )
    first, second = (
        sorted(
            sample_labelled_texts(docs, df, "quality", 20, "doc_id", "text").collect()
        )
        for df in (labels_df, labels_df.repartition(5))
    )
    assert len(first) == 20 and first == second
