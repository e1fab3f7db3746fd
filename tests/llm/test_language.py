"""Language identification tests using synthetic languages."""

import random
from dataclasses import replace

import numpy as np
import pytest

from rallyhouse.llm.language import (
    generate_codewords,
    fit_languages,
    identify_languages,
)
from tests.llm import corpus

DOCUMENT_SCHEMA = "lang string, text string"
LANGUAGES = [f"l{number}" for number in range(9)]


def generate_language_text(language: str, seed: int, num_words: int = 40) -> str:
    """Generate words from language-specific syllables drawn from a shared alphabet."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdgklmnprst") + language_rng.choice("aeiou")
        for _ in range(12)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, seed))
        for language in LANGUAGES
        for seed in range(25)
    ]
    rows += [(None, "no language"), ("l0", None), ("digits", "123"), rows[0]]
    return fit_languages(
        corpus.with_conflicting_columns(corpus.table(spark, rows, DOCUMENT_SCHEMA))
    )


@pytest.fixture(scope="module")
def unseen(spark):
    rows = [
        (language, generate_language_text(language, seed))
        for language in LANGUAGES
        for seed in range(50, 55)
    ]
    return corpus.table(spark, rows, DOCUMENT_SCHEMA)


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (9, 14), (100, 19)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages, distance):
    codewords = generate_codewords(languages)
    hamming_distances = (codewords.shape[1] - codewords @ codewords.T) / 2
    assert hamming_distances[np.triu_indices(languages, 1)].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_identifies_language_of_unseen_texts(model, unseen):
    assert model.languages == tuple(LANGUAGES)
    rows = identify_languages(unseen, model).collect()
    assert all(row.lang_pred == row.lang and not row.ambiguous for row in rows)


def test_error_correcting_code_tolerates_inverted_classifiers(model, unseen):
    signs = np.where(np.arange(model.code.shape[1]) < 3, -1, 1).astype(np.float32)
    rows = identify_languages(
        unseen, replace(model, weights=model.weights * signs)
    ).collect()
    assert all(row.lang_pred == row.lang for row in rows)


def test_scores_full_text_and_flags_mixed_languages_as_ambiguous(spark, model):
    texts = [
        f"{generate_language_text('l1', 1, a)} {generate_language_text('l2', 2, b)}"
        for a, b in [(900, 9000), (9, 9)]
    ]
    long_row, mixed_row = identify_languages(
        corpus.make_texts_df(spark, texts), model
    ).collect()
    assert long_row.lang_pred == "l2" and mixed_row.ambiguous


def test_texts_without_letters_are_undetermined(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, corpus.EDGE_CASE_TEXTS)
    )
    for row in identify_languages(docs, model).collect():
        assert (row.lang_pred in LANGUAGES) == any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred == "und") == (row.score == 0) and 0 <= row.score <= 1
    assert identify_languages(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("xx", "some text")], "xx")]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = fit_languages(corpus.table(spark, rows, DOCUMENT_SCHEMA))
    actual = identify_languages(corpus.make_texts_df(spark, ["hi"]), model).first()
    assert actual.lang_pred == expected
