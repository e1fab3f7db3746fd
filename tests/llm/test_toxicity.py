"""Toxicity scoring tests using synthetic insults and obfuscated spellings."""

import pytest

from rallyhouse.llm.folding import TextNormaliser
from rallyhouse.llm.lexicon import Lexicon, LexiconMatcher
from rallyhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def fold():
    return TextNormaliser()


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T!!", "idiot"),
        ("id!ot", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄ​i̶𝐨t", "idiot"),
        ("$cum$$$", "scum"),
        ("tr@sh, u5ele$$", "trash useless"),
        ("10$3r", "loser"),
    ],
)
def test_normalises_obfuscated_spellings(fold, disguised, plain):
    assert fold(disguised) == fold(plain)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("Trash, trash!", ["trash", "trash"]),
        ("the trash\ncan is trash", ["trash"]),
        ("trash candy", ["trash"]),
        ("trashy oxymoron", []),
        ("morons in Moroni", ["moron*"]),
        ("a moronic plan", ["moronic"]),
        ("just GO  AWAY", ["go away"]),
        ("", []),
    ],
)
def test_matches_whole_words_and_skips_exceptions(fold, text, terms):
    weights = {"trash": 1, "moron*": 1, "moronic": 2, "go away": 0.5}
    matcher = LexiconMatcher(Lexicon(weights, frozenset({"trash can", "Moroni"})), fold)
    assert [term for _, term in matcher.hits(fold(text))] == terms


def test_empty_lexicon_returns_no_matches(fold):
    assert LexiconMatcher(Lexicon({}), fold).hits(" any text ") == []


def test_score_decreases_with_length_and_edge_case_texts_are_non_toxic(spark):
    texts = [
        "You 1diot, you m0r0n",
        f"{corpus.LONG_TEXT} idiot",
        *corpus.EDGE_CASE_TEXTS,
    ]
    docs = corpus.with_conflicting_columns(corpus.make_texts_df(spark, texts))
    short_row, long_row, *clean_rows = score_toxicity(docs).collect()
    assert (short_row.predicted, short_row.terms) == (1, ["idiot*", "moron*"])
    assert (long_row.predicted, long_row.terms) == (0, ["idiot*"])
    assert (
        len({row.score for row in clean_rows}) == 1
        and 0 < clean_rows[0].score < long_row.score
    )
    assert score_toxicity(docs.limit(0)).isEmpty()


def test_learns_stems_and_exceptions_without_overfitting_to_near_duplicates(spark):
    toxic_texts = [
        f"{corpus.generate_prose(n, 60)} zorg{n}x zorg{n}y {corpus.generate_prose(-n, 9)}"
        for n in range(40)
    ]
    toxic_texts += [
        f"{corpus.generate_prose(777, 200)} zorg zorg zorg teapot {n}"
        for n in range(60)
    ]
    clean_texts = [
        corpus.generate_prose(n, 60) + " zorgenfrei" * (n % 100 == 0)
        for n in range(1000, 1400)
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(500)] + [
        (500, 1),
        (3, None),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_texts_df(spark, [*toxic_texts, *clean_texts, None])
    )
    model = fit_toxicity(docs, corpus.table(spark, labels, LABEL_SCHEMA))
    assert "zorg*" in model.lexicon.weights and "zorgenfrei" in model.lexicon.exceptions
    unseen_texts = [
        "what a Z0RGish zоrger",
        "zorgenfrei teapot teapot",
        corpus.generate_prose(777, 200),
    ]
    scored_rows = score_toxicity(
        corpus.make_texts_df(spark, unseen_texts), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [1, 0, 0]


def test_fit_without_labels_returns_default_model(spark):
    model = fit_toxicity(
        corpus.make_texts_df(spark, []), corpus.table(spark, [], LABEL_SCHEMA)
    )
    assert model == ToxicityModel()
