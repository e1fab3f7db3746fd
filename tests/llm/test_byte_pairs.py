import random
import sys
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rallyhouse.llm.byte_pairs import (
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
    encode_incremental,
)
from rallyhouse.llm.prefix_encoder import PrefixEncoder
from rallyhouse.llm.queries import RANK_FILE
from tests.llm import corpus

FRAGMENTS = [
    "a",
    "aa",
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "'re",
    "l",
    "0",
    "=",
    "é",
    "😀",
    "\x1c",
    "\x85",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
PROPERTY_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def build_tiktoken_encoder(vocabulary: Vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.read(str(Path(tokenizer_dir) / RANK_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PrefixEncoder(vocabulary.ranks, vocabulary.pattern)


@pytest.fixture(scope="module")
def expected(vocabulary):
    return build_tiktoken_encoder(vocabulary)


@PROPERTY_SETTINGS
@given(text=TEXTS)
def test_token_ids_match_tiktoken(encoder, expected, text):
    assert encoder.encode(text).tolist() == expected(text)


def test_tokenization_matches_tiktoken_for_every_code_point(encoder, expected):
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    for start in range(0, len(code_points), 256):
        text = "".join(
            f" {chr(code_point)}'s" for code_point in code_points[start : start + 256]
        )
        assert encoder.encode(text).tolist() == expected(text), hex(code_points[start])


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    words = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
    }
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(words), len(words)
    )
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    text = ",".join(
        "".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)
    )
    actual = PrefixEncoder(vocabulary.ranks, vocabulary.pattern).encode(text)
    assert actual.tolist() == build_tiktoken_encoder(vocabulary)(text)


@PROPERTY_SETTINGS
@given(head=TEXTS, old=TEXTS, new=TEXTS, tail=TEXTS)
def test_incremental_edits_and_appends_match_full_encoding(
    encoder, expected, head, old, new, tail
):
    previous_text = head + old + tail
    _, prefix_table = encoder.revise(previous_text, "", [])
    for text in (head + new + tail, previous_text + new):
        _, expected_table = encoder.revise(text, "", [])
        assert encoder.revise(text, previous_text, prefix_table) == (
            expected(text),
            expected_table,
        )


def test_edit_recomputes_only_nearby_prefix_entries(encoder, monkeypatch):
    previous_text = (
        f"{corpus.generate_prose(1, 500)} unbelievable {corpus.generate_prose(2, 500)}"
    )
    _, prefix_table = encoder.revise(previous_text, "", [])
    computed_suffixes = []
    original_extend = encoder._extended

    def spy_extend(known, piece):
        computed_suffixes.append(piece[len(known) :])
        return original_extend(known, piece)

    monkeypatch.setattr(encoder, "_extended", spy_extend)
    encoder.revise(
        previous_text.replace("unbelievable", "unbelievers"),
        previous_text,
        prefix_table,
    )
    assert computed_suffixes == ["ers"]


def test_edge_case_texts_round_trip(spark, vocabulary, expected):
    texts = [*corpus.EDGE_CASE_TEXTS, "ab" * 10_000, "<|endoftext|>"]
    docs = corpus.with_conflicting_columns(corpus.make_texts_df(spark, texts))
    rows = decode(encode(docs, vocabulary), vocabulary).collect()
    assert [row.ids for row in rows] == [expected(text or "") for text in texts]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert encode_and_decode(docs, vocabulary).collect() == rows
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).isEmpty()


def test_stored_prefix_tables_support_appends(spark, vocabulary, expected):
    stored_df = encode_incremental(
        corpus.make_texts_df(spark, ["an unbeliev", None, "we'"]), vocabulary
    )
    appended_df = stored_df.withColumn(
        "longer", F.concat_ws("", "text", F.lit("re able"))
    )
    rows = encode_incremental(
        appended_df, vocabulary, "longer", former_col="text"
    ).collect()
    assert [row.ids for row in rows] == [expected(row.longer) for row in rows]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = corpus.table(
        spark, zip([None, [64, None], [-1], [50_256], [], [64]]), "ids array<int>"
    )
    actual = [row.decoded for row in decode(ids_df.coalesce(1), vocabulary).collect()]
    assert actual == [None, None, None, None, b"", b"a"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
