import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rallyhouse.llm import exact_dedup
from rallyhouse.llm.dedup_buckets import ENTRY_OVERHEAD, TABLE_FULL, ContentHashTable
from rallyhouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm import corpus


def reference_dedup_results(texts: list[str | None]) -> list[tuple]:
    texts = [text or "" for text in texts]
    group_sizes = Counter(texts)
    keep_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    return [
        (
            doc_id,
            keep_ids[text],
            group_sizes[text],
            doc_id == keep_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_compares_full_text_without_normalisation(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "Same",
        "same ",
        corpus.LONG_TEXT + ".",
        corpus.LONG_TEXT,
    ]
    docs = corpus.with_conflicting_columns(corpus.make_texts_df(spark, texts))
    assert sorted(mark_exact_duplicates(docs).collect()) == reference_dedup_results(
        texts
    )


@pytest.fixture
def levels(monkeypatch):
    """Capture the bucketed DataFrame at each partitioning level."""
    bucketed_dfs = []
    assign_buckets = exact_dedup._dealt

    def spy_assign_buckets(records, level):
        bucketed_dfs.append(assign_buckets(records, level))
        return bucketed_dfs[-1]

    monkeypatch.setattr(exact_dedup, "_dealt", spy_assign_buckets)
    return bucketed_dfs


@pytest.mark.parametrize("doc_id", [7, None])
def test_hot_key_is_salted_even_when_rows_share_an_id(spark, levels, doc_id):
    columns = F.lit(doc_id).cast("long").alias("doc_id"), F.lit("hot" * 50).alias(
        "text"
    )
    marked_df = mark_exact_duplicates(
        spark.range(0, 1200, 1, 24).select(*columns), bucket_bytes=20_000
    )
    result_counts = Counter(marked_df.select("keep_id", "group_size", "kept").collect())
    assert result_counts == {(doc_id, 1200, True): 1, (doc_id, 1200, False): 1199}
    assert (
        max(bucket["count"] for bucket in levels[0].groupBy("bucket").count().collect())
        <= 300
    )


def test_hash_table_overflow_and_hot_keys_are_repartitioned(spark, levels):
    texts = [
        "hot" * 50 if doc_id % 3 else corpus.generate_prose(doc_id % 210, 300)
        for doc_id in range(900)
    ]
    marked_df = mark_exact_duplicates(
        corpus.make_texts_df(spark, texts), bucket_bytes=1500
    )
    assert sorted(marked_df.collect()) == reference_dedup_results(texts)
    salted_buckets = levels[0].where("salted").groupBy("bucket").count().collect()
    assert len(salted_buckets) > 20 and max(row["count"] for row in salted_buckets) < 60
    assert not levels[1].where("ticket IS NULL").isEmpty()


@pytest.mark.parametrize("bucket_bytes", [2000, 1 << 20])
def test_keeps_one_full_row_per_text_with_ties_and_nulls(spark, bucket_bytes):
    rows = [(i % 40, "a") for i in range(80)] + [(None, "a"), (None, "b"), (None, "b")]
    rows += [(1, ""), (2, None)]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_exact_duplicates(docs, bucket_bytes=bucket_bytes)
    expected = [
        (*row, *corpus.CONFLICTING_COLUMNS)
        for row in [(39, "a"), (None, "b"), (2, None)]
    ]
    assert deduplicated_df.dtypes == docs.dtypes and Counter(
        deduplicated_df.collect()
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(corpus.make_texts_df(spark, [])).isEmpty()


def test_hash_collisions_get_separate_entries():
    table = ContentHashTable(1 << 20)
    contents = [str(number).encode() for number in range(200)]
    assert [table.entry(7, content) for content in contents * 2] == list(range(200)) * 2


def test_full_hash_table_still_returns_existing_entries():
    table = ContentHashTable(ENTRY_OVERHEAD + 5)
    contents = [b"a", b"large" * 100, b"b", b"a", b"b"]
    assert [table.entry(len(content), content) for content in contents] == [
        0,
        1,
        TABLE_FULL,
        0,
        TABLE_FULL,
    ]
