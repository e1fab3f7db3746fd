"""Test the named queries and the corpus pipeline against the sample tables."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rallyhouse.llm import queries
from rallyhouse.llm.simhash import fingerprint
from rallyhouse.portable_sql import load_sql
from tests.llm import corpus

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_parquet_rows(*path: str | Path) -> list[dict]:
    return pq.read_table(Path(*path)).to_pylist()


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "embedding_components", "archived_pages"]
)
def test_query_matches_reference_sql(spark, larger_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{larger_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql(name))
        actual = getattr(queries, name)(spark, larger_dir)
        assert actual.columns == expected.columns
        assert Counter(actual.collect()) == Counter(expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "fold", "least"),
    [
        (queries.quality_scores, "quality", (1, 3), 0.97),
        (queries.toxicity_scores, "toxic", (2, 4), 0.93),
    ],
)
def test_held_out_label_accuracy_meets_threshold(
    spark, larger_dir, query, label, fold, least
):
    rows = query(spark, larger_dir).collect()
    assert len(rows) == len(read_parquet_rows(larger_dir, "documents.parquet"))
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[1] == fold[0])
    labels = {
        row["doc_id"]: row[label]
        for row in read_parquet_rows(larger_dir, "labels.parquet")
    }
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id] for row in held_out_rows
    ) >= least * len(held_out_rows)


def test_held_out_language_accuracy_meets_threshold(spark, larger_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(larger_dir, "documents.parquet")
    }
    held_out_rows = (
        queries.language_predictions(spark, larger_dir).where("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out_rows)
        >= 0.98 * len(held_out_rows)
        > 0
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, larger_dir, tokenizer_dir, tmp_path
):
    corpus_pipeline.run(spark, larger_dir, str(tmp_path))
    documents = read_parquet_rows(larger_dir, "documents.parquet")
    filtered, exact_deduped, near_deduped, mixed, encoded = (
        read_parquet_rows(tmp_path, name) for name, _ in corpus_pipeline.STAGES
    )
    row_sets = [
        {tuple(row.items()) for row in rows}
        for rows in (documents, filtered, exact_deduped, near_deduped)
    ]
    assert row_sets[0] > row_sets[1] > row_sets[2] > row_sets[3]

    labels = read_parquet_rows(larger_dir, "labels.parquet")
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    assert len(high_quality_ids & {row["doc_id"] for row in filtered}) >= 0.99 * len(
        high_quality_ids
    )
    assert sorted(row["text"] for row in exact_deduped) == sorted(
        {row["text"] for row in filtered}
    )
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"].encode()) % 2**64
        for row in exact_deduped
    }
    edges = corpus.brute_force_edges(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    representative_ids = set(
        corpus.reference_connected_components(fingerprints, edges).values()
    )
    assert {row["doc_id"] for row in near_deduped} == representative_ids

    repeat_counts = Counter(row["doc_id"] for row in mixed)
    assert (
        repeat_counts.keys() < representative_ids
        and 1 < max(repeat_counts.values()) <= 3
    )
    word_counts = [
        sum(len(row["text"].split()) for row in rows) for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(
        word_counts[0], abs=len({row["source"] for row in near_deduped})
    )
    assert mixed[0].keys() == documents[0].keys()
    assert Counter(row["doc_id"] for row in encoded) == repeat_counts


@pytest.mark.parametrize("texts", [corpus.EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(
    spark, tokenizer_dir, tmp_path, texts
):
    rows = [
        (doc_id or None, text, None, None, None)
        for doc_id, text in enumerate(reversed(texts))
    ] * 2
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows, DOCUMENT_SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = corpus.table(spark, [], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    actual = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        [None, 2, 3, 4, 5] if texts else []
    )
