"""Test that operators return the same rows after task failures and shuffle file loss."""

import pytest

import corpus_pipeline
from rallyhouse.llm import queries
from tests.compare import assert_same_rows
from tests.losses import losing_work


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.language_predictions,
        queries.embedding_components,
        queries.archived_pages,
    ],
)
def test_result_is_unchanged_after_task_and_shuffle_failures(
    spark, sample_dir, tokenizer_dir, query
):
    expected = query(spark, sample_dir).collect()
    with losing_work(spark):
        actual = query(spark, sample_dir).collect()
    assert_same_rows(actual, expected)
