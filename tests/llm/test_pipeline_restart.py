"""Test pipeline failure and resumption using stub stages that each drop one document."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import corpus


@pytest.fixture
def data(spark, tmp_path) -> str:
    corpus.make_texts_df(spark, "abcde").write.parquet(
        str(tmp_path / "data" / "documents.parquet")
    )
    return str(tmp_path / "data")


def make_drop_document_stage(doc_id: int):
    return lambda spark, docs, folder: docs.where(F.col("doc_id") != doc_id)


def failing(spark, docs, folder):
    return docs.where(F.assert_true(F.col("doc_id") != 3, "made-up failure").isNull())


def test_failed_run_resumes_after_last_completed_stage(
    data, tmp_path, monkeypatch, capsys
):
    output_dir = tmp_path / "output"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_document_stage(0)), ("second", failing)],
    )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.main([data, str(output_dir)])
    assert [path.name for path in output_dir.iterdir()] == ["first"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing), ("second", make_drop_document_stage(1))],
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([data, str(output_dir)])
    corpus_pipeline.main([data, str(output_dir), "--resume"])
    assert capsys.readouterr().out.splitlines() == ["first 4", "second 3"]


def test_resume_fails_when_upstream_stage_output_is_missing(
    spark, data, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "output")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("second", make_drop_document_stage(1))]
    )
    corpus_pipeline.run(spark, data, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_drop_document_stage(0)),
            ("second", make_drop_document_stage(1)),
        ],
    )
    with pytest.raises(ValueError, match="not all the stages before"):
        corpus_pipeline.run(spark, data, output_dir, resume=True)
