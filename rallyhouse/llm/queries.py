"""Queries that run each operator on a full table in a data directory, with production parameters.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding,
label). Each classifier excludes one fold of the documents from training and flags it as
`held_out`, so the output can also be used for evaluation.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.llm import byte_pairs, warc
from rallyhouse.llm.embedding_dedup import cluster_embeddings
from rallyhouse.llm.exact_dedup import mark_exact_duplicates
from rallyhouse.llm.examples import in_fold
from rallyhouse.llm.language import fit_languages, identify_languages
from rallyhouse.llm.main_text import extract_main_text
from rallyhouse.llm.mix_targets import assign_cyclic_weights
from rallyhouse.llm.mixing import Mix, MixConfig
from rallyhouse.llm.quality import QualityModel, fit_quality, score_quality
from rallyhouse.llm.simhash import cluster_by_simhash
from rallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from rallyhouse.sources.datasets import table_path
from rallyhouse.sources.scratch import materialize, temporary_folder
from rallyhouse.sources.storage import join

SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"
# (held-out fold, number of folds) for each classifier.
QUALITY_FOLD = (1, 3)
TOXICITY_FOLD = (2, 4)
LANGUAGE_FOLD = (0, 5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def standard_mix(docs: DataFrame) -> Mix:
    """Mix `docs` by `SOURCE_WEIGHTS` up to their total word count, at most 3 epochs per source."""
    return Mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MixConfig(budget=1.0, max_epochs=3),
    )


def standard_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on `docs` using the labels in `data_dir`, holding out `QUALITY_FOLD`."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels.where(~in_fold("doc_id", *QUALITY_FOLD)))


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode `docs`; return doc_id, `n_tokens`, `ids_sha256`, `decoded_sha256`, `ids`.

    Merge ranks are read from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable.
    """
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    vocabulary = byte_pairs.Vocabulary.read(join(vocabulary_dir, RANK_FILE))
    return byte_pairs.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the standard mix."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes over 4-word shingles and cluster documents at Hamming distance <= 4."""
    return cluster_by_simhash(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and its prediction at threshold 0.5."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, standard_quality_model(docs, data_dir), threshold=0.5)
    held_out = in_fold("doc_id", *QUALITY_FOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return round_trip(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction (>= 0.3) and contributing terms."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", *TOXICITY_FOLD)
    scored = score_toxicity(
        docs, fit_toxicity(docs, labels.where(~held_out)), threshold=0.3
    )
    terms = F.array_join("terms", ", ").alias("terms")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", terms
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, confidence score and ambiguity flag."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *LANGUAGE_FOLD)
    scored = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member to keep."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster embeddings within each label at cosine similarity >= 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, deduplicating payloads of 100 bytes or more, and read them back.

    A revisit record reports the size and digest of the payload it refers to. The indexed archives
    are retained only if an `output` directory is given.
    """
    with temporary_folder(spark, "archives") as tmp_dir:
        catalog = warc.write_archives(
            read_table(spark, data_dir, "pages"), join(tmp_dir, "whole")
        )
        output = output or join(tmp_dir, "indexed")
        written = warc.normalise_archives(
            catalog, output, warc.plan_revisits(catalog, least_bytes=100)
        )
        index = warc.read_index(spark, output).join(written, "path", "left_semi")
        size = F.length("payload").cast("long")
        digest = F.sha2("payload", 256)
        payload_cols = {"payload_bytes": size, "payload_digest": digest}
        loaded = warc.read_archives(index).withColumns(payload_cols)
        records = materialize(loaded.drop("payload", "url", "date"))
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select("record_id", "page_id", *payload_cols)
    originals = originals.toDF("refers_to_record", "refers_to", *payload_cols)
    revisits = records.drop(*payload_cols).join(originals, "refers_to_record")
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select("page_id", *payload_cols, "record_type", "refers_to")
