"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve the `documents` columns. Run this file to execute the pipeline from the command line.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyhouse.llm.exact_dedup import drop_exact_duplicates
from rallyhouse.llm.quality import drop_low_quality
from rallyhouse.llm.queries import (
    read_table,
    round_trip,
    standard_mix,
    standard_quality_model,
)
from rallyhouse.llm.simhash import drop_near_duplicates
from rallyhouse.session import build_session
from rallyhouse.sources.scratch import new_scratch_path
from rallyhouse.sources.storage import ManagedFolder, exists, join, publish


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and drop low-quality documents."""
    return drop_low_quality(docs, standard_quality_model(docs, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the smallest document id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size.

    A document may appear up to three times, be truncated, or be dropped.
    """
    mixed = standard_mix(docs).documents()
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and digests for round-trip verification."""
    return round_trip(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_sources),
    ("byte_pairs", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written atomically as Parquet and read back by the next stage. If
    `output` is set, results are persisted there in one subdirectory per stage. Existing results
    raise an error unless `resume` is set, which skips completed stages and assumes the same input.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    completed = [name for name, _ in STAGES if exists(spark, join(output_dir, name))]
    if completed and not resume:
        raise FileExistsError(
            f"{output_dir} already holds {completed}; resume, or name another folder"
        )
    if completed != [name for name, _ in STAGES[: len(completed)]]:
        raise ValueError(
            f"{output_dir} holds {completed}, but not all the stages before them"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed:
            _write_parquet_atomically(stage(spark, docs, sf_dir), output_dir, name)
        docs = spark.read.parquet(join(output_dir, name))
    return docs


def _write_parquet_atomically(rows: DataFrame, output_dir: str, name: str) -> None:
    staging_dir = ManagedFolder(rows.sparkSession, output_dir, "draft")
    try:
        rows.write.parquet(join(staging_dir.path, name))
        publish(rows.sparkSession, join(staging_dir.path, name), join(output_dir, name))
    finally:
        staging_dir.remove()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages already stored"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    run(spark, args.data, args.output, args.resume)
    for name, _ in STAGES:
        print(name, spark.read.parquet(join(args.output, name)).count())


if __name__ == "__main__":
    main()
