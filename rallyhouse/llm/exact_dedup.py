"""Exact deduplication using Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are hash-partitioned into buckets by text. Each bucket streams through an open-addressing
hash table that compares full texts, so hash collisions cannot affect the result. Records that do
not fit in the table spill to a file in the shared directory and are repartitioned with a different
hash, until every bucket fits.

A hot key (a text with more duplicates than one task should read) is salted across many buckets.
Each bucket spills one representative record, and the result computed for it at the next level is
propagated back to its duplicates.

Texts are compared byte by byte and in full, regardless of length; null is treated as empty.
Exactly one row is kept per distinct text: the one with the largest id. Null ids rank lowest, and
ties are broken arbitrarily. Identical rows are counted separately. Empty input gives an empty
result.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rallyhouse.llm.dedup_buckets import (
    ENTRY_OVERHEAD,
    PartitionLevel,
    deduplicate_bucket,
)
from rallyhouse.session import shuffle_partitions
from rallyhouse.sources.scratch import materialize, materialized

BUCKET_BYTES = 64 << 20
# Use more buckets than partitions so that they hash evenly across the partitions.
_BUCKETS_PER_PARTITION = 8
# Duplicate groups below this total size are not worth the extra level that salting requires.
_MIN_SALTED_BYTES = 256 << 10
_MIN_DUPLICATES_PER_SALT = 8

# A record represents `weight` rows. A spilled representative is identified by its `ticket`,
# which its duplicates reference in `awaiting`.
_RECORD_COLUMNS = ("id", "carried", "text", "weight", "ticket")
_ENTRY_REF_TYPE = "struct<level: int, bucket: long, entry: long>"


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return each row's id, `keep_id`, `group_size`, `kept` flag and `text_sha256`.

    Other columns are ignored. `bucket_bytes` limits hash table size and does not affect the result.
    """
    records = _to_records(docs, id_col, text_col, carried=F.lit(True))
    resolved = _resolve_duplicates(
        records, PartitionLevel(0, bucket_bytes, returns_text=False)
    )
    renamed = resolved.withColumnRenamed("id", id_col)
    return renamed.select(id_col, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Deduplicate rows by text, preserving all columns regardless of their names.

    The other columns are shuffled along with the text to avoid joining back to the input.
    """
    aliases = [f"c{index}" for index in range(len(docs.columns))]
    id_alias, text_alias = (
        aliases[docs.columns.index(name)] for name in (id_col, text_col)
    )
    # Replace the text in the payload with an empty string or null, which is enough to restore it.
    carried = F.struct(
        *(F.left(c, F.lit(0)).alias(c) if c == text_alias else c for c in aliases)
    )
    records = _to_records(docs.toDF(*aliases), id_alias, text_alias, carried)
    deduplicated = _resolve_duplicates(
        records, PartitionLevel(0, bucket_bytes, returns_text=True)
    ).where("kept")
    restored_text = F.concat(text_alias, F.col("text").cast("string"))
    result = deduplicated.select("carried.*", "text").withColumn(
        text_alias, restored_text
    )
    return result.drop("text").toDF(*docs.columns)


def _to_records(
    docs: DataFrame, id_col: str, text_col: str, carried: Column
) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    weight = F.lit(1).cast("long")
    entry_ref = F.lit(None).cast(_ENTRY_REF_TYPE)
    return docs.select(id_col, carried, text, weight, entry_ref).toDF(*_RECORD_COLUMNS)


def _resolve_duplicates(records: DataFrame, level: PartitionLevel) -> DataFrame:
    """Return all records with their deduplication results, recursing on spilled records."""
    schema = StructType(list(records.schema)).add(
        "keep_id", records.schema["id"].dataType
    )
    result_ddl = (
        f"group_size long, kept boolean, text_sha256 string, awaiting {_ENTRY_REF_TYPE}"
    )
    schema = StructType([*schema, *StructType.fromDDL(result_ddl)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return deduplicate_bucket(batches, level, arrow_schema)

    results = materialize(
        _dealt(records, level).groupBy("bucket").applyInArrow(deduplicate, schema)
    )
    processed = results.where(F.isnotnull("kept"))
    spilled = results.where(F.isnull("kept"))
    if spilled.isEmpty():
        return processed.drop("awaiting")
    spill_results = _resolve_duplicates(
        spilled.select(*_RECORD_COLUMNS), replace(level, number=level.number + 1)
    )
    return _merge_level_results(processed, materialize(spill_results), level)


def _dealt(records: DataFrame, level: PartitionLevel) -> DataFrame:
    """Assign each record a `hash` and a `bucket`, sizing buckets to about half a hash table."""
    hashed = records.withColumn("hash", F.xxhash64(F.lit(level.number), "text"))
    group_bytes = F.sum(F.length("text").cast("long") + ENTRY_OVERHEAD).alias("bytes")
    num_partitions = shuffle_partitions(records.sparkSession)
    target_bytes = level.bucket_bytes / 2
    with materialized(
        hashed.groupBy("hash").agg(group_bytes, F.count("*").alias("copies"))
    ) as groups:
        total_bytes = groups.agg(F.sum("bytes")).first()[0] or 0
        bytes_per_salt = min(
            target_bytes, max(total_bytes / num_partitions, _MIN_SALTED_BYTES)
        )
        max_salts = F.floor(F.col("copies") / _MIN_DUPLICATES_PER_SALT)
        num_salts = F.least(F.ceil(F.col("bytes") / bytes_per_salt), max_salts)
        hot_keys = materialize(
            groups.select("hash", num_salts.alias("salts")).where(F.col("salts") > 1)
        )
    num_buckets = max(
        math.ceil(total_bytes / target_bytes), _BUCKETS_PER_PARTITION * num_partitions
    )
    # Rows with duplicate or null ids differ only by input partition, which is stable across reruns.
    with_partition_id = hashed.withColumn("origin", F.spark_partition_id())
    salt = (F.pmod(F.xxhash64("id", "ticket"), "salts") + F.col("origin")) % F.col(
        "salts"
    )
    return with_partition_id.join(hot_keys, "hash", "left").select(
        *_RECORD_COLUMNS,
        "hash",
        F.col("salts").isNotNull().alias("salted"),
        F.pmod(F.xxhash64("hash", salt), F.lit(num_buckets)).alias("bucket"),
    )


def _merge_level_results(
    processed: DataFrame, spill_results: DataFrame, level: PartitionLevel
) -> DataFrame:
    """Merge the next level's results, propagating those of representatives to their duplicates."""
    is_representative = F.col("ticket.level").eqNullSafe(level.number)
    representatives = spill_results.where(is_representative).select(
        F.col("ticket").alias("awaiting"),
        "keep_id",
        "group_size",
        F.col("kept").alias("won"),
    )
    duplicates = processed.drop("keep_id", "group_size").join(
        representatives, "awaiting"
    )
    resolved_duplicates = duplicates.withColumn(
        "kept", F.col("kept") & F.col("won")
    ).drop("won")
    resolved = processed.where(F.isnull("awaiting")).unionByName(resolved_duplicates)
    return resolved.drop("awaiting").unionByName(
        spill_results.where(~is_representative)
    )
