"""Write web archives, make them splittable, and read them through their index.

An archive gzipped as a single stream can only be read sequentially, by one task.
`normalise_archives` decompresses it once and writes each record as a separate gzip member, with a
sidecar index of offsets. This allows random access to records and parallel reads of one archive.

Payloads are streamed between files and never shuffled; a task holds one record at a time. Folders
must be accessible from all executors. Files are written atomically and a retried task overwrites
its own output, so executor loss is safe.
"""

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rallyhouse.llm.frames import SLICE_BYTES, slice_batches
from rallyhouse.llm.warc_records import PAGE_ID, Record, read_records, response, revisit
from rallyhouse.operators.joins import prepare_for_skew_join
from rallyhouse.session import shuffle_partitions
from rallyhouse.sources.scratch import materialize
from rallyhouse.sources.storage import make_folder, qualify_path
from rallyhouse.sources.task_files import BUFFER_BYTES, drafted, open_file

ARCHIVE_BYTES = 256 << 20
SPLIT_BYTES = 4 << 20
INDEX_SUFFIX = ".idx"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CATALOG_SCHEMA = "path string, record_id string, page_id long, payload_bytes long, payload_digest string"
_INDEX_SCHEMA = "file string, offset long, length long, record_id string, record_type string, url string"
# The columns that `read_archives` extracts from WARC headers.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
    "page_id": PAGE_ID.lower(),
}


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Write a response record per (`page_id`, `url`, `html`) row to single-stream gzip archives.

    Files roll over after the record that brings their uncompressed size to `archive_bytes` or
    more. Returns a catalog with each record's `path`, `record_id`, `page_id`, `payload_bytes` and
    `payload_digest`.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty url
    becomes `about:blank`, and whitespace in urls is escaped. Ids may be null, and duplicate rows
    are all written. Other columns are ignored. Empty input writes no files.
    """
    folder = qualify_path(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = to_arrow_schema(StructType.fromDDL(_CATALOG_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = enumerate(_rows(batches))
        records = (
            response(f"{partition_id}/{row_index}", **row, date=date)
            for row_index, row in rows
        )
        for first in records:
            name, catalog_rows = _write_archive(
                chain([first], records), folder, archive_bytes, gzip_level
            )
            paths = [posixpath.join(folder, name)] * len(catalog_rows)
            columns = map(pa.array, [paths, *zip(*catalog_rows, strict=True)])
            yield pa.record_batch(list(columns), schema.names).cast(schema)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url"), payload
    )
    return materialize(
        rows.toDF("page_id", "url", "payload").mapInArrow(
            write_partition, _CATALOG_SCHEMA
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of each `.warc.gz` file in `folder` without opening it."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def plan_revisits(catalog: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Return the `path`, `record_id` and `original` id of each record with a duplicate payload.

    Among identical payloads of at least `least_bytes`, the original is the record with the
    smallest page id. Null ids sort last, and record ids break ties.
    """
    eligible = catalog.where(F.col("payload_bytes") >= least_bytes)
    original_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    groups = eligible.groupBy("payload_digest").agg(
        original_id.alias("original"), F.count("*").alias("n")
    )
    with_original = eligible.join(
        prepare_for_skew_join(groups.where(F.col("n") > 1)), "payload_digest"
    )
    duplicates = with_original.where(F.col("record_id") != F.col("original"))
    return duplicates.select("path", "record_id", "original")


def normalise_archives(
    archives: DataFrame,
    folder: str,
    revisits: DataFrame | None = None,
    gzip_level: int = 4,
) -> DataFrame:
    """Rewrite the archive at each `path` to `folder`, with one gzip member per record and an index.

    Input archives may have one or many gzip members. Record order and bytes are preserved, except
    that records listed in `revisits` have their payload removed. Null and duplicate paths are
    skipped, and a corrupt archive fails the job with an error naming it. Returns each archive's
    `source`, new `path` and number of `records`.
    """
    spark = archives.sparkSession
    make_folder(spark, folder)
    folder = qualify_path(spark, folder)

    def rewrite_archive(plan: pa.Table) -> pa.Table:
        source = plan["path"][0].as_py()
        duplicates = plan.drop_null().to_pydict()
        original_ids = dict(
            zip(duplicates["record_id"], duplicates["original"], strict=True)
        )
        try:
            name, record_count = _normalise_archive(
                source, folder, original_ids, gzip_level
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{source} is damaged: {error}") from error
        path = posixpath.join(folder, name)
        return pa.table({"source": [source], "path": [path], "records": [record_count]})

    null_columns = dict.fromkeys(["record_id", "original"], F.lit(None).cast("string"))
    plan = archives.select("path").dropna().distinct().withColumns(null_columns)
    if revisits is not None:
        plan = plan.unionByName(revisits)
    # Use a new key and a fixed partition count, or Spark would coalesce these few rows to one task.
    keyed = plan.withColumn("lot", F.xxhash64("path"))
    grouped = keyed.repartition(shuffle_partitions(spark), "lot").groupBy("lot", "path")
    return materialize(
        grouped.applyInArrow(
            rewrite_archive, "source string, path string, records long"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `path`, `offset`, `length`, id, type and url from the sidecar indexes."""
    index = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    path = F.concat(F.lit(posixpath.join(qualify_path(spark, folder), "")), "file")
    return index.select(path.alias("path"), *index.columns[1:])


def read_archives(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records referenced by `index`, in splits of about `split_bytes`.

    Filter the index to read a subset. The columns are `record_id`, `record_type`, `url`, `date`,
    `refers_to_record`, `page_id` and `payload`, which is empty for revisit records.
    """
    schema = StructType.fromDDL(
        ", ".join([*(f"{name} string" for name in _HEADER_BY_COLUMN), "payload binary"])
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in _read_indexed_records(_rows(batches)):
            row = {
                column: record.fields.get(field)
                for column, field in _HEADER_BY_COLUMN.items()
            }
            rows.append(row | {"payload": record.block[record.payload_start :]})
            if (
                buffered_bytes := buffered_bytes + len(record.head) + len(record.block)
            ) > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    split_id = F.floor(F.col("offset") / split_bytes)
    entries = index.select("path", "offset", "length")
    partitioned = entries.repartition(
        shuffle_partitions(index.sparkSession), "path", split_id
    )
    records = partitioned.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, schema
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in slice_batches(batches))


def _write_archive(
    records: Iterator[Record], folder: str, archive_bytes: int, gzip_level: int
) -> tuple[str, list[tuple]]:
    """Write records until the archive is full, and return its file name and catalog rows.

    The name is derived from a hash of the record headers, so reruns cannot mix their output.
    """
    catalog_rows, header_hash = [], hashlib.sha256()
    with drafted(folder, "") as staged_file:
        with gzip.GzipFile("", "wb", gzip_level, staged_file.stream, mtime=0) as stream:
            for record in records:
                stream.write(record.to_bytes())
                fields, payload_size = (
                    record.fields,
                    len(record.block) - record.payload_start,
                )
                digest = fields["warc-payload-digest"].partition(":")[2]
                catalog_rows.append(
                    (
                        fields["warc-record-id"],
                        fields.get(PAGE_ID.lower()),
                        payload_size,
                        digest,
                    )
                )
                header_hash.update(record.head)
                if stream.tell() >= archive_bytes:
                    break
        staged_file.name = f"pages-{header_hash.hexdigest()[:32]}.warc.gz"
    return staged_file.name, catalog_rows


def _normalise_archive(
    source: str, folder: str, original_ids: dict[str, str], gzip_level: int
) -> tuple[str, int]:
    """Rewrite and index one archive, and return its file name and record count.

    The index is committed after the archive. A hash prefix avoids collisions between sources with
    the same file name.
    """
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{posixpath.basename(source)}"
    offset = count = 0
    with (
        open_file(source) as file,
        io.BufferedReader(
            gzip.GzipFile("", "rb", fileobj=file), BUFFER_BYTES
        ) as decompressed,
        drafted(folder, name + INDEX_SUFFIX) as index,
        drafted(folder, name) as archive,
    ):
        for record in read_records(decompressed):
            if original_id := original_ids.get(record.fields.get("warc-record-id")):
                record = revisit(record, original_id)
            length = archive.stream.write(
                zlib.compress(record.to_bytes(), gzip_level, _GZIP_WBITS)
            )
            entry = {"file": name, "offset": offset, "length": length}
            entry |= {
                column: record.fields.get(_HEADER_BY_COLUMN[column])
                for column in ("record_id", "record_type", "url")
            }
            index.stream.write(f"{json.dumps(entry)}\n".encode())
            offset, count = offset + length, count + 1
    return name, count


def _read_indexed_records(entries: Iterator[dict]) -> Iterator[Record]:
    for path, members in groupby(entries, itemgetter("path")):
        with io.BufferedReader(open_file(path), BUFFER_BYTES) as file:
            for member in members:
                file.seek(member["offset"])
                decompressed = zlib.decompress(file.read(member["length"]), _GZIP_WBITS)
                yield from read_records(io.BytesIO(decompressed))
