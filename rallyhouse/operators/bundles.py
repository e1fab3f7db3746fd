"""Shuffle rows in compressed bundles to reduce shuffle size.

Each shuffled row repeats its match columns and pads its small integers, making it several times
larger than on disk. Rows with the same target partition are therefore bundled as Parquet.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from rallyhouse.functions.keys import row_hash, uniform_hash
from rallyhouse.session import register_pickle_by_value, task_count

register_pickle_by_value(__name__)

# Amount of input a task buffers before packing it into bundles.
BUFFER_BYTES = 64 * 2**20
# Keys with more rows than this are hot, and are salted across all partitions of their `run` value.
MAX_KEY_ROWS = 100_000
_BATCH_ROWS = 10_000
_BUNDLE = "_bundle"
_TASK = "_task"
_RUN = "_run"
_DRAW = "_draw"

Batches = Iterator[pa.RecordBatch]


def rebalance_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance rows by low-cardinality `keys`, splitting large keys across partitions."""

    def pack(batches: Batches) -> Batches:
        for table in _buffer_batches(batches):
            yield from _pack_bundles(table, table.select(list(keys)))

    schema = StructType(
        [*[rows.schema[key] for key in keys], StructField(_BUNDLE, BinaryType())]
    )
    return (
        rows.mapInArrow(pack, schema)
        .hint("rebalance", *keys)
        .mapInArrow(_unpack_bundles, rows.schema)
    )


def repartition_by_range(
    rows: DataFrame, run: Column, keys: Sequence[str], flags: Sequence[str] = ()
) -> DataFrame:
    """Range-partition rows by the integer `run` into partitions of even, bounded size.

    `run` must be determined by `keys` and have low cardinality, such as a day number. Rows with
    the same key share a partition unless the key is hot. `rows` is scanned twice, first for counts.

    With `flags`, rows are deduplicated on all other columns, treating nulls as equal, and each
    flag is combined with a logical OR.
    """
    run = F.zeroifnull(run.cast("long"))
    key = row_hash(keys)
    value_columns = [name for name in rows.columns if name not in flags]
    row_counts, hot_keys = _collect_range_stats(rows, run, key)
    num_partitions = task_count(rows.sparkSession, sum(row_counts.values()))
    partitioner = _build_range_partitioner(row_counts or {0: 1}, num_partitions)
    salt = F.when(key.isin(hot_keys), uniform_hash(value_columns)).otherwise(
        uniform_hash(keys)
    )

    def pack(batches: Batches) -> Batches:
        for table in _buffer_batches(batches):
            if flags and hot_keys:
                table = _merge_duplicates(table, flags)
            partition_ids = partitioner(table[_RUN].to_numpy(), table[_DRAW].to_numpy())
            yield from _pack_bundles(
                table.drop_columns([_RUN, _DRAW]), pa.table({_TASK: partition_ids})
            )

    def unpack_and_deduplicate(bundles: Batches) -> Batches:
        if batches := list(_unpack_bundles(bundles)):
            yield from _merge_duplicates(
                pa.Table.from_batches(batches), flags
            ).to_batches(_BATCH_ROWS)

    salted = rows.withColumns({_RUN: run, _DRAW: salt})
    packed = salted.mapInArrow(pack, f"{_TASK} int, {_BUNDLE} binary")
    repartitioned = packed.repartitionById(num_partitions, F.col(_TASK))
    return repartitioned.mapInArrow(
        unpack_and_deduplicate if flags else _unpack_bundles, rows.schema
    )


def _collect_range_stats(
    rows: DataFrame, run: Column, key: Column
) -> tuple[dict[int, int], list[int]]:
    """Collect the row count per `run` value and the hot keys (at most a few per partition)."""
    counts = rows.groupBy(run.alias("run"), key.alias("key")).count()
    hot_keys = F.collect_list(
        F.when(F.col("count") > MAX_KEY_ROWS, F.col("key"))
    ).alias("large")
    stats = counts.groupBy("run").agg(F.sum("count").alias("rows"), hot_keys).collect()
    return {row.run: row.rows for row in stats}, [
        hot_key for row in stats for hot_key in row.large
    ]


def _build_range_partitioner(
    row_counts: dict[int, int], num_partitions: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that maps a row's `run` value and salt (0 to 1) to a partition id."""
    run_values, counts = np.array(sorted(row_counts.items()), dtype=np.int64).T
    offsets = counts.cumsum() - counts
    rows_per_partition = counts.sum() / num_partitions

    def get_partition_ids(run: np.ndarray, salt: np.ndarray) -> np.ndarray:
        index = np.searchsorted(run_values, run).clip(max=len(run_values) - 1)
        position = offsets[index] + salt * counts[index]
        return (
            (position // rows_per_partition)
            .clip(max=num_partitions - 1)
            .astype(np.int32)
        )

    return get_partition_ids


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _pack_bundles(table: pa.Table, shuffle_keys: pa.Table) -> Iterable[pa.RecordBatch]:
    """Return one row per distinct shuffle key, with its rows serialised as a Parquet bundle."""
    indexed = shuffle_keys.append_column("_row", pa.array(np.arange(len(table))))
    groups = indexed.group_by(shuffle_keys.column_names, use_threads=False)
    indices_by_key = groups.aggregate([("_row", "list")])
    bundles = []
    for indices in indices_by_key["_row_list"]:
        sink = pa.BufferOutputStream()
        group = table.take(indices.values)
        pq.write_table(
            group, sink, compression="zstd", write_statistics=False, store_schema=False
        )
        bundles.append(sink.getvalue().to_pybytes())
    distinct_keys = indices_by_key.select(shuffle_keys.column_names)
    return distinct_keys.append_column(
        _BUNDLE, pa.array(bundles, pa.binary())
    ).to_batches()


def _unpack_bundles(bundles: Batches) -> Batches:
    for batch in bundles:
        for bundle in batch[_BUNDLE]:
            file = pq.ParquetFile(pa.BufferReader(bundle.as_buffer()))
            yield from file.iter_batches(_BATCH_ROWS, use_threads=False)


def _merge_duplicates(table: pa.Table, flags: Sequence[str]) -> pa.Table:
    value_columns = [name for name in table.column_names if name not in flags]
    merged = table.group_by(value_columns, use_threads=False).aggregate(
        [(flag, "any") for flag in flags]
    )
    return merged.rename_columns({f"{flag}_any": flag for flag in flags}).select(
        table.column_names
    )
