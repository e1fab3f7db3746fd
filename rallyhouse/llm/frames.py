"""DataFrame helpers shared by the document operators."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python processes batches in slices of this size to limit the memory used by temporaries.
SLICE_BYTES = 2 << 20

_Batch = TypeVar("_Batch", pa.Array, pa.RecordBatch)


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def slice_batches(
    batches: Iterator[_Batch], slice_bytes: int = SLICE_BYTES
) -> Iterator[_Batch]:
    """Split batches into slices of at most `slice_bytes`. An oversized row gets its own slice."""
    for batch in batches:
        if batch.nbytes > slice_bytes and len(batch) > 1:
            mid = len(batch) // 2
            yield from slice_batches(
                iter([batch.slice(0, mid), batch.slice(mid)]), slice_bytes
            )
        elif len(batch):
            yield batch


def map_values(
    values: Column, func_factory: Callable[[], Callable[[Any], Any]], result_ddl: str
) -> Column:
    """Apply a Python function to each value, returning a column of type `result_ddl`.

    Each task calls `func_factory` once to create the function, so it can hold lookup tables and
    caches.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in slice_batches(batches):
            yield pa.array([func(value) for value in batch.to_pylist()], arrow_type)

    # Unless marked nondeterministic, the UDF reruns in every filter and projection that uses it.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    with_struct = df.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: with_struct[temp_col][name] for name in field_names}
    ).drop(temp_col)


def document_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a compact, non-null struct key with an `id` field. It sorts by id, nulls last.

    A content hash distinguishes documents with duplicate or null ids.
    """
    doc_id = F.col(id_col)
    content_hash = F.xxhash64(*content_cols).alias("content")
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), content_hash)


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one `row` per `key`. All columns are nested in `row` to avoid name collisions."""
    # A materialized key has nullable fields. Match its type so that joins avoid another shuffle.
    nullable_type = docs.select(key).schema[0].dataType.simpleString()
    keyed = docs.select(
        key.cast(nullable_type).alias("key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        keyed.withColumn("place", row_number).where(F.col("place") == 1).drop("place")
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
