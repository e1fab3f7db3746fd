"""Read and write point CSV files: a header line followed by one point per line."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rallyhouse.functions.csv_fields import parse_header, strict_int, with_line_breaks
from rallyhouse.schemas import (
    HEADER_NAMES,
    INT,
    RAW_COLUMNS,
    RAW_TYPES,
    TEXT,
    schema_of,
)
from rallyhouse.session import register_pickle_by_value
from rallyhouse.sources.task_files import open_text

# Spark treats the first line containing a character above U+0020 (space) as the header.
VISIBLE_CHARACTER = r"[^\x00-\x20]"

_DIALECT = {"header": True, "sep": ",", "quote": '"', "escape": "\\"}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_READ_OPTIONS = {
    **_DIALECT,
    **_NO_TRIM_OPTIONS,
    "mode": "PERMISSIVE",
    "recursiveFileLookup": True,
}
# Quoted line breaks require multiLine reads, which are not splittable, so exports cap file size.
_EXPORT_OPTIONS = {"multiLine": True, "lineSep": "\n"}
_EXPORT_FILE_ROWS = 1_000_000
# Read as strings and cast afterwards, as the CSV reader's integer parser accepts non-ASCII digits.
_TEXT_FIELDS_SCHEMA = schema_of(**dict.fromkeys(HEADER_NAMES.values(), TEXT))

register_pickle_by_value(__name__)


def read_point_files(
    spark: SparkSession, path: str, exported: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read the 14 typed columns by position. A malformed field becomes null; its row is kept.

    With `multi_line`, quoted fields may contain line breaks. Each file is then read by a single
    task, and an unclosed quote consumes the following lines. `exported` does the same for files
    written by `export_csv`, whose line separator is known.
    """
    options = {"multiLine": multi_line, **_get_read_options(exported)}
    return _cast_raw_columns(
        spark.read.schema(_TEXT_FIELDS_SCHEMA).options(**options).csv(path)
    )


def stream_point_files(
    reader: DataStreamReader, path: str, multi_line: bool = False
) -> DataFrame:
    """Stream point files from a landing directory, parsing them like `read_point_files`."""
    return _cast_raw_columns(
        reader.schema(_TEXT_FIELDS_SCHEMA)
        .options(**_READ_OPTIONS, multiLine=multi_line)
        .csv(path)
    )


def read_text_files(
    spark: SparkSession, path: str, exported: bool = False
) -> DataFrame:
    """Read all columns as strings, named by the header. Mismatched headers cause an error."""
    return spark.read.options(**_get_read_options(exported), enforceSchema=False).csv(
        path
    )


def read_file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its `file_path` and lowercase header `names`.

    Executors read each file only up to its header line.
    """
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    file_paths = files.select("_metadata.file_path", "path")
    header_lines = file_paths.mapInArrow(
        _read_header_lines, "file_path string, header string"
    )
    return header_lines.select(
        "file_path", parse_header(F.col("header")).alias("names")
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    headers: DataFrame,
    columns: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """Read `columns` as strings, resolved by each file's own header. Missing columns are null.

    `headers` is the result of `read_file_headers` for the same path. Materialize it first so that
    its size is known and the join avoids a shuffle when it fits the broadcast threshold.
    """
    column_positions = headers.select(
        "file_path",
        *[
            F.array_position("names", HEADER_NAMES[name].lower()).alias(name)
            for name in columns
        ],
    )
    num_fields = (
        column_positions.agg(F.max(F.greatest(F.lit(1), *columns))).first()[0] or 1
    )
    schema = schema_of(**{f"field_{index}": TEXT for index in range(num_fields)})
    records = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    return (
        records.select("_metadata.file_path", F.array(*schema.names).alias("fields"))
        .join(column_positions, "file_path")
        .select(
            *[
                F.get("fields", F.col(name).cast("int") - 1).alias(name)
                for name in columns
            ]
        )
        .withColumns({name: with_line_breaks(F.col(name)) for name in columns})
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as CSV with a header, leaving string values unchanged."""
    writer = df.write.options(
        **_DIALECT, **_NO_TRIM_OPTIONS, maxRecordsPerFile=_EXPORT_FILE_ROWS
    )
    writer.csv(path, lineSep=_EXPORT_OPTIONS["lineSep"])


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `export_csv`. Empty strings are read as null."""
    return (
        spark.read.schema(schema).options(**_get_read_options(exported=True)).csv(path)
    )


def export_point_files(raw_df: DataFrame, path: str) -> None:
    """Write typed raw points as CSV, using the source format's header names."""
    export_csv(raw_df.select(*RAW_COLUMNS).toDF(*_TEXT_FIELDS_SCHEMA.names), path)


def _cast_raw_columns(df: DataFrame) -> DataFrame:
    parsers = {INT: strict_int, TEXT: with_line_breaks}
    typed_columns = {
        name: parsers[dtype](F.col(name)) for name, dtype in RAW_TYPES.items()
    }
    return df.toDF(*RAW_COLUMNS).withColumns(typed_columns)


def _read_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_header(path: str) -> str | None:
        with open_text(path) as lines:
            non_blank_lines = (
                line for line in lines if re.search(VISIBLE_CHARACTER, line)
            )
            return next(non_blank_lines, "").rstrip("\n") or None

    for batch in batches:
        headers = pa.array(map(read_header, batch["path"].to_pylist()), pa.string())
        yield pa.record_batch(
            {"file_path": batch["file_path"], "header": headers}
        ).drop_null()


def _get_read_options(exported: bool) -> dict[str, object]:
    return {**_READ_OPTIONS, **(_EXPORT_OPTIONS if exported else {})}
