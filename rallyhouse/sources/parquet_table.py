"""Plain Parquet tables with crash-safe appends and rewrites.

Any Parquet reader can read these tables. Each change is fully staged in a hidden directory
inside the table and then published by renaming, so a restarted job can complete an interrupted
change. Appends may run concurrently; any other change requires exclusive write access.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallyhouse.operators.bundles import rebalance_by_keys
from rallyhouse.session import parquet_codec
from rallyhouse.sources import storage
from rallyhouse.sources.folder_writes import folders_kept_open
from rallyhouse.sources.storage import ManagedFolder, join

# Partition values, in partition column order.
Partition = tuple[Any, ...]

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Rewrites move replaced files here to prevent data loss.
PREVIOUS_VERSIONS_FOLDER = "_former"
_STAGING = "_staging"
_LOADS = "_loads"
_REWRITES = "_rewrites"
_PLAN = "plan.json"
_DONE = "done.json"
_NEW_ROWS = "rows"


class TableError(RuntimeError):
    """Raised when a table is missing, incomplete or unreadable, or a change fails validation."""


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with a declared schema, partitioned by `partition_by`.

    Files written by other tools may omit the `optional` columns, which are then read as null.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def is_complete(self) -> bool:
        """Return whether the table has a success marker."""
        return self._holds(SUCCESS_MARKER)

    def create_if_absent(self) -> None:
        """Create an empty table if the path has no data and no success marker."""
        if (
            not storage.list_visible_names(self.spark, self.path)
            and not self.is_complete()
        ):
            storage.write_json_record(self.spark, join(self.path, SUCCESS_MARKER), {})

    def read(self) -> DataFrame:
        """Read the table, treating a committed but interrupted rewrite as fully applied."""
        self._require_complete()
        rewrite_id = self._unfinished_rewrite()
        if not rewrite_id:
            return self._scan(self.path)
        replaced_paths = set(self._outgoing(rewrite_id))
        retained_df = self.read_files(
            storage.list_data_files(self.spark, self.path, skipped=replaced_paths)
        )
        return retained_df.unionByName(
            self._scan(join(self.path, _REWRITES, rewrite_id, _NEW_ROWS))
        )

    def files(self) -> DataFrame:
        """List each file's relative path (`file`) and modification time (`written_at`)."""
        self._require_complete()
        if self._unfinished_rewrite():
            raise TableError(
                f"the files of {self.path} are being replaced; let that job finish"
            )
        listing = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        depth = len(self.partition_by) + 1
        file = F.substring_index("path", "/", -depth)
        written_at = F.unix_micros("modificationTime")
        return listing.select(file.alias("file"), written_at.alias("written_at"))

    def read_with_file(self) -> DataFrame:
        """Read the table, adding each row's relative `file` path and that file's `written_at`."""
        partition_dirs = [
            F.concat_ws("=", F.lit(name), name) for name in self.partition_by
        ]
        file = F.concat_ws("/", *partition_dirs, "_metadata.file_name")
        written_at = F.unix_micros("_metadata.file_modification_time")
        return self.read().withColumns({"file": file, "written_at": written_at})

    def files_with(self, filter_rows: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the relative paths of the files containing rows selected by `filter_rows`."""
        self.recover()
        files = filter_rows(self.read_with_file()).select("file").distinct()
        return sorted(row.file for row in files.collect())

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the files at the given paths, relative to the table root."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[join(self.path, name) for name in files]).select(
            *self.schema.names
        )

    def probe(self) -> None:
        """Raise `TableError` unless the table exists, is readable and has its required columns."""
        df = self.read()
        if not storage.list_visible_names(self.spark, self.path):
            return
        try:
            stored_columns = {
                name.lower() for name in self.spark.read.parquet(self.path).columns
            }
            df.head()
        except (PySparkException, Py4JJavaError) as error:
            raise TableError(f"the table at {self.path} cannot be read") from error
        if missing := sorted({*self.schema.names} - {*self.optional, *stored_columns}):
            raise TableError(f"the table at {self.path} lacks the columns {missing}")

    def within(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches the given partitions and allows partition pruning."""
        target_keys = ["/".join(map(str, partition)) for partition in partitions]
        partition_key = F.concat_ws(
            "/", *[F.col(name).cast("string") for name in self.partition_by]
        )
        return partition_key.isin(target_keys)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so that files per partition scale with data size, not task count."""
        return rebalance_by_keys(df.select(*self.schema.names), self.partition_by)

    def partition_rows(self) -> dict[Partition, int]:
        """Return the row count of each non-empty partition without decoding any columns."""
        return self._count_partitions(self.read())

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the entire table and return the number of rows written.

        The existing table stays readable until the new data is fully written. Raises `TableError`
        if the directory contains entries that do not belong to the table.
        """
        table_prefixes = ("part-", *[f"{name}=" for name in self.partition_by])
        for name in (
            existing_names := storage.list_visible_names(self.spark, self.path)
        ):
            if not name.startswith(table_prefixes):
                raise TableError(
                    f"{self.path} holds {name}, which is not part of this table"
                )
        if not storage.exists(self.spark, self.path):
            return self._write(df, self.path)
        if self._finish_rewrite():
            return self.overwrite(df)
        staging_dir, row_count = self._staged(df)
        self._commit(staging_dir, existing_names)
        return row_count

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append `df` as new files and return its row count. Existing files are not modified.

        With a `load_id`, the append is idempotent: a retry only completes any work that the
        first attempt left unfinished.
        """
        self.recover()
        manifest_path = join(self.path, _LOADS, f"{load_id}.json")
        if load_id and storage.exists(self.spark, manifest_path):
            manifest = storage.read_json_record(self.spark, manifest_path)
            self._publish_files(
                join(self.path, _STAGING, manifest["staged"], _NEW_ROWS)
            )
            return manifest["rows"]
        staging_dir = ManagedFolder(self.spark, join(self.path, _STAGING), "load")
        row_count = self._write(df, join(staging_dir.path, _NEW_ROWS))
        if load_id and row_count:
            storage.write_json_record(
                self.spark,
                manifest_path,
                {"staged": staging_dir.name, "rows": row_count},
            )
        if row_count:
            self._publish_files(join(staging_dir.path, _NEW_ROWS))
        staging_dir.remove()
        return row_count

    def rewrite(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        expected_rows: Mapping[Partition, int] | None = None,
        max_file_rows: int | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`. The change appears atomic to `read`.

        `df` may be derived from this table. Its rows are staged and counted first; nothing is
        replaced unless they all belong to `partitions` and match `expected_rows`, if given.
        """
        self.recover()
        if not partitions:
            return
        staging_dir, _ = self._staged(df, max_file_rows)
        counts = self._count_partitions(self._scan(join(staging_dir.path, _NEW_ROWS)))
        if not counts.keys() <= set(partitions) or expected_rows not in (None, counts):
            staging_dir.remove()
            raise TableError(
                f"{self.path} was left as it is: unexpected row counts {counts}"
            )
        self._commit(
            staging_dir, list(filter(self._holds, map(self._folder_of, partitions)))
        )

    def replace_files(self, files: Collection[str], df: DataFrame) -> None:
        """Replace the given files with the rows of `df`. The change appears atomic to `read`."""
        self.recover()
        staging_dir, row_count = self._staged(df)
        if row_count or files:
            self._commit(staging_dir, files)
        else:
            staging_dir.remove()

    def recover(self) -> None:
        """Complete any rewrite that an interrupted job had already committed."""
        self._require_complete()
        self._finish_rewrite()

    def _finish_rewrite(self) -> bool:
        if rewrite_id := self._unfinished_rewrite():
            staging_path, backup_path = (
                join(self.path, subdir, rewrite_id)
                for subdir in (_REWRITES, PREVIOUS_VERSIONS_FOLDER)
            )
            storage.publish_all(
                self.spark, self.path, backup_path, self._outgoing(rewrite_id)
            )
            storage.merge_into(self.spark, join(staging_path, _NEW_ROWS), self.path)
            storage.write_json_record(self.spark, join(staging_path, _DONE), {})
        return bool(rewrite_id)

    def _staged(
        self, df: DataFrame, max_file_rows: int | None = None
    ) -> tuple[ManagedFolder, int]:
        staging_dir = ManagedFolder(self.spark, join(self.path, _REWRITES), "rewrite")
        return staging_dir, self._write(
            df, join(staging_dir.path, _NEW_ROWS), max_file_rows
        )

    def _commit(
        self, staging_dir: ManagedFolder, replaced_paths: Collection[str]
    ) -> None:
        """Commit and apply a staged change. Writing the plan file is the commit point."""
        storage.write_json_record(
            self.spark,
            join(staging_dir.path, _PLAN),
            {"replaced": list(replaced_paths)},
        )
        self._finish_rewrite()
        if not self.is_complete():
            storage.write_json_record(self.spark, join(self.path, SUCCESS_MARKER), {})
        staging_dir.remove()

    def _write(self, df: DataFrame, path: str, max_file_rows: int | None = None) -> int:
        observation = Observation()
        observed_df = df.select(*self.schema.names).observe(
            observation, F.count("*").alias("rows")
        )
        writer = observed_df.write.options(
            **SUCCESS_MARKER_OPTIONS, compression=parquet_codec(self.spark)
        )
        if max_file_rows:
            writer = writer.option("maxRecordsPerFile", max_file_rows)
        with folders_kept_open(df.sparkSession):
            writer.parquet(path, partitionBy=list(self.partition_by))
        return observation.get["rows"]

    def _publish_files(self, staging_path: str) -> None:
        storage.publish_all(
            self.spark,
            staging_path,
            self.path,
            storage.list_data_files(self.spark, staging_path),
        )

    def _unfinished_rewrite(self) -> str | None:
        """Return the ID of the committed but unfinished rewrite, if any.

        There is at most one, because every change first completes the previous one.
        """
        for rewrite_id in storage.list_visible_names(
            self.spark, join(self.path, _REWRITES)
        ):
            entries = storage.list_visible_names(
                self.spark, join(self.path, _REWRITES, rewrite_id)
            )
            if _PLAN in entries and _DONE not in entries:
                return rewrite_id
        return None

    def _outgoing(self, rewrite_id: str) -> list[str]:
        """Return the paths that the rewrite replaces and has not yet moved to its backup."""
        plan = storage.read_json_record(
            self.spark, join(self.path, _REWRITES, rewrite_id, _PLAN)
        )
        backup_path = join(PREVIOUS_VERSIONS_FOLDER, rewrite_id)
        return [
            name
            for name in plan["replaced"]
            if not self._holds(join(backup_path, name))
        ]

    def _holds(self, relative_path: str) -> bool:
        return storage.exists(self.spark, join(self.path, relative_path))

    def _count_partitions(self, df: DataFrame) -> dict[Partition, int]:
        counts = df.groupBy(*self.partition_by).count().collect()
        return {tuple(partition): count for *partition, count in counts}

    def _require_complete(self) -> None:
        if not self.is_complete():
            raise TableError(
                f"there is no finished table at {self.path}; build it first"
            )

    def _folder_of(self, partition: Partition) -> str:
        return join(
            *[f"{name}={value}" for name, value in zip(self.partition_by, partition)]
        )

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )
