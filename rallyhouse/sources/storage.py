"""File operations for any Hadoop-compatible file system that Spark can access."""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import permutations
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Object stores implement a rename as a copy, which takes seconds, so run renames in parallel.
_PARALLEL_RENAMES = 16


def join(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including the file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise `ValueError` if two paths are equal or nested, as an overwrite would destroy both."""
    qualified_paths = [join(qualify_path(spark, path), "") for path in paths]
    for outer, inner in permutations(qualified_paths, 2):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must lie outside {outer}")


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names directly in `folder`, or [] if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = [
        entry.getPath().getName() for entry in _list_entries(file_system, hadoop_path)
    ]
    return sorted(name for name in names if not _is_hidden(name))


def list_data_files(
    spark: SparkSession, folder: str, skipped: Collection[str] = ()
) -> list[str]:
    """Recursively list non-hidden files relative to `folder`, excluding the `skipped` paths."""
    file_system, root = _resolve_path(spark, folder)

    def walk(hadoop_path: JavaObject, prefix: str) -> Iterator[str]:
        for entry in _list_entries(file_system, hadoop_path):
            name = entry.getPath().getName()
            if _is_hidden(name) or prefix + name in skipped:
                continue
            if entry.isDirectory():
                yield from walk(entry.getPath(), f"{prefix}{name}/")
            else:
                yield prefix + name

    return sorted(walk(root, "")) if file_system.exists(root) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a staged file or directory to `target`, failing if `target` already exists."""
    file_system, source = _resolve_path(spark, staged)
    _, destination = _resolve_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    if not file_system.exists(destination.getParent()):
        file_system.mkdirs(destination.getParent())
    if not file_system.rename(source, destination):
        raise OSError(f"could not move {staged} to {target}")


def publish_all(
    spark: SparkSession, staged: str, target: str, names: Iterable[str]
) -> None:
    """Move the relative paths in `names` from `staged` to `target` in parallel with `publish`."""

    def move(name: str) -> None:
        publish(spark, join(staged, name), join(target, name))

    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(pool.map(move, names))


def merge_into(spark: SparkSession, staged: str, target: str) -> None:
    """Recursively `publish` the non-hidden contents of `staged` into `target`.

    A directory that does not exist in `target` is moved with a single rename.
    """
    names = list_visible_names(spark, staged)
    existing_names = set(list_visible_names(spark, target))
    publish_all(
        spark, staged, target, [name for name in names if name not in existing_names]
    )
    for name in existing_names.intersection(names):
        merge_into(spark, join(staged, name), join(target, name))


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically write a small record to a new JSON file."""
    folder, _, name = path.rpartition("/")
    temp_path = join(folder, f".{name}.{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    publish(spark, temp_path, path)


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by `write_json_record`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named directory. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._file_system, self._location = _resolve_path(spark, self.path)
        make_folder(spark, self.path)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files and directories with this name."""
    return name.startswith(("_", "."))


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_entries(file_system: JavaObject, hadoop_path: JavaObject) -> list[JavaObject]:
    return list(file_system.listStatus(hadoop_path))
