"""Streaming file I/O inside Spark tasks, on shared disks, HDFS and object stores."""

import io
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs

from rallyhouse.session import register_pickle_by_value

BUFFER_BYTES = 1 << 20

register_pickle_by_value(__name__)


@dataclass
class PendingFile:
    """A file being written. Its `name` may be changed until it is committed."""

    stream: pa.NativeFile
    name: str


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, location = _resolve_path(path)
    return file_system.open_input_file(location)


def open_text(path: str) -> io.TextIOWrapper:
    """Open a text file with universal newlines, inferring compression from its extension."""
    file_system, location = _resolve_path(path)
    return io.TextIOWrapper(
        file_system.open_input_stream(location), "utf-8-sig", "replace"
    )


@contextmanager
def drafted(folder: str, name: str) -> Iterator[PendingFile]:
    """Write to a hidden temporary file and rename it to its final name on success.

    Readers never see a partial file, and a retried task replaces the whole file. If the block
    raises, the temporary file is deleted.
    """
    file_system, location = _resolve_path(folder)
    file_system.create_dir(location)
    temp_path = posixpath.join(location, f".draft-{uuid.uuid4().hex}")
    try:
        with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
            pending_file = PendingFile(stream, name)
            yield pending_file
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, posixpath.join(location, pending_file.name))


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    # Spark paths are not URL-encoded and use s3a:// where PyArrow expects s3://.
    return fs.FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))
