"""Tests that tasks write files atomically."""

import pytest

from rallyhouse.sources.task_files import drafted


def test_rerun_overwrites_file_and_failed_write_is_discarded(tmp_path):
    for content in (b"first", b"second"):
        with drafted(str(tmp_path), "file") as staged_file:
            staged_file.stream.write(content)
    with pytest.raises(RuntimeError), drafted(str(tmp_path), "file") as staged_file:
        staged_file.stream.write(b"third")
        raise RuntimeError("made-up failure")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "file": b"second"
    }
