"""Helpers for inspecting query plans and data files, and for injecting mid-job failures."""

import itertools
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(owner: object, function_name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch the function to run normally `after_calls` times, then always raise `SimulatedCrash`."""
    original = getattr(owner, function_name)
    call_counter = itertools.count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash(function_name)
        return original(*args, **kwargs)

    with mock.patch.object(owner, function_name, call_or_crash):
        yield


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def shuffled_operators(plan: str) -> set[str]:
    """Return the names of operators whose output is shuffled in a plan from `written_plans`."""
    return set(re.findall(r" Exchange .*\n\W+(\w+)", plan))


def list_data_files(folder: str | Path) -> set[str]:
    """List the Parquet files visible to readers of `folder`. Spark never reuses a file name."""
    files = [file.relative_to(folder) for file in Path(folder).rglob("*.parquet")]
    return {
        str(file) for file in files if not any(part[0] in "_." for part in file.parts)
    }
