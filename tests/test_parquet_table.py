"""Appends, rewrites and compaction never lose or duplicate rows, even if interrupted."""

import pytest
from pyspark.errors import ArithmeticException

from rallyhouse.operators.compaction import compact, get_partition_file_stats
from rallyhouse.plans.queries import fact_compaction
from rallyhouse.portable_sql import load_sql
from rallyhouse.schemas import INT, TEXT, schema_of
from rallyhouse.sources import storage
from rallyhouse.sources.literals import create_literal_table
from rallyhouse.sources.parquet_table import (
    PREVIOUS_VERSIONS_FOLDER,
    ParquetTable,
    TableError,
)
from tests.compare import assert_same_rows, run_sql
from tests.inspection import SimulatedCrash, list_data_files, stopping

SCHEMA = schema_of(name=TEXT, year=INT)
OLD_ROWS = [("kept", 2021), ("emptied", 2022), ("old", 2023)]
NEW_ROWS = [("new", 2023), ("added", 2024)]
CHANGED_YEARS = [(2022,), (2023,), (2024,)]


@pytest.fixture
def rows_of(spark):
    return lambda rows: create_literal_table(spark, rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows_of):
    parquet_table = ParquetTable(spark, str(tmp_path), SCHEMA, ("year",))
    parquet_table.overwrite(rows_of(OLD_ROWS))
    return parquet_table


# Crash before each rename: the rewrite plan, two old files, two new files and the commit record.
@pytest.mark.parametrize("renames", range(6))
def test_interrupted_rewrite_is_atomic(spark, table, rows_of, renames):
    with stopping(storage, "publish", renames), pytest.raises(SimulatedCrash):
        table.rewrite(CHANGED_YEARS, rows_of(NEW_ROWS))
    expected = OLD_ROWS[:1] + NEW_ROWS if renames else OLD_ROWS
    assert_same_rows(table.read(), expected)
    table.recover()
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.read.parquet(table.path), expected)


def test_rewrite_backs_up_replaced_partitions(spark, tmp_path, table, rows_of):
    table.rewrite(CHANGED_YEARS, rows_of(NEW_ROWS))
    (backup_dir,) = (tmp_path / PREVIOUS_VERSIONS_FOLDER).iterdir()
    assert_same_rows(spark.read.parquet(str(backup_dir)), OLD_ROWS[1:])


@pytest.mark.parametrize(
    ("partitions", "expected_rows"),
    [(CHANGED_YEARS[:2], None), (CHANGED_YEARS, {(2023,): 1, (2024,): 2})],
    ids=["row in another partition", "wrong count"],
)
def test_invalid_rewrite_leaves_table_unchanged(
    table, rows_of, partitions, expected_rows
):
    files = list_data_files(table.path)
    with pytest.raises(TableError, match="left as it is"):
        table.rewrite(partitions, rows_of(NEW_ROWS), expected_rows)
    table.recover()
    assert list_data_files(table.path) == files


@pytest.mark.parametrize("renames", range(3))
def test_append_is_idempotent_per_load_id(table, rows_of, renames):
    with stopping(storage, "publish", renames), pytest.raises(SimulatedCrash):
        table.append(rows_of(NEW_ROWS), load_id="monday")
    assert [table.append(rows_of(NEW_ROWS), load_id="monday") for _ in range(2)] == [
        2,
        2,
    ]
    assert_same_rows(table.read(), OLD_ROWS + NEW_ROWS)


def test_read_fails_without_success_marker(tmp_path, table):
    (tmp_path / "_SUCCESS").unlink()
    table.create_if_absent()
    with pytest.raises(TableError, match="no finished table"):
        table.read()


def test_overwrite_rejects_directory_with_unrelated_files(tmp_path, table, rows_of):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(TableError, match="notes.txt"):
        table.overwrite(rows_of(NEW_ROWS))
    assert (tmp_path / "notes.txt").exists()


def test_failed_overwrite_leaves_table_unchanged(spark, table, rows_of):
    failing_df = spark.range(9).selectExpr(
        "string(1 / (id - 5)) AS name", "int(id) AS year"
    )
    with pytest.raises(ArithmeticException):
        table.overwrite(failing_df)
    assert_same_rows(table.read(), OLD_ROWS)
    assert table.overwrite(rows_of(NEW_ROWS)) == 2
    assert_same_rows(spark.read.parquet(table.path), NEW_ROWS)


@pytest.mark.parametrize("renames", [0, 2, 5, 6])
def test_interrupted_overwrite_is_atomic(spark, table, rows_of, renames):
    with stopping(storage, "publish", renames), pytest.raises(SimulatedCrash):
        table.overwrite(rows_of(NEW_ROWS))
    assert_same_rows(table.read(), NEW_ROWS if renames else OLD_ROWS)
    table.overwrite(rows_of(OLD_ROWS[:1]))
    assert_same_rows(spark.read.parquet(table.path), OLD_ROWS[:1])


def test_compaction_respects_max_file_rows_and_recovers_from_crash(table, rows_of):
    batch = [("equal", 2022)] * 2 + [("equal", 2023)] * 15
    for _ in range(3):
        table.append(rows_of(batch))
    untouched_files = {
        file for file in list_data_files(table.path) if "year=2021" in file
    }
    with stopping(storage, "publish", after_calls=2), pytest.raises(SimulatedCrash):
        compact(table, max_file_rows=10)

    assert compact(table, max_file_rows=10) == []
    assert_same_rows(table.read(), OLD_ROWS + batch * 3)
    file_stats = {row.year: row for row in get_partition_file_stats(table).collect()}
    assert file_stats[2022].files == 1
    assert 5 <= file_stats[2023].files < 10 and file_stats[2023].largest_file_rows <= 10
    assert untouched_files < list_data_files(table.path)


def test_compaction_uses_separate_task_per_partition(table, rows_of):
    table.append(rows_of(OLD_ROWS))
    assert len(compact(table)) == 3
    task_ids = {file.split("-")[1] for file in list_data_files(table.path)}
    assert len(task_ids) == 3


def test_fact_compaction_preserves_rows_in_one_file_per_partition(spark, data_dir):
    query = f"SELECT year, round_group, count(*) FROM ({load_sql('named_points')}) GROUP BY ALL"
    expected = [
        (year, group, n, n, 1, n) for year, group, n in run_sql(data_dir, query)
    ]
    assert_same_rows(fact_compaction(spark, data_dir).drop("files_before"), expected)
