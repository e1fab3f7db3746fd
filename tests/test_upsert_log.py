"""Tests comparing a live view's upsert log with a reference dictionary updated batch by batch."""

import random
from pathlib import Path

from rallyhouse.schemas import INT, schema_of
from rallyhouse.sources.literals import create_literal_table
from rallyhouse.streaming import upsert_log

SCHEMA = schema_of(key=INT, value=INT)


def test_tiered_compaction_keeps_latest_rows_in_fewer_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_log, "MERGE_EVERY", 3)
    table = upsert_log.UpsertLog(spark, str(tmp_path), SCHEMA, ("key",))
    rng = random.Random(4)
    snapshots = [{}]
    for batch_id in range(13):
        updates = dict.fromkeys(rng.sample(range(20), 3), batch_id)
        table.upsert(create_literal_table(spark, updates.items(), SCHEMA), batch_id)
        snapshots.append(snapshots[-1] | updates)

    assert [dict(table.current(before=n).collect()) for n in range(14)] == snapshots
    partitions = {Path(file).parent.name for file in table.current().inputFiles()}
    assert partitions == {"batch=8", "batch=11", "batch=12"}
