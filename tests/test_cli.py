"""End-to-end CLI tests, from file ingestion to query results."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from rallyhouse import cli
from tests.made_up import (
    FINAL_MATCH_ID,
    feed_row,
    raw_row,
    write_csv,
    write_table,
    zone_row,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `~` to `tmp_path` and returns the command's output."""
    write_csv(
        tmp_path / "inbox/first.csv",
        [raw_row(), raw_row(), raw_row(pt=2, first_srv="4#")],
    )
    write_csv(
        tmp_path / "later.csv",
        [raw_row(match_id=FINAL_MATCH_ID.replace("-F-", "-QF-"))],
    )
    write_table(
        tmp_path / "feed" / "first.parquet", "point_feed", [feed_row(1, 0, pt=3)]
    )

    def run_command(command):
        cli.execute(
            spark,
            cli.parse_args(
                [arg.replace("~", str(tmp_path)) for arg in command.split()]
            ),
        )
        stdout = capsys.readouterr().out
        return (
            json.loads(stdout)
            if stdout.startswith(("{", "["))
            else stdout.replace(" ", "")
        )

    return run_command


def test_ingest_build_and_report_commands(run):
    assert run("ingest ~/inbox ~/zone --check-headers")["cleaned_rows"] == 2
    assert run("ingest ~/inbox ~/zone --quarantine ~/rejected")["accepted_rows"] == 3
    assert run("build-star ~/zone ~/star") == {
        "matches": 1,
        "players": 2,
        "fact_rows": 2,
    }
    assert "|2024|q2_aces|AllRounds|1|" in run("report ~/star/fact_point --years 2024")
    assert "|2024|q2_aces|AllRounds|1|" in run(
        "report ~/star/fact_point --counters ~/counters"
    )
    assert "|2024|Q2|AllRounds|1|NULL|2|" in run("benchmark ~/inbox ~/star/fact_point")
    assert run("count ~/star/fact_point 2024 --pattern *")["points"] == 1
    assert run("count ~/inbox 2024 --pattern * --csv")["points"] == 2


def test_warehouse_maintenance_commands(run):
    assert [phase["skipped"] for phase in run("run ~")] == [False] * 3
    assert "|2024|ace|1|100.0|1|50.0|" in run("check-delivery ~/later.csv ~/raw_zone")
    assert run("append ~/later.csv ~/raw_zone") == {"rows_added": 1, "rows_known": 0}
    assert "|unchanged|1|" in run("replace-matches ~/later.csv ~/raw_zone")
    assert run("merge-feed ~/feed ~/raw_zone")["inserted"] == 1
    assert run("refresh-star ~/later.csv ~/star")["fact_rows"] == 1
    assert run("sync-star ~/raw_zone ~/star")["rewritten"] == [[2024, "Late Round"]]
    assert len(run("restate-rounds ~/star F SF Q QF")["rewritten"]) == 2
    assert run("refresh-star ~/later.csv ~/star")["fact_rows"] == 0
    assert run("compact ~/star/fact_point --max-file-rows 1")["rewritten"] == [
        [2024, "Late Round"]
    ]
    assert "false" not in run("check-star ~/star")
    assert run("check-star ~/star --require orphan_fact") == {"passed": ["orphan_fact"]}


def test_streaming_commands(run, tmp_path):
    write_table(tmp_path / "points" / "first.parquet", "zone_points", [zone_row()])
    run("stream-files ~/inbox ~/zone ~/progress/files")
    run("stream-conflicts ~/feed ~/zone ~/checked ~/progress/conflicts")
    assert (tmp_path / "checked" / "queue=passed").exists()
    run("stream-star ~/points ~/star ~/progress/star")
    assert run("count ~/star/fact_point 2024")["points"] == 1
    run("stream-feed scoreboard ~/feed ~/board ~/progress/board")
    assert FINAL_MATCH_ID in run("show-feed scoreboard ~/board")
    assert run("show-feed scoreboard ~/board --output ~/shown") == ""
    assert (tmp_path / "shown" / "_SUCCESS").exists()


def test_named_query_prints_or_writes_results(spark, run, tmp_path, sample_dir):
    assert "LateRound" in run(f"query round_group_counts {sample_dir}")
    run(f"query round_group_counts {sample_dir} --output ~/counts")
    assert "share_pct" in spark.read.parquet(str(tmp_path / "counts")).columns
    run(f"query shot_sequence_model {sample_dir} --keep-in ~/kept")
    assert not spark.read.parquet(str(tmp_path / "kept" / "stroke_chances")).isEmpty()
    with pytest.raises(ValueError, match="stores nothing"):
        run(f"query round_group_counts {sample_dir} --keep-in ~/kept")


def test_error_returns_nonzero_exit_code(tmp_path):
    command = [sys.executable, "-m", "rallyhouse", "report", str(tmp_path / "absent")]
    project_root = Path(cli.__file__).parent.parent
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=120
    )
    assert result.returncode == 1 and "no finished table" in result.stderr
