"""Command-line interface with one command per job. Any error exits with a non-zero status."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rallyhouse.catalog import all_queries
from rallyhouse.functions.rounds import ALL_ROUNDS, LATE_CODES, ROUND_GROUPS
from rallyhouse.metrics import requests
from rallyhouse.metrics.file_counters import build_incremental_report
from rallyhouse.metrics.layouts import benchmark_layouts
from rallyhouse.metrics.margins import compute_rate_drift
from rallyhouse.metrics.raw_files import read_raw_points
from rallyhouse.metrics.report import (
    REPORT_YEARS,
    read_fact_points,
    build_yearly_report,
)
from rallyhouse.operators.compaction import MAX_FILE_ROWS, compact
from rallyhouse.plans import ingestion, star_upkeep, zone_loads
from rallyhouse.plans.cleaning import clean_points, get_usable_points
from rallyhouse.plans.star import Star, build_star, fact_table
from rallyhouse.plans.zone import read_zone
from rallyhouse.quality.star_audits import CHECKS, check_star, require_checks
from rallyhouse.schemas import FEED_SCHEMA, ZONE_SCHEMA
from rallyhouse.session import build_session
from rallyhouse.sources.csv_files import read_point_files, stream_point_files
from rallyhouse.sources.storage import require_disjoint_paths
from rallyhouse.streaming import activity, conflicts, live, loads
from rallyhouse.streaming.runner import StreamRun, inbox_reader, read_parquet_stream
from rallyhouse.workflow import PHASES, run_workflow

# Row limit for terminal previews; --output writes all rows.
MAX_DISPLAY_ROWS = 200

_FEED_VIEWS = {
    "scoreboard": (live.start_scoreboard, live.read_scoreboard),
    "season-counts": (live.start_season_counts, live.read_season_counts),
    "tag-counts": (activity.start_tag_counts, activity.read_tag_counts),
    "sessions": (activity.start_play_sessions, activity.read_play_sessions),
}
# Handler parameters become positional CLI arguments; keyword-only parameters become options.
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "files": {"help": "a delivered CSV file, or a folder of them"},
    "feed": {"help": "feed records in Parquet"},
    "zone": {"help": "the raw zone's folder"},
    "star": {"help": "the star's folder"},
    "fact": {"help": "the fact's folder, which is fact_point inside the star"},
    "base": {
        "help": "the warehouse's folder, with the CSV files in its subfolder inbox"
    },
    "inbox": {"help": "the folder in which new files land"},
    "checkpoint": {"help": "the folder from which the stream resumes"},
    "path": {"help": "the table's folder"},
    "view": {"choices": list(_FEED_VIEWS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "the folder with the input tables"},
    "year": {"type": int},
    "years": {"type": int, "nargs": "+", "default": REPORT_YEARS},
    "late_rounds": {
        "nargs": "+",
        "default": LATE_CODES,
        "help": "default: %(default)s",
    },
    "expect_late": {
        "nargs": "+",
        "help": "fail unless these are the star's late rounds",
    },
    "late_codes": {"nargs": "+", "help": "the round codes that now count as late"},
    "check_headers": {
        "action": "store_true",
        "help": "stop at a file with an odd header",
    },
    "multi_line": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "quarantine": {"help": "ingest strictly, and keep rejected rows in this folder"},
    "key_without_round": {
        "action": "store_true",
        "help": "leave the round out of the match key",
    },
    "require": {
        "nargs": "+",
        "choices": list(CHECKS),
        "help": "fail unless these checks pass",
    },
    "counters": {
        "help": "keep counters per fact file in this folder, and scan only new files"
    },
    "per_query": {
        "action": "store_true",
        "help": "time every question and year on its own",
    },
    "stop_after": {"choices": PHASES, "default": PHASES[-1]},
    "max_file_rows": {"type": int, "default": MAX_FILE_ROWS},
    "interval": {
        "help": "such as '1 minute'; without it, the stream stops once it has caught up"
    },
    "output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "keep_in": {
        "help": "keep what the query stores besides, such as its model, in this folder"
    },
    "csv": {
        "action": "store_true",
        "help": "the path holds delivered CSV files, not the fact",
    },
    "query_type": {"default": "Q1", "help": "Q1 to Q3, or Q4 to Q6 with _DEN or _NUM"},
    "scope": {"choices": (ALL_ROUNDS, *ROUND_GROUPS), "default": ALL_ROUNDS},
    "pattern": {
        "help": f"literal text, {requests.VOLLEY_RULE} or {requests.APPROACH_RULE}"
    },
    "second_serve": {"action": "store_true", "help": "count second serves"},
}
_COMMANDS: dict[str, Callable] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rallyhouse").setLevel(logging.INFO)
    with build_session() as spark:
        execute(spark, options)


def parse_args(argv: Sequence[str] | None = None) -> dict[str, Any]:
    """Parse the command line into a dict of the selected `command` and its arguments."""
    parser = argparse.ArgumentParser(prog="rallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _session, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            is_option = parameter.kind is parameter.KEYWORD_ONLY
            flag = (
                f"--{parameter.name.replace('_', '-')}" if is_option else parameter.name
            )
            subparser.add_argument(flag, **_ARGUMENTS[parameter.name])
    return vars(parser.parse_args(argv))


def execute(spark: SparkSession, options: dict[str, Any]) -> None:
    """Run a parsed command. Show a DataFrame result and print any other result as JSON."""
    kwargs = dict(options)
    result = _COMMANDS[kwargs.pop("command")](spark, **kwargs)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(json.dumps(result, default=asdict))


def _register_command(name: str) -> Callable[[Callable], Callable]:
    return lambda handler: _COMMANDS.setdefault(name, handler)


def _write_or_return(df: DataFrame, output: str | None) -> DataFrame | None:
    return df.write.parquet(output) if output else df


@_register_command("ingest")
def _ingest(spark, files, zone, *, check_headers, multi_line, quarantine):
    """Phase 1: clean CSV files and overwrite the raw zone with the result."""
    if not quarantine:
        return ingestion.ingest_files(spark, files, zone, check_headers, multi_line)
    require_disjoint_paths(spark, files, zone, quarantine)
    if check_headers:
        ingestion.require_expected_headers(spark, files)
    raw_df = read_point_files(spark, files, multi_line=multi_line)
    return ingestion.ingest_strictly(raw_df, zone, quarantine)


@_register_command("build-star")
def _build_star(spark, zone, star, *, late_rounds, key_without_round):
    """Phase 2: build both dimensions and the partitioned fact table from the raw zone."""
    return build_star(
        spark, zone, star, late_rounds, round_in_key=not key_without_round
    )


@_register_command("report")
def _report(spark, fact, *, years, counters, output):
    """Phase 3: compute the standard count and rate metrics for each season."""
    if counters:
        report_df = build_incremental_report(spark, fact, counters, years)
    else:
        report_df = build_yearly_report(spark, fact, years)
    return _write_or_return(report_df.orderBy("year", "metric", "scope"), output)


@_register_command("run")
def _run(spark, base, *, years, late_rounds, stop_after, multi_line):
    """Run all three phases, skipping those that are finished and up to date."""
    return run_workflow(spark, base, years, late_rounds, stop_after, multi_line)


@_register_command("count")
def _count(spark, path, year, *, csv, query_type, scope, pattern, second_serve):
    """Run and time one filtered count query on the fact table or raw files."""
    request = requests.create_single_request(
        spark, query_type, year, scope, pattern, second_serve
    )
    start_time = time.perf_counter()
    if csv:
        result = requests.compute_requested_counts_all_rounds(
            request, read_raw_points(spark, path)
        )
    else:
        result = requests.compute_requested_counts(
            request, read_fact_points(spark, path)
        )
    return {
        "points": result.first().points,
        "seconds": round(time.perf_counter() - start_time, 3),
    }


@_register_command("benchmark")
def _benchmark(spark, files, fact, *, years, per_query, output):
    """Benchmark the standard queries on the raw CSV files and the partitioned fact table."""
    benchmark = benchmark_layouts(spark, files, fact, years, per_query)
    return _write_or_return(
        benchmark.table().orderBy("year", "query_id", "scope"), output
    )


@_register_command("check-delivery")
def _check_delivery(spark, files, zone, *, multi_line, output):
    """Check a delivery for per-season rate drift against the raw zone before loading it."""
    incoming_df = clean_points(read_point_files(spark, files, multi_line=multi_line))
    drift_df = compute_rate_drift(incoming_df, read_zone(spark, zone))
    return _write_or_return(drift_df.orderBy("year", "metric"), output)


@_register_command("append")
def _append(spark, files, zone, *, multi_line):
    """Append delivered points that are not already in the raw zone."""
    return zone_loads.append_new_points(
        read_point_files(spark, files, multi_line=multi_line), zone
    )


@_register_command("replace-matches")
def _replace_matches(spark, files, zone, *, multi_line):
    """Upsert delivered matches into the raw zone, replacing their stored versions."""
    raw_df = read_point_files(spark, files, multi_line=multi_line)
    return (
        zone_loads.upsert_matches(raw_df, zone)
        .groupBy("action")
        .count()
        .orderBy("action")
    )


@_register_command("merge-feed")
def _merge_feed(spark, feed, zone):
    """Merge the feed's inserts, updates and deletes into the raw zone."""
    return zone_loads.merge_feed(spark.read.parquet(feed), zone)


@_register_command("refresh-star")
def _refresh_star(spark, files, star, *, expect_late, multi_line):
    """Add a delivery's new matches, players and points to the star schema."""
    points_df = get_usable_points(read_point_files(spark, files, multi_line=multi_line))
    return star_upkeep.refresh_star(Star(spark, star), points_df, expect_late)


@_register_command("sync-star")
def _sync_star(spark, zone, star, *, expect_late):
    """Rewrite the star schema partitions that are out of sync with the raw zone."""
    points_df = read_zone(spark, zone)
    return {
        "rewritten": star_upkeep.sync_star(Star(spark, star), points_df, expect_late)
    }


@_register_command("restate-rounds")
def _restate_rounds(spark, star, late_codes):
    """Recompute the star schema's round groups from a new list of late rounds."""
    return {
        "rewritten": star_upkeep.restate_round_groups(Star(spark, star), late_codes)
    }


@_register_command("compact")
def _compact(spark, fact, *, max_file_rows):
    """Compact fact table partitions that have accumulated small files from repeated loads."""
    return {"rewritten": compact(fact_table(spark, fact), max_file_rows)}


@_register_command("check-star")
def _check_star(spark, star, *, require):
    """Count key, referential integrity and value range violations in the star schema."""
    if not require:
        return check_star(Star(spark, star))
    require_checks(Star(spark, star), require)
    return {"passed": require}


@_register_command("stream-files")
def _stream_files(spark, inbox, zone, checkpoint, *, interval, multi_line):
    """Stream incoming CSV files into the raw zone."""
    raw_df = stream_point_files(inbox_reader(spark), inbox, multi_line)
    loads.start_ingestion(
        raw_df, StreamRun(checkpoint, interval), zone
    ).awaitTermination()


@_register_command("stream-star")
def _stream_star(spark, inbox, star, checkpoint, *, expect_late, interval):
    """Stream incoming Parquet files of cleaned points into the star schema."""
    points_df = read_parquet_stream(spark, inbox, ZONE_SCHEMA)
    run = StreamRun(checkpoint, interval)
    loads.start_star_load(points_df, run, star, expect_late).awaitTermination()


@_register_command("stream-feed")
def _stream_feed(spark, view, inbox, path, checkpoint, *, interval):
    """Run the streaming query that maintains a live view of the feed."""
    start_query, _ = _FEED_VIEWS[view]
    feed_df = read_parquet_stream(spark, inbox, FEED_SCHEMA)
    start_query(feed_df, StreamRun(checkpoint, interval), path).awaitTermination()


@_register_command("show-feed")
def _show_feed(spark, view, path, *, output):
    """Show the latest state of a live view written by stream-feed."""
    _, read_view = _FEED_VIEWS[view]
    return _write_or_return(read_view(spark, path), output)


@_register_command("stream-conflicts")
def _stream_conflicts(spark, inbox, zone, path, checkpoint, *, interval):
    """Validate the feed's points against the raw zone and quarantine suspect records."""
    feed_df = read_parquet_stream(spark, inbox, FEED_SCHEMA)
    run = StreamRun(checkpoint, interval)
    conflicts.start_conflict_check(feed_df, run, zone, path).awaitTermination()


@_register_command("query")
def _query(spark, name, data, *, output, keep_in):
    """Run a named audit, analysis or model on a data folder."""
    query = all_queries()[name]
    options = {"keep_in": keep_in} if keep_in else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise ValueError(f"{name} stores nothing besides its result")
    return _write_or_return(query(spark, data, **options), output)
