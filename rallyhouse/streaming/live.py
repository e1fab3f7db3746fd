"""Live scoreboard and season counts, with retraction of corrected and deleted points.

Retracting a point requires its previous record, which a streaming aggregation does not expose.
Each stream therefore keeps a ledger of records, and a batch looks up only the affected entries.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rallyhouse.functions.match_ids import id_date, with_id_fields
from rallyhouse.functions.rates import conditional_counts, column_totals
from rallyhouse.metrics.counters import (
    STANDARD_COUNTERS,
    count_points,
    select_fact_points,
)
from rallyhouse.operators.incoming import incoming
from rallyhouse.plans.feed import (
    FEED_POINT_KEY,
    RECENCY_COLUMNS,
    is_upsert,
    get_latest_records,
    filter_point_changes,
)
from rallyhouse.schemas import (
    FACT_PARTITION_COLUMNS,
    INT,
    LONG,
    RAW_TYPES,
    TEXT,
    schema_of,
)
from rallyhouse.sources.storage import join
from rallyhouse.streaming.runner import StreamRun
from rallyhouse.streaming.upsert_log import UpsertLog

_SCOREBOARD_COLUMNS = ("set1", "set2", "gm1", "gm2", "pts", "svr")
_METRIC_INPUT_COLUMNS = ("svr", "first_srv", "second_srv", "pt_winner")
_SCOREBOARD_SCHEMA = schema_of(
    match_id=TEXT,
    live_points=LONG,
    player1_points=LONG,
    player2_points=LONG,
    last_pt=INT,
    **{name: RAW_TYPES[name] for name in _SCOREBOARD_COLUMNS},
)
_COUNTS_SCHEMA = schema_of(
    year=INT, round_group=TEXT, **dict.fromkeys(STANDARD_COUNTERS, LONG)
)


def start_scoreboard(feed: DataFrame, run: StreamRun, path: str) -> StreamingQuery:
    """Upsert the latest score and point totals of the matches affected by each batch."""
    scoreboard_log = _scoreboard_log(feed.sparkSession, path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        value_columns = (*_SCOREBOARD_COLUMNS, "pt_winner")
        with _upsert_ledger_batch(
            batch, batch_id, path, value_columns, ["match_id"]
        ) as (_, after_df):
            scoreboard_log.upsert(_build_scoreboard_rows(after_df), batch_id)

    return run.start(filter_point_changes(feed), process_batch)


def read_scoreboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored scoreboard, one row per match with non-deleted points."""
    return _scoreboard_log(spark, path).current().where(F.col("live_points") > 0)


def start_season_counts(feed: DataFrame, run: StreamRun, path: str) -> StreamingQuery:
    """Incrementally update the stored counts with each batch's additions and retractions."""
    counts_log = _counts_log(feed.sparkSession, path)
    negated_counters = {name: -F.col(name) for name in STANDARD_COUNTERS}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _upsert_ledger_batch(
            batch, batch_id, path, _METRIC_INPUT_COLUMNS, FEED_POINT_KEY
        ) as (before_df, after_df):
            combined_df = (
                counts_log.current(before=batch_id)
                .unionByName(_count_live_points(after_df))
                .unionByName(
                    _count_live_points(before_df).withColumns(negated_counters)
                )
            )
            totals_df = combined_df.groupBy(*FACT_PARTITION_COLUMNS).agg(
                *column_totals(STANDARD_COUNTERS)
            )
            counts_log.upsert(totals_df, batch_id)

    return run.start(filter_point_changes(feed), process_batch)


def read_season_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored counts, one row per year and round group with non-deleted points."""
    return _counts_log(spark, path).current().where(F.col("points") > 0)


@contextmanager
def _upsert_ledger_batch(
    batch: DataFrame,
    batch_id: int,
    path: str,
    values: Sequence[str],
    scope: Sequence[str],
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Upsert a batch into the ledger and yield the latest records before and after it.

    Both DataFrames cover the points that match a batch record on the `scope` columns.
    The ledger's files are sorted by match id, so a filter on the match's month skips most of them.
    """
    month = F.zeroifnull(
        F.date_format(id_date(F.col("match_id")), "yyyyMM").cast("int")
    )
    columns = (*FEED_POINT_KEY, *RECENCY_COLUMNS, "change_kind", *values)
    entries_df = get_latest_records(batch.select(*columns)).withColumn("month", month)
    ledger = UpsertLog(
        batch.sparkSession,
        join(path, "ledger"),
        entries_df.schema,
        FEED_POINT_KEY,
        RECENCY_COLUMNS,
    )
    with incoming(entries_df, scope, "month") as incoming_batch:
        ledger.upsert(incoming_batch.rows, batch_id)
        previous_df = incoming_batch.narrow(ledger.versions(before=batch_id)).drop(
            "batch"
        )
        yield get_latest_records(previous_df), get_latest_records(
            previous_df.unionByName(incoming_batch.rows)
        )


def _build_scoreboard_rows(records_df: DataFrame) -> DataFrame:
    """Build one row per match. A fully deleted match gets zero counts, which act as a tombstone."""
    is_live, winner = is_upsert(), F.col("pt_winner")
    conditions = {
        "live_points": is_live,
        "player1_points": is_live & (winner == 1),
        "player2_points": is_live & (winner == 2),
    }
    last_point = F.max(
        F.when(is_live, F.struct(F.col("pt").alias("last_pt"), *_SCOREBOARD_COLUMNS))
    )
    matches_df = records_df.groupBy("match_id").agg(
        *conditional_counts(conditions), last_point.alias("last")
    )
    return matches_df.select("match_id", *conditions, "last.*")


def _count_live_points(records_df: DataFrame) -> DataFrame:
    live_df = with_id_fields(records_df.where(is_upsert() & F.isnotnull("pt_winner")))
    return count_points(
        select_fact_points(live_df.where(F.isnotnull("match_date"))),
        FACT_PARTITION_COLUMNS,
    )


def _scoreboard_log(spark: SparkSession, path: str) -> UpsertLog:
    return UpsertLog(spark, join(path, "board"), _SCOREBOARD_SCHEMA, ("match_id",))


def _counts_log(spark: SparkSession, path: str) -> UpsertLog:
    return UpsertLog(
        spark, join(path, "counts"), _COUNTS_SCHEMA, FACT_PARTITION_COLUMNS
    )
