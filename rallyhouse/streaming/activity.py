"""Feed activity over time: sliding-window tag counts per tournament, and play sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rallyhouse.functions import rally
from rallyhouse.functions.match_ids import with_id_fields
from rallyhouse.functions.rates import conditional_counts, column_totals
from rallyhouse.plans.feed import DELETE, is_upsert
from rallyhouse.schemas import INT, LONG, TEXT, TIME, schema_of
from rallyhouse.streaming.repeats import deduplicate_feed
from rallyhouse.streaming.runner import StreamRun
from rallyhouse.streaming.upsert_log import UpsertLog

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
SESSION_GAP_MINUTES = 30

_TAGS = {
    "winners": rally.WINNER,
    "unforced_errors": rally.UNFORCED_ERROR,
    "approaches": rally.APPROACH,
}
_WINDOW_SCHEMA = schema_of(
    tournament=TEXT, window_start=TIME, records=LONG, **dict.fromkeys(_TAGS, LONG)
)
_SLOT_SCHEMA = schema_of(
    match_id=TEXT,
    slot=TIME,
    first_at=TIME,
    last_at=TIME,
    records=LONG,
    deletes=LONG,
    first_pt=INT,
    last_pt=INT,
)


def start_tag_counts(feed: DataFrame, run: StreamRun, path: str) -> StreamingQuery:
    """Count upserts and their tags per tournament in one-hour windows sliding every 15 minutes."""
    upserts_df = with_id_fields(feed.where(is_upsert() & F.isnotnull("recorded_at")))
    codes = F.concat_ws("", "first_srv", "second_srv")
    conditions = {"records": F.lit(True)} | {
        name: codes.contains(tag) for name, tag in _TAGS.items()
    }
    tagged_df = upserts_df.where(F.isnotnull("tournament")).withColumns(conditions)
    window_counts_df = (
        deduplicate_feed(
            tagged_df.select("feed_id", "tournament", "recorded_at", *conditions)
        )
        .groupBy("tournament", F.window("recorded_at", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(*[F.count_if(name).alias(name) for name in conditions])
        .withColumn("window_start", F.col("window.start"))
    )
    return run.start(
        window_counts_df, _window_log(feed.sparkSession, path).upsert, "update"
    )


def read_tag_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored tag counts, one row per tournament and non-empty window."""
    return _window_log(spark, path).current()


def start_play_sessions(feed: DataFrame, run: StreamRun, path: str) -> StreamingQuery:
    """Aggregate each match's records into tumbling windows (slots) the size of the session gap.

    A session boundary cannot fall inside a slot, so `read_play_sessions` only needs the slots.
    Without a watermark, Spark's session windows would emit all state in every batch. They would
    also sort a match's records in a single task.
    """
    valid_df = feed.where(F.isnotnull("match_id") & F.isnotnull("recorded_at"))
    slots_df = (
        deduplicate_feed(
            valid_df.select("feed_id", "match_id", "recorded_at", "change_kind", "pt")
        )
        .groupBy("match_id", F.window("recorded_at", f"{SESSION_GAP_MINUTES} minutes"))
        .agg(
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
            *conditional_counts(
                {"records": F.lit(True), "deletes": F.col("change_kind") == DELETE}
            ),
            F.min("pt").alias("first_pt"),
            F.max("pt").alias("last_pt"),
        )
        .withColumn("slot", F.col("window.start"))
    )
    return run.start(slots_df, _slots(feed.sparkSession, path).upsert, "update")


def read_play_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Sessionize each match's slots; inactivity longer than the session gap starts a new session."""
    match_window = Window.partitionBy("match_id").orderBy("slot")
    gap = F.col("first_at") - F.lag("last_at").over(match_window)
    return (
        _slots(spark, path)
        .current()
        .withColumn("resumes", gap > timedelta(minutes=SESSION_GAP_MINUTES))
        .withColumn("session", F.count_if("resumes").over(match_window))
        .groupBy("match_id", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            *column_totals(["records", "deletes"]),
            F.min("first_pt").alias("first_pt"),
            F.max("last_pt").alias("last_pt"),
        )
        .drop("session")
    )


def _window_log(spark: SparkSession, path: str) -> UpsertLog:
    return UpsertLog(spark, path, _WINDOW_SCHEMA, ("tournament", "window_start"))


def _slots(spark: SparkSession, path: str) -> UpsertLog:
    return UpsertLog(spark, path, _SLOT_SCHEMA, ("match_id", "slot"))
