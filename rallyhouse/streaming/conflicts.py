"""Checks incoming points against the raw zone and flags changes to published data for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rallyhouse.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from rallyhouse.operators.joins import prepare_for_skew_join
from rallyhouse.plans.cleaning import is_usable, parse_points
from rallyhouse.plans.feed import is_upsert
from rallyhouse.plans.zone import prepare_incoming_matches, read_zone_with_year
from rallyhouse.schemas import FEED_SCHEMA, MATCH_COLUMNS, TEXT, ZONE_COLUMNS, schema_of
from rallyhouse.sources.parquet_table import ParquetTable
from rallyhouse.sources.scratch import materialized
from rallyhouse.streaming.repeats import deduplicate_feed
from rallyhouse.streaming.runner import StreamRun

REVIEWED_STATUSES = ("invalid", "changed")

_CHECKED_SCHEMA = StructType([*FEED_SCHEMA, *schema_of(status=TEXT, queue=TEXT)])
# Maps each existence flag to the join keys used to look a record up in the zone.
_LOOKUP_JOIN_KEYS = {
    "known_match": MATCH_COLUMNS,
    "known_point": (*MATCH_COLUMNS, "point_id"),
    "known_row": ZONE_COLUMNS,
}


def checked_records_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of upserts with their `status`. Invalid and changed rows go to `queue=review`."""
    return ParquetTable(spark, path, _CHECKED_SCHEMA, ("queue",))


def start_conflict_check(
    feed: DataFrame, run: StreamRun, zone_path: str, path: str
) -> StreamingQuery:
    """Check deduplicated upserts against the zone and append them to `checked_records_table`."""
    spark = feed.sparkSession
    checked_table = checked_records_table(spark, path)
    stream_id = run.identity(spark)
    checked_table.create_if_absent()
    queue = F.when(F.col("status").isin(*REVIEWED_STATUSES), "review").otherwise(
        "passed"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Use the caller's session, since a stateful stream's own session cannot split skewed joins.
        with (
            prepare_incoming_matches(parse_points(batch), spark) as upserts,
            materialized(
                upserts.candidates(read_zone_with_year(spark, zone_path))
            ) as published_df,
        ):
            classified_df = with_status(upserts.rows, published_df).withColumn(
                "queue", queue
            )
            checked_table.append(classified_df, load_id=f"{stream_id}-{batch_id}")

    return run.start(deduplicate_feed(feed.where(is_upsert())), process_batch)


def with_status(parsed_df: DataFrame, zone_df: DataFrame) -> DataFrame:
    """Add `status` to parsed points: invalid, new_match, new_point, same or changed."""
    df = parsed_df
    for flag, join_keys in _LOOKUP_JOIN_KEYS.items():
        fingerprint_columns = fingerprint(join_keys)
        lookup_df = (
            zone_df.withColumns(fingerprint_columns)
            .select(*fingerprint_columns, F.lit(True).alias(flag))
            .distinct()
        )
        lookup_df = prepare_for_skew_join(lookup_df)
        if "point_id" in join_keys:
            # Avoid a broadcast: Spark's file-based estimate is far below this lookup's real size.
            lookup_df = lookup_df.hint("merge")
        df = df.withColumns(fingerprint_columns).join(
            lookup_df, list(fingerprint_columns), "left"
        )
    status = (
        F.when(~is_usable() | F.isnull("point_id"), "invalid")
        .when(F.isnull("known_match"), "new_match")
        .when(F.isnull("known_point"), "new_point")
        .when(F.isnull("known_row"), "changed")
        .otherwise("same")
    )
    return df.withColumn("status", status).drop(
        *_LOOKUP_JOIN_KEYS, *FINGERPRINT_COLUMNS
    )
