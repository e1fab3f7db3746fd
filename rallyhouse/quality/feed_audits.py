"""Audits of the feed's arrival times and the revision history of its points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.functions.rates import conditional_counts
from rallyhouse.operators.ordered_groups import build_ordered_groups
from rallyhouse.plans.feed import FEED_POINT_KEY, RECENCY_COLUMNS

LATE_AFTER_SECONDS = 600
# A record creates a new version of its point only if at least one of these columns changes.
VERSIONED_COLUMNS = (
    "change_kind",
    "pts",
    "svr",
    "first_srv",
    "second_srv",
    "pt_winner",
)


def build_revision_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each point in the feed, including deletes.

    Each version is valid from its `recorded_at` until that of the next version.
    """
    valid = feed.where(
        F.isnotnull("match_id") & F.isnotnull("pt") & F.isnotnull("recorded_at")
    )
    records = valid.select(*FEED_POINT_KEY, *RECENCY_COLUMNS, *VERSIONED_COLUMNS)
    return (
        build_ordered_groups(
            records, FEED_POINT_KEY, RECENCY_COLUMNS, lambda df: df.distinct()
        )
        .with_previous("before", *VERSIONED_COLUMNS)
        .where(~F.col("before").eqNullSafe(F.struct(*VERSIONED_COLUMNS)))
        .with_position("version_no")
        .with_next("after", "recorded_at")
        .rows.select(
            *FEED_POINT_KEY,
            F.col("version_no").cast("int"),
            "feed_id",
            *VERSIONED_COLUMNS,
            F.col("recorded_at").alias("valid_from"),
            F.col("after.recorded_at").alias("valid_to"),
            F.isnull("after").alias("is_current"),
        )
    )


def audit_late_arrivals(
    feed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Report duplicate, early, late and out-of-order records per arrival day.

    A record is out of order if it arrives after one of the same match with a later `recorded_at`.
    """
    arrivals = feed.select("match_id", "received_at", "feed_id", "recorded_at")

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*arrivals.columns).agg(F.count("*").alias("deliveries"))

    has_match_id = F.isnotnull("match_id")
    arrival_order = ["received_at", "feed_id"]
    records = (
        build_ordered_groups(
            arrivals.where(has_match_id), ["match_id"], arrival_order, deduplicate
        )
        .with_earlier_max("newest_so_far", "recorded_at")
        .rows.unionByName(
            deduplicate(arrivals.where(~has_match_id)), allowMissingColumns=True
        )
    )
    delay = (F.col("received_at") - F.col("recorded_at")).cast("decimal(20,6)")
    conditions = {
        "records": F.lit(True),
        "unstamped": F.isnull("recorded_at"),
        "early": delay < 0,
        "late": delay > late_after_seconds,
        "out_of_order": F.col("recorded_at") < F.col("newest_so_far"),
    }
    return records.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.sum("deliveries").alias("deliveries"),
        *conditional_counts(conditions),
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )
