"""Last-write-wins deduplication of the live feed's change records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.operators.ranking import first_per_group

PUT, DELETE = "put", "delete"
FEED_POINT_KEY = ("match_id", "pt")
# The latest timestamp wins, with nulls treated as oldest. The higher id breaks ties.
RECENCY_COLUMNS = ("recorded_at", "feed_id")


def is_upsert() -> Column:
    """Check whether the record inserts or replaces a point."""
    return F.col("change_kind") == PUT


def filter_point_changes(feed: DataFrame) -> DataFrame:
    """Keep the put and delete records whose point key columns are non-null."""
    is_known_kind = F.col("change_kind").isin(PUT, DELETE)
    return feed.where(F.isnotnull("match_id") & F.isnotnull("pt") & is_known_kind)


def get_latest_records(changes: DataFrame) -> DataFrame:
    """Return the latest record for each point, regardless of arrival order or duplicates."""
    latest_first = [F.desc_nulls_last(name) for name in RECENCY_COLUMNS]
    return first_per_group(changes, FEED_POINT_KEY, latest_first)
