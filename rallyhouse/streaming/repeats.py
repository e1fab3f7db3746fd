"""Deduplication of the feed, which can redeliver a record many thousands of times."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_feed(df: DataFrame) -> DataFrame:
    """Deduplicate a stream by `feed_id`, no matter how late the duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to the task that holds the id's state,
    so each Arrow batch is deduplicated on the map side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["feed_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(["feed_id"])
