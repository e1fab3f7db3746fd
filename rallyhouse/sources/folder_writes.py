"""Use concurrent output writers to avoid the sort before a partitioned write.

That sort buffers or spills a task's entire output in a format many times larger than its files.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()


@contextmanager
def folders_kept_open(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers within the context, unless the session sets its own limit.

    Contexts may overlap across threads. The setting is unset when the last one exits.
    """
    with _lock:
        owns_setting = (
            spark in _active_writes or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, str(MAX_OPEN_FILES))
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)
