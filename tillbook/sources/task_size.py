"""Limit task size for stages in which a task holds all its rows in memory.

Spark sizes tasks by their compressed input. Order lines expand more than tenfold in a sort or hash
table, so a default-sized task fills its memory and spills.

However, a task cannot be smaller than one input row group. Partitioned writes therefore also use
concurrent output writers, keeping one file open per partition instead of sorting by partition.
"""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_TASK_BYTES = 16 * 2**20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Covers four years of monthly partitions. Past this limit, a task sorts its remaining rows.
_MAX_OPEN_FILES = 50
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}
_lock = Lock()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Target 16 MB input and shuffle partitions, unless the session's settings are smaller.

    Partitioned writes skip the sort, up to the open file limit. Contexts may overlap, including
    across threads. The original session settings are restored when the last context exits.
    """
    with _lock:
        if spark not in _active_contexts:
            keys_to_cap = [
                key
                for key in _PARTITION_SIZE_KEYS
                if _bytes(spark.conf.get(key)) > _TASK_BYTES
            ]
            overrides = dict.fromkeys(keys_to_cap, _TASK_BYTES)
            if int(spark.conf.get(_MAX_WRITERS_KEY)) < _MAX_OPEN_FILES:
                overrides[_MAX_WRITERS_KEY] = _MAX_OPEN_FILES
            _original_settings[spark] = {
                key: spark.conf.get(key, None) for key in overrides
            }
            for key, value in overrides.items():
                spark.conf.set(key, str(value))
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for key, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def _bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
