"""Size Parquet input splits by the number of rows a task must hold in memory.

Spark sizes splits by bytes on disk. Ledgers compress so well that a default 128 MB split can contain
16 million rows, which take gigabytes once decompressed.
"""

import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from tillbook.session import settings

ROWS_IN_MEMORY_CONF_KEY = "spark.tillbook.rowsInMemory"
DEFAULT_ROWS_IN_MEMORY = 1_000_000
STORED_BYTES_PER_LINE = 8
FILES_PER_SPLIT = 8

# Jobs may share a session across threads: the first to enter applies the overrides and the last to exit reverts them.
_split_conf_lock = threading.Lock()
_session_ref_counts: Counter[SparkSession] = Counter()
_active_conf_overrides: dict[SparkSession, ExitStack] = {}


def get_rows_in_memory(spark: SparkSession) -> int:
    """Return the approximate number of rows a single task should sort or group."""
    return int(spark.conf.get(ROWS_IN_MEMORY_CONF_KEY, str(DEFAULT_ROWS_IN_MEMORY)))


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _get_split_overrides(spark: SparkSession) -> dict[str, str]:
    size = get_rows_in_memory(spark) * STORED_BYTES_PER_LINE
    limits = {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.openCostInBytes": size // FILES_PER_SPLIT,
    }
    return {
        key: str(limit)
        for key, limit in limits.items()
        if limit < _parse_byte_size(spark.conf.get(key))
    }


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input splits at about ``get_rows_in_memory`` rows, keeping any lower existing limits."""
    with _split_conf_lock:
        if not _session_ref_counts[spark]:
            _active_conf_overrides[spark] = ExitStack()
            _active_conf_overrides[spark].enter_context(
                settings(spark, _get_split_overrides(spark))
            )
        _session_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_conf_lock:
            _session_ref_counts[spark] -= 1
            if not _session_ref_counts[spark]:
                del _session_ref_counts[spark]
                _active_conf_overrides.pop(spark).close()
