"""Progress logging and error reporting for job stages."""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a job stage fails. The tables are left as they were before the job."""


class RowCountError(RuntimeError):
    """Raised when a job's input and output row counts do not reconcile. The output is not published."""


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the duration of the enclosed block, or wrap its exception in a ``StageError`` naming the stage."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("Stage '%s' failed", name)
        raise StageError(f"Stage '{name}' failed: {error}") from error
    log.info("Stage '%s' took %.1f s", name, time.monotonic() - start_time)


def run_concurrently(spark: SparkSession, *funcs: Callable) -> list:
    """Run callables concurrently so small Spark stages do not leave cores idle, and return their results in order."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]


def check_row_count(label: str, written: int, expected: int) -> None:
    """Raise ``RowCountError`` unless exactly the expected number of rows was written."""
    if written != expected:
        raise RowCountError(f"{label}: wrote {written} rows instead of {expected}")
