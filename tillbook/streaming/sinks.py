"""Streaming sinks with exactly-once semantics across restarts.

A job's checkpoint is stored in its output folder to keep the two in sync. ``every`` is the
trigger interval in seconds; ``None`` processes all available data and then stops.
"""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.jobs.live_table import OWN_FEED
from tillbook.session import settings
from tillbook.sources.store import Run, Store, empty_table

DEFAULT_INTERVAL = 30
STATE_PARTITIONS = 4
STREAM_RUN = "stream"

# Prevents a query starting in another thread from treating the temporary config override as the session's value.
_query_start_lock = threading.Lock()


def _start_query(
    writer: DataStreamWriter, out_dir: str, job_name: str, every: int | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    return (
        writer.option("checkpointLocation", f"{out_dir}/_checkpoints/{job_name}")
        .trigger(**trigger)
        .start()
    )


def apply_batches(
    stream_df: DataFrame,
    out_dir: str,
    table: str,
    handler: Callable[[Store, DataFrame, Run], None],
    every: int | None,
) -> StreamingQuery:
    """Apply each micro-batch exactly once. ``handler`` must publish its changes to ``table`` under the given run."""
    store = Store(stream_df.sparkSession, out_dir)

    def apply_once(batch_df: DataFrame, epoch_id: int) -> None:
        run = Run(STREAM_RUN, epoch_id)
        store.reload()
        if store.has_applied(table, Run(STREAM_RUN, epoch_id + 1)):
            raise RuntimeError(
                f"Table {table} is ahead of its checkpoint; restore that or start in a new folder"
            )
        if not store.has_applied(table, run):
            handler(store, batch_df, run)

    return _start_query(
        stream_df.writeStream.foreachBatch(apply_once), out_dir, table, every
    )


def publish_aggregates(
    totals_df: DataFrame,
    out_dir: str,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    every: int | None,
) -> StreamingQuery:
    """Overwrite a table with ``transform`` applied to a streaming aggregate on every micro-batch.

    A missing table is initialized before the first micro-batch. There is no watermark, since
    arbitrarily late lines must still be counted. Use this only for aggregates with low-cardinality
    grouping keys, such as date and country.
    """
    store = Store(totals_df.sparkSession, out_dir)

    def publish_snapshot(snapshot_df: DataFrame, _epoch_id: int = 0) -> None:
        store.reload()
        store.publish(store.draft(table, transform(snapshot_df)).made_from(OWN_FEED))

    if table not in store.tables():
        publish_snapshot(empty_table(store.spark, totals_df.schema))
    # A query copies the session config at startup, then writes a state file per partition in every micro-batch.
    with _query_start_lock, settings(
        store.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return _start_query(
            totals_df.writeStream.outputMode("complete").foreachBatch(publish_snapshot),
            out_dir,
            table,
            every,
        )
