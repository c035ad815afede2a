"""Streaming jobs that ingest lines as they arrive."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.money import money_sum
from tillbook.jobs.imports import open_workbooks
from tillbook.jobs.incremental import publish_append
from tillbook.jobs.live_table import stage_append
from tillbook.operators import feed
from tillbook.operators.cleaning import clean_lines, filter_valid_lines
from tillbook.operators.joins import (
    join_group_summary,
    null_safe_join,
    filter_by_matching_keys,
)
from tillbook.schemas import (
    CLEAN_LINES_SCHEMA,
    CLEAN_TABLE,
    DAILY_TABLE,
    LIVE_TABLE,
    WORKBOOK_FILES_SCHEMA,
    WORKBOOK_REPORT_SCHEMA,
    WORKBOOK_REPORT_TABLE,
)
from tillbook.sources import xlsx
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Run, Store, empty_table
from tillbook.streaming.sinks import DEFAULT_INTERVAL, apply_batches
from tillbook.streaming.sources import read_batch_lines

DISTINCT_TABLE = "distinct_live_lines"
FEED_TABLE = "live_feed"
FEED_INTERVAL = 10
CLEAN_WORKBOOK_TABLE = "clean_workbook_lines"
CLEAN_WORKBOOK_LINES_SCHEMA = StructType(
    [WORKBOOK_FILES_SCHEMA["workbook_id"], *CLEAN_LINES_SCHEMA]
)


def _stream_arrivals(
    live: DataFrame, out_dir: str, tables: Collection[str], every: int | None
) -> StreamingQuery:
    """Start the only stream allowed to write to a store's live table. Skip deliveries already loaded by a batch job."""

    def append_batch(store: Store, batch_df: DataFrame, run: Run) -> None:
        batch_df = read_batch_lines(batch_df)
        try:
            staged = stage_append(store, batch_df.persist(), streamed=True)
        finally:
            batch_df.unpersist()
        publish_append(store, staged, tables, run)

    return apply_batches(live, out_dir, LIVE_TABLE, append_batch, every)


def stream_clean_lines(
    live: DataFrame, out_dir: str, every: int | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Atomically append lines to the live table and valid lines to the clean table's monthly partitions.

    ``live`` is a stream of raw lines or of file paths from ``live_files``.
    """
    return _stream_arrivals(live, out_dir, [CLEAN_TABLE], every)


def stream_tables(
    live: DataFrame, out_dir: str, every: int | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Ingest lines like ``stream_clean_lines`` and also update daily revenue, keeping the whole dashboard current."""
    return _stream_arrivals(live, out_dir, [CLEAN_TABLE, DAILY_TABLE], every)


def stream_distinct_lines(
    live: DataFrame, out_dir: str, every: int | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append valid lines, deduplicated within each ``batch_id`` regardless of how late duplicates arrive.

    Without a watermark, ``dropDuplicates`` would keep every line in state indefinitely.
    Instead, anti-join against the target table, reading only rows with the incoming batch ids.
    """

    def append_new_lines(store: Store, batch_df: DataFrame, run: Run) -> None:
        incoming_df = materialize(batch_df.distinct())
        existing_df = filter_by_matching_keys(
            store.read(DISTINCT_TABLE), incoming_df, "batch_id"
        )
        new_df = null_safe_join(incoming_df, existing_df, batch_df.columns, "anti")
        store.publish(
            store.draft(DISTINCT_TABLE, new_df, append=True, sort_by=["batch_id"]),
            run=run,
        )
        store.compact_when_due(DISTINCT_TABLE)

    lines_df = clean_lines(live, keep=["batch_id"])
    Store(live.sparkSession, out_dir).create_if_absent(DISTINCT_TABLE, lines_df.schema)
    return apply_batches(lines_df, out_dir, DISTINCT_TABLE, append_new_lines, every)


def stream_live_feed(
    live: DataFrame,
    out_dir: str,
    every: int | None = FEED_INTERVAL,
    k: int = feed.FEED_LENGTH,
) -> StreamingQuery:
    """Maintain the latest ``k`` live rows and the total live row count."""

    def update_feed(store: Store, batch_df: DataFrame, run: Run) -> None:
        existing_df = store.read(FEED_TABLE)
        counts_df = (
            existing_df.filter("rank_no = 1")
            .select("live_rows")
            .unionByName(feed.count_live_rows(batch_df))
        )
        latest_df = feed.get_latest_rows(
            existing_df.select(*batch_df.columns).unionByName(batch_df), k
        )
        store.write_snapshot(
            FEED_TABLE,
            join_group_summary(
                latest_df, counts_df.agg(F.sum("live_rows").alias("live_rows"))
            ),
            run,
        )

    spark = live.sparkSession
    Store(spark, out_dir).create_if_absent(
        FEED_TABLE, feed.live_feed(empty_table(spark, live.schema)).schema
    )
    return apply_batches(
        feed.select_feed_columns(live), out_dir, FEED_TABLE, update_feed, every
    )


def stream_workbook_ingest(
    files: DataFrame, out_dir: str, every: int | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append the valid lines of incoming workbooks and record each file's load status."""

    def ingest_batch(store: Store, batch_df: DataFrame, run: Run) -> None:
        with open_workbooks(store, batch_df, append=True) as (lines_df, report):
            valid_df = filter_valid_lines(lines_df).select(
                *CLEAN_WORKBOOK_LINES_SCHEMA.names
            )
            store.publish(
                store.draft(CLEAN_WORKBOOK_TABLE, valid_df, append=True),
                report,
                run=run,
            )
        store.compact_when_due(CLEAN_WORKBOOK_TABLE)
        store.compact_when_due(WORKBOOK_REPORT_TABLE)

    return apply_batches(files, out_dir, CLEAN_WORKBOOK_TABLE, ingest_batch, every)


def read_workbook_report(store: Store) -> DataFrame:
    """Return the load status, valid line count and revenue of each file processed by ``stream_workbook_ingest``."""
    totals_df = (
        store.read(CLEAN_WORKBOOK_TABLE, CLEAN_WORKBOOK_LINES_SCHEMA)
        .groupBy("workbook_id")
        .agg(count("*").alias("line_count"), money_sum("line_total").alias("revenue"))
    )
    return (
        store.read(WORKBOOK_REPORT_TABLE, WORKBOOK_REPORT_SCHEMA)
        .select("workbook_id", (col("status") == xlsx.OK).alias("loaded"))
        .join(totals_df, "workbook_id", "left")
        .fillna(0)
    )
