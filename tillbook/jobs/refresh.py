"""Build the clean, daily and segment tables from the history and the live table, and keep them up to date."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tillbook.functions.money import money_sum
from tillbook.jobs import live_table
from tillbook.jobs.incremental import stage_pending_lines
from tillbook.jobs.layout import (
    country_days,
    stage_clean_lines,
    stage_country_daily_totals,
    stage_daily_revenue,
    stage_segments,
)
from tillbook.jobs.stages import run_concurrently, stage
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.columns import union_batches
from tillbook.operators.revenue import roll_up_revenue
from tillbook.operators.rfm import rfm_segments
from tillbook.schemas import CLEAN_LINES_SCHEMA, CLEAN_TABLE, DAILY_TABLE, SEGMENT_TABLE
from tillbook.sources.folders import Folder
from tillbook.sources.splits import small_splits
from tillbook.sources.store import Draft, Store
from tillbook.sources.tables import (
    compute_files_digest,
    read_history,
    read_live,
    read_live_table,
)

log = logging.getLogger(__name__)


def draft_revenue(
    store: Store, history_lines: DataFrame, live: DataFrame | None = None, **inputs: str
) -> list[Draft]:
    """Stage the clean table and its aggregates from clean history lines and the full live table, including ``live``."""
    if live is None and live_table.OWN_FEED in map(
        store.built_from, (CLEAN_TABLE, DAILY_TABLE)
    ):
        log.warning(
            "The tables held live lines from outside the live table; only those in it count from now on"
        )
    with stage("record the live lines"):
        feed_drafts = (
            [] if live is None else live_table.stage_feed_replacement(store, live)
        )
    staged_store = store.as_after(feed_drafts)
    with stage("clean the lines"):
        clean = stage_clean_lines(
            store, history_lines.unionByName(clean_lines(read_live_table(staged_store)))
        )
    with stage("sum daily revenue"):
        country_totals = stage_country_daily_totals(store, clean.rows)
        daily = stage_daily_revenue(
            store, roll_up_revenue(country_totals.rows, "sale_date")
        )
    return [
        *feed_drafts,
        *[
            draft.made_from(inputs | live_table.position(staged_store))
            for draft in (clean, country_totals, daily)
        ],
    ]


def draft_scores(store: Store, history_lines: DataFrame, **inputs: str) -> list[Draft]:
    """Stage the RFM segment table for the customers in the clean history lines."""
    with stage("score the customers"), small_splits(store.spark):
        return [
            stage_segments(store, rfm_segments(history_lines, bounded=True)).made_from(
                inputs
            )
        ]


def draft_all(
    store: Store, history_lines: DataFrame, live: DataFrame | None = None, **inputs: str
) -> list[Draft]:
    """Run ``draft_revenue`` and ``draft_scores`` concurrently and return their combined drafts."""
    revenue_drafts, score_drafts = run_concurrently(
        store.spark,
        lambda: draft_revenue(store, history_lines, live, **inputs),
        lambda: draft_scores(store, history_lines, **inputs),
    )
    return revenue_drafts + score_drafts


def refresh_tables(
    spark: SparkSession, history_path: str, live_path: str | None, out_dir: str
) -> Store:
    """Replace all three tables atomically. Segments are computed from the history only.

    Revenue also includes the feed at ``live_path`` and all rows appended or streamed to the store's
    live table, counting each delivery once.
    """
    store = Store(spark, out_dir)
    with stage("check the raw tables"):
        history = read_history(spark, history_path)
        live = live_table.read_external_feed(store, live_path)
    drafts = draft_all(store, clean_lines(history), live)
    with stage("publish"):
        store.publish(*drafts)
    return store


def update_tables(store: Store, history_path: str) -> None:
    """Update all three tables from the history and the store's own live table, incrementally where possible.

    If live rows were only appended since the last update, just the new rows are cleaned and aggregated. If any
    were dropped, revenue is rebuilt. Customers are rescored only if the history has changed.
    """
    history_digest = compute_files_digest(store.spark, history_path)
    inputs = {
        "history": history_digest,
        "edition": live_table.position(store)["edition"],
    }
    revenue_valid = all(
        inputs.items() <= store.built_from(table).items()
        for table in (CLEAN_TABLE, DAILY_TABLE)
    )
    scores_valid = store.built_from(SEGMENT_TABLE) == {"history": history_digest}
    drafts = stage_pending_lines(store) if revenue_valid else []
    if not (revenue_valid and scores_valid):
        rebuild = (
            draft_scores
            if revenue_valid
            else draft_revenue if scores_valid else draft_all
        )
        drafts += rebuild(
            store,
            clean_lines(read_history(store.spark, history_path)),
            history=history_digest,
        )
    store.publish(*drafts)
    store.compact_when_due(CLEAN_TABLE)


def consolidate_ledgers(
    spark: SparkSession,
    history_paths: Sequence[str],
    live_paths: Sequence[str],
    out_dir: str,
) -> DataFrame:
    """Overwrite only the clean table with the valid lines from typed or string-typed Parquet files, and return it.

    Every history path must exist; missing live paths are skipped.
    """
    store = Store(spark, out_dir)
    with stage("check the raw tables"):
        history = [read_history(spark, path) for path in history_paths]
        live = [
            read_live(spark, path)
            for path in live_paths
            if not Folder(spark, path).is_vacant()
        ]
    with stage("clean the lines"):
        clean = stage_clean_lines(
            store, union_batches(*map(clean_lines, history + live))
        )
    with stage("publish"):
        store.publish(
            clean.made_from(live_table.OWN_FEED if live else live_table.NO_FEED)
        )
    return clean.rows.select(*CLEAN_LINES_SCHEMA.names)


def compute_table_totals(store: Store) -> DataFrame:
    """Return the row count and total amount of each existing core table, for reconciliation."""
    readers = {
        CLEAN_TABLE: lambda: country_days(store).select("line_count", "revenue"),
        DAILY_TABLE: lambda: store.read(DAILY_TABLE).select(lit(1), "revenue"),
        SEGMENT_TABLE: lambda: store.read(SEGMENT_TABLE).select(lit(1), "monetary"),
    }
    totals = [
        zeroifnull(F.sum("rows")).alias("row_count"),
        money_sum("amount").alias("amount"),
    ]
    return union_batches(
        *[
            read().toDF("rows", "amount").agg(lit(table).alias("table_name"), *totals)
            for table, read in readers.items()
            if table in store.tables()
        ]
    )
