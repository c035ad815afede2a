"""Update stored tables incrementally.

New lines first go into the live table, which ingests each batch once and assigns each append an offset. The
clean and daily tables each record their last applied offset, so any job can process only the pending appends.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.jobs import live_table
from tillbook.jobs.layout import (
    stage_clean_lines,
    stage_country_daily_totals,
    stage_daily_revenue,
    has_current_country_daily_totals,
)
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.revenue import add_daily_revenue, daily_revenue, roll_up_revenue
from tillbook.operators.segment_history import (
    merge_segment_periods,
    monthly_segments,
    segment_periods,
)
from tillbook.schemas import CLEAN_TABLE, DAILY_REVENUE_SCHEMA, DAILY_TABLE
from tillbook.sources.store import Draft, Run, Store

DAILY_CHANGES_TABLE = "daily_revenue_changes"
PERIOD_TABLE = "segment_history"


def _last_applied_append(store: Store, table: str) -> int:
    if store.built_from(table) == live_table.OWN_FEED:
        raise ValueError(
            f"Table {table} holds live lines that the live table has no record of; refresh it first"
        )
    return store.built_from(table).get("appends", 0) if table in store.tables() else -1


def _has_pending_appends(store: Store, table: str) -> bool:
    return (
        live_table.row_count(store) > 0
        and _last_applied_append(store, table) < live_table.position(store)["appends"]
    )


def _read_pending_lines(store: Store, table: str) -> DataFrame:
    return clean_lines(
        live_table.read_rows_after(store, _last_applied_append(store, table))
    )


def _with_latest_offset(store: Store, draft: Draft) -> Draft:
    return draft.made_from(
        store.built_from(draft.table)
        | {"appends": live_table.position(store)["appends"]}
    )


def stage_pending_lines(
    store: Store, tables: Collection[str] = (CLEAN_TABLE, DAILY_TABLE)
) -> list[Draft]:
    """Stage pending live lines for the clean and daily tables without rewriting existing lines."""
    drafts = []
    if CLEAN_TABLE in tables and _has_pending_appends(store, CLEAN_TABLE):
        drafts.append(
            stage_clean_lines(
                store, _read_pending_lines(store, CLEAN_TABLE), append=True
            )
        )
        if has_current_country_daily_totals(store):
            drafts.append(stage_country_daily_totals(store, drafts[0].rows, add=True))
    if DAILY_TABLE in tables and _has_pending_appends(store, DAILY_TABLE):
        combined = store.read(DAILY_TABLE, DAILY_REVENUE_SCHEMA).unionByName(
            daily_revenue(_read_pending_lines(store, DAILY_TABLE))
        )
        drafts.append(
            stage_daily_revenue(store, roll_up_revenue(combined, "sale_date"))
        )
    return [_with_latest_offset(store, draft) for draft in drafts]


def merge_daily_revenue(
    store: Store, new_lines: DataFrame, run: Run | None = None
) -> DataFrame:
    """Ingest new raw lines and merge them into daily revenue. Return the per-day changes from the latest merge."""
    live_drafts = live_table.stage_append(store, new_lines, run)
    staged_store = store.as_after(live_drafts)
    if (
        _has_pending_appends(staged_store, DAILY_TABLE)
        or DAILY_CHANGES_TABLE not in store.tables()
    ):
        deltas = daily_revenue(_read_pending_lines(staged_store, DAILY_TABLE))
        changes_draft = store.draft(
            DAILY_CHANGES_TABLE,
            add_daily_revenue(store.read(DAILY_TABLE, DAILY_REVENUE_SCHEMA), deltas),
        )
        daily_draft = stage_daily_revenue(
            store, changes_draft.rows.select(*DAILY_REVENUE_SCHEMA.names)
        )
        store.publish(
            *live_drafts, changes_draft, _with_latest_offset(staged_store, daily_draft)
        )
        live_table.compact_after_append(store)
    return store.read(DAILY_CHANGES_TABLE)


def publish_append(
    store: Store,
    live_drafts: list[Draft],
    tables: Collection[str],
    run: Run | None = None,
) -> None:
    """Atomically publish a live table append and the resulting updates to ``tables``."""
    if drafts := live_drafts + stage_pending_lines(store.as_after(live_drafts), tables):
        store.publish(*drafts, run=run)
        live_table.compact_after_append(store)
        store.compact_when_due(CLEAN_TABLE)


def backfill(store: Store, late_lines: DataFrame, run: Run | None = None) -> None:
    """Ingest raw lines with no lateness cutoff and append the valid ones to the clean table's monthly partitions."""
    publish_append(
        store, live_table.stage_append(store, late_lines, run), [CLEAN_TABLE]
    )


def upsert_segment_history(store: Store, snapshots: DataFrame) -> DataFrame:
    """Merge the latest monthly snapshots into the segment history table, creating it if needed, and return it."""
    if PERIOD_TABLE not in store.tables():
        return store.write_snapshot(PERIOD_TABLE, segment_periods(snapshots))
    return store.write_snapshot(
        PERIOD_TABLE, merge_segment_periods(store.read(PERIOD_TABLE), snapshots)
    )


def update_segment_history(store: Store, lines: DataFrame) -> DataFrame:
    """Score and merge all months from the latest ``valid_from``, inclusive, as that month may have been incomplete."""
    start_month = (
        store.read(PERIOD_TABLE).agg(F.max("valid_from")).first()[0]
        if PERIOD_TABLE in store.tables()
        else None
    )
    return upsert_segment_history(store, monthly_segments(lines, start_month))
