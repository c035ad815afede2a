"""Maintain the stored live table, the source of truth for rows ingested by any job.

A delivery is the set of rows sharing a ``batch_id`` and ``arrived_at``. Rows missing either are identified by
the run that ingests them, or else by their source file. Each append has a sequence number, stored on its rows.
Number 0 is the feed loaded by the last refresh.
"""

import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tillbook.functions.money import money_sum
from tillbook.jobs.stages import RowCountError, check_row_count
from tillbook.operators.cleaning import parse_lines, rejection_reason, with_totals
from tillbook.operators.feed import ARRIVAL_COLUMNS, deliveries
from tillbook.operators.joins import (
    lookup_join,
    null_safe_join,
    with_group_aggregates,
    filter_by_matching_keys,
)
from tillbook.operators.ranking import with_position
from tillbook.schemas import (
    ARRIVING_LINES_SCHEMA,
    LIVE_TABLE,
    RAW_LINES_SCHEMA,
    SOURCE_FILE_COLUMN,
    STORED_LIVE_LINES_SCHEMA,
    with_string_ids,
)
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import materialize, materialize_with_metrics
from tillbook.sources.store import Draft, Run, Store, empty_table
from tillbook.sources.tables import read_live, read_live_table, conform_to_schema

# Records every ingested delivery, so duplicates are detected without scanning the live table, even after compaction.
DELIVERY_TABLE = "live_deliveries"
RECEIPT_KEY = [*ARRIVAL_COLUMNS, "origin"]

# Lineage markers for tables built from an external live feed, or from no live feed at all.
OWN_FEED = {"appends": None}
NO_FEED = {"appends": -1}


class AppendResult(NamedTuple):
    """The number of rows appended and the resulting row count of the live table."""

    added_rows: int
    table_rows: int


def _get_state(store: Store) -> dict[str, Any]:
    return {
        "edition": "",
        "appends": 0,
        "rows": 0,
        "text_ids": False,
    } | store.built_from(LIVE_TABLE)


def position(store: Store) -> dict[str, Any]:
    """Return the ``appends`` count and the ``edition``, which changes whenever rows may have been dropped."""
    return {key: _get_state(store)[key] for key in ("edition", "appends")}


def row_count(store: Store) -> int:
    """Return the live table's row count from its metadata."""
    return _get_state(store)["rows"]


def read_rows_after(store: Store, append_no: int) -> DataFrame:
    """Read the stored rows of all appends after ``append_no``."""
    pending_appends = position(store)["appends"] - append_no
    if pending_appends <= 0 or LIVE_TABLE not in store.tables():
        return empty_table(store.spark, STORED_LIVE_LINES_SCHEMA)
    return store.read_latest(LIVE_TABLE, pending_appends).filter(
        col("append_no") > append_no
    )


class _IncomingDeliveries:
    """Deduplicate raw lines against stored receipts, exposing the ``rows`` and ``receipts`` of new deliveries."""

    def __init__(
        self,
        batches: DataFrame,
        stored_receipts: DataFrame | None,
        append_no: int,
        run: Run | None,
        streamed: bool,
    ):
        origin = (
            lit(f"run {run.name} {run.step}")
            if run
            else coalesce(SOURCE_FILE_COLUMN, lit(uuid.uuid4().hex))
        )
        metadata_columns = {
            "append_no": lit(append_no).cast("bigint"),
            "streamed": lit(streamed),
        }
        rows = conform_to_schema(
            batches, with_string_ids(ARRIVING_LINES_SCHEMA), RAW_LINES_SCHEMA.names
        )
        rows = rows.withColumn(
            "origin",
            when(col("batch_id").isNull() | col("arrived_at").isNull(), origin),
        )
        is_text_id = expr("NOT customer_id <=> string(try_cast(customer_id AS bigint))")
        incoming = rows.groupBy(*RECEIPT_KEY).agg(
            count("*").alias("line_count"), F.max(is_text_id).alias("text_ids")
        )
        # A delivery may span micro-batches. Rows identified by their run are deduplicated regardless of row count.
        conflict = expr(
            "line_count > stored_count" if streamed else "line_count != stored_count"
        )
        conflict = conflict & col("origin").isNull() if run else conflict
        is_new = col("stored_count").isNull()
        delivery_counts, metrics = materialize_with_metrics(
            self._with_stored_counts(incoming, stored_receipts),
            rows=F.sum(when(is_new, col("line_count"))),
            text_ids=F.max(is_new & col("text_ids")),
            seen=count("stored_count"),
            conflict=F.min(
                when(
                    conflict,
                    to_json(struct(*RECEIPT_KEY, "line_count", "stored_count")),
                )
            ),
        )
        if metrics["conflict"]:
            raise RowCountError(
                f"A delivery has other rows than were stored for it: {metrics['conflict']}"
            )
        if metrics["seen"] and metrics["rows"]:
            rows = lookup_join(
                rows,
                delivery_counts.filter(is_new).select(*RECEIPT_KEY),
                RECEIPT_KEY,
                "semi",
            )
        self.row_count = metrics["rows"] or 0
        self.text_ids = bool(metrics["text_ids"])
        self.rows = (
            (rows if self.row_count else rows.limit(0))
            .withColumns(metadata_columns)
            .select(*STORED_LIVE_LINES_SCHEMA.names)
        )
        self.receipts = (
            delivery_counts.filter(is_new)
            .select(*RECEIPT_KEY, "line_count")
            .withColumns(metadata_columns)
        )

    @staticmethod
    def _with_stored_counts(
        incoming: DataFrame, stored_receipts: DataFrame | None
    ) -> DataFrame:
        if stored_receipts is None:
            return incoming.withColumn("stored_count", lit(None).cast("bigint"))
        incoming = materialize(incoming)
        stored_receipts = filter_by_matching_keys(
            stored_receipts, incoming, "batch_id"
        ).groupBy(*RECEIPT_KEY)
        return null_safe_join(
            incoming,
            stored_receipts.agg(F.sum("line_count").alias("stored_count")),
            RECEIPT_KEY,
            "left",
        )


def stage_append(
    store: Store, batches: DataFrame, run: Run | None = None, streamed: bool = False
) -> list[Draft]:
    """Stage the drafts for ``append_live``, returning an empty list if there are no new rows.

    A stream's checkpoint already prevents it from reading a file twice, so ``streamed`` rows are only
    deduplicated against deliveries added by batch jobs.
    """
    stored_receipts = (
        store.read(DELIVERY_TABLE) if DELIVERY_TABLE in store.tables() else None
    )
    stored_receipts = (
        stored_receipts.filter("NOT streamed")
        if streamed and stored_receipts is not None
        else stored_receipts
    )
    state = _get_state(store)
    incoming = _IncomingDeliveries(
        batches, stored_receipts, state["appends"] + 1, run, streamed
    )
    if not incoming.row_count:
        return []
    state |= {
        "appends": state["appends"] + 1,
        "rows": state["rows"] + incoming.row_count,
    }
    state["text_ids"] |= incoming.text_ids
    return [
        store.draft(
            LIVE_TABLE, incoming.rows, append=True, sort_by=["append_no"]
        ).made_from(state),
        store.draft(
            DELIVERY_TABLE, incoming.receipts, append=True, sort_by=["batch_id"]
        ),
    ]


def compact_after_append(store: Store) -> None:
    """Run any compaction due after publishing an append. No rows are dropped, so no other table needs rebuilding."""
    store.compact_when_due(LIVE_TABLE)
    store.compact_when_due(DELIVERY_TABLE)


def append_live(
    store: Store, batches: DataFrame, run: Run | str | None = None
) -> AppendResult:
    """Append raw lines unchanged to the live table, creating it if needed. Only the eight raw columns are required.

    A previously ingested delivery is skipped, or rejected if its row count has changed. Lines without
    delivery columns are appended once per ``run``, or once per source file if no run is given. With
    neither, they are appended on every call.
    """
    initial_count = row_count(store)
    if drafts := stage_append(
        store, batches, Run(run) if isinstance(run, str) else run
    ):
        store.publish(*drafts)
        compact_after_append(store)
    store.create_if_absent(LIVE_TABLE, STORED_LIVE_LINES_SCHEMA)
    return AppendResult(row_count(store) - initial_count, row_count(store))


def read_external_feed(store: Store, live_path: str | None) -> DataFrame | None:
    """Read the raw live lines at ``live_path``, or return None if no path is given or it is the store's own."""
    if live_path is None or Folder(store.spark, live_path).is_at(store.path):
        return None
    return read_live(store.spark, live_path, ARRIVING_LINES_SCHEMA)


def stage_feed_replacement(store: Store, feed: DataFrame) -> list[Draft]:
    """Stage a full replacement of the feed loaded by the last refresh, preserving appended rows."""
    state = _get_state(store)
    appended = read_rows_after(store, 0)
    stored_receipts = (
        store.read(DELIVERY_TABLE).filter("append_no > 0") if state["appends"] else None
    )
    incoming = _IncomingDeliveries(feed, stored_receipts, 0, None, streamed=False)
    if not incoming.row_count and LIVE_TABLE not in store.tables():
        return []
    live_draft = store.draft(LIVE_TABLE, incoming.rows.unionByName(appended))
    state |= {
        "edition": uuid.uuid4().hex,
        "rows": (
            incoming.row_count if stored_receipts is None else live_draft.rows.count()
        ),
    }
    state["text_ids"] |= incoming.text_ids
    receipts = (
        incoming.receipts
        if stored_receipts is None
        else incoming.receipts.unionByName(stored_receipts)
    )
    return [
        live_draft.made_from(state).keeping_runs(),
        store.draft(DELIVERY_TABLE, receipts, sort_by=["batch_id"]),
    ]


def get_delivery_log(store: Store) -> DataFrame:
    """Return each delivery's stored row count and the table's cumulative row count in arrival order."""
    stored_deliveries = deliveries(read_live_table(store))
    return with_position(
        stored_deliveries, ["arrived_at", "batch_id"], amount="line_count"
    ).select(*ARRIVAL_COLUMNS, "line_count", col("running_total").alias("table_rows"))


def _aggregate_deliveries(live: DataFrame) -> DataFrame:
    """Aggregate row count and revenue per delivery, flagging redeliveries of a batch with ``is_repeat``."""
    valid_total = when(rejection_reason().isNull(), col("line_total"))
    totals = (
        with_totals(parse_lines(live, keep=ARRIVAL_COLUMNS))
        .groupBy(*ARRIVAL_COLUMNS)
        .agg(count("*").alias("line_count"), money_sum(valid_total).alias("revenue"))
    )
    with_first_arrival = with_group_aggregates(
        totals, ["batch_id"], first_arrived_at=F.min("arrived_at")
    )
    is_repeat = col("batch_id").isNotNull() & (
        col("arrived_at") > col("first_arrived_at")
    )
    return with_first_arrival.withColumn("is_repeat", is_repeat.eqNullSafe(True))


def _build_compaction_report(
    delivery_totals: DataFrame, compacted: DataFrame
) -> DataFrame:
    is_repeat = col("is_repeat")
    batches = delivery_totals.groupBy("batch_id", "first_arrived_at").agg(
        count("*").alias("deliveries"),
        F.sum(when(is_repeat, col("line_count")).otherwise(0)).alias("dropped_rows"),
        money_sum(when(is_repeat, col("revenue"))).alias("dropped_revenue"),
    )
    retained_counts = compacted.groupBy("batch_id").agg(count("*").alias("kept_rows"))
    return null_safe_join(batches, retained_counts, ["batch_id"]).select(
        "batch_id",
        "first_arrived_at",
        "deliveries",
        "kept_rows",
        "dropped_rows",
        "dropped_revenue",
    )


def compact_live_table(spark: SparkSession, live_path: str, out_dir: str) -> DataFrame:
    """Compact a live table into a few large files, keeping only the first delivery of each batch.

    After a row count check, the result is published as the live table of ``out_dir``, which may be the
    same as ``live_path``. Returns a per-batch report of kept and dropped rows.
    """
    store = Store(spark, out_dir)
    feed = read_external_feed(store, live_path)
    feed_drafts = [] if feed is None else stage_feed_replacement(store, feed)
    live = store.as_after(feed_drafts).read(LIVE_TABLE, STORED_LIVE_LINES_SCHEMA)
    state = _get_state(store.as_after(feed_drafts))
    rows_to_keep = zeroifnull(F.sum(when(~col("is_repeat"), col("line_count"))))
    delivery_totals, expected = materialize_with_metrics(
        _aggregate_deliveries(live), rows=rows_to_keep
    )
    deduplicated = lookup_join(
        live,
        delivery_totals.filter("is_repeat").select(*ARRIVAL_COLUMNS),
        ARRIVAL_COLUMNS,
        "anti",
    )
    compacted = store.draft(
        LIVE_TABLE, deduplicated.hint("rebalance", "batch_id"), sort_by=["append_no"]
    )
    check_row_count(
        "The compacted live table", compacted.rows.count(), expected["rows"]
    )
    if expected["rows"] != state["rows"]:
        state |= {"edition": uuid.uuid4().hex, "rows": expected["rows"]}
    receipt_drafts = [draft for draft in feed_drafts if draft.table == DELIVERY_TABLE]
    store.publish(compacted.made_from(state).keeping_runs(), *receipt_drafts)
    return _build_compaction_report(delivery_totals, compacted.rows)
