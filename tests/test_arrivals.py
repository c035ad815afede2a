"""Appends, streams, updates and refreshes share one ingestion log, so each line is stored exactly once."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.ledgers import make_arrow_table, make_live_df, sale, write_dataset
from tests.support import assert_same_rows, rows
from tillbook.jobs import incremental, live_table, refresh
from tillbook.jobs.stages import RowCountError
from tillbook.operators.feed import ARRIVAL_COLUMNS
from tillbook.schemas import CLEAN_TABLE, DAILY_TABLE, LIVE_TABLE, SEGMENT_TABLE
from tillbook.sources.store import Run, Store
from tillbook.sources.tables import read_arrivals, read_live_table
from tillbook.streaming import lines
from tillbook.streaming.sources import live_stream

# Each line's price is a distinct power of ten, so the digits of a total show how many times each was counted.
HISTORY = [sale(price=1)]
KEYED_BATCH = [sale("2025-03-01 10:00", price=10), sale("2025-03-01 10:00", price=100)]
UNKEYED_BATCH = [sale("2025-03-02 10:00", price=1_000)]
LATER_BATCH = [sale("2025-03-03 10:00", price=10_000, batch_id=2)]


@pytest.fixture
def history(tmp_path) -> str:
    return str(
        write_dataset(tmp_path / "raw", invoice_lines=HISTORY) / "invoice_lines.parquet"
    )


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create a landing directory with one keyed batch and one file without arrival metadata columns."""
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("live_lines", KEYED_BATCH),
        tmp_path / "inbox" / "keyed.parquet",
    )
    pq.write_table(
        make_arrow_table("live_lines", UNKEYED_BATCH).drop_columns(ARRIVAL_COLUMNS),
        tmp_path / "inbox" / "plain one.parquet",
    )
    return tmp_path / "inbox"


def drain_stream(store: Store, inbox: Path, job=lines.stream_tables) -> None:
    job(live_stream(store.spark, str(inbox)), store.path, every=None).awaitTermination()
    store.reload()


def get_totals(store: Store) -> tuple:
    """Return the revenue totals of the clean and daily tables, and the live table's row count."""
    store.reload()
    revenue_columns = {CLEAN_TABLE: "line_total", DAILY_TABLE: "revenue"}
    totals = [
        sum(row[column] for row in store.read(table).collect())
        for table, column in revenue_columns.items()
    ]
    return *totals, read_live_table(store).count()


def test_update_preserves_rows_loaded_by_clean_stream(store, history, inbox):
    refresh.update_tables(store, history)
    drain_stream(store, inbox, lines.stream_clean_lines)
    assert get_totals(store) == (1_111, 1, 3)
    refresh.update_tables(store, history)
    drain_stream(store, inbox, lines.stream_clean_lines)
    assert get_totals(store) == (1_111, 1_111, 3)


def test_refresh_and_stream_on_same_inbox_create_no_duplicates(
    spark, store, history, inbox
):
    refresh.refresh_tables(spark, history, str(inbox), store.path)
    pq.write_table(make_arrow_table("live_lines", LATER_BATCH), inbox / "later.parquet")
    drain_stream(store, inbox)
    assert get_totals(store) == (11_111, 11_111, 4)
    refresh.refresh_tables(spark, history, str(inbox), store.path)
    assert get_totals(store) == (11_111, 11_111, 4)


def test_incremental_merge_survives_refresh_and_is_idempotent(spark, store, history):
    for _ in range(2):
        store = refresh.refresh_tables(spark, history, None, store.path)
        incremental.merge_daily_revenue(
            store, make_live_df(spark, KEYED_BATCH), Run("saturday")
        )
    assert get_totals(store) == (111, 111, 2)


def test_backfill_rejects_table_built_from_separate_feed(spark, store, history, inbox):
    refresh.consolidate_ledgers(spark, [history], [str(inbox)], store.path)
    store.reload()
    with pytest.raises(ValueError, match="refresh it first"):
        incremental.backfill(store, make_live_df(spark, KEYED_BATCH))


def test_unkeyed_batches_are_deduplicated_by_run_id_or_source_file(spark, store, inbox):
    unkeyed_df = make_live_df(spark, KEYED_BATCH).drop(*ARRIVAL_COLUMNS)
    file_df = read_arrivals(spark, str(inbox / "plain one.parquet"))
    append_args = [
        (unkeyed_df, "a"),
        (unkeyed_df, "b"),
        (unkeyed_df, "b"),
        (unkeyed_df, None),
        (file_df, None),
        (file_df, None),
    ]
    reports = [live_table.append_live(store, *args) for args in append_args]
    assert (
        reports == [(2, 2), (2, 4), (0, 4), (2, 6), (1, 7), (0, 7)]
        and read_live_table(store).count() == 7
    )


def test_append_rejects_partially_stored_batch(spark, store):
    live_table.append_live(store, make_live_df(spark, KEYED_BATCH[:1]))
    with pytest.raises(RowCountError, match='"line_count":2,"stored_count":1'):
        live_table.append_live(store, make_live_df(spark, KEYED_BATCH))


def test_appends_are_compacted_without_triggering_rebuild(
    spark, store, history, monkeypatch
):
    monkeypatch.setattr("tillbook.sources.store.FOLDERS_PER_COMPACTION", 4)
    live_lines = [
        sale(price=10**batch_id, batch_id=batch_id) for batch_id in range(1, 6)
    ]
    live_table.append_live(store, make_live_df(spark, live_lines[:1]))
    refresh.update_tables(store, history)
    original_locations = store.locations(CLEAN_TABLE) + store.locations(SEGMENT_TABLE)
    for line in live_lines[1:]:
        live_table.append_live(store, make_live_df(spark, [line]))
    release = store.release_no
    assert (
        live_table.append_live(store, make_live_df(spark, [])) == (0, 5)
        and store.release_no == release
    )
    assert len(store.locations(LIVE_TABLE)) == 2
    refresh.update_tables(store, history)
    assert get_totals(store) == (111_111, 111_111, 5)
    assert set(original_locations) < {
        *store.locations(CLEAN_TABLE),
        *store.locations(SEGMENT_TABLE),
    }


def test_dropping_duplicate_batch_rebuilds_revenue_but_not_segments(
    spark, store, history
):
    duplicate_batch = [
        {**line, "arrived_at": datetime(2025, 3, 9)} for line in KEYED_BATCH
    ]
    live_table.append_live(store, make_live_df(spark, KEYED_BATCH + duplicate_batch))
    refresh.update_tables(store, history)
    segment_locations = store.locations(SEGMENT_TABLE)
    live_table.compact_live_table(spark, store.path, store.path)
    store.reload()
    refresh.update_tables(store, history)
    assert (
        get_totals(store) == (111, 111, 2)
        and store.locations(SEGMENT_TABLE) == segment_locations
    )
    assert_same_rows(read_live_table(store), rows(make_live_df(spark, KEYED_BATCH)))
