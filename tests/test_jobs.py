"""Tests that jobs can be interrupted and rerun without leaving partial writes or duplicate rows."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.ledgers import (
    SAMPLE_SALES,
    make_history_df,
    make_clean_lines_df,
    make_live_df,
    sale,
    write_dataset,
)
from tests.support import assert_same_rows, rows, run_sql, stopped_at_publishing
from tillbook.jobs import (
    customer_table,
    imports,
    incremental,
    live_table,
    predictions,
    refresh,
)
from tillbook.jobs.layout import stage_clean_lines, stage_daily_revenue
from tillbook.jobs.stages import RowCountError, StageError
from tillbook.operators.columns import MissingColumnsError
from tillbook.operators.revenue import daily_revenue
from tillbook.plans import customers_sql
from tillbook.plans.inputs import DataFolder
from tillbook.schemas import (
    CLEAN_LINES_SCHEMA,
    CLEAN_TABLE,
    DAILY_TABLE,
    LIVE_TABLE,
    SEGMENT_TABLE,
)
from tillbook.sources.store import Run, Store
from tillbook.sources.tables import read_live

MONDAY = datetime(2025, 3, 3, 9)
TUESDAY = datetime(2025, 3, 4, 9)
BATCH = [
    sale("2025-03-01 10:00", 2, 5, invoice="LIVE-1", customer_id=23, arrived_at=MONDAY)
] * 2
REDELIVERED_BATCH = [{**line, "arrived_at": TUESDAY} for line in BATCH]
LATE_BATCH = [
    sale(
        "2011-12-09 08:00",
        1,
        7,
        invoice="LIVE-1",
        customer_id=23,
        batch_id=2,
        arrived_at=TUESDAY,
    )
]


def run_with_injected_failures(store: Store, job) -> Store:
    """Run a job three times: failing before publish, failing after publish, and then to completion."""
    for after_publish in (False, True):
        with stopped_at_publishing(after_publish):
            job(Store(store.spark, store.path))
    job(Store(store.spark, store.path))
    return Store(store.spark, store.path)


def refresh_from(store: Store, data_dir: Path) -> Store:
    dataset = DataFolder(store.spark, str(data_dir))
    return refresh.refresh_tables(
        store.spark, dataset.history_path, dataset.live_path, store.path
    )


def test_refresh_is_idempotent_after_failures(store, tmp_path):
    data_dir = write_dataset(
        tmp_path / "raw", invoice_lines=SAMPLE_SALES, live_lines=BATCH
    )
    store = run_with_injected_failures(
        store, lambda job_store: refresh_from(job_store, data_dir)
    )
    expected_totals = [
        (CLEAN_TABLE, 16, 1165.5),
        (DAILY_TABLE, 13, 1165.5),
        (SEGMENT_TABLE, 7, 1121.5),
    ]
    assert_same_rows(refresh.compute_table_totals(store), expected_totals)
    sale_dates = [row.sale_date for row in store.read(DAILY_TABLE).collect()]
    spend = [row.monetary for row in store.read(SEGMENT_TABLE).collect()]
    assert sale_dates == sorted(sale_dates) and spend == sorted(spend, reverse=True)


def test_failed_stage_is_named_in_error_and_leaves_tables_unchanged(
    spark, store, tmp_path, monkeypatch
):
    store.publish(stage_clean_lines(store, make_clean_lines_df(spark, [sale()])))
    monkeypatch.setattr(refresh, "rfm_segments", lambda df: df.select("no_such_column"))
    with pytest.raises(StageError, match="score the customers"):
        refresh_from(store, write_dataset(tmp_path / "raw", invoice_lines=SAMPLE_SALES))
    store.reload()
    assert rows(refresh.compute_table_totals(store)) == [(CLEAN_TABLE, 1, 1)]


def test_append_is_idempotent_for_overlapping_batches(spark, store):
    with stopped_at_publishing():
        live_table.append_live(store, make_live_df(spark, BATCH))
    assert read_live(spark, store.path).count() == 0
    for batch in (BATCH, BATCH + REDELIVERED_BATCH, REDELIVERED_BATCH + LATE_BATCH):
        live_table.append_live(store, make_live_df(spark, batch))
    assert_same_rows(
        read_live(spark, store.path),
        make_live_df(spark, BATCH + REDELIVERED_BATCH + LATE_BATCH),
    )


def test_append_rejects_batch_with_missing_raw_column(spark, store):
    with pytest.raises(MissingColumnsError, match="country"):
        live_table.append_live(store, make_live_df(spark, BATCH).drop("country"))


def test_update_after_appends_matches_full_refresh_without_rewriting_lines(
    spark, store, tmp_path
):
    history_path = str(
        write_dataset(tmp_path / "raw", invoice_lines=SAMPLE_SALES)
        / "invoice_lines.parquet"
    )
    refresh.update_tables(store, history_path)
    original_files = set(store.read(CLEAN_TABLE).inputFiles())
    for batch in (BATCH, LATE_BATCH):
        live_table.append_live(store, make_live_df(spark, batch))
    store = run_with_injected_failures(
        store, lambda job_store: refresh.update_tables(job_store, history_path)
    )
    expected_df = make_clean_lines_df(spark, SAMPLE_SALES + BATCH + LATE_BATCH)
    assert_same_rows(
        store.read(CLEAN_TABLE).select(*CLEAN_LINES_SCHEMA.names), expected_df
    )
    assert_same_rows(store.read(DAILY_TABLE), daily_revenue(expected_df))
    assert original_files < set(store.read(CLEAN_TABLE).inputFiles())


def test_update_rebuilds_after_non_append_changes(spark, store, tmp_path):
    def update_and_get_totals() -> list:
        store.reload()
        refresh.update_tables(store, str(tmp_path / "raw" / "invoice_lines.parquet"))
        return [row.amount for row in refresh.compute_table_totals(store).collect()]

    write_dataset(tmp_path / "raw", invoice_lines=[sale()])
    live_table.append_live(store, make_live_df(spark, BATCH + REDELIVERED_BATCH))
    assert update_and_get_totals() == [41, 41, 1]
    write_dataset(tmp_path / "raw", invoice_lines=[sale(price=2)])
    assert update_and_get_totals() == [42, 42, 2]
    live_table.compact_live_table(spark, store.path, store.path)
    assert update_and_get_totals() == [22, 22, 2]


def test_merge_upserts_daily_revenue_exactly_once(spark, store):
    store.publish(
        stage_daily_revenue(
            store, daily_revenue(make_clean_lines_df(spark, SAMPLE_SALES))
        )
    )
    batch_df = make_live_df(spark, BATCH + LATE_BATCH)
    store = run_with_injected_failures(
        store,
        lambda job_store: incremental.merge_daily_revenue(
            job_store, batch_df, Run("tuesday")
        ),
    )
    changes_df = store.read(incremental.DAILY_CHANGES_TABLE).filter(
        "change_type != 'unchanged'"
    )
    assert_same_rows(
        changes_df,
        [
            (date(2011, 12, 9), 29.0, 36.0, "updated"),
            (date(2025, 3, 1), None, 20.0, "inserted"),
        ],
    )
    assert_same_rows(
        store.read(DAILY_TABLE),
        daily_revenue(make_clean_lines_df(spark, SAMPLE_SALES + BATCH + LATE_BATCH)),
    )


def test_backfill_appends_exactly_once_without_rewriting_files(spark, store):
    store.publish(stage_clean_lines(store, make_clean_lines_df(spark, SAMPLE_SALES)))
    original_files = set(store.read(CLEAN_TABLE).inputFiles())
    late_df = make_live_df(spark, LATE_BATCH)
    store = run_with_injected_failures(
        store, lambda job_store: incremental.backfill(job_store, late_df, Run("late"))
    )
    clean_df = store.read(CLEAN_TABLE)
    (new_file,) = set(clean_df.inputFiles()) ^ original_files
    assert "sale_month=2011-12-01" in new_file and clean_df.count() == 15


def test_upserts_count_duplicate_order_once_even_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tillbook.sources.store.FOLDERS_PER_COMPACTION", 3)
    customer_table.initialize_customers(
        store, make_history_df(spark, [sale(customer_id=23), sale(customer_id=24)])
    )
    first_batch_df = make_live_df(spark, [*BATCH, sale(customer_id=25)])
    store = run_with_injected_failures(
        store,
        lambda job_store: customer_table.upsert_customers(
            job_store, first_batch_df, Run("feed", 0)
        ),
    )
    for step, batch in enumerate([LATE_BATCH, REDELIVERED_BATCH], 1):
        customer_table.upsert_customers(
            store, make_live_df(spark, batch), Run("feed", step)
        )
    expected = [
        ("23", datetime(2025, 3, 1, 10), 3, 48.0, "updated"),
        ("24", datetime(2011, 3, 1, 10), 1, 1.0, "unchanged"),
        ("25", datetime(2011, 3, 1, 10), 1, 1.0, "inserted"),
    ]
    assert_same_rows(customer_table.read_customers(store), expected)
    assert len(store.locations(customer_table.CUSTOMER_TABLE)) == 2


def test_in_place_compaction_is_atomic_and_idempotent(spark, store):
    live_table.append_live(
        store,
        make_live_df(spark, BATCH + REDELIVERED_BATCH + LATE_BATCH).repartition(4),
    )
    with stopped_at_publishing():
        live_table.compact_live_table(spark, store.path, store.path)
    assert read_live(spark, store.path).count() == 5
    for expected_dropped in (2, 0):
        report_df = live_table.compact_live_table(spark, store.path, store.path)
        assert rows(report_df.agg(F.sum("kept_rows"), F.sum("dropped_rows"))) == [
            (3, expected_dropped)
        ]
    store.reload()
    assert len(store.read(LIVE_TABLE).inputFiles()) == 1
    live_table.append_live(store, make_live_df(spark, REDELIVERED_BATCH))
    assert_same_rows(
        read_live(spark, store.path), make_live_df(spark, BATCH + LATE_BATCH)
    )


def test_compaction_is_not_published_on_row_count_mismatch(spark, store, monkeypatch):
    live_table.append_live(store, make_live_df(spark, BATCH))
    monkeypatch.setattr(live_table, "lookup_join", lambda df, *_: df.limit(1))
    with pytest.raises(RowCountError):
        live_table.compact_live_table(spark, store.path, store.path)
    assert read_live(spark, store.path).count() == 2


def test_segment_history_update_handles_partial_month_and_is_idempotent(
    spark, store, awkward_data
):
    lines_df = DataFolder(spark, str(awkward_data)).history_lines
    incremental.update_segment_history(
        store, lines_df.filter("sale_date < '2011-06-12'")
    )
    _, expected = run_sql(awkward_data, customers_sql.SEGMENT_HISTORY)
    for _ in range(2):
        assert_same_rows(incremental.update_segment_history(store, lines_df), expected)


def test_text_import_routes_every_line_to_clean_or_quarantine(
    spark, awkward_data, tmp_path
):
    dataset = DataFolder(spark, str(awkward_data))
    store = imports.import_text_lines(spark, dataset.text_path, str(tmp_path))
    clean_df = store.read(imports.CLEAN_TEXT_TABLE)
    quarantine_df = store.read(imports.QUARANTINE_TABLE)
    assert clean_df.schema.simpleString() == CLEAN_LINES_SCHEMA.simpleString()
    assert 0 < clean_df.count() == dataset.text_lines.count() - quarantine_df.count()


@pytest.mark.parametrize("model", predictions.MODELS)
def test_stored_predictions_start_at_end_of_history(spark, store, model):
    predictions_df = predictions.store_predictions(
        store, model, make_clean_lines_df(spark, SAMPLE_SALES)
    )
    assert predictions_df.count() > 0 and not {
        "churned",
        "actual_revenue",
        "actual_units",
    } & set(predictions_df.columns)
    if "sale_date" in predictions_df.columns:
        assert rows(predictions_df.agg(F.min("sale_date"))) == [(date(2011, 12, 10),)]
    if "customer_id" in predictions_df.columns:
        # This customer's first purchase is on the second-to-last day of the history.
        assert not predictions_df.filter("customer_id = '10'").isEmpty()
