"""Tests that streaming jobs process each line exactly once across restarts."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.ledgers import SAMPLE_SALES, make_arrow_table, make_clean_lines_df, sale
from tests.support import assert_same_rows, rows, run_sql, stopped_at_publishing
from tests.xlsx_files import ledger
from tillbook.jobs.customer_table import read_customers
from tillbook.jobs.layout import stage_segments
from tillbook.operators.revenue import country_revenue, daily_revenue
from tillbook.operators.rfm import with_recency
from tillbook.plans import streams_sql
from tillbook.plans.inputs import DataFolder
from tillbook.schemas import CLEAN_TABLE, DAILY_TABLE
from tillbook.sources.store import Run, Store
from tillbook.streaming import lines, sinks, totals
from tillbook.streaming.sources import live_stream, workbook_stream


def table(name: str) -> Callable[[Store], DataFrame]:
    return lambda store: store.read(name)


# Streaming job -> (output reader, optional aggregation of historical lines that the job takes as input).
JOBS = {
    lines.stream_clean_lines: (table(CLEAN_TABLE), None),
    lines.stream_distinct_lines: (table(lines.DISTINCT_TABLE), None),
    lines.stream_live_feed: (table(lines.FEED_TABLE), None),
    totals.stream_daily_revenue: (table(DAILY_TABLE), daily_revenue),
    totals.stream_top_countries: (table(totals.TOP_COUNTRIES_TABLE), country_revenue),
    totals.stream_sliding_revenue: (table(totals.SLIDING_TABLE), None),
    totals.stream_feed_health: (table(totals.HEALTH_TABLE), None),
    totals.stream_segment_revenue: (table(totals.SEGMENT_REVENUE_TABLE), None),
    totals.stream_customer_metrics: (
        lambda store: with_recency(read_customers(store)),
        None,
    ),
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create the landing directory for streaming input files."""
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def drop_last_checkpoint_commit(store: Store) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    max(
        Path(store.path).glob("_checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    ).unlink()
    for checksum in Path(store.path).glob("_checkpoints/*/commits/.*.crc"):
        checksum.unlink()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restart_after_uncommitted_batch_is_exactly_once(
    spark, awkward_data, store, inbox, job
):
    read_output, aggregate_history = JOBS[job]
    data = DataFolder(spark, str(awkward_data))
    feed = pq.read_table(awkward_data / "live_lines.parquet")
    history_args = [aggregate_history(data.history_lines)] if aggregate_history else []
    if job is totals.stream_segment_revenue:
        store.publish(stage_segments(store, data.segments))

    pq.write_table(feed[: len(feed) // 2], inbox / "first.parquet")
    job(
        live_stream(spark, str(inbox)), *history_args, store.path, every=None
    ).awaitTermination()
    drop_last_checkpoint_commit(store)
    pq.write_table(feed[len(feed) // 2 :], inbox / "second.parquet")
    restarted_query = job(
        live_stream(spark, str(inbox)), *history_args, store.path, every=None
    )
    restarted_query.awaitTermination()

    assert [progress.batchId for progress in restarted_query.recentProgress] == [0, 1]
    store.reload()
    columns, expected = run_sql(
        awkward_data, getattr(streams_sql, job.__name__.upper())
    )
    assert_same_rows(read_output(store).select(*columns), expected)


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, store, inbox):
    store.write_snapshot(lines.FEED_TABLE, spark.range(0), Run(sinks.STREAM_RUN, 5))
    pq.write_table(make_arrow_table("live_lines", [sale()]), inbox / "first.parquet")
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        lines.stream_live_feed(
            live_stream(spark, str(inbox)), store.path, every=None
        ).awaitTermination()


def test_daily_table_matches_history_when_stream_is_empty(spark, store, tmp_path):
    history_df = daily_revenue(make_clean_lines_df(spark, SAMPLE_SALES))
    empty_stream = live_stream(spark, str(tmp_path / "absent"))
    totals.stream_daily_revenue(
        empty_stream, history_df, store.path, every=None
    ).awaitTermination()
    store.reload()
    assert_same_rows(store.read(DAILY_TABLE), history_df)


def test_stream_with_trigger_interval_stays_active_and_compacts_table(
    spark, store, inbox, tmp_path, monkeypatch
):
    # One folder for the initial empty table, plus one for each of the three batches.
    monkeypatch.setattr("tillbook.sources.store.FOLDERS_PER_COMPACTION", 4)
    query = lines.stream_distinct_lines(
        live_stream(spark, str(inbox)), store.path, every=1
    )
    try:
        for batch_id in range(3):
            pq.write_table(
                make_arrow_table("live_lines", [sale(), sale(batch_id=batch_id)]),
                tmp_path / "next.parquet",
            )
            (tmp_path / "next.parquet").rename(inbox / f"{batch_id}.parquet")
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    store.reload()
    assert sorted(rows(store.read(lines.DISTINCT_TABLE).select("batch_id"))) == [
        (0,),
        (1,),
        (2,),
    ]
    assert len(store.locations(lines.DISTINCT_TABLE)) == 1


def test_workbooks_are_ingested_once_regardless_of_file_age(spark, store, inbox):
    def run_ingest() -> None:
        lines.stream_workbook_ingest(
            workbook_stream(spark, str(inbox)), store.path, every=None
        ).awaitTermination()

    (inbox / "first.xlsx").write_bytes(ledger(SAMPLE_SALES))
    (inbox / "broken.xlsx").write_text("made up for the test, and no workbook")
    for fail_after_publish in (False, True):
        with stopped_at_publishing(fail_after_publish):
            run_ingest()
    (inbox / "from the archive.XLSX").write_bytes(ledger([sale()]))
    os.utime(inbox / "from the archive.XLSX", (1e9, 1e9))
    run_ingest()

    store.reload()
    expected = [(True, 14, 1145.5), (False, 0, 0.0), (True, 1, 1.0)]
    assert_same_rows(lines.read_workbook_report(store).drop("workbook_id"), expected)


@pytest.mark.parametrize("files", [1, 6])
def test_archive_is_replayed_in_multiple_micro_batches(
    spark, awkward_data, store, tmp_path, files
):
    live_df = DataFolder(spark, str(awkward_data)).live
    live_df.repartition(files).write.parquet(str(tmp_path / "live_lines.parquet"))
    query = lines.stream_clean_lines(
        DataFolder(spark, str(tmp_path)).live_stream, store.path, every=None
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    columns, expected = run_sql(awkward_data, streams_sql.STREAM_CLEAN_LINES)
    store.reload()
    assert_same_rows(store.read(CLEAN_TABLE).select(*columns), expected)
