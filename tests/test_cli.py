"""End-to-end tests for running the jobs through the CLI."""

import pyarrow.parquet as pq
import pytest

from tests.ledgers import SAMPLE_SALES, make_arrow_table, sale, write_dataset
from tests.support import rows, stored_plans
from tests.xlsx_files import ledger
from tillbook.cli import main
from tillbook.jobs.refresh import compute_table_totals
from tillbook.schemas import CLEAN_TABLE, DAILY_TABLE, SEGMENT_TABLE

FEED = [sale("2025-03-01 10:00", 2, 5)]
EXPECTED_TOTALS_WITH_FEED = [
    (CLEAN_TABLE, 15, 1155.5),
    (DAILY_TABLE, 13, 1155.5),
    (SEGMENT_TABLE, 7, 1121.5),
]


@pytest.fixture
def run(store, tmp_path):
    """Return a CLI runner that expands {data}, {books}, {inbox}, {out} and {saved} to the test's directories."""
    dirs = {
        name: tmp_path / name for name in ("data", "books", "inbox", "out", "saved")
    }
    write_dataset(dirs["data"], invoice_lines=SAMPLE_SALES, live_lines=FEED)
    dirs["books"].mkdir()
    (dirs["books"] / "shop.xlsx").write_bytes(ledger(SAMPLE_SALES))
    dirs["inbox"].mkdir()
    pq.write_table(
        make_arrow_table("live_lines", FEED), dirs["inbox"] / "batch.parquet"
    )

    def run_command(command: str, exit_code: int = 0) -> None:
        assert main([arg.format(**dirs) for arg in command.split()]) == exit_code
        store.reload()

    return run_command


def test_workbooks_to_dashboard_end_to_end(run, spark, store, tmp_path):
    run("append --batches {inbox} --out {out}")
    run("convert --workbooks {books} --live {out} --out {out}")
    run("segment --workbooks {books} --out {out}")
    assert rows(compute_table_totals(store)) == EXPECTED_TOTALS_WITH_FEED
    run(
        "dashboard --out {out} --start 2011-12-01 --country UK --full-history --save {saved}"
    )
    metrics = {
        (panel, label): amount
        for panel, label, amount in spark.read.parquet(
            str(tmp_path / "saved")
        ).collect()
    }
    assert [
        metrics["kpi_summary", "total_revenue"],
        metrics["live_feed", "live_rows"],
    ] == [29, 1]


def test_single_workbook_scan_and_stream_build_full_page(run, spark, store, tmp_path):
    with stored_plans(spark) as plans:
        run("refresh-workbooks --workbooks {books} --out {out}")
    assert sum("MapInArrow" in plan for plan in plans) == 1 and store.release_no == 1
    run("stream --job tables --watch {inbox} --out {out} --once")
    assert rows(compute_table_totals(store)) == EXPECTED_TOTALS_WITH_FEED
    run("page --out {out} --save {saved}")
    labels_df = spark.read.parquet(str(tmp_path / "saved")).selectExpr(
        "max(total_label)", "max(live_label)"
    )
    assert rows(labels_df) == [("$1,156", "1")]


def test_refresh_accepts_ingested_workbooks_as_history(run, store):
    run("ingest --workbooks {books} --out {out}")
    run(
        f"refresh --history {store.locations('workbook_lines')[0]} --live {{inbox}} --out {{out}}"
    )
    assert rows(compute_table_totals(store)) == EXPECTED_TOTALS_WITH_FEED


def test_streaming_jobs_after_refresh(run, store):
    run("refresh --history {data}/invoice_lines.parquet --out {out}")
    run("stream --job clean-lines --watch {inbox} --out {out} --once")
    run(
        "stream --job daily-revenue --watch {inbox} --history {data}/invoice_lines.parquet --out {out} --once"
    )
    assert rows(compute_table_totals(store)) == EXPECTED_TOTALS_WITH_FEED


def test_incremental_jobs_after_refresh(run, store, capsys):
    run("refresh --history {data}/invoice_lines.parquet --out {out}")
    for _ in range(2):
        run("merge-daily --batches {inbox} --out {out} --run saturday")
        run("backfill --batches {inbox} --out {out} --run saturday")
    run(f"compact --out {{out}} --table {CLEAN_TABLE}")
    assert rows(compute_table_totals(store)) == EXPECTED_TOTALS_WITH_FEED
    run("lines --out {out} --start 2025-01-01")
    run(f"read --out {{out}} --table {SEGMENT_TABLE}")
    run("tables --out {out}")
    stdout = capsys.readouterr().out
    assert (
        "2025-03-01 10:00:00" in stdout
        and "Champions" in stdout
        and store.locations(DAILY_TABLE)[0] in stdout
    )


@pytest.mark.parametrize(
    ("command", "table", "row_count"),
    [
        ("ingest --workbooks {books}", "workbook_lines", 18),
        ("import-text --text {data}/text_lines.parquet", "quarantine", 0),
        (
            "update --history {data}/invoice_lines.parquet --batches {inbox}",
            DAILY_TABLE,
            13,
        ),
        (
            "consolidate --ledgers {data}/invoice_lines.parquet {data}/text_lines.parquet",
            CLEAN_TABLE,
            14,
        ),
        ("compact-live --live {inbox}", "live_lines", 1),
        (
            "upsert-customers --history {data}/invoice_lines.parquet --batches {inbox} --run 1",
            "customer_metrics",
            8,
        ),
        ("segment-history --history {inbox}", "segment_history", 1),
        (
            "predict --model revenue_forecast --history {data}/invoice_lines.parquet",
            "revenue_forecast",
            6 * 28,
        ),
        (
            "stream --job workbooks --watch {books} --once --files-per-batch 1",
            "clean_workbook_lines",
            14,
        ),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_writes_output_table(run, store, command, table, row_count):
    run(command + " --out {out}")
    assert store.read(table).count() == row_count


def test_named_query_prints_result(run, capsys):
    run("query --name total_revenue --data {data}")
    assert "1155.5" in capsys.readouterr().out


def test_failed_stage_is_logged_and_exits_nonzero(run, store, caplog):
    run("refresh --history {data}/dashboard_filters.parquet --out {out}", exit_code=1)
    assert (
        "Stage 'check the raw tables' failed: Missing columns: invoice" in caplog.text
    )
    assert store.tables() == []


@pytest.mark.parametrize(
    "command",
    [
        "dashboard",
        "read --table typo",
        "compact --table typo",
        "stream --job top-countries --watch {inbox}",
    ],
)
def test_missing_table_or_input_exits_nonzero(run, command):
    run(command + " --out {out}", exit_code=1)
