"""Ingest workbooks and text exports. Invalid input is recorded in a table without failing the job."""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.live_table import read_external_feed
from tillbook.jobs.refresh import draft_all, draft_revenue, draft_scores
from tillbook.jobs.stages import check_row_count, stage
from tillbook.operators.cleaning import parse_lines, filter_valid_lines
from tillbook.operators.partitions import ensure_parallelism
from tillbook.operators.quality import audit_by_origin, validate_text_lines
from tillbook.schemas import (
    CLEAN_LINES_SCHEMA,
    PARSED_LINES_SCHEMA,
    TEXT_LINES_SCHEMA,
    WORKBOOK_REPORT_TABLE,
)
from tillbook.sources import xlsx
from tillbook.sources.scratch import spilled
from tillbook.sources.store import Draft, Store
from tillbook.sources.tables import parquet_scan, read_live_table
from tillbook.sources.workbooks import (
    decode_workbooks,
    read_workbook_files,
    workbook_lines,
    workbook_report,
)

log = logging.getLogger(__name__)

RAW_TABLE = "workbook_lines"
AUDIT_TABLE = "ingest_audit"
CLEAN_TEXT_TABLE = "clean_text_lines"
QUARANTINE_TABLE = "quarantine"
QUARANTINE_COLUMNS = ["line_id", "reason", "raw_time", "raw_quantity", "raw_price"]


def _log_statuses(report: DataFrame) -> None:
    status_counts = dict(report.groupBy("status").count().collect())
    valid_count = status_counts.pop(xlsx.OK, 0)
    log.log(
        logging.INFO if valid_count else logging.WARNING,
        "Found %d usable workbook(s)",
        valid_count,
    )
    for status, count in sorted(status_counts.items()):
        log.warning(
            "Skipped %d workbook(s) as %s; table %s names them",
            count,
            status,
            WORKBOOK_REPORT_TABLE,
        )


@contextmanager
def open_workbooks(
    store: Store, files: DataFrame, append: bool = False
) -> Iterator[tuple[DataFrame, Draft]]:
    """Decode the workbooks once for reuse within the context. Yield their typed lines and a staged status report."""
    with ExitStack() as stack:
        with stage("read the workbooks"):
            decoded = stack.enter_context(spilled(decode_workbooks(files), "workbooks"))
            report = store.draft(
                WORKBOOK_REPORT_TABLE,
                workbook_report(decoded).hint("rebalance"),
                append=append,
            )
        _log_statuses(report.rows)
        yield workbook_lines(decoded), report


def ingest_workbooks(spark: SparkSession, workbook_path: str, out_dir: str) -> Store:
    """Ingest all valid workbooks into a single typed table without cleaning."""
    store = Store(spark, out_dir)
    files = read_workbook_files(spark, workbook_path)
    with open_workbooks(store, files) as (lines, report), stage("store the raw lines"):
        store.publish(store.draft(RAW_TABLE, lines), report)
    return store


def _rebuild(
    store: Store,
    workbook_path: str,
    live_path: str | None,
    stage_tables: Callable[..., list[Draft]],
) -> Store:
    with stage("check the raw tables"):
        files, live_lines = read_workbook_files(
            store.spark, workbook_path
        ), read_external_feed(store, live_path)
    with open_workbooks(store, files) as (history, report):
        drafts = stage_tables(
            store,
            filter_valid_lines(history.select(*PARSED_LINES_SCHEMA.names)),
            live_lines,
        )
        with stage("audit the raw lines"):
            live_lines = parse_lines(read_live_table(store.as_after(drafts)))
            audit = store.draft(
                AUDIT_TABLE, audit_by_origin(history=history, live=live_lines)
            )
            for row in audit.rows.collect():
                log.info(
                    "Before cleaning: %s",
                    ", ".join(
                        f"{name} {value}" for name, value in row.asDict().items()
                    ),
                )
    with stage("publish"):
        store.publish(*drafts, report, audit)
    return store


def convert_workbooks(
    spark: SparkSession, workbook_path: str, live_path: str | None, out_dir: str
) -> Store:
    """Rebuild the clean and daily revenue tables from the workbooks and the live feed."""
    return _rebuild(Store(spark, out_dir), workbook_path, live_path, draft_revenue)


def segment_workbooks(spark: SparkSession, workbook_path: str, out_dir: str) -> Store:
    """Rebuild the customer segment table from the workbooks."""
    store = Store(spark, out_dir)
    files = read_workbook_files(spark, workbook_path)
    with open_workbooks(store, files) as (lines, report):
        store.publish(*draft_scores(store, filter_valid_lines(lines)), report)
    return store


def refresh_from_workbooks(
    spark: SparkSession, workbook_path: str, live_path: str | None, out_dir: str
) -> Store:
    """Rebuild the clean, daily and segment tables and publish them together, reading the workbooks only once."""
    return _rebuild(Store(spark, out_dir), workbook_path, live_path, draft_all)


def import_text_lines(spark: SparkSession, text_path: str, out_dir: str) -> Store:
    """Split a text export into clean and quarantined lines, and reconcile row counts against the input."""
    store = Store(spark, out_dir)
    text_lines = parquet_scan(spark, text_path, TEXT_LINES_SCHEMA)
    parsed = validate_text_lines(ensure_parallelism(text_lines, "line_id"))
    with stage("parse and split the lines"), spilled(parsed, "text") as validated:
        clean = store.draft(
            CLEAN_TEXT_TABLE,
            validated.filter("reason IS NULL").select(*CLEAN_LINES_SCHEMA.names),
        )
        quarantine = store.draft(
            QUARANTINE_TABLE,
            validated.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS),
        )
    with stage("publish"):
        check_row_count(
            "Clean and quarantined lines",
            clean.rows.count() + quarantine.rows.count(),
            text_lines.count(),
        )
        store.publish(clean, quarantine)
    return store
