"""The ``tillbook`` CLI, with one subcommand per job. Failed jobs exit with code 1."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc, signature

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import (
    customer_table,
    imports,
    incremental,
    live_table,
    predictions,
    refresh,
    serving,
)
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.operators.dashboard import RECENT_DAYS
from tillbook.operators.requests import FULL_VIEW, RECENT_VIEW
from tillbook.operators.revenue import country_revenue, daily_revenue, get_latest_days
from tillbook.operators.segment_reports import top_customers
from tillbook.plans.catalog import named_queries
from tillbook.schemas import DAILY_TABLE, LIVE_LINES_SCHEMA, SEGMENT_TABLE
from tillbook.session import build_session
from tillbook.sources.store import Run, Store
from tillbook.sources.tables import parquet_scan, read_arrivals, read_history
from tillbook.streaming import lines, totals
from tillbook.streaming.sources import live_files, live_stream, workbook_stream

log = logging.getLogger("tillbook")

PREVIEW_ROWS = 20
PAGE_ROWS = 5_000

# Job name -> (stream function, source reader, optional history aggregation used as the baseline).
STREAMS = {
    "tables": (lines.stream_tables, live_files, None),
    "clean-lines": (lines.stream_clean_lines, live_files, None),
    "distinct-lines": (lines.stream_distinct_lines, live_stream, None),
    "live-feed": (lines.stream_live_feed, live_stream, None),
    "workbooks": (lines.stream_workbook_ingest, workbook_stream, None),
    "daily-revenue": (totals.stream_daily_revenue, live_stream, daily_revenue),
    "top-countries": (totals.stream_top_countries, live_stream, country_revenue),
    "sliding-revenue": (totals.stream_sliding_revenue, live_stream, None),
    "segment-revenue": (totals.stream_segment_revenue, live_stream, None),
    "customer-metrics": (totals.stream_customer_metrics, live_stream, None),
    "feed-health": (totals.stream_feed_health, live_stream, None),
}

# A command's options come from its handler's parameters; those without a default are required.
OPTIONS = {
    "out": {"help": "folder of the stored tables"},
    "history": {"help": "Parquet table of raw history lines"},
    "ledgers": {
        "nargs": "+",
        "help": "Parquet files or folders of raw history lines, typed or text",
    },
    "live": {
        "help": "Parquet table of raw live lines, or a folder of stored tables that has one"
    },
    "batches": {"help": "Parquet table of newly arrived raw live lines"},
    "workbooks": {
        "help": "an XLSX file, a folder of them, or a .parquet table of their bytes"
    },
    "text": {"help": "Parquet table of lines exported as text"},
    "data": {
        "help": "folder of raw tables named invoice_lines.parquet, live_lines.parquet and so on"
    },
    "run": {
        "help": "a name for this increment; one that has been applied before is skipped"
    },
    "start": {"type": date.fromisoformat, "help": "first day, as 2011-09-01"},
    "end": {"type": date.fromisoformat, "help": "last day"},
    "country": {"help": "one country, spelled exactly, or All"},
    "full_history": {
        "action": "store_true",
        "help": "take the average and peak from all chosen days",
    },
    "model": {"choices": list(predictions.MODELS)},
    "job": {"choices": list(STREAMS)},
    "watch": {"help": "folder in which new files land"},
    "every": {"type": int, "help": "seconds between batches"},
    "once": {"action": "store_true", "help": "read what has arrived and then stop"},
    "files_per_batch": {"type": int, "help": "most files to read in one batch"},
    "name": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "table": {"help": "name of a stored table"},
    "save": {
        "help": "write the whole result as Parquet to this new folder, instead of showing its start"
    },
}


def _show_or_save(
    df: DataFrame, save: str | None = None, rows: int = PREVIEW_ROWS
) -> None:
    if save:
        df.write.parquet(save)
    else:
        cast_decimals_to_double(df).show(rows, truncate=False)


def _ingest(spark: SparkSession, workbooks: str, out: str) -> None:
    """Ingest XLSX ledgers into a single typed table without cleaning."""
    imports.ingest_workbooks(spark, workbooks, out)


def _convert(
    spark: SparkSession, workbooks: str, out: str, live: str | None = None
) -> None:
    """Build the clean lines and daily revenue from XLSX ledgers and the live feed."""
    _show_or_save(
        get_latest_days(
            imports.convert_workbooks(spark, workbooks, live, out).read(DAILY_TABLE)
        )
    )


def _segment(spark: SparkSession, workbooks: str, out: str) -> None:
    """Build the customer segments from XLSX ledgers."""
    _show_or_save(
        top_customers(
            imports.segment_workbooks(spark, workbooks, out).read(SEGMENT_TABLE), k=5
        )
    )


def _refresh_workbooks(
    spark: SparkSession, workbooks: str, out: str, live: str | None = None
) -> None:
    """Rebuild the clean, daily and segment tables together from a single read of the XLSX ledgers."""
    _show_or_save(
        refresh.compute_table_totals(
            imports.refresh_from_workbooks(spark, workbooks, live, out)
        )
    )


def _consolidate(
    spark: SparkSession, ledgers: list[str], out: str, live: str | None = None
) -> None:
    """Build only the clean table from any mix of typed and text Parquet ledgers."""
    _show_or_save(
        refresh.consolidate_ledgers(spark, ledgers, [live] if live else [], out)
    )


def _import_text(spark: SparkSession, text: str, out: str) -> None:
    """Split a text export into clean and quarantined lines."""
    imports.import_text_lines(spark, text, out)


def _refresh(
    spark: SparkSession, history: str, out: str, live: str | None = None
) -> None:
    """Rebuild the clean, daily and segment tables from raw Parquet tables."""
    _show_or_save(
        refresh.compute_table_totals(refresh.refresh_tables(spark, history, live, out))
    )


def _append(
    spark: SparkSession, batches: str, out: str, run: str | None = None
) -> None:
    """Append raw lines to the live table, skipping batches, files or runs already ingested."""
    row_counts = live_table.append_live(
        Store(spark, out), read_arrivals(spark, batches), run
    )
    log.info("Added %d rows; the live table now has %d", *row_counts)


def _update(
    spark: SparkSession, history: str, out: str, batches: str | None = None
) -> None:
    """Append any new batches and update the clean, daily and segment tables, incrementally where possible."""
    if batches:
        _append(spark, batches, out)
    store = Store(spark, out)
    refresh.update_tables(store, history)
    _show_or_save(get_latest_days(store.read(DAILY_TABLE)))


def _merge_daily(spark: SparkSession, batches: str, out: str, run: str) -> None:
    """Merge new live lines into the daily revenue table."""
    changes = incremental.merge_daily_revenue(
        Store(spark, out), read_arrivals(spark, batches), Run(run)
    )
    _show_or_save(
        changes.filter("change_type != 'unchanged'").orderBy(
            "sale_date", ascending=False
        )
    )


def _backfill(spark: SparkSession, batches: str, out: str, run: str) -> None:
    """Backfill late-arriving live lines into the clean table's monthly partitions."""
    incremental.backfill(Store(spark, out), read_arrivals(spark, batches), Run(run))


def _upsert_customers(
    spark: SparkSession, batches: str, out: str, run: str, history: str | None = None
) -> None:
    """Upsert customer metrics from new live lines, optionally initializing the table from historical data."""
    store = Store(spark, out)
    if history:
        customer_table.initialize_customers(store, read_history(spark, history))
    customer_table.upsert_customers(
        store, parquet_scan(spark, batches, LIVE_LINES_SCHEMA), Run(run)
    )


def _segment_history(spark: SparkSession, history: str, out: str) -> None:
    """Score the missing months and merge them into the segment history."""
    incremental.update_segment_history(
        Store(spark, out), clean_lines(read_history(spark, history))
    )


def _predict(spark: SparkSession, model: str, history: str, out: str) -> None:
    """Fit a model on the full history and store its predictions for the following period."""
    _show_or_save(
        predictions.store_predictions(
            Store(spark, out), model, clean_lines(read_history(spark, history))
        )
    )


def _compact_live(spark: SparkSession, out: str, live: str | None = None) -> None:
    """Compact the live table and deduplicate redelivered batches."""
    _show_or_save(
        live_table.compact_live_table(spark, live or out, out).filter(
            "dropped_rows > 0"
        )
    )


def _compact(spark: SparkSession, out: str, table: str) -> None:
    """Compact the small files created by appends to a table, preserving all rows."""
    store = Store(spark, out)
    if table not in store.tables():
        raise ValueError(f"No table {table} has been published in {out}")
    store.compact(table)


def _dashboard(
    spark: SparkSession,
    out: str,
    live: str | None = None,
    start: date | None = None,
    end: date | None = None,
    country: str | None = None,
    full_history: bool = False,
    save: str | None = None,
) -> None:
    """Compute all dashboard metrics from the stored tables."""
    recent_days = None if full_history else RECENT_DAYS
    metrics = serving.get_dashboard_metrics(
        Store(spark, out), live, start, end, country, recent_days
    )
    _show_or_save(metrics, save, rows=PAGE_ROWS)


def _page(
    spark: SparkSession,
    out: str,
    start: date | None = None,
    end: date | None = None,
    country: str | None = None,
    full_history: bool = False,
    save: str | None = None,
) -> None:
    """Build the full dashboard page (all panels, columns, labels and filter options) from the stored tables."""
    view = FULL_VIEW if full_history else RECENT_VIEW
    _show_or_save(
        serving.get_dashboard_page(Store(spark, out), view, start, end, country),
        save,
        rows=PAGE_ROWS,
    )


def _lines(
    spark: SparkSession,
    out: str,
    start: date | None = None,
    end: date | None = None,
    country: str | None = None,
    save: str | None = None,
) -> None:
    """Read the stored clean lines, filtered by date range and country."""
    _show_or_save(
        serving.read_filtered_lines(Store(spark, out), start, end, country), save
    )


def _stream(
    spark: SparkSession,
    job: str,
    watch: str,
    out: str,
    history: str | None = None,
    every: int | None = None,
    once: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Stream new files from a landing directory into a table, resuming from the last checkpoint."""
    start_stream, read_source, aggregate_history = STREAMS[job]
    inputs = [read_source(spark, watch, files_per_batch)]
    if aggregate_history:
        if history is None:
            raise ValueError(f"The stream {job} needs --history")
        inputs.append(aggregate_history(clean_lines(read_history(spark, history))))
    trigger_kwargs = {"every": None if once else every} if once or every else {}
    start_stream(*inputs, out, **trigger_kwargs).awaitTermination()


def _query(spark: SparkSession, name: str, data: str, save: str | None = None) -> None:
    """Run a named query on a directory of raw tables."""
    _show_or_save(named_queries()[name](spark, data), save)


def _read(spark: SparkSession, out: str, table: str, save: str | None = None) -> None:
    """Show or export a stored table."""
    _show_or_save(Store(spark, out).read(table), save)


def _tables(spark: SparkSession, out: str) -> None:
    """List each stored table's directories and any that are no longer referenced."""
    store = Store(spark, out)
    for table in store.tables():
        print(table, *store.locations(table), sep="\n  ")
    if unused_dirs := store.unused_folders():
        print("no longer in use", *unused_dirs, sep="\n  ")


COMMANDS: dict[str, Callable[..., None]] = {
    "ingest": _ingest,
    "convert": _convert,
    "segment": _segment,
    "refresh-workbooks": _refresh_workbooks,
    "consolidate": _consolidate,
    "import-text": _import_text,
    "refresh": _refresh,
    "append": _append,
    "update": _update,
    "merge-daily": _merge_daily,
    "backfill": _backfill,
    "upsert-customers": _upsert_customers,
    "segment-history": _segment_history,
    "predict": _predict,
    "compact-live": _compact_live,
    "compact": _compact,
    "dashboard": _dashboard,
    "page": _page,
    "lines": _lines,
    "stream": _stream,
    "query": _query,
    "read": _read,
    "tables": _tables,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillbook", description="Retail sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        _, *params = signature(handler).parameters.values()
        for param in params:
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag, required=param.default is param.empty, **OPTIONS[param.name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, reusing the active Spark session if there is one."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        COMMANDS[options.pop("command")](
            SparkSession.getActiveSession() or build_session(), **options
        )
    except (PySparkException, OSError, RuntimeError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
