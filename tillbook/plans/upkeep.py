"""Queries that run table maintenance jobs and report the results.

A data folder stores the live feed as a single archive. To simulate scheduled runs, its rows are
split into batches and passed to the incremental jobs in ``arrived_at`` order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit

from tillbook.functions.dates import truncate_to_day, truncate_to_month
from tillbook.functions.money import money_sum
from tillbook.jobs import customer_table, incremental, live_table, refresh
from tillbook.jobs.layout import stage_clean_lines, stage_daily_revenue
from tillbook.operators import feed, revenue
from tillbook.operators.cleaning import clean_lines, clean_transactions
from tillbook.operators.columns import union_batches, cast_decimals_to_double
from tillbook.operators.trends import DAYS_PER_WEEK
from tillbook.plans.inputs import DataFolder, output_folder, output_store
from tillbook.schemas import CLEAN_TABLE, DAILY_TABLE, RAW_LINES_SCHEMA, SEGMENT_TABLE
from tillbook.sources.store import Run, Store
from tillbook.sources.tables import read_live_table


def _split_by_arrival_cutoff(live: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split the feed into earlier rows and rows that arrived within its last ``days`` calendar days."""
    arrival_date = truncate_to_day(col("arrived_at"))
    (cutoff_date,) = live.agg(date_sub(F.max(arrival_date), days - 1)).first()
    return live.filter(
        arrival_date.isNull() | (arrival_date < cutoff_date)
    ), live.filter(arrival_date >= cutoff_date)


def refresh_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean, daily and segment tables and return the row count and total amount of each."""
    data = DataFolder(spark, data_dir)
    store = refresh.refresh_tables(
        spark, data.history_path, data.live_path, output_folder(spark, out_dir)
    )
    return cast_decimals_to_double(refresh.compute_table_totals(store))


def append_live_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed to the live table, loading its last week in a second run, and return the delivery log."""
    store = output_store(spark, out_dir)
    for batches in _split_by_arrival_cutoff(
        DataFolder(spark, data_dir).live, DAYS_PER_WEEK
    ):
        live_table.append_live(store, batches)
    return live_table.get_delivery_log(store)


def append_plain_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append batches using only the run name as the idempotency key, and return the live table.

    The feed's last day is submitted twice under one name, which appends it once, then appended again under another.
    """
    store = output_store(spark, out_dir)
    live = DataFolder(spark, data_dir).live
    earlier_rows, last_day_rows = (
        batches.select(*RAW_LINES_SCHEMA.names)
        for batches in _split_by_arrival_cutoff(live, days=1)
    )
    for run_name, batch in (
        ("a", earlier_rows),
        ("b", last_day_rows),
        ("b", last_day_rows),
        ("c", last_day_rows),
    ):
        live_table.append_live(store, batch, run_name)
    return read_live_table(store).select(*RAW_LINES_SCHEMA.names)


def _summarize_tables(store: Store, refresh_no: int) -> DataFrame:
    row_marker = lit(1)
    return union_batches(
        read_live_table(store).select(row_marker.alias("live_row")),
        store.read(CLEAN_TABLE).select(row_marker.alias("clean_row")),
        store.read(SEGMENT_TABLE).select(row_marker.alias("customer")),
        store.read(DAILY_TABLE),
    ).agg(
        lit(refresh_no).alias("round_no"),
        count("live_row").alias("live_rows"),
        count("clean_row").alias("clean_rows"),
        money_sum("revenue").alias("total_revenue"),
        F.max("sale_date").alias("last_day"),
        count("customer").alias("scored_customers"),
    )


def live_refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tables after each of three loads: the history, the feed before its last day, and the last day."""
    data = DataFolder(spark, data_dir)
    store = output_store(spark)
    refresh.update_tables(store, data.history_path)
    summaries = [_summarize_tables(store, 0)]
    for batches in _split_by_arrival_cutoff(data.live, days=1):
        live_table.append_live(store, batches)
        refresh.update_tables(store, data.history_path)
        summaries.append(_summarize_tables(store, len(summaries)))
    return cast_decimals_to_double(union_batches(*summaries))


def merge_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's last week into a daily table built from earlier data and report the change per day."""
    data = DataFolder(spark, data_dir)
    store = output_store(spark)
    earlier_rows, new_rows = _split_by_arrival_cutoff(data.live, DAYS_PER_WEEK)
    store.publish(
        stage_daily_revenue(
            store, revenue.daily_revenue(clean_transactions(data.history, earlier_rows))
        )
    )
    return cast_decimals_to_double(
        incremental.merge_daily_revenue(store, new_rows, Run("last week"))
    )


def upsert_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the customer table from the history, upsert the live feed and return the result."""
    data = DataFolder(spark, data_dir)
    store = output_store(spark)
    customer_table.initialize_customers(store, data.history)
    for step, new_rows in enumerate(_split_by_arrival_cutoff(data.live, DAYS_PER_WEEK)):
        customer_table.upsert_customers(store, new_rows, Run("live feed", step))
    return cast_decimals_to_double(customer_table.read_customers(store))


def backfill_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clean table with lines that arrived over six days after the sale and return monthly totals."""
    data = DataFolder(spark, data_dir)
    store = output_store(spark)
    live_lines = clean_lines(data.live, keep=["arrived_at"])
    on_time_lines = live_lines.filter(~feed.is_late()).drop("arrived_at")
    late_lines = live_lines.filter(feed.is_late())
    store.publish(
        stage_clean_lines(store, data.history_lines.unionByName(on_time_lines))
    )
    incremental.backfill(
        store, data.live.filter(feed.is_late("invoicedate")), Run("late lines")
    )
    late_counts = late_lines.groupBy(
        truncate_to_month(col("sale_date")).alias("sale_month")
    ).agg(count("*").alias("late_lines"))
    return cast_decimals_to_double(
        store.read(CLEAN_TABLE)
        .groupBy("sale_month")
        .agg(count("*").alias("line_count"), money_sum("line_total").alias("revenue"))
        .join(late_counts, "sale_month", "left")
        .fillna({"late_lines": 0})
    )


def compact_live_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the live table, dropping duplicate deliveries, and return a per-batch report."""
    live_path = DataFolder(spark, data_dir).live_path
    return cast_decimals_to_double(
        live_table.compact_live_table(spark, live_path, output_folder(spark, out_dir))
    )
