"""Queries that replay a data folder's feed through a streaming job and return the output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tillbook.jobs.customer_table import read_customers
from tillbook.jobs.layout import stage_segments
from tillbook.jobs.live_table import append_live
from tillbook.jobs.refresh import refresh_tables
from tillbook.operators import feed
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.operators.joins import join_group_summary, lookup_join
from tillbook.operators.ranking import with_position
from tillbook.operators.revenue import country_revenue, daily_revenue
from tillbook.operators.rfm import METRICS, with_recency
from tillbook.plans.inputs import DataFolder, output_folder
from tillbook.schemas import CLEAN_LINES_SCHEMA, CLEAN_TABLE, DAILY_TABLE
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.store import Store
from tillbook.sources.tables import read_live_table
from tillbook.streaming import lines, totals
from tillbook.streaming.sources import live_files


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid live lines into the clean table and return its contents."""
    out_dir = output_folder(spark)
    lines.stream_clean_lines(
        DataFolder(spark, data_dir).live_stream, out_dir, every=None
    ).awaitTermination()
    return cast_decimals_to_double(
        Store(spark, out_dir)
        .read(CLEAN_TABLE, CLEAN_LINES_SCHEMA)
        .select(*CLEAN_LINES_SCHEMA.names)
    )


def _split_into_three_batches(live: DataFrame) -> list[DataFrame]:
    """Split the feed's deliveries into three batches in arrival order."""
    ranked_deliveries = with_position(feed.deliveries(live), ["arrived_at", "batch_id"])
    delivery_buckets = ranked_deliveries.select(
        *feed.ARRIVAL_COLUMNS, expr("3 * (position - 1) DIV population").alias("third")
    )
    bucketed_lines = lookup_join(live, delivery_buckets, feed.ARRIVAL_COLUMNS)
    return [
        bucketed_lines.filter(col("third") == bucket).drop("third")
        for bucket in range(3)
    ]


def stream_with_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and line counts after interleaving streaming and batch writes to the same tables.

    The stream ingests the first third of the feed. A batch job appends the second, followed by a full
    refresh. The second third is then redelivered to the stream together with the last.
    """
    data = DataFolder(spark, data_dir)
    out_dir = output_folder(spark)
    source_dir = scratch_folder(spark, "inbox").path
    first_batch, second_batch, third_batch = _split_into_three_batches(data.live)

    def stream_batch(batch: DataFrame) -> None:
        batch.write.parquet(source_dir, mode="append")
        lines.stream_tables(
            live_files(spark, source_dir), out_dir, every=None
        ).awaitTermination()

    refresh_tables(spark, data.history_path, None, out_dir)
    stream_batch(first_batch)
    append_live(Store(spark, out_dir), second_batch)
    store = refresh_tables(spark, data.history_path, None, out_dir)
    stream_batch(second_batch.unionByName(third_batch))
    store.reload()
    line_counts = (
        store.read(CLEAN_TABLE).groupBy("sale_date").agg(count("*").alias("line_count"))
    )
    daily_totals = store.read(DAILY_TABLE).join(line_counts, "sale_date", "left")
    return cast_decimals_to_double(
        join_group_summary(daily_totals, feed.count_live_rows(read_live_table(store)))
    )


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid live lines, handling both repeated lines and redelivered batches."""
    out_dir = output_folder(spark)
    lines.stream_distinct_lines(
        DataFolder(spark, data_dir).live_stream, out_dir, every=None
    ).awaitTermination()
    return cast_decimals_to_double(Store(spark, out_dir).read(lines.DISTINCT_TABLE))


def stream_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live row count and the latest twenty rows, updated on each micro-batch."""
    out_dir = output_folder(spark)
    lines.stream_live_feed(
        DataFolder(spark, data_dir).live_stream, out_dir, every=None
    ).awaitTermination()
    return Store(spark, out_dir).read(lines.FEED_TABLE)


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as a stream and report what each added to the clean table."""
    out_dir = output_folder(spark)
    lines.stream_workbook_ingest(
        DataFolder(spark, data_dir).workbook_stream, out_dir, every=None
    ).awaitTermination()
    return cast_decimals_to_double(lines.read_workbook_report(Store(spark, out_dir)))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue over the history and live stream, counting late lines toward their sale date."""
    data = DataFolder(spark, data_dir)
    out_dir = output_folder(spark)
    history_revenue = daily_revenue(data.history_lines)
    totals.stream_daily_revenue(
        data.live_stream, history_revenue, out_dir, every=None
    ).awaitTermination()
    return cast_decimals_to_double(Store(spark, out_dir).read(DAILY_TABLE))


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by revenue over the history and live stream."""
    data = DataFolder(spark, data_dir)
    out_dir = output_folder(spark)
    history_revenue = country_revenue(data.history_lines)
    totals.stream_top_countries(
        data.live_stream, history_revenue, out_dir, every=None
    ).awaitTermination()
    return cast_decimals_to_double(
        Store(spark, out_dir).read(totals.TOP_COUNTRIES_TABLE)
    )


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and spend from the live stream."""
    out_dir = output_folder(spark)
    totals.stream_customer_metrics(
        DataFolder(spark, data_dir).live_stream, out_dir, every=None
    ).awaitTermination()
    customers = with_recency(read_customers(Store(spark, out_dir)))
    return cast_decimals_to_double(
        customers.select("customer_id", "last_purchase", *METRICS)
    )


def stream_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live revenue by day and stored customer segment."""
    data = DataFolder(spark, data_dir)
    out_dir = output_folder(spark)
    store = Store(spark, out_dir)
    store.publish(stage_segments(store, data.segments))
    totals.stream_segment_revenue(
        data.live_stream, out_dir, every=None
    ).awaitTermination()
    return cast_decimals_to_double(
        Store(spark, out_dir).read(totals.SEGMENT_REVENUE_TABLE)
    )


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live revenue by country over sliding windows of seven calendar days."""
    out_dir = output_folder(spark)
    totals.stream_sliding_revenue(
        DataFolder(spark, data_dir).live_stream, out_dir, every=None
    ).awaitTermination()
    return cast_decimals_to_double(Store(spark, out_dir).read(totals.SLIDING_TABLE))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, invalid and late live rows per arrival date."""
    out_dir = output_folder(spark)
    totals.stream_feed_health(
        DataFolder(spark, data_dir).live_stream, out_dir, every=None
    ).awaitTermination()
    return Store(spark, out_dir).read(totals.HEALTH_TABLE)
