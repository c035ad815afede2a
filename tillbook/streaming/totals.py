"""Streaming jobs that maintain aggregate tables. Each takes a stream of raw live lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import money_sum
from tillbook.jobs.customer_table import CUSTOMER_TABLE, upsert_customers
from tillbook.jobs.layout import sort_by_date
from tillbook.operators.cleaning import clean_lines, filter_not_null
from tillbook.operators.columns import union_batches
from tillbook.operators.feed import feed_health
from tillbook.operators.joins import filter_by_matching_keys
from tillbook.operators.revenue import (
    roll_up_line_totals,
    country_revenue,
    daily_revenue,
    aggregate_line_totals,
    rank_countries,
    roll_up_revenue,
)
from tillbook.operators.segment_reports import revenue_by_segment
from tillbook.operators.trends import DAYS_PER_WEEK
from tillbook.schemas import DAILY_TABLE, MONEY_TYPE, SEGMENT_TABLE
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Run, Store
from tillbook.streaming.sinks import DEFAULT_INTERVAL, apply_batches, publish_aggregates

TOP_COUNTRIES_TABLE = "top_countries"
SLIDING_TABLE = "sliding_revenue"
HEALTH_TABLE = "feed_health"
SEGMENT_REVENUE_TABLE = "segment_revenue"
SEGMENT_REVENUE_SCHEMA = f"sale_date date, segment string, revenue {MONEY_TYPE.simpleString()}, line_count bigint"


def stream_daily_revenue(
    live: DataFrame,
    history_daily: DataFrame,
    out_dir: str,
    every: int | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the daily table as historical plus streamed revenue; a late line updates its sale date's total.

    This job does not store raw lines. If refreshes or other jobs share the table, use ``stream_tables``.
    """
    history_daily = materialize(history_daily)

    def merge_with_history(live_daily_df: DataFrame) -> DataFrame:
        return sort_by_date(
            roll_up_revenue(history_daily.unionByName(live_daily_df), "sale_date")
        )

    return publish_aggregates(
        daily_revenue(clean_lines(live)),
        out_dir,
        DAILY_TABLE,
        merge_with_history,
        every,
    )


def stream_top_countries(
    live: DataFrame,
    history_countries: DataFrame,
    out_dir: str,
    every: int | None = DEFAULT_INTERVAL,
    k: int = 5,
) -> StreamingQuery:
    """Maintain the top ``k`` countries by revenue. All countries are aggregated, so any can enter the ranking later."""
    history_countries = materialize(history_countries)

    def build_ranking(live_countries_df: DataFrame) -> DataFrame:
        combined_df = union_batches(
            history_countries,
            live_countries_df.withColumn("live_revenue", col("revenue")),
        )
        totals_df = combined_df.groupBy("country").agg(
            *[money_sum(name).alias(name) for name in ("revenue", "live_revenue")]
        )
        return rank_countries(totals_df, k).select("rank_no", *totals_df.columns)

    return publish_aggregates(
        country_revenue(clean_lines(live)),
        out_dir,
        TOP_COUNTRIES_TABLE,
        build_ranking,
        every,
    )


def stream_sliding_revenue(
    live: DataFrame,
    out_dir: str,
    every: int | None = DEFAULT_INTERVAL,
    days: int = DAYS_PER_WEEK,
) -> StreamingQuery:
    """Maintain revenue per country over sliding windows of ``days`` calendar days.

    The state holds daily totals, which are exploded into their windows afterwards. Applying a
    sliding window directly would duplicate every input line.
    """
    country_daily_df = aggregate_line_totals(
        filter_not_null(clean_lines(live), "country"), "country", "sale_date"
    )

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        windowed_df = daily_df.withColumn(
            "first_day", explode(sequence(date_sub("sale_date", days - 1), "sale_date"))
        )
        windowed_df = windowed_df.withColumn(
            "last_day", date_add("first_day", days - 1)
        )
        return roll_up_line_totals(windowed_df, "country", "first_day", "last_day")

    return publish_aggregates(
        country_daily_df, out_dir, SLIDING_TABLE, aggregate_windows, every
    )


def stream_feed_health(
    live: DataFrame, out_dir: str, every: int | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain daily counts of incoming, invalid and late rows."""
    return publish_aggregates(
        feed_health(live), out_dir, HEALTH_TABLE, lambda df: df.repartition(1), every
    )


def stream_segment_revenue(
    live: DataFrame, out_dir: str, every: int | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain revenue per day and segment, using the segment table stored in ``out_dir``.

    Each line is attributed to its customer's segment at processing time and is not reassigned later.
    """

    def merge_batch(store: Store, batch_df: DataFrame, run: Run) -> None:
        segments_df = filter_by_matching_keys(
            store.read(SEGMENT_TABLE), batch_df, "customer_id"
        )
        batch_revenue_df = revenue_by_segment(batch_df, segments_df, ["sale_date"])
        combined_df = store.read(SEGMENT_REVENUE_TABLE).unionByName(
            batch_revenue_df.drop("customers")
        )
        store.write_snapshot(
            SEGMENT_REVENUE_TABLE,
            roll_up_line_totals(combined_df, "sale_date", "segment"),
            run,
        )

    Store(live.sparkSession, out_dir).create_if_absent(
        SEGMENT_REVENUE_TABLE, SEGMENT_REVENUE_SCHEMA
    )
    return apply_batches(
        clean_lines(live), out_dir, SEGMENT_REVENUE_TABLE, merge_batch, every
    )


def stream_customer_metrics(
    live: DataFrame, out_dir: str, every: int | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Upsert each micro-batch into the stored customer table, so no in-memory streaming state is needed."""
    return apply_batches(live, out_dir, CUSTOMER_TABLE, upsert_customers, every)
