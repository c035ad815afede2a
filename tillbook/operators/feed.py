"""Views of the raw live feed, before any cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc_nulls_last

from tillbook.functions.dates import truncate_to_day
from tillbook.operators.cleaning import parse_lines, rejection_reason
from tillbook.operators.joins import join_group_summary
from tillbook.operators.ranking import top_rows

FEED_LENGTH = 20
LATE_THRESHOLD_DAYS = 6
ARRIVAL_COLUMNS = ["batch_id", "arrived_at"]

# Maps raw feed columns to their display names, in tie-breaking order.
FEED_COLUMNS = {
    "invoice": "invoice_no",
    "invoicedate": "invoice_ts",
    "stockcode": "stock_code",
    "quantity": "quantity",
    "price": "unit_price",
    "country": "country",
}


def count_live_rows(live: DataFrame) -> DataFrame:
    """Return one row with the live row count, including invalid rows."""
    return live.agg(count("*").alias("live_rows"))


def select_feed_columns(live: DataFrame) -> DataFrame:
    """Select the feed columns from raw live rows and alias them to their display names."""
    return live.select(
        [
            col(raw_name).alias(display_name)
            for raw_name, display_name in FEED_COLUMNS.items()
        ]
    )


def get_latest_rows(df: DataFrame, k: int = FEED_LENGTH) -> DataFrame:
    """Return the latest ``k`` rows of ``select_feed_columns`` output, sorting null timestamps last."""
    tiebreakers = [name for name in FEED_COLUMNS.values() if name != "invoice_ts"]
    return top_rows(df, [desc_nulls_last("invoice_ts"), *tiebreakers], k).select(
        "rank_no", *FEED_COLUMNS.values()
    )


def latest_transactions(live: DataFrame, k: int = FEED_LENGTH) -> DataFrame:
    """Return the latest ``k`` live rows by sale timestamp."""
    return get_latest_rows(select_feed_columns(live), k)


def live_feed(live: DataFrame, k: int = FEED_LENGTH) -> DataFrame:
    """Return the latest ``k`` rows, each with the feed's total row count."""
    return join_group_summary(latest_transactions(live, k), count_live_rows(live))


def deliveries(live: DataFrame) -> DataFrame:
    """Count the rows in each delivery. A redelivered batch counts as a new delivery."""
    return live.groupBy(*ARRIVAL_COLUMNS).agg(count("*").alias("line_count"))


def delay_days(event_time_col: str = "invoice_ts") -> Column:
    """Return the number of calendar days from a live line's sale to its arrival."""
    return datediff(
        truncate_to_day(col("arrived_at")), truncate_to_day(col(event_time_col))
    )


def is_late(event_time_col: str = "invoice_ts") -> Column:
    """Return whether a live line's arrival delay exceeds the usual maximum, ``LATE_THRESHOLD_DAYS``."""
    return delay_days(event_time_col) > LATE_THRESHOLD_DAYS


def feed_health(live: DataFrame) -> DataFrame:
    """Return total, invalid, late and future-dated row counts and the maximum delay per arrival date."""
    return (
        parse_lines(live, keep=["arrived_at"])
        .groupBy(truncate_to_day(col("arrived_at")).alias("arrival_date"))
        .agg(
            count("*").alias("raw_rows"),
            count(rejection_reason()).alias("invalid_rows"),
            count_if(is_late()).alias("late_rows"),
            count_if(col("invoice_ts") > col("arrived_at")).alias("future_rows"),
            F.max(delay_days()).alias("max_delay"),
        )
    )
