"""Approximate aggregates from bounded-size sketches, which are built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from tillbook.functions.money import money_sum
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.dashboard import RECENT_DAYS
from tillbook.operators.date_ranges import DailySparseTable

# 2^14 registers take 8 KB and give a standard error of 0.8%.
REGISTER_BITS = 14


def daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of customer IDs per day."""
    sketch = hll_sketch_agg("customer_id", REGISTER_BITS)
    return (
        filter_not_null(lines, "customer_id")
        .groupBy("sale_date")
        .agg(sketch.alias("sketch"))
    )


def estimate_customers_in_ranges(
    sketches: DataFrame, ranges: DataFrame, max_range_days: int
) -> DataFrame:
    """Estimate the distinct ``customers`` from ``first_day`` to ``last_day`` of each range."""
    merged_sketches = DailySparseTable(
        sketches, max_range_days, sketch=hll_union_agg("sketch")
    ).over(ranges)
    return merged_sketches.withColumn("customers", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def active_customers(
    sketches: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Estimate distinct customers for each day, and for that day plus the preceding ``lookback_days``."""
    ranges = sketches.select(
        date_sub("sale_date", lookback_days).alias("first_day"),
        col("sale_date").alias("last_day"),
        hll_sketch_estimate("sketch").alias("day_customers"),
    )
    return estimate_customers_in_ranges(sketches, ranges, lookback_days + 1).select(
        col("last_day").alias("sale_date"),
        "day_customers",
        col("customers").alias("recent_customers"),
    )


def invoice_quantiles(lines: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate the p50, p90 and p99 invoice value per country, with a relative rank error of 1 / ``accuracy``."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("value", list(percentiles.values()), accuracy)
    return (
        filter_not_null(lines, "country", "invoice_no")
        .groupBy("country", "invoice_no")
        .agg(money_sum("line_total").cast("double").alias("value"))
        .groupBy("country")
        .agg(
            count("*").alias("invoices"),
            *[estimates[i].alias(name) for i, name in enumerate(percentiles)],
        )
    )


def best_sellers(lines: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every product whose share of lines is at least ``min_support``, and none below half of that.

    A frequent-items sketch tracking t products has a count error of at most 3.5/t of the lines. It is
    sized to keep that error within a quarter of ``min_support``, and the cutoff is set at three quarters.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(14 / min_support)
    summary = filter_not_null(lines, "stock_code").agg(
        expr(f"approx_top_k(stock_code, {k}, {max_items_tracked})").alias("top"),
        count("*").alias("line_count"),
    )
    return (
        summary.select(inline("top").alias("stock_code", "line_estimate"), "line_count")
        .filter(col("line_estimate") >= 0.75 * min_support * col("line_count"))
        .drop("line_count")
    )
