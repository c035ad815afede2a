"""Reports on the customer segments.

Lines are pre-aggregated per customer before joining the segment table, and any remaining hot keys
are split, so that neither guests nor a high-volume customer can skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import money_sum, ratio
from tillbook.functions.segments import AT_RISK, SEGMENT_NAMES, resolve_buyer_segment
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import exact_medians, top_rows
from tillbook.operators.revenue import aggregate_line_totals
from tillbook.operators.rfm import METRICS
from tillbook.sources.scratch import materialize


def segment_counts(segments: DataFrame) -> DataFrame:
    """Count the customers in each non-empty segment, largest segment first."""
    counts = segments.groupBy("segment").agg(count("*").alias("customers"))
    return top_rows(counts, [desc("customers"), "segment"], len(SEGMENT_NAMES))


def top_customers(segments: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by spend, breaking ties by customer ID as a string."""
    top_spenders = top_rows(segments, [desc("monetary"), "customer_id"], k)
    return top_spenders.select("rank_no", "customer_id", *METRICS, "segment")


def segment_profile(segments: DataFrame) -> DataFrame:
    """Compute each segment's customer count and revenue, its share of each total, and its median RFM metrics."""
    segments = materialize(segments.select("segment", *METRICS))
    global_window = Window.partitionBy()
    return (
        segments.groupBy("segment")
        .agg(count("*").alias("customers"), money_sum("monetary").alias("revenue"))
        .withColumn(
            "customer_share",
            ratio(col("customers"), F.sum("customers").over(global_window)),
        )
        .withColumn(
            "revenue_share", ratio(col("revenue"), F.sum("revenue").over(global_window))
        )
        .join(exact_medians(segments, METRICS, ["segment"]), "segment")
    )


def revenue_by_segment(
    lines: DataFrame, segments: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute revenue, line count and distinct customers per ``by`` group and segment.

    Guests and unscored customers are included.
    """
    customer_totals = materialize(aggregate_line_totals(lines, *by, "customer_id"))
    return (
        lookup_join(
            customer_totals,
            segments.select("customer_id", "segment"),
            ["customer_id"],
            "left",
        )
        .groupBy(
            *by,
            resolve_buyer_segment(col("customer_id"), col("segment")).alias("segment")
        )
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("line_count").alias("line_count"),
            count("customer_id").alias("customers"),
        )
    )


def segment_monthly_revenue(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Break down each month's total revenue by segment."""
    lines_with_month = lines.withColumn(
        "sale_month", truncate_to_month(col("sale_date"))
    )
    return (
        revenue_by_segment(lines_with_month, segments, ["sale_month"])
        .withColumn(
            "revenue_share",
            ratio(
                col("revenue"), F.sum("revenue").over(Window.partitionBy("sale_month"))
            ),
        )
        .drop("line_count")
    )


def segment_top_products(
    lines: DataFrame, segments: DataFrame, k: int = 10
) -> DataFrame:
    """Return each segment's top ``k`` products by revenue.

    ``lift`` is the product's revenue share within the segment divided by its overall share.
    """
    spend = materialize(
        revenue_by_segment(
            filter_not_null(lines, "customer_id", "stock_code"),
            segments,
            ["stock_code"],
        )
    )
    product_totals = spend.groupBy("stock_code").agg(
        money_sum("revenue").alias("product_total")
    )
    segment_totals = (
        spend.groupBy("segment")
        .agg(money_sum("revenue").alias("segment_total"))
        .withColumn("total", F.sum("segment_total").over(Window.partitionBy()))
    )
    lift = ratio(col("revenue"), col("segment_total")) / ratio(
        col("product_total"), col("total")
    )
    return (
        top_rows(spend, [desc("revenue"), "stock_code"], k, ["segment"])
        .join(segment_totals, "segment")
        .join(product_totals, "stock_code")
        .select(
            "segment",
            "rank_no",
            "stock_code",
            "revenue",
            col("customers").alias("buyers"),
            lift.alias("lift"),
        )
    )


def win_back_list(
    history_lines: DataFrame, live_lines: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return at-risk customers with no purchase in the live feed, each with their top product by spend."""
    active_customers = (
        filter_not_null(live_lines, "customer_id").select("customer_id").distinct()
    )
    # Materialize first, or predicate pushdown would repeat the scoring expressions in every segment rule.
    segments = materialize(
        segments.select("customer_id", "recency", "monetary", "segment")
    )
    at_risk = segments.filter(col("segment") == AT_RISK).drop("segment")
    lapsed = materialize(at_risk.join(active_customers, "customer_id", "anti"))
    top_products = (
        lookup_join(
            filter_not_null(history_lines, "customer_id", "stock_code"),
            lapsed.select("customer_id"),
            ["customer_id"],
        )
        .groupBy("customer_id", "stock_code")
        .agg(money_sum("line_total").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.min(struct(-col("revenue"), "stock_code"))["stock_code"].alias(
                "favourite_code"
            )
        )
    )
    return lapsed.join(top_products, "customer_id", "left")
