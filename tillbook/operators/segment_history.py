"""Segment history, built from a month-end snapshot for every month with sales to identified customers."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    lead,
    lit,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.segments import UNSCORED
from tillbook.operators.rfm import combine_totals, customer_orders, score_totals
from tillbook.schemas import MONEY_TYPE
from tillbook.sources.scratch import materialize_with_metrics

PERIOD_COLUMNS = ["customer_id", "valid_from", "valid_to", "segment"]


def _totals_at_month_ends(lines: DataFrame) -> DataFrame:
    """Compute each customer's cumulative totals for every ``score_month`` since their first purchase, in one pass."""
    orders = customer_orders(
        lines.withColumn("month", truncate_to_month(col("sale_date"))), ["month"]
    )
    # An invoice number that reappears in a later month does not count as a new order.
    is_new = col("month") == F.min("month").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    monthly_totals = combine_totals(
        orders.withColumn("frequency", col("frequency") * is_new.cast("int")), ["month"]
    )

    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = monthly_totals.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window).cast(MONEY_TYPE),
            "next_month": lead("month").over(customer_window),
        }
    )

    def is_effective_in(month: Column) -> Column:
        return (month >= col("month")) & (
            col("next_month").isNull() | (month < col("next_month"))
        )

    running_totals, metrics = materialize_with_metrics(
        running_totals, months=collect_set("month")
    )
    score_month = explode(
        F.filter(lit(metrics["months"]).cast("array<date>"), is_effective_in)
    )
    return running_totals.select(
        score_month.alias("score_month"),
        "customer_id",
        "last_purchase",
        "frequency",
        "monetary",
    )


def monthly_segments(lines: DataFrame, since: date | None = None) -> DataFrame:
    """Compute each customer's point-in-time segment at every month end, optionally from ``since`` onward."""
    totals = _totals_at_month_ends(lines)
    totals = totals.filter(col("score_month") >= since) if since else totals
    return score_totals(totals, ["score_month"]).select(
        "score_month", "customer_id", "segment"
    )


def _with_previous_segment(snapshots: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("score_month")
    return snapshots.withColumn(
        "from_segment", lag("segment", default=UNSCORED).over(customer_window)
    )


def segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Count the customers in each monthly segment transition, with their share of the source segment."""
    from_segment_window = Window.partitionBy("score_month", "from_segment")
    return (
        _with_previous_segment(snapshots)
        .groupBy("score_month", "from_segment", col("segment").alias("to_segment"))
        .agg(count("*").alias("customers"))
        .withColumn(
            "from_share",
            col("customers") / F.sum("customers").over(from_segment_window),
        )
    )


def segment_periods(snapshots: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per customer and continuous period in a segment; ``valid_to`` is null if current."""
    customer_window = Window.partitionBy("customer_id").orderBy("score_month")
    return (
        _with_previous_segment(snapshots)
        .filter(col("segment") != col("from_segment"))
        .withColumns(
            {
                "valid_from": col("score_month"),
                "valid_to": lead("score_month").over(customer_window),
            }
        )
        .select(*PERIOD_COLUMNS)
    )


def merge_segment_periods(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge the latest monthly snapshots into the SCD Type 2 history, closing and opening periods on segment changes.

    Periods that ended before those months are unchanged. Existing history for those months is
    overwritten, so the merge is idempotent and a partial month can be merged again once complete.
    """
    snapshots, metrics = materialize_with_metrics(snapshots, first=F.min("score_month"))
    if metrics["first"] is None:
        return periods
    ended_before = coalesce(col("valid_to") < metrics["first"], lit(False))
    preceding_periods = periods.filter(
        ~ended_before & (col("valid_from") < metrics["first"])
    )
    prior_snapshots = preceding_periods.select(
        col("valid_from").alias("score_month"), "customer_id", "segment"
    )
    return periods.filter(ended_before).unionByName(
        segment_periods(prior_snapshots.unionByName(snapshots))
    )
