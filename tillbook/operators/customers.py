"""Customer retention metrics: monthly cohorts and purchase intervals.

Lines are first aggregated to one row per customer and month or day, so a customer's row count in
any window is bounded by the number of months or days in the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lag, median, year

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import money_sum
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.joins import with_group_aggregates


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by first purchase month."""
    month = col("sale_month")
    cohort = col("cohort_month")
    month_offset = (year(month) - year(cohort)) * 12 + F.month(month) - F.month(cohort)
    return (
        filter_not_null(lines, "customer_id")
        .groupBy("customer_id", truncate_to_month(col("sale_date")).alias("sale_month"))
        .agg(money_sum("line_total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(cohort, month_offset.alias("month_no"))
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy(cohort))
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            cohort,
            "month_no",
            "active_customers",
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def purchase_intervals(lines: DataFrame) -> DataFrame:
    """Summarize gaps between purchase days per repeat customer, flagging those inactive beyond their longest gap."""
    previous_date = lag("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    interval_stats = (
        filter_not_null(lines, "customer_id")
        .select("customer_id", "sale_date")
        .distinct()
        .withColumn("gap", datediff("sale_date", previous_date))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("sale_date").alias("last_day"),
        )
    )
    return (
        with_group_aggregates(interval_stats, today=F.max("last_day"))
        .filter("purchase_days >= 2")
        .withColumn("silent_days", datediff("today", "last_day"))
        .withColumn("overdue", col("silent_days") > col("max_gap"))
        .drop("today", "last_day")
    )
