"""Revenue totals by day, country and month. Guest purchases are included; days without sales have no row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    grouping_id,
    hour,
    lit,
    struct,
    weekday,
    when,
    zeroifnull,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import daily_mean, money_sum
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.ranking import top_rows
from tillbook.schemas import MONEY_TYPE


def daily_revenue(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum revenue per calendar day, overall or for each ``by`` group."""
    return lines.groupBy(*by, "sale_date").agg(money_sum("line_total").alias("revenue"))


def roll_up_revenue(revenue_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up finer-grained revenue rows to ``keys``."""
    return revenue_df.groupBy(*keys).agg(money_sum("revenue").alias("revenue"))


def aggregate_line_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Compute ``revenue`` and ``line_count`` for each group."""
    return lines.groupBy(*keys).agg(
        money_sum("line_total").alias("revenue"), count("*").alias("line_count")
    )


def roll_up_line_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up finer-grained ``aggregate_line_totals`` output to ``keys``."""
    return totals.groupBy(*keys).agg(
        money_sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count")
    )


def total_revenue(lines: DataFrame) -> DataFrame:
    """Return one row with the total revenue, or 0 for empty input."""
    return lines.agg(money_sum("line_total").alias("total_revenue"))


def avg_daily_revenue(daily_df: DataFrame) -> DataFrame:
    """Return one row with the mean revenue over days with sales, or 0 for empty input."""
    return daily_df.agg(
        zeroifnull(daily_mean(money_sum("revenue"), count("*"))).alias(
            "avg_daily_revenue"
        )
    )


def peak_day_sort_key() -> Column:
    """Build a sort key whose minimum is the highest-revenue day, breaking ties by earliest date."""
    return struct((-col("revenue")).alias("negated_revenue"), "sale_date")


def peak_day(daily_df: DataFrame) -> DataFrame:
    """Return one row with the highest-revenue day and its revenue, both null for empty input."""
    peak = F.min(peak_day_sort_key())
    return daily_df.agg(
        peak["sale_date"].alias("peak_day"),
        (-peak["negated_revenue"]).alias("peak_revenue"),
    )


def date_bounds(daily_df: DataFrame) -> DataFrame:
    """Return one row with the first and last sale dates."""
    return daily_df.agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
    )


def get_latest_days(daily_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the latest ``k`` days with sales, ranked in ascending date order."""
    return top_rows(daily_df.orderBy(desc("sale_date")).limit(k), ["sale_date"], k)


def country_revenue(lines: DataFrame) -> DataFrame:
    """Sum revenue per country, excluding lines with a null country."""
    return (
        filter_not_null(lines, "country")
        .groupBy("country")
        .agg(money_sum("line_total").alias("revenue"))
    )


def rank_countries(
    revenue_df: DataFrame, k: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by revenue, breaking ties by country."""
    return top_rows(revenue_df, [desc("revenue"), "country"], k, by)


def top_countries(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` countries by revenue."""
    return rank_countries(country_revenue(lines), k).select(
        "rank_no", "country", "revenue"
    )


def country_list(lines: DataFrame) -> DataFrame:
    """Return the distinct countries in code point order."""
    return (
        filter_not_null(lines, "country")
        .select("country")
        .distinct()
        .orderBy("country")
    )


def revenue_by_country_month(lines: DataFrame) -> DataFrame:
    """Compute revenue, line count and distinct customers by country and month, with subtotals and a grand total."""
    customer_totals = lines.groupBy(
        "country",
        truncate_to_month(col("sale_date")).alias("sale_month"),
        "customer_id",
    ).agg(money_sum("line_total").alias("revenue"), count("*").alias("line_count"))
    grain = lit(["country_month", "country", "month", "total"])[grouping_id()]
    return (
        customer_totals.cube("country", "sale_month")
        .agg(
            grain.alias("grain"),
            money_sum("revenue").alias("revenue"),
            F.sum("line_count").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
        )
        .filter(col("country").isNotNull() | col("grain").isin("month", "total"))
        .select("grain", "country", "sale_month", "revenue", "line_count", "customers")
    )


def trading_hours(lines: DataFrame) -> DataFrame:
    """Compute revenue by ``weekday`` (1 is Monday) and ``hour``, and its mean over that weekday's trading days."""
    hourly_totals = lines.groupBy("sale_date", hour("invoice_ts").alias("hour")).agg(
        money_sum("line_total").alias("revenue"), count("*").alias("line_count")
    )
    weekday_window = Window.partitionBy("weekday")
    return (
        hourly_totals.withColumn("weekday", weekday("sale_date") + 1)
        .withColumn("day_no", dense_rank().over(weekday_window.orderBy("sale_date")))
        .withColumn("trading_days", F.max("day_no").over(weekday_window))
        .groupBy("weekday", "hour", "trading_days")
        .agg(
            F.sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("mean_revenue", daily_mean(col("revenue"), col("trading_days")))
    )


def add_daily_revenue(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Add incoming daily revenue to the existing daily totals and label each day with its ``change_type``."""
    existing_revenue = col("revenue_before")
    incoming_revenue = col("revenue")
    return (
        existing_df.withColumnRenamed("revenue", "revenue_before")
        .join(incoming_df, "sale_date", "full")
        .select(
            "sale_date",
            existing_revenue,
            (zeroifnull(existing_revenue) + zeroifnull(incoming_revenue))
            .cast(MONEY_TYPE)
            .alias("revenue"),
            change_type(
                existing_revenue.isNotNull(), incoming_revenue.isNotNull()
            ).alias("change_type"),
        )
    )


def change_type(in_target: Column, in_source: Column) -> Column:
    """Classify a merged row as "inserted", "updated" or "unchanged"."""
    return (
        when(~in_target, "inserted").when(in_source, "updated").otherwise("unchanged")
    )
