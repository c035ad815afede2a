"""Revenue growth analysis by customer, product and market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lag,
    lead,
    struct,
    when,
    zeroifnull,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import money_sum, ratio
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.columns import union_batches
from tillbook.operators.joins import with_group_aggregates
from tillbook.operators.revenue import country_revenue


def _with_previous_month(lines: DataFrame, key: str) -> DataFrame:
    """Return each key's ``revenue`` and ``units`` for the current (``now``) and previous (``before``) month.

    A month is included if the key had sales in either. Rows are aggregated to one per key and month
    before the window, so the number of months bounds the size of each window partition.
    """
    month = col("sale_month")
    key_window = Window.partitionBy(key).orderBy(month)
    metrics = struct(
        money_sum("line_total").alias("revenue"), F.sum("quantity").alias("units")
    )
    active = (
        lines.groupBy(key, truncate_to_month(col("sale_date")).alias("sale_month"))
        .agg(metrics.alias("now"))
        .withColumns(
            {
                "before": when(
                    lag(month).over(key_window) == add_months(month, -1),
                    lag("now").over(key_window),
                ),
                "is_first": lag(month).over(key_window).isNull(),
                "goes_on": lead(month)
                .over(key_window)
                .eqNullSafe(add_months(month, 1)),
            }
        )
    )
    active = with_group_aggregates(active, last_month=F.max(month))
    lapsed = active.filter(~col("goes_on") & (month < col("last_month"))).select(
        add_months(month, 1).alias("sale_month"), col("now").alias("before")
    )
    return union_batches(active.select(month, "now", "before", "is_first"), lapsed)


def customer_growth(lines: DataFrame) -> DataFrame:
    """Return monthly customer counts by ``status``, with current and previous month revenue.

    A customer is "new" in their first month, "retained" if they also bought in the previous month, and
    otherwise "reactivated". A customer who bought in the previous month but not this one is "lapsed".
    """
    status = (
        when(col("now").isNull(), "lapsed")
        .when(col("is_first"), "new")
        .when(col("before").isNotNull(), "retained")
        .otherwise("reactivated")
    )
    return (
        _with_previous_month(filter_not_null(lines, "customer_id"), "customer_id")
        .groupBy("sale_month", status.alias("status"))
        .agg(
            count("*").alias("customers"),
            money_sum("now.revenue").alias("revenue"),
            money_sum("before.revenue").alias("previous_revenue"),
        )
    )


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in product revenue into four additive effects.

    For products sold in both months, ``volume_effect`` is the change in units at the previous month's mean
    price and ``price_effect`` is the remainder. Other products count as ``added_products`` or ``dropped_products``.
    """
    revenue = col("now.revenue")
    previous_revenue = col("before.revenue")
    revenue_at_previous_price = previous_revenue * ratio(
        col("now.units"), col("before.units")
    )
    return (
        _with_previous_month(filter_not_null(lines, "stock_code"), "stock_code")
        .groupBy("sale_month")
        .agg(
            money_sum(previous_revenue).alias("previous_revenue"),
            zeroifnull(F.sum(revenue_at_previous_price - previous_revenue)).alias(
                "volume_effect"
            ),
            zeroifnull(F.sum(revenue - revenue_at_previous_price)).alias(
                "price_effect"
            ),
            money_sum(when(previous_revenue.isNull(), revenue)).alias("added_products"),
            money_sum(when(revenue.isNull(), -previous_revenue)).alias(
                "dropped_products"
            ),
            money_sum(revenue).alias("revenue"),
        )
    )


def live_market_shift(history_lines: DataFrame, live_lines: DataFrame) -> DataFrame:
    """Return each country's share of historical and live revenue, and the ``shift`` between them.

    A large shift means that a market has grown or shrunk, or that it is missing from the live feed.
    """

    def revenue_share(origin: str) -> Column:
        return zeroifnull(ratio(col(origin), col(f"{origin}_total")))

    history = country_revenue(history_lines).toDF("country", "history")
    live = country_revenue(live_lines).toDF("country", "live")
    joined = history.join(live, "country", "full")
    return with_group_aggregates(
        joined, history_total=F.sum("history"), live_total=F.sum("live")
    ).select(
        "country",
        revenue_share("history").alias("history_share"),
        revenue_share("live").alias("live_share"),
        (revenue_share("live") - revenue_share("history")).alias("shift"),
    )
