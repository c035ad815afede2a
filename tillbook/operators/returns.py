"""Returns: lines that cleaning drops for their negative quantity but that are otherwise valid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillbook.functions.dates import truncate_to_day
from tillbook.functions.money import money_sum, ratio
from tillbook.operators.cleaning import filter_not_null, with_totals
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def _aggregate_sales_and_returns(parsed_lines: DataFrame, group_key: str) -> DataFrame:
    """Aggregate sales and returns per key in a single pass, dropping keys that have neither."""
    quantity = col("quantity")
    line_total = col("line_total")
    return (
        with_totals(
            filter_not_null(parsed_lines, "invoice_ts").filter("unit_price > 0")
        )
        .groupBy(group_key)
        .agg(
            zeroifnull(F.sum(when(quantity > 0, quantity))).alias("units_sold"),
            zeroifnull(F.sum(when(quantity < 0, -quantity))).alias("units_returned"),
            money_sum(when(quantity > 0, line_total)).alias("gross_revenue"),
            money_sum(when(quantity < 0, -line_total)).alias("refunds"),
            count_if(quantity < 0).alias("return_lines"),
        )
        .filter("gross_revenue > 0 OR refunds > 0")
    )


def daily_net_revenue(parsed_lines: DataFrame) -> DataFrame:
    """Compute daily gross and net revenue. Refunds are attributed to the return date, not the sale date."""
    net_revenue = col("gross_revenue") - col("refunds")
    return _aggregate_sales_and_returns(parsed_lines, "sale_date").select(
        "sale_date",
        "gross_revenue",
        "refunds",
        net_revenue.alias("net_revenue"),
        "return_lines",
    )


def product_return_rates(parsed_lines: DataFrame) -> DataFrame:
    """Compute units sold, units returned and the refunded share of revenue for each product."""
    return _aggregate_sales_and_returns(
        filter_not_null(parsed_lines, "stock_code"), "stock_code"
    ).select(
        "stock_code",
        "units_sold",
        "units_returned",
        "gross_revenue",
        "refunds",
        ratio(col("refunds"), col("gross_revenue")).alias("refund_rate"),
    )


def _get_latest_sales_as_of(sales: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Find the latest ``sale`` at or before each ``invoice_ts`` in ``lookup_keys``, per customer and product.

    The as-of lookup is partitioned by day. The latest sale from prior days is forward-filled through
    a daily aggregate, so no task has to hold the full history of a hot customer-product key.
    """
    day_keys = [*CUSTOMER_PRODUCT_KEYS, "day"]
    timeline = materialize(
        sales.unionByName(
            lookup_keys.withColumn("asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(*CUSTOMER_PRODUCT_KEYS, "invoice_ts")
        .agg(F.min("terms").alias("terms"), bool_or("asked").alias("asked"))
        .withColumn(
            "sale", when(col("terms").isNotNull(), struct("invoice_ts", "terms"))
        )
        .withColumn("day", truncate_to_day(col("invoice_ts")))
        .drop("terms")
    )
    prior_days = (
        Window.partitionBy(*CUSTOMER_PRODUCT_KEYS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sales = (
        timeline.groupBy(*day_keys)
        .agg(F.max("sale").alias("sale"), bool_or("asked").alias("asked"))
        .withColumn("sale", F.max("sale").over(prior_days))
        .filter("asked")
        .drop("asked")
    )
    intraday_window = Window.partitionBy(*day_keys).orderBy(
        asc_nulls_first("invoice_ts")
    )
    return (
        timeline.unionByName(prior_sales, allowMissingColumns=True)
        .withColumn("sale", F.max("sale").over(intraday_window))
        .filter("asked")
        .select(*CUSTOMER_PRODUCT_KEYS, "invoice_ts", "sale")
    )


def match_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of the product at or before the return.

    Returns with a null customer or product are dropped. Timestamp ties are broken by highest price,
    then lowest invoice number. Matching does not consume quantities, so one sale can match many returns.
    """
    join_keys = [*CUSTOMER_PRODUCT_KEYS, "invoice_ts"]
    returns = materialize(
        filter_not_null(returns, *CUSTOMER_PRODUCT_KEYS).select(
            *join_keys, "invoice_no", "quantity"
        )
    )
    sort_key = struct(
        (-col("unit_price")).alias("negated_price"),
        col("invoice_no").isNull().alias("unnumbered"),
        "invoice_no",
    )
    return_keys = returns.select(*CUSTOMER_PRODUCT_KEYS).distinct()
    sales = lookup_join(
        filter_not_null(lines, *CUSTOMER_PRODUCT_KEYS),
        return_keys,
        CUSTOMER_PRODUCT_KEYS,
        "semi",
    )
    matches = _get_latest_sales_as_of(
        sales.select(*join_keys, sort_key.alias("terms")), returns.select(*join_keys)
    ).select(
        *join_keys,
        col("sale.terms.invoice_no").alias("sale_invoice"),
        col("sale.invoice_ts").alias("sale_ts"),
        (-col("sale.terms.negated_price")).alias("sale_price"),
    )
    return lookup_join(returns, matches, join_keys).select(
        *CUSTOMER_PRODUCT_KEYS,
        col("invoice_no").alias("return_invoice"),
        col("invoice_ts").alias("return_ts"),
        col("quantity").alias("return_quantity"),
        "sale_invoice",
        "sale_ts",
        "sale_price",
    )
