"""What sells: a catalogue derived from the lines, and products ranked by revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import money_sum, ratio
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.ranking import top_rows, with_position


def product_catalog(lines: DataFrame) -> DataFrame:
    """One record per product, with the name on most of its lines and its highest price at the last sale."""
    # Grouping by price first keeps the pass over the lines a hash aggregation.
    prices = (
        filter_not_null(lines, "stock_code")
        .groupBy("stock_code", "description", "unit_price")
        .agg(
            count("*").alias("line_count"),
            F.min("invoice_ts").alias("first_sale"),
            F.max("invoice_ts").alias("last_sale"),
            F.sum("quantity").alias("units"),
        )
    )
    names = prices.groupBy("stock_code", "description").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_sale").alias("first_sale"),
        F.max(struct("last_sale", "unit_price")).alias("latest"),
        F.sum("units").alias("units"),
        money_sum(col("units") * col("unit_price")).alias("revenue"),
    )
    popularity = when(
        col("description").isNotNull(), struct(-col("line_count"), "description")
    )
    return names.groupBy("stock_code").agg(
        F.min(popularity)["description"].alias("description"),
        count("description").alias("name_count"),
        F.min("first_sale").alias("first_sale"),
        F.max("latest")["last_sale"].alias("last_sale"),
        F.max("latest")["unit_price"].alias("latest_price"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    )


def top_products_by_country(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best products of every country and month, with their share of all its products' revenue."""
    market = ["country", "sale_month"]
    products = (
        filter_not_null(lines, "country", "stock_code")
        .groupBy(
            "country",
            truncate_to_month(col("sale_date")).alias("sale_month"),
            "stock_code",
        )
        .agg(money_sum("line_total").alias("revenue"))
    )
    totals = products.groupBy(*market).agg(money_sum("revenue").alias("total"))
    return (
        top_rows(products, [desc("revenue"), "stock_code"], k, market)
        .join(totals, market)
        .withColumn("revenue_share", ratio(col("revenue"), col("total")))
        .select(*market, "rank_no", "stock_code", "revenue", "revenue_share")
    )


def product_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """All products by falling revenue, classed by the share that the products ahead of them hold."""
    products = (
        filter_not_null(lines, "stock_code")
        .groupBy("stock_code")
        .agg(money_sum("line_total").alias("revenue"))
    )
    ahead = (col("running_total") - col("revenue")) * 100
    total = col("grand_total")
    return with_position(
        products, [desc("revenue"), "stock_code"], amount="revenue"
    ).select(
        "stock_code",
        "revenue",
        col("position").alias("rank_no"),
        ratio(col("running_total"), total).alias("running_share"),
        when(ahead < total * a_percent, "A")
        .when(ahead < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
