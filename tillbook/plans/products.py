"""Product analytics and market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import pricing
from tillbook.operators import co_purchases, product_graph, products, returns, sketches
from tillbook.operators.baskets import Baskets
from tillbook.operators.cleaning import union_with_live
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans.inputs import DataFolder, output_store


def _load_history_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets(DataFolder(spark, data_dir).history_lines)


def product_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one record per product, with its most frequent description and latest price."""
    catalog = products.product_catalog(DataFolder(spark, data_dir).lines)
    return cast_decimals_to_double(
        output_store(spark, out_dir).write_snapshot("product_catalog", catalog)
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per country and month."""
    return cast_decimals_to_double(
        products.top_products_by_country(DataFolder(spark, data_dir).lines)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return cast_decimals_to_double(
        products.product_abc_classes(DataFolder(spark, data_dir).lines)
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates to find products whose revenue is overstated because cleaning drops returns."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        returns.product_return_rates(union_with_live(data.history, data.live))
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top products by line count, with memory use independent of catalog size."""
    return sketches.best_sellers(DataFolder(spark, data_dir).lines)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return pricing.price_elasticity(DataFolder(spark, data_dir).history_lines)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift, for cross-selling."""
    return co_purchases.product_pairs(_load_history_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets as candidates for product bundles."""
    return co_purchases.frequent_product_sets(_load_history_baskets(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components over strong co-purchase edges, since the data has no categories."""
    return product_graph.product_groups(_load_history_baskets(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph to identify anchor products."""
    return product_graph.product_centrality(_load_history_baskets(spark, data_dir))
