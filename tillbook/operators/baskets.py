"""Group invoice lines into baskets (one product set per invoice), the input to all co-purchase analyses."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.joins import lookup_join, with_group_aggregates
from tillbook.operators.partitions import ensure_parallelism
from tillbook.sources.scratch import materialize, materialize_with_metrics, spill

LARGE_BASKET_THRESHOLD = 2_048
ITEM_COLUMNS = ["invoice_no", "product"]


def collect_products(items: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's distinct ``products`` into a sorted array. The caller must ensure groups are small."""
    return items.groupBy(*keys).agg(
        sort_array(collect_set("product")).alias("products")
    )


class Baskets:
    """Baskets built from cleaned invoice lines. Product IDs are assigned in descending order of line count.

    Baskets of all sizes are included, but only those of bounded size are stored in a single row:

    - ``ordinary`` has the ``invoice_no`` and ``products`` of each invoice with up to ``large_size`` lines.
    - ``large`` has one row per ``invoice_no`` and ``product`` for all other invoices, with the basket's ``size``.
    - ``numbers`` maps each ``product`` ID to its ``stock_code``.
    """

    def __init__(self, lines: DataFrame, large_size: int = LARGE_BASKET_THRESHOLD):
        self.large_size = large_size
        lines = spill(
            filter_not_null(lines, "invoice_no", "stock_code").select(
                "invoice_no", "stock_code"
            ),
            "items",
        )
        by_popularity = (
            lines.groupBy("stock_code").count().orderBy(desc("count"), "stock_code")
        )
        self.numbers = materialize(
            by_popularity.select(
                monotonically_increasing_id().alias("product"), "stock_code"
            )
        )
        large_invoices = (
            lines.groupBy("invoice_no")
            .count()
            .filter(col("count") > large_size)
            .select("invoice_no")
        )
        large_invoices, metrics = materialize_with_metrics(
            large_invoices, invoices=F.count("*")
        )
        self.large_count = metrics["invoices"]

        items = lookup_join(lines, self.numbers, ["stock_code"]).select(*ITEM_COLUMNS)
        self.large = items.withColumn("size", lit(0)).limit(0)
        if self.large_count:
            large_items = lookup_join(
                items, large_invoices, ["invoice_no"], "semi"
            ).distinct()
            self.large = with_group_aggregates(
                large_items, ["invoice_no"], size=F.count("*")
            )
            items = lookup_join(items, large_invoices, ["invoice_no"], "anti")
        self.ordinary = spill(collect_products(items, "invoice_no"), "baskets")

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self.ordinary.count() + self.large_count

    @cached_property
    def products(self) -> DataFrame:
        """One row per ``product``, with its ``stock_code`` and the number of ``baskets`` containing it."""
        items = self.ordinary.select(explode("products").alias("product")).union(
            self.large.select("product")
        )
        return materialize(
            items.groupBy("product")
            .agg(F.count("*").alias("baskets"))
            .join(self.numbers, "product")
        )

    def without_rare(self, min_baskets: int) -> tuple[DataFrame, DataFrame]:
        """Filter ``ordinary`` and ``large`` to product IDs up to the highest one in at least ``min_baskets`` baskets."""
        (max_id,) = (
            self.products.filter(col("baskets") >= min_baskets)
            .agg(F.max("product"))
            .first()
        )
        ordinary = self.ordinary.withColumn(
            "products", F.filter("products", lambda product: product <= max_id)
        )
        return ensure_parallelism(ordinary, "invoice_no"), self.large.filter(
            col("product") <= max_id
        )

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``code_<column>`` and ``baskets_<column>`` for each product ID column."""
        # A large lookup join rescans its input to detect hot keys, so materialize the pair counts first.
        df = materialize(df)
        for name in columns:
            column_mapping = {
                "product": name,
                "stock_code": f"code_{name}",
                "baskets": f"baskets_{name}",
            }
            df = lookup_join(
                df, self.products.withColumnsRenamed(column_mapping), [name]
            )
        return df
