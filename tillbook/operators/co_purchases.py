"""Exact co-purchase counts for product pairs and frequent itemsets.

Co-purchases are aggregated map-side, so only per-pair totals are shuffled. A large basket is expanded
into pairs only if its products appear in enough other large baskets for those pairs to possibly be
in the result. In that case it is processed in chunks of bounded size.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.baskets import ITEM_COLUMNS, Baskets, collect_products
from tillbook.operators.columns import union_batches
from tillbook.operators.joins import broadcast_if_small, lookup_join
from tillbook.operators.partitions import repartition_without_coalescing
from tillbook.operators.ranking import top_rows
from tillbook.sources.scratch import materialize, materialize_with_metrics, spill

PAIR = ["a", "b"]


def _pairs_within_chunks(
    chunks: DataFrame, reach: DataFrame | None = None
) -> DataFrame:
    # Use an outer explode so Spark does not recompute the arrays to check whether they are empty.
    exploded = chunks.select(
        "products", posexplode_outer("products").alias("place", "a")
    )
    partner = explode(F.slice("products", col("place") + 2, size("products"))).alias(
        "b"
    )
    if reach is None:
        return exploded.select("a", partner)
    return (
        lookup_join(exploded, reach, ["a"])
        .select("a", "reach", partner)
        .filter("b <= reach")
        .select(*PAIR)
    )


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    other_chunks = chunks.withColumnsRenamed(
        {"piece": "other_piece", "products": "others"}
    )
    chunk_pairs = repartition_without_coalescing(
        chunks.join(other_chunks, "invoice_no").filter("piece < other_piece"),
        "invoice_no",
        "piece",
        "other_piece",
    )
    pairs = chunk_pairs.select(explode("products").alias("x"), "others").select(
        "x", explode("others").alias("y")
    )
    return pairs.select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))


def _count_pairs(
    baskets: Baskets, ordinary: DataFrame, large: DataFrame, reach: DataFrame | None
) -> DataFrame:
    pairs = _pairs_within_chunks(ordinary, reach)
    # Even a union with an empty DataFrame makes Spark materialize each pair as a row before aggregating.
    if baskets.large_count:
        chunk_id = pmod(xxhash64("product"), ceil(col("size") / baskets.large_size))
        chunks = collect_products(
            large.withColumn("piece", chunk_id), "invoice_no", "piece"
        )
        pairs = union_batches(
            pairs, _pairs_within_chunks(chunks), _pairs_across_chunks(chunks)
        )
    return pairs.groupBy(*PAIR).agg(count("*").alias("baskets"))


def _match_deferred_baskets(
    pairs: DataFrame,
    deferred: DataFrame,
    items: DataFrame,
    product_col: str,
    partner_col: str,
) -> DataFrame:
    """Return a row per pair and basket that was deferred for ``product_col`` and contains ``partner_col`` in ``items``."""
    deferred_invoices = deferred.groupBy(col("product").alias(product_col)).agg(
        collect_list("invoice_no").alias("invoices")
    )
    candidates = lookup_join(pairs, deferred_invoices, [product_col]).select(
        *PAIR,
        explode("invoices").alias("invoice_no"),
        col(partner_col).alias("product"),
    )
    return lookup_join(
        candidates, items.select(*ITEM_COLUMNS), ITEM_COLUMNS, "semi"
    ).select(*PAIR, lit(1).alias("baskets"))


def _count_pruned_co_purchases(
    baskets: Baskets, min_baskets: int, reach: DataFrame | None = None
) -> DataFrame:
    """Count pairs like ``count_co_purchases``, but possibly undercount those where ``b`` exceeds the ``reach`` of ``a``.

    For each product, its top ``min_baskets`` - 1 oversized baskets by size are deferred. A qualifying pair
    shares more baskets than that, so the smallest one still generates it as a candidate. Deferred baskets
    are then checked only for the candidate pairs (prefix filtering; Chaudhuri et al., 2006).
    """
    ordinary, large = baskets.without_rare(min_baskets)
    oversized = large.filter(col("size") > baskets.large_size)
    if not baskets.large_count or oversized.isEmpty():
        return _count_pairs(baskets, ordinary, large, reach).filter(
            col("baskets") >= min_baskets
        )

    deferred = materialize(
        top_rows(
            oversized, [desc("size"), "invoice_no"], min_baskets - 1, ["product"]
        ).select(*ITEM_COLUMNS)
    )
    prefix_items = lookup_join(large, deferred, ITEM_COLUMNS, "anti")
    candidates = spill(_count_pairs(baskets, ordinary, prefix_items, reach), "pairs")
    return (
        union_batches(
            candidates,
            _match_deferred_baskets(candidates, deferred, oversized, "a", "b"),
            _match_deferred_baskets(candidates, deferred, prefix_items, "b", "a"),
        )
        .groupBy(*PAIR)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def count_co_purchases(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return exact ``baskets`` counts for all product pairs ``a`` < ``b`` sharing at least ``min_baskets`` baskets."""
    return _count_pruned_co_purchases(baskets, min_baskets)


def _compute_partner_bounds(products: DataFrame, max_ratio: int) -> DataFrame:
    """Compute ``reach`` for each product ``a``: the highest product ID in at least 1 / ``max_ratio`` as many baskets."""
    scaled = products.select((col("baskets") * max_ratio).alias("baskets"), "product")
    # The unpartitioned window is small: at most two rows per distinct count, and n lines give under sqrt(2 n) counts.
    counts = (
        union_batches(scaled, products.select("baskets"))
        .groupBy("baskets")
        .agg(F.max("product").alias("last"))
    )
    bounds = counts.select(
        "baskets", F.max("last").over(Window.orderBy(desc("baskets"))).alias("reach")
    )
    return products.join(broadcast(bounds), "baskets").select(
        col("product").alias("a"), "reach"
    )


def find_strong_pairs(baskets: Baskets, min_baskets: int, max_ratio: int) -> DataFrame:
    """Return exactly the ``count_co_purchases`` pairs with a Jaccard similarity of at least 1 / ``max_ratio``.

    The basket counts of such a pair differ by at most a factor of ``max_ratio``. This allows pruning pairs of
    a best seller and a rarely sold product, which account for most distinct pairs.
    """
    union_size = col("baskets_a") + col("baskets_b") - col("baskets")
    pairs = baskets.describe(
        _count_pruned_co_purchases(
            baskets, min_baskets, _compute_partner_bounds(baskets.products, max_ratio)
        ),
        *PAIR,
    )
    return pairs.filter(col("baskets") * max_ratio >= union_size)


def product_pairs(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Return pairs (``code_a`` < ``code_b``) in at least ``min_baskets`` baskets, with both confidences and lift."""
    sides = [
        struct(
            col(f"code_{side}").alias("code"), col(f"baskets_{side}").alias("baskets")
        )
        for side in PAIR
    ]
    first = least(*sides)
    second = greatest(*sides)
    pair_count = col("baskets")
    return baskets.describe(count_co_purchases(baskets, min_baskets), *PAIR).select(
        first["code"].alias("code_a"),
        second["code"].alias("code_b"),
        pair_count,
        (pair_count / first["baskets"]).alias("confidence_ab"),
        (pair_count / second["baskets"]).alias("confidence_ba"),
        (pair_count / first["baskets"] * baskets.count / second["baskets"]).alias(
            "lift"
        ),
    )


def _extend_itemsets(itemsets: DataFrame, partners: DataFrame) -> DataFrame:
    """Extend each itemset with each product in ``rest``, then prune ``rest`` to that product's frequent partners."""
    extended = itemsets.withColumn("product", explode_outer("rest")).filter(
        "product IS NOT NULL"
    )
    return extended.join(partners, "product", "left").select(
        concat("members", array("product")).alias("members"),
        when(size("rest") > 1, array_intersect("rest", "partners")).alias("rest"),
        "baskets",
    )


def _mine_larger_itemsets(
    baskets: Baskets, pairs: DataFrame, min_count: int
) -> list[DataFrame]:
    """Return the ``members`` and ``baskets`` of frequent itemsets of size three and up, one DataFrame per size."""
    # At most (mean basket size / support) products can be frequent, which bounds the size of these arrays.
    partners = broadcast_if_small(
        pairs.groupBy(col("a").alias("product")).agg(
            collect_list("b").alias("partners")
        )
    )
    ordinary, large = baskets.without_rare(min_count)
    paired_products = pairs.select(explode(array(*PAIR)).alias("product"))
    empty_itemsets = ordinary.unionByName(
        collect_products(large.join(paired_products, "product", "semi"), "invoice_no")
    ).select(
        array().cast("array<bigint>").alias("members"),
        col("products").alias("rest"),
        lit(1).alias("baskets"),
    )
    itemsets = _extend_itemsets(_extend_itemsets(empty_itemsets, partners), partners)
    results = []
    support_count = F.sum("baskets").alias("baskets")
    while True:
        candidates = materialize(
            _extend_itemsets(itemsets, partners)
            .groupBy("members", "rest")
            .agg(support_count)
        )
        counts = candidates.groupBy("members").agg(
            support_count, F.max(size("rest")).alias("options")
        )
        frequent, metrics = materialize_with_metrics(
            counts.filter(col("baskets") >= min_count), options=F.max("options")
        )
        results.append(frequent.drop("options"))
        if (metrics["options"] or 0) < 1:
            return results
        itemsets = lookup_join(
            candidates, frequent.select("members"), ["members"], "semi"
        )


def frequent_product_sets(
    baskets: Baskets, min_support: Fraction = Fraction(1, 200), min_baskets: int = 10
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_support`` and ``min_baskets``.

    Each pass extends itemsets by one product, which must form a frequent pair with every existing member.
    Baskets with the same itemset and remaining candidates are aggregated into one row with a count.
    """
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    pairs = materialize(count_co_purchases(baskets, min_count))
    pair_itemsets = pairs.select(array(*PAIR).alias("members"), "baskets")
    itemsets = union_batches(
        pair_itemsets, *_mine_larger_itemsets(baskets, pairs, min_count)
    )
    return (
        baskets.describe(itemsets.withColumn("member", explode("members")), "member")
        .groupBy("members", "baskets")
        .agg(sort_array(collect_list("code_member")).alias("stock_codes"))
        .select("stock_codes", size("members").alias("set_size"), "baskets")
        .withColumn("support", col("baskets") / baskets.count)
    )
