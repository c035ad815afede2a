"""Connected components and PageRank centrality on the product co-purchase graph."""

import math
from contextlib import closing

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    xxhash64,
)

from tillbook.operators.baskets import ITEM_COLUMNS, Baskets
from tillbook.operators.co_purchases import PAIR, find_strong_pairs
from tillbook.operators.joins import lookup_join, with_group_aggregates
from tillbook.operators.partitions import task_count
from tillbook.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)

MAX_STEPS = 200


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm does not converge within its iteration limit."""


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of the node and all its neighbours, to each (``node``, ``neighbour``) row."""
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["node"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a`` < ``b``, map each non-root node ``b`` to its root ``a``, the smallest node in its component.

    Star contraction converges in few iterations even for long chains (Kiveris et al., 2014,
    "Connected Components in MapReduce and Beyond").
    """
    state = IterationState("components")
    fingerprint_exprs = {"edges": count("*"), "hash": bit_xor(xxhash64(*PAIR))}
    edges, previous_fingerprint = state.save(edges.select(*PAIR), **fingerprint_exprs)
    for _ in range(MAX_STEPS):
        symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter("neighbour > node")
            .select("neighbour", "smallest")
        )
        small_star = _with_min_neighbour(large_star.toDF("node", "neighbour")).select(
            col("smallest").alias("a"), explode(array("node", "neighbour")).alias("b")
        )
        edges, fingerprint = state.save(
            small_star.filter("a < b").distinct(), **fingerprint_exprs
        )
        if fingerprint == previous_fingerprint:
            return edges
        previous_fingerprint = fingerprint
    raise NotConvergedError(f"Components were still merging after {MAX_STEPS} steps")


def product_groups(
    baskets: Baskets, min_baskets: int = 3, jaccard_denominator: int = 10
) -> DataFrame:
    """Assign each product to a connected component, identified by the component's smallest stock code.

    Two products are linked if they share at least ``min_baskets`` baskets and the Jaccard similarity
    of their basket sets is at least 1 / ``jaccard_denominator``.
    """
    roots = connected_components(
        find_strong_pairs(baskets, min_baskets, jaccard_denominator)
    ).toDF("root", "product")
    members = baskets.numbers.join(roots, "product", "left").select(
        "stock_code", coalesce("root", "product").alias("root")
    )
    return with_group_aggregates(
        members, ["root"], group_code=F.min("stock_code"), group_size=count("*")
    ).drop("root")


class _CoPurchaseMatrix:
    """Matrix-free multiplication by the co-purchase count matrix.

    Values are summed per basket and the basket sums per product, so the cost is linear in the number of
    lines. Ordinary baskets stay cached and partitioned by invoice across calls; large ones span partitions.
    """

    def __init__(self, baskets: Baskets):
        partitioned = baskets.ordinary.repartition(
            task_count(baskets.ordinary), "invoice_no"
        )
        items = partitioned.select("invoice_no", explode("products").alias("product"))
        self._ordinary = items.sortWithinPartitions("invoice_no").persist()
        self._large = (
            materialize(baskets.large.select(*ITEM_COLUMNS))
            if baskets.large_count
            else None
        )

    def times(self, vector: DataFrame) -> DataFrame:
        """Return each product's ``inflow``: the summed ``value`` of all other products in each of its baskets."""
        basket_sum = F.sum("value").over(Window.partitionBy("invoice_no"))
        items = lookup_join(self._ordinary, vector, ["product"]).withColumn(
            "basket_sum", basket_sum
        )
        if self._large is not None:
            large_basket_items = lookup_join(self._large, vector, ["product"])
            large_basket_sums = large_basket_items.groupBy("invoice_no").agg(
                F.sum("value").alias("basket_sum")
            )
            items = items.unionByName(
                lookup_join(large_basket_items, large_basket_sums, ["invoice_no"])
            )
        return items.groupBy("product").agg(
            F.sum(col("basket_sum") - col("value")).alias("inflow")
        )

    def close(self) -> None:
        """Unpersist the cached baskets."""
        self._ordinary.unpersist()


def _page_rank(
    matrix: _CoPurchaseMatrix, products: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute PageRank as W * x by solving (W - damping * A) x = (1 - damping) / n.

    A holds the co-purchase counts and the diagonal matrix W their row sums. The system is symmetric, so
    conjugate gradients, preconditioned by W, need far fewer passes than power iteration. The inverse
    has no negative entries, so the largest relative residual bounds the relative error of every score.
    """
    weight, x, residual, direction, matvec = map(
        col, ("weight", "x", "residual", "direction", "image")
    )
    weights = matrix.times(products.select("product", lit(1.0).alias("value"))).toDF(
        "product", "weight"
    )
    weights, graph_metrics = materialize_with_metrics(
        weights.filter(weight > 0), size=count("*"), total=F.sum(weight)
    )
    teleport = (1 - damping) / max(graph_metrics["size"], 1)
    # The initial guess scores every product in proportion to its weight.
    initial_guess = lit(1 / (graph_metrics["total"] or 1.0))
    vectors = weights.withColumns(
        {
            "x": initial_guess,
            "residual": teleport - (1 - damping) * weight * initial_guess,
            "direction": lit(0.0),
        }
    )
    state = IterationState("centrality")
    previous_norm = math.inf
    for _ in range(MAX_STEPS):
        vectors, error = materialize_with_metrics(
            vectors, norm=F.sum(residual**2 / weight), worst=F.max(F.abs(residual))
        )
        if (error["worst"] or 0.0) <= tolerance * teleport:
            return vectors.select("product", (weight * x).alias("score"))
        vectors = vectors.withColumn(
            "direction", residual / weight + error["norm"] / previous_norm * direction
        )
        vectors = vectors.join(
            matrix.times(vectors.select("product", direction.alias("value"))), "product"
        )
        vectors = vectors.withColumn(
            "image", weight * direction - damping * col("inflow")
        ).drop("inflow")
        vectors, step_metrics = state.save(vectors, curvature=F.sum(direction * matvec))
        step_size = error["norm"] / step_metrics["curvature"]
        previous_norm = error["norm"]
        vectors = vectors.withColumns(
            {"x": x + step_size * direction, "residual": residual - step_size * matvec}
        )
    raise NotConvergedError(
        f"Centrality was not within {tolerance} after {MAX_STEPS} steps"
    )


def product_centrality(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return the PageRank ``score`` of every co-purchased product, with edges weighted by shared basket count."""
    with closing(_CoPurchaseMatrix(baskets)) as matrix:
        scores = _page_rank(matrix, baskets.numbers, damping, tolerance)
    return scores.join(baskets.numbers, "product").select("stock_code", "score")
