"""Recommend products by applying basket association rules to each customer's purchase history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from tillbook.operators.baskets import Baskets
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.co_purchases import PAIR, count_co_purchases
from tillbook.operators.columns import union_batches
from tillbook.operators.joins import lookup_join
from tillbook.operators.partitions import ensure_parallelism
from tillbook.operators.ranking import top_rows, with_position
from tillbook.sources.scratch import materialize_with_metrics, spill

# Smoothing term added to each product's basket count to lower the confidence of rules for rare products.
PRIOR_BASKETS = 10
# Integer votes sum to the same total in any order, which keeps tie-breaking deterministic.
VOTES_PER_CONFIDENCE = 10_000
POSITIONS_PER_ROW = 1_000


def association_rules(
    lines: DataFrame, min_baskets: int = 5, min_confidence: float = 0.15
) -> DataFrame:
    """Return association rules with antecedent ``stock_code``, consequent ``suggested`` and their ``confidence``."""
    baskets = Baskets(lines)
    rule_structs = [
        struct(
            col(f"code_{antecedent}").alias("stock_code"),
            col(f"code_{consequent}").alias("suggested"),
            (col("baskets") / (col(f"baskets_{antecedent}") + PRIOR_BASKETS)).alias(
                "confidence"
            ),
        )
        for antecedent, consequent in (PAIR, PAIR[::-1])
    ]
    pairs = baskets.describe(count_co_purchases(baskets, min_baskets), *PAIR)
    return pairs.select(inline(array(*rule_structs))).filter(
        col("confidence") >= min_confidence
    )


def _generate_votes(
    purchases: DataFrame, rules: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Expand each purchase into a vote row per suggested ``position``, plus a row flagging its product as ``owned``."""
    suggestions = lookup_join(
        rules, popularity.withColumnRenamed("stock_code", "suggested"), ["suggested"]
    )
    suggestions = suggestions.withColumn(
        "votes", floor(col("confidence") * VOTES_PER_CONFIDENCE)
    )
    # The collected arrays are bounded: a product has at most (mean size of its baskets / minimum confidence) rules.
    votes_by_product = (
        union_batches(suggestions, popularity.withColumn("owned", lit(True)))
        .groupBy("stock_code")
        .agg(collect_list(struct("position", "votes", "owned")).alias("effects"))
    )
    return (
        lookup_join(
            ensure_parallelism(purchases, "customer_id"),
            votes_by_product,
            ["stock_code"],
        )
        .select("customer_id", "count", inline("effects"))
        .withColumn("votes", col("votes") * col("count"))
    )


def _get_popular_candidates(
    purchases: DataFrame, k: int, num_products: int
) -> DataFrame:
    """Return the top (products purchased + ``k``) positions per customer, enough to include ``k`` unpurchased ones."""
    limits = purchases.groupBy("customer_id").agg(
        least(count("*") + k, lit(num_products)).alias("reach")
    )
    chunks = limits.withColumn(
        "start", explode(sequence(lit(1), "reach", lit(POSITIONS_PER_ROW)))
    )
    chunk_end = least(col("start") + POSITIONS_PER_ROW - 1, "reach")
    return chunks.select(
        "customer_id", explode(sequence("start", chunk_end)).alias("position")
    )


def recommend(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unpurchased products for each customer, or all of them if fewer remain.

    Each invoice line votes for the products suggested by its association rules. Products with equal
    or no votes are ordered by ``position``, their popularity rank by number of customers.
    """
    lines = filter_not_null(lines, "customer_id", "stock_code")
    # Partition by customer so votes are aggregated before the shuffle. Rebalancing splits skewed partitions.
    purchases = spill(
        lines.groupBy("customer_id", "stock_code")
        .count()
        .hint("rebalance", "customer_id"),
        "bought",
    )
    buyer_counts = purchases.groupBy("stock_code").agg(count("*").alias("buyers"))
    popularity, metrics = materialize_with_metrics(
        with_position(buyer_counts, [desc("buyers"), "stock_code"]).select(
            "stock_code", "position"
        ),
        size=count("*"),
    )
    votes = _generate_votes(purchases, association_rules(lines), popularity)
    candidates = (
        union_batches(votes, _get_popular_candidates(purchases, k, metrics["size"]))
        .groupBy("customer_id", "position")
        .agg(F.sum("votes").alias("votes"), F.max("owned").alias("owned"))
        .filter("owned IS NULL")
    )
    top_candidates = top_rows(
        candidates, [desc_nulls_last("votes"), "position"], k, ["customer_id"]
    )
    return lookup_join(top_candidates, popularity, ["position"]).select(
        "customer_id", "rank_no", "stock_code"
    )


def drop_last_days(lines: DataFrame, days: int) -> DataFrame:
    """Drop the last ``days`` days of sales so they can be used as a holdout set."""
    (cutoff,) = lines.agg(date_sub(F.max("sale_date"), days)).first()
    return lines.filter(col("sale_date") <= cutoff)
