"""Bootstrap resampling. Draws use seeded hashes, so they are reproducible under any row order or partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.functions.money import money_sum, ratio
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.partitions import ensure_parallelism
from tillbook.operators.ranking import with_position
from tillbook.sources.scratch import materialize, materialize_with_metrics

# The bucket count bounds the size of every window and unconditional broadcast used in sampling.
SAMPLE_BUCKETS = 65_536
# The probability of a Poisson(1) draw above this is less than 2^-64.
MAX_POISSON_DRAW = 20


def _sample_row_positions(bucketed_df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample a row uniformly for each ``draw_no``, returning its ``_bucket`` and zero-based offset (``_place``)."""
    buckets, metrics = materialize_with_metrics(
        bucketed_df.groupBy("_bucket")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "start", F.sum("size").over(Window.orderBy("_bucket")) - col("size")
        ),
        rows=F.sum("size"),
    )
    row_count = metrics["rows"] or 0
    positions = bucketed_df.sparkSession.range(1, min(n, row_count) + 1).select(
        col("id").cast("int").alias("draw_no"),
        pmod(xxhash64(lit(seed), "id"), lit(max(row_count, 1))).alias("place"),
    )
    # Bin positions at roughly the average bucket size to turn the range join into an equi-join.
    bin_size = row_count // SAMPLE_BUCKETS + 1
    bin_ids = expr(
        f"explode(sequence(start div {bin_size}, (start + size - 1) div {bin_size}))"
    )
    return (
        positions.withColumn("stretch", expr(f"place div {bin_size}"))
        .join(broadcast(buckets.withColumn("stretch", bin_ids)), "stretch")
        .filter("place >= start AND place < start + size")
        .select("draw_no", "_bucket", (col("place") - col("start")).alias("_place"))
    )


def bootstrap_sample(
    df: DataFrame, n: int = 200, seed: int = 0, bucket_by: Sequence[str] = ()
) -> DataFrame:
    """Sample exactly min(``n``, row count) rows uniformly with replacement, numbered by ``draw_no``.

    Rows are logically ordered by hash bucket and then by column values. Bucket sizes map each sampled
    position to its bucket, and only those buckets are shuffled and sorted. Pass a few columns that
    form a nearly unique key as ``bucket_by`` to avoid scanning the other columns twice.
    """
    bucketed_df = df.withColumn(
        "_bucket", pmod(xxhash64(*(bucket_by or df.columns)), lit(SAMPLE_BUCKETS))
    )
    draws = broadcast_if_small(_sample_row_positions(bucketed_df, n, seed))
    candidates = (
        bucketed_df.join(
            broadcast(draws.select("_bucket").distinct()), "_bucket", "semi"
        )
        .groupBy("_bucket", *df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    return (
        with_position(candidates, df.columns, ["_bucket"], amount="_copies")
        .join(draws, "_bucket")
        .filter("_place >= running_total - _copies AND _place < running_total")
        .select("draw_no", *df.columns)
    )


def _draw_poisson_weight(random_bits: Column) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) draw using the inverse CDF."""
    weight = F
    for count in range(MAX_POISSON_DRAW):
        tail_probability = sum(
            math.exp(-1) / math.factorial(k)
            for k in range(count + 1, MAX_POISSON_DRAW + 1)
        )
        weight = weight.when(
            random_bits < 2**63 - math.ceil(tail_probability * 2**64), count
        )
    return weight.otherwise(MAX_POISSON_DRAW)


def segment_spend_intervals(
    segments: DataFrame,
    confidence: float = 0.95,
    replicates: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Compute each segment's mean spend per customer, with a bootstrap confidence interval.

    Each customer gets an independent Poisson weight in every replicate. Exact sums per segment and
    replicate are aggregated map-side, so their shuffle size does not grow with the customer count.
    """
    customers = materialize(segments.select("segment", "customer_id", "monetary"))
    replicate_means = (
        ensure_parallelism(customers, "customer_id")
        .withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
        .withColumn("bits", xxhash64(lit(seed), "customer_id", "replicate"))
        .withColumn("weight", _draw_poisson_weight(col("bits")).cast("tinyint"))
        .groupBy("segment", "replicate")
        .agg(
            ratio(F.sum(col("weight") * col("monetary")), F.sum("weight")).alias("mean")
        )
    )
    tail = (1 - confidence) / 2
    bounds = replicate_means.groupBy("segment").agg(
        percentile("mean", [tail, 1 - tail]).alias("bounds")
    )
    observed_stats = customers.groupBy("segment").agg(
        F.count("*").alias("customers"),
        ratio(money_sum("monetary"), F.count("*")).alias("mean_monetary"),
        F.min("monetary").cast("double").alias("least"),
        F.max("monetary").cast("double").alias("most"),
    )
    lower, upper = (
        least(greatest(col("bounds")[index], "least"), "most") for index in (0, 1)
    )
    return observed_stats.join(bounds, "segment").select(
        "segment",
        "customers",
        "mean_monetary",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
    )
