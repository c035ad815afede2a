"""Score customers on recency, frequency and monetary value (RFM) and assign their segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from tillbook.functions.dates import elapsed_days, shift_timestamp
from tillbook.functions.money import money_sum, ratio
from tillbook.functions.segments import assign_segment, rfm_code
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.joins import join_group_summary, with_group_aggregates
from tillbook.operators.partitions import (
    aggregate_in_bounded_partitions,
    has_many_groups,
)
from tillbook.operators.ranking import exact_quantiles, ordinal_rank, with_position
from tillbook.operators.scoring import ScoreSpec, quantile_scores
from tillbook.schemas import SEGMENTS_SCHEMA
from tillbook.sources.scratch import materialize

BINS = 5
METRICS = ("recency", "frequency", "monetary")
SCORE_SPECS = (
    ScoreSpec("recency", "r_score", reverse=True),
    ScoreSpec("frequency", "f_score", tie_break="customer_id"),
    ScoreSpec("monetary", "m_score", tie_break="customer_id"),
)


def analysis_instant(lines: DataFrame) -> DataFrame:
    """Return one row with the reference timestamp for recency: one day after the latest customer purchase."""
    return filter_not_null(lines, "customer_id").agg(
        shift_timestamp(F.max("invoice_ts"), days=1).alias("analysis_instant")
    )


def customer_orders(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate lines per customer and invoice. Lines with a null invoice count toward spend but not frequency.

    Pre-aggregating by order avoids skew by spreading a large customer's lines across the cluster.
    """
    return (
        filter_not_null(lines, "customer_id")
        .groupBy(*by, "customer_id", "invoice_no")
        .agg(
            F.max("invoice_ts").alias("last_purchase"),
            money_sum("line_total").alias("monetary"),
        )
        .withColumn("frequency", col("invoice_no").isNotNull().cast("bigint"))
    )


def live_orders(live_lines: DataFrame) -> DataFrame:
    """Compute ``customer_orders`` per batch, because the live feed's invoice numbers restart in every batch."""
    return customer_orders(live_lines, ["batch_id"])


def combine_totals(partial_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate orders, or any other partial totals, into one row per customer."""
    return partial_totals.groupBy(*by, "customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        money_sum("monetary").alias("monetary"),
    )


def customer_totals(
    lines: DataFrame, by: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Compute each identified customer's ``last_purchase``, distinct invoice count and total spend.

    With ``bounded``, an extra pass estimates the order count; if it is high, orders are aggregated in
    partitions of bounded size.
    """
    customer_lines = filter_not_null(lines, "customer_id")
    order_keys = [*by, "customer_id", "invoice_no"]
    if bounded and has_many_groups(customer_lines, order_keys):
        return combine_totals(
            aggregate_in_bounded_partitions(
                customer_lines, order_keys, lambda df: customer_orders(df, by)
            ),
            by,
        )
    return combine_totals(customer_orders(lines, by), by)


def with_recency(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``recency``: 1 plus the whole days between a customer's last purchase and the latest in their group."""
    with_latest = with_group_aggregates(totals, by, _latest=F.max("last_purchase"))
    return with_latest.withColumn(
        "recency", elapsed_days(col("last_purchase"), col("_latest")) + 1
    ).drop("_latest")


def customer_metrics(lines: DataFrame) -> DataFrame:
    """Compute each identified customer's recency, frequency and monetary value."""
    return with_recency(customer_totals(lines)).select("customer_id", *METRICS)


def customer_recency(lines: DataFrame) -> DataFrame:
    """Compute each identified customer's recency."""
    last_purchases = (
        filter_not_null(lines, "customer_id")
        .groupBy("customer_id")
        .agg(F.max("invoice_ts").alias("last_purchase"))
    )
    return with_recency(last_purchases).select("customer_id", "recency")


def customer_frequency(lines: DataFrame) -> DataFrame:
    """Compute each identified customer's exact distinct invoice count."""
    return customer_totals(lines).select("customer_id", "frequency")


def customer_monetary(lines: DataFrame) -> DataFrame:
    """Compute each identified customer's total spend."""
    return (
        filter_not_null(lines, "customer_id")
        .groupBy("customer_id")
        .agg(money_sum("line_total").alias("monetary"))
    )


def _with_segment_labels(scored_df: DataFrame) -> DataFrame:
    scores = [col(spec.score) for spec in SCORE_SPECS]
    return scored_df.withColumns(
        {"rfm_code": rfm_code(*scores), "segment": assign_segment(*scores)}
    )


def score_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the segment table from customer totals, scoring each ``by`` group independently."""
    return _with_segment_labels(
        quantile_scores(with_recency(totals, by), SCORE_SPECS, BINS, by)
    ).select(*by, *SEGMENTS_SCHEMA.names)


def rfm_segments(
    lines: DataFrame, by: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Return RFM scores and a segment for each identified customer, overall or within each ``by`` group.

    Each score is the customer's quintile. Equal recencies get the same score; ties in frequency and
    spend are broken by customer ID as a string. ``bounded`` is passed to ``customer_totals``.
    """
    return score_totals(
        customer_totals(filter_not_null(lines, "customer_id", *by), by, bounded), by
    )


def rfm_with_live_lines(history_lines: DataFrame, live_lines: DataFrame) -> DataFrame:
    """Compute segments over historical and live lines, and compare them with the history-only segments."""
    history_totals = materialize(customer_totals(history_lines))
    combined_totals = combine_totals(
        history_totals.unionByName(
            live_orders(live_lines).select(*history_totals.columns)
        )
    )
    history_segments = score_totals(history_totals).select(
        "customer_id", col("segment").alias("history_segment")
    )
    return (
        score_totals(combined_totals)
        .select("customer_id", *METRICS, "rfm_code", "segment")
        .join(history_segments, "customer_id", "left")
        .withColumn("moved", ~col("segment").eqNullSafe(col("history_segment")))
    )


def approx_rfm_scores(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Assign segments using approximate quantiles, which avoids a sort. Equal values always get the same score.

    The relative rank error of each cut point is about 1 / ``accuracy``.
    """
    metrics = customer_metrics(lines)
    quantiles = [index / BINS for index in range(1, BINS)]
    values = {spec: col(spec.column).cast("double") for spec in SCORE_SPECS}
    cut_points = metrics.agg(
        *[
            percentile_approx(values[spec], quantiles, accuracy).alias(spec.cuts)
            for spec in SCORE_SPECS
        ]
    )
    scores = {spec.score: spec.score_of(values[spec], BINS) for spec in SCORE_SPECS}
    return _with_segment_labels(
        join_group_summary(metrics, cut_points).withColumns(scores)
    ).select("customer_id", *METRICS, *scores, "segment")


def quintile_edges(lines: DataFrame) -> DataFrame:
    """Return the six quintile edges of each metric, from minimum to maximum."""
    return exact_quantiles(customer_metrics(lines), METRICS, BINS)


def customer_ranks(lines: DataFrame) -> DataFrame:
    """Rank customers by frequency and by spend, both ascending.

    ``top_share`` is the cumulative share of spend from the customer and everyone with a higher spend rank.
    """
    frequency_ranks = ordinal_rank(
        customer_totals(lines).drop("last_purchase"),
        "frequency",
        "customer_id",
        "frequency_rank",
    )
    spend_at_or_above = col("grand_total") - col("running_total") + col("monetary")
    return with_position(
        frequency_ranks, ["monetary", "customer_id"], amount="monetary"
    ).select(
        "customer_id",
        "frequency",
        "monetary",
        "frequency_rank",
        col("position").alias("monetary_rank"),
        ratio(spend_at_or_above, col("grand_total")).alias("top_share"),
    )
