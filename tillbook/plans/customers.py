"""Customer analytics and segmentation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.jobs.incremental import upsert_segment_history
from tillbook.jobs.layout import stage_segments
from tillbook.operators import (
    customers,
    growth,
    rfm,
    sampling,
    segment_reports,
    sketches,
)
from tillbook.operators import segment_history as history
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans.inputs import DataFolder, output_store
from tillbook.schemas import SEGMENT_TABLE
from tillbook.sources.scratch import materialize_with_metrics


def rfm_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute RFM (recency, frequency, monetary) scores from historical sales and publish the segment table."""
    store = output_store(spark, out_dir)
    store.publish(stage_segments(store, DataFolder(spark, data_dir).segments))
    return cast_decimals_to_double(store.read(SEGMENT_TABLE))


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments per country, so that small markets get their own quintiles."""
    return cast_decimals_to_double(
        rfm.rfm_segments(DataFolder(spark, data_dir).history_lines, by=["country"])
    )


def rfm_with_live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segments over historical and live sales, flagging customers whose segment the live feed changes."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        rfm.rfm_with_live_lines(
            data.history_lines, clean_lines(data.live, keep=["batch_id"])
        )
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segments using approximate quantiles, without ranking customers."""
    return cast_decimals_to_double(
        rfm.approx_rfm_scores(DataFolder(spark, data_dir).history_lines)
    )


def rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quintile boundaries for recency, frequency and monetary value."""
    return cast_decimals_to_double(
        rfm.quintile_edges(DataFolder(spark, data_dir).history_lines)
    )


def customer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by order count and spend, with cumulative revenue share in descending spend order."""
    return cast_decimals_to_double(
        rfm.customer_ranks(DataFolder(spark, data_dir).history_lines)
    )


def segment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert customer segments into an SCD Type 2 table: closed months first, then the latest month."""
    store = output_store(spark, out_dir)
    monthly_df = history.monthly_segments(DataFolder(spark, data_dir).history_lines)
    monthly_df, metrics = materialize_with_metrics(
        monthly_df, latest=F.max("score_month")
    )
    is_latest = col("score_month") == metrics["latest"]
    upsert_segment_history(store, monthly_df.filter(~is_latest))
    return upsert_segment_history(store, monthly_df.filter(is_latest))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments across consecutive month ends."""
    return history.segment_transitions(
        history.monthly_segments(DataFolder(spark, data_dir).history_lines)
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, revenue share and median RFM metrics."""
    return cast_decimals_to_double(
        segment_reports.segment_profile(DataFolder(spark, data_dir).segments)
    )


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by segment, including guests and unscored customers."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        segment_reports.segment_monthly_revenue(data.lines, data.segments)
    )


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top ten products by revenue, with their lift."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        segment_reports.segment_top_products(data.history_lines, data.segments)
    )


def segment_spend_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return mean spend per customer in each segment, with a 95% bootstrap confidence interval."""
    return sampling.segment_spend_intervals(
        DataFolder(spark, data_dir).segments, seed=seed
    )


def win_back_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the at-risk customers with no purchases in the live feed, each with their top product by spend."""
    data = DataFolder(spark, data_dir)
    lapsed_df = segment_reports.win_back_list(
        data.history_lines, clean_lines(data.live), data.segments
    )
    return cast_decimals_to_double(
        output_store(spark, out_dir).write_snapshot("win_back_list", lapsed_df)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    return cast_decimals_to_double(
        customers.cohort_retention(DataFolder(spark, data_dir).history_lines)
    )


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, with their revenue."""
    return cast_decimals_to_double(
        growth.customer_growth(DataFolder(spark, data_dir).history_lines)
    )


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat customers' purchase interval statistics, flagging inactivity beyond their longest interval."""
    return customers.purchase_intervals(DataFolder(spark, data_dir).history_lines)


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily customer sketches and use them to estimate daily and rolling 91-day active customers."""
    sketches_df = sketches.daily_customer_sketches(DataFolder(spark, data_dir).lines)
    return sketches.active_customers(
        output_store(spark, out_dir).write_snapshot("customer_sketches", sketches_df)
    )
