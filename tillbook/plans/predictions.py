"""Queries that fit a model on the sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.predictions import new_churn_model_path
from tillbook.models import activity, clusters, forecasting, lifetime, recommendations
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.operators.rfm import customer_metrics
from tillbook.plans.inputs import DataFolder, output_store


def customer_clusters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Group customers into six clusters by recency, frequency and monetary value."""
    metrics = customer_metrics(DataFolder(spark, data_dir).history_lines)
    return cast_decimals_to_double(clusters.customer_clusters(metrics, seed=seed))


def churn_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a 90-day churn model, then backtest it on the end of the sales history."""
    model_path = new_churn_model_path(output_store(spark, out_dir))
    return activity.churn_prediction(
        DataFolder(spark, data_dir).history_lines, model_path
    )


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual spend per customer for the last 90 days of the sales history."""
    return cast_decimals_to_double(
        activity.spend_forecast(DataFolder(spark, data_dir).history_lines)
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's probability of being active and their remaining lifetime value."""
    return lifetime.customer_lifetime_value(DataFolder(spark, data_dir).history_lines)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per country for the last four weeks of the sales history."""
    return forecasting.revenue_forecast(DataFolder(spark, data_dir).history_lines)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual weekly units per product for the last four weeks of the sales history."""
    return forecasting.demand_forecast(DataFolder(spark, data_dir).history_lines)


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out_days: int = 90
) -> DataFrame:
    """Recommend ten unpurchased products per customer, excluding the last ``held_out_days`` days from training."""
    lines = filter_not_null(
        DataFolder(spark, data_dir).history_lines, "customer_id", "stock_code"
    )
    return recommendations.recommend(
        recommendations.drop_last_days(lines, held_out_days)
    )
