"""Predict customer churn and spend over the horizon following a cutoff date.

Models are trained on historical customer snapshots and their outcomes, using no data after the
cutoff. With ``hold_out``, the cutoff is ``HORIZON_DAYS`` before the end of the history and actual
outcomes are returned with the predictions. Otherwise, the cutoff is the last day of the history.
"""

import logging
import math
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    exp,
    explode,
    least,
    lit,
    log1p,
    when,
)

from tillbook.functions.money import money_sum
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.columns import union_batches
from tillbook.operators.joins import join_group_summary
from tillbook.operators.revenue import daily_revenue
from tillbook.operators.trends import YEAR_OVER_YEAR_LAG_DAYS
from tillbook.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

HORIZON_DAYS = 90
# Cap on inactivity as a multiple of the customer's typical purchase interval. Longer inactivity adds no signal.
MAX_INACTIVITY_RATIO = 20.0
# Keeps the fit well defined with constant features or perfect separation.
RIDGE_PENALTY = 1e-3
# Pseudo-count for each label, so the model can be fitted even if a label is absent from the training data.
PRIOR_EXAMPLES = 0.01


def _build_features() -> dict[str, Column]:
    # The odds that a customer is still active decay exponentially with inactivity, so it is not log-transformed.
    inactive_days = col("silent_days")
    purchases = col("purchases")
    purchase_interval = (col("age_days") - inactive_days + HORIZON_DAYS / 3) / purchases
    return {
        "horizons_of_silence": inactive_days / HORIZON_DAYS,
        "gaps_of_silence": least(
            inactive_days / purchase_interval, lit(MAX_INACTIVITY_RATIO)
        ),
        "log_usual_gap": log1p(purchase_interval),
        "log_purchases": log1p(purchases),
        "log_recent_purchases": log1p("recent_purchases"),
        "same_season": col("days_back").isin(0, YEAR_OVER_YEAR_LAG_DAYS).cast("double"),
    }


class Snapshots:
    """Customer feature snapshots at the cutoff (``current``), and one horizon and one year earlier (``training``).

    A purchase is a day with valid invoice lines. The prior-year snapshot captures seasonality. A history shorter
    than two horizons is split in half instead, and the model scales second-half outcomes to a full horizon.
    """

    def __init__(self, lines: DataFrame, hold_out: bool):
        sale_date = col("sale_date")
        purchases = daily_revenue(
            filter_not_null(lines, "customer_id"), ["customer_id"]
        )
        purchase_days, date_range = materialize_with_metrics(
            purchases, first=F.min(sale_date), last=F.max(sale_date)
        )
        cutoff = (date_range["last"] or date.max) - timedelta(
            HORIZON_DAYS if hold_out else 0
        )
        self._watched_days = min(
            max((cutoff - (date_range["first"] or cutoff)).days // 2, 1), HORIZON_DAYS
        )
        days_ago = datediff(lit(cutoff), sale_date) - col("days_back")
        label_window_days = when(col("days_back") == 0, HORIZON_DAYS).otherwise(
            self._watched_days
        )
        is_past = days_ago >= 0
        is_recent = days_ago.between(0, HORIZON_DAYS - 1)
        in_label_window = days_ago.between(-label_window_days, -1)
        snapshots, counts = materialize_with_metrics(
            purchase_days.withColumn(
                "days_back",
                explode(lit([0, self._watched_days, YEAR_OVER_YEAR_LAG_DAYS])),
            )
            .groupBy("customer_id", "days_back")
            .agg(
                F.min(when(is_past, days_ago)).alias("silent_days"),
                F.max(days_ago).alias("age_days"),
                count_if(is_past).alias("purchases"),
                count_if(is_recent).alias("recent_purchases"),
                count_if(in_label_window).alias("coming_purchases"),
                money_sum(when(is_past, col("revenue")))
                .cast("double")
                .alias("revenue"),
                money_sum(when(is_recent, col("revenue"))).alias("past_revenue"),
                money_sum(when(in_label_window, col("revenue"))).alias(
                    "actual_revenue"
                ),
            )
            .filter("purchases > 0")
            .withColumns(
                {**_build_features(), "churned": col("coming_purchases") == 0}
            ),
            examples=count_if(col("days_back") > 0),
        )
        self.current = snapshots.filter("days_back = 0").withColumn("offset", lit(0.0))
        self.training = snapshots.filter("days_back > 0")
        if self._watched_days < HORIZON_DAYS:
            log.warning(
                "Short history: learning from %d examples of %d days",
                counts["examples"],
                self._watched_days,
            )

    def fit(self, family: str, label_column: str) -> PipelineModel:
        """Fit a generalized linear model that predicts ``label_column`` over a full horizon."""
        # Exposure offset: purchases scale with the label window length, and the odds of no purchase scale inversely.
        offset = math.log(self._watched_days / HORIZON_DAYS) * (
            -1 if family == "binomial" else 1
        )
        features = list(_build_features())
        observed = self.training.selectExpr(
            *features, f"double({label_column}) AS label", "1D AS weight"
        )
        prior = observed.sparkSession.range(2).selectExpr(
            "double(id) AS label", f"{PRIOR_EXAMPLES}D AS weight"
        )
        examples = union_batches(
            observed.withColumn("offset", lit(offset)), prior
        ).fillna(0.0)
        regression = GeneralizedLinearRegression(
            family=family,
            regParam=RIDGE_PENALTY,
            weightCol="weight",
            offsetCol="offset",
        )
        return Pipeline(
            stages=[
                VectorAssembler(inputCols=features, outputCol="features"),
                regression,
            ]
        ).fit(examples)


def churn_prediction(
    lines: DataFrame, model_path: str, hold_out: bool = True
) -> DataFrame:
    """Predict each customer's probability of making no purchase within the horizon.

    The model is saved to ``model_path``, which must not already exist, and reloaded for scoring.
    """
    snapshots = Snapshots(lines, hold_out)
    snapshots.fit("binomial", "churned").save(model_path)
    scored = PipelineModel.load(model_path).transform(snapshots.current)
    result = scored.select(
        "customer_id",
        "silent_days",
        "churned",
        col("prediction").alias("churn_probability"),
    )
    return result if hold_out else result.drop("churned")


def spend_forecast(lines: DataFrame, hold_out: bool = True) -> DataFrame:
    """Return each customer's predicted spend over the horizon and their spend over the preceding horizon.

    The prediction is the expected number of purchases times the expected purchase value.
    """
    snapshots = Snapshots(lines, hold_out)
    scored = snapshots.fit("poisson", "coming_purchases").transform(snapshots.current)
    predicted_revenue = (col("prediction") * col("purchase_value")).alias(
        "predicted_revenue"
    )
    result = with_purchase_value(scored).select(
        "customer_id", "past_revenue", "actual_revenue", predicted_revenue
    )
    return result if hold_out else result.drop("actual_revenue")


def with_purchase_value(customers: DataFrame) -> DataFrame:
    """Add ``purchase_value``: revenue per purchase, smoothed with one pseudo-purchase at the global geometric mean."""
    geometric_mean = customers.agg(
        exp(avg(F.log(col("revenue") / col("purchases")))).alias("_typical")
    )
    smoothed_value = (col("revenue") + col("_typical")) / (col("purchases") + 1)
    return (
        join_group_summary(customers, geometric_mean)
        .withColumn("purchase_value", smoothed_value)
        .drop("_typical")
    )
