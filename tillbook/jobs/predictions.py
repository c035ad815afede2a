"""Fit a model on the full history and store its predictions for the following period."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.jobs.stages import stage
from tillbook.models import activity, forecasting, lifetime, recommendations
from tillbook.sources.folders import Folder
from tillbook.sources.store import Store


def new_churn_model_path(store: Store) -> str:
    """Return a new path for the next churn model, preserving earlier versions."""
    return Folder(store.spark, store.path).new_subfolder("churn_model").path


# Prediction functions keyed by output table name.
MODELS: dict[str, Callable[[Store, DataFrame], DataFrame]] = {
    "churn": lambda store, lines: activity.churn_prediction(
        lines, new_churn_model_path(store), hold_out=False
    ),
    "spend_forecast": lambda _, lines: activity.spend_forecast(lines, hold_out=False),
    "lifetime_value": lambda _, lines: lifetime.customer_lifetime_value(lines),
    "revenue_forecast": lambda _, lines: forecasting.revenue_forecast(
        lines, hold_out=False
    ),
    "demand_forecast": lambda _, lines: forecasting.demand_forecast(
        lines, hold_out=False
    ),
    "recommendations": lambda _, lines: recommendations.recommend(lines),
}


def store_predictions(store: Store, model_name: str, lines: DataFrame) -> DataFrame:
    """Overwrite a model's table with predictions from the given clean lines, and return it."""
    with stage(f"predict {model_name}"):
        return store.write_snapshot(model_name, MODELS[model_name](store, lines))
