"""Tests that models beat simple baselines on holdout data, avoid data leakage and handle very small inputs."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.ledgers import (
    SAMPLE_SALES,
    sale,
    write_dataset,
    write_purchase_pattern_dataset,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    rows,
    run_sql,
    run_sql_to_pandas,
)
from tillbook.models import activity, forecasting, lifetime
from tillbook.models.recommendations import recommend, drop_last_days
from tillbook.operators.product_graph import NotConvergedError
from tillbook.plans import customers_sql, predictions
from tillbook.plans.inputs import DataFolder
from tillbook.plans.inputs_sql import LINES
from tillbook.session import settings


@pytest.fixture(scope="module", params=["made up", "sample"])
def data_dir(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return sample_data / "sf0.1"
    return write_purchase_pattern_dataset(tmp_path_factory.mktemp("habits"))


def build_dated_cte(holdout_days: int, condition: str = "true") -> str:
    """Build the ``dated`` CTE: history lines matching the condition, with ``day`` as the offset from the cutoff."""
    return f"""{LINES}, dated AS (
        SELECT *, (sale_date - max(sale_date) OVER ())::INT + {holdout_days} AS day FROM history WHERE {condition})"""


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_churn_model_beats_recency_baseline(spark, data_dir, tmp_path):
    result_df = predictions.churn_prediction(spark, str(data_dir), str(tmp_path))
    expected_sql = f"""{build_dated_cte(90, "customer_id NOT NULL")}
        SELECT customer_id, -max(day) FILTER (day <= 0), max(day) <= 0 FROM dated GROUP BY ALL HAVING min(day) <= 0"""
    assert_same_rows(
        result_df.drop("churn_probability"), run_sql(data_dir, expected_sql)[1]
    )
    pdf = result_df.toPandas()
    assert compute_roc_auc(pdf.churn_probability, pdf.churned) > compute_roc_auc(
        pdf.silent_days, pdf.churned
    )
    assert (
        (pdf.churn_probability - pdf.churned) ** 2
    ).mean() <= 0.85 * pdf.churned.var(ddof=0)
    assert list(tmp_path.glob("churn_model*/metadata"))


# On the short histories, even fitting directly to the holdout labels lowers the error by only about 0.02.
@pytest.mark.parametrize(
    ("start", "error"),
    [
        ("2011-01-01", 0.85),
        ("2011-05-01", 0.91),
        ("2011-06-20", 0.95),
        ("2011-07-01", 0.96),
    ],
)
def test_short_history_churn_model_is_saved_and_beats_constant_baseline(
    spark, sample_data, tmp_path, start, error
):
    lines_df = DataFolder(spark, str(sample_data / "sf0.1")).history_lines.where(
        col("sale_date") >= start
    )
    pdf = activity.churn_prediction(lines_df, str(tmp_path / "model")).toPandas()
    assert compute_roc_auc(pdf.churn_probability, pdf.churned) > compute_roc_auc(
        pdf.silent_days, pdf.churned
    )
    assert (
        (pdf.churn_probability - pdf.churned) ** 2
    ).mean() <= error * pdf.churned.var(ddof=0)
    assert (tmp_path / "model" / "metadata").exists()


def test_short_history_spend_forecast_is_scaled_to_horizon(spark, sample_data):
    lines_df = DataFolder(spark, str(sample_data / "sf0.1")).history_lines.where(
        "sale_date >= '2011-07-01'"
    )
    pdf = activity.spend_forecast(lines_df).toPandas()
    assert 0.6 <= pdf.predicted_revenue.sum() / float(pdf.actual_revenue.sum()) <= 1.5


def test_spend_forecast_rank_correlation_is_comparable_to_past_spend(spark, data_dir):
    result_df = predictions.customer_spend_forecast(spark, str(data_dir))
    expected_sql = f"""{build_dated_cte(90, "customer_id NOT NULL")}
        SELECT customer_id, sum(if(day BETWEEN -89 AND 0, line_total, 0)), sum(if(day > 0, line_total, 0))
        FROM dated GROUP BY ALL HAVING min(day) <= 0"""
    assert_same_rows(
        result_df.drop("predicted_revenue"), run_sql(data_dir, expected_sql)[1]
    )
    pdf = result_df.drop("customer_id").toPandas()
    rank_correlation = pdf.rank().corr().actual_revenue
    assert rank_correlation.predicted_revenue >= 0.9 * rank_correlation.past_revenue
    assert 0.5 <= pdf.predicted_revenue.sum() / pdf.actual_revenue.sum() <= 2


@pytest.mark.parametrize(
    ("query", "key", "measure", "days"),
    [
        (predictions.revenue_forecast, "country", "line_total", 1),
        (predictions.product_demand_forecast, "stock_code", "quantity", 7),
    ],
)
def test_forecasts_beat_four_week_mean_baseline(
    spark, data_dir, query, key, measure, days
):
    result_df = query(spark, str(data_dir)).toDF(
        "key", "period", "actual", "baseline", "forecast"
    )
    period_expr = "any_value(sale_date - day) + period" if days == 1 else "period"
    expected_sql = f"""{build_dated_cte(28)}
        SELECT {key}, {period_expr}, sum(if(ceil(day / {days}) = period, {measure}, 0)),
               sum(if(day BETWEEN -27 AND 0, {measure}, 0)) * {days} / 28
        FROM (SELECT *, unnest(range(1, 28 // {days} + 1))::INT AS period FROM dated WHERE {key} NOT NULL)
        GROUP BY {key}, period HAVING min(day) <= 0"""
    assert_same_rows(result_df.drop("forecast"), run_sql(data_dir, expected_sql)[1])
    pdf = result_df.toPandas()
    assert (
        abs(pdf.forecast - pdf.actual).sum()
        <= 0.95 * abs(pdf.baseline - pdf.actual).sum()
    )
    assert 0.5 <= pdf.forecast.sum() / pdf.actual.sum() <= 2


@pytest.mark.parametrize(
    ("model", "held_out", "outcome"),
    [
        (activity.churn_prediction, 90, "churned"),
        (lambda df, _: activity.spend_forecast(df), 90, "actual_revenue"),
        (lambda df, _: forecasting.revenue_forecast(df), 28, "actual_revenue"),
        (lambda df, _: forecasting.demand_forecast(df), 28, "actual_units"),
        (lambda df, _: recommend(drop_last_days(df, 90)), 90, "no outcome"),
    ],
    ids=["churn", "spend", "revenue", "demand", "recommendations"],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, sample_data, tmp_path, model, held_out, outcome
):
    lines_df = DataFolder(spark, str(sample_data / "sf0.001")).history_lines.dropna()
    latest_row = lines_df.orderBy(desc("invoice_ts")).first()
    train_df = lines_df.where(
        lines_df.sale_date <= latest_row.sale_date - timedelta(held_out)
    )
    # A single sentinel row preserves the cutoff date, even with a null country and product.
    sentinel_df = lines_df.where(lines_df.sale_date == latest_row.sale_date).limit(1)
    sentinel_df = sentinel_df.withColumns(
        {"customer_id": lit("new"), "country": lit(None), "stock_code": lit(None)}
    )
    assert_same_rows(
        model(train_df.unionByName(sentinel_df), str(tmp_path / "without")).drop(
            outcome
        ),
        model(lines_df, str(tmp_path / "with")).drop(outcome),
    )


def purchases(data_dir) -> tuple[dict, dict]:
    """Return the products each customer bought in the training period and in the holdout period."""
    purchases_sql = f"""{build_dated_cte(90, "customer_id NOT NULL AND stock_code NOT NULL")}
        SELECT day > 0, customer_id, list(DISTINCT stock_code) FROM dated GROUP BY ALL"""
    periods: tuple[dict, dict] = ({}, {})
    for is_holdout, customer, codes in run_sql(data_dir, purchases_sql)[1]:
        periods[is_holdout][customer] = set(codes)
    return periods


def recommendations(spark, data_dir) -> dict[str, list[str]]:
    """Return recommendations per customer, asserting each list is ranked, distinct, unpurchased and complete."""
    pdf = (
        predictions.product_recommendations(spark, str(data_dir))
        .toPandas()
        .sort_values("rank_no")
    )
    recs_by_customer, (train_purchases, _) = pdf.groupby("customer_id").agg(
        list
    ), purchases(data_dir)
    catalogue = set().union(*train_purchases.values())
    assert set(recs_by_customer.index) == {
        customer
        for customer, codes in train_purchases.items()
        if len(codes) < len(catalogue)
    }
    for customer, ranks, codes in recs_by_customer.itertuples():
        assert ranks == list(
            range(1, min(10, len(catalogue) - len(train_purchases[customer])) + 1)
        )
        assert len((set(codes) - train_purchases[customer]) & catalogue) == len(ranks)
    return dict(recs_by_customer.stock_code)


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    train_purchases, holdout_purchases = purchases(data_dir)
    buyer_counts = (
        pd.Series([code for codes in train_purchases.values() for code in codes])
        .value_counts()
        .to_dict()
    )
    popular = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline = {
        customer: [code for code in popular[: len(seen) + 10] if code not in seen][:10]
        for customer, seen in train_purchases.items()
    }

    def count_hits(recs_by_customer: dict) -> int:
        return sum(
            len(holdout_purchases.get(customer, set()) & set(codes))
            for customer, codes in recs_by_customer.items()
        )

    assert count_hits(recommendations(spark, data_dir)) >= 1.1 * count_hits(baseline)


def test_recommendation_lists_are_short_only_when_catalogue_is_exhausted(
    spark, awkward_data, tmp_path
):
    with settings(spark, LARGE_DATA_CONF):
        recommendations(spark, awkward_data)
    assert recommendations(spark, write_dataset(tmp_path, invoice_lines=SAMPLE_SALES))[
        "22"
    ] == ["300", "A1"]


def test_clusters_converge_deterministically_with_lower_inertia_than_segments(
    spark, data_dir
):
    result_df = predictions.customer_clusters(spark, str(data_dir))
    pdf = result_df.toPandas().merge(
        run_sql_to_pandas(data_dir, customers_sql.RFM_SEGMENTS)[
            ["customer_id", "segment"]
        ]
    )
    log_rfm = np.log1p(pdf[["recency", "frequency", "monetary"]])
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(pdf.cluster_no).mean()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == list(range(6))
        and (nearest_cluster == pdf.cluster_no).mean() >= 0.98
    )
    assert compute_inertia(pdf.cluster_no) < compute_inertia(pdf.segment)
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(predictions.customer_clusters(spark, str(data_dir)), result_df)


def test_lifetime_fit_recovers_parameters_from_simulated_data(spark):
    rng = np.random.default_rng(0)
    true_params = {"r": 2.0, "alpha": 30.0, "a": 1.5, "b": 12.0}
    customers = []
    for age in rng.integers(100, 700, 60_000):
        rate = rng.gamma(true_params["r"], 1 / true_params["alpha"])
        lifetime_purchases = rng.geometric(rng.beta(true_params["a"], true_params["b"]))
        times = np.cumsum(
            [0, *rng.exponential(1 / rate, min(lifetime_purchases, 1_000) - 1)]
        )
        customers.append((len(times[times <= age]), times[times <= age][-1], age))
    customers_df = spark.createDataFrame(
        pd.DataFrame(customers, columns=["purchases", "active_days", "age_days"])
    )
    assert lifetime.fit(customers_df) == pytest.approx(true_params, rel=0.15)


def test_lifetime_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(lifetime, "MAX_STEPS", 1)
    with pytest.raises(NotConvergedError):
        lifetime.fit(
            spark.createDataFrame(
                [(9, 20, 400)], ["purchases", "active_days", "age_days"]
            )
        )


def test_lifetime_value_predicts_holdout_activity_and_spend(spark, data_dir):
    lines_df = DataFolder(spark, str(data_dir)).history_lines
    holdout_df = (
        lines_df.where("sale_date >= '2011-06-01'")
        .groupBy("customer_id")
        .agg(F.sum("line_total").alias("spend"))
    )
    estimates_df = lifetime.customer_lifetime_value(
        lines_df.where("sale_date < '2011-06-01'")
    )
    pdf = estimates_df.join(holdout_df, "customer_id", "left").fillna(0).toPandas()
    assert pdf.active_probability.between(0, 1).all()
    assert compute_roc_auc(pdf.active_probability, pdf.spend > 0) >= 0.75
    assert pdf.lifetime_value.rank().corr(pdf.spend.astype(float).rank()) >= 0.5


WEEKLY_CUSTOMER_SALES = [
    sale(datetime(2010, 1, 1) + timedelta(weeks=week), invoice=str(week))
    for week in range(80)
]


@pytest.mark.parametrize(
    "sales",
    [[], [sale()], WEEKLY_CUSTOMER_SALES, SAMPLE_SALES],
    ids=["empty", "one line", "regular", "shop"],
)
@pytest.mark.parametrize(
    "query",
    [
        predictions.customer_clusters,
        predictions.churn_prediction,
        predictions.customer_spend_forecast,
        predictions.customer_lifetime_value,
        predictions.revenue_forecast,
        predictions.product_demand_forecast,
        predictions.product_recommendations,
    ],
)
def test_models_return_finite_values_on_insufficient_data(
    spark, tmp_path, query, sales
):
    values = [
        value
        for row in rows(query(spark, str(write_dataset(tmp_path, invoice_lines=sales))))
        for value in row
    ]
    assert None not in values and all(
        0 <= value < math.inf for value in values if isinstance(value, float)
    )
