"""Tests that approximate aggregations stay within their error bounds, including on edge-case and empty tables."""

import math

import numpy as np
import pytest

from tests.ledgers import make_clean_lines_df, sale
from tests.support import LARGE_DATA_CONF, assert_same_rows, rows, run_sql
from tillbook.operators.rfm import METRICS, SCORE_SPECS
from tillbook.operators.sketches import best_sellers
from tillbook.plans import customers, products, revenue
from tillbook.plans.inputs_sql import LINES, SEGMENTS
from tillbook.session import settings


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark, sample_data, awkward_data, empty_data):
    with settings(spark, LARGE_DATA_CONF if request.param == "awkward" else {}):
        yield {
            "sample": sample_data / "sf0.1",
            "awkward": awkward_data,
            "empty": empty_data,
        }[request.param]


def test_approx_active_customers(spark, data_dir):
    exact_counts_sql = f"""{LINES}, visits AS (SELECT DISTINCT sale_date, customer_id FROM lines WHERE customer_id NOT NULL)
        SELECT today, count(*) FILTER (sale_date = today), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT sale_date AS today FROM visits) JOIN visits ON sale_date BETWEEN today - 90 AND today
        GROUP BY ALL ORDER BY today"""
    estimates = sorted(rows(customers.approx_active_customers(spark, str(data_dir))))
    for (day, *estimated), (exact_day, *exact) in zip(
        estimates, run_sql(data_dir, exact_counts_sql)[1], strict=True
    ):
        assert day == exact_day and estimated == pytest.approx(exact, rel=0.03)


def test_approx_best_sellers(spark, data_dir):
    counts = dict(
        run_sql(
            data_dir,
            f"{LINES} SELECT stock_code, count(stock_code) FROM lines GROUP BY ALL",
        )[1]
    )
    estimates = dict(rows(products.approx_best_sellers(spark, str(data_dir))))
    total = sum(counts.values())
    assert {code for code, count in counts.items() if count >= 0.002 * total} <= set(
        estimates
    )
    assert all(
        counts[code] >= 0.001 * total >= abs(counts[code] - count)
        for code, count in estimates.items()
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    codes = (
        ["early"] * 120
        + ["too rare"] * 59
        + [str(i) for i in range(59_701)]
        + ["late"] * 120
    )
    estimates = dict(
        rows(
            best_sellers(
                make_clean_lines_df(
                    spark, [sale(stockcode=code) for code in codes]
                ).coalesce(2)
            )
        )
    )
    assert estimates == pytest.approx({"early": 120, "late": 120}, abs=30)


def test_approx_invoice_quantiles(spark, data_dir):
    invoice_totals_sql = f"""{LINES} SELECT country, list(amount::VARCHAR::DOUBLE ORDER BY amount)
        FROM (SELECT country, invoice_no, sum(line_total) AS amount FROM history GROUP BY ALL)
        WHERE country NOT NULL AND invoice_no NOT NULL GROUP BY ALL"""
    totals_by_country = dict(run_sql(data_dir, invoice_totals_sql)[1])
    estimates = rows(revenue.approx_invoice_quantiles(spark, str(data_dir)))
    assert {country: count for country, count, *_ in estimates} == {
        name: len(totals) for name, totals in totals_by_country.items()
    }
    for country, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(np.array(totals_by_country[country]) == estimate) + 1
            assert abs(ranks - probability * count).min() <= 1 + 0.002 * count


def test_approx_rfm_scores(spark, data_dir):
    result_df = customers.approx_rfm_scores(spark, str(data_dir))
    exact_metrics_sql = (
        f"{SEGMENTS} SELECT customer_id, recency, frequency, monetary FROM segments"
    )
    assert_same_rows(
        result_df.select("customer_id", *METRICS),
        run_sql(data_dir, exact_metrics_sql)[1],
    )
    pdf = result_df.toPandas()
    tolerance = math.ceil(0.01 * len(pdf))

    def to_quintile(rank):
        return np.ceil(5 * (rank - 1) / (len(pdf) - 1)).clip(1, 5)

    for spec in SCORE_SPECS:
        values = pdf[spec.column]
        quintiles = 6 - pdf[spec.score] if spec.reverse else pdf[spec.score]
        assert quintiles.between(
            to_quintile(values.rank(method="min") - tolerance),
            to_quintile(values.rank(method="max") + tolerance),
        ).all()
        assert (quintiles.groupby(values).nunique() == 1).all() and quintiles.groupby(
            values
        ).min().is_monotonic_increasing
