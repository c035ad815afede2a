"""Customer lifetime value from the modified BG/NBD model.

Each customer has a purchase rate while active and a probability of churning permanently after each
purchase. Rates follow a gamma distribution (``r``, ``alpha``) and churn probabilities a beta distribution
(``a``, ``b``). See Fader, Hardie and Lee (2005) and Batislam, Denizel and Filiztekin (2007).
"""

import json
import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    log,
    log1p,
)

from tillbook.functions.money import money_sum
from tillbook.models.activity import with_purchase_value
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.joins import with_group_aggregates
from tillbook.operators.product_graph import NotConvergedError
from tillbook.operators.revenue import daily_revenue
from tillbook.sources.scratch import materialize

DAYS_PER_YEAR = 365
# Initial parameter values. A weak prior centered on them keeps the estimates finite on small datasets.
START = {"r": 1.0, "alpha": 60.0, "a": 1.0, "b": 4.0}
PRIOR_WEIGHT = 0.1
PROBE = 1e-3
MAX_STEPS = 40


def summarize_purchases(lines: DataFrame) -> DataFrame:
    """Return each customer's purchase-day count, revenue, and days from first purchase to last purchase and to today."""
    customers = (
        daily_revenue(filter_not_null(lines, "customer_id"), ["customer_id"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            money_sum("revenue").cast("double").alias("revenue"),
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
        )
    )
    return with_group_aggregates(customers, today=F.max("last_day")).withColumns(
        {
            "active_days": datediff("last_day", "first_day"),
            "age_days": datediff("today", "first_day"),
        }
    )


def _log_gamma(z: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at z + 3 where it is accurate to about 1e-6."""
    y = z + 3
    series = (
        (y - 0.5) * log(y)
        - y
        + math.log(2 * math.pi) / 2
        + (1 / 12 - 1 / 360 / (y * y)) / y
    )
    return series - log(z * (z + 1) * (z + 2))


def _churn_log_odds() -> Column:
    return expr(
        "ln(a / (b + purchases - 1)) + (r + purchases - 1) * ln((alpha + age_days) / (alpha + active_days))"
    )


def _log_likelihood() -> Column:
    r, alpha, a, b, purchases = map(col, (*START, "purchases"))
    shape = r + purchases - 1
    log_odds = _churn_log_odds()
    purchase_term = (
        _log_gamma(shape)
        - _log_gamma(r)
        + r * log(alpha)
        - shape * log(alpha + col("age_days"))
    )
    survival_term = (
        _log_gamma(b + purchases)
        - _log_gamma(b)
        + _log_gamma(a + b)
        - _log_gamma(a + b + purchases)
    )
    return (
        purchase_term
        + survival_term
        + greatest(log_odds, lit(0.0))
        + log1p(exp(-F.abs(log_odds)))
    )


def _log_posteriors(
    patterns: DataFrame, log_likelihood: Column, points: np.ndarray
) -> np.ndarray:
    """Evaluate the log posterior for each row of log parameters in one pass over the purchase patterns."""
    trials = json.dumps(
        [
            {"trial": index, **dict(zip(START, np.exp(point)))}
            for index, point in enumerate(points)
        ]
    )
    trial_schema = (
        "array<struct<trial: int, r: double, alpha: double, a: double, b: double>>"
    )
    trial_totals = dict(
        patterns.select("*", inline(from_json(lit(trials), trial_schema)))
        .groupBy("trial")
        .agg(F.sum(log_likelihood * col("count")))
        .collect()
    )
    squared_distances = ((points - np.log(list(START.values()))) ** 2).sum(axis=1)
    return (
        np.array([trial_totals.get(index, 0.0) for index in range(len(points))])
        - PRIOR_WEIGHT * squared_distances
    )


def fit(customers: DataFrame) -> dict[str, float]:
    """Find the MAP parameter estimates using Newton's method with finite differences, one Spark job per iteration."""
    patterns = materialize(
        customers.groupBy("purchases", "active_days", "age_days").count()
    )
    num_params = len(START)
    log_likelihood = _log_likelihood()
    deltas = np.eye(num_params) * PROBE
    param_pairs = list(combinations(range(num_params), 2))
    offsets = np.vstack(
        [
            np.zeros(num_params),
            deltas,
            -deltas,
            [deltas[i] + deltas[j] for i, j in param_pairs],
        ]
    )
    log_params = np.log(list(START.values()))
    best_score = -np.inf
    step = np.zeros(num_params)
    for _ in range(MAX_STEPS):
        scores = _log_posteriors(patterns, log_likelihood, log_params + step + offsets)
        if scores[0] < best_score:
            step /= 2
        else:
            log_params = log_params + step
            best_score = scores[0]
            forward, backward, mixed_diffs = np.split(
                scores[1:] - scores[0], [num_params, 2 * num_params]
            )
            second_diffs = np.diag(forward + backward)
            for (i, j), mixed_diff in zip(param_pairs, mixed_diffs):
                second_diffs[i, j] = second_diffs[j, i] = (
                    mixed_diff - forward[i] - forward[j]
                )
            # Use the Hessian's absolute eigenvalues to get an ascent direction even where the objective is not concave.
            eigvals, eigvecs = np.linalg.eigh(second_diffs / PROBE**2)
            step = eigvecs @ (
                eigvecs.T
                @ (forward - backward)
                / (2 * PROBE)
                / np.maximum(abs(eigvals), PRIOR_WEIGHT)
            )
            step /= max(1.0, abs(step).max())
        if abs(step).max() < PROBE:
            return dict(zip(START, np.exp(log_params).tolist()))
    raise NotConvergedError(
        f"The lifetime model was still changing after {MAX_STEPS} steps"
    )


def customer_lifetime_value(
    lines: DataFrame, annual_discount_rate: float = 0.1
) -> DataFrame:
    """Estimate each customer's probability of being active and their discounted remaining purchases and spend.

    Remaining purchases are a plug-in estimate based on the expected purchase rate and churn probability.
    """
    customers = summarize_purchases(lines)
    p_alive = 1 / (1 + exp(_churn_log_odds()))
    rate = expr("(r + purchases - 1) / (alpha + age_days)")
    p_churn = expr("a / (a + b + purchases)")
    remaining_purchases = (
        p_alive
        * rate
        / (rate * p_churn + math.log1p(annual_discount_rate) / DAYS_PER_YEAR)
    )
    return (
        with_purchase_value(customers)
        .withColumns({name: lit(value) for name, value in fit(customers).items()})
        .select(
            "customer_id",
            col("purchases").alias("purchase_days"),
            datediff("today", "last_day").alias("silent_days"),
            col("revenue").alias("monetary"),
            p_alive.alias("active_probability"),
            remaining_purchases.alias("remaining_purchases"),
            "purchase_value",
            (remaining_purchases * col("purchase_value")).alias("lifetime_value"),
        )
    )
