"""Forecast sales by country or product for the four weeks after a cutoff date.

Individual series are too noisy to estimate seasonality, so forecasting is top-down: the total across
all series is forecast first, then allocated to each series by its recent share.

With ``hold_out``, the forecast covers the last four weeks of the history and includes the actuals.
Otherwise, it covers the four weeks after the history ends.
"""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillbook.functions.money import money_sum
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.joins import with_group_aggregates
from tillbook.operators.trends import DAYS_PER_WEEK
from tillbook.sources.scratch import materialize_with_metrics

WEEKS_AHEAD = 4
DAYS_AHEAD = WEEKS_AHEAD * DAYS_PER_WEEK
YEAR_WEEKS = 52
GROWTH_WEEKS = 12
LOOKBACK_DAYS = (YEAR_WEEKS + GROWTH_WEEKS) * DAYS_PER_WEEK
SHARE_HALF_LIFE_DAYS = 56


def forecast_total(totals: Mapping[int, float]) -> np.ndarray:
    """Forecast the next ``DAYS_AHEAD`` daily totals from ``totals`` keyed by day offset (0 is latest, -1 the day before).

    Each weekly level averages two estimates: the recent level, and the same week last year scaled by year-over-year
    growth. Without prior-year data, only the recent level is used. Weeks are split by historical day-of-week share.
    """
    daily_totals = np.array(
        [totals.get(day_offset, 0.0) for day_offset in range(1 - LOOKBACK_DAYS, 1)]
    ).reshape(-1, DAYS_PER_WEEK)
    weekly_totals = daily_totals.sum(axis=1)
    levels = np.full(WEEKS_AHEAD, weekly_totals[-WEEKS_AHEAD:].mean())
    recent_weeks = weekly_totals[-GROWTH_WEEKS:]
    prior_year_weeks = weekly_totals[:GROWTH_WEEKS]
    if prior_year_weeks.any():
        growth = np.median(
            recent_weeks[prior_year_weeks > 0] / prior_year_weeks[prior_year_weeks > 0]
        )
        levels = (
            levels + growth * weekly_totals[GROWTH_WEEKS : GROWTH_WEEKS + WEEKS_AHEAD]
        ) / 2
    return np.outer(
        levels, daily_totals.sum(axis=0) / (daily_totals.sum() or 1.0)
    ).ravel()


def _forecast(
    lines: DataFrame, key: str, measure: str, period_days: int, hold_out: bool
) -> DataFrame:
    """Forecast ``measure`` for each ``key`` and ``period`` in the four-week horizon.

    Returns the ``cutoff`` date, the ``actual`` total, the ``forecast``, and a ``baseline`` equal to the per-period
    mean of the previous four weeks. Neither the forecast nor the baseline uses data after the cutoff.
    """
    series, date_range = materialize_with_metrics(
        lines.groupBy(key, "sale_date").agg(money_sum(measure).alias("amount")),
        last=F.max("sale_date"),
    )
    cutoff = lit(
        (date_range["last"] or date.max) - timedelta(DAYS_AHEAD if hold_out else 0)
    )
    series = series.withColumn("day", datediff("sale_date", cutoff))
    day_offset = col("day")
    amount = col("amount")
    num_periods = DAYS_AHEAD // period_days

    recent_totals = (
        series.filter(day_offset.between(1 - LOOKBACK_DAYS, 0))
        .groupBy(day_offset)
        .agg(F.sum(amount).cast("double"))
    )
    total_per_period = (
        forecast_total(dict(recent_totals.collect()))
        .reshape(num_periods, period_days)
        .sum(axis=1)
    )
    history_stats = (
        series.filter(day_offset <= 0)
        .groupBy(key)
        .agg(
            F.sum(amount * F.pow(2.0, day_offset / SHARE_HALF_LIFE_DAYS)).alias(
                "weight"
            ),
            (
                money_sum(when(day_offset > -DAYS_AHEAD, amount)).cast("double")
                / num_periods
            ).alias("baseline"),
        )
    )
    actuals = (
        series.filter(day_offset > 0)
        .groupBy(key, ceil(day_offset / period_days).cast("int").alias("period"))
        .agg(money_sum(amount).cast("double").alias("actual"))
    )
    share = zeroifnull(try_divide("weight", "all_weights"))
    return (
        filter_not_null(
            with_group_aggregates(history_stats, all_weights=F.sum("weight")), key
        )
        .withColumn("period", explode(sequence(lit(1), lit(num_periods))))
        .join(actuals, [key, "period"], "left")
        .select(
            key,
            cutoff.alias("cutoff"),
            "period",
            zeroifnull("actual").alias("actual"),
            "baseline",
            (share * element_at(lit(total_per_period.tolist()), col("period"))).alias(
                "forecast"
            ),
        )
    )


def _figures(suffix: str, hold_out: bool) -> list[Column]:
    names = ("actual", "baseline", "forecast") if hold_out else ("baseline", "forecast")
    return [col(name).alias(f"{name}_{suffix}") for name in names]


def revenue_forecast(lines: DataFrame, hold_out: bool = True) -> DataFrame:
    """Forecast daily revenue for each country."""
    daily_forecast = _forecast(lines, "country", "line_total", 1, hold_out)
    return daily_forecast.select(
        "country",
        date_add("cutoff", "period").alias("sale_date"),
        *_figures("revenue", hold_out),
    )


def demand_forecast(lines: DataFrame, hold_out: bool = True) -> DataFrame:
    """Forecast weekly units sold for each product."""
    weekly_forecast = _forecast(
        lines, "stock_code", "quantity", DAYS_PER_WEEK, hold_out
    )
    return weekly_forecast.select(
        "stock_code", col("period").alias("week_no"), *_figures("units", hold_out)
    )
