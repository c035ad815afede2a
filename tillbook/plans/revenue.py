"""Revenue queries by time period and country."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.layout import stage_daily_revenue
from tillbook.operators import growth, returns, revenue, sketches, trends
from tillbook.operators.cleaning import (
    clean_lines,
    filter_not_null,
    return_lines,
    union_with_live,
)
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans.inputs import DataFolder, output_store
from tillbook.schemas import DAILY_TABLE


def _daily_revenue_by_country(lines: DataFrame) -> DataFrame:
    return revenue.daily_revenue(filter_not_null(lines, "country"), ["country"])


def daily_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the daily revenue table, with one row per day with sales."""
    store = output_store(spark, out_dir)
    store.publish(stage_daily_revenue(store, DataFolder(spark, data_dir).daily))
    return cast_decimals_to_double(store.read(DAILY_TABLE))


def last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten days with sales as a data freshness check."""
    return cast_decimals_to_double(
        revenue.get_latest_days(DataFolder(spark, data_dir).daily)
    )


def country_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by country with partial-window and full-window moving averages."""
    return cast_decimals_to_double(
        trends.country_daily_trend(
            _daily_revenue_by_country(DataFolder(spark, data_dir).lines)
        )
    )


def calendar_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled historical daily revenue with its 7-day average, month-to-date total and prior-year value."""
    daily = revenue.daily_revenue(DataFolder(spark, data_dir).history_lines)
    return cast_decimals_to_double(trends.calendar_revenue_trend(daily))


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and distinct customers by country and month, with subtotals and a grand total."""
    return cast_decimals_to_double(
        revenue.revenue_by_country_month(DataFolder(spark, data_dir).lines)
    )


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a country's revenue is an outlier relative to its rolling median."""
    return cast_decimals_to_double(
        trends.revenue_anomalies(
            _daily_revenue_by_country(DataFolder(spark, data_dir).history_lines)
        )
    )


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of returns, using uncleaned lines because cleaning drops returns."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        returns.daily_net_revenue(union_with_live(data.history, data.live))
    )


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the same customer's latest prior purchase of that product."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        returns.match_returns(return_lines(data.history), data.history_lines)
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of invoice value by country."""
    return sketches.invoice_quantiles(DataFolder(spark, data_dir).history_lines)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month revenue change into volume, price and product assortment effects."""
    return cast_decimals_to_double(
        growth.revenue_bridge(DataFolder(spark, data_dir).history_lines)
    )


def trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by weekday and hour for staff planning and refresh scheduling."""
    return cast_decimals_to_double(
        revenue.trading_hours(DataFolder(spark, data_dir).lines)
    )


def live_market_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's revenue share in the live feed with its historical share."""
    data = DataFolder(spark, data_dir)
    return growth.live_market_shift(data.history_lines, clean_lines(data.live))
