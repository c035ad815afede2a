"""Moving averages and anomaly detection for daily revenue.

All inputs have one row per day (and country), so window partitions are bounded by the number of
days, regardless of the underlying line count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    get,
    lag,
    lead,
    sequence,
    sort_array,
    transform,
    when,
)

from tillbook.functions.dates import truncate_to_month
from tillbook.functions.money import daily_mean
from tillbook.operators.filters import HISTORY_CUTOFF, before_cutoff, trailing_days
from tillbook.sources.scratch import materialize

DAYS_PER_WEEK = 7
YEAR_OVER_YEAR_LAG_DAYS = 364


def rolling_mean_partial(
    daily_df: DataFrame,
    window_size: int = DAYS_PER_WEEK,
    min_rows: int = 1,
    by: Sequence[str] = (),
    name: str = "moving_avg",
) -> DataFrame:
    """Add the mean revenue over the last ``window_size`` rows, or null if there are fewer than ``min_rows``.

    The window frame is row-based, so days without sales are skipped rather than treated as 0.
    """
    window = (
        Window.partitionBy(*by).orderBy("sale_date").rowsBetween(1 - window_size, 0)
    )
    row_count = count("*").over(window)
    return daily_df.withColumn(
        name,
        when(
            row_count >= min_rows, daily_mean(F.sum("revenue").over(window), row_count)
        ),
    )


def rolling_mean_full(
    daily_df: DataFrame,
    window_size: int = DAYS_PER_WEEK,
    by: Sequence[str] = (),
    name: str = "moving_avg",
) -> DataFrame:
    """Add the mean revenue over the last ``window_size`` rows, or null until the window is full."""
    return rolling_mean_partial(daily_df, window_size, window_size, by, name)


def historical_trend(
    daily_df: DataFrame, cutoff: date | str = HISTORY_CUTOFF
) -> DataFrame:
    """Return the days before the cutoff with a moving average over seven trading days."""
    return rolling_mean_full(before_cutoff(daily_df, cutoff))


def live_trend(daily_df: DataFrame, days: int = 14) -> DataFrame:
    """Return the trailing days with a moving average computed over those days only."""
    return rolling_mean_partial(trailing_days(daily_df, days))


def country_daily_trend(country_daily_df: DataFrame) -> DataFrame:
    """Add partial-window and full-window moving averages per country."""
    partial_avg_df = rolling_mean_partial(
        country_daily_df, by=["country"], name="partial_avg"
    )
    return rolling_mean_full(partial_avg_df, by=["country"], name="full_avg")


def fill_calendar(daily_df: DataFrame) -> DataFrame:
    """Fill missing dates between the first and last sale date with zero-revenue rows."""
    day = col("sale_date")
    gap_end = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    date_ranges = daily_df.select(
        day.alias("sold_on"), "revenue", sequence(day, gap_end).alias("days")
    )
    return date_ranges.withColumn("sale_date", explode("days")).select(
        day, when(day == col("sold_on"), col("revenue")).otherwise(0).alias("revenue")
    )


def calendar_revenue_trend(daily_df: DataFrame) -> DataFrame:
    """Return revenue per calendar day with its 7-day moving average, month-to-date total and prior-year value."""
    month_to_date_window = Window.partitionBy(
        truncate_to_month(col("sale_date"))
    ).orderBy("sale_date")
    return rolling_mean_full(fill_calendar(daily_df), name="week_avg").withColumns(
        {
            "month_to_date": F.sum("revenue").over(month_to_date_window),
            "year_ago_revenue": lag("revenue", YEAR_OVER_YEAR_LAG_DAYS).over(
                Window.orderBy("sale_date")
            ),
        }
    )


def _doubled_median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)


def revenue_anomalies(
    country_daily_df: DataFrame, baseline_days: int = 28, threshold: int = 5
) -> DataFrame:
    """Find days when a country's revenue is an outlier relative to its previous ``baseline_days`` trading days.

    An outlier differs from the baseline median by more than ``threshold`` times the median absolute
    deviation (``mad``). Medians are kept doubled to avoid rounding from division in the comparison.
    """
    baseline_window = (
        Window.partitionBy("country")
        .orderBy("sale_date")
        .rowsBetween(-baseline_days, -1)
    )

    def doubled_abs_deviation(revenue: Column) -> Column:
        return F.abs(revenue * 2 - col("median_x2"))

    # Materialize first, or the filter below would re-sort each baseline array once per element.
    baseline_stats = materialize(
        country_daily_df.withColumn(
            "baseline", collect_list("revenue").over(baseline_window)
        )
        .filter(F.size("baseline") == baseline_days)
        .withColumn("median_x2", _doubled_median(col("baseline"), baseline_days))
        .withColumn(
            "mad_x4",
            _doubled_median(
                transform("baseline", doubled_abs_deviation), baseline_days
            ),
        )
        .drop("baseline")
    )
    return baseline_stats.filter(
        doubled_abs_deviation(col("revenue")) * 2 > col("mad_x4") * threshold
    ).select(
        *country_daily_df.columns,
        (col("median_x2") / 2).alias("median_revenue"),
        (col("mad_x4") / 4).alias("mad")
    )
