"""Compute dashboard panel metrics for a given set of filters."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillbook.functions.money import format_dollars
from tillbook.operators import feed, revenue, segment_reports, trends
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.columns import union_batches
from tillbook.operators.filters import (
    country_filter,
    date_range_filter,
    trailing_days,
    with_default_bounds,
)
from tillbook.operators.joins import join_group_summary, with_group_aggregates
from tillbook.operators.ranking import with_position
from tillbook.sources.scratch import materialize

RECENT_DAYS = 90
MISSING_VALUE_LABEL = "N/A"


def with_kpi_labels(kpis: DataFrame) -> DataFrame:
    """Add display labels. An empty total is "$0"; the average and peak are "N/A" when there is no daily data."""
    has_days = col("peak_day").isNotNull()
    return kpis.withColumns(
        {
            "total_label": format_dollars(col("total_revenue")),
            "avg_label": when(
                has_days, format_dollars(col("avg_daily_revenue"))
            ).otherwise(MISSING_VALUE_LABEL),
            "peak_label": when(has_days, col("peak_day").cast("string")).otherwise(
                MISSING_VALUE_LABEL
            ),
        }
    )


def kpi_summary(
    lines: DataFrame,
    daily: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    country: str | None = None,
    recent_days: int | None = RECENT_DAYS,
) -> DataFrame:
    """Return one row with total revenue, average daily revenue, the peak day and their display labels.

    The total is filtered by date range and country. The average and peak ignore the country and use
    the last ``recent_days`` days of the range, or the full range if ``recent_days`` is ``None``.
    """
    start, end = with_default_bounds(daily, start, end)
    days = date_range_filter(daily, start, end)
    days = days if recent_days is None else trailing_days(days, recent_days)
    total = revenue.total_revenue(
        country_filter(date_range_filter(lines, start, end), country)
    )
    return with_kpi_labels(
        join_group_summary(
            join_group_summary(total, revenue.avg_daily_revenue(days)),
            revenue.peak_day(days),
        )
    )


def filter_options(lines: DataFrame) -> DataFrame:
    """Return the country filter options, each with its sort position and the overall first and last sale dates."""
    date_bounds = lines.groupBy("country").agg(
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last")
    )
    countries = filter_not_null(
        with_group_aggregates(
            date_bounds, first_day=F.min("first"), last_day=F.max("last")
        ),
        "country",
    )
    return with_position(countries, ["country"]).select(
        "country", col("position").cast("int").alias("rank_no"), "first_day", "last_day"
    )


def _build_panel(name: str, df: DataFrame, label: Column, amount_col: str) -> DataFrame:
    return df.select(
        lit(name).alias("panel"),
        label.cast("string").alias("label"),
        col(amount_col).cast("double").alias("amount"),
    )


def dashboard_page(
    lines: DataFrame,
    daily: DataFrame,
    segments: DataFrame,
    live: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    country: str | None = None,
    recent_days: int | None = RECENT_DAYS,
) -> DataFrame:
    """Return every dashboard metric as a row of ``panel``, ``label`` and ``amount``, scanning ``lines`` once.

    Filters apply to the KPIs and top countries; trends, segments and the live feed are unfiltered.
    """
    start, end = with_default_bounds(daily, start, end)
    filtered = country_filter(date_range_filter(lines, start, end), country)
    filtered = materialize(
        revenue.daily_revenue(filtered, ["country"]).withColumnRenamed(
            "revenue", "line_total"
        )
    )
    kpis = materialize(kpi_summary(filtered, daily, start, end, country, recent_days))
    amounts = kpis.unpivot(
        [], ["total_revenue", "avg_daily_revenue"], "figure", "value"
    )
    return union_batches(
        _build_panel("kpi_summary", amounts, col("figure"), "value"),
        _build_panel(
            "peak_day",
            filter_not_null(kpis, "peak_day"),
            col("peak_day"),
            "peak_revenue",
        ),
        _build_panel(
            "historical_trend",
            trends.historical_trend(daily),
            col("sale_date"),
            "moving_avg",
        ),
        _build_panel(
            "live_trend", trends.live_trend(daily), col("sale_date"), "moving_avg"
        ),
        _build_panel(
            "top_countries", revenue.top_countries(filtered), col("country"), "revenue"
        ),
        _build_panel(
            "segment_counts",
            segment_reports.segment_counts(segments),
            col("segment"),
            "customers",
        ),
        _build_panel(
            "top_customers",
            segment_reports.top_customers(segments),
            col("customer_id"),
            "monetary",
        ),
        _build_panel(
            "live_feed", feed.count_live_rows(live), lit("live_rows"), "live_rows"
        ),
    )
