"""Dashboard queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import refresh, serving
from tillbook.operators import dashboard, feed, requests, segment_reports, trends
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans.inputs import DataFolder, output_folder, output_store


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored tables and return all metrics for the default dashboard page."""
    data = DataFolder(spark, data_dir)
    store = refresh.refresh_tables(
        spark, data.history_path, data.live_path, output_folder(spark, out_dir)
    )
    return serving.get_dashboard_metrics(store)


def dashboard_page(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored tables and return all panels, with all their columns, for every request."""
    data = DataFolder(spark, data_dir)
    store = refresh.refresh_tables(
        spark, data.history_path, data.live_path, output_folder(spark, out_dir)
    )
    return serving.get_dashboard_pages(store, data.requests)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, average daily revenue and peak day, with display labels, per dashboard request."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(requests.kpis_per_request(data.lines, data.requests))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by revenue for each dashboard request's filters."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        requests.top_countries_per_request(data.lines, data.requests)
    )


def historical_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue before 2012 with a moving average over seven trading days."""
    return cast_decimals_to_double(
        trends.historical_trend(DataFolder(spark, data_dir).daily)
    )


def live_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for the latest two weeks with a moving average computed within that period."""
    return cast_decimals_to_double(trends.live_trend(DataFolder(spark, data_dir).daily))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment, largest first."""
    return segment_reports.segment_counts(DataFolder(spark, data_dir).segments)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty customers by spend, with their RFM metrics and segment."""
    return cast_decimals_to_double(
        segment_reports.top_customers(DataFolder(spark, data_dir).segments)
    )


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live feed's latest twenty raw rows and its total row count."""
    return feed.live_feed(DataFolder(spark, data_dir).live)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries and date range available in the dashboard filters."""
    return dashboard.filter_options(DataFolder(spark, data_dir).lines)


def filtered_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date | str | None = "2011-11-30",
    end: date | str | None = "2011-09-01",
    country: str | None = "Norvessa",
) -> DataFrame:
    """Write the clean table and filter it by date range and country (default: domestic sales in autumn 2011)."""
    data = DataFolder(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    refresh.consolidate_ledgers(spark, [data.history_path], [data.live_path], out_dir)
    return cast_decimals_to_double(
        serving.read_filtered_lines(output_store(spark, out_dir), start, end, country)
    )
