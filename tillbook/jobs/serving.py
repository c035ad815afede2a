"""Serve the dashboard from the stored tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_number, lit

from tillbook.jobs.layout import country_days
from tillbook.jobs.stages import run_concurrently
from tillbook.operators import feed, segment_reports, trends
from tillbook.operators.columns import union_batches, cast_decimals_to_double
from tillbook.operators.dashboard import RECENT_DAYS, dashboard_page, filter_options
from tillbook.operators.filters import country_filter, date_range_filter
from tillbook.operators.requests import kpis_per_request, top_countries_per_request
from tillbook.schemas import (
    CLEAN_LINES_SCHEMA,
    CLEAN_TABLE,
    DAILY_TABLE,
    DASHBOARD_REQUESTS_SCHEMA,
    SEGMENT_TABLE,
    SEGMENTS_SCHEMA,
)
from tillbook.sources.store import Store
from tillbook.sources.tables import read_live, read_live_table


def read_filtered_lines(
    store: Store,
    start: date | str | None = None,
    end: date | str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Read the stored clean lines, filtered by date range and country."""
    return country_filter(
        date_range_filter(store.read(CLEAN_TABLE), start, end), country
    ).select(*CLEAN_LINES_SCHEMA.names)


def get_dashboard_metrics(
    store: Store,
    live_path: str | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
    country: str | None = None,
    recent_days: int | None = RECENT_DAYS,
) -> DataFrame:
    """Return dashboard metrics from one snapshot of the store, using its live table unless ``live_path`` is given.

    Missing segments or live rows leave their panels empty.
    """
    tables = (
        store.read(CLEAN_TABLE),
        store.read(DAILY_TABLE),
        store.read(SEGMENT_TABLE, SEGMENTS_SCHEMA),
    )
    live = read_live(store.spark, live_path) if live_path else read_live_table(store)
    return dashboard_page(*tables, live, start, end, country, recent_days)


def get_dashboard_pages(store: Store, requests: DataFrame) -> DataFrame:
    """Return every ``panel`` with all its columns from one snapshot of the store, without scanning the clean lines.

    KPIs and top countries are computed per request. The other panels ignore the filters, so they are
    returned once, with a null ``request_id``. Missing segments or live rows leave their panels empty.
    """
    sales = country_days(store).withColumnRenamed("revenue", "line_total")
    daily = store.read(DAILY_TABLE)
    segments = store.read(SEGMENT_TABLE, SEGMENTS_SCHEMA)
    kpis, countries, options = run_concurrently(
        store.spark,
        lambda: kpis_per_request(sales, requests),
        lambda: top_countries_per_request(sales, requests),
        lambda: filter_options(sales),
    )
    panels = {
        "kpi_summary": kpis,
        "top_countries": countries,
        "filter_options": options,
        "historical_trend": trends.historical_trend(daily),
        "live_trend": trends.live_trend(daily),
        "segment_counts": segment_reports.segment_counts(segments),
        "top_customers": segment_reports.top_customers(segments),
        "live_feed": feed.live_feed(read_live_table(store)).withColumn(
            "live_label", format_number("live_rows", 0)
        ),
    }
    return union_batches(
        *[
            cast_decimals_to_double(df).select(lit(name).alias("panel"), "*")
            for name, df in panels.items()
        ]
    )


def get_dashboard_page(
    store: Store,
    view_mode: str | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Call ``get_dashboard_pages`` for a single request with id 0."""
    values = zip(
        (0, view_mode, start, end, country), DASHBOARD_REQUESTS_SCHEMA, strict=True
    )
    request_columns = [
        lit(value).cast(field.dataType).alias(field.name) for value, field in values
    ]
    return get_dashboard_pages(store, store.spark.range(1).select(request_columns))
