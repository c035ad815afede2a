"""Tests for dashboard metrics and filters."""

from datetime import date

import pytest

from tests.ledgers import SAMPLE_SALES, make_clean_lines_df, sale
from tests.support import assert_same_rows, get_physical_plan, rows
from tillbook.jobs.layout import stage_clean_lines, stage_daily_revenue
from tillbook.jobs.serving import (
    read_filtered_lines,
    get_dashboard_metrics,
    get_dashboard_page,
)
from tillbook.operators.dashboard import kpi_summary
from tillbook.operators.revenue import daily_revenue, top_countries
from tillbook.operators.trends import historical_trend, live_trend


@pytest.fixture
def lines(spark):
    return make_clean_lines_df(spark, SAMPLE_SALES)


@pytest.mark.parametrize(
    ("selection", "labels"),
    [
        pytest.param(
            {},
            ("$1,146", "$77", "2011-09-10"),
            id="the day exactly 90 days back is recent",
        ),
        pytest.param(
            {"recent_days": None},
            ("$1,146", "$95", "2011-06-15"),
            id="the earlier of two peaks wins",
        ),
        pytest.param(
            {"country": "Italy"},
            ("$80", "$77", "2011-09-10"),
            id="a country changes the total alone",
        ),
        pytest.param(
            {"start": "2011-03-01", "end": "2011-02-01"},
            ("$180", "$90", "2011-02-01"),
            id="reversed dates",
        ),
        pytest.param(
            {"start": "2012-01-01", "end": "2012-02-01"},
            ("$0", "N/A", "N/A"),
            id="no sales",
        ),
        pytest.param(
            {"start": "2012-01-01"},
            ("$29", "$29", "2011-12-09"),
            id="an open end is the last day",
        ),
    ],
)
def test_kpi_summary(lines, selection, labels):
    kpis_df = kpi_summary(lines, daily_revenue(lines), **selection)
    assert rows(kpis_df.select("total_label", "avg_label", "peak_label")) == [labels]


def test_historical_moving_average_spans_seven_trading_days(lines):
    averages = [
        row.moving_avg
        for row in historical_trend(daily_revenue(lines)).orderBy("sale_date").collect()
    ]
    assert averages[:6] == [None] * 6
    assert [float(average) for average in averages[6:8]] == pytest.approx(
        [1065 / 7, 1070 / 7]
    )


def test_live_moving_average_starts_on_first_displayed_day(lines):
    expected = [
        (date(2011, 11, 25), 24.0, 24.0),
        (date(2011, 12, 1), 10.0, 17.0),
        (date(2011, 12, 8), 7.5, 41.5 / 3),
        (date(2011, 12, 9), 29.0, 17.625),
    ]
    assert_same_rows(live_trend(daily_revenue(lines)), expected)


def test_top_countries(lines):
    expected = [
        (1, "UK", 453),
        (2, "Spain", 400),
        (3, "Germany", 180),
        (4, "Italy", 80),
        (5, "Norway", 20),
    ]
    assert rows(top_countries(lines)) == expected


def test_metrics_do_not_require_segments_or_live_rows(store, lines):
    store.publish(
        stage_clean_lines(store, lines),
        stage_daily_revenue(store, daily_revenue(lines)),
    )
    metrics = {
        (row.panel, row.label): row.amount
        for row in get_dashboard_metrics(store, country="UK").collect()
    }
    assert (
        metrics["kpi_summary", "total_revenue"] == metrics["top_countries", "UK"] == 453
    )
    assert metrics["live_feed", "live_rows"] == 0
    assert not {panel for panel, _ in metrics} & {"segment_counts", "top_customers"}


def test_page_reflects_each_refresh_and_omits_panels_with_missing_tables(
    spark, store, lines
):
    for lines_df, label in (
        (lines, "$453"),
        (lines.filter("sale_date > '2011-10-01'"), "$53"),
    ):
        store.publish(
            stage_clean_lines(store, lines_df),
            stage_daily_revenue(store, daily_revenue(lines_df)),
        )
        page = get_dashboard_page(store, country="UK").collect()
        assert [row.total_label for row in page if row.panel == "kpi_summary"] == [
            label
        ]
    expected_panels = {
        "kpi_summary",
        "top_countries",
        "filter_options",
        "historical_trend",
        "live_trend",
    }
    assert {row.panel for row in page} == expected_panels


def test_date_filter_includes_full_days_and_prunes_month_partitions(spark, store):
    timestamps = [
        "2011-08-31 23:59",
        "2011-09-01 00:00",
        "2011-11-30 23:59",
        "2011-12-01 00:00",
    ]
    sales = [
        sale(ts, invoice=ts, country=country)
        for ts in timestamps
        for country in ("Norvessa", "norvessa")
    ]
    store.publish(stage_clean_lines(store, make_clean_lines_df(spark, sales)))

    filtered_df = read_filtered_lines(store, "2011-11-30", "2011-09-01", "Norvessa")
    assert sorted(row.invoice_no for row in filtered_df.collect()) == timestamps[1:3]
    assert "PartitionFilters: [isnotnull(sale_month" in get_physical_plan(filtered_df)
    assert read_filtered_lines(store, country="All").count() == len(sales)
