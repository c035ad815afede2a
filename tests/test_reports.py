"""Tests for reports on small datasets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.ledgers import SAMPLE_SALES, sale, write_dataset
from tests.support import assert_same_rows
from tillbook.plans.catalog import named_queries

JAN, FEB, MAR = (date(2011, month, 1) for month in (1, 2, 3))
BASE_TIMESTAMP = datetime(2011, 3, 1, 10)
THREE_MONTH_SALES = [
    sale("2011-01-03 09:00", 10, 2, customer_id=1),
    sale("2011-01-10 11:00", 1, 5, customer_id=2, stockcode="B"),
    sale("2011-02-07 09:30", 15, 3, customer_id=1, description="cup"),
    sale("2011-03-01 10:00", 2, 4, customer_id=2, stockcode="B", description="jug"),
]
REQUESTS = [
    {"request_id": 1},
    {
        "request_id": 2,
        "start_date": MAR,
        "end_date": FEB,
        "view_mode": "Full history",
        "country": "Germany",
    },
    {"request_id": 3, "start_date": date(2012, 1, 1), "country": "Spain"},
]
SALES_AND_RETURNS = [
    sale("2011-02-01", 1, 9, invoice="earlier"),
    sale(BASE_TIMESTAMP, 2, 2, invoice="cheaper"),
    sale(BASE_TIMESTAMP, 1, 3, invoice="dearer"),
    sale("2011-03-05", 1, 4, invoice="later"),
    sale(BASE_TIMESTAMP, -1, 3, invoice="C1"),
    sale(BASE_TIMESTAMP, -2, 1, invoice="C2", customer_id=2),
]
# Four weeks of daily revenue alternating between 10 and 12: median 11, median absolute deviation 1.
STABLE_DAILY_SALES = [
    sale(BASE_TIMESTAMP - timedelta(28 - day), price=10 + day % 2 * 2)
    for day in range(28)
]

# Query name -> (input tables, expected rows).
CASES = {
    "kpi_summary": (
        {"invoice_lines": SAMPLE_SALES, "dashboard_filters": REQUESTS},
        [
            (1, 1145.5, 540.5 / 7, date(2011, 9, 10), "$1,146", "$77", "2011-09-10"),
            (2, 180.0, 90.0, FEB, "$180", "$90", "2011-02-01"),
            (3, 0.0, 29.0, date(2011, 12, 9), "$0", "$29", "2011-12-09"),
        ],
    ),
    "top_countries": (
        {
            "invoice_lines": SAMPLE_SALES,
            "dashboard_filters": [*REQUESTS[1:], {"request_id": 4, "end_date": FEB}],
        },
        [(2, 1, "Germany", 180.0), (4, 1, "Germany", 120.0), (4, 2, "France", 5.0)],
    ),
    "ingest_audit": (
        {
            "invoice_lines": SAMPLE_SALES,
            "live_lines": [sale("2025-01-01", price=math.nan)],
        },
        [
            ("history", 18, datetime(2011, 12, 9, 18), 0, 2, 2, 14),
            ("live", 1, datetime(2025, 1, 1), 1, 1, 0, 0),
            ("all", 19, datetime(2025, 1, 1), 1, 3, 2, 14),
        ],
    ),
    "return_matching": (
        {"invoice_lines": SALES_AND_RETURNS},
        [
            ("1", "A1", "C1", BASE_TIMESTAMP, 1.0, "dearer", BASE_TIMESTAMP, 3.0),
            ("2", "A1", "C2", BASE_TIMESTAMP, 2.0, None, None, None),
        ],
    ),
    "product_return_rates": (
        {"invoice_lines": SALES_AND_RETURNS},
        [("A1", 5.0, 3.0, 20.0, 5.0, 0.25)],
    ),
    "duplicate_lines": (
        {
            "invoice_lines": [
                *[sale(price=2)] * 3,
                *[sale(price=2, sheet=1)],
                sale(price=7),
                sale("2011-03-02"),
            ]
        },
        [(MAR, 1, 2, 6.0, 9.0)],
    ),
    "line_outliers": (
        {
            "invoice_lines": [
                sale(BASE_TIMESTAMP, 1, 5),
                sale(BASE_TIMESTAMP, 2, 0.4),
                sale(BASE_TIMESTAMP, 2, 0.5),
                sale(BASE_TIMESTAMP, 20, 5),
                sale(BASE_TIMESTAMP, 21, 5),
            ]
        },
        [
            ("1001", "A1", BASE_TIMESTAMP, 2.0, 0.4, 2.0, 5.0),
            ("1001", "A1", BASE_TIMESTAMP, 21.0, 5.0, 2.0, 5.0),
        ],
    ),
    "revenue_anomalies": (
        {
            "invoice_lines": [
                *STABLE_DAILY_SALES,
                sale(BASE_TIMESTAMP, price=17),
                sale("2011-03-02", price=12),
            ]
        },
        [("Norvessa", MAR, 17.0, 11.0, 1.0)],
    ),
    "cohort_retention": (
        {"invoice_lines": THREE_MONTH_SALES},
        [
            (JAN, 0, 2, 2, 1.0, 25.0),
            (JAN, 1, 1, 2, 0.5, 45.0),
            (JAN, 2, 1, 2, 0.5, 8.0),
        ],
    ),
    "product_catalog": (
        {
            "invoice_lines": THREE_MONTH_SALES,
            "live_lines": [sale(BASE_TIMESTAMP, 1, 6, stockcode="B")],
        },
        [
            (
                "A1",
                "cup",
                2,
                datetime(2011, 1, 3, 9),
                datetime(2011, 2, 7, 9, 30),
                3.0,
                25.0,
                65.0,
            ),
            ("B", "mug", 2, datetime(2011, 1, 10, 11), BASE_TIMESTAMP, 6.0, 4.0, 19.0),
        ],
    ),
    "price_elasticity": (
        {
            "invoice_lines": [sale(BASE_TIMESTAMP, 8, 1), sale(BASE_TIMESTAMP, 2, 2)]
            * 15
            + [sale(stockcode="one price")] * 30
        },
        [("A1", 30, -2.0, math.log(8))],
    ),
    "customer_growth": (
        {"invoice_lines": THREE_MONTH_SALES},
        [
            (JAN, "new", 2, 25.0, 0.0),
            (FEB, "retained", 1, 45.0, 20.0),
            (FEB, "lapsed", 1, 0.0, 5.0),
            (MAR, "reactivated", 1, 8.0, 0.0),
            (MAR, "lapsed", 1, 0.0, 45.0),
        ],
    ),
    "revenue_bridge": (
        {"invoice_lines": THREE_MONTH_SALES},
        [
            (JAN, 0.0, 0.0, 0.0, 25.0, 0.0, 25.0),
            (FEB, 25.0, 10.0, 15.0, 0.0, -5.0, 45.0),
            (MAR, 45.0, 0.0, 0.0, 8.0, -45.0, 8.0),
        ],
    ),
    "trading_hours": (
        {"invoice_lines": THREE_MONTH_SALES},
        [
            (1, 9, 3, 2, 65.0, 65 / 3),
            (1, 11, 3, 1, 5.0, 5 / 3),
            (2, 10, 1, 1, 8.0, 8.0),
        ],
    ),
    "live_market_shift": (
        {
            "invoice_lines": [sale(price=3), sale(country="Far")],
            "live_lines": [sale(country="Far")],
        },
        [("Norvessa", 0.75, 0.0, -0.75), ("Far", 0.25, 1.0, 0.75)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_same_rows(
        named_queries()[name](spark, str(write_dataset(tmp_path, **tables))), expected
    )
