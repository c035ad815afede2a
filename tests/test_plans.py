"""Tests that the physical plans of the core operators scale to large tables."""

import re

import pytest

from tests.support import LARGE_DATA_CONF, get_physical_plan, stored_plans
from tillbook.operators import co_purchases, products, quality, revenue, rfm
from tillbook.operators.baskets import Baskets
from tillbook.operators.cleaning import parse_lines
from tillbook.plans.inputs import DataFolder
from tillbook.session import settings


@pytest.fixture
def data(spark, awkward_data):
    with settings(spark, LARGE_DATA_CONF):
        yield DataFolder(spark, str(awkward_data))


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_and_parsing_avoid_shuffles_and_python_udfs(data):
    for lines_df in (data.lines, parse_lines(data.text_lines)):
        assert set(parse_operators(get_physical_plan(lines_df))) <= {
            "Scan",
            "ColumnarToRow",
            "Filter",
            "Project",
            "Union",
        }


def test_daily_revenue_uses_column_pruning_pushdown_and_partial_aggregation(data):
    plan = get_physical_plan(revenue.daily_revenue(data.history_lines))
    assert (
        "ReadSchema: struct<quantity:double,invoicedate:timestamp_ntz,price:double>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(quantity.*GreaterThanOrEqual\(price",
        plan,
    )
    assert parse_operators(plan)[-4:-1] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_customer_totals_first_shuffle_key_includes_invoice(data):
    first_shuffle = re.search(
        r"hashpartitioning\((.*?)\)",
        get_physical_plan(rfm.customer_totals(data.history_lines)),
    )
    assert "invoice_no" in first_shuffle[1]


def test_top_products_applies_partial_window_limit_before_shuffle(data):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_physical_plan(products.top_products_by_country(data.lines)),
    )


def test_customer_and_product_operators_avoid_single_partition(spark, data):
    with stored_plans(spark) as plans:
        for operator in (
            rfm.customer_ranks,
            products.product_abc_classes,
            quality.invoice_totals,
        ):
            plans.append(get_physical_plan(operator(data.history_lines)))
    assert any("rangepartitioning" in plan for plan in plans)
    # Only the range offsets (one row per sorted range) may be processed in a single task.
    row_level_plans = [plan for plan in plans if "Keys [1]: [_range#" not in plan]
    assert not re.search(
        "SinglePartition|Coalesce|NestedLoop|Cartesian", "".join(row_level_plans)
    )


def test_product_pairs_scans_and_explodes_baskets_once(spark, data):
    with stored_plans(spark) as plans:
        plans.append(
            get_physical_plan(co_purchases.product_pairs(Baskets(data.history_lines)))
        )
    assert sum("PushedFilters" in plan and "invoicedate" in plan for plan in plans) == 1
    assert sum("posexplode" in plan for plan in plans) == 1
