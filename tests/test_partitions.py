"""Tests that high-cardinality aggregations keep the number of groups per task bounded."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, spark_partition_id

from tests.ledgers import sale, write_dataset
from tests.support import get_physical_plan, stored_plans
from tests.test_against_sql import QUERIES, compare
from tillbook.operators import partitions
from tillbook.session import settings
from tillbook.sources.splits import ROWS_IN_MEMORY_CONF_KEY

NUM_LINES = 4_000
MAX_IN_MEMORY_ROWS = 200
LINE_GROUPING_QUERIES = [
    "invoice_totals",
    "duplicate_lines",
]
CUSTOMER_SCORING_QUERIES = [
    "dashboard_snapshot",
    "live_refresh_cycle",
    "refresh_tables",
]


@pytest.fixture(autouse=True)
def little_memory(spark):
    with settings(spark, {ROWS_IN_MEMORY_CONF_KEY: str(MAX_IN_MEMORY_ROWS)}):
        yield


@pytest.mark.parametrize("size", [NUM_LINES, 4 * NUM_LINES])
def test_groups_per_task_stay_bounded_as_skewed_input_grows(spark, size):
    def count_by_task(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("task", spark_partition_id()).groupBy("task", "key").count()
        )

    skewed_df = spark.range(-size, size, numPartitions=8).select(
        greatest("id", lit(0)).alias("key")
    )
    counts = partitions.aggregate_in_bounded_partitions(
        skewed_df, ["key"], count_by_task
    ).toPandas()
    assert counts.groupby("key")["count"].sum().to_dict() == dict.fromkeys(
        range(size), 1
    ) | {0: size + 1}
    assert (
        counts[counts.key > 0].groupby("task").size().max() <= 1.5 * MAX_IN_MEMORY_ROWS
    )
    assert counts[counts.key == 0]["count"].max() <= size / 4


@pytest.mark.parametrize("name", LINE_GROUPING_QUERIES)
def test_line_grouping_scales_partitions_with_row_count(spark, tmp_path, name):
    unique_lines = [
        sale(invoice=str(n // 8), stockcode=str(n % 8) if n % 8 else None)
        for n in range(NUM_LINES)
    ]
    duplicates = [
        sale(invoice="7", stockcode="1", sheet=n % 3)
        for n in range(5 * MAX_IN_MEMORY_ROWS)
    ]
    data_dir = write_dataset(
        tmp_path / "raw",
        invoice_lines=[*unique_lines, *duplicates, sale(invoice="x", stockcode=None)],
    )
    plan = get_physical_plan(QUERIES[name](spark, str(data_dir)))
    num_partitions = re.search(
        r"hashpartitioning\(invoice_no#\d+, stock_code#.*?(\d+)\)", plan
    )[1]
    assert int(num_partitions) >= NUM_LINES / MAX_IN_MEMORY_ROWS
    compare(spark, data_dir, name)


@pytest.mark.parametrize(
    ("splits", "groups_in_each", "many"),
    [
        (1, 0, False),
        (4, MAX_IN_MEMORY_ROWS // 2, False),
        (1, 2 * MAX_IN_MEMORY_ROWS, True),
        (16, MAX_IN_MEMORY_ROWS // 2, True),
    ],
)
def test_detects_high_cardinality_before_or_after_shuffle(
    spark, splits, groups_in_each, many
):
    df = spark.range(10 * splits * groups_in_each, numPartitions=splits).selectExpr(
        "id div 10 AS key"
    )
    assert partitions.has_many_groups(df, ["key"]) is many


@pytest.mark.parametrize("name", CUSTOMER_SCORING_QUERIES)
def test_customer_scoring_scales_partitions_for_many_small_invoices(
    spark, tmp_path, name
):
    small_invoices = [
        sale(invoice=str(n), customer_id=n % 37, quantity=1 + n % 11)
        for n in range(NUM_LINES)
    ]
    large_invoice = [sale(invoice="7", customer_id=7)] * 5 * MAX_IN_MEMORY_ROWS
    history = [
        *small_invoices,
        *large_invoice,
        sale(invoice=None, customer_id=99),
        sale(invoice="8"),
        sale(customer_id=None),
    ]
    data_dir = write_dataset(
        tmp_path / "raw", invoice_lines=history, live_lines=[sale("2025-03-01 10:00")]
    )
    with stored_plans(spark) as plans:
        compare(spark, data_dir, name)
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#\d+, invoice_no#\d+, (\d+)\)", "".join(plans)
    )
    assert max(map(int, partition_counts)) >= NUM_LINES / MAX_IN_MEMORY_ROWS
