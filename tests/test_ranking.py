"""Tests that ranks, quantiles and lookup joins match reference results when a group spans many partitions."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, spark_partition_id

from tests.support import LARGE_DATA_CONF, assert_same_rows, get_physical_plan, rows
from tillbook.operators import joins, ranking, scoring
from tillbook.session import settings

GROUPS = ["big"] * 6 + ["small", None]


@pytest.fixture
def table(spark):
    """Yield a DataFrame with a skewed group, a null group and many ties, using the large-data config."""
    rng = random.Random(0)
    records = [
        {"id": n, "group": rng.choice(GROUPS), "value": rng.choice([1, 1, 2, n])}
        for n in range(400)
    ]
    with settings(spark, LARGE_DATA_CONF):
        yield spark.createDataFrame(pa.Table.from_pylist(records)).repartition(5, "id")


@pytest.fixture
def lookup(spark):
    """Return a lookup table with one row each for the skewed key, the null key and an unmatched key."""
    return spark.createDataFrame(
        pa.table({"group": ["big", None, "unused"], "label": [1, 2, 3]})
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_positions_and_running_totals_match_window_functions(table, by):
    sort_cols = [desc("value"), "id"]
    window = Window.partitionBy(*by)
    expected = table.withColumns(
        {
            "position": row_number().over(window.orderBy(*sort_cols)),
            "population": count("*").over(window),
            "running_total": F.sum("value").over(window.orderBy(*sort_cols)),
            "grand_total": F.sum("value").over(window),
        }
    )
    assert_same_rows(
        ranking.with_position(table, sort_cols, by, amount="value").select(
            *expected.columns
        ),
        expected,
    )


def test_quantiles_are_interpolated_linearly(table):
    records = rows(table.select("group", "value"))
    expected = [
        (
            group,
            "value",
            edge_no,
            float(
                np.quantile(
                    [value for key, value in records if key == group], edge_no / 7
                )
            ),
        )
        for group in set(GROUPS)
        for edge_no in range(8)
    ]
    assert_same_rows(ranking.exact_quantiles(table, ["value"], 7, ["group"]), expected)


def test_nulls_are_excluded_from_quantile_scoring(spark):
    values_df = spark.createDataFrame(
        pa.table({"value": [None, None, None, 10, 20, 30]})
    )
    scored_df = scoring.value_quantile_score(values_df, "value", bins=3, reverse=False)
    assert dict(rows(scored_df)) == {None: None, 10: 1, 20: 2, 30: 3}


def test_sort_rows_breaks_ties_deterministically(table):
    assert rows(ranking.sort_rows(table.drop("group"), [desc("value")])) == sorted(
        rows(table.drop("group")), key=lambda row: (-row[1], row[0])
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("keys", ["true", "group IS NOT NULL"])
def test_lookup_join_matches_null_safe_join(table, lookup, how, keys):
    lookup = lookup.filter(keys)
    expected = table.join(lookup.toDF("key", "label"), expr("group <=> key"), how).drop(
        "key"
    )
    assert_same_rows(joins.lookup_join(table, lookup, ["group"], how), expected)


def test_lookup_join_matches_int_and_long_keys(spark, table):
    int_keys_df = spark.range(3).select(col("id").cast("int").alias("value"))
    assert_same_rows(
        joins.lookup_join(table, int_keys_df, ["value"]), table.filter("value < 3")
    )


def test_lookup_join_splits_skewed_key_across_partitions(table, lookup):
    joined_df = joins.lookup_join(table, lookup, ["group"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.group == "big"}) > 1


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000", True), ("50", False)])
def test_broadcasts_only_tables_within_size_threshold(
    spark, table, lookup, limit, is_broadcast
):
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: limit}):
        plan = get_physical_plan(table.join(joins.broadcast_if_small(lookup), "group"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast
