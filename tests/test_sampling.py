"""Tests that bootstrap sampling is uniform and deterministic for a given seed and input."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.ledgers import SAMPLE_SALES, make_clean_lines_df
from tests.support import LARGE_DATA_CONF, rows, run_sql, run_sql_to_pandas
from tillbook.operators.sampling import bootstrap_sample
from tillbook.plans import customers, customers_sql, ingest
from tillbook.plans.inputs import DataFolder
from tillbook.plans.inputs_sql import CLEAN_COLUMNS, LINES
from tillbook.session import settings


def test_sample_has_200_numbered_rows_with_non_null_customer_id(spark, awkward_data):
    amount_casts = ", ".join(
        f"{name}::VARCHAR::DOUBLE AS {name}"
        for name in ("quantity", "unit_price", "line_total")
    )
    population_sql = (
        f"SELECT {CLEAN_COLUMNS} FROM history WHERE customer_id IS NOT NULL"
    )
    columns, population = run_sql(
        awkward_data,
        f"{LINES} SELECT * REPLACE ({amount_casts}) FROM ({population_sql})",
    )
    sample_df = ingest.bootstrap_sample(spark, str(awkward_data))
    assert sample_df.columns == ["draw_no", *columns]
    assert sorted(row[0] for row in rows(sample_df)) == list(range(1, 201))
    assert {row[1:] for row in rows(sample_df)} <= set(population)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    population_df = spark.range(100).selectExpr("least(id, 60) AS value")
    counts = Counter(
        row.value
        for seed in range(8)
        for row in bootstrap_sample(population_df, 100, seed).collect()
    )
    assert counts.total() == 800 and counts[60] == pytest.approx(
        320, abs=4 * math.sqrt(800 * 0.4 * 0.6)
    )
    assert len(counts) >= 60 and max(counts[value] for value in range(60)) <= 22


def test_sample_is_independent_of_row_order_and_partitioning(spark, awkward_data):
    lines_df = DataFolder(spark, str(awkward_data)).history_lines
    with settings(spark, LARGE_DATA_CONF):
        repartitioned_sample = rows(
            bootstrap_sample(lines_df.repartition(7)).orderBy("draw_no")
        )
    assert rows(bootstrap_sample(lines_df).orderBy("draw_no")) == repartitioned_sample


@pytest.mark.parametrize(("sales", "draws"), [(SAMPLE_SALES, 14), ([], 0)])
def test_sample_size_is_capped_at_row_count(spark, sales, draws):
    assert bootstrap_sample(make_clean_lines_df(spark, sales)).count() == draws


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_spend_intervals_match_numpy_bootstrap(spark, sample_data, scale):
    spend_by_segment = (
        run_sql_to_pandas(sample_data / scale, customers_sql.RFM_SEGMENTS)
        .sort_values("customer_id")
        .groupby("segment")
    )
    intervals = customers.segment_spend_intervals(
        spark, str(sample_data / scale)
    ).collect()
    assert {row.segment: row.customers for row in intervals} == dict(
        spend_by_segment.size()
    )
    for row in intervals:
        amounts = spend_by_segment.get_group(row.segment).monetary.to_numpy()
        assert row.mean_monetary == pytest.approx(amounts.mean())
        if row.customers >= 30:
            means = (
                np.random.default_rng(0)
                .choice(amounts, (5_000, len(amounts)))
                .mean(axis=1)
            )
            assert 0.005 <= (means < row.lower_bound).mean() <= 0.06
            assert 0.005 <= (means > row.upper_bound).mean() <= 0.06


def test_small_segment_intervals_are_deterministic_and_within_spend_range(
    spark, awkward_data
):
    spend_by_segment = (
        run_sql_to_pandas(awkward_data, customers_sql.RFM_SEGMENTS)
        .groupby("segment")
        .monetary
    )
    intervals = sorted(
        customers.segment_spend_intervals(spark, str(awkward_data)).collect()
    )
    for row in intervals:
        assert (
            spend_by_segment.min()[row.segment]
            <= row.lower_bound
            <= row.upper_bound
            <= spend_by_segment.max()[row.segment]
        )
    with settings(spark, LARGE_DATA_CONF):
        assert (
            sorted(
                customers.segment_spend_intervals(spark, str(awkward_data)).collect()
            )
            == intervals
        )
