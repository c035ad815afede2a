"""Tests for RFM scores and segments on datasets small enough to verify by hand."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pandas as pd
from pyspark.sql.functions import col

from tests.ledgers import SAMPLE_SALES, make_clean_lines_df, sale
from tests.support import LARGE_DATA_CONF, assert_same_rows, rows
from tillbook.functions.segments import assign_segment
from tillbook.operators.rfm import METRICS, rfm_segments
from tillbook.session import settings


def test_rfm_segments_for_sample_sales(spark):
    segments_df = rfm_segments(make_clean_lines_df(spark, SAMPLE_SALES)).select(
        "customer_id", *METRICS, "rfm_code", "segment"
    )
    expected = [
        ("23", 1, 3, 429.0, "555", "Champions"),
        ("9", 178, 1, 400.0, "225", "Big Spenders"),
        ("22", 283, 2, 180.0, "154", "At Risk"),
        ("21", 50, 2, 80.0, "343", "Loyal"),
        ("20", 8, 2, 20.0, "432", "Others"),
        ("10", 1, 1, 7.5, "511", "New Customers"),
        ("11", 334, 1, 5.0, "111", "Others"),
    ]
    assert_same_rows(segments_df, expected)


def test_rfm_scores_for_single_customer(spark):
    assert rows(
        rfm_segments(make_clean_lines_df(spark, [sale()])).select("recency", "rfm_code")
    ) == [(1, "511")]


def test_recency_ties_share_score_and_other_ties_break_by_string_id(spark):
    segments_df = rfm_segments(
        make_clean_lines_df(
            spark,
            [sale(customer_id=customer_id) for customer_id in (8, 9, 10, 11, 100)],
        )
    )
    expected_codes = {"10": "511", "100": "522", "11": "533", "8": "544", "9": "555"}
    assert dict(rows(segments_df.select("customer_id", "rfm_code"))) == expected_codes


def test_null_invoice_counts_toward_monetary_but_not_frequency(spark):
    segments_df = rfm_segments(
        make_clean_lines_df(spark, [sale(invoice=None), sale(invoice=None)])
    )
    assert rows(segments_df.select("frequency", "monetary")) == [(0, 2)]


def test_scores_match_pandas_qcut_across_customer_counts(spark):
    sizes = range(2, 25)
    sales = [
        sale(
            datetime(2011, 1, 1) + timedelta(n**2),
            price=1 + n**3,
            customer_id=n,
            country=str(size),
        )
        for size in sizes
        for n in range(size)
    ]
    with settings(spark, LARGE_DATA_CONF):
        scored_pdf = rfm_segments(
            make_clean_lines_df(spark, sales), by=["country"]
        ).toPandas()
    assert len(scored_pdf) == sum(sizes)
    for _, country_pdf in scored_pdf.groupby("country"):
        assert list(country_pdf.m_score) == list(
            pd.qcut(country_pdf.monetary.astype(float), 5, labels=False) + 1
        )
        assert list(country_pdf.r_score) == list(
            5 - pd.qcut(country_pdf.recency, 5, labels=False)
        )


def test_each_score_combination_maps_to_one_segment(spark):
    scores_df = spark.createDataFrame(
        pd.DataFrame(product(range(1, 6), repeat=3), columns=["r", "f", "m"])
    )
    segments_df = scores_df.withColumn(
        "segment", assign_segment(col("r"), col("f"), col("m"))
    )
    segment_by_scores = {
        (r, f, m): segment for r, f, m, segment in segments_df.collect()
    }
    expected_counts = {
        "Champions": 8,
        "Loyal": 19,
        "New Customers": 20,
        "At Risk": 18,
        "Big Spenders": 12,
        "Others": 48,
    }
    assert Counter(segment_by_scores.values()) == expected_counts
    assert segment_by_scores[5, 1, 5] == "New Customers"
