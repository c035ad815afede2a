"""Tests that cell parsers return a typed value or null and never raise. The malformed inputs are synthetic."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.functions import parsing
from tillbook.functions.money import format_dollars
from tillbook.schemas import MONEY_TYPE, PRICE_TYPE, QUANTITY_TYPE


def evaluate(spark, column_fn, values) -> dict:
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_parse_number(spark):
    expected = {
        " 12 ": Decimal(12),
        "+12": Decimal(12),
        ".5": Decimal("0.5"),
        "5.": Decimal(5),
        "1.250000E+00": Decimal("1.25"),
        "1.0005": Decimal("1.001"),
        "-1.0005": Decimal("-1.001"),
        "1.00049999999999999999999999999999999999999999": Decimal(1),
        "999999999.9994": Decimal("999999999.999"),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        **dict.fromkeys(
            [
                "999999999.9995",
                "1e30",
                "1e999999999",
                "NaN",
                "inf",
                "2,50",
                "$4.10",
                "12 pcs",
            ]
        ),
        **dict.fromkeys(["", ".", "1d", "0x10", "1_0", "١٢", "12\n", "\t12", None]),
    }
    assert (
        evaluate(spark, lambda col: parsing.parse_number(col, QUANTITY_TYPE), expected)
        == expected
    )


@pytest.mark.parametrize("dtype", [QUANTITY_TYPE, PRICE_TYPE])
def test_doubles_round_half_up_by_decimal_repr(spark, dtype):
    rng = random.Random(0)
    quantum = Decimal(1).scaleb(-dtype.scale)
    max_unscaled = 10**dtype.precision - 1
    unscaled_values = [
        0,
        max_unscaled,
        *[rng.randrange(10 ** rng.randint(1, dtype.precision)) for _ in range(3_000)],
    ]
    midpoints = [
        float((unscaled + Decimal("0.5")) * quantum) for unscaled in unscaled_values
    ]
    inputs = [
        math.nextafter(midpoint, towards)
        for midpoint in midpoints
        for towards in (0, midpoint, math.inf)
    ]
    rounded = {
        x: Decimal(repr(x)).quantize(quantum, ROUND_HALF_UP)
        for x in [*inputs, *[-x for x in inputs]]
    }
    expected = {
        x: value if abs(value) <= max_unscaled * quantum else None
        for x, value in rounded.items()
    }

    assert (
        evaluate(spark, lambda col: parsing.round_number(col, dtype), expected)
        == expected
    )
    expected_positive = {
        x: value is not None and value > 0 for x, value in expected.items()
    }
    assert (
        evaluate(spark, lambda col: parsing.rounds_to_positive(col, dtype), expected)
        == expected_positive
    )


def test_non_finite_and_out_of_range_doubles_become_null(spark):
    invalid = [math.nan, math.inf, -math.inf, 1e15, -1e300]
    assert set(
        evaluate(
            spark, lambda col: parsing.round_number(col, PRICE_TYPE), invalid
        ).values()
    ) == {None}
    assert set(
        evaluate(
            spark, lambda col: parsing.rounds_to_positive(col, PRICE_TYPE), invalid
        ).values()
    ) == {False}


def test_parse_timestamp(spark):
    expected = {
        " 2011-03-07 ": datetime(2011, 3, 7),
        "2011-03-07T09:05": datetime(2011, 3, 7, 9, 5),
        "2011-03-07 09:05:01.25": datetime(2011, 3, 7, 9, 5, 1, 250_000),
        "3/7/2011 9:05": datetime(2011, 3, 7, 9, 5),
        # This time falls in a DST gap in the session time zone.
        "2011-10-16 00:30": datetime(2011, 10, 16, 0, 30),
        **dict.fromkeys(
            [
                "2011-02-30",
                "13/7/2011 9:05",
                "2011-03-07 24:00",
                "2011-03-07 09:05:60",
                "3/7/2011",
            ]
        ),
        **dict.fromkeys(
            [
                "2011-3-7",
                "2011",
                "12:40",
                "2011-03-07 09:05Z",
                "2011-03-07 09:05:01.1234567",
                "now",
                "",
            ]
        ),
    }
    assert evaluate(spark, parsing.parse_timestamp, expected) == expected


def test_parse_timestamp_with_extra_formats(spark):
    expected = {
        "16.10.2011 00:30": datetime(2011, 10, 16, 0, 30),
        "2011-03-07": datetime(2011, 3, 7),
        "soon": None,
    }
    assert (
        evaluate(
            spark,
            lambda col: parsing.parse_timestamp(col, ["dd.MM.yyyy HH:mm"]),
            expected,
        )
        == expected
    )


def test_parse_excel_date_serial(spark):
    expected_1900 = {
        40_609.5: datetime(2011, 3, 7, 12),
        40_609.999_999: datetime(2011, 3, 8),
        59.0: datetime(1900, 2, 28),
        61.0: datetime(1900, 3, 1),
        **dict.fromkeys([60.0, -1.0, 1e300]),
    }
    expected_1904 = {0.0: datetime(1904, 1, 1), 39_147.5: datetime(2011, 3, 7, 12)}
    assert (
        evaluate(
            spark, lambda col: parsing.parse_date_serial(col, lit(False)), expected_1900
        )
        == expected_1900
    )
    assert (
        evaluate(
            spark, lambda col: parsing.parse_date_serial(col, lit(True)), expected_1904
        )
        == expected_1904
    )


def test_normalizes_customer_ids(spark):
    string_cases = {
        " 412.0 ": "412",
        "412.0.0": "412.0",
        "W-412": "W-412",
        "007": "007",
        "": None,
        ".0": None,
        " NaN ": None,
    }
    assert evaluate(spark, parsing.parse_customer_id, string_cases) == string_cases
    numeric_cases = {12_345_678.0: "12345678", 2.5: "2.5", None: None}
    assert evaluate(spark, parsing.normalize_id, numeric_cases) == numeric_cases


def test_format_dollars_rounds_half_to_even(spark):
    expected = {
        "0": "$0",
        "0.5": "$0",
        "1.5": "$2",
        "1234.5": "$1,234",
        "1234.5000001": "$1,235",
    }
    assert (
        evaluate(spark, lambda col: format_dollars(col.cast(MONEY_TYPE)), expected)
        == expected
    )
