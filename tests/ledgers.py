"""Synthetic sales data for tests, including intentionally invalid values."""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook import schemas
from tillbook.operators.cleaning import clean_lines

RAW_TABLE_SCHEMAS = {
    "invoice_lines": schemas.HISTORY_LINES_SCHEMA,
    "live_lines": schemas.LIVE_LINES_SCHEMA,
    "text_lines": schemas.TEXT_LINES_SCHEMA,
    "workbooks": schemas.WORKBOOK_FILES_SCHEMA,
    "dashboard_filters": schemas.DASHBOARD_REQUESTS_SCHEMA,
}

# The last two sort in opposite orders by code point and by UTF-16 code unit.
COUNTRIES = [
    "Norvessa",
    "norvessa",
    "Norvessa ",
    "",
    "All",
    "Újvarad",
    "瑠海国",
    "Ａ",
    "\U0001f3dd",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    1e15,
    0.0004,
    0.0005,
    0.00005,
    1.0005,
    2.00005,
    -1.0005,
]
EDGE_CASE_NUMBER_STRINGS = [
    None,
    "",
    " 3 ",
    "+12",
    ".5",
    "5.",
    "1.25E+00",
    "0.0004",
    "-2",
    "NaN",
    "inf",
    "2,50",
    "$4",
    "1e30",
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    None,
    "",
    "3/7/2011 9:05",
    "13/7/2011 9:05",
    "2011-02-30",
    " 2011-03-07 ",
    "2011-03-07T09:05",
    "soon",
]
EDGE_CASE_ID_STRINGS = [None, "", "nan", "NaN.0", " 412 ", "412.0", "412.0.0", "W-412"]


def sale(
    timestamp: str | datetime | None = "2011-03-01 10:00",
    quantity=1.0,
    price=1.0,
    **overrides,
) -> dict:
    """Build a raw invoice line with valid defaults, compatible with both the history and live feed schemas."""
    return {
        "invoice": "1001",
        "stockcode": "A1",
        "description": "mug",
        "quantity": None if quantity is None else float(quantity),
        "invoicedate": (
            datetime.fromisoformat(timestamp)
            if isinstance(timestamp, str)
            else timestamp
        ),
        "price": None if price is None else float(price),
        "customer_id": 1,
        "country": "Norvessa",
        "sheet": 0,
        "batch_id": 1,
        "arrived_at": datetime(2025, 3, 1, 12),
        **overrides,
    }


# Eighteen lines covering all six segments. Fields: invoice, product, quantity, timestamp, price, customer, country.
# Results differ if recency counts calendar days, quintiles use ``ntile`` or ids are sorted numerically.
SAMPLE_SALES = [
    sale(
        timestamp,
        quantity,
        price,
        invoice=invoice,
        stockcode=stockcode,
        customer_id=customer_id,
        country=country,
    )
    for invoice, stockcode, quantity, timestamp, price, customer_id, country in [
        ("1001", "A1", 2, "2011-01-10 09:00", 2.5, 11, "France"),
        ("1002", "B2", 10, "2011-02-01 10:00", 12, 22, "Germany"),
        ("1003", "B2", 5, "2011-03-01 15:00", 12, 22, "Germany"),
        ("1004", "300", 4, "2011-06-15 11:00", 100, 9, "Spain"),
        ("1005", "A1", 8, "2011-09-09 08:00", 2.5, 21, "Italy"),
        ("1006", "300", 4, "2011-09-10 09:30", 100, 23, "UK"),
        ("1007", "B2", 5, "2011-10-20 16:00", 12, 21, "Italy"),
        ("1008", "A1", 4, "2011-11-24 10:00", 2.5, 20, "Norway"),
        ("1009", "B2", 1, "2011-11-25 10:00", 12, 23, "UK"),
        ("1009", "B2", 1, "2011-11-25 10:00", 12, 23, "UK"),
        ("1010", "A1", 4, "2011-12-01 13:00", 2.5, 20, "Norway"),
        ("1011", "A1", 3, "2011-12-08 18:00", 2.5, 10, "France"),
        ("1012", "A1", 2, "2011-12-09 12:00", 2.5, 23, "UK"),
        ("1013", "B2", 2, "2011-12-09 17:00", 12, None, "UK"),
        ("C1014", "300", -1, "2011-12-09 18:00", 100, 9, "Spain"),
        ("1015", "A1", 1, "2011-12-05 10:00", 0, 10, "France"),
        ("1016", "A1", 1, None, 2.5, 10, "France"),
        ("1017", "A1", None, "2011-12-06 10:00", 2.5, 10, "France"),
    ]
]


def make_arrow_table(table_name: str, records: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from records using the named raw table's schema."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(RAW_TABLE_SCHEMAS[table_name])
    )


def make_history_df(spark: SparkSession, sales: Sequence[dict]) -> DataFrame:
    """Build a raw history DataFrame from sales records."""
    return spark.createDataFrame(
        make_arrow_table("invoice_lines", sales), schemas.HISTORY_LINES_SCHEMA
    )


def make_live_df(spark: SparkSession, sales: Sequence[dict]) -> DataFrame:
    """Build a raw live feed DataFrame from sales records."""
    return spark.createDataFrame(
        make_arrow_table("live_lines", sales), schemas.LIVE_LINES_SCHEMA
    )


def make_clean_lines_df(spark: SparkSession, sales: Sequence[dict]) -> DataFrame:
    """Build a DataFrame of cleaned invoice lines, dropping invalid sales records."""
    return clean_lines(make_history_df(spark, sales))


def write_dataset(data_dir: Path, **tables: Sequence[dict]) -> Path:
    """Write the raw tables as Parquet, with small row groups so Spark can split them. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in RAW_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet",
            row_group_size=200,
        )
    return data_dir


def _corrupt_line(line: dict, rng: random.Random) -> dict:
    corrupted = dict(line)
    for column in (
        "invoice",
        "stockcode",
        "description",
        "invoicedate",
        "customer_id",
        "country",
    ):
        if rng.random() < 0.04:
            corrupted[column] = None
    for column in ("quantity", "price"):
        if rng.random() < 0.06:
            corrupted[column] = rng.choice(EDGE_CASE_NUMBERS)
    return corrupted


def _generate_invoice(
    rng: random.Random, invoice_no: str, timestamp: datetime, **overrides
) -> list[dict]:
    customer_id = (
        7
        if rng.random() < 0.35
        else rng.randint(1, 45 if "batch_id" in overrides else 37)
    )
    country = COUNTRIES[0] if rng.random() < 0.6 else rng.choice(COUNTRIES)
    product_category = rng.choice("abcde")
    lines = []
    for _ in range(rng.randint(1, 7)):
        line = sale(
            timestamp + timedelta(minutes=rng.choice([0, 0, 1])),
            rng.choice([1, 1, 2, 2, 0.5, 40, -1]),
            rng.choice([1.5, 2.5, 2.5, 0.1, 30]),
            invoice=invoice_no,
            stockcode=f"{rng.randint(8, 11)}{product_category}",
            description=rng.choice(["mug", "MUG", "café\nbowl"]),
            customer_id=customer_id,
            country=country,
            **overrides,
        )
        line = _corrupt_line(line, rng)
        lines += [
            {**line, "sheet": rng.randint(0, 1)}
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))
        ]
    return lines


def _generate_edge_case_history(rng: random.Random) -> list[dict]:
    lines = []
    for _ in range(260):
        day = datetime(2010, 10, 1) + timedelta(
            days=rng.choice([*range(60), *range(130, 470)])
        )
        timestamp = day + timedelta(minutes=rng.choice([0, 600, 1439]))
        lines += _generate_invoice(
            rng, f"{rng.choice(['', '', 'C'])}{rng.randint(1, 900)}", timestamp
        )
    lines += [sale("2011-10-16 00:30", invoice="copied", customer_id=7)] * 600
    lines += [
        sale("2011-11-30 23:59", invoice="stocktake", stockcode=f"{code}a")
        for code in range(60)
    ]
    rng.shuffle(lines)
    return lines


def _generate_edge_case_feed(rng: random.Random) -> list[dict]:
    lines = []
    for batch_id in range(1, 15):
        arrived_at = datetime(2025, 2, 20, 9) + timedelta(days=batch_id // 2 * 3)
        batch = []
        for invoice_no in range(1, 7):
            timestamp = arrived_at - timedelta(
                days=rng.choice([0, 0, 1, 6, 7, 45, 4900]), hours=rng.randint(-3, 3)
            )
            batch += _generate_invoice(
                rng,
                f"LIVE-{invoice_no}",
                timestamp,
                batch_id=batch_id,
                arrived_at=arrived_at,
            )
        lines += batch
        if batch_id % 4 == 0:
            lines += [
                {**line, "arrived_at": arrived_at + timedelta(days=8)}
                for line in batch[2:]
            ]
    rng.shuffle(lines)
    return lines


def _generate_edge_case_export(rng: random.Random) -> list[dict]:
    return [
        {
            **sale(),
            "line_id": line_id,
            "quantity": rng.choice([*EDGE_CASE_NUMBER_STRINGS, "2"]),
            "invoicedate": rng.choice(
                [*EDGE_CASE_TIMESTAMP_STRINGS, "2011-10-16 00:30:00.25"]
            ),
            "price": rng.choice([*EDGE_CASE_NUMBER_STRINGS, "1.00005"]),
            "customer_id": rng.choice(EDGE_CASE_ID_STRINGS),
        }
        for line_id in range(300)
    ]


def _generate_edge_case_requests(rng: random.Random) -> list[dict]:
    dates = [
        None,
        None,
        date(1960, 1, 1),
        date(2018, 1, 1),
        date(2025, 3, 1),
        date(2040, 1, 1),
    ]
    dates += [date(2010, 10, 1) + timedelta(days=rng.randrange(470)) for _ in range(8)]
    return [
        {
            "request_id": request_id,
            "view_mode": rng.choice(
                [None, "Recent (recommended)", "Full history", "recent"]
            ),
            "start_date": rng.choice(dates),
            "end_date": rng.choice(dates),
            "country": rng.choice([None, "All", "Nowhere", *COUNTRIES]),
        }
        for request_id in range(300)
    ]


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> Path:
    """Write a dataset with many ties, duplicates, nulls, invalid numbers and skewed keys."""
    rng = random.Random(seed)
    return write_dataset(
        data_dir,
        invoice_lines=_generate_edge_case_history(rng),
        live_lines=_generate_edge_case_feed(rng),
        text_lines=_generate_edge_case_export(rng),
        dashboard_filters=_generate_edge_case_requests(rng),
    )


def write_purchase_pattern_dataset(data_dir: Path, seed: int = 0) -> Path:
    """Write a sales history with learnable purchase patterns and some corrupted or duplicate lines.

    Each customer orders on weekdays from one product category, with their own frequency and quantity, until they churn.
    """
    rng = random.Random(seed)
    start_time = datetime(2010, 1, 4, 10)
    lines = []
    for customer in range(600):
        mean_interval = rng.uniform(10, 60)
        quantity = rng.randint(1, 9)
        first_day = rng.uniform(-200, 600)
        day = first_day
        churn_day = min(first_day + rng.expovariate(1 / 300), 600)
        while day < churn_day:
            timestamp = start_time + timedelta(days=int(day))
            order = {
                "invoice": f"{customer}-{int(day)}",
                "customer_id": customer,
                "country": COUNTRIES[customer % 3],
            }
            if day >= 0 and timestamp.weekday() < 5:
                for item in rng.sample(range(16), 5):
                    line = sale(
                        timestamp,
                        quantity,
                        2.5,
                        stockcode=f"{customer % 10}-{item}",
                        **order,
                    )
                    lines += (
                        [_corrupt_line(line, rng)] * 2 if rng.random() < 0.1 else [line]
                    )
            day += rng.uniform(0.5, 1.5) * mean_interval
    return write_dataset(data_dir, invoice_lines=lines)


def write_extreme_value_dataset(data_dir: Path, seed: int = 0) -> Path:
    """Write a dataset of boundary values: extreme dates, very large amounts and ids, and many sheets."""
    rng = random.Random(seed)
    history_times = [
        "1899-12-31 23:59:59.999999",
        "1969-12-31 23:59:59.5",
        "1970-01-01",
        "2011-03-01 10:00:00.000001",
    ]
    live_times = [
        "0211-03-01 10:00",
        "1582-10-10 12:00",
        "2011-03-01 10:00",
        "9011-03-01 10:00",
    ]

    def make_line(timestamps: Sequence[str]) -> dict:
        return sale(
            rng.choice(timestamps),
            rng.choice([0.0005, 1, 999_999_999.999, -999_999_999.999]),
            rng.choice([0.00005, 1, 3, 9_999.9999]),
            invoice=rng.choice(
                ["", " ", "null", "a\x00b", "x" * 5_000, *map(str, range(12))]
            ),
            stockcode=rng.choice(["", "null", "`", "a/b", None]),
            customer_id=rng.choice(
                [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1, None]
            ),
            country=rng.choice(["", "null", "Guest", None]),
            sheet=rng.randrange(-20, 20),
            batch_id=rng.choice([-(2**63), 0, 2**63 - 1]),
            arrived_at=datetime.fromisoformat(rng.choice(live_times)),
        )

    history, live = [make_line(history_times) for _ in range(300)], [
        make_line(live_times) for _ in range(150)
    ]
    history += [
        {**line, "sheet": sheet} for line in history[:20] for sheet in (3, 3, 4)
    ]
    dates = [
        None,
        date.min,
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2011, 3, 1),
        date.max,
    ]
    filters = enumerate(product(dates, dates, [None, "null"]))
    requests = [
        {"request_id": i, "start_date": start, "end_date": end, "country": country}
        for i, (start, end, country) in filters
    ]
    return write_dataset(
        data_dir, invoice_lines=history, live_lines=live, dashboard_filters=requests
    )
