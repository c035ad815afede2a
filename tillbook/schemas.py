"""Names, columns and types of the tables that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Amounts use decimals because floating-point sums are order-dependent and could change a ranking.
# MONEY_TYPE leaves eight digits of precision headroom so that arithmetic on sums stays exact.
QUANTITY_TYPE = DecimalType(12, 3)
PRICE_TYPE = DecimalType(14, 4)
LINE_TOTAL_TYPE = DecimalType(27, 7)
MONEY_TYPE = DecimalType(30, 7)

# Sales ledger column headers as they appear in source workbooks.
LEDGER_HEADERS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

CLEAN_TABLE = "clean_transactions"
DAILY_TABLE = "daily_revenue"
COUNTRY_DAY_TABLE = "country_days"
SEGMENT_TABLE = "rfm_segments"
LIVE_TABLE = "live_lines"
WORKBOOK_REPORT_TABLE = "workbook_report"


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, dtype) for name, dtype in column_types.items()]


def with_string_ids(schema: StructType) -> StructType:
    """Return a copy of the schema with ``customer_id`` as a string column."""
    return StructType(
        [
            StructField(f.name, StringType()) if f.name == "customer_id" else f
            for f in schema
        ]
    )


RAW_LINES_SCHEMA = StructType(
    _fields(
        invoice=StringType(),
        stockcode=StringType(),
        description=StringType(),
        quantity=DoubleType(),
        invoicedate=TimestampNTZType(),
        price=DoubleType(),
        customer_id=LongType(),
        country=StringType(),
    )
)
HISTORY_LINES_SCHEMA = StructType(
    RAW_LINES_SCHEMA.fields + _fields(sheet=IntegerType())
)
LIVE_LINES_SCHEMA = StructType(
    _fields(batch_id=LongType(), arrived_at=TimestampNTZType())
    + RAW_LINES_SCHEMA.fields
)
SOURCE_FILE_COLUMN = "source_file"
ARRIVING_LINES_SCHEMA = StructType(
    [*LIVE_LINES_SCHEMA, StructField(SOURCE_FILE_COLUMN, StringType())]
)
STORED_LIVE_LINES_SCHEMA = StructType(
    with_string_ids(LIVE_LINES_SCHEMA).fields + _fields(append_no=LongType())
)
TEXT_LINES_SCHEMA = StructType(
    _fields(line_id=LongType(), **dict.fromkeys(RAW_LINES_SCHEMA.names, StringType()))
)

PARSED_LINES_SCHEMA = StructType(
    _fields(
        invoice_no=StringType(),
        stock_code=StringType(),
        description=StringType(),
        quantity=QUANTITY_TYPE,
        invoice_ts=TimestampNTZType(),
        unit_price=PRICE_TYPE,
        customer_id=StringType(),
        country=StringType(),
    )
)
CLEAN_LINES_SCHEMA = StructType(
    PARSED_LINES_SCHEMA.fields
    + _fields(line_total=LINE_TOTAL_TYPE, sale_date=DateType())
)

DAILY_REVENUE_SCHEMA = StructType(_fields(sale_date=DateType(), revenue=MONEY_TYPE))

SEGMENTS_SCHEMA = StructType(
    _fields(
        customer_id=StringType(),
        recency=LongType(),
        frequency=LongType(),
        monetary=MONEY_TYPE,
        r_score=IntegerType(),
        f_score=IntegerType(),
        m_score=IntegerType(),
        rfm_code=StringType(),
        segment=StringType(),
    )
)

WORKBOOK_FILES_SCHEMA = StructType(
    _fields(workbook_id=LongType(), file_name=StringType(), file_bytes=BinaryType())
)
WORKBOOK_REPORT_SCHEMA = StructType(
    _fields(
        workbook_id=LongType(),
        file_name=StringType(),
        digest=StringType(),
        status=StringType(),
        line_count=LongType(),
    )
)

DASHBOARD_REQUESTS_SCHEMA = StructType(
    _fields(
        request_id=LongType(),
        view_mode=StringType(),
        start_date=DateType(),
        end_date=DateType(),
        country=StringType(),
    )
)
