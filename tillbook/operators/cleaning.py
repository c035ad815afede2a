"""Clean raw invoice lines without a shuffle, for both batch and streaming DataFrames.

A line is valid if it has a timestamp and its rounded quantity and price are both positive. Returns are
therefore dropped by sign, regardless of invoice number. Duplicate lines and guest purchases are kept.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FractionalType,
    StringType,
    StructField,
    TimestampType,
)

from tillbook.functions import parsing
from tillbook.functions.dates import truncate_to_day, from_epoch
from tillbook.functions.money import line_total
from tillbook.operators.columns import require_columns, normalize_headers
from tillbook.schemas import PRICE_TYPE, QUANTITY_TYPE, RAW_LINES_SCHEMA


def as_text(field: StructField) -> Column:
    """Convert a raw column of any type to a string, formatting whole numbers as plain digits."""
    column = col(field.name)
    return (
        parsing.normalize_id(column)
        if isinstance(field.dataType, FractionalType)
        else column.cast("string")
    )


def as_timestamp(field: StructField) -> Column:
    """Convert a raw column of any type to ``timestamp_ntz``, using UTC for timezone-aware timestamps."""
    column = col(field.name)
    match field.dataType:
        case StringType():
            return parsing.parse_timestamp(column)
        case TimestampType():
            return from_epoch("MICROSECOND", unix_micros(column))
    return column.cast("timestamp_ntz")


def _as_decimal(field: StructField, dtype: DecimalType) -> Column:
    column = col(field.name)
    match field.dataType:
        case StringType():
            return parsing.parse_number(column, dtype)
        case DoubleType():
            return parsing.round_number(column, dtype)
    return column.try_cast(dtype)


def _as_customer_id(field: StructField) -> Column:
    return (
        parsing.parse_customer_id(col(field.name))
        if field.dataType == StringType()
        else as_text(field)
    )


@lru_cache
def _parsed_columns(
    _application_id: str, *raw_fields: StructField
) -> tuple[Column, ...]:
    """Build the eight raw columns' parsing expressions, cached per Spark application for reuse across batches."""
    (
        invoice,
        stockcode,
        description,
        quantity,
        invoicedate,
        price,
        customer_id,
        country,
    ) = raw_fields
    return (
        as_text(invoice).alias("invoice_no"),
        as_text(stockcode).alias("stock_code"),
        as_text(description).alias("description"),
        _as_decimal(quantity, QUANTITY_TYPE).alias("quantity"),
        as_timestamp(invoicedate).alias("invoice_ts"),
        _as_decimal(price, PRICE_TYPE).alias("unit_price"),
        _as_customer_id(customer_id).alias("customer_id"),
        as_text(country).alias("country"),
    )


def parse_lines(raw: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Standardize the column names and types of raw lines without dropping any rows.

    The eight raw columns may be typed or strings. Other columns are dropped unless listed in ``keep``.
    """
    raw = normalize_headers(raw)
    require_columns(raw.columns, RAW_LINES_SCHEMA.names)
    fields = [raw.schema[name] for name in RAW_LINES_SCHEMA.names]
    return raw.select(
        *keep, *_parsed_columns(raw.sparkSession.sparkContext.applicationId, *fields)
    )


def union_with_live(history: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Union historical and live lines, parsing each first because their ID types may differ."""
    return (
        parse_lines(history)
        if live is None
        else parse_lines(history).unionByName(parse_lines(live))
    )


def drop_incomplete(parsed: DataFrame, require_customer: bool = False) -> DataFrame:
    """Drop lines with a null timestamp, quantity or price, and optionally those with a null customer ID."""
    required = ["invoice_ts", "quantity", "unit_price"]
    return parsed.dropna(
        subset=[*required, "customer_id"] if require_customer else required
    )


def filter_positive_lines(parsed: DataFrame) -> DataFrame:
    """Drop returns, write-offs and zero-price stock corrections."""
    return parsed.filter((col("quantity") > 0) & (col("unit_price") > 0))


def rejection_reason() -> Column:
    """Return the first validation rule that a parsed line fails, or null for a valid line."""
    quantity = col("quantity")
    price = col("unit_price")
    return (
        when(col("invoice_ts").isNull(), "bad_time")
        .when(quantity.isNull(), "bad_quantity")
        .when(price.isNull(), "bad_price")
        .when(quantity <= 0, "quantity_not_positive")
        .when(price <= 0, "price_not_positive")
    )


def with_totals(parsed: DataFrame) -> DataFrame:
    """Add the ``line_total`` and ``sale_date`` columns."""
    return parsed.withColumns(
        {
            "line_total": line_total(col("quantity"), col("unit_price")),
            "sale_date": truncate_to_day(col("invoice_ts")),
        }
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that pass validation, with ``line_total`` and ``sale_date`` added."""
    return with_totals(filter_positive_lines(drop_incomplete(parsed)))


def _supports_filter_pushdown(raw: DataFrame) -> bool:
    """Return whether the source column types allow the validation filters to be pushed down to the scan."""
    return {
        ("quantity", "double"),
        ("price", "double"),
        ("invoicedate", "timestamp_ntz"),
    } <= set(raw.dtypes)


def clean_lines(raw: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Return a raw table's valid lines in the clean schema, preceded by any columns in ``keep``."""
    raw = normalize_headers(raw)
    if not _supports_filter_pushdown(raw):
        return filter_valid_lines(parse_lines(raw, keep))
    valid_lines = raw.filter(
        col("invoicedate").isNotNull()
        & parsing.rounds_to_positive(col("quantity"), QUANTITY_TYPE)
        & parsing.rounds_to_positive(col("price"), PRICE_TYPE)
    )
    return with_totals(parse_lines(valid_lines, keep))


def return_lines(raw: DataFrame) -> DataFrame:
    """Extract otherwise valid lines with negative quantities, in the clean schema with quantities made positive."""
    raw = normalize_headers(raw)
    candidates = raw.filter("quantity < 0") if _supports_filter_pushdown(raw) else raw
    return filter_valid_lines(
        parse_lines(candidates).withColumn("quantity", -col("quantity"))
    )


def clean_transactions(history: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Return the valid lines from the raw history and the optional raw live feed."""
    return (
        clean_lines(history)
        if live is None
        else clean_lines(history).unionByName(clean_lines(live))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
