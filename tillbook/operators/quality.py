"""Data quality checks for rejected sales lines and for anomalies that pass cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    lit,
    nullifzero,
    when,
)

from tillbook.functions.dates import truncate_to_day, extract_year
from tillbook.functions.money import money_sum
from tillbook.operators.cleaning import (
    filter_not_null,
    parse_lines,
    rejection_reason,
    with_totals,
)
from tillbook.operators.columns import union_batches
from tillbook.operators.joins import lookup_join
from tillbook.operators.partitions import aggregate_in_bounded_partitions
from tillbook.operators.ranking import exact_medians
from tillbook.schemas import PARSED_LINES_SCHEMA

RECENT_YEAR = 2020
MAX_PIVOT_SHEETS = 16


def ingest_audit(parsed_lines: DataFrame, since_year: int = RECENT_YEAR) -> DataFrame:
    """Return a one-row audit of lines before cleaning: row counts, latest timestamp and rejections per rule."""
    reason = rejection_reason()
    return parsed_lines.agg(
        count("*").alias("raw_rows"),
        F.max("invoice_ts").alias("latest_ts"),
        count_if(extract_year(col("invoice_ts")) >= since_year).alias("recent_rows"),
        count_if(reason.startswith("bad_")).alias("incomplete_rows"),
        count_if(reason.endswith("_not_positive")).alias("not_positive_rows"),
        count_if(reason.isNull()).alias("valid_rows"),
    )


def audit_by_origin(**lines_by_origin: DataFrame) -> DataFrame:
    """Run ``ingest_audit`` on each named table of parsed lines and add a combined "all" row."""
    audits = union_batches(
        *[
            ingest_audit(lines).withColumn("origin", lit(name))
            for name, lines in lines_by_origin.items()
        ]
    )
    agg_exprs = [
        (F.max if name == "latest_ts" else F.sum)(name).alias(name)
        for name in audits.drop("origin").columns
    ]
    return (
        audits.withColumn("origin", explode(array("origin", lit("all"))))
        .groupBy("origin")
        .agg(*agg_exprs)
    )


def validate_text_lines(text_lines: DataFrame) -> DataFrame:
    """Parse text lines, keeping the raw values and adding the rejection ``reason``, if any."""
    raw_aliases = {
        "invoicedate": "raw_time",
        "quantity": "raw_quantity",
        "price": "raw_price",
    }
    passthrough_columns = [
        "line_id",
        *[col(name).alias(alias) for name, alias in raw_aliases.items()],
    ]
    return with_totals(parse_lines(text_lines, passthrough_columns)).withColumn(
        "reason", rejection_reason()
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Return one row per invoice number, flagged as ``reused`` if it spans multiple customers or days."""
    lines = filter_not_null(lines, "invoice_no")
    # Counting distinct products shuffles a row for nearly every line, so select only the required columns.
    items = lines.select("invoice_no", "stock_code")
    items = aggregate_in_bounded_partitions(
        items, items.columns, lambda df: df.distinct()
    )
    product_counts = items.groupBy("invoice_no").agg(
        count("stock_code").alias("products")
    )
    orders = lines.groupBy("invoice_no", "customer_id").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("sale_date").alias("last_day"),
        count("*").alias("line_count"),
        money_sum("line_total").alias("revenue"),
    )
    customer_count = count("customer_id")
    invoices = orders.groupBy("invoice_no").agg(
        F.min("first_ts").alias("invoice_ts"),
        F.sum("line_count").alias("line_count"),
        money_sum("revenue").alias("revenue"),
        when(customer_count == 1, F.min("customer_id")).alias("customer_id"),
        (
            (customer_count > 1)
            | (truncate_to_day(F.min("first_ts")) < F.max("last_day"))
        ).alias("reused"),
    )
    return invoices.join(product_counts, "invoice_no").select(
        "invoice_no",
        "invoice_ts",
        "line_count",
        "products",
        "revenue",
        "customer_id",
        "reused",
    )


def _sum_duplicate_revenue(duplicate_count: Column) -> Column:
    """Sum the revenue of ``duplicate_count`` copies of each line, multiplying in an order that preserves precision."""
    units = (col("quantity") * duplicate_count).cast("decimal(23,3)")
    return money_sum(units * col("unit_price"))


def _count_duplicates(lines: DataFrame, sheets: list) -> DataFrame:
    """Return each distinct line with its total count (``copies``) and maximum per-sheet count (``on_one_sheet``).

    In the common case of few ``sheets``, a conditional count per sheet avoids a second aggregation.
    """
    if 0 < len(sheets) <= MAX_PIVOT_SHEETS:
        max_per_sheet = array_max(
            array(*[count_if(col("sheet").eqNullSafe(sheet)) for sheet in sheets])
        )
        return lines.groupBy(*PARSED_LINES_SCHEMA.names).agg(
            count("*").alias("copies"), max_per_sheet.alias("on_one_sheet")
        )
    return (
        lines.groupBy(*PARSED_LINES_SCHEMA.names, "sheet")
        .count()
        .groupBy(*PARSED_LINES_SCHEMA.names)
        .agg(F.sum("count").alias("copies"), F.max("count").alias("on_one_sheet"))
    )


def duplicate_lines(lines_with_sheet: DataFrame) -> DataFrame:
    """Return duplicate counts, excess revenue and deduplicated revenue for each day with duplicates.

    On the sheet with the most copies of a line, copies after the first count as repeats (duplicate data entry).
    Copies on other sheets count as overlap between sheets.
    """
    lines = lines_with_sheet.select(*PARSED_LINES_SCHEMA.names, "sheet")
    sheets = [
        row.sheet for row in lines.select("sheet").distinct().take(MAX_PIVOT_SHEETS + 1)
    ]
    return (
        with_totals(
            aggregate_in_bounded_partitions(
                lines,
                PARSED_LINES_SCHEMA.names,
                lambda df: _count_duplicates(df, sheets),
            )
        )
        .groupBy("sale_date")
        .agg(
            F.sum(col("copies") - col("on_one_sheet")).alias("overlap_lines"),
            F.sum(col("on_one_sheet") - 1).alias("repeat_lines"),
            _sum_duplicate_revenue(nullifzero(col("copies") - 1)).alias(
                "excess_revenue"
            ),
            money_sum("line_total").alias("distinct_revenue"),
        )
        .filter("overlap_lines + repeat_lines > 0")
    )


def line_outliers(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Return lines with quantity above, or price above or below, the product median by more than ``factor`` times."""
    lines = filter_not_null(lines, "stock_code").select(
        "invoice_no", "stock_code", "invoice_ts", "quantity", "unit_price"
    )
    medians = exact_medians(lines, ["quantity", "unit_price"], ["stock_code"]).select(
        "stock_code",
        col("median_quantity").cast("decimal(13,4)"),
        col("median_unit_price").cast("decimal(15,5)").alias("median_price"),
    )
    price = col("unit_price")
    median_price = col("median_price")
    return lookup_join(lines, medians, ["stock_code"]).filter(
        (col("quantity") > col("median_quantity") * factor)
        | (price > median_price * factor)
        | (price * factor < median_price)
    )
