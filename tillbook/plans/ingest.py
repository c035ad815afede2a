"""Queries that ingest, clean and validate raw sales data."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import imports, refresh
from tillbook.operators import quality, sampling
from tillbook.operators.cleaning import (
    clean_lines,
    filter_not_null,
    parse_lines,
    with_totals,
)
from tillbook.operators.columns import union_batches, cast_decimals_to_double
from tillbook.operators.revenue import aggregate_line_totals
from tillbook.plans.inputs import DataFolder, output_folder, output_store
from tillbook.schemas import (
    CLEAN_TABLE,
    DAILY_TABLE,
    PARSED_LINES_SCHEMA,
    SEGMENT_TABLE,
)
from tillbook.sources.tables import union_raw
from tillbook.sources.workbooks import validate_workbooks


def workbook_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all XLSX workbooks into a single typed table of raw lines."""
    store = imports.ingest_workbooks(
        spark, DataFolder(spark, data_dir).workbook_path, output_folder(spark, out_dir)
    )
    return cast_decimals_to_double(store.read(imports.RAW_TABLE))


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook, count its lines and flag duplicate workbooks."""
    return validate_workbooks(DataFolder(spark, data_dir).workbooks)


def convert_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clean lines and daily revenue from the workbooks and live feed; return revenue and line count per day."""
    data = DataFolder(spark, data_dir)
    store = imports.convert_workbooks(
        spark, data.workbook_path, data.live_path, output_folder(spark, out_dir)
    )
    line_counts = (
        store.read(CLEAN_TABLE)
        .groupBy("sale_date")
        .count()
        .withColumnRenamed("count", "line_count")
    )
    return cast_decimals_to_double(
        store.read(DAILY_TABLE).join(line_counts, "sale_date")
    )


def segment_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute customer RFM scores from the workbooks and write the segment table."""
    store = imports.segment_workbooks(
        spark, DataFolder(spark, data_dir).workbook_path, output_folder(spark, out_dir)
    )
    return cast_decimals_to_double(store.read(SEGMENT_TABLE))


def refresh_from_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh all three tables from a single read of the workbooks and live feed; summarize by day or customer."""
    data = DataFolder(spark, data_dir)
    store = imports.refresh_from_workbooks(
        spark, data.workbook_path, data.live_path, output_folder(spark, out_dir)
    )

    def select_summary(
        table: str,
        df: DataFrame,
        label: str,
        row_count: str,
        amount: str,
        *extra_cols: str,
    ) -> DataFrame:
        exprs = [
            f"'{table}' AS table_name",
            f"string({label}) AS label",
            f"{row_count} AS row_count",
        ]
        return df.selectExpr(*exprs, f"double({amount}) AS amount", *extra_cols)

    return union_batches(
        select_summary(
            CLEAN_TABLE,
            aggregate_line_totals(store.read(CLEAN_TABLE), "sale_date"),
            "sale_date",
            "line_count",
            "revenue",
        ),
        select_summary(
            DAILY_TABLE, store.read(DAILY_TABLE), "sale_date", "1L", "revenue"
        ),
        select_summary(
            SEGMENT_TABLE,
            store.read(SEGMENT_TABLE),
            "customer_id",
            "1L",
            "monetary",
            "rfm_code",
            "segment",
        ),
    )


def clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid historical and live lines, partitioned by sale month."""
    data = DataFolder(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    return cast_decimals_to_double(
        refresh.consolidate_ledgers(
            spark, [data.history_path], [data.live_path], out_dir
        )
    )


def consolidate_ledgers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid lines from the typed history, its text export and the live feed to one clean table."""
    data = DataFolder(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    history_paths = [data.history_path, data.text_path]
    return cast_decimals_to_double(
        refresh.consolidate_ledgers(spark, history_paths, [data.live_path], out_dir)
    )


def union_raw_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union raw historical and live rows and write them to one table with the merged schema."""
    data = DataFolder(spark, data_dir)
    return output_store(spark, out_dir).write_snapshot(
        "raw_lines", union_raw(data.history, data.live)
    )


def parse_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a text export into typed columns, with nulls for unparseable values."""
    return cast_decimals_to_double(
        parse_lines(DataFolder(spark, data_dir).text_lines, keep=["line_id"])
    )


def quarantine_text_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a text export's valid lines and return the quarantined lines with their rejection reasons."""
    store = imports.import_text_lines(
        spark, DataFolder(spark, data_dir).text_path, output_folder(spark, out_dir)
    )
    return store.read(imports.QUARANTINE_TABLE)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw historical and live data and count the rows each cleaning rule drops."""
    data = DataFolder(spark, data_dir)
    return quality.audit_by_origin(
        history=parse_lines(data.history), live=parse_lines(data.live)
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical lines by invoice, flagging invoice numbers reused across customers or dates."""
    return cast_decimals_to_double(
        quality.invoice_totals(DataFolder(spark, data_dir).history_lines)
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily excess revenue from duplicate lines within or across sheets."""
    return cast_decimals_to_double(
        quality.duplicate_lines(
            clean_lines(DataFolder(spark, data_dir).history, keep=["sheet"])
        )
    )


def line_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines whose quantity or price is an outlier relative to the product's median."""
    return cast_decimals_to_double(
        quality.line_outliers(DataFolder(spark, data_dir).history_lines)
    )


def bootstrap_sample(
    spark: SparkSession, data_dir: str, n: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample, with replacement, of valid lines with a non-null customer ID."""
    population = filter_not_null(
        DataFolder(spark, data_dir).history_lines, "customer_id"
    ).select(*PARSED_LINES_SCHEMA.names)
    sample = sampling.bootstrap_sample(
        population, n, seed, bucket_by=["invoice_no", "stock_code", "invoice_ts"]
    )
    return cast_decimals_to_double(with_totals(sample))
