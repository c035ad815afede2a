"""Read XLSX ledgers in parallel. XLSX is not splittable, so work is parallelized across files."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, sha2, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.parsing import parse_date_serial
from tillbook.operators.cleaning import parse_lines
from tillbook.operators.joins import with_group_aggregates
from tillbook.operators.partitions import ensure_parallelism
from tillbook.schemas import (
    LEDGER_HEADERS,
    PARSED_LINES_SCHEMA,
    RAW_LINES_SCHEMA,
    WORKBOOK_FILES_SCHEMA,
    WORKBOOK_REPORT_SCHEMA,
)
from tillbook.sources import xlsx
from tillbook.sources.tables import parquet_scan

XLSX_GLOB = "*.[xX][lL][sS][xX]"
LINE_KEY = ["workbook_id", "sheet", "sheet_row"]

DECODED_LINE_SCHEMA = "sheet int, sheet_row int, cells array<string>, date_is_serial boolean, from_1904 boolean"

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def as_workbook_files(binary_files_df: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to the workbook files schema, deriving each ID from the path."""
    return binary_files_df.select(
        xxhash64("path").alias("workbook_id"),
        col("path").alias("file_name"),
        col("content").alias("file_bytes"),
    )


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per workbook from an XLSX file, a folder of them, or a ``.parquet`` table of their bytes."""
    if str(path).rstrip("/").endswith(".parquet"):
        return parquet_scan(spark, path, WORKBOOK_FILES_SCHEMA)
    return as_workbook_files(
        spark.read.load(
            str(path), "binaryFile", pathGlobFilter=XLSX_GLOB, recursiveFileLookup=True
        )
    )


def _parse_decoded_lines(decoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = {
        name: (
            col("cells")[columns.index(header)]
            if header in columns
            else lit(None).cast("string")
        )
        for header, name in zip(LEDGER_HEADERS, RAW_LINES_SCHEMA.names, strict=True)
    }
    date_serial = when(col("date_is_serial"), cells["invoicedate"].try_cast("double"))
    serial_time = parse_date_serial(col("serial"), col("from_1904")).alias(
        "serial_time"
    )
    passthrough_columns = [
        *WORKBOOK_REPORT_SCHEMA.names,
        "sheet",
        "sheet_row",
        serial_time,
    ]
    parsed_df = parse_lines(
        decoded_df.withColumns({**cells, "serial": date_serial}), passthrough_columns
    )
    return parsed_df.withColumn(
        "invoice_ts", coalesce("serial_time", "invoice_ts")
    ).drop("serial_time")


def decode_workbooks(
    df: DataFrame,
    sheets: Sequence[int] = (0, 1),
    columns: Sequence[str] = LEDGER_HEADERS,
) -> DataFrame:
    """Decode each workbook file once, producing the input for both ``workbook_lines`` and ``workbook_report``.

    A workbook is valid if each of ``sheets`` has all the headers in ``columns`` in its first row.
    """
    df = ensure_parallelism(df, "workbook_id")
    schema = StructType(
        [*WORKBOOK_REPORT_SCHEMA, *StructType.fromDDL(DECODED_LINE_SCHEMA)]
    )
    decode = partial(
        xlsx.decode_batches,
        sheets=tuple(sheets),
        headers=tuple(columns),
        schema=to_arrow_schema(schema),
    )
    return _parse_decoded_lines(
        df.withColumn("digest", sha2("file_bytes", 256)).mapInArrow(decode, schema),
        columns,
    )


def workbook_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the typed, uncleaned lines of valid workbooks, keyed by workbook, sheet and row."""
    return decoded_df.where("status IS NULL").select(
        *LINE_KEY, *PARSED_LINES_SCHEMA.names
    )


def workbook_report(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, content digest and, if it is valid, its ``line_count``."""
    return decoded_df.where("status IS NOT NULL").select(*WORKBOOK_REPORT_SCHEMA.names)


def workbook_scan(
    spark: SparkSession,
    path: str,
    sheets: Sequence[int] = (0, 1),
    columns: Sequence[str] = LEDGER_HEADERS,
) -> DataFrame:
    """Read the typed lines of all valid workbooks at ``path``. Fields omitted from ``columns`` are null."""
    return workbook_lines(
        decode_workbooks(read_workbook_files(spark, path), sheets, columns)
    )


def validate_workbooks(df: DataFrame) -> DataFrame:
    """Return each file's status and line count. For duplicates, ``copy_of`` is the lowest ID with the same bytes."""
    report_df = with_group_aggregates(
        workbook_report(decode_workbooks(df)), ["digest"], original=F.min("workbook_id")
    )
    return report_df.select(
        "workbook_id",
        "status",
        "line_count",
        nullif("original", "workbook_id").alias("copy_of"),
    )
