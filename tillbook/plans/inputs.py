"""Input tables in a data folder, each stored as a Parquet file or directory named ``<table>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_lines, clean_transactions
from tillbook.operators.revenue import daily_revenue
from tillbook.operators.rfm import rfm_segments
from tillbook.schemas import (
    DASHBOARD_REQUESTS_SCHEMA,
    LIVE_LINES_SCHEMA,
    RAW_LINES_SCHEMA,
    TEXT_LINES_SCHEMA,
    WORKBOOK_FILES_SCHEMA,
)
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.store import Store
from tillbook.sources.tables import parquet_scan, read_history, read_live
from tillbook.sources.workbooks import read_workbook_files
from tillbook.streaming.sources import replay


class DataFolder:
    """Lazy access to a folder's raw tables and the derived tables that most queries start from."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.history_path = f"{path}/invoice_lines.parquet"
        self.live_path = f"{path}/live_lines.parquet"
        self.text_path = f"{path}/text_lines.parquet"
        self.workbook_path = f"{path}/workbooks.parquet"
        self.request_path = f"{path}/dashboard_filters.parquet"

    @cached_property
    def history(self) -> DataFrame:
        """The raw sales history."""
        return read_history(self._spark, self.history_path)

    @cached_property
    def live(self) -> DataFrame:
        """The raw live feed, or an empty DataFrame if it is missing."""
        return read_live(self._spark, self.live_path)

    @cached_property
    def text_lines(self) -> DataFrame:
        """Invoice lines exported with every value as a string."""
        return parquet_scan(self._spark, self.text_path, TEXT_LINES_SCHEMA)

    @cached_property
    def workbooks(self) -> DataFrame:
        """One row per XLSX workbook."""
        return read_workbook_files(self._spark, self.workbook_path)

    @cached_property
    def requests(self) -> DataFrame:
        """The filter settings for each dashboard request."""
        return parquet_scan(self._spark, self.request_path, DASHBOARD_REQUESTS_SCHEMA)

    @cached_property
    def live_stream(self) -> DataFrame:
        """The raw live feed replayed as a stream of micro-batches."""
        return replay(
            self._spark, self.live_path, LIVE_LINES_SCHEMA, RAW_LINES_SCHEMA.names
        )

    @cached_property
    def workbook_stream(self) -> DataFrame:
        """The XLSX workbooks replayed as a stream of micro-batches."""
        return replay(self._spark, self.workbook_path, WORKBOOK_FILES_SCHEMA)

    @cached_property
    def history_lines(self) -> DataFrame:
        """Valid invoice lines from the sales history."""
        return clean_lines(self.history)

    @cached_property
    def lines(self) -> DataFrame:
        """Valid invoice lines from the sales history and the live feed."""
        return clean_transactions(self.history, self.live)

    @cached_property
    def daily(self) -> DataFrame:
        """Daily revenue across the sales history and the live feed."""
        return daily_revenue(self.lines)

    @cached_property
    def segments(self) -> DataFrame:
        """Customer RFM scores and segments computed from the sales history."""
        return rfm_segments(self.history_lines)


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if set, otherwise a new shared scratch folder scoped to the Spark application."""
    return out_dir or scratch_folder(spark, "output").path


def output_store(spark: SparkSession, out_dir: str | None = None) -> Store:
    """Return a ``Store`` rooted at ``output_folder``."""
    return Store(spark, output_folder(spark, out_dir))
