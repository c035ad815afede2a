"""Helpers for comparing results and changing session settings."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.ledgers import RAW_TABLE_SCHEMAS
from tillbook.session import settings
from tillbook.sources.store import Store

# Forces small tables through the large-data code paths: broadcasting is disabled, hot keys are split,
# and shuffle partitions are not coalesced.
LARGE_DATA_CONF = {
    "spark.tillbook.broadcastBytes": "-1",
    "spark.tillbook.rowsPerTask": "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16384",
}


@contextmanager
def stopped_at_publishing(after: bool = False) -> Iterator[None]:
    """Inject a failure just before, or just ``after``, the enclosed job's first ``Store.publish`` call."""
    original_publish = Store.publish

    def failing_publish(*args, **kwargs) -> None:
        if after:
            original_publish(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "publish", failing_publish)
        yield


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in RAW_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_sql_to_pandas(data_dir: Path, sql: str) -> pd.DataFrame:
    """Return the result of ``run_sql`` as a pandas DataFrame, converting decimals to floats."""
    columns, records = run_sql(data_dir, sql)
    return pd.DataFrame.from_records(records, columns=columns, coerce_float=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plans of all DataFrames checkpointed or written in the block, since downstream plans omit them."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = DataFrameWriter.parquet

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def spy_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", spy_checkpoint)
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield plans


def count_scanned_rows(df: DataFrame) -> int:
    """Run a shuffle-free query and return the number of rows output by its file scan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples."""
    return [tuple(row) for row in df.collect()]


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    normalized = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in records
    ]

    def floats_last_key(row: tuple) -> list:
        return sorted(
            (isinstance(value, float), index, repr(value))
            for index, value in enumerate(row)
        )

    return sorted(normalized, key=floats_last_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        _sort_rows(rows(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)
