"""Tests that the number of rows sorted per task stays bounded regardless of input split size."""

from datetime import datetime, timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, spark_partition_id, xxhash64

from tests.ledgers import (
    make_arrow_table,
    make_clean_lines_df,
    make_live_df,
    sale,
    write_dataset,
)
from tests.test_against_sql import compare
from tillbook.jobs.layout import stage_clean_lines
from tillbook.jobs.live_table import append_live
from tillbook.operators.partitions import SPLIT_TOLERANCE, split_oversized_partitions
from tillbook.schemas import CLEAN_TABLE, LIVE_TABLE
from tillbook.session import settings
from tillbook.sources.splits import ROWS_IN_MEMORY_CONF_KEY, small_splits
from tillbook.sources.store import Store

NUM_LINES = 4_000
MAX_IN_MEMORY_ROWS = 1_000
# Allow some headroom because hash partitioning is only approximately uniform.
MAX_REPARTITIONED_ROWS = 1_200
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
CLEAN_WRITE_QUERIES = [
    "stream_with_refresh",
    "backfill_late_lines",
    "clean_transactions",
    "consolidate_ledgers",
    "dashboard_snapshot",
    "filtered_lines",
    "live_refresh_cycle",
    "refresh_tables",
]
CLEAN_APPEND_QUERIES = [
    "backfill_late_lines",
    "live_refresh_cycle",
]


def read_parquet_footers(df: DataFrame) -> list[pq.FileMetaData]:
    return [pq.read_metadata(unquote(urlparse(file).path)) for file in df.inputFiles()]


@pytest.fixture(scope="module")
def busy_month(tmp_path_factory):
    """Write a dataset with one month of history, so each clean table file holds all rows sorted by one task."""
    history = [
        sale(datetime(2011, 10, 1) + timedelta(minutes=7 * n), invoice=str(n))
        for n in range(NUM_LINES)
    ]
    live = [
        sale(
            f"2025-03-0{day} 10:00", batch_id=day, arrived_at=datetime(2025, 3, day, 12)
        )
        for day in (1, 2, 3)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("busy"), invoice_lines=history, live_lines=live
    )


def check_and_count_clean_file_rows(
    spark, data_dir, monkeypatch, query_name: str
) -> list[int]:
    """Check a query against its reference SQL and return the row count of each clean table file it wrote."""
    original_draft, file_row_counts = Store.draft, []

    def draft_spy(store, table, *args, **kwargs):
        staged_write = original_draft(store, table, *args, **kwargs)
        if table == CLEAN_TABLE:
            file_row_counts.extend(
                footer.num_rows for footer in read_parquet_footers(staged_write.rows)
            )
        return staged_write

    monkeypatch.setattr(Store, "draft", draft_spy)
    with settings(spark, {ROWS_IN_MEMORY_CONF_KEY: str(MAX_IN_MEMORY_ROWS)}):
        compare(spark, data_dir, query_name)
    return file_row_counts


@pytest.mark.parametrize("name", CLEAN_WRITE_QUERIES)
def test_clean_lines_are_sorted_in_bounded_partitions(
    spark, busy_month, monkeypatch, name
):
    file_row_counts = check_and_count_clean_file_rows(
        spark, busy_month, monkeypatch, name
    )
    assert (
        sum(file_row_counts) > NUM_LINES and max(file_row_counts) <= MAX_IN_MEMORY_ROWS
    )


@pytest.fixture(scope="module")
def long_row_group(tmp_path_factory):
    """Write a dataset whose history is one row group of identical lines, so no split size or key can divide it."""
    live = [
        sale(
            f"2025-03-0{day} 10:00", batch_id=day, arrived_at=datetime(2025, 3, day, 12)
        )
        for day in (1, 2, 3)
    ]
    data_dir = write_dataset(tmp_path_factory.mktemp("long"), live_lines=live)
    history = make_arrow_table("invoice_lines", [sale("2011-10-01 10:00")] * NUM_LINES)
    pq.write_table(
        history, data_dir / "invoice_lines.parquet", row_group_size=NUM_LINES
    )
    return data_dir


@pytest.mark.parametrize("name", CLEAN_WRITE_QUERIES)
def test_oversized_row_group_is_sorted_in_bounded_partitions(
    spark, long_row_group, monkeypatch, name
):
    file_row_counts = check_and_count_clean_file_rows(
        spark, long_row_group, monkeypatch, name
    )
    assert (
        sum(file_row_counts) > NUM_LINES
        and max(file_row_counts) <= MAX_REPARTITIONED_ROWS
    )


@pytest.mark.parametrize("name", CLEAN_APPEND_QUERIES)
def test_large_single_month_append_is_sorted_in_bounded_partitions(
    spark, tmp_path, monkeypatch, name
):
    data_dir = write_dataset(
        tmp_path / "raw",
        invoice_lines=[sale()],
        live_lines=[sale("2025-01-10 10:00")] * 2 * NUM_LINES,
    )
    file_row_counts = check_and_count_clean_file_rows(
        spark, data_dir, monkeypatch, name
    )
    assert (
        sum(file_row_counts) == 2 * NUM_LINES + 1
        and max(file_row_counts) <= SPLIT_TOLERANCE * MAX_IN_MEMORY_ROWS
    )


def test_small_append_writes_one_file_per_month(spark, store):
    lines_df = (
        make_clean_lines_df(
            spark, [sale("2025-01-10 10:00"), sale("2025-02-10 10:00")] * 20
        )
        .repartition(4)
        .localCheckpoint()
    )
    assert len(count_rows_per_partition(lines_df)) > 1
    assert [
        footer.num_rows
        for footer in read_parquet_footers(
            stage_clean_lines(store, lines_df, append=True).rows
        )
    ] == [20, 20]


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_splits_that_fit_in_memory_are_not_shuffled(spark):
    with settings(spark, {ROWS_IN_MEMORY_CONF_KEY: str(MAX_IN_MEMORY_ROWS)}):
        for df in (spark.range(NUM_LINES, numPartitions=2), spark.range(0)):
            assert split_oversized_partitions(df) is df


@pytest.mark.parametrize("splits", [2, 20, 100])
def test_partition_size_stays_bounded_as_oversized_split_count_grows(spark, splits):
    # Hashes are incompressible, so each shuffled row takes at least eight bytes.
    df = spark.range(splits * NUM_LINES, numPartitions=splits).select(
        xxhash64("id").alias("value")
    )
    aqe_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(8 * MAX_IN_MEMORY_ROWS)
    }
    with settings(
        spark, {ROWS_IN_MEMORY_CONF_KEY: str(MAX_IN_MEMORY_ROWS), **aqe_conf}
    ):
        repartitioned_df = split_oversized_partitions(df).localCheckpoint()
    partition_sizes = count_rows_per_partition(repartitioned_df)
    assert (
        sum(partition_sizes) == splits * NUM_LINES
        and max(partition_sizes) <= MAX_REPARTITIONED_ROWS
    )
    assert repartitioned_df.columns == df.columns
    assert (
        repartitioned_df.agg(bit_xor("value")).first()
        == df.agg(bit_xor("value")).first()
    )


def test_live_table_is_written_with_bounded_row_groups(spark, store):
    with settings(spark, {ROWS_IN_MEMORY_CONF_KEY: str(MAX_IN_MEMORY_ROWS)}):
        append_live(store, make_live_df(spark, [sale()] * NUM_LINES).coalesce(1))
    (footer,) = read_parquet_footers(store.read(LIVE_TABLE))
    assert [footer.row_group(n).num_rows for n in range(footer.num_row_groups)] == [
        MAX_IN_MEMORY_ROWS
    ] * (NUM_LINES // MAX_IN_MEMORY_ROWS)


@pytest.mark.parametrize(("own", "lowered"), [("1g", "8000000"), ("64KB", "64KB")])
def test_overlapping_contexts_only_lower_split_size_and_restore_on_last_exit(
    spark, own, lowered
):
    with settings(spark, {MAX_PARTITION_BYTES_KEY: own}):
        first_context = small_splits(spark)
        first_context.__enter__()
        with small_splits(spark):
            first_context.__exit__(None, None, None)
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == lowered
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own
