"""Tests that batch and streaming jobs read each Parquet file using its own schema."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.ledgers import (
    SAMPLE_SALES,
    make_arrow_table,
    make_history_df,
    make_clean_lines_df,
)
from tests.support import assert_same_rows, rows
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.columns import MissingColumnsError
from tillbook.schemas import CLEAN_LINES_SCHEMA, CLEAN_TABLE, LEDGER_HEADERS
from tillbook.session import settings
from tillbook.sources.store import Store
from tillbook.sources.tables import read_history, read_live_table
from tillbook.streaming.lines import stream_clean_lines
from tillbook.streaming.sources import live_files, live_stream

TYPED_TABLE = make_arrow_table("invoice_lines", SAMPLE_SALES).drop_columns("sheet")
STRING_TABLE = TYPED_TABLE.cast(
    pa.schema(dict.fromkeys(TYPED_TABLE.column_names, pa.string()))
)
LAYOUTS = {
    "typed": TYPED_TABLE,
    "text": STRING_TABLE,
    "ledger headers [2011]": TYPED_TABLE.rename_columns(LEDGER_HEADERS).select(
        LEDGER_HEADERS[::-1]
    ),
    "fractional ids": TYPED_TABLE.set_column(
        6, "customer_id", TYPED_TABLE["customer_id"].cast(pa.float64())
    ),
    "two prices": TYPED_TABLE.append_column("price", pc.negate(TYPED_TABLE["price"])),
    "price and Price": TYPED_TABLE.append_column("Price", STRING_TABLE["country"]),
}


@pytest.fixture
def folder(tmp_path) -> Path:
    """Return a directory with the same lines in every layout, plus a copy with a non-numeric customer ID."""
    (tmp_path / "ledgers").mkdir()
    non_numeric_id_table = STRING_TABLE.set_column(
        6, "customer_id", pa.array(["W-412"] * len(STRING_TABLE))
    )
    for name, table in (LAYOUTS | {"coded ids": non_numeric_id_table}).items():
        pq.write_table(
            table, tmp_path / "ledgers" / f"{name}.parquet", row_group_size=5
        )
    return tmp_path / "ledgers"


@pytest.fixture
def expected(spark) -> list[tuple]:
    lines = rows(make_clean_lines_df(spark, SAMPLE_SALES))
    return lines * len(LAYOUTS) + [(*line[:6], "W-412", *line[7:]) for line in lines]


def drain_stream(store: Store, input_dir: Path, source=live_stream) -> None:
    stream_clean_lines(
        source(store.spark, str(input_dir)), store.path, every=None
    ).awaitTermination()
    store.reload()


@pytest.mark.parametrize("layout", ["two prices", "price and Price"])
def test_duplicate_columns_resolve_to_first_occurrence(spark, folder, layout):
    history_df = read_history(spark, str(folder / f"{layout}.parquet"))
    assert_same_rows(
        history_df.drop("sheet"), zip(*TYPED_TABLE.to_pydict().values(), strict=True)
    )


def test_reads_directory_with_mixed_schemas(spark, folder, expected):
    assert_same_rows(clean_lines(read_history(spark, str(folder))), expected)


def test_reads_partition_column_from_directory_names(spark, tmp_path):
    make_history_df(spark, SAMPLE_SALES).write.partitionBy("country").parquet(
        str(tmp_path / "raw")
    )
    assert_same_rows(
        read_history(spark, str(tmp_path / "raw")), make_history_df(spark, SAMPLE_SALES)
    )


def test_missing_column_error_names_file_and_stream_resumes_after_fix(
    spark, store, folder, expected
):
    pq.write_table(TYPED_TABLE.drop_columns("price"), folder / "typed.parquet")
    with pytest.raises(MissingColumnsError, match="price .* in .*/typed.parquet"):
        read_history(spark, str(folder))
    with pytest.raises(
        StreamingQueryException, match="Missing columns: price in .*/typed.parquet"
    ):
        drain_stream(store, folder)
    pq.write_table(TYPED_TABLE, folder / "typed.parquet")
    drain_stream(store, folder)
    assert_same_rows(
        store.read(CLEAN_TABLE).select(*CLEAN_LINES_SCHEMA.names), expected
    )
    assert_same_rows(clean_lines(read_live_table(store)), expected)


def test_path_stream_reads_mixed_schemas_and_files_over_binary_max_length(
    spark, store, folder, expected
):
    timestamps_ns = TYPED_TABLE["invoicedate"].cast(pa.timestamp("ns"))
    pq.write_table(
        TYPED_TABLE.drop_columns("invoicedate").append_column(
            "invoicedate", timestamps_ns
        ),
        folder / "nanos.parquet",
    )
    max_file_size = max(file.stat().st_size for file in folder.iterdir())
    pq.write_table(
        pa.concat_tables([TYPED_TABLE] * 20),
        folder / "large.parquet",
        row_group_size=len(TYPED_TABLE),
    )
    with settings(
        spark, {"spark.sql.sources.binaryFile.maxLength": str(max_file_size)}
    ):
        with pytest.raises(StreamingQueryException, match="exceeds the max length"):
            drain_stream(store, folder)
        drain_stream(store, folder, live_files)
    assert_same_rows(
        clean_lines(read_live_table(store)),
        expected + 21 * rows(make_clean_lines_df(spark, SAMPLE_SALES)),
    )
