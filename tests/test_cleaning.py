"""Raw tables are validated against their schemas and cleaned consistently across column names, types and order."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.ledgers import SAMPLE_SALES, make_history_df, make_clean_lines_df, sale
from tests.support import assert_same_rows, rows
from tillbook.operators.cleaning import clean_lines, clean_transactions, return_lines
from tillbook.operators.columns import MissingColumnsError
from tillbook.schemas import CLEAN_LINES_SCHEMA, LEDGER_HEADERS, LIVE_LINES_SCHEMA
from tillbook.sources.tables import read_history, read_live


def test_drops_incomplete_lines_returns_and_free_items(spark):
    clean_df = make_clean_lines_df(spark, SAMPLE_SALES)
    assert clean_df.schema.simpleString() == CLEAN_LINES_SCHEMA.simpleString()
    assert rows(clean_df.agg(count("*"), F.sum("line_total"))) == [
        (14, Decimal("1145.50"))
    ]


def test_returns_are_identified_by_quantity_sign_not_invoice_prefix(spark):
    raw_df = make_history_df(
        spark,
        [
            sale(invoice="C1"),
            sale(quantity=-2, invoice="2"),
            sale(quantity=-0.0004, invoice="3"),
        ],
    )
    assert rows(clean_lines(raw_df).select("invoice_no")) == [("C1",)]
    assert rows(return_lines(raw_df).select("invoice_no", "quantity")) == [("2", 2)]


def test_string_columns_with_ledger_headers_are_cleaned_like_typed_columns(spark):
    typed_df = make_history_df(spark, SAMPLE_SALES).drop("sheet")
    string_df = typed_df.select(
        [col(name).cast("string") for name in typed_df.columns]
    ).toDF(*LEDGER_HEADERS)
    float_ids_df = typed_df.withColumn("customer_id", col("customer_id").cast("double"))
    assert_same_rows(
        clean_transactions(string_df, float_ids_df), rows(clean_lines(typed_df)) * 2
    )
    assert_same_rows(return_lines(string_df), return_lines(typed_df))


def test_ignores_extra_columns_and_uses_first_duplicate_column(spark):
    raw_df = make_history_df(spark, SAMPLE_SALES)
    assert_same_rows(
        clean_lines(raw_df.selectExpr("'x' AS note", "*", "-price AS price")),
        clean_lines(raw_df),
    )


def test_missing_column_raises(spark, tmp_path):
    make_history_df(spark, SAMPLE_SALES).drop("price").write.parquet(
        str(tmp_path / "raw")
    )
    for reader in (read_history, read_live):
        with pytest.raises(MissingColumnsError, match="price"):
            reader(spark, str(tmp_path / "raw"))


def test_incompatible_column_type_raises(spark, tmp_path):
    make_history_df(spark, SAMPLE_SALES).withColumn("price", lit(True)).write.parquet(
        str(tmp_path / "raw")
    )
    with pytest.raises(ValueError, match="price holds boolean"):
        read_history(spark, str(tmp_path / "raw"))


def test_stored_columns_are_matched_by_name_and_widened(spark, tmp_path):
    raw_df = make_history_df(spark, SAMPLE_SALES)
    stored_df = (
        raw_df.drop("sheet")
        .withColumn("quantity", raw_df.quantity.cast("int"))
        .toDF(*LEDGER_HEADERS)
    )
    stored_df.select(*reversed(LEDGER_HEADERS)).write.parquet(str(tmp_path / "raw"))
    assert_same_rows(
        clean_lines(read_history(spark, str(tmp_path / "raw"))), clean_lines(raw_df)
    )


@pytest.mark.parametrize("name", ["absent", "", "*.parquet"])
def test_missing_live_table_reads_as_empty(spark, tmp_path, name):
    live_df = read_live(spark, str(tmp_path / name))
    assert (live_df.schema.simpleString(), live_df.count()) == (
        LIVE_LINES_SCHEMA.simpleString(),
        0,
    )


def test_corrupt_live_table_raises(spark, tmp_path):
    (tmp_path / "part.parquet").write_text("made up for the test, and no Parquet")
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        read_live(spark, str(tmp_path))
