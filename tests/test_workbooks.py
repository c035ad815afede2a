"""Round-trip and validation tests for workbook ingestion. The corrupt files are synthetic."""

import io
import random
import zipfile
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.ledgers import SAMPLE_SALES, write_dataset
from tests.support import LARGE_DATA_CONF, assert_same_rows, rows, run_sql
from tests.xlsx_files import Cell, ledger, workbook
from tillbook.jobs import imports
from tillbook.plans import customers_sql, ingest, steps, streams
from tillbook.plans.inputs_sql import LEDGER_COLUMNS, LINES
from tillbook.schemas import LEDGER_HEADERS, PARSED_LINES_SCHEMA, WORKBOOK_REPORT_TABLE
from tillbook.session import settings
from tillbook.sources.workbooks import workbook_scan

SALE_TIMESTAMP = datetime(2011, 3, 7, 9, 5, 7)
VALID_WORKBOOK = ledger(SAMPLE_SALES)
MIXED_FILES = [
    (VALID_WORKBOOK, "ok", 18, None),
    (VALID_WORKBOOK, "ok", 18, 0),
    (ledger([]), "ok", 0, None),
    (VALID_WORKBOOK[:-30], "unreadable", None, None),
    (VALID_WORKBOOK[:200] + bytes(40) + VALID_WORKBOOK[240:], "unreadable", None, None),
    (b"", "unreadable", None, None),
    (b"", "unreadable", None, 5),
    (workbook([[Cell("n", "<v>never closed")]]), "unreadable", None, None),
    (workbook([["Invoice"]]), "too_few_sheets", None, None),
    (
        workbook([LEDGER_HEADERS, ["1"]], [[name.lower() for name in LEDGER_HEADERS]]),
        "missing_header",
        None,
        None,
    ),
    (workbook([LEDGER_HEADERS], [[], LEDGER_HEADERS]), "missing_header", None, None),
]


def make_workbook_records(contents) -> list[dict]:
    return [
        {"workbook_id": n, "file_name": f"{n}.xlsx", "file_bytes": content}
        for n, content in enumerate(contents)
    ]


@pytest.fixture(scope="module")
def awkward_workbooks(awkward_data, tmp_path_factory):
    """Write a dataset whose workbooks contain exactly its historical invoice lines."""
    history, live = (
        pq.read_table(awkward_data / f"{t}.parquet").to_pylist()
        for t in ("invoice_lines", "live_lines")
    )
    files = make_workbook_records(
        ledger(history[n::5], from_1904=n == 1) for n in range(5)
    )
    return write_dataset(
        tmp_path_factory.mktemp("books"),
        invoice_lines=history,
        live_lines=live,
        workbooks=files,
    )


@pytest.fixture(scope="module")
def mixed_workbooks(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("mixed"),
        workbooks=make_workbook_records(case[0] for case in MIXED_FILES),
    )


@pytest.mark.parametrize("query", [ingest.workbook_ingest, steps.workbook_scan])
def test_workbook_round_trip_preserves_lines(spark, awkward_workbooks, query):
    # An empty string becomes an empty cell, which is read back as null.
    history_sql = "SELECT * REPLACE (nullif(country, '') AS country) FROM parsed WHERE origin = 'history'"
    _, expected = run_sql(
        awkward_workbooks, f"{LINES} SELECT {LEDGER_COLUMNS} FROM ({history_sql})"
    )
    assert_same_rows(
        query(spark, str(awkward_workbooks)).select(*PARSED_LINES_SCHEMA.names),
        expected,
    )


def test_convert_workbooks_matches_reference_daily_totals(
    spark, awkward_workbooks, tmp_path
):
    daily_totals_sql = (
        f"{LINES} SELECT sale_date, sum(line_total), count(*) FROM lines GROUP BY ALL"
    )
    _, expected = run_sql(awkward_workbooks, daily_totals_sql)
    for _ in range(2):
        assert_same_rows(
            ingest.convert_workbooks(spark, str(awkward_workbooks), str(tmp_path)),
            expected,
        )


def test_segment_workbooks_matches_reference_segments(spark, awkward_workbooks):
    _, expected = run_sql(awkward_workbooks, customers_sql.RFM_SEGMENTS)
    assert_same_rows(ingest.segment_workbooks(spark, str(awkward_workbooks)), expected)


def test_scan_handles_layout_and_cell_edge_cases(spark, tmp_path):
    rich_text_cell = Cell(
        "inlineStr",
        "<is><r><t>big </t></r><r><t>mug_x000D_</t></r><rPh><t>hint</t></rPh></is>",
    )
    first_sheet = [
        ["Note", *reversed(LEDGER_HEADERS), "Price"],
        [
            "x",
            "Norvessa",
            412.0,
            Cell("n", "<f>5/2</f><v>2.5</v>"),
            SALE_TIMESTAMP,
            "+3 ",
            rich_text_cell,
            1.5e10,
            7.0,
            99,
        ],
        [],
        ["only a note", "", Cell("e", "<v>#N/A</v>")],
        [
            None,
            None,
            " 412.0",
            "$4",
            "40609",
            Cell("e", "<v>#DIV/0!</v>"),
            Cell("str", "<f>A1</f><v> a </v>"),
            "007",
        ],
    ]
    second_sheet = [LEDGER_HEADERS, ["C1", None, None, -1, "3/7/2011 9:05"]]
    (tmp_path / "café ledger.XLSX").write_bytes(
        workbook(first_sheet, second_sheet, [["Totals"], [1]], from_1904=True)
    )
    (tmp_path / "notes.txt").write_text("no workbook")

    assert rows(
        workbook_scan(spark, str(tmp_path))
        .drop("workbook_id")
        .orderBy("sheet", "sheet_row")
    ) == [
        (
            0,
            2,
            "7",
            "15000000000",
            "big mug\r",
            3,
            SALE_TIMESTAMP,
            Decimal("2.5"),
            "412",
            "Norvessa",
        ),
        (0, 5, None, "007", " a ", None, None, None, "412", None),
        (1, 2, "C1", None, None, -1, datetime(2011, 3, 7, 9, 5), None, None, None),
    ]


def test_large_workbook_scan_is_all_or_nothing(spark, tmp_path):
    large_sheet = [LEDGER_HEADERS, *[[invoice_no] for invoice_no in range(25_000)]]
    (tmp_path / "whole.xlsx").write_bytes(workbook(large_sheet, [LEDGER_HEADERS]))
    (tmp_path / "torn.xlsx").write_bytes(
        workbook(large_sheet, [LEDGER_HEADERS, [Cell("n", "<v>never closed")]])
    )
    assert sorted(
        int(row.invoice_no) for row in workbook_scan(spark, str(tmp_path)).collect()
    ) == list(range(25_000))


def test_scan_reads_selected_sheets_and_columns(spark, tmp_path):
    (tmp_path / "one.xlsx").write_bytes(
        workbook([], [], [["Price", "Invoice", "Country"], [2, "A", "Norvessa"]])
    )
    lines_df = workbook_scan(
        spark, str(tmp_path / "one.xlsx"), sheets=[2], columns=["Invoice", "Price"]
    )
    assert rows(lines_df.select("sheet", "invoice_no", "unit_price", "country")) == [
        (2, "A", 2, None)
    ]


def test_validation_reports_first_error_and_duplicate_files(spark, mixed_workbooks):
    with settings(spark, LARGE_DATA_CONF):
        report = rows(
            ingest.workbook_validation(spark, str(mixed_workbooks)).orderBy(
                "workbook_id"
            )
        )
    assert report == [
        (workbook_id, *case[1:]) for workbook_id, case in enumerate(MIXED_FILES)
    ]


def test_ingest_skips_and_reports_invalid_workbooks(
    spark, mixed_workbooks, tmp_path, caplog
):
    store = imports.ingest_workbooks(
        spark, str(mixed_workbooks / "workbooks.parquet"), str(tmp_path)
    )
    assert store.read(imports.RAW_TABLE).count() == 36
    assert store.read(WORKBOOK_REPORT_TABLE).filter("status != 'ok'").count() == 8
    assert "Skipped 5 workbook(s) as unreadable" in caplog.text


def test_ingest_tolerates_fuzzed_workbooks(spark, tmp_path):
    rng = random.Random(0)

    def corrupt_bytes(content: bytes) -> bytes:
        offset = rng.randrange(len(content))
        replacement = rng.choice([rng.randbytes(1), b"9" * 30, b"-", b""])
        return content[:offset] + replacement + content[offset + 1 :]

    def repack_workbook(transform) -> bytes:
        source_archive = zipfile.ZipFile(io.BytesIO(VALID_WORKBOOK))
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name in source_archive.namelist():
                archive.writestr(name, transform(source_archive.read(name)))
        return buffer.getvalue()

    corrupt_zip_files = [corrupt_bytes(VALID_WORKBOOK) for _ in range(1_000)]
    corrupt_xml_files = [
        repack_workbook(
            lambda part: corrupt_bytes(part) if rng.random() < 0.2 else part
        )
        for _ in range(1_000)
    ]
    row_overflow_file = repack_workbook(
        lambda part: part.replace(b'<row r="2"', b'<row r="' + b"9" * 30 + b'"')
    )
    files = make_workbook_records(
        [*corrupt_zip_files, *corrupt_xml_files, row_overflow_file]
    )
    data_dir = write_dataset(tmp_path / "raw", workbooks=files)
    store = imports.ingest_workbooks(
        spark, str(data_dir / "workbooks.parquet"), str(tmp_path / "out")
    )
    assert store.read(WORKBOOK_REPORT_TABLE).count() == len(files)


def test_refresh_counts_duplicate_workbooks_and_excludes_live_lines_from_segments(
    spark, tmp_path
):
    live_lines = [{**SAMPLE_SALES[0], "customer_id": 77}]
    data_dir = write_dataset(
        tmp_path,
        workbooks=make_workbook_records(case[0] for case in MIXED_FILES),
        live_lines=live_lines,
    )
    actual = {
        row[:2]: row[2:]
        for row in ingest.refresh_from_workbooks(spark, str(data_dir)).collect()
    }
    assert len(actual) == 12 + 12 + 7
    assert actual["clean_transactions", "2011-01-10"] == (3, 15.0, None, None)
    assert actual["daily_revenue", "2011-01-10"] == (1, 15.0, None, None)
    assert actual["rfm_segments", "23"] == (1, 858.0, "555", "Champions")


def test_streaming_ingest_reports_every_workbook(spark, mixed_workbooks):
    expected = [(0, True, 14, 1145.5), (1, True, 14, 1145.5), (2, True, 0, 0.0)]
    expected += [
        (workbook_id, False, 0, 0.0) for workbook_id in range(3, len(MIXED_FILES))
    ]
    assert_same_rows(
        streams.stream_workbook_ingest(spark, str(mixed_workbooks)), expected
    )


def test_ingested_line_counts_match_validation_report(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    line_counts_df = (
        ingest.workbook_validation(spark, data_dir)
        .filter("line_count > 0")
        .select("workbook_id", "line_count")
    )
    assert line_counts_df.count() > 0
    assert_same_rows(
        ingest.workbook_ingest(spark, data_dir).groupBy("workbook_id").count(),
        line_counts_df,
    )
