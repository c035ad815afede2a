"""Extract cell values from XLSX files inside a Spark task. Type casting is left to Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import lru_cache
from itertools import chain, islice
from xml.etree import ElementTree

import pyarrow as pa

OK = "ok"
UNREADABLE = "unreadable"
TOO_FEW_SHEETS = "too_few_sheets"
MISSING_HEADER = "missing_header"

DATE_HEADER = "InvoiceDate"
ROWS_PER_BATCH = 10_000
XML_CHUNK_BYTES = 16_384

# Exceptions the zip and XML readers raise for a file that is truncated, encrypted or not a workbook.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


class NumericText(str):
    """Marker type for the string value of a numeric cell."""

    __slots__ = ()


class LayoutError(Exception):
    """Raised when a readable workbook lacks a required sheet or header. The message is the status code."""


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    return (
        ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_numeric_cell(raw_value: str) -> NumericText:
    if raw_value.isdigit():
        return NumericText(raw_value)
    value = float(raw_value)
    return NumericText(int(Decimal(repr(value))) if value.is_integer() else value)


class Workbook:
    """XLSX reader that exposes worksheets in tab order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        if {part.compress_type for part in self._archive.infolist()} - {
            zipfile.ZIP_STORED,
            zipfile.ZIP_DEFLATED,
        }:
            raise zipfile.BadZipFile("A workbook's parts are stored or deflated")
        book_path = dict(self._related("").values())["officeDocument"]
        book = self._xml(book_path)
        parts = self._related(book_path)
        self._ns = book.tag.removesuffix("workbook")
        rel_ids = [
            value
            for tab in book.iterfind("{*}sheets/*")
            for key, value in tab.items()
            if key.endswith("}id")
        ]
        self.sheets = [
            path
            for part_type, path in map(parts.__getitem__, rel_ids)
            if part_type == "worksheet"
        ]
        self.from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in book.iterfind("{*}workbookPr")
        )
        strings_path = dict(parts.values()).get("sharedStrings")
        self._strings = (
            [self._text(item) for item in self._children(strings_path, "*", "si")]
            if strings_path
            else []
        )

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _related(self, path: str) -> dict[str, tuple[str, str]]:
        """Return the type and path of each part referenced by the part at ``path``, keyed by relationship id."""
        folder, name = posixpath.split(path)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _children(
        self, path: str, parent_xpath: str, tag: str
    ) -> Iterator[ElementTree.Element]:
        """Yield a part's ``tag`` elements under ``parent_xpath``, discarding consumed elements to limit memory use."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(path) as part:
            while chunk := part.read(XML_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.iterfind(parent_xpath):
                    yield from (
                        child for child in parent[:-1] if child.tag == self._ns + tag
                    )
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{parent_xpath}/{self._ns}{tag}")

    def _text(self, item: ElementTree.Element) -> str:
        """Return the content of a plain or rich text element, excluding phonetic runs."""
        runs = (run for run in item if run.tag != self._ns + "rPh")
        return _unescape(
            "".join(
                node.text or "" for run in runs for node in run.iter(self._ns + "t")
            )
        )

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self._ns + "is")))
        raw_value = cell.findtext(self._ns + "v")
        if not raw_value or cell_type == "e":
            return None
        match cell_type:
            case "n":
                return _parse_numeric_cell(raw_value)
            case "s":
                return self._strings[int(raw_value)]
            case "b":
                return "FALSE" if raw_value == "0" else "TRUE"
            case "d":
                return raw_value.removesuffix("Z")
        return _unescape(raw_value)

    def rows(self, sheet: int) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each stored row's number and its non-empty cells, keyed by column number."""
        row_number = 0
        column_number = lru_cache(_column_number)
        for row in self._children(self.sheets[sheet], "*/{*}sheetData", "row"):
            row_number = int(row.get("r", row_number + 1))
            column = 0
            cells = {}
            for cell in row:
                address = cell.get("r")
                column = (
                    column_number(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if value := self._value(cell):
                    cells[column] = value
            yield row_number, cells


def _iter_line_records(
    workbook_id: int, book: Workbook, sheets: Sequence[int], headers: Sequence[str]
) -> Iterator[dict]:
    """Yield a record for each row with a value under any of ``headers``. Duplicate headers use the leftmost column."""
    existing_sheets = [sheet for sheet in sheets if sheet < len(book.sheets)]
    has_headers = True
    for sheet in existing_sheets:
        columns = dict.fromkeys(headers)
        for row_number, cells in book.rows(sheet):
            if row_number == 1:
                column_by_header = {
                    text: column for column, text in sorted(cells.items(), reverse=True)
                }
                columns = {header: column_by_header.get(header) for header in headers}
            elif any(values := [cells.get(column) for column in columns.values()]):
                yield {
                    "workbook_id": workbook_id,
                    "sheet": sheet,
                    "sheet_row": row_number,
                    "cells": values,
                    "date_is_serial": isinstance(
                        cells.get(columns.get(DATE_HEADER)), NumericText
                    ),
                    "from_1904": book.from_1904,
                }
        has_headers &= None not in columns.values()
    # Corruption takes precedence over layout errors, so read the sheets fully before raising these.
    if len(existing_sheets) < len(sheets):
        raise LayoutError(TOO_FEW_SHEETS)
    if not has_headers:
        raise LayoutError(MISSING_HEADER)


def _decode_workbook(
    file: dict, sheets: Sequence[int], headers: Sequence[str], schema: pa.Schema
) -> tuple[str, list[pa.RecordBatch]]:
    """Return a workbook's status and its lines as Arrow record batches.

    Decoding is all-or-nothing, so lines are buffered until the whole file has been read; XLSX
    limits a sheet to about a million rows.
    """
    try:
        book = Workbook(file["file_bytes"] or b"")
        lines = _iter_line_records(file["workbook_id"], book, sheets, headers)
        batches = []
        while chunk := list(islice(lines, ROWS_PER_BATCH)):
            batches.append(pa.RecordBatch.from_pylist(chunk, schema))
        return OK, batches
    except LayoutError as error:
        return str(error), []
    except DAMAGE:
        return UNREADABLE, []


def decode_batches(
    files: Iterator[pa.RecordBatch],
    sheets: Sequence[int],
    headers: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one status row per file, followed by one row for each of its lines."""
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        status, line_batches = _decode_workbook(file, sheets, headers, schema)
        line_count = sum(map(len, line_batches)) if status == OK else None
        yield pa.RecordBatch.from_pylist(
            [{**file, "status": status, "line_count": line_count}], schema
        )
        yield from line_batches
