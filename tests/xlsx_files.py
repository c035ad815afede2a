"""Write small XLSX files for the tests, with control over how each cell is stored."""

import io
import math
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.sax.saxutils import escape

from tillbook.schemas import LEDGER_HEADERS, RAW_LINES_SCHEMA

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class Cell(NamedTuple):
    """A cell defined by its type attribute and inner XML."""

    kind: str
    content: str


def _to_cell(value: object, shared_strings: dict[str, int], from_1904: bool) -> Cell:
    match value:
        case Cell():
            return value
        case str():
            return Cell(
                "s", f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>"
            )
        case datetime():
            epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
            return Cell("n", f"<v>{(value - epoch) / timedelta(days=1)}</v>")
    return (
        Cell("n", f"<v>{value}</v>")
        if math.isfinite(value)
        else Cell("e", "<v>#NUM!</v>")
    )


def _build_sheet_xml(
    rows: Sequence[Sequence], shared_strings: dict[str, int], from_1904: bool
) -> str:
    xml_rows = []
    for row_num, values in enumerate(rows, 1):
        cells = [
            '<c r="{}{}" t="{}">{}</c>'.format(
                chr(ord("A") + col_idx),
                row_num,
                *_to_cell(value, shared_strings, from_1904),
            )
            for col_idx, value in enumerate(values)
            if value is not None
        ]
        if cells:
            xml_rows.append(f'<row r="{row_num}">{"".join(cells)}</row>')
    return f'<worksheet xmlns="{SHEET_NS}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'


def _build_relationships_xml(rels: Sequence[tuple[str, str]]) -> str:
    elements = [
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(rels)
    ]
    return f'<Relationships xmlns="{PACKAGE_NS}">{"".join(elements)}</Relationships>'


def workbook(*sheets: Sequence[Sequence], from_1904: bool = False) -> bytes:
    """Build a workbook from each sheet's rows; ``None`` skips a cell. Sheet files are numbered in reverse tab order."""
    shared_strings: dict[str, int] = {}
    paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name="Tab {i}" sheetId="{i + 1}" r:id="r{i}"/>'
        for i in range(len(sheets))
    )
    parts = {
        f"xl/{path}": _build_sheet_xml(rows, shared_strings, from_1904)
        for path, rows in zip(paths, sheets, strict=True)
    }
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{SHEET_NS}">{strings_xml}</sst>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>'
    )
    sheet_rels = [("worksheet", path) for path in paths]
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(
        [*sheet_rels, ("sharedStrings", "/xl/sharedStrings.xml")]
    )
    parts["_rels/.rels"] = _build_relationships_xml(
        [("officeDocument", "xl/workbook.xml")]
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def ledger(sales: Sequence[dict], from_1904: bool = False) -> bytes:
    """Build a valid workbook with the first half of the sales on one sheet and the rest on a second."""
    rows = [[line[name] for name in RAW_LINES_SCHEMA.names] for line in sales]
    mid = len(rows) // 2
    return workbook(
        [LEDGER_HEADERS, *rows[:mid]],
        [LEDGER_HEADERS, *rows[mid:]],
        from_1904=from_1904,
    )
