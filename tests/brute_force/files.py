"""Reference parsers for workbooks and uploaded mapping files."""

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from functools import cache
from xml.dom import minidom

import numpy as np

HEADER_ALIASES = {
    "raw_item_name": ["RawItemName"],
    "sector": ["Sector"],
    "sub_sector": ["Sub - Sector", "Sub Sector", "Sub-Sector"],
    "activity": ["Activity"],
    "materials": ["Assistance? Materials/service"],
    "unit": ["Unit"],
    "quantity": ["Quantity"],
    "people_per_beneficiary": ["People_Per_Beneficiary"],
    "unit_cost": ["COST"],
    "primary_beneficiary": ["Primary Beneficiary Served"],
    "duplicate_flag": ["Duplicate_Mapping_Flag"],
}


def _text(element, tag: str) -> str:
    return "".join(
        node.data for e in element.getElementsByTagName(tag) for node in e.childNodes
    )


@cache
def workbook_tabs(
    content: bytes | None,
) -> dict[str, dict[tuple[int, int], str]] | None:
    """Return each tab's non-empty cells keyed by (row, column), or None for an unreadable file."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member: str, tag: str) -> list:
        if f"xl/{member}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    def read_attr_map(member: str, tag: str, key: str, value: str) -> dict[str, str]:
        return {
            e.getAttribute(key): e.getAttribute(value)
            for e in find_elements(member, tag)
        }

    shared_strings = [
        _text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    formats = {"14": "yy", "22": "yy"} | read_attr_map(
        "styles.xml", "numFmt", "numFmtId", "formatCode"
    )
    styles = [
        style
        for group in find_elements("styles.xml", "cellXfs")
        for style in group.childNodes
    ]
    is_date = [
        "yy" in formats.get(style.getAttribute("numFmtId"), "") for style in styles
    ]
    uses_1904_epoch = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def get_cell_text(cell) -> str:
        kind = cell.getAttribute("t")
        style = cell.getAttribute("s")
        value = _text(cell, "v")
        if kind == "s":
            return shared_strings[int(value)]
        if kind or not value:
            return {"inlineStr": _text(cell, "t"), "b": str(value == "1"), "e": ""}.get(
                kind, value
            )
        if style and is_date[int(style)]:
            return str(epoch + timedelta(seconds=round(float(value) * 86400)))
        return np.format_float_positional(float(value), trim="-")

    def parse_cell_ref(cell) -> tuple[int, int]:
        letters, digits = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        return int(digits), sum(
            (ord(c) - 64) * 26**n for n, c in enumerate(reversed(letters))
        )

    targets = read_attr_map("_rels/workbook.xml.rels", "Relationship", "Id", "Target")
    return {
        name: {
            parse_cell_ref(cell): get_cell_text(cell)
            for cell in find_elements(targets[rel_id], "c")
            if get_cell_text(cell)
        }
        for name, rel_id in read_attr_map(
            "workbook.xml", "sheet", "name", "r:id"
        ).items()
    }


def to_dense_rows(cells: dict[tuple[int, int], str]) -> dict[int, list]:
    """Expand sparse cells into equal-width rows padded with None, up to the last non-empty row."""
    height, width = (
        max((position[axis] for position in cells), default=0) for axis in (0, 1)
    )
    return {
        r: [cells.get((r, c)) for c in range(1, width + 1)]
        for r in range(1, height + 1)
    }


def parse_csv_rows(content: bytes | None) -> list[list[str]] | None:
    if not content or content.decode(errors="ignore").encode() != content:
        return None
    return list(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")))


def read_mapping(upload: dict) -> tuple[list | None, list[dict]]:
    """Return the headers and rows of an uploaded mapping. Headers are None if it is unreadable."""
    if upload["file_name"].endswith(".csv"):
        table = parse_csv_rows(upload["file_bytes"])
    else:
        tabs = workbook_tabs(upload["file_bytes"])
        table = tabs and list(to_dense_rows(next(iter(tabs.values()))).values())
    if table is None:
        return None, []
    headers, *lines = table or [[]]
    rows = []
    for map_ord, line in enumerate(filter(any, lines), 1):
        rows.append({"map_ord": map_ord})
        for field, aliases in HEADER_ALIASES.items():
            col_idx = next(
                (headers.index(a) for a in aliases if a in headers), len(line)
            )
            rows[-1][field] = (line[col_idx] or None) if col_idx < len(line) else None
    return headers, rows
