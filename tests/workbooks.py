"""Helpers for building small .xlsx files in tests."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def column_letters(col_no: int) -> str:
    quotient, remainder = divmod(col_no - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def sheet_xml(rows: dict[int, list | None]) -> str:
    """Serialize a tab's rows to XML, writing every cell as an inline string."""

    def cell_xml(row_no: int, col_no: int, text: str) -> str:
        address = f"{column_letters(col_no)}{row_no}"
        escaped = escape(text, {"\r": "&#13;"})
        return f'<c r="{address}" t="inlineStr"><is><t>{escaped}</t></is></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            cell_xml(row_no, col_no, text)
            for col_no, text in enumerate(cells or [], 1)
            if text is not None
        )
        + "</row>"
        for row_no, cells in sorted(rows.items())
    )


def build_workbook(
    tabs: dict[str, str],
    shared_strings_xml: str = "",
    styles_xml: str = "",
    from_1904: bool = False,
) -> bytes:
    """Build an .xlsx file from each tab's row XML. Sheet files are numbered in reverse tab order."""
    members = {
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles_xml}</styleSheet>',
    }
    relationships = [
        ("s", "sharedStrings", "sharedStrings.xml"),
        ("f", "styles", "/xl/styles.xml"),
    ]
    sheets_xml = ""
    for index, (name, rows_xml) in enumerate(tabs.items()):
        target = f"worksheets/sheet{len(tabs) - index}.xml"
        sheet_data = f"<sheetData>{rows_xml}</sheetData>"
        members[f"xl/{target}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}">{sheet_data}</worksheet>'
        )
        relationships.append((f"t{index}", "worksheet", target))
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 5}" r:id="t{index}"/>'
        )
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    relationships_xml = "".join(
        f'<Relationship Id="{i}" Type="{DOCUMENT_RELS_NS}/{k}" Target="{t}"/>'
        for i, k, t in relationships
    )
    members["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in members.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def build_report_workbook(
    header: list, *data_rows: list, tab: str = "Chapter Relief"
) -> bytes:
    """Build a chapter report workbook with its header on row 9."""
    return build_workbook(
        {
            tab: sheet_xml(
                {1: ["Relief record"], **dict(enumerate([header, *data_rows], 9))}
            )
        }
    )
