"""Read one tab of an .xlsx file (ECMA-376) as text. This runs inside Spark tasks."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Cells = list[str | None]

# IDs of the standard's built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# Format code tokens that are not value placeholders: quoted text, escapes, padding, colours, locales.
_FORMAT_DECORATION = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_MAX_COLUMNS = 16384


class CorruptWorkbookError(Exception):
    """The bytes are not a readable .xlsx file."""


class MissingTabError(Exception):
    """The workbook is readable but has no tab with the requested name."""


def read_tab(content: bytes | None, sheet_name: str | None = None) -> dict[int, Cells]:
    """Return a tab's non-empty rows keyed by row number. Defaults to the first tab."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            return dict(_Workbook(archive).rows(sheet_name))
    except (MissingTabError, MemoryError):
        raise
    except Exception as error:
        raise CorruptWorkbookError(f"Not a readable .xlsx file: {error!r}") from error


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return number


def _format_number(value: str) -> str:
    if value.isdigit():
        return str(int(value))
    return format(Decimal(repr(float(value) + 0.0)).normalize(), "f")


class _Workbook:
    """Parser for the archive parts needed to convert a workbook's cells to text."""

    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        workbook_path = self._related_parts("").get("officeDocument", "xl/workbook.xml")
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        parts = self._related_parts(workbook_path)
        self._ns = workbook.tag.removesuffix("workbook")
        self._tabs = {
            sheet.get("name"): parts.get(value)
            for sheet in workbook.iter(f"{self._ns}sheet")
            for attribute, value in sheet.items()
            if _strip_namespace(attribute) == "id"
        }
        self._from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iter(f"{self._ns}workbookPr")
        )
        self._strings = [
            self._text(item) for item in self._scan(parts.get("sharedStrings"), "si")
        ]
        self._date_styles = self._find_date_styles(parts.get("styles"))

    def rows(self, sheet_name: str | None) -> Iterator[tuple[int, Cells]]:
        if sheet_name is not None and sheet_name not in self._tabs:
            raise MissingTabError(
                f"No tab is named {sheet_name!r}; the tabs are {list(self._tabs)}."
            )
        path = self._tabs[list(self._tabs)[0] if sheet_name is None else sheet_name]
        self._archive.getinfo(path)
        row_no = 0
        for row in self._scan(path, "row"):
            row_no = int(row.get("r", row_no + 1))
            values, col_no = {}, 0
            for cell in row.findall(f"{self._ns}c"):
                address = cell.get("r")
                col_no = _parse_column_number(address) if address else col_no + 1
                if text := self._cell_text(cell):
                    values[col_no] = text
            if values:
                yield row_no, [
                    values.get(number) for number in range(1, max(values) + 1)
                ]

    def _related_parts(self, path: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(path)
        parts = {}
        for rel in self._scan(
            posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type", ""))] = (
                target
            )
        return parts

    def _scan(self, path: str | None, tag: str) -> Iterator[Element]:
        """Stream an archive member's ``tag`` elements one at a time; yield nothing if it is missing."""
        if path not in self._archive.namelist():
            return
        with self._archive.open(path) as member:
            tag_suffix = "}" + tag
            for _, element in ElementTree.iterparse(member):
                if element.tag.endswith(tag_suffix) or element.tag == tag:
                    yield element
                    element.clear()

    def _find_date_styles(self, path: str | None) -> set[str]:
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for num_fmt in (
            num_fmt for formats in self._scan(path, "numFmts") for num_fmt in formats
        ):
            placeholders = _FORMAT_DECORATION.sub(
                "", num_fmt.get("formatCode", "")
            ).lower()
            is_date_format[int(num_fmt.get("numFmtId"))] = not set(
                placeholders
            ).isdisjoint("ymdhs")
        return {
            str(index)
            for styles in self._scan(path, "cellXfs")
            for index, style in enumerate(styles)
            if is_date_format.get(int(style.get("numFmtId", 0)))
        }

    def _text(self, item: Element) -> str:
        """Return plain text or concatenated rich-text runs, excluding phonetic guides."""
        runs = (item, *item.findall(f"{self._ns}r"))
        text = "".join(run.findtext(f"{self._ns}t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{self._ns}v")
        if cell_type == "inlineStr":
            return "".join(self._text(item) for item in cell.findall(f"{self._ns}is"))
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in self._date_styles
            return self._date_text(float(value)) if is_date else _format_number(value)
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        return value

    def _date_text(self, serial: float) -> str | None:
        """Format a serial date as a timestamp, or ``None`` if out of range (an error in Excel)."""
        if self._from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # The 1900 date system incorrectly treats 1900 as a leap year.
            epoch = datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        try:
            return (epoch + timedelta(seconds=(serial * 86400 + 0.5) // 1)).isoformat(
                " "
            )
        except (OverflowError, ValueError):
            return None
