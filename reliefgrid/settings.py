"""Configuration options for a consolidation run."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# The template's static columns, mapping each internal field name to the header that chapters see.
STATIC_COLUMNS = {
    "date_text": "Date of Activity",
    "place_name": "Location Notes/Place/Evacuation Center",
    "barangay": "Barangay",
    "municipality": "Municipality/City",
    "province": "Province",
    "chapter": "Chapter",
    "donor": "Relief Donor",
    "comments": "Additional Comments",
}

# Tried in this order, so ambiguous dates are parsed month first.
DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "M/d/yyyy",
    "M/d/yy",
    "d/M/yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
)

# Settings that fix common input errors. All are disabled by default.
REPAIRS = (
    "strip_thousands",
    "expand_saints",
    "flag_duplicates",
    "accept_csv",
    "lenient_dates",
)


class InvalidInputError(ValueError):
    """Raised when a run cannot start because its settings, mapping or gazetteer are invalid."""


@dataclass(frozen=True)
class Settings:
    """Options that control how sheets are parsed, matched and labelled.

    Attributes:
        sheet_name: Name of the report tab; case- and whitespace-sensitive.
        header_row: 1-based row number of the column headers.
        static_columns: Expected header for each field of ``STATIC_COLUMNS``.
        header_cutoff: Minimum similarity (0-100) for a header to match a static column.
        activity_cutoff: Minimum similarity (0-1) for a header to match a mapping name.
        place_cutoff: Minimum similarity (0-100) for a place to match a gazetteer name.
        date_formats: Spark datetime patterns for the activity date; the first match is used.
        organisation: Value of the 5W report's Organisation column.
        report_source: Value of the 5W report's Source column.
        folder_marker: URL substring that identifies a drive folder link.
        sheet_marker: URL substring that identifies a spreadsheet link.
        strip_thousands: Repair: remove commas from all counts and numeric mapping values.
        expand_saints: Repair: expand 'St.' to 'San' and 'Sta.' to 'Santa' in place names.
        flag_duplicates: Repair: flag every duplicate mapping name.
        accept_csv: Repair: parse a non-workbook upload as a CSV export of the report tab.
        lenient_dates: Repair: parse free-form date text and use the first day that it covers.
    """

    sheet_name: str = "Chapter Relief"
    header_row: int = 9
    static_columns: Mapping[str, str] = field(
        default_factory=STATIC_COLUMNS.copy, hash=False
    )
    header_cutoff: float = 89.5
    activity_cutoff: float = 0.9
    place_cutoff: float = 80.0
    date_formats: tuple[str, ...] = DATE_FORMATS
    organisation: str = "Relief Society"
    report_source: str = "Chapter Report"
    folder_marker: str = "drive.example.com/drive/folders/"
    sheet_marker: str = "docs.example.com/spreadsheets/d/"
    strip_thousands: bool = False
    expand_saints: bool = False
    flag_duplicates: bool = False
    accept_csv: bool = False
    lenient_dates: bool = False

    def __post_init__(self) -> None:
        if self.header_row < 1:
            raise InvalidInputError(
                f"header_row counts from 1, but is {self.header_row}"
            )
        for name, max_value in (
            ("header_cutoff", 100),
            ("activity_cutoff", 1),
            ("place_cutoff", 100),
        ):
            if not 0 < getattr(self, name) <= max_value:
                raise InvalidInputError(
                    f"{name} must be above 0 and at most {max_value}"
                )


DEFAULT_SETTINGS = Settings()
