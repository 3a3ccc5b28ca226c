"""Parse an uploaded CSV file into numbered rows of cells. This runs inside Spark tasks."""

import csv
import io


def read_rows(content: bytes | None) -> dict[int, list[str]] | None:
    """Return non-empty rows by row number, or ``None`` if the content is empty or not UTF-8 CSV."""
    if not content:
        return None
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    try:
        reader = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        return {row_no: cells for row_no, cells in enumerate(reader, 1) if any(cells)}
    except (UnicodeDecodeError, csv.Error):
        return None
