"""Date and ``timestamp_ntz`` expressions that are independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefgrid.functions.reuse import built_once
from reliefgrid.functions.text import strip
from reliefgrid.settings import DATE_FORMATS

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# Regex for each datetime pattern field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    **dict.fromkeys(("yy", "MM", "dd", "HH", "mm", "ss"), "[0-9]{2}"),
    **dict.fromkeys(("M", "d", "H"), "[0-9]{1,2}"),
}


def _format_to_regex(date_format: str) -> str:
    """Convert a datetime pattern to a regex matching the strings it might parse."""
    parts = []
    for quoted, field, _, literal in re.findall(
        r"'([^']*)'|(([A-Za-z])\3*)|(.)", date_format
    ):
        parts.append(
            _FIELD_PATTERNS.get(field, ".+") if field else re.escape(quoted or literal)
        )
    return rf"(?U)\A\s*+{''.join(parts)}\s*+\z"


@built_once
def parse_date(column: str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse a timestamp using the first format that matches the whole string, or return null.

    Each format is guarded by a regex check, because a failed parse throws a costly JVM
    exception. Values are parsed as UTC so that daylight-saving gaps cannot shift them.
    """
    text = F.col(column)
    utc_text = F.concat(strip(text), F.lit(" Z"))
    attempts = [
        F.when(
            text.rlike(_format_to_regex(pattern)),
            F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")),
        )
        for pattern in formats
    ]
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.coalesce(*attempts)), epoch)


def month_name(timestamp: Column) -> Column:
    """Return the full English month name."""
    return F.get(F.lit(MONTH_NAMES), F.month(timestamp) - 1)


def year_month(timestamp: Column) -> Column:
    """Format a timestamp as 'yyyy-MM'."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)


def month_index(timestamp: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return F.datediff(end.cast("date"), start.cast("date"))
