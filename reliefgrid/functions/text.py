"""Text normalization that handles Unicode whitespace, which Spark's built-in ``trim`` ignores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Strings that users and spreadsheet tools use to represent a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "None", "NULL", "null", "NaN", "nan")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim a string and collapse each internal run of whitespace to a single space."""
    # The pattern skips single spaces, so most strings need no rewriting.
    return F.trim(F.regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " "))


def strip_lower(text: Column | str) -> Column:
    """Strip and lowercase a string for name comparison."""
    return F.lower(strip(text))


def strip_upper(text: Column | str) -> Column:
    """Strip and uppercase a string for label comparison."""
    return F.upper(strip(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def missing_to_null(cell: Column) -> Column:
    """Replace values that exactly match one of ``MISSING_MARKERS`` with null."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def split_chars(text: Column) -> Column:
    """Split a string into an array with one string per code point."""
    return F.split(text, "")


def char_ngrams(text: Column, width: int) -> Column:
    """Return all character n-grams of ``width`` code points, from left to right."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{width}}}))."), 1)
