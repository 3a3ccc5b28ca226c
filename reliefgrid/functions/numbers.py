"""Strict parsing of manually entered numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefgrid.functions.text import strip

# Spark's cast alone would also accept '5d', 'NaN' and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)

# Sheet columns that accept thousands separators even when the repair option is disabled.
THOUSANDS_SEPARATOR_HEADERS = ("COST", "Quantity", "People_Per_Beneficiary")


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null if invalid."""
    value = F.when(text.rlike(_DECIMAL_PATTERN), strip(text).cast("double"))
    # Modulo infinity preserves finite values and turns overflow into NaN without parsing twice.
    return F.nanvl(value % float("inf"), F.lit(None).cast("double"))


def remove_commas(text: Column) -> Column:
    """Remove thousands separators."""
    return F.replace(text, F.lit(","), F.lit(""))


def parse_cell_count(
    cell: Column, header: Column, strip_thousands: bool = False
) -> Column:
    """Parse a cell of the activity column ``header`` as a number, or return null if invalid."""
    if strip_thousands:
        return to_number(remove_commas(cell))
    return to_number(
        F.when(
            header.isin(*THOUSANDS_SEPARATOR_HEADERS), remove_commas(cell)
        ).otherwise(cell)
    )


def sum_or_zero(values: Column | str) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0.0))
