"""Business rules deriving beneficiaries, cost and validation status from a mapped count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefgrid.functions.text import strip, strip_upper

# Units that identify a cash delivery.
CASH_UNITS = ("PESOS", "PHP", "CASH", "PESO")

# Sentinel values the mapping's maintainer enters for a missing taxonomy and a duplicate name.
PLACEHOLDER = "NEEDS MAPPING"
DUPLICATE_FLAG = "DUPLICATE MAPPING"

# Validation statuses in the 5W report.
FOR_VALIDATION = "For Validation"
CHECK_MAPPING = "Check Mapping"
CHECK_BENEFICIARIES = "Check Beneficiaries"
CHECK_BOTH = "Check"
CHECK_DUPLICATE = "Check - Duplicate Mapping"


def is_cash(unit: Column) -> Column:
    """Check whether a unit denotes cash. Never returns null."""
    return F.coalesce(strip_upper(unit).isin(*CASH_UNITS), F.lit(False))


def is_missing_sector(sector: Column) -> Column:
    """Check whether a sector is null or blank."""
    return sector.isNull() | (strip(sector) == "")


def lacks_taxonomy(sector: Column, activity: Column) -> Column:
    """Check whether a mapping row has no sector or contains the placeholder. Never returns null."""
    return (
        is_missing_sector(sector)
        | strip_upper(sector).eqNullSafe(PLACEHOLDER)
        | strip_upper(activity).eqNullSafe(PLACEHOLDER)
    )


def beneficiary_units(count: Column, quantity: Column, is_cash: Column) -> Column:
    """Return the number of families or other units served.

    Null for cash deliveries, whose recipients must be counted manually.
    """
    return F.when(~is_cash, F.try_divide(count, quantity))


def individuals_served(beneficiaries: Column, people_per_beneficiary: Column) -> Column:
    """Return the number of people served, or null if the beneficiary unit size is null or 0."""
    return F.when(people_per_beneficiary != 0, beneficiaries * people_per_beneficiary)


def total_cost(
    count: Column, unit_cost: Column, beneficiaries: Column, is_cash: Column
) -> Column:
    """Multiply unit cost by the item count, or by the recipient count for cash when available."""
    return (
        F.when(is_cash & (beneficiaries > 0), beneficiaries).otherwise(count)
        * unit_cost
    )


def validation_status(
    duplicate_flag: Column, is_unmapped: Column, beneficiaries: Column
) -> Column:
    """Return a delivery's validation status, indicating what needs manual review, if anything."""
    missing_beneficiaries = beneficiaries.isNull()
    return (
        F.when(duplicate_flag == DUPLICATE_FLAG, CHECK_DUPLICATE)
        .when(
            is_unmapped,
            F.when(missing_beneficiaries, CHECK_BOTH).otherwise(CHECK_MAPPING),
        )
        .when(missing_beneficiaries, CHECK_BENEFICIARIES)
        .otherwise(FOR_VALIDATION)
    )


def is_flagged(status: Column) -> Column:
    """Check whether a validation status requires manual review."""
    return ~status.eqNullSafe(FOR_VALIDATION)
