"""Build the 5W and daily operations reports from facts and their mapping rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefgrid.functions import measures
from reliefgrid.functions.dates import month_name, parse_date
from reliefgrid.functions.reuse import built_once
from reliefgrid.operators.freeform_dates import with_date_spans
from reliefgrid.operators.geocoding import PlaceCodes
from reliefgrid.operators.lookup import Lookup
from reliefgrid.schemas import FIVE_W, OPCEN, ReportFormat
from reliefgrid.settings import DEFAULT_SETTINGS, Settings

# Sort by source (hosted sheet before workbook for the same ID), activity column, sheet row, mapping row.
NATURAL_ORDER = ("source_id", "source_kind", "col_no", "row_no", "map_ord")

# Once expanded to report rows, this many facts take about 200 MB in the task that sorts them.
FACTS_PER_RANGE = 250_000


def with_dates(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Parse ``date_text`` into ``start_date`` and add its ``month_name``."""
    if settings.lenient_dates:
        start_date = F.col("start_date").cast("timestamp_ntz").alias("start_date")
        dated_df = with_date_spans(df, settings).select(*df.columns, start_date)
    else:
        dated_df = df.withColumn(
            "start_date", parse_date("date_text", settings.date_formats)
        )
    return dated_df.withColumn("month_name", month_name(F.col("start_date")))


def deliveries(facts_df: DataFrame, item_lookup: Lookup) -> DataFrame:
    """Return one *delivery* per fact and mapping row, with beneficiaries, cost, labels and status.

    Unmapped facts are kept and labeled with the raw sheet header, so that validators can see the
    original input. The daily report requires fewer mapping fields than the 5W report.
    """
    return item_lookup.join(facts_df).withColumns(_delivery_columns())


@built_once
def _delivery_columns() -> dict[str, Column]:
    item_count = F.col("item_count")
    header = F.col("raw_item_name")
    is_cash = F.coalesce("is_cash", F.lit(False))
    is_unmapped = F.coalesce("unmapped", F.lit(True))
    is_missing_sector = measures.is_missing_sector(F.col("sector"))
    beneficiary_units = measures.beneficiary_units(
        item_count, F.col("quantity"), is_cash
    )
    unit_cost = F.coalesce("unit_cost", F.lit(0.0))
    return {
        "is_cash": is_cash,
        "unmapped": is_unmapped,
        "beneficiaries": beneficiary_units,
        "individuals": measures.individuals_served(
            beneficiary_units, F.col("people_per_beneficiary")
        ),
        "activity_costing": unit_cost,
        "total_cost": measures.total_cost(
            item_count, unit_cost, beneficiary_units, is_cash
        ),
        "materials_service": F.when(is_unmapped, header).otherwise(F.col("materials")),
        "intervention_type": F.when(is_missing_sector, header).otherwise(
            F.col("activity")
        ),
        "validation_status": measures.validation_status(
            F.col("duplicate_flag"), is_unmapped, beneficiary_units
        ),
    }


def _select_report_columns(
    df: DataFrame,
    report_format: ReportFormat,
    derived_cols: dict[str, Column],
    keys: Sequence[str],
) -> DataFrame:
    """Select the report's columns, adding any missing ones as nulls for manual entry."""
    available_cols = {*df.columns, *derived_cols}
    null_cols = {
        column.name: F.expr(f"CAST(NULL AS {column.type})")
        for column in report_format.columns
        if column.name not in available_cols
    }
    return df.withColumns(derived_cols | null_cols).select(*report_format.names, *keys)


def build_5w_report(
    deliveries_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = ("source_id", "col_no", "map_ord"),
) -> DataFrame:
    """Build the 35 columns of the 5W report, plus ``keys``, from dated and geocoded deliveries."""
    derived_cols = {
        "organisation": F.lit(settings.organisation),
        "implementing_partner": F.col("donor"),
        "sector_cluster": F.col("sector"),
        "municipality_city": F.col("municipality"),
        "report_source": F.lit(settings.report_source),
        "remarks": F.col("comments"),
        "source_filename": F.col("file_name"),
        "source_row_number": F.col("row_no"),
    }
    return _select_report_columns(deliveries_df, FIVE_W, derived_cols, keys)


def build_opcen_report(
    deliveries_df: DataFrame,
    keys: Sequence[str] = ("source_id", "row_no", "col_no", "map_ord"),
) -> DataFrame:
    """Build the 20 columns of the daily operations report, plus ``keys``, from dated deliveries."""
    derived_cols = {
        "activity_date": F.col("start_date"),
        "region_name": F.lit(None).cast("string"),
        "exact_location": F.col("place_name"),
        "qty": F.col("item_count"),
        "menu": F.col("comments"),
        "partners": F.col("donor"),
    }
    return _select_report_columns(deliveries_df, OPCEN, derived_cols, keys)


def build_report_rows(
    facts_df: DataFrame,
    item_lookup: Lookup,
    place_codes: PlaceCodes | None,
    report_format: ReportFormat,
    settings: Settings,
    keys: Sequence[str] = NATURAL_ORDER,
) -> DataFrame:
    """Transform facts into the columns of ``report_format``, followed by ``keys``."""
    deliveries_df = deliveries(
        place_codes.join(facts_df) if place_codes else facts_df, item_lookup
    )
    return (
        build_5w_report(deliveries_df, settings, keys)
        if report_format == FIVE_W
        else build_opcen_report(deliveries_df, keys)
    )


def range_partition_facts(
    facts_df: DataFrame, fact_count: int = 0, leading_sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Range-partition facts in natural order, bounding partition size if ``fact_count`` is given."""
    order_by = [
        name
        for name in (*leading_sort_cols, *NATURAL_ORDER)
        if name in facts_df.columns
    ]
    num_partitions = math.ceil(fact_count / FACTS_PER_RANGE)
    if num_partitions > facts_df.sparkSession.sparkContext.defaultParallelism:
        return facts_df.repartitionByRange(num_partitions, *order_by)
    return facts_df.repartitionByRange(*order_by)


def build_sorted_report(
    facts_df: DataFrame,
    item_lookup: Lookup,
    place_codes: PlaceCodes | None,
    report_format: ReportFormat,
    settings: Settings,
    leading_sort_cols: Sequence[str] = (),
    fact_count: int = 0,
) -> DataFrame:
    """Build a sorted report, range-partitioned so that a large source is split across tasks."""
    order_by = [*leading_sort_cols, *NATURAL_ORDER]
    if item_lookup.is_broadcast and (place_codes is None or place_codes.is_broadcast):
        # Broadcast joins preserve partitioning, so shuffle the narrow facts instead of the report rows.
        facts_df = range_partition_facts(facts_df, fact_count, leading_sort_cols)
    return build_report_rows(
        facts_df, item_lookup, place_codes, report_format, settings, order_by
    ).orderBy(*order_by)


def preview(df: DataFrame, order_by: Sequence[str], size: int = 20) -> DataFrame:
    """Return the first ``size`` sorted rows, with a ``line_no`` and the ``total_records`` count."""
    return (
        df.orderBy(*order_by)
        .limit(size)
        .select(
            F.row_number().over(Window.orderBy(*order_by)).alias("line_no"),
            df.select(F.count("*")).scalar().alias("total_records"),
            "*",
        )
    )
