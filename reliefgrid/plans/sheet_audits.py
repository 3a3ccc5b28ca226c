"""Data quality audits for source sheets: values that consolidation drops, inflates or cannot parse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions import measures
from reliefgrid.functions.headers import (
    cell_address,
    describe_columns,
    static_match_upper_bound,
)
from reliefgrid.functions.numbers import sum_or_zero, to_number, remove_commas
from reliefgrid.functions.places import clean_place_name
from reliefgrid.functions.text import empty_to_null, strip, strip_lower, strip_upper
from reliefgrid.operators import reshape
from reliefgrid.operators.geocoding import geocode
from reliefgrid.operators.lookup import Lookup
from reliefgrid.settings import DEFAULT_SETTINGS, Settings


def find_dropped_count_cells(
    grid: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return activity cells that produce no fact because they are negative or cannot be parsed.

    ``reason`` is 'negative', 'thousands' (with the ``recovered_count``) or 'text'.
    """
    item_count = F.col("item_count")
    cell_text = F.col("cell_text")
    reparsed_count = to_number(remove_commas(cell_text))
    reason = (
        F.when(item_count < 0, "negative")
        .when(reparsed_count > 0, "thousands")
        .otherwise("text")
    )
    return (
        reshape.unpivot_activity_cells(reshape.apply_headers(grid, settings), settings)
        .filter(F.coalesce(item_count < 0, ~strip(cell_text).isin("", "-")))
        .select(
            "source_id",
            "row_no",
            "col_no",
            "raw_item_name",
            "cell_text",
            reason.alias("reason"),
            F.when(reparsed_count > 0, reparsed_count).alias("recovered_count"),
        )
    )


def detect_sheet_settings(
    sheet_rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    min_static_columns: int = 3,
) -> DataFrame:
    """Detect each spreadsheet's tab and header row from the row matching the most static columns."""
    static_names = F.array_distinct(
        F.array_compact(describe_columns("cells", settings)["static_name"])
    )
    is_header_candidate = (
        static_match_upper_bound(F.col("cells"), settings) >= min_static_columns
    )
    is_default_tab = F.col("sheet_name") == settings.sheet_name
    candidate = F.struct(
        "sheet_name", F.col("row_no").alias("header_row"), "static_count"
    )
    sort_key = F.when(
        F.col("static_count") >= min_static_columns,
        F.struct(-F.col("static_count"), ~is_default_tab, "row_no", "sheet_name"),
    )
    is_default = is_default_tab & (F.col("header_row") == settings.header_row)
    return (
        sheet_rows.withColumn(
            "static_count", F.when(is_header_candidate, F.size(static_names))
        )
        .groupBy("source_id")
        .agg(F.min_by(candidate, sort_key).alias("winner"))
        .select("source_id", "winner.*")
        .withColumn("is_default", is_default.eqNullSafe(True))
    )


def with_detected_settings(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each source's detected tab and header row to its sheet rows, for use by ``scan_sheets``."""
    detected = detect_sheet_settings(sheet_rows, settings).select(
        "source_id",
        F.coalesce("sheet_name", F.lit(settings.sheet_name)).alias("wanted_tab"),
        F.coalesce("header_row", F.lit(settings.header_row)).alias("header_row"),
    )
    return Lookup.build(detected, "source_id").join(sheet_rows, "inner")


def detect_template_drift(
    grid: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each distinct header layout with its schema drift from the template's static columns."""

    def filter_columns_by_role(role: str) -> Column:
        return F.filter("columns", lambda column: column["role"] == role)

    respelled_columns = F.filter(
        filter_columns_by_role("static"), lambda c: c["header"] != c["static_name"]
    )
    metrics = {
        "activity_columns": F.size(filter_columns_by_role("activity")),
        "dropped_columns": F.size(filter_columns_by_role("dropped")),
        "missing_static": len(settings.static_columns)
        - F.size(filter_columns_by_role("static")),
        "respelled_static": F.size(respelled_columns),
    }
    return (
        reshape.detect_sheet_layouts(grid.filter(F.size("cells") > 0), settings)
        .groupBy(F.array_join("columns.header", "\n").alias("layout"))
        .agg(
            F.count("*").alias("sources"),
            F.min("source_id").alias("first_source_id"),
            *[F.max(metric).alias(name) for name, metric in metrics.items()],
        )
    )


def audit_total_cells(
    grid: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much of each sheet's item count comes from its own total rows and columns."""
    lines = reshape.apply_headers(grid, settings).withColumn(
        "in_total_row", strip_lower(F.get("cells", 0)).eqNullSafe("total")
    )
    in_total_row = F.col("in_total_row")
    in_total_column = strip_lower("raw_item_name") == "total"
    total_count = F.col("total_count")
    detail_count = F.col("detail_count")
    return (
        reshape.unpivot_facts(lines, settings)
        .withColumn("is_total", in_total_row | in_total_column)
        .groupBy("source_id")
        .agg(
            F.count_if(in_total_row).alias("row_total_facts"),
            F.count_if(F.col("is_total") & ~in_total_row).alias("column_total_facts"),
            F.sum(F.when(F.col("is_total"), F.col("item_count"))).alias("total_count"),
            sum_or_zero(F.when(~F.col("is_total"), F.col("item_count"))).alias(
                "detail_count"
            ),
        )
        .filter(total_count.isNotNull())
        .withColumn("inflated_share", total_count / (total_count + detail_count))
    )


def count_place_spellings(
    lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count rows per spelling of each province, municipality and barangay, and add its cleaned name."""
    clean_name = clean_place_name("raw_name", settings.expand_saints)
    return (
        lines.unpivot([], ["province", "municipality", "barangay"], "field", "raw_name")
        .filter(F.col("raw_name").isNotNull())
        .groupBy("field", "raw_name")
        .agg(F.count("*").alias("row_count"))
        .select("field", "raw_name", clean_name.alias("clean_name"), "row_count")
    )


def find_unmatched_places(
    facts: DataFrame, gazetteer: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return delivery places with no municipality code, and the level at which geocoding failed."""

    def is_blank(col_name: str) -> Column:
        return clean_place_name(col_name, settings.expand_saints) == ""

    places = (
        facts.groupBy("province", "municipality", "source_id")
        .agg(F.count_distinct("row_no").alias("rows"))
        .groupBy("province", "municipality")
        .agg(F.sum("rows").alias("row_count"), F.count("*").alias("sources"))
    )
    reason = (
        F.when(is_blank("province"), "no_province")
        .when(F.col("prov_code").isNull(), "unknown_province")
        .when(is_blank("municipality"), "no_municipality")
        .otherwise("unknown_municipality")
    )
    return (
        geocode(places, gazetteer, settings)
        .filter(F.col("mun_code").isNull())
        .select(
            "province",
            "municipality",
            reason.alias("reason"),
            "prov_code",
            "row_count",
            "sources",
        )
    )


def build_review_queue(deliveries: DataFrame) -> DataFrame:
    """Return flagged deliveries with their source file, cell address and raw cell text."""
    return deliveries.filter(measures.is_flagged(F.col("validation_status"))).select(
        "source_id",
        "row_no",
        "col_no",
        "map_ord",
        "file_name",
        "chapter",
        cell_address(F.col("col_no"), F.col("row_no")).alias("cell_ref"),
        "raw_item_name",
        "cell_text",
        "validation_status",
    )


def summarize_chapter_quality(deliveries: DataFrame) -> DataFrame:
    """Count each chapter's geocoded deliveries by status, missing date and missing municipality code."""
    statuses = {
        "for_validation": measures.FOR_VALIDATION,
        "check_mapping": measures.CHECK_MAPPING,
        "check_beneficiaries": measures.CHECK_BENEFICIARIES,
        "check_both": measures.CHECK_BOTH,
        "check_duplicate": measures.CHECK_DUPLICATE,
    }
    status = F.col("validation_status")
    return deliveries.groupBy(
        empty_to_null(strip_upper("chapter")).alias("chapter")
    ).agg(
        F.count("*").alias("records"),
        F.count_distinct("source_id").alias("sources"),
        *[F.count_if(status == value).alias(name) for name, value in statuses.items()],
        F.count_if(F.col("start_date").isNull()).alias("undated"),
        F.count_if(F.col("mun_code").isNull()).alias("uncoded"),
    )
