"""Pipeline stages from hosted sheets to validated deliveries, plus sheet audits."""

from pyspark.sql import DataFrame, SparkSession

from reliefgrid.operators import freeform_dates, reports, reshape
from reliefgrid.plans import sheet_audits
from reliefgrid.queries.inputs import CELL_KEY, HostedSheets
from reliefgrid.schemas import FIVE_W
from reliefgrid.sources.tables import Tables
from reliefgrid.workspace import new_checkpoint_path, write_table


def classify_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize sheet headers and classify columns as static or activity, tolerating typos."""
    return reshape.classify_columns(HostedSheets(spark, folder).grid())


def resolve_static_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each data row's date, place, donor and source using its own sheet's header."""
    return HostedSheets(spark, folder).lines().drop("cells", "activities")


def unpivot_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot sheets of any layout into one fact per positive count."""
    facts = HostedSheets(spark, folder).facts()
    return facts.select(*CELL_KEY, "file_name", "raw_item_name", "item_count")


def extract_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each fact with its taxonomy, keeping unmapped facts."""
    taxonomy_columns = ("sector", "sub_sector", "activity", "materials", "unit")
    deliveries = HostedSheets(spark, folder).deliveries()
    return deliveries.select(
        *CELL_KEY, "map_ord", "raw_item_name", "item_count", *taxonomy_columns
    )


def delivery_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the beneficiaries, individuals and cost of every delivery."""
    measure_columns = (
        "is_cash",
        "beneficiaries",
        "individuals",
        "activity_costing",
        "total_cost",
    )
    deliveries = HostedSheets(spark, folder).deliveries()
    return deliveries.select(*CELL_KEY, "map_ord", "item_count", *measure_columns)


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Label every delivery and flag those whose mapping or beneficiaries need review."""
    deliveries = HostedSheets(spark, folder).deliveries()
    return deliveries.select(
        *CELL_KEY, "map_ord", "unmapped", "materials_service", "validation_status"
    )


def parse_activity_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse mixed-format date strings and derive the month name."""
    data_rows = HostedSheets(spark, folder).lines()
    return reports.with_dates(data_rows.select("source_id", "row_no", "date_text"))


def parse_freeform_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse free-form dates, including ranges, year-only values and dates without a year."""
    return freeform_dates.parse_freeform_dates(HostedSheets(spark, folder).lines())


def dropped_count_cells(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the counts that consolidation drops to a quarantine table, with the reason."""
    dropped_cells = sheet_audits.find_dropped_count_cells(
        HostedSheets(spark, folder).grid()
    )
    return write_table(
        dropped_cells, output or new_checkpoint_path(spark, "dropped-cells")
    )


def detect_sheet_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each spreadsheet's actual report tab and header row."""
    return sheet_audits.detect_sheet_settings(Tables(spark, folder)["sheet_rows"])


def template_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count the header layouts in use and measure each one's drift from the template."""
    return sheet_audits.detect_template_drift(HostedSheets(spark, folder).grid())


def total_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each sheet's own total cells inflate the report."""
    return sheet_audits.audit_total_cells(HostedSheets(spark, folder).grid())


def review_queue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write flagged deliveries to a review table, each with its source file and cell."""
    deliveries = HostedSheets(spark, folder).deliveries(
        "file_name", "chapter", "cell_text"
    )
    queue = sheet_audits.build_review_queue(deliveries)
    return write_table(queue, output or new_checkpoint_path(spark, "review-queue"))


def chapter_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each chapter's report rows that are flagged, undated or not geocoded."""
    consolidation = HostedSheets(spark, folder).consolidated(FIVE_W)
    return sheet_audits.summarize_chapter_quality(consolidation.deliveries)
