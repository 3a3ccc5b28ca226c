"""Input loading and setup shared by the queries."""

from pyspark.sql import DataFrame

from reliefgrid.operators import reports, reshape
from reliefgrid.operators.matching import materialize_and_index
from reliefgrid.plans.consolidate import Consolidation, Consolidator
from reliefgrid.plans.link_requests import Drive, LinkService
from reliefgrid.schemas import FIVE_W, ReportFormat
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.sinks.lake import Lake
from reliefgrid.sources.scans import scan_sheets, build_sheet_grid
from reliefgrid.sources.tables import Tables
from reliefgrid.workspace import new_checkpoint_path

CELL_KEY = ("source_id", "row_no", "col_no")


class HostedSheets(Tables):
    """A folder of tables that exposes its hosted sheets at each consolidation stage."""

    def grid(self) -> DataFrame:
        """Return the raw rows of the report tabs."""
        return build_sheet_grid(self["sheet_rows"])

    def lines(self) -> DataFrame:
        """Return the data rows below each header, with their static fields."""
        return reshape.apply_headers(self.grid())

    def facts(self) -> DataFrame:
        """Return one fact per cell with a positive count."""
        return reshape.extract_facts(self.grid())

    def deliveries(self, *extra_columns: str) -> DataFrame:
        """Join facts to their mapping rows and add measures, keeping the given extra columns."""
        dated_facts = reshape.unpivot_facts(reports.with_dates(self.lines()))
        projected_facts = dated_facts.select(
            *CELL_KEY, "raw_item_name", "item_count", *extra_columns
        )
        facts, matcher = materialize_and_index(
            projected_facts, self["activity_mapping"]
        )
        return reports.deliveries(facts, matcher.items_for(facts))

    def consolidated(
        self, report_format: ReportFormat, settings: Settings = DEFAULT_SETTINGS
    ) -> Consolidation:
        """Run the consolidation and return the result, ready to publish."""
        scan = scan_sheets(self["sheet_rows"], settings)
        return consolidator(self, report_format, settings).run(scan)


def consolidator(
    tables: Tables,
    report_format: ReportFormat = FIVE_W,
    settings: Settings = DEFAULT_SETTINGS,
) -> Consolidator:
    """Build a consolidator from the tables' default mapping and gazetteer."""
    gazetteer = tables["admin_areas"] if report_format is FIVE_W else None
    return Consolidator(tables["activity_mapping"], gazetteer, report_format, settings)


def build_drive(tables: Tables) -> Drive:
    """Build a ``Drive`` from the file listing, sheet row and workbook tables."""
    return Drive(tables["drive_files"], tables["sheet_rows"], tables["workbook_files"])


def build_link_service(
    tables: Tables, settings: Settings = DEFAULT_SETTINGS
) -> LinkService:
    """Build a ``LinkService`` from the tables' drive, mappings and gazetteer."""
    lookups = (
        tables[name] for name in ("activity_mapping", "mapping_files", "admin_areas")
    )
    return LinkService(build_drive(tables), *lookups, settings)


def lake_from_tables(tables: Tables, path: str | None = None) -> Lake:
    """Open the lake at ``path``, seeding it from ``lake_records`` if it doesn't exist yet."""
    lake = Lake(tables.spark, path or new_checkpoint_path(tables.spark, "lake"))
    lake.start_with(tables["lake_records"])
    return lake
