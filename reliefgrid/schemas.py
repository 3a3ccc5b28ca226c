"""Schemas for the two report formats, the lake and the input tables."""

from dataclasses import dataclass
from typing import NamedTuple


class ReportColumn(NamedTuple):
    """A report column's DataFrame name, CSV header and data type."""

    name: str
    heading: str
    type: str = "string"


@dataclass(frozen=True)
class ReportFormat:
    """A standard report's columns and required mapping fields."""

    name: str
    columns: tuple[ReportColumn, ...]
    mapping_fields: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)


# The 5W report (who does what, where, when and for whom), with the headers that partners expect.
FIVE_W = ReportFormat(
    name="5W",
    columns=(
        ReportColumn("organisation", "Organisation"),
        ReportColumn("implementing_partner", "Implementing Partner/Supported By"),
        ReportColumn("phase", "Phase"),
        ReportColumn("sector_cluster", "Sector/Cluster"),
        ReportColumn("sub_sector", "Sub Sector"),
        ReportColumn("region_name", "Region"),
        ReportColumn("province", "Province"),
        ReportColumn("prov_code", "Prov_CODE"),
        ReportColumn("municipality_city", "Municipality/City"),
        ReportColumn("mun_code", "Mun_Code"),
        ReportColumn("barangay", "Barangay"),
        ReportColumn("place_name", "Place Name"),
        ReportColumn("activity", "Activity"),
        ReportColumn("materials_service", "Materials/Service Provided"),
        ReportColumn("dsr_intervention_team", "DSR Intervention Team"),
        ReportColumn("item_count", "Count", "double"),
        ReportColumn("unit", "Unit"),
        ReportColumn("beneficiaries", "# of Beneficiaries Served", "double"),
        ReportColumn("primary_beneficiary", "Primary Beneficiary Served"),
        ReportColumn("dsr_unit", "DSR Unit"),
        ReportColumn("activity_status", "Status"),
        ReportColumn("start_date", "Start Date", "timestamp_ntz"),
        ReportColumn("end_date", "End Date", "timestamp_ntz"),
        ReportColumn("report_source", "Source"),
        ReportColumn("signature", "Signature"),
        ReportColumn("weather_system", "Weather System"),
        ReportColumn("remarks", "Remarks"),
        ReportColumn("date_modified", "Date Modified", "timestamp_ntz"),
        ReportColumn("activity_costing", "ACTIVITY COSTING", "double"),
        ReportColumn("total_cost", "Total Cost", "double"),
        ReportColumn("month_name", "Month"),
        ReportColumn("validation_status", "Validation Status"),
        ReportColumn("individuals", "Number of Individuals", "double"),
        ReportColumn("source_filename", "Source_Filename"),
        ReportColumn("source_row_number", "Source_Row_Number", "bigint"),
    ),
    mapping_fields=("raw_item_name", "sector", "activity", "materials", "unit_cost"),
)

# The operations centre's daily report, with the headers that its staff expect.
OPCEN = ReportFormat(
    name="OpCen",
    columns=(
        ReportColumn("activity_date", "DATE", "timestamp_ntz"),
        ReportColumn("region_name", "REGION"),
        ReportColumn("province", "PROVINCE"),
        ReportColumn("chapter", "CHAPTER"),
        ReportColumn("municipality", "MUNICIPALITY"),
        ReportColumn("barangay", "BARANGAY"),
        ReportColumn("exact_location", "EXACT LOCATION"),
        ReportColumn("service", "SERVICE"),
        ReportColumn("intervention_type", "INTERVENTION_TYPE"),
        ReportColumn("qty", "QTY", "double"),
        ReportColumn("unit", "UNIT"),
        ReportColumn("menu", "MENU"),
        ReportColumn("meals", "MEALS"),
        ReportColumn("partners", "PARTNERS"),
        ReportColumn("plate_number", "PLATE NUMBER"),
        ReportColumn("vehicle", "VEHICLE"),
        ReportColumn("latitude", "LATITUDE", "double"),
        ReportColumn("longitude", "LONGITUDE", "double"),
        ReportColumn("photo_link", "PHOTO LINK"),
        ReportColumn("beneficiaries", "BENEFICIARIES", "double"),
    ),
    mapping_fields=("raw_item_name", "sector", "activity"),
)

REPORT_FORMATS = {
    report_format.name: report_format for report_format in (FIVE_W, OPCEN)
}

LAKE_SCHEMA = (
    f"record_hash string, {FIVE_W.schema}, upload_timestamp timestamp_ntz, uploaded_by string, "
    "batch_label string, last_updated timestamp_ntz"
)
LAKE_COLUMNS = [definition.split()[0] for definition in LAKE_SCHEMA.split(", ")]

SHEET_ROW_SCHEMA = "source_id bigint, file_name string, sheet_name string, row_no bigint, cells array<string>"
WORKBOOK_FILE_SCHEMA = (
    "source_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary"
)
DRIVE_FILE_SCHEMA = (
    "source_id bigint, drive_key string, parent_key string, file_name string, mime_type string, "
    "trashed boolean, modified_at timestamp_ntz"
)
CELL_EDIT_SCHEMA = (
    "edit_id bigint, source_id bigint, row_no bigint, col_no int, new_text string, "
    "edited_at timestamp_ntz"
)
REPORT_BATCH_SCHEMA = (
    f"batch_id bigint, submitted_at timestamp_ntz, submitted_by string, {FIVE_W.schema}"
)
REVIEW_SCHEMA = (
    "review_id bigint, record_hash string, reviewer string, reviewed_at timestamp_ntz, "
    "verdict string, entered_beneficiaries double"
)
REQUEST_SCHEMA = (
    "request_id bigint, url string, sheet_name string, header_row int, output_format string, "
    "mapping_id bigint"
)
