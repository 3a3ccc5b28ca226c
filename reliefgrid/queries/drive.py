"""Queries over links, folders and file versions on the shared drive."""

from pyspark.sql import DataFrame, SparkSession

from reliefgrid.plans import folder_tree, sheet_families, versions
from reliefgrid.plans.link_requests import open_sheet_links
from reliefgrid.queries.inputs import HostedSheets, build_drive
from reliefgrid.sources import links
from reliefgrid.sources.tables import Tables


def route_links(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the submitted links as folder, sheet or invalid, and extract their keys."""
    routed_links = links.route_links(Tables(spark, folder)["run_requests"])
    return routed_links.select("request_id", "link_type", "link_key")


def list_folder_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """List the workbooks directly inside each linked folder, and links that resolve to none."""
    tables = Tables(spark, folder)
    resolved_links = links.resolve_folder_links(
        links.route_links(tables["run_requests"]), tables["drive_files"]
    )
    return resolved_links.select("request_id", "source_id", "file_name", "status")


def scan_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Open each sheet link as a hosted sheet, falling back to a workbook, and keep both errors."""
    tables = Tables(spark, folder)
    return open_sheet_links(tables["run_requests"], build_drive(tables))


def nested_folder_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the workbooks in each folder's subfolders, which a link to the folder would miss."""
    return folder_tree.count_nested_workbooks(Tables(spark, folder)["drive_files"])


def resubmission_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each resubmitted report against its previous version."""
    sheets = HostedSheets(spark, folder)
    return versions.diff_resubmissions(sheets.facts(), sheets["drive_files"])


def latest_version_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total each item over the latest report versions, with separate totals for outdated ones."""
    sheets = HostedSheets(spark, folder)
    return versions.compute_latest_version_totals(
        sheets.facts(), sheets["drive_files"], sheets["activity_mapping"]
    )


def copied_sheet_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sheets that are copies or versions of each other, regardless of file name."""
    return sheet_families.cluster_similar_sheets(HostedSheets(spark, folder).grid())
