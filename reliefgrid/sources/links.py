"""Resolve user-submitted links to shared drive entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions.text import empty_to_null
from reliefgrid.operators.lookup import Lookup
from reliefgrid.settings import DEFAULT_SETTINGS, Settings

# The drive's MIME types for folders, hosted sheets and workbooks.
FOLDER_TYPE = "inode/directory"
HOSTED_SHEET_TYPE = "application/x-hosted-sheet"
WORKBOOK_TYPES = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "application/vnd.ms-excel",
)


def route_links(
    requests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each ``url``'s ``link_type`` ('folder', 'sheet' or 'invalid') and its ``link_key``."""
    url = F.col("url")

    def extract_key(prefix: str) -> Column:
        return empty_to_null(F.regexp_extract(url, f"{prefix}([A-Za-z0-9_-]+)", 1))

    is_folder = url.contains(settings.folder_marker)
    is_sheet = url.contains(settings.sheet_marker)
    folder_key = F.coalesce(extract_key("/folders/"), extract_key("id="), url)
    return requests.withColumns(
        {
            "link_type": F.when(is_folder, "folder")
            .when(is_sheet, "sheet")
            .otherwise("invalid"),
            "link_key": F.when(is_folder, folder_key).when(
                is_sheet, extract_key("/spreadsheets/d/")
            ),
        }
    )


def resolve_folder_links(
    routed_requests: DataFrame, drive_files: DataFrame
) -> DataFrame:
    """Join folder requests to the ``source_id`` and ``file_name`` of each workbook in the folder.

    Subfolders are not searched. Matched rows have ``status`` 'found'; a request with no workbooks
    yields a single row with ``status`` 'no_files'.
    """
    workbooks = drive_files.filter(
        ~F.col("trashed") & F.col("mime_type").isin(*WORKBOOK_TYPES)
    )
    listing = workbooks.select(
        F.col("parent_key").alias("link_key"), "source_id", "file_name"
    )
    # Use the listing as the probe side of the join so that a huge folder is spread across tasks.
    request_lookup = Lookup.build(
        routed_requests.filter("link_type = 'folder'"), "link_key"
    )
    matched = request_lookup.join(listing, "inner").withColumn("status", F.lit("found"))
    unmatched = request_lookup.table.join(
        listing.select("link_key").distinct(), "link_key", "anti"
    )
    unmatched = unmatched.withColumn("status", F.lit("no_files"))
    return matched.unionByName(unmatched, allowMissingColumns=True)


def resolve_sheet_links(
    routed_requests: DataFrame, drive_files: DataFrame
) -> DataFrame:
    """Left join sheet requests that have a key to the linked ``source_id`` and ``file_name``."""
    drive_entries = drive_files.groupBy(F.col("drive_key").alias("link_key")).agg(
        F.min("source_id").alias("source_id"),
        F.min_by("file_name", "source_id").alias("file_name"),
    )
    sheet_requests = routed_requests.filter(
        (F.col("link_type") == "sheet") & F.col("link_key").isNotNull()
    )
    return sheet_requests.join(drive_entries, "link_key", "left")
