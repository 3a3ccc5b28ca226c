"""Consolidate workbooks as they land in a folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reliefgrid.plans.growing_report import IncrementalReport
from reliefgrid.sources.files import (
    add_file_identifiers,
    watch_folder,
    get_workbook_extensions,
)
from reliefgrid.streaming import runner


def start_workbook_stream(
    folder: str,
    report: IncrementalReport,
    catalog: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each new workbook to a report exactly once. Invalid ones go to the report's rejects.

    Each micro-batch lists the folder once and opens only new files. The report itself tracks
    processed files, so losing the checkpoint neither skips nor duplicates a file.
    """

    def add_new_files(listing: DataFrame, _label: str) -> None:
        new_files, file_count = report.unfinished(listing)
        if file_count:
            report.add(new_files)

    spark = report.store.spark
    extensions = get_workbook_extensions(report.consolidator.settings)
    listings = add_file_identifiers(watch_folder(spark, folder, extensions), catalog)
    return runner.start(listings, report.store, add_new_files, interval)
