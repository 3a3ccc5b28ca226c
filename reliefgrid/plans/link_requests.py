"""Process user-submitted links, each with its own tab, header row, mapping and output format.

All requests are processed in one batch. A spreadsheet is read once per distinct read key
(identified by ``reading_id``), however many requests share that key. Name matching, geocoding and
counting all run on these shared reads; facts are only fanned out to their requests when the
reports are written.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgrid.operators import reports
from reliefgrid.operators.geocoding import Geocoder, PlaceCodes
from reliefgrid.operators.lookup import Lookup, join_null_safe
from reliefgrid.operators.matching import ActivityMatcher
from reliefgrid.plans.consolidate import NO_DATA, NO_DATA_MESSAGE, OK, build_dated_facts
from reliefgrid.schemas import FIVE_W, OPCEN, REQUEST_SCHEMA, ReportFormat
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.sinks.csv_files import build_report_name, write_report
from reliefgrid.sources import links
from reliefgrid.sources.gazetteer import validate_gazetteer
from reliefgrid.sources.mappings import (
    MappingUploads,
    validate_mapping,
    get_usable_column_name,
)
from reliefgrid.sources.scans import Scan, scan_sheets, scan_workbooks
from reliefgrid.workspace import (
    materialize,
    run_concurrently,
    repartition_across_cores,
    write_table,
)

log = logging.getLogger(__name__)

NOT_FOUND = "not_found"
FAILED = "failed"

_MISSING_CONTENT_MESSAGE = "The drive lists the file, but doesn't hold it."
_READ_KEY = ("link_type", "source_id", "wanted_tab", "header_row")


@dataclass(frozen=True)
class Drive:
    """The shared drive's file listing, hosted sheet rows and binary workbook contents."""

    listing: DataFrame
    sheet_rows: DataFrame
    workbook_files: DataFrame


@dataclass(frozen=True)
class RequestResults:
    """Request outcomes, stored in the Parquet tables ``<stem>_requests`` and ``<stem>_sources``.

    Attributes:
        requests: Each request's ``status``, ``files`` and ``records``.
        sources: The ``status``, ``facts``, ``records`` and ``message`` of each file, for requests
            that were not rejected. Files that aren't 'ok' are also written to ``<stem>_rejects``.
        stem: The path prefix shared by the tables.
    """

    requests: DataFrame
    sources: DataFrame
    stem: str


@dataclass(frozen=True)
class LinkService:
    """Processes link requests using the shared drive, the mappings and the gazetteer."""

    drive: Drive
    default_mapping: DataFrame
    mapping_files: DataFrame
    gazetteer: DataFrame
    settings: Settings = DEFAULT_SETTINGS

    def serve_link(
        self,
        url: str,
        output_dir: str,
        report_format: ReportFormat = FIVE_W,
        sheet_name: str | None = None,
        header_row: int | None = None,
        mapping_id: int | None = None,
    ) -> RequestResults:
        """Process a single link as a request with ``request_id`` 1."""
        request_rows = [
            (1, url, sheet_name, header_row, report_format.name, mapping_id)
        ]
        requests = self.gazetteer.sparkSession.createDataFrame(
            request_rows, REQUEST_SCHEMA
        )
        return self.serve(requests, output_dir)

    def serve(
        self, requests: DataFrame, output_dir: str, run_time: datetime | None = None
    ) -> RequestResults:
        """Write a report for each successful request and record the status of every file.

        Reports are written to ``<output_dir>/<format>/<report name>.csv/request_id=<id>``. A
        request's ``status`` is 'ok' or its first failure: 'bad_mapping', 'invalid_link',
        'no_files', 'unreadable' or 'no_data'. ``files`` and ``records`` count what it processed.
        """
        spark = requests.sparkSession
        report_name = build_report_name(run_time or datetime.now())
        gazetteer = validate_gazetteer(self.gazetteer)
        (opened_targets, facts, matcher), geocoder = run_concurrently(
            spark,
            lambda: self._read(requests),
            lambda: Geocoder(gazetteer, self.settings),
        )
        readable = opened_targets.filter(F.col("read_as") != FAILED)
        readable = readable.select(
            "reading_id", "source_id", "request_id", "output_format", "mapping_id"
        )
        (usage, items), place_codes, request_lookup = run_concurrently(
            spark,
            lambda: _match_names(opened_targets, facts, matcher),
            lambda: geocoder.codes_for(facts),
            lambda: Lookup.build(readable, "reading_id"),
        )

        def write_reports(
            report_format: ReportFormat, codes: PlaceCodes | None
        ) -> None:
            request_facts = request_lookup.join(facts, "inner").filter(
                F.col("output_format") == report_format.name
            )
            partition_cols = ["request_id"]
            settings = self.settings
            report = reports.build_sorted_report(
                request_facts, items, codes, report_format, settings, partition_cols
            )
            write_report(
                report,
                report_format,
                f"{output_dir}/{report_format.name}/{report_name}.csv",
                partition_cols,
            )

        results, *_ = run_concurrently(
            spark,
            lambda: _write_outcomes(
                opened_targets, usage, items, f"{output_dir}/{report_name}"
            ),
            lambda: write_reports(FIVE_W, place_codes),
            lambda: write_reports(OPCEN, None),
        )
        log.info("The reports are in %s/<format>/%s.csv.", output_dir, report_name)
        return results

    def check(
        self, requests: DataFrame, output_dir: str, run_time: datetime | None = None
    ) -> RequestResults:
        """Perform a dry run: write the status of every request and file, but no reports."""
        opened_targets, facts, matcher = self._read(requests)
        path_prefix = f"{output_dir}/{build_report_name(run_time or datetime.now())}"
        return _write_outcomes(
            opened_targets, *_match_names(opened_targets, facts, matcher), path_prefix
        )

    def _targets(self, requests: DataFrame, mapping_validity: DataFrame) -> DataFrame:
        """Return one row per request and source, or one row with a ``refusal`` if it is rejected."""
        usable_for_5w, usable_for_opcen = (
            F.col(get_usable_column_name(fmt)) for fmt in (FIVE_W, OPCEN)
        )
        is_usable = F.when(
            F.col("output_format") == FIVE_W.name, usable_for_5w
        ).otherwise(usable_for_opcen)
        is_bad_mapping = F.col("mapping_id").isNotNull() & ~is_usable.eqNullSafe(True)
        reject_reason = F.when(is_bad_mapping, "bad_mapping").when(
            F.col("link_key").isNull(), "invalid_link"
        )
        routed = _route_requests(requests, self.settings)
        validated = routed.join(mapping_validity, "mapping_id", "left").withColumn(
            "refusal", reject_reason
        )
        accepted = validated.filter("refusal IS NULL")
        sheet_targets = links.resolve_sheet_links(accepted, self.drive.listing)
        folder_targets = links.resolve_folder_links(
            accepted, self.drive.listing
        ).withColumn("refusal", F.when(F.col("source_id").isNull(), F.col("status")))
        return materialize(
            validated.filter("refusal IS NOT NULL")
            .unionByName(folder_targets, allowMissingColumns=True)
            .unionByName(sheet_targets, allowMissingColumns=True)
            .select(
                "request_id",
                "output_format",
                "mapping_id",
                "refusal",
                "file_name",
                *_READ_KEY,
            )
        )

    def _read(
        self, requests: DataFrame
    ) -> tuple[DataFrame, DataFrame, ActivityMatcher]:
        """Return the opened targets, the facts per ``reading_id`` and a matcher for all mappings."""
        default_mapping = validate_mapping(self.default_mapping, FIVE_W)
        uploads = MappingUploads(self.mapping_files)
        mappings = default_mapping.unionByName(uploads.rows(), allowMissingColumns=True)
        (opened_targets, scans), matcher = run_concurrently(
            requests.sparkSession,
            lambda: _open_targets(
                self._targets(requests, uploads.verdicts()), self.drive, self.settings
            ),
            lambda: ActivityMatcher(mappings, self.settings, within=["mapping_id"]),
        )
        opened_targets, facts = run_concurrently(
            requests.sparkSession,
            lambda: materialize(opened_targets),
            lambda: materialize(build_dated_facts(scans, self.settings)),
        )
        return (
            opened_targets,
            facts.withColumnRenamed("source_id", "reading_id"),
            matcher,
        )


def open_sheet_links(
    requests: DataFrame, drive: Drive, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return whether each sheet link is read as a hosted sheet or a workbook, or why it fails."""
    targets = materialize(
        links.resolve_sheet_links(_route_requests(requests, settings), drive.listing)
    )
    return _open_targets(targets, drive, settings)[0].select(
        "request_id",
        "source_id",
        "read_as",
        "sheet_error",
        "workbook_error",
        "data_rows",
    )


def _route_requests(requests: DataFrame, settings: Settings) -> DataFrame:
    return links.route_links(requests, settings).select(
        "request_id",
        "output_format",
        "mapping_id",
        "link_type",
        "link_key",
        F.coalesce("sheet_name", F.lit(settings.sheet_name)).alias("wanted_tab"),
        F.coalesce("header_row", F.lit(settings.header_row)).alias("header_row"),
    )


def _open_targets(
    targets: DataFrame, drive: Drive, settings: Settings
) -> tuple[DataFrame, list[Scan]]:
    """Read sheet links as hosted sheets, then fall back to workbooks for all remaining targets.

    Returns:
        The targets with their ``reading_id``, ``read_as``, both error columns, ``message`` and
        ``data_rows``, and the two scans, whose ``source_id`` column holds the ``reading_id``.
    """

    def with_scan_result(df: DataFrame, scan: Scan) -> DataFrame:
        scan_results = scan.sources.select(
            F.col("source_id").alias("found"),
            "error",
            F.col("message").alias(f"{scan.kind}_message"),
            F.col("data_rows").alias(f"{scan.kind}_rows"),
        )
        error = F.when(F.col("found").isNull(), NOT_FOUND).otherwise(F.col("error"))
        joined = df.join(scan_results, F.col("reading_id") == F.col("found"), "left")
        return joined.withColumn(f"{scan.kind}_error", error).drop("found", "error")

    read_keys = targets.select(*_READ_KEY).distinct()
    reads = read_keys.withColumn("reading_id", F.monotonically_increasing_id())
    read_lookup = Lookup.build(reads, "source_id")
    hosted_rows = read_lookup.join(
        repartition_across_cores(drive.sheet_rows), "inner"
    ).filter("link_type = 'sheet'")
    sheet_scan = scan_sheets(hosted_rows.withColumn("source_id", F.col("reading_id")))
    sheet_results = materialize(with_scan_result(read_lookup.table, sheet_scan))
    has_sheet_error = F.col("sheet_error").isNotNull()
    read_options = F.struct(
        "wanted_tab", "header_row", F.col("reading_id").alias("source_id")
    )
    reads_by_file = sheet_results.filter(
        has_sheet_error & F.col("source_id").isNotNull()
    ).groupBy("source_id")
    reads_by_file = Lookup.build(
        reads_by_file.agg(F.collect_list(read_options).alias("readings")), "source_id"
    )
    workbook_scan = scan_workbooks(
        reads_by_file.join(repartition_across_cores(drive.workbook_files), "inner"),
        settings,
    )

    is_workbook = F.col("workbook_error").isNull()
    read_as = F.when(~has_sheet_error, sheet_scan.kind).when(
        is_workbook, workbook_scan.kind
    )
    read_results = with_scan_result(sheet_results, workbook_scan).withColumns(
        {
            "read_as": read_as.otherwise(FAILED),
            "workbook_error": F.when(has_sheet_error, F.col("workbook_error")),
            "data_rows": F.coalesce("sheet_rows", "workbook_rows"),
            "message": F.when(
                F.col("workbook_error") == NOT_FOUND, _MISSING_CONTENT_MESSAGE
            ).otherwise(F.col("workbook_message")),
        }
    )
    return join_null_safe(targets, read_results, _READ_KEY), [sheet_scan, workbook_scan]


def _match_names(
    opened_targets: DataFrame, facts: DataFrame, matcher: ActivityMatcher
) -> tuple[DataFrame, Lookup]:
    """Return fact counts per name, ``reading_id`` and requested mapping, and the matched items."""
    name_counts = facts.groupBy("reading_id", "raw_item_name").agg(
        F.count("*").alias("facts")
    )
    requested_mappings = opened_targets.select("reading_id", "mapping_id").distinct()
    usage = materialize(name_counts.join(requested_mappings, "reading_id"))
    return usage, matcher.items_for(usage)


def _write_outcomes(
    opened_targets: DataFrame, usage: DataFrame, items: Lookup, path_prefix: str
) -> RequestResults:
    join_keys = ["reading_id", "mapping_id"]
    is_empty = F.col("records").isNull()
    counts = (
        items.join(usage)
        .groupBy(*join_keys)
        .agg(
            F.sum(F.when(F.col("is_repeat"), 0).otherwise(F.col("facts"))).alias(
                "facts"
            ),
            F.sum("facts").alias("records"),
        )
    )
    is_failed = F.col("read_as") == FAILED
    is_sheet_link = F.col("link_type") == "sheet"
    outcome_cols = {
        "refusal": F.coalesce(
            "refusal", F.when(is_failed & is_sheet_link, "unreadable")
        ),
        "file_name": F.coalesce("file_name", F.lit("Unknown")),
        "status": F.coalesce("workbook_error", F.when(is_empty, NO_DATA).otherwise(OK)),
        "facts": F.zeroifnull("facts"),
        "records": F.zeroifnull("records"),
        "message": F.when(is_failed, F.col("message")).when(is_empty, NO_DATA_MESSAGE),
    }
    files = join_null_safe(opened_targets, counts, join_keys, "left").withColumns(
        outcome_cols
    )
    files = materialize(
        files.select("request_id", "output_format", "source_id", *outcome_cols)
    )
    status = F.when(F.sum("records") > 0, OK).otherwise(NO_DATA)
    requests = files.groupBy("request_id", "output_format").agg(
        F.coalesce(F.max("refusal"), status).alias("status"),
        F.count_if(F.col("refusal").isNull()).alias("files"),
        F.sum("records").alias("records"),
    )
    sources = files.filter("refusal IS NULL").drop("refusal", "output_format")
    requests, sources, _ = run_concurrently(
        opened_targets.sparkSession,
        lambda: write_table(requests, f"{path_prefix}_requests"),
        lambda: write_table(sources, f"{path_prefix}_sources"),
        lambda: write_table(
            sources.filter(F.col("status") != OK), f"{path_prefix}_rejects"
        ),
    )
    log.info(
        "All files are listed in %s_sources, and the skipped ones in %s_rejects.",
        path_prefix,
        path_prefix,
    )
    return RequestResults(requests, sources, path_prefix)
