"""The main job: consolidate many spreadsheets into one standardized report."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reliefgrid.operators import reports, uploads
from reliefgrid.operators.geocoding import Geocoder, PlaceCodes
from reliefgrid.operators.lookup import Lookup
from reliefgrid.operators.matching import ActivityMatcher, materialize_and_index
from reliefgrid.operators.reshape import (
    apply_headers,
    apply_embedded_headers,
    unpivot_facts,
)
from reliefgrid.schemas import FIVE_W, OPCEN, ReportFormat
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.sinks.csv_files import build_report_name, write_report
from reliefgrid.sinks.lake import Lake, UpsertCounts
from reliefgrid.sources.files import (
    add_file_identifiers,
    list_files,
    get_workbook_extensions,
)
from reliefgrid.sources.gazetteer import validate_gazetteer
from reliefgrid.sources.mappings import validate_mapping
from reliefgrid.sources.scans import (
    CORRUPT,
    SHEET_MISSING,
    TOO_SHORT,
    Scan,
    scan_workbooks,
)
from reliefgrid.workspace import (
    SMALL_FILE_OPTIONS,
    exists,
    lazy_persistent,
    materialize,
    materialize_with_aggregates,
    with_shuffle_reuse,
    run_concurrently,
    written_aside,
)

log = logging.getLogger(__name__)

OK = "ok"
NO_DATA = "no_data"
NO_DATA_MESSAGE = "No count is above 0."
SOURCE_STATUSES = (OK, NO_DATA, TOO_SHORT, SHEET_MISSING, CORRUPT)


@dataclass(frozen=True)
class RunSummary:
    """Outputs and totals of a run.

    Attributes:
        report_path: Path of the CSV report, or ``None`` if no source produced any rows.
        sources: The persisted output of ``build_source_outcomes``.
        records: Number of rows in the report.
        sources_by_status: Number of sources with each status.
    """

    report_path: str | None
    sources: DataFrame
    records: int
    sources_by_status: dict[str, int]


@dataclass(frozen=True)
class Consolidation:
    """A run's materialized facts and lookups, from which the report is built in a single pass."""

    scans: Sequence[Scan]
    report_format: ReportFormat
    settings: Settings
    facts: DataFrame
    fact_count: int
    items: Lookup
    places: PlaceCodes | None
    ranged_facts: DataFrame | None = None

    @property
    def is_broadcast(self) -> bool:
        """Whether all lookups are broadcast, so building report rows needs no shuffle."""
        return self.items.is_broadcast and (
            self.places is None or self.places.is_broadcast
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The enriched facts, one per report row, with internal column names."""
        geocoded = self.places.join(self.facts) if self.places else self.facts
        return reports.deliveries(geocoded, self.items)

    @cached_property
    def report(self) -> DataFrame:
        """The report columns, followed by lineage columns for the source cell and mapping row."""
        if self.report_format == FIVE_W:
            return reports.build_5w_report(self.deliveries, self.settings)
        return reports.build_opcen_report(self.deliveries)

    @cached_property
    def sources(self) -> DataFrame:
        """The outcome of each source in the run; see ``build_source_outcomes``."""
        return build_source_outcomes(self.scans, self.facts, self.items)

    def preview(self, size: int = 20) -> DataFrame:
        """Return the first report rows, sorted by file, activity column, sheet row, mapping row."""
        row_column = "source_row_number" if self.report_format == FIVE_W else "row_no"
        return reports.preview(
            self.report, ["source_id", "col_no", row_column, "map_ord"], size
        )

    def sorted_once(self) -> "Consolidation":
        """Return this run set up to reuse one shuffle of the facts for all reports it publishes."""
        if not (self.fact_count and self.is_broadcast):
            return self
        partitioned = with_shuffle_reuse(
            reports.range_partition_facts(self.facts, self.fact_count)
        )
        return replace(self, ranged_facts=partitioned)

    def as_daily_report(self) -> "Consolidation":
        """Return this run in the daily operations report format, reusing the existing matches."""
        return replace(self, report_format=OPCEN, places=None)

    def publish(self, folder: str, run_time: datetime | None = None) -> RunSummary:
        """Write the CSV report in natural order and the source outcomes, named by the run time.

        Each output becomes visible only when complete. Republishing the same run writes only the
        missing outputs; publishing a different run under the same name raises an error.
        """
        spark = self.facts.sparkSession
        base_path = (
            f"{folder.rstrip('/')}/{build_report_name(run_time or datetime.now())}"
        )
        path = f"{base_path}.csv" if self.fact_count else None
        steps = [lambda: write_outcomes(self.sources, base_path)]
        if path:
            write = partial(write_report, self._in_natural_order(), self.report_format)
            steps.append(lambda: _write_if_incomplete(spark, path, write))
        sources, record_count, status_counts = run_concurrently(spark, *steps)[0]
        if path:
            log.info("The %s report is at %s.", self.report_format.name, path)
        else:
            log.warning("No source holds a delivery, so no report is written.")
        return RunSummary(path, sources, record_count, status_counts)

    def _in_natural_order(self) -> DataFrame:
        report_args = (self.items, self.places, self.report_format, self.settings)
        if self.ranged_facts is None or not self.is_broadcast:
            return reports.build_sorted_report(
                self.facts, *report_args, fact_count=self.fact_count
            )
        rows = reports.build_report_rows(self.ranged_facts, *report_args)
        return rows.sortWithinPartitions(*reports.NATURAL_ORDER)


def build_dated_facts(
    scans: Sequence[Scan], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the facts from all scans, adding ``source_kind`` and parsed dates."""

    def extract_facts(scan: Scan) -> DataFrame:
        if scan.blocks is None:
            sheet_rows = apply_headers(scan.grid, settings)
        else:
            sheet_rows = apply_embedded_headers(scan.blocks, settings)
        facts = unpivot_facts(reports.with_dates(sheet_rows, settings), settings)
        return facts.drop("date_text", "cell_text").withColumn(
            "source_kind", F.lit(scan.kind)
        )

    return reduce(DataFrame.unionByName, map(extract_facts, scans))


class Consolidator:
    """Builds reports in one format from a fixed mapping and gazetteer. Reusable across runs.

    Raises:
        UnusableInput: On construction, if the mapping or gazetteer lacks data the report requires.
    """

    def __init__(
        self,
        mapping: DataFrame,
        gazetteer: DataFrame | None = None,
        report_format: ReportFormat = FIVE_W,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        mapping = validate_mapping(mapping, report_format)
        if needs_geocoding := report_format == FIVE_W:
            validate_gazetteer(gazetteer)
        self.report_format = report_format
        self.settings = settings
        self._spark = mapping.sparkSession
        self._matcher = lazy_persistent(lambda: ActivityMatcher(mapping, settings))
        self._geocoder = lazy_persistent(
            lambda: Geocoder(gazetteer, settings) if needs_geocoding else None
        )

    def run(self, *scans: Scan) -> Consolidation:
        """Unpivot scanned sheets, match their activities and, for the 5W report, geocode them.

        Rows are not deduplicated, and deliveries with an invalid date, place or item name are kept.
        """
        return self._run(scans, self._geocoder)

    def preview(self, *scans: Scan, size: int = 20) -> DataFrame:
        """Return the same result as ``Consolidation.preview``, geocoding only the returned rows."""
        run = self._run(scans, lambda: None)
        if self.report_format != FIVE_W:
            return run.preview(size)
        first_rows, geocoder = run_concurrently(
            self._spark,
            lambda: materialize(
                reports.preview(run.deliveries, reports.NATURAL_ORDER, size)
            ),
            self._geocoder,
        )
        counters = ["line_no", "total_records"]
        keys = ["source_id", "col_no", "map_ord"]
        geocoded = geocoder.codes_for(first_rows).join(first_rows)
        report = reports.build_5w_report(geocoded, self.settings, keys + counters)
        return report.select(*counters, *FIVE_W.names, *keys)

    def run_on_files(
        self, paths: str | Sequence[str], catalog: DataFrame | None = None
    ) -> Consolidation:
        """Consolidate a folder or list of workbooks. See ``add_file_identifiers`` for ``catalog``."""
        files = list_files(self._spark, paths, get_workbook_extensions(self.settings))
        return self.run(
            scan_workbooks(add_file_identifiers(files, catalog), self.settings)
        )

    def _run(
        self, scans: Sequence[Scan], get_geocoder: Callable[[], Geocoder | None]
    ) -> Consolidation:
        (facts, metrics), matcher, geocoder = run_concurrently(
            self._spark,
            lambda: materialize_with_aggregates(
                build_dated_facts(scans, self.settings),
                options=SMALL_FILE_OPTIONS,
                facts=F.count("*"),
            ),
            self._matcher,
            get_geocoder,
        )
        items, places = run_concurrently(
            self._spark,
            lambda: matcher.items_for(facts),
            lambda: geocoder.codes_for(facts) if geocoder else None,
        )
        return Consolidation(
            scans,
            self.report_format,
            self.settings,
            facts,
            metrics["facts"],
            items,
            places,
        )


def publish_and_upload(
    consolidation: Consolidation,
    folder: str,
    lake: Lake,
    run_time: datetime,
    uploaded_by: str | None = None,
) -> tuple[RunSummary, UpsertCounts]:
    """Publish a 5W report and then upsert it into the lake.

    If the upload fails, the published report is kept and the call is safe to retry.
    """
    summary = consolidation.publish(folder, run_time)
    batch = uploads.to_upload_batch(consolidation.report, run_time, uploaded_by)
    try:
        records = uploads.prepare_records(batch)
        return summary, lake.upsert(records, repeatable=consolidation.is_broadcast)
    except Exception:
        log.error(
            "The upload has failed. The report is kept at %s.", summary.report_path
        )
        raise


def build_source_outcomes(
    scans: Sequence[Scan], facts: DataFrame, items: Lookup
) -> DataFrame:
    """Return each source's status, fact and record counts, and a message unless it is 'ok'."""
    source_keys = ["source_kind", "source_id"]
    counts = (
        items.join(facts.select(*source_keys, "raw_item_name"))
        .groupBy(*source_keys)
        .agg(F.count("*").alias("records"), F.count_if("is_repeat").alias("repeats"))
    )
    source_dfs = [
        scan.sources.withColumn("source_kind", F.lit(scan.kind)) for scan in scans
    ]
    is_empty = F.col("records").isNull()
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .join(counts, source_keys, "left")
        .select(
            *source_keys,
            "file_name",
            F.coalesce("error", F.when(is_empty, NO_DATA).otherwise(OK)).alias(
                "status"
            ),
            F.zeroifnull(F.col("records") - F.col("repeats")).alias("facts"),
            F.zeroifnull("records").alias("records"),
            F.coalesce("message", F.when(is_empty, NO_DATA_MESSAGE)).alias("message"),
        )
    )


def rollup_outcomes(sources: DataFrame) -> DataFrame:
    """Roll up source outcomes at each ``level``: 'file' name, source 'kind' and 'all'."""
    level = F.get(F.lit(["file", "kind", "all"]), F.bit_count(F.grouping_id()))
    return sources.rollup("source_kind", "file_name").agg(
        level.alias("level"),
        F.count("*").alias("sources"),
        F.count_if(F.col("status") != OK).alias("rejected_sources"),
        F.sum("facts").alias("facts"),
        F.sum("records").alias("records"),
    )


def write_outcomes(
    sources: DataFrame, base_path: str
) -> tuple[DataFrame, int, dict[str, int]]:
    """Write ``<base_path>_sources`` and ``<base_path>_rejects``; return the former and run totals."""
    spark = sources.sparkSession
    path = f"{base_path}_sources"
    observation = Observation()
    totals = [
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        *[
            F.count_if(F.col("status") == status).alias(status)
            for status in SOURCE_STATUSES
        ],
    ]
    is_new = _write_if_incomplete(
        spark, path, sources.observe(observation, *totals).write.parquet
    )
    stored = spark.read.schema(sources.schema).parquet(path)
    if (
        not is_new
        and not stored.exceptAll(sources).union(sources.exceptAll(stored)).isEmpty()
    ):
        raise FileExistsError(f"{path} belongs to another run.")
    _write_if_incomplete(
        spark,
        f"{base_path}_rejects",
        stored.filter(F.col("status") != OK).write.parquet,
    )
    status_counts = (
        dict(observation.get) if is_new else stored.agg(*totals).first().asDict()
    )
    record_count = status_counts.pop("records")
    log.info(
        "%d records in total. Sources by status: %s. See %s.",
        record_count,
        status_counts,
        path,
    )
    return stored, record_count, status_counts


def _write_if_incomplete(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> bool:
    """Write ``path`` via a staging path unless it is already complete; return whether it wrote."""
    if exists(spark, path):
        return False
    with written_aside(spark, path.rpartition("/")[0], path) as staging_path:
        write(staging_path)
    return True


def validate_sources(
    scans: Sequence[Scan],
    mapping: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Perform a dry run: write the source outcomes and rejects to ``folder``, but no report."""
    facts = build_dated_facts(scans, settings).select(
        "source_kind", "source_id", "raw_item_name"
    )
    facts, matcher = materialize_and_index(facts, mapping, settings)
    outcomes = build_source_outcomes(scans, facts, matcher.items_for(facts))
    log.info("The mapping has %d rows.", mapping.count())
    return write_outcomes(outcomes, f"{folder}/checked")[0]
