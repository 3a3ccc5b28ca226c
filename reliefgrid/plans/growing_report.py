"""A persisted 5W report that is updated incrementally as new workbooks arrive."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions.numbers import sum_or_zero
from reliefgrid.plans.consolidate import OK, Consolidator
from reliefgrid.schemas import FIVE_W
from reliefgrid.sinks.store import BUCKET, Store, upserted
from reliefgrid.sources.files import (
    add_file_identifiers,
    list_files,
    get_workbook_extensions,
)
from reliefgrid.sources.scans import scan_workbooks
from reliefgrid.workspace import materialize_with_aggregates, scratch_scope

log = logging.getLogger(__name__)

_REPORT_SCHEMA = f"{FIVE_W.schema}, source_id bigint, col_no int, map_ord bigint"
_SOURCE_SCHEMA = (
    "source_id bigint, file_name string, status string, facts bigint, records bigint, "
    "message string, run_no int"
)
_BUCKETED_SOURCE_SCHEMA = f"{_SOURCE_SCHEMA}, {BUCKET} int"


@dataclass(frozen=True)
class IncrementalReport:
    """A report, its processed files and its rejects, which are always committed together.

    They are plain Parquet tables in the store: ``report``, ``sources`` and ``rejects``. If a run
    is interrupted, the next run either completes it from the data already written or reprocesses
    its files. Files are identified by path, so a corrected workbook must be given a new name.
    """

    store: Store
    consolidator: Consolidator

    def rows(self) -> DataFrame:
        """Return the report rows committed so far."""
        return self.store.read("report", _REPORT_SCHEMA)

    def finished_files(self) -> DataFrame:
        """Return every processed file with its outcome and run number."""
        return self.store.read("sources", _BUCKETED_SOURCE_SCHEMA).drop(BUCKET)

    def rejects(self) -> DataFrame:
        """Return the processed files that failed or contained no deliveries."""
        return self.store.read("rejects", _SOURCE_SCHEMA)

    def unfinished(self, files: DataFrame) -> tuple[DataFrame, int]:
        """Return the files not yet processed, matched on ``source_id``, and their count."""
        self.store.resume()
        pending = files.join(self.finished_files(), "source_id", "anti")
        materialized, metrics = materialize_with_aggregates(
            pending, self.store.spark, files=F.count("*")
        )
        return materialized, metrics["files"]

    @scratch_scope()
    def add(self, files: DataFrame) -> None:
        """Consolidate workbooks with file identifiers in a single run and commit the result."""
        store, key_columns = self.store, ["source_id"]
        store.resume()
        run = self.consolidator.run(scan_workbooks(files, self.consolidator.settings))
        run_no = (store.read("last_run", "run_no int").first() or [0])[0] + 1
        sources, buckets = store.touched(
            run.sources.withColumn("run_no", F.lit(run_no)), key_columns
        )
        merged_sources = upserted(
            store.read("sources", _BUCKETED_SOURCE_SCHEMA, buckets),
            sources,
            key_columns,
        )
        rejects = sources.filter(F.col("status") != OK).drop(BUCKET)
        last_run = store.spark.range(1, numPartitions=1).select(
            F.lit(run_no).alias("run_no")
        )
        store.commit(
            append={"report": run.report, "rejects": rejects},
            overwrite={"sources": merged_sources, "last_run": last_run},
        )
        log.info(
            "Run %d added %d facts to %s.",
            run_no,
            run.fact_count,
            store.location("report"),
        )

    @scratch_scope()
    def catch_up(self, folder: str, catalog: DataFrame | None = None) -> None:
        """Ingest the unprocessed workbooks in a folder without opening those already processed."""
        listing = list_files(
            self.store.spark,
            folder,
            get_workbook_extensions(self.consolidator.settings),
        )
        self.add(self.unfinished(add_file_identifiers(listing, catalog))[0])

    def totals_per_file(self) -> DataFrame:
        """Return the run number, report row count and total cost for each processed file."""
        report_costs = self.rows().select("source_id", "total_cost")
        return (
            self.finished_files()
            .select("source_id", "run_no")
            .unionByName(report_costs, allowMissingColumns=True)
            .groupBy("source_id")
            .agg(
                F.max("run_no").alias("run_no"),
                F.count("total_cost").alias("records"),
                sum_or_zero("total_cost").alias("total_cost"),
            )
        )
