"""Queries that load, repair and audit the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgrid.operators import uploads
from reliefgrid.plans import lake_audits, lake_repairs, reviews
from reliefgrid.queries.inputs import lake_from_tables
from reliefgrid.schemas import FIVE_W
from reliefgrid.sources.mappings import MappingUploads
from reliefgrid.sources.tables import Tables
from reliefgrid.workspace import new_checkpoint_path


def prepare_lake_records(spark: SparkSession, folder: str) -> DataFrame:
    """Convert pending 5W rows to lake records by adding audit columns and a record hash."""
    return uploads.prepare_records(Tables(spark, folder)["report_batches"]).drop(
        "batch_id"
    )


def distinct_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct record hashes in the lake."""
    return uploads.distinct_hashes(Tables(spark, folder)["lake_records"])


def new_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending records whose hash is not in the lake yet."""
    tables = Tables(spark, folder)
    records = uploads.prepare_records(tables["report_batches"])
    return uploads.split_new_and_existing(records, tables["lake_records"])[0]


def replacing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending records that would replace existing lake records."""
    tables = Tables(spark, folder)
    records = uploads.prepare_records(tables["report_batches"])
    return uploads.split_new_and_existing(records, tables["lake_records"])[1]


def upsert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the inserts and updates in each pending upload."""
    tables = Tables(spark, folder)
    row_counts = uploads.count_rows_per_upload(
        uploads.prepare_records(tables["report_batches"])
    )
    return uploads.count_upserts(row_counts, tables["lake_records"])


def lake_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the pending reports by record hash and return the lake's contents."""
    tables = Tables(spark, folder)
    lake = lake_from_tables(tables, output)
    lake.upsert(uploads.prepare_records(tables["report_batches"]))
    return lake.read()


def lake_append_new(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append only the pending records with new hashes and return the lake's totals per hash."""
    tables = Tables(spark, folder)
    lake = lake_from_tables(tables, output)
    lake.append_new(uploads.prepare_records(tables["report_batches"]))
    is_appended = F.bool_or(F.col("batch_id").isNotNull()).alias("appended")
    return uploads.aggregate_by_hash(lake.read("batch_id"), is_appended)


def apply_manual_beneficiaries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge manual beneficiary counts into lake records that lack them and return those records."""
    tables = Tables(spark, folder)
    lake = lake_from_tables(tables, output)
    return lake_repairs.apply_manual_beneficiaries(
        lake, tables["record_reviews"]
    ).select(
        "record_hash",
        "review_id",
        "source_filename",
        "source_row_number",
        "unit",
        "item_count",
        "beneficiaries",
        "old_total_cost",
        "total_cost",
    )


def lake_geocode_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill place codes for lake records that were loaded without them."""
    tables = Tables(spark, folder)
    return lake_repairs.backfill_codes(
        lake_from_tables(tables, output), tables["admin_areas"]
    )


def lake_remap_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill unmapped lake records from the latest valid uploaded mapping and return them."""
    tables = Tables(spark, folder)
    mapping_uploads = MappingUploads(tables["mapping_files"])
    mapping = mapping_uploads.mapping(mapping_uploads.newest_usable(FIVE_W))
    return lake_repairs.backfill_mapping(
        lake_from_tables(tables, output), mapping
    ).select(
        *(
            "old_hash",
            "record_hash",
            "source_filename",
            "source_row_number",
            "raw_item_name",
        ),
        *(
            "map_ord",
            "sector_cluster",
            "sub_sector",
            "activity",
            "materials_service",
            "unit",
        ),
        *("primary_beneficiary", "item_count", "beneficiaries", "individuals"),
        *("activity_costing", "total_cost", "validation_status"),
    )


def dedupe_lake_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate deliveries that were loaded more than once and quarantine the duplicates."""
    records = Tables(spark, folder)["lake_records"]
    deduplicated, _ = lake_repairs.split_duplicates(
        records, output or new_checkpoint_path(spark, "deduplicated")
    )
    lineage_columns = ("upload_timestamp", "source_filename", "source_row_number")
    return deduplicated.select(
        *lake_repairs.DEDUP_KEY, *lineage_columns, "total_cost", "removed"
    )


def hash_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find record hashes that are shared by different deliveries."""
    return lake_audits.find_hash_collisions(Tables(spark, folder)["lake_records"])


def stale_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale records that an upsert would not replace although their file was resubmitted."""
    tables = Tables(spark, folder)
    records = uploads.prepare_records(tables["report_batches"])
    return lake_audits.find_stale_records(tables["lake_records"], records)


def near_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate deliveries that differ slightly in date or place spelling."""
    return lake_audits.find_near_duplicates(Tables(spark, folder)["lake_records"])


def count_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find counts that are high outliers for their item."""
    return lake_audits.find_count_outliers(Tables(spark, folder)["lake_records"])


def reporting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag between delivery and upload to the lake for each province."""
    return lake_audits.compute_reporting_lag(Tables(spark, folder)["lake_records"])


def review_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records that are accepted, rejected, disputed or pending review."""
    tables = Tables(spark, folder)
    return reviews.compute_review_progress(
        tables["lake_records"], tables["record_reviews"]
    )
