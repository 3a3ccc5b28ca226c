"""Prepare 5W records for the lake and compute the effect of upserting them.

An *upload* is the set of rows that share ``upload_timestamp`` and ``batch_id``; uploads are applied
in that order. Multiple uploads are processed in a single pass rather than sequentially.
"""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.operators.lookup import Lookup, join_null_safe
from reliefgrid.schemas import FIVE_W, LAKE_COLUMNS
from reliefgrid.workspace import materialize

UPLOAD_ORDER = ("upload_timestamp", "batch_id")
_HASH_UPLOAD_KEYS = ("record_hash", *UPLOAD_ORDER)

# String columns that identify a delivery, hashed between the date and the count.
_IDENTITY_COLUMNS = (
    "province",
    "municipality_city",
    "barangay",
    "activity",
    "materials_service",
)


def record_hash() -> Column:
    """Return the SHA-256 hash that identifies a delivery by date, place, item and count."""
    count = F.col("item_count")
    fields = [
        F.substring_index(F.col("start_date").cast("string"), ".", 1),
        *_IDENTITY_COLUMNS,
        F.coalesce(
            count.try_cast("decimal(38,6)").cast("string"),
            F.format_string("%.6f", count),
        ),
    ]
    return F.sha2(
        F.concat_ws("|", *[F.coalesce(field, F.lit("")) for field in fields]), 256
    )


def to_upload_batch(
    report: DataFrame, run_time: datetime, submitted_by: str | None = None
) -> DataFrame:
    """Convert a consolidated 5W report to the upload batch schema."""
    return report.select(
        F.lit(0).cast("bigint").alias("batch_id"),
        F.lit(run_time.isoformat()).cast("timestamp_ntz").alias("submitted_at"),
        F.lit(submitted_by).cast("string").alias("submitted_by"),
        *FIVE_W.names,
    )


def prepare_records(batches: DataFrame) -> DataFrame:
    """Add the hash and audit columns, returning the lake's 40 columns followed by ``batch_id``."""
    with_audit_columns = batches.withColumns(
        {
            "record_hash": record_hash(),
            "upload_timestamp": F.col("submitted_at"),
            "uploaded_by": F.coalesce("submitted_by", F.lit("Unknown")),
            "batch_label": F.lit("consolidated"),
            "last_updated": F.col("submitted_at"),
        }
    )
    return with_audit_columns.select(*LAKE_COLUMNS, "batch_id")


def find_conflict_candidates(records: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the hash and upload keys of records whose hash may be in the lake or another upload.

    All other records are plain inserts. Hashes are compared by 8-byte fingerprint, so false
    positives are possible but false negatives are not. ``records`` is scanned twice.
    """
    fingerprint = F.xxhash64("record_hash").alias("fingerprint")
    incoming = records.select(fingerprint, *_HASH_UPLOAD_KEYS)
    existing = lake.select(fingerprint, F.lit(True).alias("is_stored"))
    combined = incoming.drop("record_hash").unionByName(
        existing, allowMissingColumns=True
    )
    # Partial aggregation merges duplicates before the shuffle, so a hot key doesn't cause skew.
    conflict_conditions = [
        (F.min(name) != F.max(name))
        | (F.bool_or(F.isnull(name)) & F.min(name).isNotNull())
        for name in (*UPLOAD_ORDER, "is_stored")
    ]
    flagged = combined.groupBy("fingerprint").agg(
        reduce(or_, conflict_conditions).alias("is_shared")
    )
    candidates = Lookup.build(
        flagged.filter("is_shared").select("fingerprint"), "fingerprint"
    )
    return candidates.join(incoming, "semi").drop("fingerprint")


def count_rows_per_upload(records: DataFrame) -> DataFrame:
    """Count ``rows`` per hash and upload, flagging each hash's ``is_first`` and ``is_last`` upload.

    The counts are materialized because downstream steps use them instead of the wide records.
    """
    upload_key = F.struct(*UPLOAD_ORDER)
    row_counts = materialize(
        records.groupBy(*_HASH_UPLOAD_KEYS).agg(F.count("*").alias("rows"))
    )
    upload_bounds = row_counts.groupBy("record_hash").agg(
        F.min(upload_key).alias("first"), F.max(upload_key).alias("last")
    )
    return row_counts.join(upload_bounds, "record_hash", "left").select(
        *row_counts.columns,
        (upload_key == F.col("first")).alias("is_first"),
        (upload_key == F.col("last")).alias("is_last"),
    )


def keep_latest_upload(records: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Keep each hash's rows from the latest upload that contains it, including duplicates."""
    superseded = Lookup.build(
        row_counts.filter("NOT is_last").select(*_HASH_UPLOAD_KEYS), *_HASH_UPLOAD_KEYS
    )
    return superseded.join(records, "anti")


def distinct_hashes(records: DataFrame) -> DataFrame:
    """Return the distinct ``record_hash`` values."""
    return records.select("record_hash").distinct()


def find_existing_hashes(records: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the distinct hashes present in both the records and the lake.

    Only the lake's hash column is read, and it isn't shuffled if the records have few hashes.
    """
    incoming_hashes = Lookup.build(distinct_hashes(records), "record_hash")
    return incoming_hashes.join(lake.select("record_hash"), "semi").distinct()


def split_new_and_existing(
    records: DataFrame, lake: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(new, existing)`` by whether their hash is already in the lake."""
    existing_hashes = Lookup.build(find_existing_hashes(records, lake), "record_hash")
    return existing_hashes.join(records, "anti"), existing_hashes.join(records, "semi")


def count_upserts(row_counts: DataFrame, lake: DataFrame) -> DataFrame:
    """Count new and updated rows per upload, given the output of ``count_rows_per_upload``.

    A row is new if its hash is not in the lake and its upload is the first to contain that hash.
    """
    return count_upserts_from_existing(
        row_counts, find_existing_hashes(row_counts, lake)
    )


def count_upserts_from_existing(
    row_counts: DataFrame, existing_hashes: DataFrame
) -> DataFrame:
    """Compute ``count_upserts`` from a precomputed ``find_existing_hashes`` result."""
    existing_hashes = existing_hashes.withColumn("is_known", F.lit(True))
    is_new = F.col("is_first") & F.col("is_known").isNull()
    rows = F.col("rows")
    return (
        row_counts.join(existing_hashes, "record_hash", "left")
        .groupBy("batch_id", F.col("upload_timestamp").alias("submitted_at"))
        .agg(
            F.sum(rows).alias("affected_rows"),
            F.sum(F.when(is_new, rows).otherwise(0)).alias("new_rows"),
            F.sum(F.when(is_new, 0).otherwise(rows)).alias("updated_rows"),
        )
    )


def count_all_upserts(records: DataFrame, candidate_counts: DataFrame) -> DataFrame:
    """Derive the upsert counts for all records from the counts for the conflict candidates."""
    upload_keys = ["batch_id", "submitted_at"]
    updated_rows = F.zeroifnull("updated_rows")
    upload_sizes = records.groupBy(
        "batch_id", F.col("upload_timestamp").alias("submitted_at")
    ).count()
    return join_null_safe(upload_sizes, candidate_counts, upload_keys, "left").select(
        *upload_keys,
        F.col("count").alias("affected_rows"),
        (F.col("count") - updated_rows).alias("new_rows"),
        updated_rows.alias("updated_rows"),
    )


def aggregate_by_hash(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the row count, total cost and latest upload timestamp for each hash."""
    return records.groupBy("record_hash").agg(
        F.count("*").alias("records"),
        F.sum("total_cost").alias("total_cost"),
        F.max("upload_timestamp").alias("upload_timestamp"),
        *extra_aggs,
    )
