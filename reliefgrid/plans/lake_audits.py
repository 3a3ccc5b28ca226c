"""Data quality checks that flag suspect lake records for review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefgrid.functions.dates import days_between
from reliefgrid.functions.places import clean_place_name
from reliefgrid.operators import uploads
from reliefgrid.operators.lookup import Lookup, two_sided_skew_join
from reliefgrid.operators.ordering import exact_medians
from reliefgrid.workspace import materialize

ITEM_KEY = ("materials_service", "unit")


def find_hash_collisions(lake: DataFrame) -> DataFrame:
    """Find hashes shared by deliveries at different sites or from different donors.

    Upserting one of these deliveries replaces all the others with the same hash.
    """
    return (
        lake.groupBy("record_hash")
        .agg(
            F.count_distinct(F.struct("place_name", "implementing_partner")).alias(
                "variants"
            ),
            F.count("*").alias("records"),
            F.count_distinct("source_filename").alias("files"),
            F.sum("total_cost").alias("total_cost"),
        )
        .filter(F.col("variants") > 1)
    )


def find_near_duplicates(lake: DataFrame, max_days_apart: int = 2) -> DataFrame:
    """Find pairs of hashes with the same village, item and count within ``max_days_apart`` days.

    Rows are deduplicated first and the day is part of the join key, so the self-join only generates
    pairs within the date range. Each record is emitted once without a file and once per source
    file, which detects shared files without a cross join of files. A skew join spreads the pairs
    for a hot village and day across many tasks.
    """
    delivery_keys = ["mun_code", "village", "materials_service", "item_count"]
    file_array = F.array_compact(F.array("source_filename"))
    deduplicated = materialize(
        lake.dropna(subset=["start_date", "mun_code", "materials_service", "barangay"])
        .withColumn("village", clean_place_name("barangay"))
        .filter(F.col("village") != "")
        .select(
            *delivery_keys,
            "record_hash",
            F.col("start_date").cast("date").alias("day"),
            F.explode(F.array(F.array(), file_array)).alias("file"),
        )
        .distinct()
    )
    left_hash = F.col("record_hash")
    right_hash = F.col("other_hash")
    gap = F.col("gap")
    shifted_left = deduplicated.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.lit(max_days_apart)))
    ).withColumn("day", F.date_add("day", gap))
    right = deduplicated.withColumnRenamed("record_hash", "other_hash")
    return (
        two_sided_skew_join(shifted_left, right, [*delivery_keys, "day", "file"])
        .filter((left_hash < right_hash) | ((left_hash > right_hash) & (gap > 0)))
        .groupBy(
            F.least(left_hash, right_hash).alias("hash_a"),
            F.greatest(left_hash, right_hash).alias("hash_b"),
        )
        .agg(
            F.min(gap).alias("days_apart"),
            F.bool_or(F.size("file") > 0).alias("same_file"),
        )
    )


def find_stale_records(lake: DataFrame, records: DataFrame) -> DataFrame:
    """Find rows that would remain after upserting ``records`` although their file was resubmitted.

    Correcting a count or place changes the hash, so the upsert leaves the old row in place. Its
    ``reason`` is 'changed' if the file's latest upload has the same item on the same sheet row, and
    'missing' otherwise. Nothing is deleted, since different files can share a name.
    """
    file_column = "source_filename"
    upload_key = F.struct(*uploads.UPLOAD_ORDER)
    row_keys = (file_column, "source_row_number", "materials_service")
    output_columns = (
        "record_hash",
        *row_keys,
        "item_count",
        "total_cost",
        "upload_timestamp",
    )
    records = materialize(records.select(*output_columns, "batch_id"))
    incoming_hashes = Lookup.build(uploads.distinct_hashes(records), "record_hash")
    latest_records = uploads.keep_latest_upload(
        records, uploads.count_rows_per_upload(records)
    )
    upserted = incoming_hashes.join(lake.select(*output_columns), "anti").union(
        latest_records.select(*output_columns)
    )

    latest_per_file = (
        records.filter(F.col(file_column) != "Unknown")
        .groupBy(file_column)
        .agg(F.max(upload_key).alias("last"))
    )
    latest_uploads = Lookup.build(latest_per_file, file_column)
    latest_rows = (
        latest_uploads.join(records, "inner")
        .filter(upload_key == F.col("last"))
        .select(*row_keys)
    )
    changed = Lookup.build(
        latest_rows.distinct().withColumn("reason", F.lit("changed")), *row_keys
    )
    stale = latest_uploads.join(upserted, "inner").filter(
        "last.upload_timestamp > upload_timestamp"
    )
    return changed.join(stale).select(
        *output_columns,
        "last.batch_id",
        F.col("last.upload_timestamp").alias("submitted_at"),
        F.coalesce("reason", F.lit("missing")).alias("reason"),
    )


def compute_median_counts(lake: DataFrame) -> Lookup:
    """Build a lookup of each item's exact ``median_count`` and sample size (``item_records``)."""
    medians = exact_medians(lake, ITEM_KEY, "item_count")
    renamed = medians.withColumnsRenamed(
        {"median": "median_count", "values": "item_records"}
    )
    return Lookup.build(renamed, *ITEM_KEY)


def find_count_outliers(
    lake: DataFrame, min_records: int = 5, factor: float = 10.0
) -> DataFrame:
    """Find rows whose count is at least ``factor`` times the median for their item."""
    count = F.col("item_count")
    median = F.col("median_count")
    rows = lake.select(
        "record_hash", "source_filename", "source_row_number", *ITEM_KEY, "item_count"
    )
    return (
        compute_median_counts(lake)
        .join(rows, "inner")
        .filter(
            (F.col("item_records") >= min_records)
            & (median > 0)
            & (count >= factor * median)
        )
        .select(*rows.columns, "median_count", (count / median).alias("times_median"))
    )


def compute_reporting_lag(lake: DataFrame) -> DataFrame:
    """Summarize the lag in days between delivery and upload for each province.

    The percentiles are exact and are computed from a histogram with one row per lag value.
    """
    lag, row_count = F.col("lag"), F.col("count")
    valid_row_count = F.when(lag >= 0, row_count)
    province_window = Window.partitionBy("prov_code")

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("reached") >= percent * F.col("usable"), lag))

    lag_days = days_between(F.col("start_date"), F.col("upload_timestamp"))
    return (
        lake.groupBy("prov_code", lag_days.alias("lag"))
        .count()
        .withColumn(
            "reached", F.sum(valid_row_count).over(province_window.orderBy("lag"))
        )
        .withColumn("usable", F.sum(valid_row_count).over(province_window))
        .groupBy("prov_code")
        .agg(
            F.sum(row_count).alias("records"),
            F.sum(F.when(lag.isNull(), row_count).otherwise(0)).alias("undated"),
            F.sum(F.when(lag < 0, row_count).otherwise(0)).alias("future_dated"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            percentile(100).alias("max_days"),
        )
    )
