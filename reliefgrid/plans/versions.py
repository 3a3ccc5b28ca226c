"""Version tracking for reports that chapters resubmitted, based on the drive file listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions.numbers import sum_or_zero
from reliefgrid.operators.lookup import Lookup
from reliefgrid.operators.matching import materialize_and_index
from reliefgrid.operators.ordering import with_previous_value
from reliefgrid.operators.reports import deliveries
from reliefgrid.plans.mapping_audits import compute_name_usage
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.sources.links import HOSTED_SHEET_TYPE

# Business key that identifies a report entry across versions, regardless of row position.
_ENTRY_KEY = ("raw_item_name", "date_text", "province", "municipality", "barangay")
_VERSION_ORDER = ("modified_at", "source_id")


def diff_resubmissions(
    facts: DataFrame, drive_files: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Count added, removed, changed and unchanged entries for each resubmitted hosted sheet."""
    report_key = ["parent_key", "file_name"]
    is_active_sheet = ~F.col("trashed") & (F.col("mime_type") == HOSTED_SHEET_TYPE)
    versions = (
        drive_files.filter(is_active_sheet)
        .dropna(subset=report_key)
        .select(*report_key, *_VERSION_ORDER)
    )
    version_pairs = with_previous_value(
        versions, report_key, _VERSION_ORDER, "source_id"
    )
    pair_lookup = Lookup.build(
        version_pairs.select(
            F.col("source_id").alias("newer"),
            F.col("previous_source_id").alias("older"),
            F.explode(F.array("source_id", "previous_source_id")).alias("source_id"),
        ),
        "source_id",
    )

    def sum_item_count(version_col: str) -> Column:
        return F.sum(
            F.when(F.col("source_id") == F.col(version_col), F.col("item_count"))
        )

    new_count, old_count = F.col("new"), F.col("old")
    change_conditions = {
        "added": old_count.isNull(),
        "removed": new_count.isNull(),
        "changed": F.abs(new_count - old_count) > tolerance,
        "unchanged": F.abs(new_count - old_count) <= tolerance,
    }
    change_counts = (
        pair_lookup.join(facts.select("source_id", "item_count", *_ENTRY_KEY), "inner")
        .groupBy("newer", *_ENTRY_KEY)
        .agg(sum_item_count("newer").alias("new"), sum_item_count("older").alias("old"))
        .groupBy("newer")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            ]
        )
    )
    return (
        pair_lookup.table.filter(F.col("source_id") == F.col("newer"))
        .join(change_counts, "newer", "left")
        .select(
            "source_id",
            F.col("older").alias("previous_source_id"),
            *[F.zeroifnull(name).alias(name) for name in change_conditions],
        )
    )


def find_outdated_sources(drive_files: DataFrame) -> DataFrame:
    """Return the ``source_id`` of each file that is trashed or has a newer, untrashed version."""
    report_key = ["parent_key", "file_name", "mime_type"]
    versions = drive_files.filter(~F.col("trashed")).dropna(subset=report_key)
    latest_versions = versions.groupBy(*report_key).agg(
        F.max_by("source_id", F.struct(*_VERSION_ORDER)).alias("source_id")
    )
    superseded = versions.select("source_id").join(latest_versions, "source_id", "anti")
    return superseded.union(drive_files.filter("trashed").select("source_id"))


def compute_latest_version_totals(
    facts: DataFrame,
    drive_files: DataFrame,
    mapping: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate totals per item from current sources, with separate totals for outdated ones."""
    outdated = find_outdated_sources(drive_files).withColumn("outdated", F.lit(True))
    usage = (
        compute_name_usage(facts, "source_id")
        .join(outdated, "source_id", "left")
        .groupBy("raw_item_name", F.col("outdated").isNull().alias("is_current"))
        .agg(F.sum("facts").alias("facts"), F.sum("item_count").alias("item_count"))
    )
    usage, matcher = materialize_and_index(usage, mapping, settings)
    is_current = F.col("is_current")
    return (
        deliveries(usage, matcher.items_for(usage))
        .groupBy("materials_service", "unit")
        .agg(
            F.sum(F.when(is_current, F.col("facts")).otherwise(0)).alias("records"),
            sum_or_zero(F.when(is_current, F.col("item_count"))).alias("item_count"),
            sum_or_zero(F.when(is_current, F.col("total_cost"))).alias("total_cost"),
            F.sum(F.when(~is_current, F.col("facts")).otherwise(0)).alias(
                "outdated_records"
            ),
            sum_or_zero(F.when(~is_current, F.col("item_count"))).alias(
                "outdated_count"
            ),
        )
    )
