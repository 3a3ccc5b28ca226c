"""Lake repair jobs: apply manual counts, backfill codes and taxonomy, and deduplicate records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgrid.functions import measures
from reliefgrid.operators import reports
from reliefgrid.operators.geocoding import Geocoder
from reliefgrid.operators.lookup import Lookup
from reliefgrid.operators.matching import ActivityMatcher
from reliefgrid.operators.uploads import record_hash
from reliefgrid.plans.reviews import get_latest_beneficiary_entries
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.sinks.lake import Lake
from reliefgrid.workspace import materialize, write_table

# Lake rows with the same values in these columns are duplicates of one delivery.
DEDUP_KEY = ("record_hash", "place_name", "implementing_partner", "sector_cluster")

_GEOCODE_COLUMNS = ("region_name", "prov_code", "mun_code")

# Lake columns derived from a delivery's mapping row.
_MAPPED_COLUMNS = (
    "sector_cluster sub_sector activity materials_service unit primary_beneficiary beneficiaries "
    "individuals activity_costing total_cost validation_status"
).split()


def apply_manual_beneficiaries(lake: Lake, reviews: DataFrame) -> DataFrame:
    """Fill null beneficiaries from validators' counts and recompute cash aid costs per recipient.

    Returns:
        The updated rows, with the ``review_id`` that was applied and their ``old_total_cost``.
    """
    manual_count = F.col("entered_beneficiaries")
    is_cash = measures.is_cash(F.col("unit"))
    is_revised = F.col("beneficiaries").isNull() & manual_count.isNotNull()
    cash_cost = measures.total_cost(
        F.col("item_count"), F.col("activity_costing"), manual_count, is_cash
    )
    entry_lookup = Lookup.build(get_latest_beneficiary_entries(reviews), "record_hash")
    updated = entry_lookup.join(lake.for_revision()).withColumns(
        {
            "revised": is_revised,
            "beneficiaries": F.coalesce("beneficiaries", manual_count),
            "old_total_cost": F.col("total_cost"),
            "total_cost": F.when(is_revised & is_cash, cash_cost).otherwise(
                F.col("total_cost")
            ),
        }
    )
    return lake.revise(updated)


def backfill_codes(
    lake: Lake, gazetteer: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Re-geocode rows with no municipality code and update those that resolve to a province.

    Returns:
        One row per updated place spelling, with its new codes and record count.
    """
    existing = (
        lake.for_revision()
        .withColumn("municipality", F.col("municipality_city"))
        .withColumnsRenamed({code: f"old_{code}" for code in _GEOCODE_COLUMNS})
    )
    was_missing_code = F.col("old_mun_code").isNull()
    is_revised = was_missing_code & F.col("prov_code").isNotNull()
    updates = {
        code: F.when(is_revised, F.col(code)).otherwise(F.col(f"old_{code}"))
        for code in _GEOCODE_COLUMNS
    }
    place_codes = Geocoder(gazetteer, settings).codes_for(
        existing.filter(was_missing_code)
    )
    updated = place_codes.join(existing).withColumns({"revised": is_revised, **updates})
    changes_by_place = lake.revise(updated).groupBy(
        "province", "municipality_city", *_GEOCODE_COLUMNS
    )
    return changes_by_place.agg(F.count("*").alias("records"))


def backfill_mapping(
    lake: Lake, mapping: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Re-match unmapped rows and backfill the taxonomy and measures of those that now match.

    Unmapped rows retain the raw item name, so the source files are not needed. Only the first
    mapping row for each name is used, to avoid join fan-out. The record hash includes the item,
    so it is recomputed.

    Returns:
        The updated rows, with their ``old_hash``, ``raw_item_name`` and ``map_ord``.
    """
    was_unmapped = F.col("validation_status").isin(
        measures.CHECK_BOTH, measures.CHECK_MAPPING
    )
    existing = (
        lake.for_revision()
        .withColumn("raw_item_name", F.when(was_unmapped, F.col("materials_service")))
        .withColumnsRenamed(
            {"record_hash": "old_hash"}
            | {name: f"old_{name}" for name in _MAPPED_COLUMNS}
        )
    )
    items = ActivityMatcher(mapping, settings).items_for(
        existing.dropna(subset="raw_item_name")
    )
    first_matches = Lookup.build(
        items.table.filter("NOT is_repeat AND NOT unmapped"), *items.keys
    )
    is_revised = F.col("map_ord").isNotNull()
    updates = {
        name: F.when(is_revised, F.col(name)).otherwise(F.col(f"old_{name}"))
        for name in _MAPPED_COLUMNS
    }
    return lake.revise(
        reports.deliveries(existing, first_matches)
        .withColumnRenamed("sector", "sector_cluster")
        .withColumns({"revised": is_revised, **updates})
        .withColumn(
            "record_hash",
            F.when(is_revised, record_hash()).otherwise(F.col("old_hash")),
        )
    )


def split_duplicates(
    records: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write one row per delivery to ``<output_dir>/copy=kept`` and duplicates to ``copy=removed``.

    The row from the latest upload is kept. To avoid skew, deduplication runs in two stages: first
    within each input partition, then across the remaining rows, so no single task has to hold
    an entire duplicate group.

    Returns:
        The kept and removed tables. Each kept row has its duplicate count in ``removed``.
    """
    sort_order = (
        F.desc("upload_timestamp"),
        F.asc_nulls_last("source_filename"),
        F.asc_nulls_last("source_row_number"),
        F.desc("total_cost"),
        # Break ties deterministically so that a retried task keeps the same row.
        F.xxhash64(*records.columns),
    )

    def flag_first_in_group(df: DataFrame, *extra_keys: str) -> DataFrame:
        """Set ``won`` on the first row per ``DEDUP_KEY`` and ``extra_keys``, and sum ``copies``."""
        window = Window.partitionBy(*DEDUP_KEY, *extra_keys).orderBy(*sort_order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_first = F.row_number().over(window) == 1
        return df.withColumns(
            {"won": is_first, "copies": F.sum("copies").over(unbounded_window)}
        )

    with_partition_id = records.withColumns(
        {"heat": F.spark_partition_id(), "copies": F.lit(1)}
    )
    first_pass = materialize(flag_first_in_group(with_partition_id, "heat"))
    labeled = (
        first_pass.filter("NOT won")
        .union(flag_first_in_group(first_pass.filter("won")))
        .select(
            *records.columns,
            F.when(F.col("won"), F.col("copies") - 1).alias("removed"),
            F.when(F.col("won"), "kept").otherwise("removed").alias("copy"),
        )
    )
    written = write_table(labeled, output_dir, "copy")
    deduplicated, duplicates = (
        written.filter(F.col("copy") == label).drop("copy")
        for label in ("kept", "removed")
    )
    return deduplicated, duplicates.drop("removed")
