"""Exact and approximate dashboard metrics for coordinators."""

from pyspark.sql import DataFrame, SparkSession

from reliefgrid.operators.bloom import BloomFilter
from reliefgrid.operators.uploads import prepare_records
from reliefgrid.plans import dashboards, estimates
from reliefgrid.queries.inputs import HostedSheets
from reliefgrid.sources.tables import Tables
from reliefgrid.workspace import new_checkpoint_path


def monthly_sector_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate records, people and cost by sector and month."""
    return dashboards.compute_monthly_sector_trend(
        Tables(spark, folder)["lake_records"]
    )


def admin_area_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up assistance totals by municipality, province, region and country."""
    return dashboards.compute_admin_area_rollup(Tables(spark, folder)["lake_records"])


def partner_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each donor's presence by province and sector."""
    return dashboards.compute_partner_presence(Tables(spark, folder)["lake_records"])


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List municipalities with no deliveries in provinces where other municipalities had some."""
    tables = Tables(spark, folder)
    return dashboards.find_coverage_gaps(tables["lake_records"], tables["admin_areas"])


def people_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Count people reached per municipality and month, without double counting across items."""
    return dashboards.compute_people_reached(Tables(spark, folder)["lake_records"])


def top_materials_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequently delivered items in each province."""
    return dashboards.get_top_materials(Tables(spark, folder)["lake_records"])


def daily_operations_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily, seven-day and cumulative quantities per chapter directly from the sheets."""
    deliveries = HostedSheets(spark, folder).deliveries("chapter", "start_date")
    return dashboards.compute_daily_operations(deliveries)


def approx_villages_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct villages each sector reached, by month and overall."""
    return estimates.estimate_villages_reached(Tables(spark, folder)["lake_records"])


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of delivery size for each item."""
    return estimates.estimate_count_quantiles(Tables(spark, folder)["lake_records"])


def approx_frequent_uncoded_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent place spellings with no place code in the lake."""
    return estimates.find_frequent_uncoded_places(Tables(spark, folder)["lake_records"])


def approx_known_hash_screen(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the lake's record hashes and check pending uploads against it."""
    tables = Tables(spark, folder)
    output = output or new_checkpoint_path(spark, "known-hashes")
    bloom_filter = BloomFilter.write(tables["lake_records"], "record_hash", output)
    return estimates.screen_hashes(
        prepare_records(tables["report_batches"]), bloom_filter
    )
