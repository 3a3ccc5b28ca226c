"""Queries that normalize and geocode free-text place names."""

from pyspark.sql import DataFrame, SparkSession

from reliefgrid.operators import geocoding
from reliefgrid.plans import name_clusters, sheet_audits
from reliefgrid.queries.inputs import HostedSheets
from reliefgrid.sources.tables import Tables


def clean_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each raw place name to the form that the gazetteer uses."""
    return sheet_audits.count_place_spellings(HostedSheets(spark, folder).lines())


def score_province_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the candidate gazetteer provinces for each raw province name."""
    sheets = HostedSheets(spark, folder)
    return geocoding.rank_province_candidates(sheets.lines(), sheets["admin_areas"])


def geocode_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Add the region, province code and municipality code to every sheet row."""
    sheets = HostedSheets(spark, folder)
    rows = sheets.lines().select("source_id", "row_no", "province", "municipality")
    return geocoding.geocode(rows, sheets["admin_areas"])


def geocode_barangays(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the barangay code for each village name in the lake."""
    tables = Tables(spark, folder)
    return geocoding.geocode_barangays(tables["lake_records"], tables["admin_areas"])


def unmatched_places(spark: SparkSession, folder: str) -> DataFrame:
    """List the place spellings that fail geocoding, with the reason and the affected rows."""
    sheets = HostedSheets(spark, folder)
    return sheet_audits.find_unmatched_places(sheets.facts(), sheets["admin_areas"])


def site_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve spelling variants of evacuation centres and other sites to canonical names."""
    return name_clusters.cluster_site_names(Tables(spark, folder)["lake_records"])
