"""Queries that match activity names to the mapping and audit the mapping's quality."""

from pyspark.sql import DataFrame, SparkSession

from reliefgrid.operators import matching
from reliefgrid.plans import mapping_audits, name_clusters
from reliefgrid.queries.inputs import HostedSheets
from reliefgrid.schemas import FIVE_W
from reliefgrid.sources.mappings import MappingUploads
from reliefgrid.sources.tables import Tables


def match_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each activity name in the sheets to its most similar mapping name."""
    sheets = HostedSheets(spark, folder)
    activity_names = sheets.facts().select("raw_item_name").distinct()
    activity_names, matcher = matching.materialize_and_index(
        activity_names, sheets["activity_mapping"]
    )
    return matcher.match(activity_names)


def validate_mapping_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that each uploaded mapping is readable and has the columns a report requires."""
    return MappingUploads(Tables(spark, folder)["mapping_files"]).verdicts()


def flag_duplicate_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag duplicate mapping names and count the facts that they fan out in the join."""
    sheets = HostedSheets(spark, folder)
    return mapping_audits.find_duplicate_mappings(
        sheets.facts(), sheets["activity_mapping"]
    )


def mapping_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report incomplete or unused mapping rows and how many records depend on each."""
    sheets = HostedSheets(spark, folder)
    return mapping_audits.find_mapping_gaps(sheets.facts(), sheets["activity_mapping"])


def unmapped_activity_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Rank unmapped activity names, each with its closest existing mapping name."""
    sheets = HostedSheets(spark, folder)
    return mapping_audits.rank_unmapped_names(
        sheets.facts(), sheets["activity_mapping"]
    )


def ambiguous_activity_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find activity names that are similar to multiple mapping names."""
    sheets = HostedSheets(spark, folder)
    return mapping_audits.find_ambiguous_matches(
        sheets.facts(), sheets["activity_mapping"]
    )


def mapping_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how switching to the latest uploaded mapping would affect each activity."""
    sheets = HostedSheets(spark, folder)
    mapping_uploads = MappingUploads(sheets["mapping_files"])
    latest_mapping = mapping_uploads.mapping(mapping_uploads.newest_usable(FIVE_W))
    return mapping_audits.compute_change_impact(
        sheets.facts(), sheets["activity_mapping"], latest_mapping
    )


def activity_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster spelling variants of unmapped activities so that each is added only once."""
    sheets = HostedSheets(spark, folder)
    return name_clusters.cluster_activity_names(
        sheets.facts(), sheets["activity_mapping"]
    )
