"""Cluster spelling variants of a name so that each cluster only needs to be resolved once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions.places import clean_place_name
from reliefgrid.functions.similarity import SubsequenceRatio
from reliefgrid.functions.text import normalize_whitespace
from reliefgrid.operators.components import with_component_id
from reliefgrid.operators.lookup import Lookup
from reliefgrid.operators.matching import materialize_and_index
from reliefgrid.operators.similarity_join import NameIndex
from reliefgrid.plans.mapping_audits import compute_name_usage
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.workspace import materialize


def cluster_spellings(
    spellings: DataFrame,
    name_col: str,
    weight_col: str,
    cutoff: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Cluster distinct names into the connected components of their similarity graph.

    Adds ``cluster_name`` (the member with the highest ``weight_col``), ``cluster_size`` and
    ``cluster_weight``. The ``within`` columns are blocking keys: names are only linked if they
    have the same values in those columns.
    """
    nodes = materialize(spellings.withColumn("node", F.monotonically_increasing_id()))
    candidates = nodes.select(
        *within, F.col(name_col).alias("candidate"), F.col("node").alias("other")
    )
    probes = nodes.select(*within, F.col(name_col).alias("probe"), "node")
    index = NameIndex(candidates, SubsequenceRatio(cutoff), within, rarest_keys=True)
    edges = index.matches(probes, only=F.col("other") < F.col("node"))
    members = with_component_id(nodes, "node", edges.select("node", "other"))
    clusters = members.groupBy("component").agg(
        F.min_by(name_col, F.struct(-F.col(weight_col), name_col)).alias(
            "cluster_name"
        ),
        F.count("*").alias("cluster_size"),
        F.sum(weight_col).alias("cluster_weight"),
    )
    return (
        Lookup.build(clusters, "component")
        .join(members, "inner")
        .drop("component", "node")
    )


def cluster_activity_names(
    facts: DataFrame,
    mapping: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: float = 90.0,
) -> DataFrame:
    """Cluster the spelling variants of activity names that have no match in the mapping."""
    usage, matcher = materialize_and_index(compute_name_usage(facts), mapping, settings)
    unmatched_names = (
        matcher.unmatched(usage)
        .groupBy(F.lower("raw_item_name").alias("item_name"))
        .agg(F.sum("facts").alias("facts"))
    )
    clustered = cluster_spellings(unmatched_names, "item_name", "facts", cutoff)
    return clustered.withColumnRenamed("cluster_weight", "cluster_facts")


def cluster_site_names(lake: DataFrame, cutoff: float = 90.0) -> DataFrame:
    """Cluster site names within each village, using the most frequent spelling as canonical."""
    village_keys = ["mun_code", "village"]
    sites = (
        lake.dropna(subset=["mun_code", "barangay", "place_name"])
        .groupBy("mun_code", "barangay", "place_name")
        .count()
        .withColumn("site_name", F.lower(normalize_whitespace("place_name")))
        .withColumn("village", clean_place_name("barangay"))
        .filter((F.col("village") != "") & (F.col("site_name") != ""))
        .groupBy(*village_keys, "site_name")
        .agg(F.sum("count").alias("records"))
    )
    return (
        cluster_spellings(sites, "site_name", "records", cutoff, within=village_keys)
        .withColumnsRenamed(
            {"cluster_name": "canonical_name", "cluster_size": "spellings"}
        )
        .drop("cluster_weight")
    )
