"""Data quality audits for the activity mapping, with impact measured on the facts that use it."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgrid.functions import measures
from reliefgrid.functions.text import strip_lower
from reliefgrid.operators import matching
from reliefgrid.operators.ordering import with_rank
from reliefgrid.operators.reports import deliveries
from reliefgrid.settings import DEFAULT_SETTINGS, Settings


def compute_name_usage(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``facts`` and sum ``item_count``, grouped by raw item name and ``group_cols``."""
    return facts.groupBy("raw_item_name", *group_cols).agg(
        F.count("*").alias("facts"), F.sum("item_count").alias("item_count")
    )


def find_duplicate_mappings(
    facts: DataFrame, mapping: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each named mapping row with its duplicate count and the number of facts it fans out.

    A row is ``shadowed`` if an earlier row's name differs only in case or surrounding whitespace,
    since the earlier row always takes precedence.
    """
    usage, matcher = matching.materialize_and_index(
        compute_name_usage(facts), mapping, settings
    )
    matched_usage = (
        matcher.match(usage)
        .groupBy(F.col("matched_name").alias("raw_item_name"))
        .agg(F.sum("facts").alias("facts"))
    )
    candidates = matching.mapping_candidates(mapping).drop("map_ord")
    multiplied_facts = F.coalesce(F.when(F.col("copies") > 1, F.col("facts")), F.lit(0))
    return (
        matching.flag_duplicates(mapping)
        .join(candidates, strip_lower("raw_item_name") == F.col("candidate"))
        .join(matched_usage, "raw_item_name", "left")
        .select(
            "map_ord",
            "raw_item_name",
            "copies",
            "duplicate_flag",
            (F.col("raw_item_name") != F.col("matched_name")).alias("shadowed"),
            multiplied_facts.alias("multiplied_facts"),
        )
    )


def find_mapping_gaps(
    facts: DataFrame, mapping: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each mapping row's missing fields and count the records, sources and spellings using it."""
    usage, matcher = matching.materialize_and_index(
        compute_name_usage(facts, "source_id"), mapping, settings
    )
    mapping_usage = (
        matcher.items_for(usage)
        .join(usage, "inner")
        .groupBy("map_ord")
        .agg(
            F.sum("facts").alias("records"),
            F.count_distinct("source_id").alias("sources"),
            F.count_distinct("raw_item_name").alias("spellings"),
        )
    )
    return (
        matching.parse_mapping(mapping, settings)
        .join(mapping_usage, "map_ord", "left")
        .select(
            "map_ord",
            *[
                F.zeroifnull(name).alias(name)
                for name in ("records", "sources", "spellings")
            ],
            F.col("unmapped").alias("lacks_taxonomy"),
            (F.zeroifnull("quantity") == 0).alias("lacks_quantity"),
            (F.zeroifnull("people_per_beneficiary") == 0).alias("lacks_people"),
            F.col("unit_cost").isNull().alias("lacks_cost"),
        )
    )


def rank_unmapped_names(
    facts: DataFrame,
    mapping: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    suggestion_cutoff: float = 0.6,
) -> DataFrame:
    """Rank unmapped names by descending frequency and suggest the closest mapping name for each."""
    name_usage = (
        compute_name_usage(facts, "source_id")
        .groupBy(F.lower("raw_item_name").alias("raw_item_name"))
        .agg(
            F.sum("facts").alias("facts"),
            F.count_distinct("source_id").alias("sources"),
            F.sum("item_count").alias("total_count"),
        )
    )
    name_usage, strict_matcher = matching.materialize_and_index(
        name_usage, mapping, settings
    )
    unmatched, lenient_matcher = matching.materialize_and_index(
        strict_matcher.unmatched(name_usage),
        mapping,
        replace(settings, activity_cutoff=suggestion_cutoff),
    )
    backlog = lenient_matcher.match(unmatched).select(
        F.col("raw_item_name").alias("item_name"),
        "facts",
        "sources",
        "total_count",
        F.col("matched_name").alias("nearest_name"),
        F.col("score").alias("nearest_score"),
    )
    return with_rank(backlog, [F.desc("facts"), "item_name"], "backlog_rank")


def find_ambiguous_matches(
    facts: DataFrame, mapping: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ranked candidates for names with several fuzzy matches and no exact match."""
    name_window = Window.partitionBy("raw_item_name")
    has_exact_match = F.bool_or(F.col("probe") == F.col("candidate")).over(name_window)
    rank = F.row_number().over(name_window.orderBy(F.desc("score"), "map_ord"))
    return (
        matching.ActivityMatcher(mapping, settings)
        .candidates(compute_name_usage(facts).drop("item_count"))
        .withColumn(
            "is_ambiguous", (F.count("*").over(name_window) > 1) & ~has_exact_match
        )
        .withColumn("candidate_rank", rank)
        .filter("is_ambiguous")
        .select(
            "raw_item_name", "candidate", "map_ord", "score", "candidate_rank", "facts"
        )
    )


def compute_change_impact(
    facts: DataFrame,
    old_mapping: DataFrame,
    new_mapping: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare each name's match, record count, flagged count and cost across two mapping versions."""
    versions = ["old", "new"]
    mappings = old_mapping.withColumn("edition", F.lit("old")).unionByName(
        new_mapping.withColumn("edition", F.lit("new"))
    )
    usage = compute_name_usage(facts).withColumn("edition", F.explode(F.lit(versions)))
    usage, matcher = matching.materialize_and_index(
        usage, mappings, settings, within=["edition"]
    )
    flagged_count = F.when(
        measures.is_flagged(F.col("validation_status")), F.col("facts")
    ).otherwise(0)
    metrics = {
        "match": (F.max, F.col("matched_name")),
        "records": (F.sum, F.col("facts")),
        "flagged": (F.sum, flagged_count),
        "cost": (F.sum, F.col("total_cost")),
    }
    agg_exprs = [
        agg_func(F.when(F.col("edition") == version, value)).alias(f"{version}_{name}")
        for name, (agg_func, value) in metrics.items()
        for version in versions
    ]
    return (
        deliveries(usage, matcher.items_for(usage))
        .groupBy("raw_item_name")
        .agg(*agg_exprs)
    )
