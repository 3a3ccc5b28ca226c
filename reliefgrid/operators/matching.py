"""Fuzzy-match raw activity names from sheets to the rows of an activity mapping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions import measures
from reliefgrid.functions.numbers import to_number, remove_commas
from reliefgrid.functions.similarity import GestaltRatio
from reliefgrid.functions.text import strip_lower
from reliefgrid.operators.lookup import Lookup, join_null_safe
from reliefgrid.operators.similarity_join import NameIndex
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.workspace import materialize, run_concurrently


def mapping_candidates(mapping: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by normalized name (``candidate``), keeping the first row's spelling and order."""
    return (
        mapping.filter(F.col("raw_item_name").isNotNull())
        .groupBy(*within, strip_lower("raw_item_name").alias("candidate"))
        .agg(
            F.min_by("raw_item_name", "map_ord").alias("matched_name"),
            F.min("map_ord").alias("map_ord"),
        )
    )


def flag_duplicates(mapping: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count the rows with each exact name in ``copies``, and flag names that occur more than once."""
    key_cols = [*within, "raw_item_name"]
    counts_df = mapping.groupBy(*key_cols).agg(F.count("raw_item_name").alias("copies"))
    duplicate_flag = F.when(F.col("copies") > 1, measures.DUPLICATE_FLAG).otherwise(
        F.col("duplicate_flag")
    )
    return join_null_safe(mapping, counts_df, key_cols).withColumn(
        "duplicate_flag", duplicate_flag
    )


def parse_mapping(
    mapping: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the mapping's numeric columns, and add ``is_cash`` and ``unmapped``."""
    numeric_cols = {
        name: to_number(
            remove_commas(F.col(name)) if settings.strip_thousands else F.col(name)
        )
        for name in ("quantity", "people_per_beneficiary", "unit_cost")
    }
    return mapping.withColumns(
        {
            **numeric_cols,
            "is_cash": measures.is_cash(F.col("unit")),
            "unmapped": measures.lacks_taxonomy(F.col("sector"), F.col("activity")),
        }
    )


class ActivityMatcher:
    """A reusable search index over an activity mapping. Ties resolve to the earliest mapping row.

    Args:
        mapping: The activity mapping.
        settings: The similarity cutoff and data cleaning options.
        within: Extra join keys, present in both the mapping and the names, that distinguish
            multiple mappings.
    """

    def __init__(
        self,
        mapping: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        within: Sequence[str] = (),
    ):
        self._mapping = mapping
        self._settings = settings
        self._within = within
        measure = GestaltRatio(settings.activity_cutoff)
        self._listed = Lookup.build(
            mapping_candidates(mapping, within), *within, "candidate"
        )
        self._index = NameIndex(self._listed.table, measure, within)

    def candidates(self, names_df: DataFrame) -> DataFrame:
        """Return every matching mapping name for each ``raw_item_name``. Rows must be distinct."""
        return self._index.matches(_with_probe(names_df))

    def match(self, names_df: DataFrame) -> DataFrame:
        """Add the best match's ``matched_name``, ``map_ord`` and ``score``, or nulls if unmatched.

        ``names_df`` is read twice, so it should be materialized.
        """
        return join_null_safe(
            names_df, self._best(names_df), [*self._within, "raw_item_name"], "left"
        )

    def unmatched(self, names_df: DataFrame) -> DataFrame:
        """Return the rows of a materialized ``names_df`` whose ``raw_item_name`` has no match."""
        return self.match(names_df).filter("map_ord IS NULL").select(*names_df.columns)

    def items_for(self, facts_df: DataFrame) -> Lookup:
        """Build a lookup from each matched ``raw_item_name`` to its parsed mapping rows.

        All rows spelled exactly like the best match are included, with ``is_repeat`` set on all
        but the first. Values that depend only on the name are computed here instead of per fact.
        """
        mapping, within = self._mapping, self._within
        if self._settings.flag_duplicates:
            mapping = flag_duplicates(mapping, within).drop("copies")
        items_df = join_null_safe(
            self._best(facts_df).withColumnRenamed("map_ord", "first_ord"),
            parse_mapping(mapping, self._settings).withColumnRenamed(
                "raw_item_name", "matched_name"
            ),
            [*within, "matched_name"],
        )
        flagged_df = items_df.withColumn("is_repeat", F.expr("map_ord > first_ord"))
        return Lookup.build(
            flagged_df.drop("first_ord", "score"), *within, "raw_item_name"
        )

    def _best(self, df: DataFrame) -> DataFrame:
        """Return each name's best match. Exact matches are optimal, so they skip the fuzzy search."""
        names_df = _with_probe(df.select(*self._within, "raw_item_name").distinct())
        joined_df = self._listed.join(names_df.withColumn("candidate", F.col("probe")))
        exact_matches_df = joined_df.filter("map_ord IS NOT NULL").drop(
            "probe", "candidate"
        )
        unmatched_df = joined_df.filter("map_ord IS NULL").select(*names_df.columns)
        fuzzy_matches_df = self._index.best_matches(unmatched_df, earliest_by="map_ord")
        return fuzzy_matches_df.unionByName(
            exact_matches_df.withColumn("score", F.lit(1.0))
        )


def materialize_and_index(
    df: DataFrame,
    mapping: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    within: Sequence[str] = (),
) -> tuple[DataFrame, ActivityMatcher]:
    """Materialize the rows to match and index the mapping concurrently."""
    return run_concurrently(
        df.sparkSession,
        lambda: materialize(df),
        lambda: ActivityMatcher(mapping, settings, within),
    )


def _with_probe(names_df: DataFrame) -> DataFrame:
    return names_df.withColumn("probe", strip_lower("raw_item_name"))
