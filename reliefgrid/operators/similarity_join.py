"""Exact similarity joins that use an inverted index to avoid an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefgrid.functions.reuse import built_once
from reliefgrid.functions.similarity import SimilarityMeasure
from reliefgrid.operators.lookup import Lookup


@built_once
def _search_columns(measure: SimilarityMeasure) -> dict[str, Column]:
    probe = F.col("probe")
    candidate = F.col("candidate")
    return {
        "probe_profile": measure.profile(probe),
        "probe_key": F.explode(measure.probe_keys(probe)),
        "candidate_profile": measure.profile(candidate),
        "candidate_keys": measure.candidate_keys(candidate),
        "keys_to_index": measure.keys_to_index(candidate),
        "may_match": measure.may_match(probe, candidate),
        "needed": measure.keys_needed(
            F.col("probe_profile"), F.col("candidate_profile")
        ),
        "score": measure.score(probe, candidate),
        "is_match": F.col("score") >= measure.cutoff,
    }


class NameIndex:
    """An inverted index of candidate names for similarity search.

    Args:
        candidates_df: Distinct, non-null names in ``candidate``, plus any pass-through columns.
        measure: The similarity measure and its match cutoff.
        within: Blocking columns that must be equal for a probe and a candidate, such as a
            province code.
        rarest_keys: Whether to count key frequencies first, and index each name under its rarest
            keys when only a subset is needed. This is worthwhile for large candidate sets.
    """

    def __init__(
        self,
        candidates_df: DataFrame,
        measure: SimilarityMeasure,
        within: Sequence[str] = (),
        rarest_keys: bool = False,
    ):
        self._columns = _search_columns(measure)
        self._details = [name for name in candidates_df.columns if name not in within]
        profiled_df = candidates_df.withColumn(
            "candidate_profile", self._columns["candidate_profile"]
        )
        exploded_keys = F.posexplode(self._columns["candidate_keys"]).alias(
            "choice", "key"
        )
        entries_df = profiled_df.select("*", exploded_keys)
        if rarest_keys:
            key_counts_df = entries_df.groupBy(*within, "key").agg(
                F.count("*").alias("holders")
            )
            shared_key_lookup = Lookup.build(
                key_counts_df.filter("holders > 1"), *within, "key"
            )
            frequency_window = Window.partitionBy(*candidates_df.columns).orderBy(
                "holders", "choice"
            )
            entries_df = shared_key_lookup.join(entries_df).withColumn(
                "choice", F.rank().over(frequency_window) - 1
            )
        indexed_df = entries_df.filter(F.col("choice") < self._columns["keys_to_index"])
        self._entries = Lookup.build(
            indexed_df.drop("choice", "holders"), *within, "key"
        )

    def matches(self, probes_df: DataFrame, only: Column | None = None) -> DataFrame:
        """Return the ``pairs`` that meet the cutoff, with their ``score``."""
        scored_df = self.pairs(probes_df, only).withColumn(
            "score", self._columns["score"]
        )
        return scored_df.filter(self._columns["is_match"])

    def pairs(self, probes_df: DataFrame, only: Column | None = None) -> DataFrame:
        """Return the probe-candidate pairs that pass the pruning bounds. Runs entirely in the JVM.

        Args:
            probes_df: Distinct rows with a name in ``probe``, plus any pass-through columns.
            only: A predicate on columns from both sides that filters pairs before scoring.
        """
        # Names are small but CPU-intensive to process, so Spark would create too few partitions.
        num_partitions = probes_df.sparkSession.sparkContext.defaultParallelism
        probe_keys_df = (
            probes_df.repartition(num_partitions, *probes_df.columns)
            .withColumn("probe_profile", self._columns["probe_profile"])
            .withColumn("key", self._columns["probe_key"])
        )
        min_shared_keys = self._columns["needed"]
        return (
            self._entries.join(probe_keys_df, "inner")
            .withColumn(
                "needed",
                min_shared_keys if only is None else F.when(only, min_shared_keys),
            )
            .filter("needed IS NOT NULL")
            .groupBy(*probes_df.columns, *self._details, "needed")
            .agg(F.expr("count(*) AS shared_keys"))
            # Use one predicate, or Spark pushes may_match down into the join and evaluates it per key.
            .filter(F.when(F.expr("shared_keys >= needed"), self._columns["may_match"]))
            .drop("shared_keys", "needed")
        )

    def best_matches(self, probes_df: DataFrame, earliest_by: str) -> DataFrame:
        """Return the best match for each matched probe, breaking ties by lowest ``earliest_by``."""
        best_match_expr = f"min_by(struct({', '.join(self._details)}, score), struct(-score, {earliest_by}))"
        return (
            self.matches(probes_df)
            .groupBy(*probes_df.columns)
            .agg(F.expr(f"{best_match_expr} AS best"))
            .select(*probes_df.columns, "best.*")
            .drop("probe", "candidate")
        )
