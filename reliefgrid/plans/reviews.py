"""Aggregations over validators' reviews of lake records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
REJECTED = "rejected"


def latest_review_agg(*columns: str, counts: Column | None = None) -> Column:
    """Return an aggregate expression that selects ``columns`` from each group's latest review.

    If ``counts`` is given, only reviews that satisfy that condition are considered.
    """
    sort_key = F.struct("reviewed_at", "review_id")
    return F.max_by(
        F.struct(*columns), sort_key if counts is None else F.when(counts, sort_key)
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest ``verdict`` and ``reviewed_at`` per record hash, with a ``disputed`` flag."""
    return (
        reviews.filter(F.col("verdict").isin(ACCEPTED, REJECTED))
        .groupBy("record_hash")
        .agg(
            latest_review_agg("verdict", "reviewed_at").alias("latest"),
            (F.min("verdict") != F.max("verdict")).alias("disputed"),
        )
        .select("record_hash", "latest.*", "disputed")
    )


def get_latest_beneficiary_entries(reviews: DataFrame) -> DataFrame:
    """Return the latest positive ``entered_beneficiaries`` per record hash, with its source review."""
    return (
        reviews.filter(F.col("entered_beneficiaries") > 0)
        .groupBy("record_hash")
        .agg(
            latest_review_agg(
                "entered_beneficiaries", "review_id", "reviewed_at"
            ).alias("latest")
        )
        .select("record_hash", "latest.*")
    )


def compute_review_progress(lake: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count accepted, rejected, pending and disputed lake rows by province and validation status."""
    group_cols = ["prov_code", "validation_status"]
    verdict = F.col("verdict")
    outcome_conditions = {
        "accepted": verdict == ACCEPTED,
        "rejected": verdict == REJECTED,
        "pending": verdict.isNull(),
        "disputed": F.col("disputed"),
    }
    outcome_counts = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in outcome_conditions.items()
    ]
    return (
        lake.groupBy("record_hash", *group_cols)
        .count()
        .join(get_latest_verdicts(reviews), "record_hash", "left")
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("records"), *outcome_counts)
    )
