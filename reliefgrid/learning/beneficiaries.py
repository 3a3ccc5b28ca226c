"""Impute missing beneficiary counts for deliveries such as cash, water and stations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reliefgrid.functions.text import strip_lower
from reliefgrid.learning.splits import DEFAULT_TEST_FROM, TEST, TRAIN, data_split
from reliefgrid.operators.lookup import Lookup
from reliefgrid.operators.ordering import exact_medians
from reliefgrid.plans.reviews import get_latest_beneficiary_entries
from reliefgrid.workspace import materialize

# Clamping log estimates to this magnitude keeps exp() finite and positive.
_LOG_LIMIT = 700.0


def estimate_beneficiaries(
    lake: DataFrame, reviews: DataFrame, test_from: date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Return an ``estimate`` per record hash with null beneficiaries, trained on manual entries.

    Beneficiaries are modelled as proportional to the item count, at an item-specific rate (e.g.
    litres or pesos per family). The model uses the median rate of the training labels, which is
    robust to outliers such as counts with extra zeros. Items without labels fall back to the rate
    for their unit, then to the global median label, which is also returned as the ``baseline``.
    """
    delivery = F.min(F.struct("item_count", "materials_service", "unit")).alias(
        "delivery"
    )
    records = materialize(
        lake.filter(F.col("beneficiaries").isNull())
        .groupBy("record_hash")
        .agg(delivery)
        .join(get_latest_beneficiary_entries(reviews), "record_hash", "left")
        .select(
            "record_hash",
            data_split(F.col("reviewed_at"), test_from).alias("data_split"),
            F.col("entered_beneficiaries").alias("entered"),
            F.log("delivery.item_count").alias("log_count"),
            strip_lower("delivery.materials_service").alias("item"),
            strip_lower("delivery.unit").alias("unit"),
        )
    )

    # The grouping key and log-count offset for each fallback level.
    levels = {
        "item": (F.to_json(F.array("item", "unit")), F.col("log_count")),
        "unit": (F.to_json(F.array("unit")), F.col("log_count")),
        "all": (F.lit("all"), F.lit(0.0)),
    }
    log_targets = [
        F.struct(group_key.alias("peers"), (F.log("entered") - offset).alias("lesson"))
        for group_key, offset in levels.values()
    ]
    train_df = records.filter(F.col("data_split") == TRAIN).select(
        F.inline(F.array(*log_targets))
    )
    medians = Lookup.build(
        exact_medians(train_df, ["peers"], "lesson").drop("values"), "peers"
    )

    global_median = (
        medians.table.filter(F.col("peers") == "all").select("median").scalar()
    )
    for level in ("item", "unit"):
        group_key, offset = levels[level]
        records = medians.join(records.withColumn("peers", group_key))
        records = records.withColumn(f"by_{level}", F.col("median") + offset).drop(
            "peers", "median"
        )
    log_pred = F.coalesce("by_item", "by_unit", global_median)
    clamped = F.when(log_pred > _LOG_LIMIT, _LOG_LIMIT).when(
        log_pred < -_LOG_LIMIT, -_LOG_LIMIT
    )
    return records.select(
        "record_hash",
        "data_split",
        "entered",
        F.exp(clamped.otherwise(log_pred)).alias("estimate"),
        F.exp(global_median).alias("baseline"),
    )


def evaluate_estimates(estimates: DataFrame) -> Row:
    """Return the median absolute log error of ``model`` and ``baseline`` on the test ``labels``."""

    def median_abs_log_error(prediction_col: str) -> Column:
        return F.percentile_approx(F.abs(F.log(prediction_col) - F.log("entered")), 0.5)

    return (
        estimates.filter(F.col("data_split") == TEST)
        .agg(
            F.count("*").alias("labels"),
            median_abs_log_error("estimate").alias("model"),
            median_abs_log_error("baseline").alias("baseline"),
        )
        .first()
    )
