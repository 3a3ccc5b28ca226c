"""Machine learning queries. Each logs evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reliefgrid.learning import beneficiaries, demand, rejections, sectors
from reliefgrid.queries.inputs import HostedSheets
from reliefgrid.sources.tables import Tables

log = logging.getLogger(__name__)


def predict_activity_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a sector for each activity name that is not in the mapping."""
    sheets = HostedSheets(spark, folder)
    mapping = sheets["activity_mapping"]
    predictions = sectors.predict_sectors(sheets.facts(), mapping)
    name_count, agreement_rate = sectors.evaluate_agreement(predictions, mapping)
    log.info(
        "Share of %d closely matched names that got their match's sector: %s",
        name_count,
        agreement_rate,
    )
    return predictions


def estimate_missing_beneficiaries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lake's missing beneficiary counts with a model trained on manual counts."""
    tables = Tables(spark, folder)
    estimates = beneficiaries.estimate_beneficiaries(
        tables["lake_records"], tables["record_reviews"]
    )
    label_count, model_error, baseline_error = beneficiaries.evaluate_estimates(
        estimates
    )
    log.info(
        "Median log error on %d test labels: %s (baseline: %s)",
        label_count,
        model_error,
        baseline_error,
    )
    return estimates.drop("baseline")


def predict_review_rejection(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely validators are to reject each record."""
    tables = Tables(spark, folder)
    risk_scores = rejections.predict_rejection_risk(
        tables["lake_records"], tables["record_reviews"]
    )
    verdict_count, auc = rejections.evaluate_risk_auc(risk_scores)
    log.info("Area under the ROC curve on %s test verdicts: %s", verdict_count, auc)
    return risk_scores


def forecast_relief_demand(
    spark: SparkSession,
    folder: str,
    target_month: str | None = None,
    outlier_factor: float | None = None,
) -> DataFrame:
    """Forecast next month's quantity of each item in each province."""
    lake_records = Tables(spark, folder)["lake_records"]
    forecast = demand.forecast_demand(lake_records, target_month, outlier_factor)
    log.info(
        "%d future-dated deliveries were left out, and %d counts were repaired.",
        forecast.future_dated,
        forecast.repaired_counts,
    )
    log.info(
        "Backtest error with smoothing %s: %s (repeating the last month: %s)",
        forecast.smoothing,
        forecast.error,
        forecast.naive_error,
    )
    return forecast.rows
