"""Tests that evaluate the models on held-out labels."""

import math
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reliefgrid.learning import beneficiaries, demand, rejections, sectors
from reliefgrid.queries import models
from reliefgrid.queries.inputs import HostedSheets
from reliefgrid.schemas import LAKE_SCHEMA
from reliefgrid.sources.tables import Tables
from tests.brute_force.steps import group_rows, is_unmapped, load_reference_dataset

TEST_SPLIT_CONDITION = "reviewed_at >= timestamp_ntz '2025-07-01'"


@pytest.fixture
def large(spark, data_root) -> Tables:
    """Return tables with enough labels to evaluate a model."""
    return Tables(spark, str(data_root / "sf0.1"))


def latest_labels(folder: str, label_col: str, is_valid_label) -> dict[str, tuple]:
    """Return the data split and latest valid label for each record hash."""
    reviews = load_reference_dataset(folder).read("record_reviews")
    return {
        r["record_hash"]: (
            "train" if r["reviewed_at"] < datetime(2025, 7, 1) else "test",
            r[label_col],
        )
        for r in sorted(reviews, key=lambda r: (r["reviewed_at"], r["review_id"]))
        if is_valid_label(r[label_col])
    }


def test_predicted_sector_agrees_with_fuzzy_match_for_misspelled_names(
    spark, sample_folder
):
    reference = load_reference_dataset(sample_folder)
    predictions_df = models.predict_activity_sector(spark, sample_folder)
    rows = predictions_df.collect()
    facts_by_name = group_rows(
        reference.facts, lambda fact: fact["raw_item_name"].lower()
    )
    mapped_names = {
        row["raw_item_name"].strip().lower() for row in reference.mapping.named
    }
    assert {row[:2] for row in rows} == {
        (n, len(f)) for n, f in facts_by_name.items() if n not in mapped_names
    }
    known_sectors = {
        row["map_ord"]: row["sector"]
        for row in reference.mapping.named
        if not is_unmapped(row)
    }
    assert all(
        row.predicted_sector in known_sectors.values() and 0 <= row.confidence <= 1
        for row in rows
    )

    ground_truth = [
        (row, known_sectors.get(reference.mapping.match(row.item_name)[1]))
        for row in rows
    ]
    hits = [row.predicted_sector == sector for row, sector in ground_truth if sector]
    assert len(hits) >= 30 and statistics.mean(hits) >= 0.8
    agreement = sectors.evaluate_agreement(
        predictions_df, Tables(spark, sample_folder)["activity_mapping"]
    )
    assert agreement == (len(hits), pytest.approx(statistics.mean(hits)))


@pytest.mark.parametrize(
    "kept, wanted", [("false", (None, None)), ("sector = 'Food'", ("Food", 1))]
)
def test_sector_prediction_with_empty_or_single_class_training_data(
    spark, odd_folder, kept, wanted
):
    sheets = HostedSheets(spark, odd_folder)
    predictions_df = sectors.predict_sectors(
        sheets.facts(), sheets["activity_mapping"].filter(kept)
    )
    assert {row[2:] for row in predictions_df.collect()} == {wanted}


def test_every_record_without_beneficiaries_gets_an_estimate(spark, folder):
    labels = latest_labels(
        folder, "entered_beneficiaries", lambda entered: (entered or 0) > 0
    )
    hashes_to_estimate = {
        r["record_hash"]
        for r in load_reference_dataset(folder).read("lake_records")
        if r["beneficiaries"] is None
    }
    rows = models.estimate_missing_beneficiaries(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (h, *labels.get(h, ("unlabelled", None))) for h in hashes_to_estimate
    )
    assert all(0 < row.estimate < math.inf for row in rows)


def test_estimates_beat_median_baseline_without_label_leakage(large):
    lake_df = large["lake_records"]
    reviews_df = large["record_reviews"]
    estimates_df = beneficiaries.estimate_beneficiaries(lake_df, reviews_df)
    splits = group_rows(estimates_df.collect(), "data_split")
    train_median = statistics.median(row.entered for row in splits["train"])
    error = statistics.median(
        abs(math.log(row.estimate / row.entered)) for row in splits["test"]
    )
    baseline_error = statistics.median(
        abs(math.log(train_median / row.entered)) for row in splits["test"]
    )
    assert error <= 0.7 * baseline_error
    assert beneficiaries.evaluate_estimates(estimates_df)[1:] == pytest.approx(
        (error, baseline_error), rel=0.05
    )

    perturbed_df = reviews_df.withColumn(
        "entered_beneficiaries",
        F.expr(f"entered_beneficiaries * if({TEST_SPLIT_CONDITION}, 9, 1)"),
    )
    rerun_df = beneficiaries.estimate_beneficiaries(lake_df, perturbed_df)
    assert set(rerun_df.drop("entered").collect()) == set(
        estimates_df.drop("entered").collect()
    )


def test_every_record_gets_a_risk_score(spark, folder):
    labels = latest_labels(
        folder, "verdict", lambda verdict: verdict in ("accepted", "rejected")
    )
    hashes = {
        row["record_hash"]
        for row in load_reference_dataset(folder).read("lake_records")
    }
    rows = models.predict_review_rejection(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (h, *labels.get(h, ("unlabelled", None))) for h in hashes
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_scores_meet_auc_threshold_without_label_leakage(large):
    lake_df = large["lake_records"]
    reviews_df = large["record_reviews"]
    risks_df = rejections.predict_rejection_risk(lake_df, reviews_df)
    rows_by_verdict = group_rows(
        risks_df.filter("data_split = 'test'").collect(), "verdict"
    )
    rejected, accepted = (
        [row.risk for row in rows_by_verdict[verdict]]
        for verdict in ("rejected", "accepted")
    )
    auc = statistics.fmean((a > b) + (a == b) / 2 for a in rejected for b in accepted)
    assert auc >= 0.65
    assert rejections.evaluate_risk_auc(risks_df) == (
        len(rejected + accepted),
        pytest.approx(auc),
    )

    perturbed_df = reviews_df.withColumn(
        "verdict",
        F.expr(
            f"if({TEST_SPLIT_CONDITION} AND verdict = 'accepted', 'rejected', verdict)"
        ),
    )
    rerun_df = rejections.predict_rejection_risk(lake_df, perturbed_df)
    assert set(rerun_df.drop("verdict").collect()) == set(
        risks_df.drop("verdict").collect()
    )


def test_no_training_labels_yields_null_estimates_and_neutral_risk(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    lake_df = tables["lake_records"]
    reviews_df = tables["record_reviews"].filter(TEST_SPLIT_CONDITION)
    assert {
        row.estimate
        for row in beneficiaries.estimate_beneficiaries(lake_df, reviews_df).collect()
    } == {None}
    assert {
        row.risk
        for row in rejections.predict_rejection_risk(lake_df, reviews_df).collect()
    } == {0.5}


def make_delivery_history(
    spark, counts_by_item: dict[str, list[float]], copies: int = 1
):
    """Build lake records with one delivery per item for each 2025 month with a non-zero count."""
    rows = [
        {
            "record_hash": f"{item}{month}",
            "prov_code": "01",
            "materials_service": item,
            "item_count": float(count),
            "start_date": datetime(2025, month, 1),
            "upload_timestamp": datetime(2025, month, 9),
        }
        for item, monthly_counts in counts_by_item.items()
        for month, count in enumerate(monthly_counts, 1)
        if count
    ]
    future_dated_row = rows[0] | {
        "record_hash": "stray",
        "start_date": datetime(2035, 1, 1),
    }
    return spark.createDataFrame([*rows * copies, future_dated_row], LAKE_SCHEMA)


def test_steady_forecast_is_robust_to_duplicates_future_dates_and_outliers(spark):
    lake_df = make_delivery_history(
        spark, {"Rice": [40] * 9 + [4000, 40, 40]}, copies=2
    )
    forecast = demand.forecast_demand(lake_df, outlier_factor=20)
    assert forecast.rows.collect() == [("01", "Rice", None, "2026-01", 40, 40, 40, 12)]
    assert (forecast.repaired_counts, forecast.future_dated) == (1, 1)
    unrepaired = demand.forecast_demand(lake_df, target_month="2025-11")
    assert unrepaired.repaired_counts == 0
    assert unrepaired.rows.select("forecast_month", "last_month_qty").first() == (
        "2025-11",
        4000,
    )


def test_forecast_keeps_all_months_despite_surge_or_late_upload(spark):
    steady_df = make_delivery_history(spark, {"Rice": [40] * 12})
    sites = F.explode(F.sequence(F.lit(1), F.lit(200)).cast("array<string>"))
    surge_df = steady_df.union(
        steady_df.filter("month(start_date) = 3").withColumn("place_name", sites)
    )
    late_upload_df = steady_df.withColumn(
        "upload_timestamp", F.expr("timestamp_ntz '2028-01-01'")
    )
    for lake_df in (surge_df, late_upload_df):
        forecast_df = demand.forecast_demand(lake_df).rows
        assert forecast_df.select(
            "forecast_month", "forecast_qty", "active_months"
        ).collect() == [("2026-01", 40, 12)]


def test_forecast_adapts_to_level_shift(spark):
    forecast = demand.forecast_demand(
        make_delivery_history(spark, {"Rice": [10] * 6 + [50] * 6, "Tents": [30] * 6})
    )
    assert dict(
        forecast.rows.select("materials_service", "forecast_qty").collect()
    ) == {"Rice": 50, "Tents": 0}


def test_forecast_beats_naive_baseline_on_holdout_month(large):
    lake_df = large["lake_records"]
    join_keys = list(demand.SERIES_KEYS)
    train_df = lake_df.filter("start_date < timestamp_ntz '2025-12-01'")
    forecast = demand.forecast_demand(train_df, outlier_factor=20)
    actual_df = demand.aggregate_monthly_demand(lake_df, outlier_factor=20).filter(
        F.col("month") == 2025 * 12 + 11
    )
    actual_df = actual_df.filter("NOT future_dated")
    rows = (
        forecast.rows.fillna("")
        .join(actual_df.fillna(""), join_keys, "left")
        .fillna(0)
        .collect()
    )
    assert {row.forecast_month for row in rows} == {"2025-12"}
    error, naive_error = (
        math.dist(*zip(*[(r[n], r.qty) for r in rows]))
        for n in ("forecast_qty", "last_month_qty")
    )
    assert error < naive_error and forecast.error < forecast.naive_error
    assert statistics.fmean(row.qty <= row.high_qty for row in rows) > 0.9
