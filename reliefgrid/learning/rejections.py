"""Score each record's rejection risk so that validators can review the riskiest records first."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reliefgrid.functions import measures
from reliefgrid.functions.dates import days_between
from reliefgrid.learning.splits import DEFAULT_TEST_FROM, TEST, TRAIN, data_split
from reliefgrid.operators.ordering import with_running_total
from reliefgrid.plans.lake_audits import compute_median_counts
from reliefgrid.plans.reviews import ACCEPTED, REJECTED, get_latest_verdicts
from reliefgrid.workspace import materialize_with_aggregates


def build_risk_features(lake: DataFrame) -> DataFrame:
    """Build binary features that flag data quality issues, with one row per record hash."""
    status = F.col("validation_status")
    upload_lag = days_between(F.col("start_date"), F.col("upload_timestamp"))
    flags = {
        "unmapped": status.isin(measures.CHECK_MAPPING, measures.CHECK_BOTH),
        "duplicate_mapping": status == measures.CHECK_DUPLICATE,
        "no_beneficiaries": F.col("beneficiaries").isNull(),
        "no_province": F.col("prov_code").isNull(),
        "no_municipality": F.col("mun_code").isNull(),
        "no_barangay": F.col("barangay").isNull(),
        "undated": upload_lag.isNull(),
        "implausible_date": ~upload_lag.between(0, 365),
        "inflated_count": F.col("item_count") >= 10 * F.col("median_count"),
        "no_cost": F.col("total_cost") <= 0,
    }
    return (
        compute_median_counts(lake)
        .join(lake)
        .groupBy("record_hash")
        .agg(
            *[
                F.max(F.when(flag, 1.0).otherwise(0.0)).alias(name)
                for name, flag in flags.items()
            ],
            (F.count("*") > 1).cast("double").alias("repeated"),
        )
    )


def predict_rejection_risk(
    lake: DataFrame, reviews: DataFrame, test_from: date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Predict the rejection ``risk`` of each record hash using logistic regression.

    Training records are pre-aggregated into weighted rows by feature values and label. There are
    at most 4,096 combinations, so the cost of fitting is independent of the size of the lake.
    """
    features_df = build_risk_features(lake)
    feature_cols = features_df.columns[1:]
    is_train = F.col("data_split") == TRAIN
    is_rejected = F.col("verdict") == REJECTED
    records, stats = materialize_with_aggregates(
        features_df.join(
            get_latest_verdicts(reviews), "record_hash", "left"
        ).withColumn("data_split", data_split(F.col("reviewed_at"), test_from)),
        verdicts=F.count_if(is_train),
        rejections=F.count_if(is_train & is_rejected),
    )
    risk = F.lit((stats["rejections"] + 1) / (stats["verdicts"] + 2))
    if 0 < stats["rejections"] < stats["verdicts"]:
        train_df = (
            records.filter(is_train)
            .groupBy(*feature_cols, is_rejected.cast("double").alias("label"))
            .count()
            .repartition(1)
            .sortWithinPartitions(*feature_cols, "label")
            .withColumn("features", array_to_vector(F.array(*feature_cols)))
        )
        model = LogisticRegression(weightCol="count", regParam=0.01).fit(train_df)
        terms = [
            F.col(name) * float(coef)
            for name, coef in zip(feature_cols, model.coefficients)
        ]
        risk = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return records.select("record_hash", "data_split", "verdict", risk.alias("risk"))


def evaluate_risk_auc(risks: DataFrame) -> Row:
    """Return the ROC ``auc`` of the risk scores on the test split and its ``verdicts`` count."""
    accepted = F.col(ACCEPTED)
    rejected = F.col(REJECTED)
    counts_by_risk = (
        risks.filter(F.col("data_split") == TEST)
        .groupBy("risk")
        .agg(
            *[
                F.count_if(F.col("verdict") == name).alias(name)
                for name in (ACCEPTED, REJECTED)
            ]
        )
    )
    u_statistic = F.sum(rejected * (F.col("accepted_so_far") - accepted / 2))
    n_pairs = F.sum(rejected).cast("double") * F.sum(accepted)
    return (
        with_running_total(counts_by_risk, ["risk"], accepted, "accepted_so_far")
        .agg(
            F.sum(accepted + rejected).alias("verdicts"),
            F.try_divide(u_statistic, n_pairs).alias("auc"),
        )
        .first()
    )
