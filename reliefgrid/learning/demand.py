"""Forecast next month's demand per province and item so that stock can be pre-positioned."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions.dates import days_between, month_index
from reliefgrid.functions.numbers import sum_or_zero
from reliefgrid.plans.lake_audits import ITEM_KEY, compute_median_counts
from reliefgrid.workspace import materialize_with_aggregates

SERIES_KEYS = ("prov_code", *ITEM_KEY)
_DELIVERY_KEYS = ("record_hash", "place_name", "implementing_partner")


@dataclass(frozen=True)
class Forecast:
    """Forecast rows with their backtest and data quality metrics.

    Attributes:
        rows: One row per series with ``forecast_month``, ``forecast_qty``, ``high_qty`` (an upper
            bound that covers most months), ``last_month_qty`` and ``active_months``.
        smoothing: The selected smoothing factor, i.e. the weight of the most recent month.
        error: Backtest RMSE for that factor. Errors are scaled by the item's median delivery size
            so that items in different units, such as pesos and tents, are comparable.
        naive_error: The same metric for a naive forecast that repeats the previous month.
        repaired_counts: Number of outlier counts replaced with the median.
        future_dated: Number of deliveries excluded because they are dated after their upload.
    """

    rows: DataFrame
    smoothing: float
    error: float | None
    naive_error: float | None
    repaired_counts: int
    future_dated: int


def aggregate_monthly_demand(
    lake: DataFrame, outlier_factor: float | None = None
) -> DataFrame:
    """Aggregate ``qty`` by series, ``month`` and the ``future_dated`` flag.

    Deliveries with a date, province code and item are deduplicated across loads, including
    late-arriving ones. If ``outlier_factor`` is set, counts above that multiple of the item's
    median are replaced with the median, and ``repaired`` holds the number of replacements.
    """
    count = F.col("item_count")
    median = F.col("median_count")
    is_outlier = count > F.lit(outlier_factor).cast("double") * median
    upload_lag = days_between(F.col("start_date"), F.col("upload_timestamp"))
    deliveries = (
        lake.dropna(subset=["start_date", "prov_code", "materials_service"])
        .withColumn("month", month_index(F.col("start_date")))
        .groupBy(*_DELIVERY_KEYS, *SERIES_KEYS, "month", "item_count")
        .agg((F.max(upload_lag) < 0).eqNullSafe(True).alias("future_dated"))
    )
    return (
        compute_median_counts(lake)
        .join(deliveries)
        .groupBy(*SERIES_KEYS, "month", "future_dated")
        .agg(
            F.sum(F.when(is_outlier, median).otherwise(count)).alias("qty"),
            F.count("*").alias("deliveries"),
            F.count_if(is_outlier).alias("repaired"),
            F.max(median).alias("usual_count"),
        )
    )


def forecast_demand(
    lake: DataFrame,
    target_month: str | None = None,
    outlier_factor: float | None = None,
    smoothings: Sequence[float] = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0),
    backtest_months: int = 6,
) -> Forecast:
    """Forecast one month's demand from all preceding months using exponential smoothing.

    A month missing from a series counts as zero demand, unless no series has data for that month.
    The smoothed level is a weighted sum, so one aggregation covers all series, smoothing factors
    and backtest months. The factor with the lowest backtest error is selected.

    Args:
        lake: Delivery records from the data lake.
        target_month: Month to forecast, as 'yyyy-MM'. Defaults to the month after the latest
            delivery that isn't dated after its upload.
        outlier_factor: Enables outlier replacement; see ``aggregate_monthly_demand``.
        smoothings: Candidate smoothing factors (the weight of the most recent month).
        backtest_months: Number of most recent months used to compare the candidates.
    """
    qty = F.col("qty")
    month = F.col("month")
    is_valid = ~F.col("future_dated")
    demand, stats = materialize_with_aggregates(
        aggregate_monthly_demand(lake, outlier_factor),
        months=F.collect_set(F.when(is_valid, month)),
        repaired=F.sum(F.when(is_valid, F.col("repaired"))),
        future_dated=F.sum(F.when(~is_valid, F.col("deliveries"))),
    )
    reported_months = sorted(stats["months"]) or [0]
    first_month = reported_months[0]
    last_month = reported_months[-1]
    if target_month:
        target_date = datetime.strptime(target_month, "%Y-%m")
        last_month = target_date.year * 12 + target_date.month - 2

    def smoothed_level(value: Column, smoothing: Column, target: Column) -> Column:
        def weight(period: Column) -> Column:
            return F.when(
                period < target, F.pow(1 - smoothing, target - 1 - period)
            ).otherwise(0)

        weight_sum = F.aggregate(
            F.lit(reported_months), F.lit(0.0), lambda acc, m: acc + weight(m)
        )
        return F.zeroifnull(F.try_divide(F.sum(weight(month) * value), weight_sum))

    def monthly_qty(period: Column) -> Column:
        return sum_or_zero(F.when(month == period, qty))

    def scaled_error(forecast: Column) -> Column:
        return F.try_divide(forecast - monthly_qty(target), F.max("usual_count"))

    history = demand.filter(is_valid & (month <= last_month))
    target = F.col("target")
    targets = list(
        range(max(first_month + 1, last_month - backtest_months + 1), last_month + 1)
    )
    best_trial = (
        history.withColumn("target", F.explode(F.lit(targets).cast("array<int>")))
        .withColumn("smoothing", F.explode(F.lit(list(smoothings))))
        .groupBy(*SERIES_KEYS, "target", "smoothing")
        .agg(
            scaled_error(smoothed_level(qty, F.col("smoothing"), target)).alias(
                "error"
            ),
            scaled_error(monthly_qty(target - 1)).alias("naive_error"),
        )
        .groupBy("smoothing")
        .agg(
            *[
                F.sqrt(F.avg(F.pow(name, 2))).alias(name)
                for name in ("error", "naive_error")
            ]
        )
        .orderBy(F.round("error", 6), "smoothing")
        .first()
    )
    smoothing, error, naive_error = best_trial or (smoothings[0], None, None)

    expected = smoothed_level(qty, F.lit(smoothing), F.lit(last_month + 1))
    expected_square = smoothed_level(qty * qty, F.lit(smoothing), F.lit(last_month + 1))
    stddev = F.sqrt(F.greatest(expected_square - expected * expected, F.lit(0.0)))
    year, month_of_year = divmod(last_month + 1, 12)
    forecast_df = history.groupBy(*SERIES_KEYS).agg(
        F.lit(f"{year:04}-{month_of_year + 1:02}").alias("forecast_month"),
        F.round(expected, 3).alias("forecast_qty"),
        F.round(expected + 2 * stddev, 3).alias("high_qty"),
        monthly_qty(F.lit(last_month)).alias("last_month_qty"),
        F.count("*").alias("active_months"),
    )
    repaired = stats["repaired"] or 0
    future_dated = stats["future_dated"] or 0
    return Forecast(forecast_df, smoothing, error, naive_error, repaired, future_dated)
