"""Distributed ranks, lags and medians that never sort a whole table or group in a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefgrid.operators.lookup import Lookup, join_null_safe
from reliefgrid.workspace import materialize, materialize_bucketed

_RANKS_PER_PAGE = 25_000
_PAGES_PER_BUCKET = 8


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of an integer ``weight``, ordered by ``order_by``.

    Rows are range-partitioned and summed within each partition. Only one total per partition is
    collected to the driver, to compute each partition's starting offset.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals_by_partition = dict(
        partitioned_df.groupBy("_range").agg(F.sum(weight)).collect()
    )
    ordered_totals = [
        totals_by_partition.get(index, 0)
        for index in range(max(totals_by_partition, default=0))
    ]
    offsets = list(accumulate(ordered_totals, initial=0))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.get(F.lit(offsets), "_range") + F.sum(weight).over(running_window)
    return partitioned_df.withColumn(output_col, running_total).drop("_range")


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` should order the rows without ties."""
    return with_running_total(df, order_by, F.lit(1), output_col)


def join_by_rank(left: DataFrame, right: DataFrame, rank_col: str) -> DataFrame:
    """Inner join two materialized DataFrames on ``rank_col``, a row number present in both.

    Pages of consecutive ranks from both sides are co-located in one bucketed table, which takes
    far less space than rows scattered by a shuffle.
    """
    right_cols = [name for name in right.columns if name != rank_col]
    right_struct_df = right.select(
        rank_col, F.struct(rank_col, *right_cols).alias("_partner")
    )
    paged_df = left.unionByName(right_struct_df, allowMissingColumns=True).withColumn(
        "_page", F.floor(F.col(rank_col) / _RANKS_PER_PAGE)
    )
    min_buckets = math.ceil(left.count() / (_RANKS_PER_PAGE * _PAGES_PER_BUCKET))
    num_buckets = max(min_buckets, left.sparkSession.sparkContext.defaultParallelism)
    is_left = F.col("_partner").isNull()
    next_row = F.col("_following")
    page_window = Window.partitionBy("_page").orderBy(rank_col, ~is_left)
    return (
        materialize_bucketed(paged_df, "_page", num_buckets)
        .withColumn("_following", F.lead("_partner").over(page_window))
        .filter(is_left & (next_row[rank_col] == F.col(rank_col)))
        .select(
            rank_col,
            *left.drop(rank_col).columns,
            *[next_row[name].alias(name) for name in right_cols],
        )
    )


def with_previous_value(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the lagged value within each group as ``previous_<value_col>``.

    The first row of each group has no previous value and is dropped.
    """
    ranked_df = with_rank(df, [*group_by, *order_by], "_rank")
    lagged_df = ranked_df.select(
        *group_by,
        (F.col("_rank") + 1).alias("_rank"),
        F.col(value_col).alias(f"previous_{value_col}"),
    )
    return join_null_safe(ranked_df, lagged_df, [*group_by, "_rank"]).drop("_rank")


def exact_medians(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median`` and value count (``values``), ignoring nulls."""
    value = F.col(value_col)
    frequency = F.col("_copies")
    cumulative_count = F.col("_reached")
    non_null_df = df.filter(value.isNotNull())
    histogram_df = non_null_df.groupBy(*group_by, value_col).agg(
        F.count("*").alias("_copies")
    )
    cumulative_df = with_running_total(
        histogram_df, [*group_by, value_col], frequency, "_reached"
    )
    group_stats_df = cumulative_df.groupBy(*group_by).agg(
        F.min(cumulative_count - frequency).alias("_before"),
        F.sum(frequency).alias("values"),
    )
    doubled_rank = 2 * (cumulative_count - F.col("_before"))
    lower_median = F.min(F.when(doubled_rank >= F.col("values"), value))
    upper_median = F.min(F.when(doubled_rank > F.col("values"), value))
    return (
        Lookup.build(group_stats_df, *group_by)
        .join(cumulative_df, "inner")
        .groupBy(*group_by, "values")
        .agg((lower_median / 2 + upper_median / 2).alias("median"))
    )
