"""Broadcast and salted joins that handle lookup tables of any size and skewed join keys."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.workspace import materialize_with_aggregates

# Spark session config keys and their defaults.
BROADCAST_LIMIT_CONF = ("spark.reliefgrid.broadcastLimitBytes", str(64 * 1024 * 1024))
ROWS_PER_SALT_CONF = ("spark.reliefgrid.rowsPerSalt", "500000")

_MAX_HOT_KEYS = 2048
_MAX_SALTS = 16384
_BYTES_PER_FIELD = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def unique_column_name(df: DataFrame, col_name: str) -> str:
    """Append underscores to ``col_name`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while col_name in existing_names:
        col_name += "_"
    return col_name


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join ``df`` to ``lookup_df`` (inner, left, semi or anti), salting hot keys.

    The salt is a hash of the row's values and its input partition ID. It is therefore stable
    across task retries, and spreads a hot key even if all its rows are in one input partition.
    """
    hinted_df = lookup_df.hint("merge")
    salt_counts = _estimate_salt_counts(df, keys)
    if not salt_counts:
        return join_null_safe(df, hinted_df, keys, how)
    key_hash = _key_hash(keys)
    salt_col = unique_column_name(df, "_salt")
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    salt_count = F.when(
        key_hash.isin(*salt_counts), salt_count_map[key_hash]
    ).otherwise(1)
    hashable_cols = [
        df["`" + name.replace("`", "``") + "`"]
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), salt_count).cast(
        "int"
    )
    salted_df = df.withColumn(salt_col, F.when(salt_count > 1, salt).otherwise(0))
    replicated_df = hinted_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, salt_col], how).drop(
        salt_col
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])


def _estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Estimate the number of salts for each hot key's hash using a fixed-size top-k sketch."""
    rows_per_salt = int(df.sparkSession.conf.get(*ROWS_PER_SALT_CONF))
    top_k_expr = f"approx_top_k(key, {_MAX_HOT_KEYS}, {4 * _MAX_HOT_KEYS})"
    top_keys = df.select(_key_hash(keys).alias("key")).selectExpr(top_k_expr).first()[0]
    return {
        key: min(math.ceil(count / rows_per_salt), _MAX_SALTS)
        for key, count in top_keys
        if count > rows_per_salt
    }


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with its join keys and estimated size."""

    table: DataFrame
    keys: tuple[str, ...]
    size_in_bytes: int

    @classmethod
    def build(cls, df: DataFrame, *keys: str) -> "Lookup":
        """Materialize ``df``, estimating its uncompressed size in the same pass."""
        row_size_expr = " + ".join(
            f"nvl(octet_length(string(`{name}`)), 0L) + {_BYTES_PER_FIELD}"
            for name in df.columns
        )
        table, metrics = materialize_with_aggregates(
            df, size=F.sum(F.expr(row_size_expr))
        )
        return cls(table, keys, metrics["size"] or 0)

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return self.size_in_bytes <= int(
            self.table.sparkSession.conf.get(*BROADCAST_LIMIT_CONF)
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table (inner, left, semi or anti) using null-safe equality.

        A table within the broadcast limit is broadcast to avoid shuffling ``df``. A larger one
        uses a salted join, which spreads the rows of hot keys across many tasks.
        """
        if self.is_broadcast:
            return join_null_safe(df, F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def two_sided_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides. Null keys never match.

    For each hot key, the ``right`` rows are hashed into slices and the ``left`` rows are
    replicated to every slice, so the slices can be joined in parallel. ``right`` is read twice,
    so it should be materialized.
    """
    rows_per_slice = math.isqrt(int(left.sparkSession.conf.get(*ROWS_PER_SALT_CONF)))
    slice_counts_df = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_slice).alias("_slices")
    )
    hot_key_lookup = Lookup.build(slice_counts_df.filter("_slices > 1"), *keys)
    num_slices = F.coalesce("_slices", F.lit(1))
    sliced_df = hot_key_lookup.join(right).withColumn(
        "_slice", F.pmod(F.xxhash64(*right.columns), num_slices)
    )
    replicated_df = hot_key_lookup.join(left).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    # Pin the partition count, since Spark would size partitions by join input rather than output.
    num_partitions, keys = int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ), [*keys, "_slice"]
    replicated_df, sliced_df = (
        df.drop("_slices").repartition(num_partitions, *keys)
        for df in (replicated_df, sliced_df)
    )
    return replicated_df.join(sliced_df.hint("merge"), keys).drop("_slice")
