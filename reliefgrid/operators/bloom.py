"""A Bloom filter stored as a table, so its size is not limited by a single machine's memory.

Each key sets a few bits in one 64-bit word (a blocked Bloom filter; Putze et al., 2007). Building
the filter takes one aggregation, and probing it takes one equi-join.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Together these give a false positive rate of about 1%, at under 3 bytes per key.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """A persisted filter for approximate set membership, with no false negatives."""

    words: DataFrame
    word_count: int

    @classmethod
    def write(cls, rows: DataFrame, key: str, path: str) -> "BloomFilter":
        """Build a filter from the ``key`` column and write it to a new Parquet table."""
        word_count = max(math.ceil(rows.count() / _KEYS_PER_WORD), 1)
        words_df = rows.groupBy(_word_index(key, word_count).alias("word_no")).agg(
            F.bit_or(_bit_mask(key)).alias("bits"),
            F.lit(word_count).cast("bigint").alias("word_count"),
        )
        words_df.sortWithinPartitions("word_no").write.parquet(path)
        return cls.read(rows.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "BloomFilter":
        """Load a previously written filter."""
        words_df = spark.read.schema(
            "word_no bigint, bits bigint, word_count bigint"
        ).parquet(path)
        first_row = words_df.select("word_count").first()
        return cls(words_df.drop("word_count"), first_row[0] if first_row else 1)

    def screen(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean column that is false only if ``key`` is definitely not in the set."""
        mask = _bit_mask(key)
        return (
            rows.withColumn("word_no", _word_index(key, self.word_count))
            .join(self.words, "word_no", "left")
            .withColumn(output_col, F.col("bits").bitwiseAND(mask).eqNullSafe(mask))
            .drop("word_no", "bits")
        )


def _word_index(key: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(word_count))


def _bit_mask(key: str) -> Column:
    key_hash = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [F.call_function("shiftleft", one, position) for position in positions]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
