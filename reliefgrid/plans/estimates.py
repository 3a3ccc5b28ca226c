"""Approximate queries using fixed-size sketches, for when exact ones would shuffle too much."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions.dates import year_month
from reliefgrid.functions.text import strip_lower
from reliefgrid.operators.bloom import BloomFilter


def estimate_villages_reached(lake: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the distinct villages reached by each sector, per month and across 'all' months.

    The overall estimate merges the monthly HyperLogLog sketches, so the lake is scanned once. The
    standard error is about 1.04 / sqrt(2 ** precision).
    """
    village_name = strip_lower("barangay")
    village_key = F.xxhash64("mun_code", F.length("mun_code"), village_name)
    return (
        lake.dropna(subset=["start_date", "sector_cluster", "mun_code"])
        .filter(village_name != "")
        .groupBy("sector_cluster", year_month(F.col("start_date")).alias("month"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(village_key, precision).alias("sketch"),
        )
        .withColumn("activity_month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("sector_cluster", "activity_month")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("villages"),
        )
    )


def estimate_count_quantiles(lake: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return approximate quantiles and the maximum of each item's count, as plausibility limits."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "item_count", list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return lake.groupBy("materials_service", "unit").agg(
        F.count("*").alias("records"),
        F.max("item_count").alias("max_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def find_frequent_uncoded_places(
    lake: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find place spellings that make up at least ``min_share`` of rows with no municipality code.

    Counts are accurate to within ``error`` times the number of such rows. There are no false
    negatives, but a spelling less than ``2 * error`` below the threshold may also be returned.
    """
    spelling = F.to_json(F.struct("province", "municipality_city"))
    # The sketch's error is below 3.5 * rows / num_counters.
    num_counters = math.ceil(3.5 / error)
    max_results = math.ceil(1 / (min_share - 2 * error))
    top_k = F.call_function(
        "approx_top_k", spelling, F.lit(max_results), F.lit(num_counters)
    )
    return (
        lake.filter(F.col("mun_code").isNull())
        .agg(F.count("*").alias("uncoded"), top_k.alias("heaviest"))
        .select("uncoded", F.inline("heaviest").alias("spelling", "records"))
        .filter(F.col("records") >= (min_share - error) * F.col("uncoded"))
        .withColumn(
            "spelling",
            F.from_json("spelling", "province string, municipality_city string"),
        )
        .select("spelling.*", "records")
    )


def screen_hashes(records: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Count prepared records per hash and flag the hashes that may already exist in the lake."""
    hash_counts = records.groupBy("record_hash").agg(F.count("*").alias("batch_rows"))
    return bloom_filter.screen(hash_counts, "record_hash", "maybe_known")
