"""Tests that sketch estimates stay within their error bounds of the exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reliefgrid.operators.bloom import BloomFilter
from reliefgrid.plans import estimates
from reliefgrid.queries import dashboards
from tests.brute_force.steps import group_rows, load_reference_dataset
from tests.brute_force.values import record_hash


def test_villages_reached(spark, folder):
    required_cols = ("start_date", "sector_cluster", "mun_code", "barangay")
    visits = [
        (
            row["sector_cluster"],
            month,
            (row["mun_code"], row["barangay"].strip().lower()),
        )
        for row in load_reference_dataset(folder).read("lake_records")
        if None not in map(row.get, required_cols) and row["barangay"].strip()
        for month in (f"{row['start_date']:%Y-%m}", "all")
    ]
    exact = group_rows(visits, lambda visit: visit[:2])
    estimated = dashboards.approx_villages_reached(spark, folder).collect()
    assert len(estimated) == len(exact)
    for sector, month, record_count, village_count in estimated:
        assert record_count == len(exact[sector, month])
        assert village_count == pytest.approx(
            len(set(exact[sector, month])), rel=0.05, abs=2
        )


def test_village_estimate_is_accurate_at_high_cardinality(spark):
    lake_df = spark.range(400_000).selectExpr(
        "timestampadd(MONTH, id % 3, timestamp_ntz '2025-01-01') AS start_date",
        "'Food' AS sector_cluster",
        "string(id % 1000) AS mun_code",
        "string(id % 100000 div 1000) AS barangay",
    )
    village_counts = [
        row.villages for row in estimates.estimate_villages_reached(lake_df).collect()
    ]
    assert village_counts == pytest.approx([100_000] * 4, rel=0.05)


def test_count_quantiles(spark, folder):
    records_by_item = group_rows(
        load_reference_dataset(folder).read("lake_records"), "materials_service unit"
    )
    estimated = dashboards.approx_count_quantiles(spark, folder).collect()
    assert len(estimated) == len(records_by_item)
    for row in estimated:
        counts = sorted(record["item_count"] for record in records_by_item[row[:2]])
        assert (row.records, row.max_count) == (len(counts), counts[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.01) * len(counts)), 1)
            assert (
                value
                in counts[min_rank - 1 : math.ceil((quantile + 0.01) * len(counts))]
            )


def assert_finds_frequent_items(estimated: list, exact: Counter) -> None:
    estimated_counts = {row[:2]: row.records for row in estimated}
    total_rows = exact.total()
    assert {
        key for key, count in exact.items() if count >= 0.005 * total_rows
    } <= estimated_counts.keys()
    for place, count in estimated_counts.items():
        assert exact[place] >= 0.004 * total_rows
        assert abs(count - exact[place]) <= 0.001 * total_rows


def test_frequent_uncoded_places(spark, folder):
    uncoded = [
        row
        for row in load_reference_dataset(folder).read("lake_records")
        if row["mun_code"] is None
    ]
    exact = Counter((row["province"], row["municipality_city"]) for row in uncoded)
    assert_finds_frequent_items(
        dashboards.approx_frequent_uncoded_places(spark, folder).collect(), exact
    )


def test_finds_frequent_places_in_long_tailed_distribution(spark):
    lake_df = spark.range(300_000).selectExpr(
        "string(if(id % 3 = 0, -int(sqrt(id div 3 % 2500)), id)) AS province",
        "string(NULL) AS municipality_city",
        "string(NULL) AS mun_code",
    )
    exact = Counter((name, None) for name in lake_df.toArrow()["province"].to_pylist())
    assert_finds_frequent_items(
        estimates.find_frequent_uncoded_places(lake_df).collect(), exact
    )


def test_known_hash_screen_has_no_false_negatives(spark, folder):
    reference = load_reference_dataset(folder)
    known_hashes = {row["record_hash"] for row in reference.read("lake_records")}
    batch_counts = Counter(map(record_hash, reference.read("report_batches")))
    screened = dashboards.approx_known_hash_screen(spark, folder).collect()
    assert {row.record_hash: row.batch_rows for row in screened} == batch_counts
    flagged_hashes = {row.record_hash for row in screened if row.maybe_known}
    assert known_hashes & batch_counts.keys() <= flagged_hashes
    assert (
        len(flagged_hashes - known_hashes)
        <= 0.02 * len(batch_counts.keys() - known_hashes) + 5
    )


def test_persisted_bloom_filter_is_compact_with_low_false_positive_rate(
    spark, tmp_path
):
    keys_df = spark.range(1_000_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    BloomFilter.write(keys_df.filter("id < 500000"), "key", f"{tmp_path}/summary")
    assert (
        sum(path.stat().st_size for path in (tmp_path / "summary").iterdir())
        < 4 * 500_000
    )
    screened_df = BloomFilter.read(spark, f"{tmp_path}/summary").screen(
        keys_df, "key", "maybe"
    )
    positive_rates = dict(
        screened_df.groupBy(F.col("id") < 500_000)
        .agg(F.expr("avg(int(maybe))"))
        .collect()
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.02
