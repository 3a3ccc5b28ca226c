"""Tests for lake writes: the stored data, and safe retries after an interruption."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reliefgrid.operators.uploads import prepare_records
from reliefgrid.plans import lake_repairs
from reliefgrid.queries.inputs import lake_from_tables
from reliefgrid.queries.sql import render_statement
from reliefgrid.schemas import LAKE_SCHEMA
from reliefgrid.sources.tables import Tables
from tests.brute_force.steps import select_columns, load_reference_dataset
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_sql,
)


def make_upload(spark, hashes: str, day: int):
    """Build an upload with one row per letter (a-d map to January-April); remarks hold the upload day."""
    common_fields = {
        "upload_timestamp": datetime(2025, 1, day),
        "batch_id": 1,
        "remarks": str(day),
    }
    start_dates = {
        letter: datetime(2024, "abcd".index(letter.lower()) + 1, 1) for letter in hashes
    }
    rows = [
        common_fields | {"record_hash": letter, "start_date": start_dates[letter]}
        for letter in hashes
    ]
    return spark.createDataFrame(rows, f"{LAKE_SCHEMA}, batch_id bigint")


@pytest.fixture
def tables(spark, odd_folder) -> Tables:
    return Tables(spark, odd_folder)


def test_manual_beneficiaries_update_only_beneficiaries_and_cost(tables, tmp_path):
    lake = lake_from_tables(tables, str(tmp_path))
    updated_cols = ("beneficiaries", "total_cost")
    updated_df = lake_repairs.apply_manual_beneficiaries(lake, tables["record_reviews"])
    before_df = tables["lake_records"]
    after_df = lake.read()
    assert_same_rows(after_df.drop(*updated_cols), before_df.drop(*updated_cols))
    reverted_df = updated_df.withColumns(
        {"beneficiaries": F.lit(None), "total_cost": F.col("old_total_cost")}
    )
    assert_same_rows(
        after_df.union(reverted_df.select(after_df.columns)),
        before_df.union(updated_df.select(after_df.columns)),
    )


def test_backfill_writes_codes_only_when_province_matches(tables, tmp_path):
    lake = lake_from_tables(tables, str(tmp_path))
    reference = load_reference_dataset(tables.folder)
    lake_repairs.backfill_codes(lake, tables["admin_areas"])
    expected_rows = []
    for row in reference.read("lake_records"):
        codes = reference.gazetteer.codes(row["province"], row["municipality_city"])
        expected_rows.append(
            row | codes if row["mun_code"] is None and codes["prov_code"] else row
        )
    assert_same_rows(lake.read(), expected_rows)


def test_deduplicated_and_removed_rows_union_to_original_lake(tables, tmp_path):
    records_df = tables["lake_records"]
    deduplicated_df, removed_df = lake_repairs.split_duplicates(
        records_df.repartition(7), f"{tmp_path}/copies"
    )
    assert_same_rows(deduplicated_df.drop("removed").union(removed_df), records_df)
    expected_rows = run_duckdb_sql(
        render_statement("dedupe_lake_records"), tables.folder
    )
    assert_same_rows(
        select_columns(collect_rows(deduplicated_df), " ".join(expected_rows[0])),
        expected_rows,
    )
