"""Maintain activity totals for live sheets from a stream of rows or cell edits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reliefgrid.functions.numbers import (
    THOUSANDS_SEPARATOR_HEADERS,
    parse_cell_count,
    sum_or_zero,
    to_number,
    remove_commas,
)
from reliefgrid.operators import reshape
from reliefgrid.operators.lookup import Lookup
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.sinks.store import BUCKET, Store, upserted
from reliefgrid.sources.scans import build_sheet_grid
from reliefgrid.streaming import runner

_COLUMN_KEY = ("source_id", "col_no")
_CELL_KEY = (*_COLUMN_KEY, "row_no")
_COLUMN_SCHEMA = f"source_id bigint, col_no int, raw_item_name string, {BUCKET} int"
_ROW_TOTAL_SCHEMA = (
    f"{_COLUMN_SCHEMA}, facts bigint, total_count double, last_row_no bigint"
)
_EDIT_TOTAL_SCHEMA = f"{_COLUMN_SCHEMA}, edits bigint, facts bigint, total_count double"
_CELL_SCHEMA = f"source_id bigint, col_no int, row_no bigint, item_count double, edits bigint, {BUCKET} int"


def read_column_totals(store: Store) -> DataFrame:
    """Read the table maintained by ``start_sheet_row_stream``."""
    return store.read("column_totals", _ROW_TOTAL_SCHEMA).drop(BUCKET)


def read_edited_totals(store: Store) -> DataFrame:
    """Read the table maintained by ``start_cell_edit_stream``."""
    return store.read("edited_totals", _EDIT_TOTAL_SCHEMA).drop(BUCKET)


def start_sheet_row_stream(
    sheet_rows: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate each activity column from a stream of rows that may arrive before their header.

    Rows are never buffered. Every column is aggregated from the start, both with and without
    values that contain thousands separators, and the header only selects which totals to emit.
    State is therefore bounded to one row per column, regardless of sheet length.
    """
    grid = build_sheet_grid(sheet_rows, settings)
    headers = reshape.classify_columns(grid, settings).filter(
        F.col("role") == "activity"
    )
    cell, number = F.col("cell"), F.col("number")
    counts = (
        grid.filter(F.col("row_no") > F.col("header_row"))
        .select("source_id", "row_no", F.posexplode("cells").alias("position", "cell"))
        .filter(~cell.isin(*reshape.NO_DELIVERY_MARKERS))
        .withColumns(
            {"col_no": F.col("position") + 1, "number": to_number(remove_commas(cell))}
        )
        .filter(number > 0)
    )

    def aggregate_totals(condition: Column) -> Column:
        return F.struct(
            F.count_if(condition).alias("facts"),
            F.sum(F.when(condition, number)).alias("total_count"),
            F.max(F.when(condition, F.col("row_no"))).alias("last_row_no"),
        )

    header = F.max("header")
    allows_commas = header.isin(*THOUSANDS_SEPARATOR_HEADERS) | F.lit(
        settings.strip_thousands
    )
    totals = F.when(allows_commas, aggregate_totals(number > 0)).otherwise(
        aggregate_totals(~cell.contains(","))
    )
    column_totals = (
        counts.unionByName(headers, allowMissingColumns=True)
        .groupBy(*_COLUMN_KEY)
        .agg(header.alias("raw_item_name"), totals.alias("totals"))
        .select(*_COLUMN_KEY, "raw_item_name", "totals.*")
        .filter(F.col("raw_item_name").isNotNull() & (F.col("facts") > 0))
    )
    return runner.start_upsert_stream(
        column_totals, store, "column_totals", _ROW_TOTAL_SCHEMA, _COLUMN_KEY, interval
    )


def start_cell_edit_stream(
    edits: DataFrame,
    sheet_rows: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of cell edits to stored sheets and recompute the totals of edited columns.

    The first run stores the sheets' activity columns and counts, bucketed by column. After
    that, each micro-batch reads and writes only the buckets of the columns that it edits.
    """
    store.resume()
    if not store.is_done("sheets"):
        grid = build_sheet_grid(sheet_rows, settings)
        activities = reshape.classify_columns(grid, settings).filter(
            F.col("role") == "activity"
        )
        zero_edits = F.lit(0).cast("bigint").alias("edits")
        tables = {
            "columns": activities.select(
                *_COLUMN_KEY, F.col("header").alias("raw_item_name")
            ),
            "cells": reshape.extract_facts(grid, settings).select(
                *_CELL_KEY, "item_count", zero_edits
            ),
        }
        bucketed_tables = {
            name: store.bucketed(df, _COLUMN_KEY) for name, df in tables.items()
        }
        store.commit("sheets", overwrite=bucketed_tables)

    def apply_edits(batch: DataFrame, label: str) -> None:
        item_count = parse_cell_count(
            F.col("text"), F.col("raw_item_name"), settings.strip_thousands
        )
        edited_cells, buckets = store.touched(batch, _COLUMN_KEY)
        columns = store.read("columns", _COLUMN_SCHEMA, buckets).drop(BUCKET)
        edited_columns = Lookup.build(
            columns.join(edited_cells, list(_COLUMN_KEY), "semi"), *_COLUMN_KEY
        )
        cell_updates = edited_columns.join(edited_cells, "inner").withColumn(
            "item_count", item_count
        )
        cells = upserted(
            store.read("cells", _CELL_SCHEMA, buckets), cell_updates, _CELL_KEY
        )
        positive_count = F.when(F.col("item_count") > 0, F.col("item_count"))
        updated_totals = (
            edited_columns.join(cells, "inner")
            .groupBy(*_COLUMN_KEY, "raw_item_name", BUCKET)
            .agg(
                F.sum("edits").alias("edits"),
                F.count(positive_count).alias("facts"),
                sum_or_zero(positive_count).alias("total_count"),
            )
        )
        existing_totals = store.read("edited_totals", _EDIT_TOTAL_SCHEMA, buckets)
        totals = upserted(existing_totals, updated_totals, _COLUMN_KEY)
        store.commit(label, overwrite={"cells": cells, "edited_totals": totals})

    latest_text = F.max_by("new_text", F.struct("edited_at", "edit_id"))
    changed_cells = (
        edits.filter(F.col("row_no") > settings.header_row)
        .dropDuplicates(["edit_id"])
        .groupBy(*_CELL_KEY)
        .agg(latest_text.alias("text"), F.count("*").alias("edits"))
    )
    return runner.start(changed_cells, store, apply_edits, interval)
