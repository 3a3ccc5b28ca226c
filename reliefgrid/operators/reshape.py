"""Unpivot cell grids with differing column layouts into a single long-format fact table.

A *grid* has one row per sheet row: ``source_id``, ``file_name``, ``header_row``, ``row_no`` and
``cells``. Layouts are stored as data rather than as schemas, so the query plan is the same
regardless of the number of sheets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.functions.headers import ACTIVITY, STATIC, describe_columns
from reliefgrid.functions.numbers import parse_cell_count
from reliefgrid.functions.reuse import built_once
from reliefgrid.functions.text import missing_to_null
from reliefgrid.operators.lookup import Lookup
from reliefgrid.settings import DEFAULT_SETTINGS, STATIC_COLUMNS, Settings
from reliefgrid.workspace import repartition_across_cores

# The vast majority of activity cells hold one of these values, so they are filtered before parsing.
NO_DELIVERY_MARKERS = ("", "0", "-")


def detect_sheet_layouts(
    grid_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per source that has a header row, with its column metadata in ``columns``."""
    headers_df = grid_df.filter("row_no = header_row")
    return headers_df.select(
        "source_id", describe_columns("cells", settings).alias("columns")
    )


def classify_columns(
    grid_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per header cell, distinguishing static and activity columns despite typos."""
    headers_df = grid_df.filter("row_no = header_row")
    return headers_df.select("source_id", F.inline(describe_columns("cells", settings)))


def apply_headers(
    grid_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the static fields to each data row, and the ``activities`` aligned with its ``cells``.

    Sources without a header row are dropped. The layouts are broadcast if they are small enough;
    otherwise a salted join spreads the rows of any disproportionately large sheet across tasks.
    """
    headers_df = grid_df.filter("row_no = header_row").select(
        "source_id", F.col("cells").alias("header")
    )
    # Headers are small but CPU-intensive to process, so Spark would create too few partitions.
    num_partitions = grid_df.sparkSession.sparkContext.defaultParallelism
    headers_df = headers_df.repartition(num_partitions, "source_id").dropDuplicates(
        ["source_id"]
    )
    layout_lookup = Lookup.build(_with_layout(headers_df, settings), "source_id")
    return _select_line_columns(
        layout_lookup.join(
            repartition_across_cores(grid_df.filter("row_no > header_row")), "inner"
        ),
        settings,
    )


def apply_embedded_headers(
    blocks_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like ``apply_headers`` but without a join, for blocks of ``rows`` that include their header."""
    exploded_df = _with_layout(blocks_df, settings).select("*", F.inline("rows"))
    return _select_line_columns(exploded_df.filter("row_no > header_row"), settings)


def _with_layout(df: DataFrame, settings: Settings) -> DataFrame:
    described_df = df.withColumn("columns", describe_columns("header", settings))
    return described_df.select(*df.drop("header").columns, *_column_positions(settings))


def _select_line_columns(df: DataFrame, settings: Settings) -> DataFrame:
    return df.select(
        "source_id", "row_no", *_static_fields(settings), "cells", "activities"
    )


@built_once
def _column_positions(settings: Settings) -> tuple[Column, ...]:
    """Derive the activity at each position and each static field's position from ``columns``."""
    activities = F.transform(
        "columns", lambda c: F.when(c["role"] == ACTIVITY, c["header"])
    )
    static_names = F.transform(
        "columns", lambda c: F.when(c["role"] == STATIC, c["static_name"])
    )
    return (
        # Keep this non-nullable, or Spark infers a filter that evaluates describe_columns again.
        F.coalesce(activities, F.array()).alias("activities"),
        *[
            F.array_position(static_names, header).cast("int").alias(f"{field}_col_no")
            for field, header in settings.static_columns.items()
        ],
    )


@built_once
def _static_fields(settings: Settings) -> tuple[Column, ...]:
    field_exprs = {"file_name": F.coalesce("file_name", F.lit("Unknown"))}
    field_exprs |= dict.fromkeys(STATIC_COLUMNS, F.lit(None).cast("string"))
    for field in settings.static_columns:
        field_exprs[field] = missing_to_null(
            F.get("cells", F.col(f"{field}_col_no") - 1)
        )
    return tuple(expr.alias(field) for field, expr in field_exprs.items())


def unpivot_activity_cells(
    lines_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot the output of ``apply_headers`` into one row per populated activity cell.

    Adds ``col_no``, ``raw_item_name``, ``cell_text`` and ``item_count``, which is null if the
    text is not numeric.
    """
    position = F.col("position")
    cell_text = F.col("cell_text")
    header = F.get("activities", position)
    return (
        lines_df.select("*", F.posexplode("cells").alias("position", "cell_text"))
        .filter(~cell_text.isin(*NO_DELIVERY_MARKERS) & header.isNotNull())
        .withColumns(
            {
                "col_no": position + 1,
                "raw_item_name": header,
                "item_count": parse_cell_count(
                    cell_text, header, settings.strip_thousands
                ),
            }
        )
        .drop("position", "cells", "activities")
    )


def unpivot_facts(
    lines_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot the output of ``apply_headers`` into *facts*: activity cells with a positive count."""
    return unpivot_activity_cells(lines_df, settings).filter(F.col("item_count") > 0)


def extract_facts(
    grid_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the facts from a grid, each with its row's static fields and its cell coordinates."""
    return unpivot_facts(apply_headers(grid_df, settings), settings)
