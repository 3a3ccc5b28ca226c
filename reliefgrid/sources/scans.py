"""Read hosted sheets and workbooks into a common grid schema, with a status for each source.

An unreadable source gets an error status and message instead of failing the job.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.sources import csv_text, xlsx
from reliefgrid.sources.files import get_content_column, read_file_content
from reliefgrid.workspace import materialize, repartition_across_cores

CORRUPT = "corrupt"
SHEET_MISSING = "sheet_missing"
TOO_SHORT = "too_short"

# A tab is decoded into row blocks that each include the header. A record without rows holds its status.
_CELLS_TYPE = pa.list_(pa.string())
_DECODED_SCHEMA = pa.schema(
    [
        ("source_id", pa.int64()),
        ("file_name", pa.string()),
        ("header_row", pa.int32()),
        ("header", _CELLS_TYPE),
        ("rows", pa.list_(pa.struct([("row_no", pa.int64()), ("cells", _CELLS_TYPE)]))),
        ("data_rows", pa.int64()),
        ("error", pa.string()),
        ("message", pa.string()),
    ]
)
_ROWS_PER_BLOCK = 512
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class Scan:
    """The result of reading the report tabs from sources of one kind.

    Attributes:
        kind: 'sheet' or 'workbook'.
        grid: ``source_id``, ``file_name``, ``header_row``, ``row_no`` and ``cells`` of each row.
        sources: ``source_id``, ``file_name`` and ``data_rows`` of each source, plus ``error``
            and ``message`` for sources with no usable tab.
        blocks: The grid rows in blocks that each include the ``header``, if the reader provides it.
    """

    kind: str
    grid: DataFrame
    sources: DataFrame
    blocks: DataFrame | None = None

    def write_errors(self, path: str) -> None:
        """Write the sources without a usable tab to a new Parquet table."""
        self.sources.where(F.col("error").isNotNull()).drop("data_rows").write.parquet(
            path
        )


def _with_tab_settings(df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``wanted_tab`` and ``header_row`` from the settings, unless the columns already exist."""
    defaults = {"wanted_tab": settings.sheet_name, "header_row": settings.header_row}
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in df.columns
        }
    )


def build_sheet_grid(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter hosted sheet rows to the report tabs and select the grid columns."""
    return (
        _with_tab_settings(sheet_rows, settings)
        .where(F.col("sheet_name") == F.col("wanted_tab"))
        .select("source_id", "file_name", "header_row", "row_no", "cells")
    )


def scan_sheets(sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> Scan:
    """Scan hosted sheets, given as ``source_id, file_name, sheet_name, row_no, cells``."""
    is_report_tab = F.col("sheet_name") == F.col("wanted_tab")
    row_offset = F.when(is_report_tab, F.col("row_no") - F.col("header_row"))
    tab_missing = ~F.bool_or(is_report_tab)
    header_missing = ~F.bool_or(row_offset == 0)
    sources = (
        _with_tab_settings(sheet_rows, settings)
        .groupBy("source_id", "wanted_tab", "header_row")
        .agg(
            F.min("file_name").alias("file_name"),
            F.when(~header_missing, F.max(row_offset)).alias("data_rows"),
            F.when(tab_missing, SHEET_MISSING)
            .when(header_missing, TOO_SHORT)
            .alias("error"),
            F.when(tab_missing, F.format_string("No tab is named '%s'.", "wanted_tab"))
            .when(
                header_missing,
                F.format_string("The tab has no row %d for headers.", "header_row"),
            )
            .alias("message"),
        )
        .drop("wanted_tab", "header_row")
    )
    return Scan("sheet", build_sheet_grid(sheet_rows, settings), sources)


def scan_workbooks(files: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> Scan:
    """Scan workbooks, given as ``source_id``, ``file_name`` and ``file_bytes`` or ``path``.

    Paths are repartitioned evenly and then opened by the task that decodes them. A file may have
    several read specs in ``readings`` (``wanted_tab``, ``header_row``, ``source_id``). Each spec
    becomes a source, but each tab is decoded only once.
    """
    spark = files.sparkSession
    content_column = get_content_column(files)
    if "readings" not in files.columns:
        read_spec = F.struct("wanted_tab", "header_row", "source_id")
        files = _with_tab_settings(files, settings).withColumn(
            "readings", F.array(read_spec)
        )
    input_df = files.select("file_name", "readings", content_column)
    if content_column == "path":
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        input_df = input_df.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism), "path"
        )
    else:
        input_df = repartition_across_cores(input_df)
    decode = partial(_decode_workbooks, accept_csv=settings.accept_csv)
    decoded = materialize(
        input_df.mapInArrow(decode, from_arrow_schema(_DECODED_SCHEMA))
    )
    tab_columns = ("source_id", "file_name", "header_row")
    blocks = decoded.where(F.col("rows").isNotNull()).select(
        *tab_columns, "header", "rows"
    )
    return Scan(
        kind="workbook",
        grid=blocks.select(*tab_columns, F.inline("rows")),
        sources=decoded.where(F.col("header").isNull()).drop(
            "header_row", "header", "rows"
        ),
        blocks=blocks,
    )


def explode_non_empty_cells(grid: DataFrame) -> DataFrame:
    """Explode a grid into one row per non-empty cell, with a 1-based ``col_no``."""
    cells = grid.select(
        "source_id", "row_no", F.posexplode("cells").alias("col_no", "cell_text")
    )
    return cells.where(F.col("cell_text") != "").withColumn(
        "col_no", F.col("col_no") + 1
    )


def _decode_workbooks(
    batches: Iterator[pa.RecordBatch], accept_csv: bool
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for index in range(batch.num_rows):
            file = batch.slice(index, 1).to_pylist()[0]
            for record in _decode_workbook(file, accept_csv):
                buffer.append(record | {"file_name": file["file_name"]})
                buffered_rows += 1 + len(record.get("rows", ()))
                if buffered_rows >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)
                    buffer, buffered_rows = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)


def _decode_workbook(file: dict, accept_csv: bool) -> Iterator[dict]:
    by_tab = itemgetter("wanted_tab")
    for tab, read_specs in groupby(sorted(file["readings"], key=by_tab), by_tab):
        try:
            rows = _read_tab(read_file_content(file), tab, accept_csv)
        except (OSError, xlsx.CorruptWorkbookError, xlsx.MissingTabError) as error:
            status = (
                SHEET_MISSING if isinstance(error, xlsx.MissingTabError) else CORRUPT
            )
            yield from (
                spec | {"error": status, "message": str(error)} for spec in read_specs
            )
            continue
        for spec in read_specs:
            yield from (
                spec | record for record in _chunk_rows(rows, spec["header_row"])
            )


def _read_tab(content: bytes | None, tab: str, accept_csv: bool) -> dict[int, list]:
    try:
        return xlsx.read_tab(content, tab)
    except xlsx.CorruptWorkbookError:
        if not accept_csv or (rows := csv_text.read_rows(content)) is None:
            raise
        return rows


def _chunk_rows(rows: dict[int, list], header_row: int) -> Iterator[dict]:
    data_row_count = max(rows, default=0) - header_row
    if data_row_count < 0:
        yield {
            "error": TOO_SHORT,
            "message": f"The tab has no row {header_row} for headers.",
        }
    else:
        yield {"data_rows": data_row_count}
    # Pad the header: files omit blank header cells, but the counts below them are still deliveries.
    header = rows.get(header_row, [])
    header = header + [None] * (max(map(len, rows.values()), default=0) - len(header))
    numbered_rows = list(rows.items())
    for start in range(0, len(numbered_rows), _ROWS_PER_BLOCK):
        yield {"header": header, "rows": numbered_rows[start : start + _ROWS_PER_BLOCK]}
