"""Read and write spreadsheet-compatible CSV reports for partners (RFC 4180, UTF-8, header row)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgrid.functions.reuse import built_once
from reliefgrid.operators.lookup import Lookup
from reliefgrid.operators.ordering import with_running_total
from reliefgrid.schemas import ReportColumn, ReportFormat
from reliefgrid.workspace import SMALL_FILE_OPTIONS, materialize

# Spark's defaults would trim whitespace and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spreadsheet applications are limited to just over a million rows.
_ROWS_PER_PART = 1_000_000


def write_csv(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> None:
    """Write CSV part files to a new folder, each with a header row. Nulls become empty fields."""
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_PART
    )
    writer.partitionBy(*split_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV that may contain multiline fields. Without a schema, all columns are strings."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path, schema
    )


def build_report_name(run_time: datetime) -> str:
    """Return the published file name of a run's report, without the extension."""
    return f"DSR_Consolidated_{run_time:%Y%m%d_%H%M%S}"


@built_once
def _format_csv_column(column: ReportColumn) -> Column:
    """Format a column under its header, with no 'T' in timestamps or exponent in large numbers."""
    value = F.col(column.name)
    text = value.cast("string")
    if column.type == "double":
        decimal_text = value.try_cast("decimal(38,10)").cast("string")
        large_value_text = F.when(
            F.abs(value) >= 1e7,
            F.regexp_replace(decimal_text, r"(?<=[0-9])0{1,9}$", ""),
        )
        text = F.coalesce(large_value_text, text)
    return text.alias(column.heading)


def write_report(
    report: DataFrame,
    report_format: ReportFormat,
    path: str,
    split_by: Sequence[str] = (),
) -> None:
    """Write the report format's columns under their CSV headers, partitioned by ``split_by``."""
    write_csv(
        report.select(*map(_format_csv_column, report_format.columns), *split_by),
        path,
        split_by,
    )


def read_report(
    spark: SparkSession, report_format: ReportFormat, path: str
) -> DataFrame:
    """Read a CSV report and cast its columns to the report format's types."""
    raw_report = read_csv(
        spark, path, ", ".join(f"{name} string" for name in report_format.names)
    )
    non_string_columns = [
        column for column in report_format.columns if column.type != "string"
    ]
    return raw_report.withColumns(
        {name: F.col(name).cast(data_type) for name, _, data_type in non_string_columns}
    )


def read_report_with_line_numbers(
    spark: SparkSession, report_format: ReportFormat, path: str
) -> DataFrame:
    """Read a CSV report and add ``line_no``, numbered across its part files in file name order.

    Each part file is read by a single task, so its records get consecutive IDs. Adding a per-file
    offset turns those into line numbers without shuffling the records.
    """
    position_columns = {
        "part": F.input_file_name(),
        "place": F.monotonically_increasing_id(),
    }
    records = read_report(spark, report_format, path)
    indexed_records = materialize(
        records.withColumns(position_columns), options=SMALL_FILE_OPTIONS
    )
    part_stats = indexed_records.groupBy("part").agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    cumulative_counts = with_running_total(
        part_stats, [F.length("part"), "part"], F.col("lines"), "end"
    )
    offsets = cumulative_counts.select(
        "part", (F.col("end") - F.col("last")).alias("shift")
    )
    line_no = (F.col("place") + F.col("shift")).alias("line_no")
    return (
        Lookup.build(offsets, "part")
        .join(indexed_records)
        .select(*records.columns, line_no)
    )
