"""Tests that reports round-trip through CSV unchanged."""

import math
from datetime import datetime
from itertools import product

from pyspark.sql import functions as F

from reliefgrid.schemas import ReportColumn, ReportFormat
from reliefgrid.sinks.csv_files import (
    read_report_with_line_numbers,
    read_report,
    write_report,
)
from tests.support import read_csv_rows, shuffled_bytes


def round_trip_csv(
    spark, output_dir, data_type: str, values: list
) -> tuple[list, list]:
    """Write the values to the first and last CSV columns; return them as read by Spark and Python."""
    first, last = (
        ReportColumn(name, f"# {name}", data_type) for name in ("first", "last")
    )
    report_format = ReportFormat(
        "test", (first, ReportColumn("line", "Line", "int"), last), ()
    )
    rows = [(value, line, value) for line, value in enumerate(values)]
    write_report(
        spark.createDataFrame(rows, report_format.schema),
        report_format,
        f"{output_dir}/report.csv",
    )
    spark_rows = (
        read_report(spark, report_format, f"{output_dir}/report.csv")
        .orderBy("line")
        .collect()
    )
    raw_rows = sorted(
        read_csv_rows(output_dir / "report.csv")[1:], key=lambda row: int(row[1])
    )
    assert all(row[0] == row[2] for row in spark_rows + raw_rows)
    return [row[0] for row in spark_rows], [row[0] for row in raw_rows]


def test_numbers_records_across_part_files_without_shuffling_them(spark, tmp_path):
    columns = (ReportColumn("id", "Id", "long"), ReportColumn("text", "Text"))
    report_format = ReportFormat("test", columns, ())
    multiline_text = F.concat(F.lit("a\n"), F.sha2(F.col("id").cast("string"), 256))
    df = spark.range(1, 30_001, 1, 12).withColumn("text", multiline_text)
    write_report(df, report_format, f"{tmp_path}/report.csv")
    with shuffled_bytes(spark) as shuffle_sizes:
        numbered_df = read_report_with_line_numbers(
            spark, report_format, f"{tmp_path}/report.csv"
        )
        assert (
            numbered_df.filter("line_no = id").count() == numbered_df.count() == 30_000
        )
    assert sum(shuffle_sizes) < 30_000 * 2


def test_special_characters_round_trip(spark, tmp_path):
    characters = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "🌊",
        "\xa0",
        "\N{BYTE ORDER MARK}",
    ]
    texts = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(characters, repeat=size)
    ]
    texts += ["null", "NaN", "x" * 100_000]
    assert round_trip_csv(spark, tmp_path, "string", texts) == (texts, texts)


def test_null_and_empty_string_are_written_as_empty_fields(spark, tmp_path):
    assert round_trip_csv(spark, tmp_path, "string", [None, ""]) == (
        [None, None],
        ["", ""],
    )


def test_doubles_round_trip_and_large_values_avoid_scientific_notation(spark, tmp_path):
    numbers = [
        64e6,
        1e7,
        -1e20,
        0.1 + 0.2,
        1e7 + 1 / 3,
        math.nextafter(1e7, 1e8),
        1e-9,
        1e300,
        None,
    ]
    spark_values, raw_values = round_trip_csv(spark, tmp_path, "double", numbers)
    assert spark_values == numbers
    assert raw_values[:3] == ["64000000.0", "10000000.0", "-100000000000000000000.0"]


def test_timestamps_round_trip(spark, tmp_path):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 1, 1, 0, 0, 0, 1),
        datetime(25, 1, 1),
        None,
    ]
    spark_values, raw_values = round_trip_csv(
        spark, tmp_path, "timestamp_ntz", timestamps
    )
    assert (spark_values, raw_values[0]) == (timestamps, "2025-03-09 02:30:00")
