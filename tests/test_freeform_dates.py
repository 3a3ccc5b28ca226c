"""Tests for parsing free-form dates that match no fixed format."""

import random
from datetime import date

from reliefgrid.operators.freeform_dates import parse_freeform_dates
from reliefgrid.queries import sheets
from tests.brute_force.steps import load_reference_dataset
from tests.brute_force.values import parse_date

SCHEMA = "source_id long, row_no long, date_text string"

CASES = {
    "11/3/2025": ("2025-11-03", "2025-11-03", "day"),
    "Monday, 3rd of November 2025.": ("2025-11-03", "2025-11-03", "day"),
    "3-Nov-25": ("2025-11-03", "2025-11-03", "day"),
    "Sept. 3 2025": ("2025-09-03", "2025-09-03", "day"),
    "August 1st, 2025": ("2025-08-01", "2025-08-01", "day"),
    "2025/11/3 8:30 PM": ("2025-11-03", "2025-11-03", "day"),
    "2025-11-03T08:30:00Z": ("2025-11-03", "2025-11-03", "day"),
    "25.11.25": ("2025-11-25", "2025-11-25", "day"),
    "20251103": ("2025-11-03", "2025-11-03", "day"),
    "45611": ("2024-11-15", "2024-11-15", "day"),
    "Nov 13-15, 2025": ("2025-11-13", "2025-11-15", "range"),
    "3 to 5 Nov 2025": ("2025-11-03", "2025-11-05", "range"),
    "from Dec 30 – Jan 2, 2026": ("2025-12-30", "2026-01-02", "range"),
    "11/3/2025-11/5/2025": ("2025-11-03", "2025-11-05", "range"),
    "2025-11-03 - 2025-11-05": ("2025-11-03", "2025-11-05", "range"),
    "Oct-Nov 2025": ("2025-10-01", "2025-11-30", "range"),
    "February 2024": ("2024-02-01", "2024-02-29", "month"),
    "2025-11": ("2025-11-01", "2025-11-30", "month"),
    "2025": ("2025-01-01", "2025-12-31", "year"),
    **dict.fromkeys(
        ["02/30/2025", "Nov 5-3, 2025", "3-5", "7", "soon"], (None, None, "unreadable")
    ),
    **dict.fromkeys([None, " "], (None, None, "blank")),
}


def test_parses_start_and_end_dates(spark):
    input_df = spark.createDataFrame(
        [(1, n, text) for n, text in enumerate(CASES)], SCHEMA
    )
    parsed_df = parse_freeform_dates(input_df)
    result_df = parsed_df.selectExpr(
        "date_text", "string(start_date)", "string(end_date)", "date_kind"
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == CASES
    assert parsed_df.filter("year_inferred").isEmpty()


def test_infers_missing_year_closest_to_other_dates_in_sheet(spark):
    dates_by_source = {
        1: ["1/5/2026", "1/6/2026", "7/7/2015"],
        2: ["10/20/2024"],
        3: ["2025"],
    }
    rows = [
        (i, n, text)
        for i, dates in dates_by_source.items()
        for n, text in enumerate(["Nov 3-5", *dates])
    ]
    parsed_df = parse_freeform_dates(spark.createDataFrame(rows, SCHEMA)).filter(
        "row_no = 0"
    )
    ranges_df = parsed_df.orderBy("source_id").select(
        "start_date", "end_date", "year_inferred"
    )
    assert ranges_df.collect() == [
        (date(2025, 11, 3), date(2025, 11, 5), True),
        (date(2024, 11, 3), date(2024, 11, 5), True),
        (None, None, False),
    ]


def test_fuzzed_input_never_raises_or_yields_inverted_range(spark):
    rng = random.Random(1)
    tokens = "Nov|feb|may|0|3|29|31|25|2024|0001|-|-|/|.| | |, | to |th|\n|１".split(
        "|"
    )
    rows = [
        (1, n, "".join(rng.choices(tokens, k=rng.randint(1, 7)))) for n in range(20_000)
    ]
    parsed_rows = parse_freeform_dates(spark.createDataFrame(rows, SCHEMA)).collect()
    valid_rows = [
        row for row in parsed_rows if row.date_kind not in ("blank", "unreadable")
    ]
    assert len(parsed_rows) == len(rows) and len(valid_rows) > 500
    assert all(row.start_date <= row.end_date for row in valid_rows)


def test_agrees_with_strict_parser_and_parses_more_rows(spark, folder):
    strict_dates = {
        (r["source_id"], r["row_no"]): parse_date(r["date_text"])
        for r in load_reference_dataset(folder).lines
    }
    rows = sheets.parse_freeform_dates(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(strict_dates)
    assert all(
        row.start_date == strict_dates[row[:2]].date()
        for row in rows
        if strict_dates[row[:2]]
    )
    assert any(row.start_date for row in rows if not strict_dates[row[:2]])
