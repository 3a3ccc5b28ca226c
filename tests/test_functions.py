"""Tests for scalar column functions, using hand-computed expected values."""

import hashlib
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reliefgrid.functions import headers
from reliefgrid.functions.dates import month_name, parse_date
from reliefgrid.functions.numbers import to_number
from reliefgrid.functions.places import clean_place_name
from reliefgrid.functions.text import WHITESPACE, normalize_whitespace, strip
from reliefgrid.operators.uploads import record_hash
from reliefgrid.settings import DEFAULT_SETTINGS, STATIC_COLUMNS, Settings
from tests.brute_force import values
from tests.support import evaluate_expression
from tests.workbooks import column_letters


def assert_maps(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def test_strips_and_normalizes_all_unicode_whitespace(spark):
    padded = f"{WHITESPACE}a{WHITESPACE}b{WHITESPACE}"
    assert_maps(
        spark, strip("text"), {padded: f"a{WHITESPACE}b", WHITESPACE: "", None: None}
    )
    assert_maps(
        spark, normalize_whitespace("text"), {padded: "a b", WHITESPACE: "", None: None}
    )


def test_to_number_accepts_only_plain_finite_decimals(spark):
    valid = {
        "+7": 7,
        "007": 7,
        "12.": 12,
        ".5": 0.5,
        "1e2": 100,
        "-3": -3,
        "\xa04\n": 4,
    }
    invalid = [
        "1,000",
        "5d",
        "5f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "12 packs",
        "１２",
        ".",
        "",
        None,
    ]
    assert_maps(
        spark,
        to_number(F.col("text")),
        valid | {"1e308": 1e308} | dict.fromkeys(invalid),
    )


def test_parse_date_prefers_month_first_and_returns_null_for_invalid_dates(spark):
    valid = {
        "3/4/2025": datetime(2025, 3, 4),
        " 3/4/99 ": datetime(2099, 3, 4),
        "25/12/2024": datetime(2024, 12, 25),
        "MARCH 4, 2025": datetime(2025, 3, 4),
        "sep 30, 2025": datetime(2025, 9, 30),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        "02/30/2025",
        "25/12/24",
        "2025-1-5",
        "45611",
        "2025",
        "3/4/20255",
        "soon",
        None,
    ]
    assert_maps(spark, parse_date("text"), valid | dict.fromkeys(invalid))
    assert_maps(
        spark, month_name(parse_date("text")), {"11/05/2025": "November", "soon": None}
    )


def test_parse_date_preserves_time_in_session_dst_gap(spark):
    assert_maps(
        spark, parse_date("text"), {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)}
    )


def test_date_formats_are_configurable(spark):
    cases = {
        "3.4.2025": datetime(2025, 4, 3),
        "2025-04-03T10": datetime(2025, 4, 3, 10),
        "3/4/25": None,
    }
    assert_maps(spark, parse_date("text", ("d.M.yyyy", "yyyy-MM-dd'T'HH")), cases)


def test_place_name_cleaning_matches_gazetteer_normalization(spark):
    cases = {
        "City Of Las Piñas": "las pinas",
        "City Of Lapu-Lapu (Opon)": "lapulapu",
        "Brgy. Poblacion II": "poblacion 2",
        "Zone II East": "zone 2east",
        "Region I (Ilocos Region)": "1",
        "Region IV-A": "iva",
        "Poblacion XIV": "poblacion xiv",
        "Velocity Park": "velo park",
        "Sta. Rosa": "sta rosa",
        "Große Straße １": "grosse strasse 1",
        "City": "",
        None: "",
    }
    assert_maps(spark, clean_place_name("text"), cases)


def test_expands_saint_abbreviations_when_enabled(spark):
    cases = {
        "Sta. Rosa": "santa rosa",
        "Upper ST. Jose": "upper san jose",
        "West. Bay": "west bay",
    }
    assert_maps(spark, clean_place_name("text", expand_saints=True), cases)


PLACE_NAME_FRAGMENTS = [
    *"City| of|Brgy|ci|ty|St|a|.|-|(|)| | |\n|\xa0|I|ii|V|x|Ñ|ß|ﬁ|İ|Ⅳ|Σ|🌊".split("|")
]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PLACE_NAME_FRAGMENTS)).map("".join), min_size=100
    ),
    st.booleans(),
)
def test_place_name_cleaning_matches_python_reference(spark, names, expand_saints):
    cleaned = evaluate_expression(spark, clean_place_name("text", expand_saints), names)
    assert cleaned == [values.clean_place(name, expand_saints) for name in names]


def describe_header_columns(
    spark, cells: list, header_settings: Settings = DEFAULT_SETTINGS
) -> list[tuple]:
    header_df = spark.createDataFrame([(cells,)], "cells array<string>")
    return [
        tuple(column[1:])
        for column in header_df.select(
            headers.describe_columns("cells", header_settings)
        ).first()[0]
    ]


def test_headers_are_normalized_and_classified(spark):
    cells = [
        "Provnce",
        "province",
        "Provinec",
        " Municipality /\nCity",
        None,
        "Rice",
        "Rice",
        "Rice",
        " ",
    ]
    assert describe_header_columns(spark, cells) == [
        ("Provnce", "Province", "dropped"),
        ("province", "Province", "static"),
        ("Provinec", None, "activity"),
        ("Municipality / City", "Municipality/City", "static"),
        ("Unnamed: 4", None, "activity"),
        ("Rice", None, "activity"),
        ("Rice.1", None, "activity"),
        ("Rice.2", None, "activity"),
        ("", None, "activity"),
    ]


def test_static_columns_and_header_cutoff_are_configurable(spark):
    custom_settings = Settings(
        static_columns=STATIC_COLUMNS | {"barangay": "Village"}, header_cutoff=80
    )
    columns = describe_header_columns(
        spark, ["Barangay", "Vilage", "Municipality"], custom_settings
    )
    assert [name for _, name, _ in columns] == [None, "Village", "Municipality/City"]


def test_cell_address_uses_a1_notation(spark):
    cases = {
        str(n): f"{column_letters(n)}12"
        for n in (1, 26, 27, 52, 53, 702, 703, 16384, 18279)
    }
    assert cases["27"] == "AA12" and cases["16384"] == "XFD12"
    assert_maps(
        spark, headers.cell_address(F.col("text").cast("int"), F.lit(12)), cases
    )


@pytest.mark.parametrize(
    "count, text",
    [
        (4.0, "4.000000"),
        (1.0000005, "1.000001"),
        (1e-9, "0.000000"),
        (1e40, f"{10**40}.000000"),
    ],
)
def test_record_hash_keeps_null_fields_and_formats_counts_as_fixed_point(
    spark, count, text
):
    df = spark.createDataFrame(
        [
            (
                datetime(2025, 11, 6),
                "Batangs",
                "Lipa City",
                None,
                None,
                "Solar Lamps",
                count,
            )
        ],
        "start_date timestamp_ntz, province string, municipality_city string, barangay string, "
        "activity string, materials_service string, item_count double",
    )
    hash_input = f"2025-11-06 00:00:00|Batangs|Lipa City|||Solar Lamps|{text}"
    assert (
        df.select(record_hash()).first()[0]
        == hashlib.sha256(hash_input.encode()).hexdigest()
    )


@pytest.mark.parametrize(
    "wrong", [{"header_row": 0}, {"activity_cutoff": 90}, {"place_cutoff": 0}]
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
