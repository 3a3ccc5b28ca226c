"""End-to-end tests of consolidation runs and their output. The corrupt files are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from reliefgrid import schemas
from reliefgrid.operators.geocoding import geocode, report_candidates
from reliefgrid.plans.consolidate import Consolidator
from reliefgrid.plans.link_requests import Drive
from reliefgrid.queries.inputs import build_link_service
from reliefgrid.queries.sql import render_statement
from reliefgrid.schemas import FIVE_W, OPCEN, REPORT_FORMATS
from reliefgrid.settings import DEFAULT_SETTINGS, Settings, InvalidInputError
from reliefgrid.sinks.csv_files import (
    read_report_with_line_numbers,
    read_report,
    write_csv,
)
from reliefgrid.sources.files import add_file_identifiers, list_files
from reliefgrid.sources.gazetteer import read_gazetteer
from reliefgrid.sources.links import WORKBOOK_TYPES
from reliefgrid.sources.mappings import MappingUploads, read_mapping
from reliefgrid.sources.scans import explode_non_empty_cells, scan_workbooks
from reliefgrid.sources.tables import Tables
from tests import worked_example
from tests.brute_force import expected, steps
from tests.support import assert_same_rows, read_csv_rows, run_duckdb_sql
from tests.workbooks import build_report_workbook, sheet_xml, build_workbook

RUN_TIME = datetime(2026, 3, 1, 14, 5, 9)
EXPECTED_OUTPUT_NAME = "DSR_Consolidated_20260301_140509"


@pytest.fixture
def example(tmp_path) -> Path:
    return worked_example.write(tmp_path)


def run(spark, example_dir: Path, report_format=FIVE_W, settings=DEFAULT_SETTINGS):
    mapping = read_mapping(spark, f"{example_dir}/mapping.csv", report_format)
    gazetteer = read_gazetteer(spark, f"{example_dir}/gazetteer.csv")
    consolidator = Consolidator(mapping, gazetteer, report_format, settings)
    return consolidator.run_on_files(f"{example_dir}/inbox")


def test_worked_example_produces_5w_report(spark, example):
    consolidation = run(spark, example)
    ordered_df = consolidation.preview().orderBy("line_no")
    amount_cols = (
        "materials_service",
        "item_count",
        "beneficiaries",
        "individuals",
        "total_cost",
    )
    assert ordered_df.select(*amount_cols).collect() == [
        ("Food Pack", 10, 10, 50, 7000),
        ("Food Pack", 2.5, 2.5, 12.5, 1750),
        ("Hygiene Kit", 5, 2.5, 12.5, 2250),
        ("Cash", 8000, None, None, 64_000_000),
        ("Solar Lamps", 4, None, None, 0),
    ]
    label_cols = (
        "source_row_number",
        "prov_code",
        "mun_code",
        "month_name",
        "validation_status",
    )
    assert ordered_df.select(*label_cols).collect() == [
        (10, "01", "011", "November", "For Validation"),
        (13, None, None, None, "For Validation"),
        (10, "01", "011", "November", "For Validation"),
        (12, "02", "021", "November", "Check Beneficiaries"),
        (12, "02", "021", "November", "Check"),
    ]

    summary = consolidation.publish(f"{example}/out", RUN_TIME)
    assert summary.report_path == f"{example}/out/{EXPECTED_OUTPUT_NAME}.csv"
    headings, *rows = read_csv_rows(summary.report_path)
    assert (
        headings == [column.heading for column in FIVE_W.columns]
        and len(headings) == 35
    )
    cash_row = next(dict(zip(headings, row)) for row in rows if "Pesos" in row)
    assert (cash_row["Total Cost"], cash_row["Start Date"]) == (
        "64000000.0",
        "2025-11-06 00:00:00",
    )
    assert (cash_row["Source_Filename"], cash_row["Phase"]) == ("alpha.xlsx", "")
    assert_same_rows(
        read_report(spark, FIVE_W, summary.report_path), ordered_df.select(FIVE_W.names)
    )


def test_worked_example_produces_opcen_report(spark, example):
    summary = run(spark, example, OPCEN).publish(f"{example}/out")
    headings, *rows = read_csv_rows(summary.report_path)
    assert (len(headings), headings[0], headings[8]) == (
        20,
        "DATE",
        "INTERVENTION_TYPE",
    )
    assert sorted((row[8], row[9], row[19]) for row in rows) == [
        ("Cash Transfer", "8000.0", ""),
        ("Food Distribution", "10.0", "10.0"),
        ("Food Distribution", "2.5", "2.5"),
        ("Kit Distribution", "5.0", "2.5"),
        ("Solar Lamps", "4.0", ""),
    ]


def test_invalid_files_are_rejected_without_affecting_valid_files(spark, example):
    files = {
        "renamed tab.xlsx": (
            build_report_workbook(["Rice"], ["1"], tab="Sheet1"),
            "sheet_missing",
        ),
        "cut off.XLSX": (worked_example.ALPHA_WORKBOOK[:500], "corrupt"),
        "100% + empty.xlsx": (b"", "corrupt"),
        "short.xlsx": (
            build_workbook({"Chapter Relief": sheet_xml({5: ["a"]})}),
            "too_short",
        ),
        "zeros.xlsx": (build_report_workbook(["Rice"], ["0"]), "no_data"),
    }
    for name, (content, _) in files.items():
        (example / "inbox" / name).write_bytes(content)
    (example / "inbox" / "notes.txt").write_text("not a workbook")
    (example / "inbox" / "older").mkdir()
    (example / "inbox" / "older" / "beta.xlsx").write_bytes(
        worked_example.ALPHA_WORKBOOK
    )

    summary = run(spark, example, OPCEN).publish(f"{example}/out", RUN_TIME)
    assert summary.records == 5 == len(read_csv_rows(summary.report_path)) - 1
    assert (summary.sources_by_status["ok"], summary.sources_by_status["corrupt"]) == (
        1,
        2,
    )
    rejects = spark.read.parquet(
        f"{example}/out/{EXPECTED_OUTPUT_NAME}_rejects"
    ).collect()
    assert {row.file_name: row.status for row in rejects} == {
        n: s for n, (_, s) in files.items()
    }
    assert all(row.message for row in rejects)


@pytest.mark.parametrize("one_by_one", [False, True])
def test_files_with_special_names_are_processed_or_rejected(spark, example, one_by_one):
    inbox = example / "in [box]: 1"
    inbox.mkdir()
    expected_counts = worked_example.write_workbooks_with_special_names(inbox) | (
        {"missing.xlsx": 0} if one_by_one else {}
    )
    paths = (
        [f"{inbox}/{name}" for name in expected_counts] if one_by_one else str(inbox)
    )
    consolidator = Consolidator(
        read_mapping(spark, f"{example}/mapping.csv"), report_format=OPCEN
    )
    sources = consolidator.run_on_files(paths).sources.collect()
    assert {row.file_name: row.records for row in sources} == expected_counts
    assert all(row.message for row in sources if not row.records)


def test_report_preserves_natural_order_across_part_files(
    spark, example, as_on_a_cluster
):
    worked_example.write_workbooks_with_special_names(example / "inbox")
    consolidation = run(spark, example)
    path = consolidation.publish(f"{example}/out").report_path
    assert len(list(Path(path).glob("part-*"))) > 3
    written_df = read_report_with_line_numbers(spark, FIVE_W, path).filter(
        "line_no <= 20"
    )
    assert_same_rows(written_df, consolidation.preview().select(written_df.columns))


@pytest.mark.parametrize("lenient", [False, True])
def test_freeform_dates_are_parsed_only_in_lenient_mode(spark, example, lenient):
    rows = (
        ["Nov 13-15, 2025", "1"],
        ["3 Dec", "2"],
        ["11/05/2025", "3"],
        ["soon", "4"],
    )
    content = build_report_workbook(["Date of Activity", "Hot Meals"], *rows)
    (example / "inbox" / "alpha.xlsx").write_bytes(content)
    report_df = run(
        spark, example, OPCEN, Settings(lenient_dates=lenient)
    ).report.orderBy("qty")
    freeform_dates = (
        [datetime(2025, 11, 13), datetime(2025, 12, 3)] if lenient else [None, None]
    )
    assert [row.activity_date for row in report_df.collect()] == [
        *freeform_dates,
        datetime(2025, 11, 5),
        None,
    ]


def test_catalog_identifies_listed_files_and_keeps_unlisted_files(spark, example):
    (example / "inbox" / "7.xlsx").write_bytes(worked_example.ALPHA_WORKBOOK)
    schema = "stored_name string, source_id long, file_name string"
    catalog_df = spark.createDataFrame(
        [("7.xlsx", 7, None), ("8.xlsx", 8, "yet to come")], schema
    )
    files = add_file_identifiers(
        list_files(spark, f"{example}/inbox"), catalog_df
    ).collect()
    assert {file.file_name: file.source_id == 7 for file in files} == {
        None: True,
        "alpha.xlsx": False,
    }


def test_csv_exports_are_read_when_enabled(spark, example):
    for name in ("export.csv", "misnamed.xlsx"):
        (example / "inbox" / name).write_text(
            "banner" + "\n" * 8 + "Province,Hot Meals\nCebu,12\n"
        )
    report_df = run(spark, example, OPCEN, Settings(accept_csv=True)).report
    assert (
        report_df.filter("qty = 12").select("province", "row_no").collect()
        == [("Cebu", 10)] * 2
    )


def test_no_report_is_written_without_deliveries(spark, example, caplog):
    summary = run(spark, example, OPCEN, Settings(sheet_name="Other")).publish(
        f"{example}/out"
    )
    assert (summary.report_path, summary.records) == (None, 0)
    assert not list((example / "out").glob("*.csv"))
    assert "no report is written" in caplog.text


@pytest.mark.parametrize("repaired", [False, True])
def test_validation_statuses_with_and_without_repairs(spark, example, repaired):
    rows = {
        2: ["Hot Meals", "Jerry Cans", "Other Items", "Blankets", "Count"],
        3: [*"1111", "1,000"],
    }
    (example / "inbox" / "alpha.xlsx").write_bytes(
        build_workbook({"Log": sheet_xml(rows)})
    )
    settings = Settings("Log", 2, strip_thousands=repaired, flag_duplicates=repaired)
    report_df = run(spark, example, FIVE_W, settings).preview().orderBy("line_no")
    duplicate_status = "Check - Duplicate Mapping" if repaired else "For Validation"
    assert report_df.select(
        "materials_service", "total_cost", "validation_status"
    ).collect() == [
        ("Hot Meal", 60, "For Validation"),
        ("Jerry Can", 1500 if repaired else 0, "Check Beneficiaries"),
        ("Other Items", 0, "Check Mapping"),
        ("Blanket", 200, duplicate_status),
        ("Blanket", 250, duplicate_status),
        *[("Count", 0, "Check")] * repaired,
    ]


def test_municipality_lookup_is_scoped_to_province(spark, example):
    expected_rows = [
        ("Batangas", "Santo Tomas", "02", "022"),
        ("Davao del Norte", "Santo Tomas", "03", "031"),
        ("Cebu", "Lipa", "01", None),
        ("Davao", None, "03", None),
        ("City", "Bogo", None, None),
    ]
    places_df = spark.createDataFrame(
        [row[:2] for row in expected_rows], "province string, municipality string"
    )
    geocoded_df = geocode(
        places_df, read_gazetteer(spark, f"{example}/gazetteer.csv")
    ).drop("region_name")
    assert set(geocoded_df.collect()) == set(expected_rows)


def test_missing_columns_fail_fast_with_column_names(spark, example):
    mapping = read_mapping(spark, f"{example}/mapping.csv")
    with pytest.raises(InvalidInputError, match="unit_cost"):
        Consolidator(mapping.drop("unit_cost"))
    (example / "short.csv").write_text(
        "RawItemName,Sector,Activity,adm1_en\nRice,Food,Feeding,\n"
    )
    assert read_mapping(spark, f"{example}/short.csv", OPCEN).first().unit_cost is None
    with pytest.raises(InvalidInputError, match=r"Materials/service\|COST"):
        read_mapping(spark, f"{example}/short.csv", FIVE_W)
    with pytest.raises(InvalidInputError, match="adm2_new"):
        read_gazetteer(spark, f"{example}/short.csv")


def test_publish_does_not_overwrite_output_of_another_run(spark, example):
    run(spark, example, OPCEN).publish(f"{example}/out", RUN_TIME)
    (example / "inbox" / "beta.xlsx").write_bytes(worked_example.ALPHA_WORKBOOK)
    with pytest.raises(FileExistsError, match="another run"):
        run(spark, example, OPCEN).publish(f"{example}/out", RUN_TIME)


def test_link_request_lists_skipped_files_in_rejects(spark, odd_folder, tmp_path):
    files = {
        "ok": worked_example.ALPHA_WORKBOOK,
        "corrupt": worked_example.ALPHA_WORKBOOK[:500],
        "sheet_missing": build_report_workbook(["Rice"], ["1"], tab="Sheet1"),
        "no_data": build_report_workbook(["Rice"], ["0"]),
    }
    drive_rows = [
        (n, f"k{n}", "box", f"{name}.xlsx", WORKBOOK_TYPES[0], False, None)
        for n, name in enumerate([*files, "not_found"])
    ]
    workbook_rows = [
        (n, None, None, content) for n, content in enumerate(files.values())
    ]
    drive = Drive(
        spark.createDataFrame(drive_rows, schemas.DRIVE_FILE_SCHEMA),
        spark.createDataFrame([], schemas.SHEET_ROW_SCHEMA),
        spark.createDataFrame(workbook_rows, schemas.WORKBOOK_FILE_SCHEMA),
    )
    service = replace(build_link_service(Tables(spark, odd_folder)), drive=drive)
    result = service.serve_link("drive.example.com/drive/folders/box", str(tmp_path))
    assert result.requests.select("status", "files").collect() == [("ok", 5)]
    rejects = spark.read.parquet(f"{result.stem}_rejects").collect()
    assert len(rejects) == 4
    assert all(row.file_name == f"{row.status}.xlsx" and row.message for row in rejects)


def test_writes_one_report_per_successful_request(spark, odd_folder, tmp_path):
    tables = Tables(spark, odd_folder)
    reference = steps.load_reference_dataset(odd_folder)
    build_link_service(tables).serve(tables["run_requests"], str(tmp_path), RUN_TIME)
    for request in reference.read("run_requests"):
        status, _, deliveries = expected.process_request(reference, request)
        report_format = REPORT_FORMATS[request["output_format"]]
        path = (
            tmp_path
            / report_format.name
            / f"{EXPECTED_OUTPUT_NAME}.csv/request_id={request['request_id']}"
        )
        assert path.exists() == (status == "ok")
        if path.exists():
            is_5w = report_format is FIVE_W
            rows = (
                steps.build_5w_report(deliveries, reference.gazetteer)
                if is_5w
                else steps.build_opcen_report(deliveries)
            )
            expected_rows = [
                {n: None if r[n] == "" else r[n] for n in report_format.names}
                for r in rows
            ]
            assert_same_rows(
                read_report(spark, report_format, str(path)), expected_rows
            )


def test_workbook_cells_match_reference_decoder(spark, folder):
    scan = scan_workbooks(Tables(spark, folder)["workbook_files"])
    assert_same_rows(
        explode_non_empty_cells(scan.grid),
        expected.scan_workbook_cells(steps.load_reference_dataset(folder)),
    )


def test_uploaded_mappings_preserve_rows_and_order(spark, folder):
    mapping_df = MappingUploads(Tables(spark, folder)["mapping_files"]).rows()
    assert_same_rows(
        mapping_df, expected.scan_mapping_files(steps.load_reference_dataset(folder))
    )


def test_multi_file_gazetteer_candidates_match_duckdb(spark, folder, tmp_path):
    write_csv(Tables(spark, folder)["admin_areas"].repartition(3), f"{tmp_path}/areas")
    candidates = report_candidates(read_gazetteer(spark, f"{tmp_path}/areas"))
    assert_same_rows(
        candidates, run_duckdb_sql(render_statement("load_gazetteer"), folder)
    )
