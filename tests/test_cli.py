"""Tests for the command-line interface."""

import pytest

from reliefgrid.cli import main
from tests import worked_example
from tests.brute_force.steps import group_rows, load_reference_dataset


@pytest.fixture
def files(tmp_path) -> list[str]:
    """Write the worked example's files and return the CLI arguments that point to them."""
    worked_example.write(tmp_path)
    path_options = {
        "--mapping": "mapping.csv",
        "--gazetteer": "gazetteer.csv",
        "--output": "out",
    }
    return [
        f"{tmp_path}/inbox",
        *[f"{option}={tmp_path}/{name}" for option, name in path_options.items()],
    ]


def test_preview_prints_mapping_and_report(spark, files, capsys):
    assert main(["consolidate", *files, "--format=OpCen", "--preview"], spark) == 0
    stdout = capsys.readouterr().out
    assert "Jerry Cans" in stdout and "Solar Lamps" in stdout


def test_consolidate_fails_when_no_records_are_found(spark, files):
    assert (
        main(["consolidate", *files, "--format=OpCen", "--header-row=50"], spark) == 1
    )


def test_invalid_mapping_exits_with_error_message(spark, tmp_path, files, capsys):
    (tmp_path / "mapping.csv").write_text("RawItemName,Sector\n")
    with pytest.raises(SystemExit):
        main(["consolidate", *files], spark)
    assert "lacks the headings Activity" in capsys.readouterr().err


def test_invalid_setting_exits_with_error_message(spark, files, capsys):
    with pytest.raises(SystemExit):
        main(["consolidate", *files, "--header-row=0"], spark)
    assert "counts from 1" in capsys.readouterr().err


def test_watch_ingests_new_files(spark, tmp_path, files):
    assert main(["watch", *files], spark) == 0
    assert spark.read.parquet(f"{tmp_path}/out/report").count() == 5


def test_link_processes_single_sheet(spark, odd_folder, tmp_path, capsys):
    source_id, deliveries = next(
        iter(
            group_rows(
                load_reference_dataset(odd_folder).deliveries, "source_id"
            ).items()
        )
    )
    url = f"https://docs.example.com/spreadsheets/d/k{source_id}/edit"
    assert (
        main(["link", url, f"--tables={odd_folder}", f"--output={tmp_path}"], spark)
        == 0
    )
    stdout = capsys.readouterr().out
    assert f"ok: {len(deliveries)} records" in stdout
    assert all(
        str(next(tmp_path.glob(pattern))) in stdout
        for pattern in ("*_sources", "*_rejects")
    )


def test_query_writes_lake_to_output_path_and_compact_merges_files(
    spark, odd_folder, tmp_path, capsys
):
    lake_dir = tmp_path / "lake"
    tables_arg = f"--tables={odd_folder}"
    assert (
        main(["query", "lake_append_new", tables_arg, f"--output={lake_dir}"], spark)
        == 0
    )
    assert f"written to {lake_dir}" in capsys.readouterr().out
    assert len(list(lake_dir.glob("*/*.parquet"))) > len(list(lake_dir.iterdir()))
    assert main(["compact", str(lake_dir)], spark) == 0
    assert len(list(lake_dir.glob("*/*.parquet"))) == len(list(lake_dir.iterdir()))


def test_query_saves_result(spark, odd_folder, tmp_path):
    assert (
        main(
            [
                "query",
                "route_links",
                f"--tables={odd_folder}",
                f"--save={tmp_path}/links",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/links").count() == len(
        load_reference_dataset(odd_folder).read("run_requests")
    )
