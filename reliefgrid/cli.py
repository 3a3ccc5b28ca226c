"""The command line: consolidate workbooks, watch a folder, serve a link, compact, or query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from reliefgrid.operators.reports import preview
from reliefgrid.plans.consolidate import OK, Consolidator, publish_and_upload
from reliefgrid.plans.growing_report import IncrementalReport
from reliefgrid.queries.catalog import discover_queries
from reliefgrid.queries.inputs import build_link_service
from reliefgrid.schemas import FIVE_W, REPORT_FORMATS
from reliefgrid.session import build_session
from reliefgrid.settings import DEFAULT_SETTINGS, REPAIRS, Settings, InvalidInputError
from reliefgrid.sinks.lake import ROWS_PER_FILE, Lake
from reliefgrid.sinks.store import Store
from reliefgrid.sources.gazetteer import read_gazetteer
from reliefgrid.sources.mappings import read_mapping
from reliefgrid.sources.tables import Tables
from reliefgrid.streaming.workbooks import start_workbook_stream
from reliefgrid.workspace import new_checkpoint_path

# ``Settings`` fields exposed as CLI options.
_SETTING_NAMES = (
    "sheet_name",
    "header_row",
    "header_cutoff",
    "activity_cutoff",
    "place_cutoff",
    "organisation",
    "report_source",
    "folder_marker",
    "sheet_marker",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return exit code 0 on success, or 1 if no report was produced."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _run_consolidate:
        if options.format == FIVE_W.name and not options.gazetteer:
            parser.error("the 5W report needs --gazetteer")
        if options.format != FIVE_W.name and options.lake:
            parser.error("only the 5W report can go to a --lake")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("reliefgrid").setLevel(logging.INFO)
    try:
        return options.run(spark or build_session(options.master), options)
    except InvalidInputError as error:
        parser.error(str(error))


def _run_consolidate(spark: SparkSession, options: argparse.Namespace) -> int:
    report_format = REPORT_FORMATS[options.format]
    settings = _settings(options)
    mapping = read_mapping(spark, options.mapping, report_format)
    gazetteer = read_gazetteer(spark, options.gazetteer) if options.gazetteer else None
    run = Consolidator(mapping, gazetteer, report_format, settings).run_on_files(
        options.paths
    )
    if options.lake:
        lake = Lake(spark, options.lake)
        summary, _ = publish_and_upload(
            run, options.output, lake, datetime.now(), options.user
        )
    else:
        summary = run.publish(options.output)
    if summary.report_path is None:
        return 1
    if options.preview:
        preview(mapping, ["map_ord"], size=10).show()
        run.preview().show()
    print(summary.report_path)
    return 0


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> int:
    mapping = read_mapping(spark, options.mapping, FIVE_W)
    gazetteer = read_gazetteer(spark, options.gazetteer)
    consolidator = Consolidator(mapping, gazetteer, FIVE_W, _settings(options))
    report = IncrementalReport(Store(spark, options.output), consolidator)
    start_workbook_stream(
        options.folder, report, interval=options.interval
    ).awaitTermination()
    return 0


def _run_serve_link(spark: SparkSession, options: argparse.Namespace) -> int:
    service = build_link_service(Tables(spark, options.tables), _settings(options))
    result = service.serve_link(
        options.url,
        options.output,
        REPORT_FORMATS[options.format],
        mapping_id=options.mapping_id,
    )
    outcome = result.requests.first()
    skipped_count = result.sources.filter(f"status != '{OK}'").count()
    print(f"{outcome.status}: {outcome.records} records from {outcome.files} files")
    print(f"All files: {result.stem}_sources")
    print(f"{skipped_count} skipped files: {result.stem}_rejects")
    return 0 if outcome.status == OK else 1


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> int:
    Lake(spark, options.lake).compact(options.rows_per_file)
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = discover_queries()[options.name]
    if "output" in inspect.signature(query).parameters:
        output = options.output or new_checkpoint_path(spark, options.name)
        result = query(spark, options.tables, output=output)
        print(f"The job has written to {output}")
    elif options.output:
        raise InvalidInputError(
            f"{options.name} writes nothing; use --save to keep its result"
        )
    else:
        result = query(spark, options.tables)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()
    return 0


def _settings(options: argparse.Namespace) -> Settings:
    overrides = {name: getattr(options, name) for name in _SETTING_NAMES}
    return Settings(**overrides, **dict.fromkeys(options.repair, True))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("reliefgrid", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--output", required=True, help="the folder to write into")
    for name in _SETTING_NAMES:
        default = getattr(DEFAULT_SETTINGS, name)
        option = f"--{name.replace('_', '-')}"
        shared.add_argument(
            option, type=type(default), default=default, help=f"default: {default}"
        )
    shared.add_argument("--repair", action="append", default=[], choices=REPAIRS)

    command = subparsers.add_parser(
        "consolidate", parents=[shared], help="workbooks to a report"
    )
    command.add_argument("paths", nargs="+", help="workbooks, or folders of them")
    command.add_argument(
        "--mapping", required=True, help="the activity mapping, .csv or .xlsx"
    )
    command.add_argument("--gazetteer", help="the gazetteer as CSV")
    command.add_argument("--format", default=FIVE_W.name, choices=REPORT_FORMATS)
    command.add_argument(
        "--lake", help="also upsert the report into the lake in this folder"
    )
    command.add_argument("--user", help="whom the lake names as the uploader")
    command.add_argument("--preview", action="store_true", help="show the first rows")
    command.set_defaults(run=_run_consolidate)

    command = subparsers.add_parser(
        "watch", parents=[shared], help="add new workbooks to a table"
    )
    command.add_argument("folder", help="where workbooks land")
    command.add_argument(
        "--mapping", required=True, help="the activity mapping, .csv or .xlsx"
    )
    command.add_argument("--gazetteer", required=True, help="the gazetteer as CSV")
    command.add_argument(
        "--interval", help="keep running and look this often, like '1 minute'"
    )
    command.set_defaults(run=_run_watch)

    command = subparsers.add_parser(
        "link", parents=[shared], help="a drive link to a report"
    )
    command.add_argument("url", help="a link to a folder or a spreadsheet")
    command.add_argument("--tables", required=True, help="the folder of Parquet tables")
    command.add_argument("--format", default=FIVE_W.name, choices=REPORT_FORMATS)
    command.add_argument("--mapping-id", type=int, help="an uploaded mapping to use")
    command.set_defaults(run=_run_serve_link)

    command = subparsers.add_parser("compact", help="merge the small files of a lake")
    command.add_argument("lake", help="the lake's folder")
    command.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    command.set_defaults(run=_run_compact)

    command = subparsers.add_parser(
        "query",
        help="run a ready-made query",
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in discover_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see below"
    )
    command.add_argument("--tables", required=True, help="the folder of Parquet tables")
    command.add_argument(
        "--output", help="where the job writes its reports, tables or lake"
    )
    command.add_argument(
        "--save", help="write the result here instead of showing its first rows"
    )
    command.set_defaults(run=_run_query)
    return parser
