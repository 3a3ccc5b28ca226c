"""Expected results: one function per query that computes its rows from a ``ReferenceDataset``."""

from collections import Counter
from datetime import datetime
from itertools import permutations

from reliefgrid.schemas import FIVE_W
from reliefgrid.settings import STATIC_COLUMNS
from tests.brute_force import files, steps, values
from tests.brute_force.steps import (
    DEFAULT_TAB,
    Mapping,
    ReferenceDataset,
    connected_components,
    group_rows,
    select_columns,
    table,
    total,
)
from tests.workbooks import column_letters

CELL_KEY = "source_id row_no col_no"
STATUSES = (
    "For Validation",
    "Check Mapping",
    "Check Beneficiaries",
    "Check",
    "Check - Duplicate Mapping",
)


def _count_distinct(rows: list[dict], columns: str) -> int:
    return len(group_rows(rows, columns))


def _flagged(deliveries: list[dict]) -> list[dict]:
    return [row for row in deliveries if row["validation_status"] != "For Validation"]


def consolidate_sheets_5w(world: ReferenceDataset):
    return steps.build_5w_report(world.deliveries, world.gazetteer)


def consolidate_sheets_opcen(world: ReferenceDataset):
    return steps.build_opcen_report(world.deliveries)


def consolidate_workbooks_5w(world: ReferenceDataset):
    return steps.build_5w_report(world.workbook_deliveries, world.gazetteer)


def consolidate_workbooks_opcen(world: ReferenceDataset):
    return steps.build_opcen_report(world.workbook_deliveries)


def consolidate_with_repairs(world: ReferenceDataset):
    facts = [fact for tab in world.tabs.values() for fact in tab.facts(repairs=True)]
    return steps.build_5w_report(
        world.mapping.deliveries(facts, repairs=True), world.gazetteer, saints=True
    )


def _get_latest_upload_id(world: ReferenceDataset) -> int | None:
    usable_ids = {
        row["mapping_id"] for row in validate_mapping_files(world) if row["usable_5w"]
    }
    uploads = [u for u in world.read("mapping_files") if u["mapping_id"] in usable_ids]
    return max(
        ((u["uploaded_at"], u["mapping_id"]) for u in uploads), default=(None, None)
    )[1]


def consolidate_custom_mapping(world: ReferenceDataset):
    mapping_id = _get_latest_upload_id(world)
    deliveries = (
        [] if mapping_id is None else world.uploads[mapping_id].deliveries(world.facts)
    )
    return [
        row | {"mapping_id": mapping_id}
        for row in steps.build_5w_report(deliveries, world.gazetteer)
    ]


def union_reports(world: ReferenceDataset):
    return consolidate_sheets_5w(world) + consolidate_workbooks_5w(world)


def consolidate_forgivingly(world: ReferenceDataset):
    settings = detect_sheet_settings(world)
    tabs = [
        world.open("sheet", row["source_id"], *_get_tab_settings(row))[1]
        for row in settings
    ]
    for file in world.read("workbook_files"):
        if not files.workbook_tabs(file["file_bytes"]):
            lines = files.parse_csv_rows(file["file_bytes"]) or []
            padded = [
                line + [""] * (max(map(len, lines)) - len(line)) for line in lines
            ]
            rows = [
                file | {"row_no": n, "cells": cells}
                for n, cells in enumerate(padded, 1)
            ]
            tabs.append(steps.Tab(rows))
    deliveries = world.mapping.deliveries(
        [fact for tab in tabs for fact in tab.facts()]
    )
    return steps.build_5w_report(
        deliveries + world.workbook_deliveries, world.gazetteer
    )


def consolidate_to_lake(world: ReferenceDataset):
    audit = dict.fromkeys(["upload_timestamp", "last_updated"], datetime(2026, 3, 1))
    audit |= {"uploaded_by": "Unknown", "batch_label": "consolidated"}
    report = select_columns(union_reports(world), " ".join(FIVE_W.names))
    upserts = [row | audit | {"record_hash": values.record_hash(row)} for row in report]
    upserted_hashes = {row["record_hash"] for row in upserts}
    return upserts + [
        row
        for row in world.read("lake_records")
        if row["record_hash"] not in upserted_hashes
    ]


def consolidate_restart(world: ReferenceDataset):
    by_file = group_rows(world.workbook_deliveries, "source_id")
    runs = {
        f["source_id"]: 1 if f["received_at"].year < 2025 else 2
        for f in world.read("workbook_files")
    }
    rows = [
        (i, run, len(by_file[i]), total(by_file[i], "total_cost"))
        for i, run in runs.items()
    ]
    return table("source_id run_no records total_cost", rows)


def preview_report(world: ReferenceDataset):
    sort_cols = ("source_id", "col_no", "source_row_number", "map_ord")
    report = sorted(
        consolidate_sheets_5w(world), key=lambda row: [row[name] for name in sort_cols]
    )
    return [
        row | {"line_no": n, "total_records": len(report)}
        for n, row in enumerate(report[:20], 1)
    ]


def _parse_link(url: str | None) -> tuple[str, str | None]:
    def extract_key(prefix: str) -> str | None:
        for suffix in url.split(prefix)[1:]:
            tokens = "".join(
                c if c.isascii() and c.isalnum() or c in "-_" else " " for c in suffix
            )
            if key := tokens.split(" ")[0]:
                return key
        return None

    if "drive.example.com/drive/folders/" in (url or ""):
        return "folder", extract_key("/folders/") or extract_key("id=") or url
    if "docs.example.com/spreadsheets/d/" in (url or ""):
        return "sheet", extract_key("/spreadsheets/d/")
    return "invalid", None


def _get_tab_settings(request: dict) -> tuple[str, int]:
    name = request["sheet_name"]
    return DEFAULT_TAB if name is None else name, request["header_row"] or 9


def _open_sheet_link(world: ReferenceDataset, request: dict) -> tuple[dict, steps.Tab]:
    key = _parse_link(request["url"])[1]
    source_id = min(
        (e["source_id"] for e in world.read("drive_files") if e["drive_key"] == key),
        default=None,
    )
    outcome = {
        "request_id": request["request_id"],
        "source_id": source_id,
        "workbook_error": None,
    }
    for kind in ("sheet", "workbook"):
        outcome[f"{kind}_error"], tab = world.open(
            kind, source_id, *_get_tab_settings(request)
        )
        if not outcome[f"{kind}_error"]:
            return outcome | {"read_as": kind, "data_rows": tab.data_rows}, tab
    return outcome | {"read_as": "failed", "data_rows": None}, tab


def scan_with_fallback(world: ReferenceDataset):
    links = [
        (request, *_parse_link(request["url"]))
        for request in world.read("run_requests")
    ]
    return [
        _open_sheet_link(world, request)[0]
        for request, kind, key in links
        if kind == "sheet" and key
    ]


def process_request(
    world: ReferenceDataset, request: dict
) -> tuple[str, int, list[dict]]:
    """Return the status, file count and deliveries for a request."""
    usable_col = "usable_5w" if request["output_format"] == "5W" else "usable_opcen"
    usable_ids = {
        row["mapping_id"] for row in validate_mapping_files(world) if row[usable_col]
    }
    kind, key = _parse_link(request["url"])
    if request["mapping_id"] not in {None, *usable_ids}:
        return "bad_mapping", 0, []
    if key is None:
        return "invalid_link", 0, []
    if kind == "folder":
        entries = [
            e
            for e in world.read("drive_files")
            if e["parent_key"] == key and not e["trashed"]
        ]
        ids = [
            e["source_id"]
            for e in entries
            if e["mime_type"].endswith(("ml.sheet", "ms-excel"))
        ]
        tabs = [
            world.open("workbook", source_id, *_get_tab_settings(request))[1]
            for source_id in ids
        ]
    else:
        outcome, tab = _open_sheet_link(world, request)
        tabs = [] if outcome["read_as"] == "failed" else [tab]
    if not tabs:
        return "no_files" if kind == "folder" else "unreadable", 0, []
    mapping = world.uploads.get(request["mapping_id"], world.mapping)
    deliveries = mapping.deliveries([fact for tab in tabs for fact in tab.facts()])
    return "ok" if deliveries else "no_data", len(tabs), deliveries


def consolidate_link_requests(world: ReferenceDataset):
    results = [
        (request, *process_request(world, request))
        for request in world.read("run_requests")
    ]
    rows = [
        (r["request_id"], r["output_format"], status, n, len(rows))
        for r, status, n, rows in results
    ]
    return table("request_id output_format status files records", rows)


def link_file_outcomes(world: ReferenceDataset):
    entries = {entry["source_id"]: entry for entry in world.read("drive_files")}
    rows = []
    for request in world.read("run_requests"):
        status, _, deliveries = process_request(world, request)
        if status not in ("ok", "no_data"):
            continue
        kind, key = _parse_link(request["url"])
        if kind == "folder":
            opened = {
                i: world.open("workbook", i, *_get_tab_settings(request))
                for i, e in entries.items()
                if e["parent_key"] == key and not e["trashed"]
                if e["mime_type"].endswith(("ml.sheet", "ms-excel"))
            }
        else:
            outcome, tab = _open_sheet_link(world, request)
            opened = {outcome["source_id"]: (None, tab)}
        counts = Counter(delivery["source_id"] for delivery in deliveries)
        for i, (error, tab) in opened.items():
            name = (
                "Unknown"
                if entries[i]["file_name"] is None
                else entries[i]["file_name"]
            )
            file_status = error or ("ok" if counts[i] else "no_data")
            rows.append(
                (
                    request["request_id"],
                    i,
                    name,
                    file_status,
                    len(tab.facts()),
                    counts[i],
                )
            )
    return table("request_id source_id file_name status facts records", rows)


def publish_ordered_reports(world: ReferenceDataset):
    """Return the ordered report rows, excluding dates: lenient parsing makes them ambiguous."""
    by_kind = (world.deliveries, world.workbook_deliveries)
    ordered = [
        row | {"kind": kind} for kind, rows in enumerate(by_kind) for row in rows
    ]
    sort_cols = ("source_id", "kind", "col_no", "row_no", "map_ord")
    ordered.sort(key=lambda row: [row[name] for name in sort_cols])
    five_w = select_columns(
        steps.build_5w_report(ordered, world.gazetteer), " ".join(FIVE_W.names)
    )
    opcen = select_columns(
        steps.build_opcen_report(ordered), "chapter intervention_type qty"
    )
    lines = [a | b | {"line_no": n} for n, (a, b) in enumerate(zip(five_w, opcen), 1)]
    date_cols = ("start_date", "month_name")
    return [
        {k: None if v == "" else v for k, v in row.items() if k not in date_cols}
        for row in lines
    ]


def lake_remap_backfill(world: ReferenceDataset):
    mapping = world.uploads.get(_get_latest_upload_id(world), Mapping([]))
    rows = []
    for old in world.read("lake_records"):
        name = old["materials_service"]
        if old["validation_status"] in ("Check", "Check Mapping") and name is not None:
            for _, item in mapping.ranking(name, 0.9)[:1]:
                new = steps.add_measures(
                    old | item | {"raw_item_name": name, "date_text": None}, False
                )
                new |= {
                    "start_date": old["start_date"],
                    "sector_cluster": item["sector"],
                }
                hashes = {
                    "old_hash": old["record_hash"],
                    "record_hash": values.record_hash(new),
                }
                rows += [] if new["unmapped"] else [new | hashes]
    return select_columns(
        rows,
        "old_hash record_hash source_filename source_row_number raw_item_name map_ord "
        "sector_cluster sub_sector activity materials_service unit primary_beneficiary item_count "
        "beneficiaries individuals activity_costing total_cost validation_status",
    )


def scan_workbook_cells(world: ReferenceDataset):
    workbooks = {
        f["source_id"]: files.workbook_tabs(f["file_bytes"]) or {}
        for f in world.read("workbook_files")
    }
    rows = [
        (i, *pos, text)
        for i, tabs in workbooks.items()
        for pos, text in tabs.get(DEFAULT_TAB, {}).items()
    ]
    return table(f"{CELL_KEY} cell_text", rows)


def scan_mapping_files(world: ReferenceDataset):
    return [
        row | {"mapping_id": i}
        for i, mapping in world.uploads.items()
        for row in mapping.rows
    ]


def validate_mapping_files(world: ReferenceDataset):
    required = [
        "RawItemName",
        "Sector",
        "Activity",
        "Assistance? Materials/service",
        "COST",
    ]
    rows = []
    for upload in world.read("mapping_files"):
        headers, lines = files.read_mapping(upload)
        missing = [header for header in required if header not in (headers or [])]
        usable_flags = (not missing, set(missing).isdisjoint(required[:3]))
        rows.append(
            (
                upload["mapping_id"],
                headers is not None,
                len(lines),
                "|".join(missing),
                *usable_flags,
            )
        )
    return table(
        "mapping_id readable mapping_rows missing_headings usable_5w usable_opcen", rows
    )


def quarantine_sources(world: ReferenceDataset):
    rows = []
    for kind, sources in world.sources.items():
        for source_id in sources:
            error, tab = world.open(kind, source_id)
            facts = tab.facts()
            status = error or ("ok" if facts else "no_data")
            rows.append(
                (
                    kind,
                    source_id,
                    status,
                    len(facts),
                    len(world.mapping.deliveries(facts)),
                )
            )
    return table("source_kind source_id status facts records", rows)


def record_counts(world: ReferenceDataset):
    names = {
        ("workbook", f["source_id"]): f["file_name"]
        for f in world.read("workbook_files")
    }
    for source_id, raw_rows in group_rows(
        world.read("sheet_rows"), "source_id"
    ).items():
        names["sheet", source_id] = min(
            group_rows(raw_rows, "file_name").keys() - {None}, default=None
        )
    rollup_levels = {
        "file": lambda row: (
            row["source_kind"],
            names[row["source_kind"], row["source_id"]],
        ),
        "kind": lambda row: (row["source_kind"], None),
        "all": lambda row: (None, None),
    }
    rows, outcomes = [], quarantine_sources(world)
    for level, key_func in rollup_levels.items():
        for key, sources in group_rows(outcomes, key_func).items():
            sums = [
                sum(source[name] for source in sources) for name in ("facts", "records")
            ]
            rejected_count = sum(source["status"] != "ok" for source in sources)
            rows.append((*key, level, len(sources), rejected_count, *sums))
    return table(
        "source_kind file_name level sources rejected_sources facts records", rows
    )


def classify_columns(world: ReferenceDataset):
    return [
        column | {"source_id": i}
        for i, tab in world.tabs.items()
        for column in tab.columns
    ]


def resolve_static_fields(world: ReferenceDataset):
    return select_columns(
        world.lines, f"source_id row_no file_name {' '.join(STATIC_COLUMNS)}"
    )


def unpivot_activities(world: ReferenceDataset):
    return select_columns(world.facts, f"{CELL_KEY} file_name raw_item_name item_count")


def match_activities(world: ReferenceDataset):
    rows = [
        (name, *world.mapping.match(name))
        for name in group_rows(world.facts, "raw_item_name")
    ]
    return table("raw_item_name matched_name map_ord score", rows)


def extract_activities(world: ReferenceDataset):
    taxonomy = "sector sub_sector activity materials unit"
    return select_columns(
        world.deliveries, f"{CELL_KEY} map_ord raw_item_name item_count {taxonomy}"
    )


def delivery_measures(world: ReferenceDataset):
    measures = "is_cash beneficiaries individuals activity_costing total_cost"
    return select_columns(world.deliveries, f"{CELL_KEY} map_ord item_count {measures}")


def validate_deliveries(world: ReferenceDataset):
    return select_columns(
        world.deliveries,
        f"{CELL_KEY} map_ord unmapped materials_service validation_status",
    )


def parse_activity_dates(world: ReferenceDataset):
    rows = select_columns(world.lines, "source_id row_no date_text")
    parsed = [(row, values.parse_date(row["date_text"])) for row in rows]
    return [
        row | {"start_date": d, "month_name": d and values.MONTHS[d.month - 1]}
        for row, d in parsed
    ]


def clean_place_names(world: ReferenceDataset):
    rows = [
        (field, name, values.clean_place(name), len(lines))
        for field in ("province", "municipality", "barangay")
        for name, lines in group_rows(world.lines, field).items()
        if name is not None
    ]
    return table("field raw_name clean_name row_count", rows)


def score_province_candidates(world: ReferenceDataset):
    rows = [
        (name, area["adm2_clean"], score, rank)
        for name in {values.clean_place(line["province"]) for line in world.lines}
        for rank, (score, area) in enumerate(world.gazetteer.ranking(2, "", name), 1)
    ]
    return table("clean_name adm2_clean score candidate_rank", rows)


def geocode_rows(world: ReferenceDataset):
    rows = select_columns(world.lines, "source_id row_no province municipality")
    return [
        row | world.gazetteer.codes(row["province"], row["municipality"])
        for row in rows
    ]


def geocode_barangays(world: ReferenceDataset):
    rows = []
    for village, records in group_rows(
        world.read("lake_records"), "mun_code barangay"
    ).items():
        if None not in village:
            best = world.gazetteer.best(4, *village)
            rows.append(
                (
                    *village,
                    best["adm4_new"],
                    best["adm4_clean"],
                    best["score"],
                    len(records),
                )
            )
    return table("mun_code barangay barangay_code matched_name score records", rows)


def unmatched_places(world: ReferenceDataset):
    rows = []
    for place, facts in group_rows(world.facts, "province municipality").items():
        codes = world.gazetteer.codes(*place)
        reasons = {
            "no_province": not values.clean_place(place[0]),
            "unknown_province": codes["prov_code"] is None,
            "no_municipality": not values.clean_place(place[1]),
            "unknown_municipality": codes["mun_code"] is None,
        }
        for reason in [reason for reason, applies in reasons.items() if applies][:1]:
            counts = (
                _count_distinct(facts, "source_id row_no"),
                _count_distinct(facts, "source_id"),
            )
            rows.append((*place, reason, codes["prov_code"], *counts))
    return table("province municipality reason prov_code row_count sources", rows)


def lake_geocode_backfill(world: ReferenceDataset):
    ungeocoded = [row for row in world.read("lake_records") if row["mun_code"] is None]
    rows = [
        (*place, *world.gazetteer.codes(*place).values(), len(records))
        for place, records in group_rows(
            ungeocoded, "province municipality_city"
        ).items()
    ]
    rows = table(
        "province municipality_city region_name prov_code mun_code records", rows
    )
    return [row for row in rows if row["prov_code"] is not None]


def flag_duplicate_mappings(world: ReferenceDataset):
    by_map_ord = group_rows(world.deliveries, "map_ord")
    rows = []
    by_normalized_name = group_rows(
        world.mapping.named, lambda row: row["raw_item_name"].strip().lower()
    )
    for row in world.mapping.named:
        name = row["raw_item_name"]
        copies = len(world.mapping.by_name[row["raw_item_name"]])
        flag = "DUPLICATE MAPPING" if copies > 1 else row["duplicate_flag"]
        shadowed = by_normalized_name[name.strip().lower()][0]["raw_item_name"] != name
        rows.append(
            (
                row["map_ord"],
                name,
                copies,
                flag,
                shadowed,
                (copies > 1) * len(by_map_ord[row["map_ord"]]),
            )
        )
    return table(
        "map_ord raw_item_name copies duplicate_flag shadowed multiplied_facts", rows
    )


def mapping_gap_audit(world: ReferenceDataset):
    by_map_ord = group_rows(world.deliveries, "map_ord")
    return [
        {
            "map_ord": row["map_ord"],
            "records": len(by_map_ord[row["map_ord"]]),
            "sources": _count_distinct(by_map_ord[row["map_ord"]], "source_id"),
            "spellings": _count_distinct(by_map_ord[row["map_ord"]], "raw_item_name"),
            "lacks_taxonomy": steps.is_unmapped(row),
            "lacks_quantity": not values.parse_number(row["quantity"]),
            "lacks_people": not values.parse_number(row["people_per_beneficiary"]),
            "lacks_cost": values.parse_number(row["unit_cost"]) is None,
        }
        for row in world.mapping.rows
    ]


def _group_unmatched_facts(world: ReferenceDataset) -> dict[str, list[dict]]:
    unmatched = [row for row in world.deliveries if row["map_ord"] is None]
    return group_rows(unmatched, lambda row: row["raw_item_name"].lower())


def unmapped_activity_backlog(world: ReferenceDataset):
    ranked = sorted(
        _group_unmatched_facts(world).items(), key=lambda item: (-len(item[1]), item[0])
    )
    rows = []
    for rank, (name, facts) in enumerate(ranked, 1):
        nearest, _, score = world.mapping.match(name, 0.6)
        usage = (
            len(facts),
            _count_distinct(facts, "source_id"),
            total(facts, "item_count"),
        )
        rows.append((name, *usage, nearest, score, rank))
    return table(
        "item_name facts sources total_count nearest_name nearest_score backlog_rank",
        rows,
    )


def ambiguous_activity_matches(world: ReferenceDataset):
    rows = []
    for name, facts in group_rows(world.facts, "raw_item_name").items():
        candidates = group_rows(
            world.mapping.ranking(name, 0.9),
            lambda m: m[1]["raw_item_name"].strip().lower(),
        )
        if len(candidates) > 1 and name.strip().lower() not in candidates:
            for rank, (candidate, [(score, first), *_]) in enumerate(
                candidates.items(), 1
            ):
                rows.append(
                    (name, candidate, first["map_ord"], score, rank, len(facts))
                )
    return table("raw_item_name candidate map_ord score candidate_rank facts", rows)


def mapping_change_impact(world: ReferenceDataset):
    mappings = {
        "old": world.mapping,
        "new": world.uploads.get(_get_latest_upload_id(world), Mapping([])),
    }
    rows = []
    for name, facts in group_rows(world.facts, "raw_item_name").items():
        rows.append({"raw_item_name": name})
        for version, mapping in mappings.items():
            deliveries = mapping.deliveries(facts)
            rows[-1] |= {
                f"{version}_match": mapping.match(name)[0],
                f"{version}_records": len(deliveries),
                f"{version}_flagged": len(_flagged(deliveries)),
                f"{version}_cost": total(deliveries, "total_cost"),
            }
    return rows


def dropped_count_cells(world: ReferenceDataset):
    rows = []
    for cell in (cell for tab in world.tabs.values() for cell in tab.cells()):
        count = cell["item_count"]
        recovered = values.parse_number(cell["cell_text"], commas=True)
        if count is not None and count < 0:
            rows.append(cell | {"reason": "negative", "recovered_count": None})
        elif count is None and (recovered or 0) > 0:
            rows.append(cell | {"reason": "thousands", "recovered_count": recovered})
        elif count is None and cell["cell_text"].strip() not in ("", "-"):
            rows.append(cell | {"reason": "text", "recovered_count": None})
    return select_columns(
        rows, f"{CELL_KEY} raw_item_name cell_text reason recovered_count"
    )


def detect_sheet_settings(world: ReferenceDataset):
    rows = []
    for source_id, raw_rows in group_rows(
        world.read("sheet_rows"), "source_id"
    ).items():
        static_counts = [
            len({c["static_name"] for c in steps.classify(r["cells"])} - {None})
            for r in raw_rows
        ]
        candidates = [
            (-n, r["sheet_name"] != DEFAULT_TAB, r["row_no"], r["sheet_name"])
            for n, r in zip(static_counts, raw_rows)
        ]
        neg_count, _, row_no, name = min(candidates)
        best = (name, row_no, -neg_count) if -neg_count >= 3 else (None, None, None)
        rows.append((source_id, *best, best[:2] == (DEFAULT_TAB, 9)))
    return table("source_id sheet_name header_row static_count is_default", rows)


def template_drift(world: ReferenceDataset):
    schemas = [
        (source_id, tab.columns) for source_id, tab in world.tabs.items() if tab.columns
    ]
    rows = []
    for layout, sources in group_rows(
        schemas, lambda s: "\n".join(c["header"] for c in s[1])
    ).items():
        by_role = group_rows(sources[0][1], "role")
        respelled = sum(c["header"] != c["static_name"] for c in by_role["static"])
        counts = (
            len(by_role["activity"]),
            len(by_role["dropped"]),
            8 - len(by_role["static"]),
            respelled,
        )
        rows.append(
            (layout, len(sources), min(source_id for source_id, _ in sources), *counts)
        )
    count_cols = "activity_columns dropped_columns missing_static respelled_static"
    return table(f"layout sources first_source_id {count_cols}", rows)


def total_cell_audit(world: ReferenceDataset):
    def classify_fact(fact: dict) -> str:
        labels = {"row": fact["cells"][1] or "", "column": fact["raw_item_name"]}
        return next(
            (k for k, text in labels.items() if text.strip().lower() == "total"),
            "detail",
        )

    rows = []
    for source_id, facts in group_rows(world.facts, "source_id").items():
        by_kind = group_rows(facts, classify_fact)
        if totals := total(by_kind["row"] + by_kind["column"], "item_count"):
            detail = total(by_kind["detail"], "item_count")
            counts = (len(by_kind["row"]), len(by_kind["column"]))
            rows.append(
                (source_id, *counts, totals, detail, totals / (totals + detail))
            )
    return table(
        "source_id row_total_facts column_total_facts total_count detail_count inflated_share",
        rows,
    )


def review_queue(world: ReferenceDataset):
    rows = [
        r | {"cell_ref": f"{column_letters(r['col_no'])}{r['row_no']}"}
        for r in _flagged(world.deliveries)
    ]
    return select_columns(
        rows,
        f"{CELL_KEY} map_ord file_name chapter cell_ref raw_item_name cell_text validation_status",
    )


def chapter_quality_summary(world: ReferenceDataset):
    rows = []
    for chapter, records in group_rows(
        world.deliveries, lambda d: steps.label(d["chapter"]) or None
    ).items():
        statuses = Counter(row["validation_status"] for row in records)
        report = steps.build_5w_report(records, world.gazetteer)
        null_counts = [
            sum(row[name] is None for row in report)
            for name in ("start_date", "mun_code")
        ]
        counts = [statuses[status] for status in STATUSES]
        rows.append(
            (
                chapter,
                len(records),
                _count_distinct(records, "source_id"),
                *counts,
                *null_counts,
            )
        )
    count_cols = (
        "for_validation check_mapping check_beneficiaries check_both check_duplicate"
    )
    return table(f"chapter records sources {count_cols} undated uncoded", rows)


def daily_operations_totals(world: ReferenceDataset):
    dated = [
        row
        | {
            "chapter": steps.label(row["chapter"]) or None,
            "day": row["start_date"].date(),
        }
        for row in world.deliveries
        if row["start_date"]
    ]
    rows = []
    for series_key, deliveries in group_rows(
        dated, "chapter intervention_type unit"
    ).items():
        for day, daily in group_rows(deliveries, "day").items():
            cumulative = [row for row in deliveries if row["day"] <= day]
            rolling_7d = [row for row in cumulative if (day - row["day"]).days < 7]
            beneficiaries = sum((row["beneficiaries"] or 0 for row in daily), 0.0)
            quantities = [
                total(window, "item_count")
                for window in (daily, rolling_7d, cumulative)
            ]
            rows.append((*series_key, day, beneficiaries, *quantities))
    metric_cols = "beneficiaries qty qty_7_days qty_to_date"
    return table(f"chapter intervention_type unit activity_day {metric_cols}", rows)


def _group_versions(world: ReferenceDataset) -> list[list[dict]]:
    entries = sorted(
        world.read("drive_files"), key=lambda e: (e["modified_at"], e["source_id"])
    )
    reports = group_rows(
        [e for e in entries if not e["trashed"]], "parent_key file_name mime_type"
    )
    return [versions for key, versions in reports.items() if None not in key]


def resubmission_diff(world: ReferenceDataset):
    by_source = group_rows(world.facts, "source_id")
    rows = []

    def sum_counts_by_key(source_id: int) -> dict:
        key = "raw_item_name date_text province municipality barangay"
        return {
            k: total(facts, "item_count")
            for k, facts in group_rows(by_source[source_id], key).items()
        }

    for versions in _group_versions(world):
        ids = [
            v["source_id"]
            for v in versions
            if v["mime_type"] == "application/x-hosted-sheet"
        ]
        for old_id, new_id in zip(ids, ids[1:]):
            old, new = sum_counts_by_key(old_id), sum_counts_by_key(new_id)
            common = old.keys() & new.keys()
            changed = sum(abs(old[key] - new[key]) > 1e-6 for key in common)
            counts = (
                len(new) - len(common),
                len(old) - len(common),
                changed,
                len(common) - changed,
            )
            rows.append((new_id, old_id, *counts))
    return table("source_id previous_source_id added removed changed unchanged", rows)


def latest_version_totals(world: ReferenceDataset):
    outdated = {
        entry["source_id"]
        for versions in _group_versions(world)
        for entry in versions[:-1]
    }
    outdated |= {
        entry["source_id"] for entry in world.read("drive_files") if entry["trashed"]
    }
    rows = []
    for item, records in group_rows(world.deliveries, "materials_service unit").items():
        by_outdated = group_rows(records, lambda row: row["source_id"] in outdated)
        new, old = by_outdated[False], by_outdated[True]
        current_totals = (len(new), total(new, "item_count"), total(new, "total_cost"))
        rows.append((*item, *current_totals, len(old), total(old, "item_count")))
    return table(
        "materials_service unit records item_count total_cost outdated_records outdated_count",
        rows,
    )


def _cluster_names(weights: dict[str, int]) -> list[tuple]:
    components = connected_components(weights, lambda a, b: values.ratio(a, b) >= 90)
    return [
        (
            name,
            weights[name],
            min(members, key=lambda n: (-weights[n], n)),
            len(members),
            sum(map(weights.get, members)),
        )
        for name, members in components.items()
    ]


def activity_name_clusters(world: ReferenceDataset):
    weights = {
        name: len(facts) for name, facts in _group_unmatched_facts(world).items()
    }
    return table(
        "item_name facts cluster_name cluster_size cluster_facts",
        _cluster_names(weights),
    )


def site_name_clusters(world: ReferenceDataset):
    villages = group_rows(
        world.read("lake_records"),
        lambda r: (r["mun_code"], values.clean_place(r["barangay"])),
    )
    rows = []
    for (mun_code, village), records in villages.items():
        name_counts = Counter(
            filter(
                None,
                (
                    values.normalize_whitespace(r["place_name"] or "").lower()
                    for r in records
                ),
            )
        )
        if village and mun_code is not None:
            rows += [
                (mun_code, village, *cluster[:-1])
                for cluster in _cluster_names(name_counts)
            ]
    return table("mun_code village site_name records canonical_name spellings", rows)


def cluster_sheets(line_sets: dict[int, set]) -> list[dict]:
    """Cluster sheets into families (connected components) by the overlap of their line sets."""

    def is_similar(a: int, b: int) -> bool:
        return len(line_sets[a] & line_sets[b]) >= max(
            2, min(len(line_sets[a]), len(line_sets[b])) / 2
        )

    components = connected_components(
        [source_id for source_id in line_sets if line_sets[source_id]], is_similar
    )
    rows = [
        (i, len(line_sets[i]), min(members), len(members))
        for i, members in components.items()
    ]
    return table("source_id distinct_lines family_id family_size", rows)


def copied_sheet_families(world: ReferenceDataset):
    line_sets = {}
    for source_id, tabs in world.sources["sheet"].items():
        lines = [
            tuple(filter(None, r["cells"] or []))
            for r in tabs.get(DEFAULT_TAB, [])
            if r["row_no"] > 9
        ]
        line_sets[source_id] = {line for line in lines if len(line) >= 5}
    return cluster_sheets(line_sets)


def stream_sheet_rows(world: ReferenceDataset):
    rows = [
        (
            *column,
            len(facts),
            total(facts, "item_count"),
            max(fact["row_no"] for fact in facts),
        )
        for column, facts in group_rows(
            world.facts, "source_id col_no raw_item_name"
        ).items()
    ]
    return table("source_id col_no raw_item_name facts total_count last_row_no", rows)


def stream_cell_edits(world: ReferenceDataset):
    edits = sorted(
        world.read("cell_edits"), key=lambda edit: (edit["edited_at"], edit["edit_id"])
    )
    rows = []
    for (source_id, col_no), column_edits in group_rows(
        [e for e in edits if e["row_no"] > 9], "source_id col_no"
    ).items():
        tab = world.tabs.get(source_id, steps.Tab([]))
        if (header := tab.activities.get(col_no)) is not None:
            texts = {line["row_no"]: line["cells"].get(col_no) for line in tab.lines}
            texts |= {edit["row_no"]: edit["new_text"] for edit in column_edits}
            counts = [
                n
                for text in texts.values()
                if (n := steps.parse_count(text, header) or 0) > 0
            ]
            rows.append(
                (
                    source_id,
                    col_no,
                    header,
                    _count_distinct(column_edits, "edit_id"),
                    len(counts),
                    sum(counts, 0.0),
                )
            )
    return table("source_id col_no raw_item_name edits facts total_count", rows)


stream_workbook_arrivals = consolidate_workbooks_5w


def near_duplicate_deliveries(world: ReferenceDataset):
    def get_blocking_key(row: dict) -> tuple:
        village = values.clean_place(row["barangay"]) or None
        return row["mun_code"], village, row["materials_service"], row["item_count"]

    candidates = []
    for key, rows in group_rows(
        [r for r in world.read("lake_records") if r["start_date"]], get_blocking_key
    ).items():
        for a, b in permutations(rows if None not in key else [], 2):
            days_apart = abs((a["start_date"].date() - b["start_date"].date()).days)
            if a["record_hash"] < b["record_hash"] and days_apart <= 2:
                same_file = a["source_filename"] == b["source_filename"] is not None
                candidates.append(
                    (a["record_hash"], b["record_hash"], days_apart, same_file)
                )
    pairs = group_rows(candidates, lambda candidate: candidate[:2])
    rows = [
        (*pair, min(c[2] for c in group), any(c[3] for c in group))
        for pair, group in pairs.items()
    ]
    return table("hash_a hash_b days_apart same_file", rows)


def people_reached(world: ReferenceDataset):
    valid_records = [
        row
        | {
            "month": f"{row['start_date']:%Y-%m}",
            "village": values.clean_place(row["barangay"]),
        }
        for row in world.read("lake_records")
        if row["start_date"]
        and row["mun_code"] is not None
        and (row["individuals"] or 0) > 0
    ]
    rows = []
    for area_month, records in group_rows(valid_records, "mun_code month").items():
        villages = [
            group_rows(village, "materials_service")
            for village in group_rows(records, "village").values()
        ]
        reach = sum(
            max(total(item, "individuals") for item in village.values())
            for village in villages
        )
        rows.append((*area_month, len(villages), reach, total(records, "individuals")))
    return table(
        "mun_code activity_month villages people_reached gross_individuals", rows
    )
