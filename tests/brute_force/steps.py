"""Brute-force reference implementation of the consolidation steps, applied per sheet."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache, cached_property
from itertools import combinations

import pyarrow.parquet as pq

from reliefgrid.schemas import FIVE_W, OPCEN
from reliefgrid.settings import STATIC_COLUMNS
from tests.brute_force import files, values

DEFAULT_TAB = "Chapter Relief"
NULL_VALUES = {
    None,
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "None",
    "NULL",
    "null",
    "NaN",
    "nan",
}


def select_columns(rows: Iterable[dict], columns: str) -> list[dict]:
    return [{name: row[name] for name in columns.split()} for row in rows]


def table(columns: str, rows: Iterable[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def group_rows(rows: Iterable, key: str | Callable) -> dict:
    """Group rows by a key function, a single column, or several space-separated columns."""
    groups = defaultdict(list)
    for row in rows:
        if callable(key):
            groups[key(row)].append(row)
        else:
            groups[
                tuple(row[name] for name in key.split()) if " " in key else row[key]
            ].append(row)
    return groups


def total(rows: Iterable[dict], column: str) -> float:
    return float(sum(row[column] for row in rows))


def connected_components(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(list(components), 2):
        if has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@cache
def _match_static_column(header: str) -> tuple[float, str | None]:
    candidates = [
        name for name in STATIC_COLUMNS.values() if 0.7 < len(header) / len(name) < 1.4
    ]
    scores = [(values.ratio(header.lower(), name.lower()), name) for name in candidates]
    return max([score for score in scores if score[0] >= 89.5], default=(0, None))


def classify(cells: list | None) -> list[dict]:
    names = [cell or f"Unnamed: {index}" for index, cell in enumerate(cells or [])]
    suffixes = [names[:index].count(name) for index, name in enumerate(names)]
    headers = [
        values.normalize_whitespace(f"{name}.{n}" if n else name)
        for name, n in zip(names, suffixes)
    ]
    matches = [_match_static_column(header) for header in headers]
    columns = []
    for index, (header, (_, name)) in enumerate(zip(headers, matches)):
        is_best_match = (
            name and matches.index(max(m for m in matches if m[1] == name)) == index
        )
        role = "static" if is_best_match else "dropped" if name else "activity"
        columns.append(
            {"col_no": index + 1, "header": header, "static_name": name, "role": role}
        )
    return columns


def parse_count(text: str | None, header: str, repairs: bool = False) -> float | None:
    return values.parse_number(
        text, repairs or header in ("COST", "Quantity", "People_Per_Beneficiary")
    )


class Tab:
    """A single tab of a source, parsed using the given header row."""

    def __init__(self, rows: list[dict], header_row: int = 9):
        header = [row for row in rows if row["row_no"] == header_row]
        self.has_header = bool(header)
        self.columns = classify(header[0]["cells"]) if header else []
        self.activities = {
            c["col_no"]: c["header"] for c in self.columns if c["role"] == "activity"
        }
        self.data = [row for row in rows if header and row["row_no"] > header_row]
        self.data_rows = max((row["row_no"] for row in rows), default=0) - header_row

    @cached_property
    def lines(self) -> list[dict]:
        positions = {
            c["static_name"]: c["col_no"] for c in self.columns if c["role"] == "static"
        }
        lines = []
        for row in self.data:
            cells = dict(enumerate(row["cells"] or [], 1))
            raw = {
                field: cells.get(positions.get(name))
                for field, name in STATIC_COLUMNS.items()
            }
            fields = {
                field: None if text in NULL_VALUES else text
                for field, text in raw.items()
            }
            file_name = "Unknown" if row["file_name"] is None else row["file_name"]
            lines.append(row | fields | {"file_name": file_name, "cells": cells})
        return lines

    def cells(self, repairs: bool = False) -> list[dict]:
        return [
            line
            | {"col_no": col_no, "raw_item_name": header, "cell_text": text}
            | {"item_count": parse_count(text, header, repairs)}
            for line in self.lines
            for col_no, header in self.activities.items()
            if (text := line["cells"].get(col_no))
        ]

    def facts(self, repairs: bool = False) -> list[dict]:
        return [cell for cell in self.cells(repairs) if (cell["item_count"] or 0) > 0]


class Mapping:
    """An activity mapping that fuzzy-matches item names with a full scan of its rows."""

    def __init__(self, rows: list[dict]):
        self.rows = sorted(rows, key=lambda row: row["map_ord"])
        self.named = [row for row in self.rows if row["raw_item_name"] is not None]
        self.by_name = group_rows(self.named, "raw_item_name")
        self.ranking = cache(self._ranking)

    def _ranking(self, name: str, cutoff: float) -> list[tuple[float, dict]]:
        query, scored = name.strip().lower(), []
        for row in self.named:
            candidate = row["raw_item_name"].strip().lower()
            if 2 * min(len(query), len(candidate)) >= (cutoff - 0.01) * (
                len(query) + len(candidate)
            ):
                scored.append((values.gestalt(query, candidate), row))
        return sorted(
            [pair for pair in scored if pair[0] >= cutoff], key=lambda pair: -pair[0]
        )

    def match(self, name: str, cutoff: float = 0.9) -> tuple:
        for score, row in self.ranking(name, cutoff):
            return row["raw_item_name"], row["map_ord"], score
        return None, None, None

    def deliveries(self, facts: list[dict], repairs: bool = False) -> list[dict]:
        null_item = dict.fromkeys(["map_ord", *files.HEADER_ALIASES])
        deliveries = []
        for fact in facts:
            items = self.by_name.get(self.match(fact["raw_item_name"])[0], [null_item])
            flag = (
                {"duplicate_flag": "DUPLICATE MAPPING"}
                if repairs and len(items) > 1
                else {}
            )
            deliveries += [add_measures(item | fact | flag, repairs) for item in items]
        return deliveries


def label(text: str | None) -> str:
    return (text or "").strip().upper()


def is_unmapped(row: dict) -> bool:
    return (
        label(row["sector"]) in ("", "NEEDS MAPPING")
        or label(row["activity"]) == "NEEDS MAPPING"
    )


def add_measures(row: dict, repairs: bool) -> dict:
    numeric_columns = ("quantity", "people_per_beneficiary", "unit_cost")
    quantity, people, cost = (
        values.parse_number(row[name], repairs) for name in numeric_columns
    )
    is_cash = label(row["unit"]) in ("PESOS", "PHP", "CASH", "PESO")
    unmapped = is_unmapped(row)
    beneficiaries = row["item_count"] / quantity if quantity and not is_cash else None
    statuses = [["For Validation", "Check Beneficiaries"], ["Check Mapping", "Check"]]
    status = statuses[unmapped][beneficiaries is None]
    is_duplicate = row["duplicate_flag"] == "DUPLICATE MAPPING"
    start_date = values.parse_date(row["date_text"])
    return row | {
        "is_cash": is_cash,
        "unmapped": unmapped,
        "beneficiaries": beneficiaries,
        "individuals": (
            beneficiaries * people if people and beneficiaries is not None else None
        ),
        "activity_costing": cost or 0.0,
        "total_cost": row["item_count"] * (cost or 0.0),
        "materials_service": row["raw_item_name" if unmapped else "materials"],
        "intervention_type": row[
            "activity" if label(row["sector"]) else "raw_item_name"
        ],
        "validation_status": "Check - Duplicate Mapping" if is_duplicate else status,
        "start_date": start_date,
        "month_name": start_date and values.MONTHS[start_date.month - 1],
    }


class Gazetteer:
    """A gazetteer that fuzzy-matches a place name against every area under a given parent."""

    def __init__(self, rows: list[dict]):
        self.rows = sorted(rows, key=lambda row: row["gaz_ord"])
        self.children = {2: {"": self.rows}} | {
            level: group_rows(self.rows, f"adm{level - 1}_new") for level in (3, 4)
        }
        self.ranking = cache(self._ranking)

    def _ranking(
        self, level: int, parent: str | None, name: str
    ) -> list[tuple[float, dict]]:
        areas = group_rows(self.children[level].get(parent, []), f"adm{level}_clean")
        scored = [
            (values.weighted(name, area or ""), rows[0]) for area, rows in areas.items()
        ]
        matches = [pair for pair in scored if pair[0] >= 80 and parent is not None]
        return sorted(matches, key=lambda pair: -pair[0])

    def best(
        self, level: int, parent: str | None, raw_name: str | None, saints: bool = False
    ) -> dict:
        for score, row in self.ranking(
            level, parent, values.clean_place(raw_name, saints)
        ):
            return row | {"score": score}
        return defaultdict(lambda: None)

    def codes(
        self, province: str | None, municipality: str | None, saints: bool = False
    ) -> dict:
        province_match = self.best(2, "", province, saints)
        municipality_match = self.best(
            3, province_match["adm2_new"], municipality, saints
        )
        return {
            "region_name": province_match["adm1_en"],
            "prov_code": province_match["adm2_new"],
            "mun_code": municipality_match["adm3_new"],
        }


def build_5w_report(
    deliveries: list[dict], gazetteer: Gazetteer, saints: bool = False
) -> list[dict]:
    constants = {"organisation": "Relief Society", "report_source": "Chapter Report"}
    source_columns = {
        "implementing_partner": "donor",
        "sector_cluster": "sector",
        "municipality_city": "municipality",
        "remarks": "comments",
        "source_filename": "file_name",
        "source_row_number": "row_no",
    }
    rows = (
        d | constants | gazetteer.codes(d["province"], d["municipality"], saints)
        for d in deliveries
    )
    columns = [*FIVE_W.names, "source_id", "col_no", "map_ord"]
    return [
        {name: row.get(source_columns.get(name, name)) for name in columns}
        for row in rows
    ]


def build_opcen_report(deliveries: list[dict]) -> list[dict]:
    source_columns = {
        "activity_date": "start_date",
        "exact_location": "place_name",
        "qty": "item_count",
        "menu": "comments",
        "partners": "donor",
    }
    columns = [*OPCEN.names, "source_id", "row_no", "col_no", "map_ord"]
    return [
        {name: row.get(source_columns.get(name, name)) for name in columns}
        for row in deliveries
    ]


class ReferenceDataset:
    """A folder of Parquet tables, with cached intermediate results shared across tests."""

    def __init__(self, folder: str):
        self.read = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    @cached_property
    def mapping(self) -> Mapping:
        return Mapping(self.read("activity_mapping"))

    @cached_property
    def gazetteer(self) -> Gazetteer:
        return Gazetteer(self.read("admin_areas"))

    @cached_property
    def uploads(self) -> dict[int, Mapping]:
        return {
            u["mapping_id"]: Mapping(files.read_mapping(u)[1])
            for u in self.read("mapping_files")
        }

    @cached_property
    def sources(self) -> dict[str, dict]:
        """Rows keyed by source kind, source ID and tab name. A corrupt source maps to None."""
        sheets = group_rows(self.read("sheet_rows"), "source_id")
        workbooks = {}
        for file in self.read("workbook_files"):
            tabs = files.workbook_tabs(file["file_bytes"])
            workbooks[file["source_id"]] = tabs and {
                name: [
                    file | {"row_no": n, "cells": row}
                    for n, row in files.to_dense_rows(cells).items()
                ]
                for name, cells in tabs.items()
            }
        return {
            "sheet": {i: group_rows(rows, "sheet_name") for i, rows in sheets.items()},
            "workbook": workbooks,
        }

    def open(
        self,
        kind: str,
        source_id: int | None,
        tab_name: str = DEFAULT_TAB,
        header_row: int = 9,
    ) -> tuple:
        """Open a tab of a source and return (error code or None, tab)."""
        if source_id not in self.sources[kind]:
            return "not_found", Tab([])
        tabs = self.sources[kind][source_id]
        if tabs is None or tab_name not in tabs:
            return "corrupt" if tabs is None else "sheet_missing", Tab([])
        tab = Tab(tabs[tab_name], header_row)
        return None if tab.has_header else "too_short", tab

    @cached_property
    def tabs(self) -> dict[int, Tab]:
        return {
            source_id: self.open("sheet", source_id)[1]
            for source_id in self.sources["sheet"]
        }

    @cached_property
    def lines(self) -> list[dict]:
        return [line for tab in self.tabs.values() for line in tab.lines]

    @cached_property
    def facts(self) -> list[dict]:
        return [fact for tab in self.tabs.values() for fact in tab.facts()]

    @cached_property
    def deliveries(self) -> list[dict]:
        return self.mapping.deliveries(self.facts)

    @cached_property
    def workbook_deliveries(self) -> list[dict]:
        tabs = [
            self.open("workbook", source_id)[1]
            for source_id in self.sources["workbook"]
        ]
        return self.mapping.deliveries([fact for tab in tabs for fact in tab.facts()])


load_reference_dataset = cache(ReferenceDataset)
