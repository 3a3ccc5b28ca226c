"""Generate small test tables with many edge cases.

All data is synthetic, including the links, the typos and the corrupt files.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reliefgrid import schemas
from reliefgrid.settings import STATIC_COLUMNS
from reliefgrid.sources.links import FOLDER_TYPE, HOSTED_SHEET_TYPE, WORKBOOK_TYPES
from reliefgrid.sources.mappings import MAPPING_HEADER_ALIASES
from tests.brute_force.values import record_hash
from tests.workbooks import sheet_xml, build_workbook

NBSP = "\N{NO-BREAK SPACE}"
SHEET_NAME = "Chapter Relief"

SCHEMAS = {
    "sheet_rows": schemas.SHEET_ROW_SCHEMA,
    "workbook_files": schemas.WORKBOOK_FILE_SCHEMA,
    "drive_files": schemas.DRIVE_FILE_SCHEMA,
    "run_requests": f"{schemas.REQUEST_SCHEMA}, requested_by string, requested_at timestamp_ntz",
    "cell_edits": schemas.CELL_EDIT_SCHEMA,
    "activity_mapping": "map_ord bigint, "
    + ", ".join(f"{name} string" for name in MAPPING_HEADER_ALIASES),
    "mapping_files": "mapping_id bigint, file_name string, uploaded_at timestamp_ntz, "
    "file_bytes binary",
    "admin_areas": "gaz_ord bigint, adm1_en string, adm2_new string, adm2_clean string, "
    "adm3_new string, adm3_clean string, adm4_new string, adm4_clean string",
    "report_batches": schemas.REPORT_BATCH_SCHEMA,
    "lake_records": schemas.LAKE_SCHEMA,
    "record_reviews": schemas.REVIEW_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def options(text: str) -> list[str | None]:
    """Split a pipe-delimited string into values and append ``None``."""
    return [*text.split("|"), None]


ITEMS = options(
    "Food Packs|Food Packs|food packs |Hygiene Kits|Cash Grant|Hot Meals|Jerry Cans|Shelter Kit A|"
    "Shelter Kit B|Blankets|Blankets|Water 🌊 Trucking|ΟΔΟΣ Kits|Tea|X| |Other Items|Unnamed: 9"
)
UNMAPPED_ITEMS = options(
    "Solar Lamps|Shelter Kit C|Pet Feed| total |COST|Quantity|Count||  |Province"
)
COUNTS = options(
    "1|2|7|12|30|2.5|8000|0|0.0|-0|-3|-1,5|1,200|3,5|+7|007|12.|.5|1e2|1E-2|1e999|1e-999|"
    f" 4 |{NBSP}5|6\n|5d|NaN|inf|0x1p3|1_0|１２|12 packs|n/a|#REF!|-| - |.|,|| "
)
DATES = options(
    "11/05/2025|11/6/2025|11/12/2025|3/4/25|25/12/2024|02/30/2025|2/29/2024|2025-03-09 02:30:00|"
    "2025-11-02 01:30:00|2025-01-31|2025-1-5|2025-01-31 24:00:00|1582-10-10|0000-01-01|"
    f"{NBSP}1/2/2024 |MARCH 4, 2025|sep 30, 2025|Sept 3, 2025|May 1, 2025|13/13/13|"
    "001/2/2024|45611|2025|Nov 3-5|soon|N/A|"
)
PROVINCES = options(
    "cebu|batangas|davao del norte|davao del sur|las pinas|north-strasse|o|sur sur"
)
TOWNS = options(
    "bogo|lipa|santo tomas|santa rosa|san jose|zone 2east|lapulapu|a|poblacion 13"
)
PLACE_NAME_TEMPLATES = (
    *["{}"] * 5,
    "City of {}",
    "{} (x) y (z)\n(",
    "Brgy.{}",
    "{} II II III",
    NBSP + "{} ",
    "Province of {}, Region IV-A",
)
EDGE_CASE_PLACES = options(
    "Sta. Rosa|St. Jose|West. Jose|Davao|sur del Davao|Las Piñas|North Straße|City|None|"
)
SITES = options(
    f"Central School|central{NBSP} school|Central Schools|Covered Court|Gym| |"
)
REMARKS = options(
    'first wave|"quoted", with comma|two\nlines|a\r\nb|D:\\new\\| padded |#1 🌊||'
    + "long " * 4000
)
UNITS = options("pack|kit|kit| Pesos |php|")
SECTORS = options("Food|Food|WASH|Shelter|food| needs mapping| |")
NUMBERS = options("1|1|2|5|450|0.5|0|-2|1,250.00|varies|")


class TableGenerator(random.Random):
    """Generate random rows for all tables from a single seed."""

    def typo(self, text: str | None, probability: float = 0.3) -> str | None:
        while text and self.random() < probability:
            pos = self.randrange(len(text))
            inserted = self.choice(["", "", "e", "s", " ", "  ", "ñ", "\n", "🌊"])
            text = text[:pos] + inserted + text[pos + self.randrange(2) :]
            text = self.choice([text, text, text, text.upper()])
        return text

    def place(self, names: list) -> str | None:
        name = self.typo(
            self.choice(names if self.random() < 0.8 else EDGE_CASE_PLACES)
        )
        return name and self.choice(PLACE_NAME_TEMPLATES).format(name.title())

    def moment(self) -> datetime:
        return datetime(2024, 11, 3, 1, 30) + timedelta(
            days=self.choice([0, 1, 2, 30, 126, 127, 300])
        )

    def tabs(self, longest: int) -> dict[str, dict]:
        static_generators = {
            "date_text": lambda: self.choice(DATES),
            "place_name": lambda: self.choice(SITES),
            "barangay": lambda: self.place(TOWNS),
            "municipality": lambda: self.place(TOWNS),
            "province": lambda: self.place(PROVINCES),
            "chapter": lambda: self.choice(options("Cebu| cebu|Lipa|Straße| ")),
            "donor": lambda: self.choice(options("Donor A|NULL|TOTAL")),
            "comments": lambda: self.choice(REMARKS),
        }
        columns = [
            (self.typo(STATIC_COLUMNS[f], 0.2), v)
            for f, v in static_generators.items()
            if self.random() < 0.9
        ]
        names = self.choices(ITEMS + UNMAPPED_ITEMS, k=self.choice([0, 6, 12, 25]))
        columns += [(self.typo(name), lambda: self.choice(COUNTS)) for name in names]
        if self.random() < 0.3:
            self.shuffle(columns)
        header_row = self.choice([9] * 8 + [1, 7, 10])
        rows = {1: ["Relief record"], header_row: [name for name, _ in columns]}
        for row_no in self.sample(
            [*range(header_row + 1, 30), 5000, longest], self.choice([0, 3, 9, 14])
        ):
            cells = [generate_value() for _, generate_value in columns]
            edge_case_rows = [
                None,
                [],
                cells[:5],
                [*cells, "3"],
                [" Total", *cells[1:]],
            ]
            rows[row_no] = (
                cells if self.random() < 0.75 else self.choice(edge_case_rows)
            )
        if self.random() < 0.1:
            rows[header_row] = self.choice([None, []])
        names = self.choice(
            [[SHEET_NAME]] * 6 + [["Sheet1"], ["chapter relief"], ["Old", SHEET_NAME]]
        )
        return dict.fromkeys(names, rows)

    def sheet_rows(self) -> list[tuple]:
        sheets = {source_id: self.tabs(longest=10**12) for source_id in range(1, 31)}
        for source_id in range(31, 46):
            merged_rows = self.choice(list(sheets.values())).get(
                SHEET_NAME, {}
            ) | sheets[source_id - 9].get(SHEET_NAME, {})
            sheets[source_id] = {
                SHEET_NAME: {
                    n: cells for n, cells in merged_rows.items() if self.random() < 0.8
                }
            }
        return [
            (
                source_id,
                self.choice([f"report {source_id}"] * 9 + [None]),
                name,
                row_no,
                cells,
            )
            for source_id, tabs in sheets.items()
            for name, rows in tabs.items()
            for row_no, cells in rows.items()
        ]

    def workbook_files(self) -> list[tuple]:
        workbooks = [
            {n: sheet_xml(rows) for n, rows in self.tabs(longest=9000).items()}
            for _ in range(14)
        ]
        contents = [build_workbook(tabs) for tabs in [*workbooks, {SHEET_NAME: ""}]]
        contents += [None, b"", b"a,b\n1,2\n", contents[0][:300]]
        file_names = options("report.xlsx|report.xlsx|_a/b:c%20#.xlsx|" + "n" * 300)
        return [
            (n, self.choice(file_names), self.moment(), content)
            for n, content in enumerate(contents, 42)
        ]

    def drive_files(self) -> list[tuple]:
        mime_types = (
            [HOSTED_SHEET_TYPE] * 42
            + self.choices(WORKBOOK_TYPES, k=21)
            + ["text/plain"] * 2
        )
        parents = [f"f{n}" for n in range(5)] + [None, "unlisted"]
        entries = [
            (f"k{n}", self.choice(parents), mime_type)
            for n, mime_type in enumerate(mime_types, 2)
        ]
        folder_edges = [(self.randrange(9), self.randrange(11)) for _ in range(12)]
        folder_edges += [(n, n + 1) for n in range(20, 39)] + [
            (0, 20),
            (50, 50),
            (51, 52),
            (52, 51),
        ]
        entries += [
            (f"f{key}", f"f{parent}", FOLDER_TYPE) for key, parent in folder_edges
        ]
        return [
            (
                n,
                key,
                parent,
                self.choice(options("a|a|a|A")),
                mime_type,
                self.random() < 0.08,
                self.moment(),
            )
            for n, (key, parent, mime_type) in enumerate(entries, 2)
        ]

    def run_requests(self) -> list[tuple]:
        folder_url = "drive.example.com/drive/folders/"
        sheet_url = "https://docs.example.com/spreadsheets/d/"
        edge_case_urls = options(
            f"{folder_url}|{folder_url}?id=f1|{sheet_url}|{sheet_url.upper()}k3|{sheet_url}k3 {folder_url}f2|{sheet_url}f1|"
        )
        urls = edge_case_urls + [
            f" {folder_url}f{self.randrange(7)}?usp=x" for _ in range(15)
        ]
        urls += [f"{sheet_url}k{self.randrange(70)}/edit" for _ in range(60)]
        return [
            (
                request_id,
                url,
                self.choice([None, SHEET_NAME, SHEET_NAME, SHEET_NAME, "Sheet1"]),
                self.choice([None, 9, 9, 9, 9, 1, 7, 10, 2**31 - 1]),
                self.choice(["5W", "OpCen"]),
                self.choice([None] * 9 + [1, 1, 2, 2, 3, 3, 4, 7, 99]),
                None,
                self.moment(),
            )
            for request_id, url in enumerate(urls, 1)
        ]

    def cell_edits(self) -> list[tuple]:
        cells = [
            (self.randrange(12), self.randrange(8, 16), self.randrange(20))
            for _ in range(150)
        ]
        edits = [
            (n, *self.choice(cells), self.choice(COUNTS), self.moment())
            for n in range(300)
        ]
        return edits + edits[::7]

    def mapping_rows(self) -> list[list]:
        activities = options("Feeding|Repair|Repair|NEEDS MAPPING")
        flags = [None] * 8 + ["DUPLICATE MAPPING"]
        column_choices = (
            SECTORS,
            SECTORS,
            activities,
            ITEMS,
            UNITS,
            NUMBERS,
            NUMBERS,
            NUMBERS,
            SITES,
            flags,
        )
        return [
            [name, *map(self.choice, column_choices)]
            for name in self.sample(ITEMS, len(ITEMS))
        ]

    def activity_mapping(self) -> list[tuple]:
        return [(3 * n, *row) for n, row in enumerate(self.mapping_rows())]

    def mapping_files(self) -> list[tuple]:
        def build_table(**header_overrides: str) -> list[list]:
            headers = [
                header_overrides.get(name, aliases[0])
                for name, aliases in MAPPING_HEADER_ALIASES.items()
            ]
            note_row = [*[None] * len(headers), "only a note"]
            return [
                [*headers, "Sector", "Sub-Sector"],
                *self.mapping_rows(),
                [],
                ["", ""],
                note_row,
                ["a\r\nb"],
            ]

        def to_csv_bytes(rows: list[list]) -> bytes:
            buffer = io.StringIO()
            csv.writer(buffer).writerows(rows)
            return buffer.getvalue().encode("utf-8-sig")

        mapping_xml = sheet_xml(
            dict(enumerate(build_table(sub_sector="Sub Sector", unit="unit"), 1))
        )
        uploads = [
            ("full.csv", to_csv_bytes(build_table())),
            ("book.xlsx", build_workbook({"First": mapping_xml, "Second": ""})),
            ("no prices.csv", to_csv_bytes(build_table(unit_cost="Cost"))),
            ("latin.csv", "RawItemName\nPiña".encode("latin-1")),
            ("empty.csv", b""),
            ("upper.CSV", to_csv_bytes(build_table())),
            ("null.xlsx", None),
            (
                "late headings.xlsx",
                build_workbook({"First": sheet_xml(dict(enumerate(build_table(), 2)))}),
            ),
        ]
        return [
            (n, name, self.moment(), content)
            for n, (name, content) in enumerate(uploads, 1)
        ]

    def admin_areas(self) -> list[tuple]:
        rows = [
            (
                f"Region {p % 3}",
                f"0{p}",
                province,
                f"0{p}{t}",
                town,
                f"0{p}{t}{v}",
                village,
            )
            for p, province in enumerate([*PROVINCES, "cebu", ""])
            for t, town in enumerate(self.choices(TOWNS, k=6))
            for v, village in enumerate(self.choices(TOWNS, k=4))
        ]
        self.shuffle(rows)
        return [
            (n, *[None if self.random() < 0.03 else v for v in row])
            for n, row in enumerate(rows, 1)
        ]

    def delivery(self) -> dict:
        prov_code = self.choice(["00", "00", "01", None])
        return {
            "start_date": self.choice(
                [None, datetime(2025, 3, 9, 2, 30, 0, 500), *[self.moment()] * 8]
            ),
            "region_name": self.choice(options("Region 0|Region 1")),
            "province": self.place(PROVINCES),
            "prov_code": prov_code,
            "municipality_city": self.place(TOWNS),
            "mun_code": prov_code
            and self.choice([f"{prov_code}0"] * 4 + [f"{prov_code}1", None]),
            "barangay": self.place(TOWNS[:2]),
            "activity": self.choice(options("Feeding|")),
            "materials_service": self.choice(
                options("Rice|Rice|Rice|Rice|Cash|Cash|rice|Étoffe|Tea|")
            ),
            "item_count": self.choice(
                [10.0] * 6 + [1.0000005, 2.5e-7, 4.0, 100.0, 64e6]
            ),
        }

    def report_row(self, delivery: dict) -> dict:
        return (
            dict.fromkeys(schemas.FIVE_W.names)
            | delivery
            | {
                "implementing_partner": self.choice(
                    options(f"Donor A|Donor A| donor{NBSP} a|")
                ),
                "sector_cluster": self.choice(options("Food|Food|WASH|")),
                "place_name": self.typo(self.choice(SITES)),
                "unit": self.choice(UNITS),
                "beneficiaries": self.choice([None, None, 0.1 + 0.2, 5.0]),
                "remarks": self.choice(REMARKS),
                "activity_costing": self.choice([0.0, 450.0, -2.0]),
                "total_cost": self.choice([0.0, 0.0, 4500.0, -20.0, 12345678.5]),
                "validation_status": self.choice(
                    ["For Validation", "Check", "Check Mapping"]
                ),
                "individuals": self.choice([None, 0.0, -5.0, 12.5, 50.0]),
                "source_filename": self.choice(options("a.xlsx|B.xlsx|é.xlsx|")),
                "source_row_number": self.choice([None, 10, 11]),
            }
        )

    def lake_tables(self) -> dict[str, list[tuple]]:
        deliveries = [self.delivery() for _ in range(100)]
        deliveries += [
            d | {"start_date": self.moment()}
            for d in self.choices(deliveries[:15], k=60)
        ]
        report_rows = [
            self.report_row(delivery)
            for delivery in self.choices(deliveries[:130], k=300)
        ]
        lake_records = [
            (record_hash(r), *r.values(), self.moment(), "a", "old", self.moment())
            for r in report_rows
        ]
        batches = [
            (
                self.randrange(3),
                self.moment(),
                self.choice(options("b|")),
                *self.report_row(d).values(),
            )
            for d in self.choices(deliveries[90:], k=200)
        ]
        verdicts = options("accepted|accepted|rejected|Accepted")
        entered_values = [None, 0.0, -1.0, 4.0, 9.5]
        reviews = [
            (
                n,
                record_hash(d),
                self.choice(options("v1|v2")),
                self.moment(),
                *map(self.choice, (verdicts, entered_values)),
            )
            for n, d in enumerate(self.choices(deliveries[40:], k=250))
        ]
        tables = {
            "lake_records": lake_records,
            "report_batches": batches,
            "record_reviews": reviews,
        }
        return {name: rows + rows[::9] for name, rows in tables.items()}


def write(folder: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all tables to ``folder`` as Parquet (schema only if ``empty``) and return its path."""
    generator = TableGenerator(seed)
    tables = generator.lake_tables()
    for name, ddl in SCHEMAS.items():
        fields = [definition.split() for definition in ddl.split(", ")]
        schema = pa.schema(
            [(field, ARROW_TYPES[data_type]) for field, data_type in fields]
        )
        rows = [] if empty else tables.get(name) or getattr(generator, name)()
        generator.shuffle(rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
