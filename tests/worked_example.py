"""A small synthetic report, mapping and gazetteer whose expected results were computed by hand."""

from pathlib import Path

from tests.workbooks import build_report_workbook

HEADER = (
    "Date of Activity|Location Notes/Place /Evacuation Center|Barangay|Municipality/City|Provnce|"
    "Chapter|Relief  Donor|Additional Comments|Food Packs|Hygeine Kits|Cash Grant|Solar Lamps"
).split("|")

DATA_ROWS = [
    "11/05/2025|Central School|Gairan|City of Bogo|Cebu|Cebu|Donor A|first wave|10|5|0".split(
        "|"
    ),
    [],
    "11/06/2025|Gym||Lipa City|Batangs|Batangas|||-3|n/a|8000|4".split("|"),
    "soon|||Bogo||Cebu|||2.5|1,000".split("|"),
]

MAPPING_CSV = """\
RawItemName,Sector,Activity,Assistance? Materials/service,Unit,Quantity,People_Per_Beneficiary,COST
Food Packs,Food,Food Distribution,Food Pack,pack,1,5,700
Hygiene Kits,WASH,Kit Distribution,Hygiene Kit,kit,2,5,450
Cash Grant,Cash,Cash Transfer,Cash,Pesos,1,5,8000
Hot Meals,Food,Feeding,Hot Meal,meal,1,,60
Jerry Cans,WASH,Water Storage,Jerry Can,piece,0,5,"1,500"
Other Items,NEEDS MAPPING,NEEDS MAPPING,,item,1,1,
Blankets,Shelter,Bedding,Blanket,piece,2,5,200
Blankets,Relief,Bedding,Blanket,piece,1,1,250
"""

GAZETTEER_CSV = """\
ADM1_EN,ADM2_new,adm2_clean,ADM3_new,adm3_clean
Region VII,01,cebu,011,bogo
Region IV-A,02,batangas,021,lipa
Region IV-A,02,batangas,022,santo tomas
Region XI,03,davao del norte,031,santo tomas
Region XI,04,davao del sur,041,digos
"""

ALPHA_WORKBOOK = build_report_workbook(HEADER, *DATA_ROWS)


def write(folder: Path) -> Path:
    """Write ``mapping.csv``, ``gazetteer.csv`` and ``inbox/alpha.xlsx`` into a folder."""
    (folder / "inbox").mkdir()
    (folder / "inbox" / "alpha.xlsx").write_bytes(ALPHA_WORKBOOK)
    (folder / "mapping.csv").write_text(MAPPING_CSV)
    (folder / "gazetteer.csv").write_text(GAZETTEER_CSV)
    return folder


def write_workbooks_with_special_names(folder: Path, stem: str = "a") -> dict[str, int]:
    """Write workbooks with names that file sources mishandle; return the record count per file."""
    names = [
        f"_{stem}",
        f".{stem}",
        f"{stem} [1]",
        f"{stem} 10:30",
        f"{stem} {{*}}?#%20é",
    ]
    for name in names:
        (folder / f"{name}.xlsx").write_bytes(ALPHA_WORKBOOK)
    (folder / f"{stem} empty.xlsx").touch()
    return {f"{name}.xlsx": 5 for name in names} | {f"{stem} empty.xlsx": 0}
