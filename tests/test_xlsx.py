"""Tests for decoding workbook cells. The corrupt files are synthetic."""

import pytest

from reliefgrid.sources import xlsx
from tests.workbooks import sheet_xml, build_workbook

SHARED_STRINGS_XML = (
    "<si><t> padded </t></si>"
    "<si><r><t>Hot </t></r><r><rPr><b/></rPr><t>Meals</t></r><rPh><t>guide</t></rPh></si>"
    "<si><t/></si>"
    "<si><t>a_x000D_b_x005F_x000D_</t></si>"
)
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="mmm\\ d\\,\\ yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0\\ &quot;days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs>"
)


def read(rows_xml: str, from_1904: bool = False) -> dict:
    return xlsx.read_tab(
        build_workbook({"Tab": rows_xml}, SHARED_STRINGS_XML, STYLES_XML, from_1904),
        "Tab",
    )


@pytest.mark.parametrize(
    "cell, text",
    [
        ('<c t="s"><v>0</v></c>', " padded "),
        ('<c t="s"><v>1</v></c>', "Hot Meals"),
        ('<c t="s"><v>2</v></c>', None),
        ('<c t="s"><v>3</v></c>', "a\rb_x000D_"),
        ('<c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>', "ab"),
        ("<c><v>12.0</v></c>", "12"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>1.2E+21</v></c>", "1200000000000000000000"),
        ("<c><v>2.5E-7</v></c>", "0.00000025"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ('<c s="3"><v>45611</v></c>', "45611"),
        ('<c s="1"><v>45611</v></c>', "2024-11-15 00:00:00"),
        ('<c s="2"><v>45611.999999999</v></c>', "2024-11-16 00:00:00"),
        ('<c s="1"><v>1.5</v></c>', "1900-01-01 12:00:00"),
        ('<c s="1"><v>1E+30</v></c>', None),
        ('<c t="d"><v>2024-11-15T08:30:00Z</v></c>', "2024-11-15 08:30:00"),
        ('<c t="b"><v>0</v></c>', "False"),
        ("<c><f>1+2</f><v>3</v></c>", "3"),
        ('<c t="str"><f>A1</f><v>12 packs</v></c>', "12 packs"),
        ("<c><f>1+2</f></c>", None),
        ('<c t="e"><v>#REF!</v></c>', None),
    ],
)
def test_decodes_cell_as_text(cell, text):
    assert read(f"<row>{cell}</row>") == ({1: [text]} if text else {})


def test_supports_1904_date_system():
    assert read('<row><c s="1"><v>1</v></c></row>', from_1904=True) == {
        1: ["1904-01-02 00:00:00"]
    }


def test_sparse_rows_and_cells_keep_their_positions():
    rows_xml = '<row r="7"><c r="C7"><v>1</v></c><c><v>2</v></c></row><row/><row><c><v>3</v></c></row>'
    assert read(rows_xml) == {7: [None, None, "1", "2"], 9: ["3"]}


def test_read_tab_matches_exact_name_and_defaults_to_first_tab():
    content = build_workbook(
        {"First": sheet_xml({1: ["a"]}), "Second": sheet_xml({1: ["b"]})}
    )
    assert xlsx.read_tab(content) == {1: ["a"]}
    assert xlsx.read_tab(content, "Second") == {1: ["b"]}
    with pytest.raises(xlsx.MissingTabError, match="First"):
        xlsx.read_tab(content, "second")


@pytest.mark.parametrize(
    "content",
    [
        None,
        b"",
        b"a,b\n1,2\n",
        build_workbook({"Tab": ""})[:-40],
        build_workbook({"Tab": "<row>"}),
        build_workbook({"Tab": '<row><c t="s"><v>9</v></c></row>'}),
        build_workbook({"Tab": '<row><c r="ZZZZZZZ1"><v>9</v></c></row>'}),
    ],
    ids=[
        "null",
        "empty",
        "text",
        "cut off",
        "broken XML",
        "unknown string",
        "impossible column",
    ],
)
def test_malformed_file_raises_corrupt_workbook_error(content):
    with pytest.raises(xlsx.CorruptWorkbookError):
        xlsx.read_tab(content, "Tab")
