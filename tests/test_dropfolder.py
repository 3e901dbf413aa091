"""Drop-folder routing and parsing on small made-up export files.

Every file below is invented for the tests: names, people and amounts are not real.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from campusledger.sources import known_csv

LISTING = "path string, modification_time timestamp_ntz, length bigint, content binary"


def _listing(spark, files):
    rows = [(p, t, len(c), bytearray(c)) for p, t, c in files]
    return spark.createDataFrame(rows, LISTING)


def _xlsx(sheets: list[list[list[object]]]) -> bytes:
    """A minimal workbook: strings go to the shared-string table, numbers inline."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheet_tags, rel_tags = [], []
        for i, rows in enumerate(sheets, 1):
            xml_rows = []
            for r, row in enumerate(rows, 1):
                cells = []
                for c, v in enumerate(row):
                    if v is None:
                        continue
                    ref = f"{chr(65 + c)}{r}"
                    if isinstance(v, str):
                        shared.append(v)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                if cells:
                    xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{ns}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
            sheet_tags.append(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>')
            rel_tags.append(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="ws"/>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>{"".join(sheet_tags)}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{"".join(rel_tags)}</Relationships>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{sst}</sst>')
    return buf.getvalue()


T0 = dt.datetime(2025, 7, 1, 4, 0, 0)


# made-up exports of a known layout: other column orders, line breaks and quotes in fields, missing and unknown columns
KNOWN = {
    "a_1.csv": '\ufeffdogovor,city,total\r\n007,"Пермь, центр","1 000,5"\r\n\r\n"8","line one\r\n\r\nline ""two""",\r\n',
    "a_2.csv": "city,Лишняя,dogovor\nPerm,x,9\nOmsk\n,,\n" + "".join(f'"a\n{k}",,k{k}\n' for k in range(40)),
    "a_3.csv": "dogovor\n",
    "a_4.csv": "",
}


@pytest.mark.parametrize("piece", [1, 7, 10_000])
def test_known_layout_in_pieces_of_any_size(spark, monkeypatch, tmp_path, piece):
    monkeypatch.setattr(known_csv, "_PIECE", piece)
    files = [(f"file:/exports/bak/{name}", T0, text.encode()) for name, text in KNOWN.items()]
    files.append(("file:/exports/bak/a_bad.csv", T0, "dogovor,city\n1,\n".encode() + b"2,\xff\n"))
    expected = {("a_1.csv", 1, "007", "Пермь, центр", "1 000,5"), ("a_1.csv", 2, "8", 'line one\r\n\r\nline "two"', None),
                ("a_2.csv", 1, "9", "Perm", None), ("a_2.csv", 2, None, "Omsk", None), ("a_2.csv", 3, None, None, None)}
    expected |= {("a_2.csv", 4 + k, f"k{k}", f"a\n{k}", None) for k in range(40)}

    def rows(lines):
        found = known_csv.read_known_csv(lines, "bak", "contracts").collect()
        return {(r.path.rsplit("/", 1)[1], r.record_no, r.dogovor, r.city, r.total) for r in found}

    assert rows(known_csv.listing_lines(_listing(spark, files))) == expected
    for path, _, content in files:
        (tmp_path / path.rsplit("/", 1)[1]).write_bytes(content)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(20 * piece))  # splits within records
    try:
        assert rows(known_csv.folder_lines(spark, str(tmp_path))) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_known_layout_drops_empty_criteria(spark):
    text = "scep,program_name\ns1,Право\n,\n,Право\n"
    lines = known_csv.listing_lines(_listing(spark, [("file:/exports/bak/kriterii_1.csv", T0, text.encode())]))
    rows = known_csv.read_known_csv(lines, "bak", "criteria").collect()
    assert sorted((r.record_no, r.scep, r.program_name) for r in rows) == [(1, "s1", "Право"), (3, None, "Право")]
