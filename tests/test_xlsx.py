"""Reading workbooks generated in the test (no Excel library is needed).

Every workbook, name and load below is made up for the test.
"""

from __future__ import annotations

import io
import os
import re
import zipfile

import pytest

from loadlens.sources import xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref, value, kind=None, style=None):
    attrs = f' r="{ref}"' + (f' t="{kind}"' if kind else "") + (f' s="{style}"' if style is not None else "")
    if kind == "inlineStr":
        return f"<c{attrs}><is><t>{value}</t></is></c>"
    return f"<c{attrs}><v>{value}</v></c>"


def _sheet(rows):
    body = "".join(f'<row r="{n}">{"".join(cells)}</row>' for n, cells in rows)
    return f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'


def make_workbook(path, first_rows, shared, date1904=False, second_rows=None):
    sheets = '<sheet name="Datos" sheetId="1" r:id="rId1"/>'
    rels = '<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>'
    if second_rows is not None:
        sheets += '<sheet name="Notas" sheetId="2" r:id="rId2"/>'
        rels += '<Relationship Id="rId2" Type="x" Target="worksheets/sheet2.xml"/>'
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{sheets}</sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
        zf.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", _sheet(first_rows))
        if second_rows is not None:
            zf.writestr("xl/worksheets/sheet2.xml", _sheet(second_rows))


SHARED = ["Fecha", "Atleta", "Turno", "MD", "Distancia Total", "Ana Prueba", "T"]


@pytest.fixture()
def folder(scratch_dir):
    header = [_cell(c, i, "s") for c, i in zip("ABCDE", range(5))]
    make_workbook(
        os.path.join(scratch_dir, "one.xlsx"),
        [
            (1, header),
            (2, [_cell("A2", 45356, style=1), _cell("B2", 5, "s"), _cell("C2", 6, "s"), _cell("D2", "MD-1", "inlineStr"), _cell("E2", "6319.3")]),
            # Row 3 skips the match-day cell and holds an error in the load cell.
            (3, [_cell("A3", 45357, style=2), _cell("B3", "Otra Prueba", "inlineStr"), _cell("C3", 6, "s"), _cell("E3", "#DIV/0!", "e")]),
            (5, [_cell("A5", "TOTAL", "inlineStr"), _cell("E5", "1.2E3")]),
        ],
        SHARED,
        second_rows=[(1, [_cell("A1", "ignored", "inlineStr")])],
    )
    make_workbook(
        os.path.join(scratch_dir, "two.xlsx"),
        [(1, header), (2, [_cell("A2", 43894, style=1), _cell("B2", 5, "s")])],
        SHARED,
        date1904=True,
    )
    return scratch_dir


def _by_file(rows):
    return {(os.path.basename(r["file_path"]), r["sheet_row"]): r for r in rows}


def test_cells_of_first_sheet(spark, folder):
    records = xlsx.read_workbook_records(spark, folder)
    cells = _by_file(xlsx.workbook_cells(records).collect())
    assert set(cells) == {("one.xlsx", 2), ("one.xlsx", 3), ("one.xlsx", 5), ("two.xlsx", 2)}
    r = cells[("one.xlsx", 2)]
    assert (r["fecha"], r["atleta"], r["turno"], r["md"], r["distancia_total"]) == ("2024-03-05", "Ana Prueba", "T", "MD-1", "6319.3")
    r = cells[("one.xlsx", 3)]
    assert (r["fecha"], r["md"], r["distancia_total"]) == ("2024-03-06", None, "#DIV/0!")
    assert cells[("one.xlsx", 5)]["fecha"] == "TOTAL"
    assert cells[("two.xlsx", 2)]["fecha"] == "2024-03-05"


def test_file_metadata(spark, folder):
    files = {os.path.basename(r["file_path"]): r for r in xlsx.workbook_files(xlsx.read_workbook_records(spark, folder)).collect()}
    assert files["one.xlsx"]["sheet_names"] == ["Datos", "Notas"]
    assert files["one.xlsx"]["headers"] == ["Fecha", "Atleta", "Turno", "MD", "Distancia Total"]
    assert (files["one.xlsx"]["date_system"], files["two.xlsx"]["date_system"]) == ("1900", "1904")


def test_corrupt_file_fails_unless_quarantined(spark, folder):
    # Deliberately broken bytes standing in for a damaged upload.
    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:
        fh.write(b"this is not a zip archive")
    with pytest.raises(Exception, match="cannot read workbook"):
        xlsx.read_workbook_records(spark, folder).collect()
    files = xlsx.workbook_files(xlsx.read_workbook_records(spark, folder, on_corrupt="quarantine")).collect()
    errors = {os.path.basename(r["file_path"]): r["error"] for r in files}
    assert errors["broken.xlsx"] and errors["one.xlsx"] is None


def test_typed_ingest_of_read_workbooks(spark, folder):
    from loadlens.sources import workbooks as wb

    landed = xlsx.landed_rows(xlsx.read_workbook_records(spark, folder), squad="Made Up U19")
    typed = {r["sheet_row"]: r for r in wb.typed_rows(landed).collect() if r["athlete"] == "Ana Prueba"}
    assert {str(r["session_day"]) for r in typed.values()} == {"2024-03-05"}
    quarantined = [r["fecha"] for r in wb.quarantine_rows(landed).collect()]
    assert quarantined == ["TOTAL"]


def test_row_ids_follow_files_and_rows(spark, folder):
    landed = xlsx.landed_rows(xlsx.read_workbook_records(spark, folder))
    rows = [(r["sheet_row"], r["date_system"]) for r in landed.orderBy("row_id").collect()]
    assert rows == [(2, "1900"), (3, "1900"), (5, "1900"), (2, "1904")]
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1


def test_rows_and_cells_without_positions(scratch_dir):
    path = os.path.join(scratch_dir, "bare.xlsx")
    make_workbook(path, [(1, [_cell("A1", 0, "s"), _cell("B1", 1, "s")]), (2, [_cell("A2", "x", "str"), _cell("B2", 5, "s")])], SHARED)
    with zipfile.ZipFile(path) as zf:
        parts = {name: zf.read(name) for name in zf.namelist()}
    sheet = "xl/worksheets/sheet1.xml"
    parts[sheet] = re.sub(rb' r="[A-Z]*[0-9]+"', b"", parts[sheet])
    bare = io.BytesIO()
    with zipfile.ZipFile(bare, "w") as zf:
        for name, content in parts.items():
            zf.writestr(name, content)
    _, rows = xlsx.decode_workbook(bare.getvalue())
    assert rows == [(2, {"Fecha": "x", "Atleta": "Ana Prueba"})]
