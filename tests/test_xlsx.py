"""Workbook files parse back into the sheet rows they were written from."""

from __future__ import annotations

import os
import zipfile
from xml.sax.saxutils import escape

import pytest

from retail_lifecycle.sources.tables import read_table
from retail_lifecycle.sources.xlsx import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def write_xlsx(path: str, sheets: dict[str, list[tuple[int, list]]]) -> None:
    """Minimal workbook writer for the test: numbers as numbers, text as shared or inline strings."""
    shared: list[str] = []
    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        width = max((len(c) for _, c in rows), default=1)
        xml = [f'<worksheet xmlns="{MAIN}"><dimension ref="A1:{_col(width - 1)}{max((r for r, _ in rows), default=1)}"/><sheetData>']
        for row_no, cells in rows:
            xml.append(f'<row r="{row_no}">')
            for i, v in enumerate(cells):
                ref = f"{_col(i)}{row_no}"
                if v is None:
                    continue
                if v.replace(".", "", 1).isdigit() and not v.startswith("0") or v == "0":
                    xml.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif (i + row_no) % 2:
                    shared.append(v)
                    xml.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                else:
                    xml.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
            xml.append("</row>")
        xml.append("</sheetData></worksheet>")
        parts[f"xl/worksheets/sheet{n}.xml"] = "".join(xml)
    sheet_list = "".join(f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>'
                         for n, name in enumerate(sheets, start=1))
    rels = "".join(f'<Relationship Id="rId{n}" Type="{REL}/worksheet" Target="worksheets/sheet{n}.xml"/>'
                   for n in range(1, len(sheets) + 1))
    strings = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheet_list}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')
        for name, body in parts.items():
            z.writestr(name, body)


def _trim(cells):
    cells = list(cells)
    while cells and cells[-1] is None:
        cells.pop()
    return tuple(cells)


def test_small_workbook(spark, scratch_dir):
    # A workbook made up for the test.
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    write_xlsx(os.path.join(folder, "till.xlsx"), {
        "Sheet1": [(1, ["Invoice", "StockCode", "Price"]), (2, ["1001", "85123A", "2.55"]),
                   (4, ["C1002", None, "0.001"])],
        "Notes": [(1, ["Note"]), (2, ["made up for the test & <escaped>"])],
    })
    got = {(r.sheet_name, r.row_no): r.cells for r in read_workbooks(spark, folder).collect()}
    assert got == {
        ("Sheet1", 1): ["Invoice", "StockCode", "Price"],
        ("Sheet1", 2): ["1001", "85123A", "2.55"],
        ("Sheet1", 4): ["C1002", None, "0.001"],
        ("Notes", 1): ["Note"],
        ("Notes", 2): ["made up for the test & <escaped>"],
    }


def test_round_trip_of_sheet_rows(spark, data_root, scratch_dir):
    rows = read_table(spark, str(data_root / "sf0.001"), "sheet_rows").collect()
    books: dict[str, dict[str, list]] = {}
    for r in rows:
        books.setdefault(r.file_name, {}).setdefault(r.sheet_name, []).append((r.row_no, list(r.cells)))
    folder = os.path.join(scratch_dir, "legacy")
    names = {}
    for i, (file_name, sheets) in enumerate(sorted(books.items())):
        path = os.path.join(folder, f"book{i:03d}.xlsx")
        os.makedirs(folder, exist_ok=True)
        write_xlsx(path, {k: sorted(v) for k, v in sheets.items()})
        names[os.path.basename(path)] = file_name
    got = sorted((names[os.path.basename(r.file_name)], r.sheet_name, r.row_no, _trim(r.cells))
                 for r in read_workbooks(spark, folder).collect())
    want = sorted((r.file_name, r.sheet_name, r.row_no, _trim(r.cells)) for r in rows if any(c is not None for c in r.cells))
    assert got == want
