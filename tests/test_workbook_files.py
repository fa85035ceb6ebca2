"""Workbook files land in the raw table as the same lines, however they store their cells."""

from __future__ import annotations

import datetime as dt
import os
import uuid
import zipfile
from decimal import Decimal

import pytest

from retail_lifecycle.plans.loading import ensure_raw_table, load_workbook_files
from retail_lifecycle.sources.stages import StageStore
from retail_lifecycle.sources.xlsx import read_workbooks, workbook_files

# XML namespaces of a workbook's parts.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
ALIASES = [("stockcode", "stock_code"), ("invoicedate", "invoice_date"), ("customerid", "customer_id")]


def write_book(path: str, rows: list[str], date_system: str = "") -> None:
    """A workbook of one sheet, from the XML of its rows."""
    header = "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in HEADER)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}">{date_system}'
                                         '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" '
                                                    'Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN_NS}"><sheetData><row>{header}</row>'
                                                  f'{"".join(rows)}</sheetData></worksheet>')


def text(value: str) -> str:
    return f'<c t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


@pytest.fixture()
def folder(scratch_dir):
    # Workbooks made up for the test; one of them is deliberately cut off.
    as_text = "<row>" + "".join(map(text, ["1", "85123A", " MUG  ", "12", "2021-01-02 12:00:00", "2.5", "13085", "UK"])) + "</row>"
    def numbers(day):
        return (f'<row>{text("1")}{text("85123A")}{text(" MUG  ")}<c><v>1.2E1</v></c><c><v>{day}</v></c>'
                f'<c><v>2.5E0</v></c><c><v>1.3085E4</v></c>{text("UK")}</row>')
    write_book(os.path.join(scratch_dir, "text.xlsx"), [as_text])
    write_book(os.path.join(scratch_dir, "from1900.xlsx"), [numbers("44198.5")])
    write_book(os.path.join(scratch_dir, "from1904.xlsx"), [numbers("4.27365E4"), as_text], '<workbookPr date1904="1"/>')
    with open(os.path.join(scratch_dir, "text.xlsx"), "rb") as whole:
        content = whole.read()
    with open(os.path.join(scratch_dir, "damaged.xlsx"), "wb") as damaged:
        damaged.write(content[: len(content) // 2])
    return scratch_dir


def test_files_to_raw_lines(spark, folder):
    store = StageStore(spark, f"{folder}/stages", f"books_{uuid.uuid4().hex[:8]}")
    table = f"{store.database}.raw"
    ensure_raw_table(spark, table, f"{folder}/raw")
    aliases = spark.createDataFrame(ALIASES, "alias string, column_name string")
    loaded_at = dt.datetime(2024, 1, 31, 6)
    loaded = load_workbook_files(store, workbook_files(spark, folder), aliases, table, loaded_at)

    line = ("1", "85123A", " MUG  ", 12, dt.datetime(2021, 1, 2, 12), Decimal("2.50"), 13085, "UK")
    want = sorted(line + (name, loaded_at) for name in ("text.xlsx", "from1900.xlsx", "from1904.xlsx", "from1904.xlsx"))
    assert sorted(map(tuple, loaded.collect())) == want
    assert sorted(map(tuple, spark.table(table).collect())) == want
    assert [r.file_name for r in store.read("unreadable_workbooks").collect()] == ["damaged.xlsx"]
    assert store.read("workbook_rejects").isEmpty()


def test_rows_without_numbers_follow_each_other(spark, folder):
    got = read_workbooks(spark, folder).where("file_name = 'from1904.xlsx'")
    assert sorted(r.row_no for r in got.collect()) == [1, 2, 3]
