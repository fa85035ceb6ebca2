"""Workbooks in their strict form, without sheets, and cells kept as they were typed."""

from __future__ import annotations

import datetime as dt

import pytest

from retail_lifecycle.sources import workbooks
from retail_lifecycle.sources.xlsx import parse_workbooks, readable_rows
from tests import test_xlsx
from tests.test_workbooks import ALIASES

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
STRICT_MAIN = "http://purl.oclc.org/ooxml/spreadsheetml/main"
STRICT_REL = "http://purl.oclc.org/ooxml/officeDocument/relationships"


def parsed(spark, path, name="a.xlsx"):
    with open(path, "rb") as file:
        return parse_workbooks(spark.createDataFrame([(name, bytearray(file.read()))], "file_name string, content binary"))


def test_strict_workbooks_load(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(test_xlsx, "MAIN", STRICT_MAIN)
    monkeypatch.setattr(test_xlsx, "REL", STRICT_REL)
    # Strict workbooks may hold dates as ISO 8601 texts, in cells of type d.
    monkeypatch.setattr(test_xlsx, "escape", lambda text: text)
    dates = ["2021-01-02T07:51:00.000", "2021-01-03"]
    rows = [(1, HEADER)] + [(n, ["7", "84029E", " BOX ", "3", f"</t></is></c><c r=\"E{n}\" t=\"d\"><v>{d}</v></c><c r=\"Z{n}\"><is><t>", "2.5", "13085", "France"])
                            for n, d in zip((2, 4), dates, strict=True)]
    test_xlsx.write_xlsx(path := f"{scratch_dir}/strict.xlsx", {"Sheet1": rows})
    found = parsed(spark, path)
    assert found.where("unreadable is not null").count() == 0
    loaded = workbooks.load_workbooks(readable_rows(found), spark.createDataFrame(ALIASES, "alias string, column_name string")).orderBy("row_no").collect()
    assert [(r.invoice, r.description, r.quantity, r.invoice_date) for r in loaded] == [
        ("7", " BOX ", 3, dt.datetime(2021, 1, 2, 7, 51)), ("7", " BOX ", 3, dt.datetime(2021, 1, 3))]


def test_workbook_without_sheets_is_reported(spark, scratch_dir):
    test_xlsx.write_xlsx(path := f"{scratch_dir}/none.xlsx", {})
    [row] = parsed(spark, path).collect()
    assert row.file_name == "a.xlsx" and "no sheets" in row.unreadable


def test_quarantine_keeps_the_cell_as_typed(spark):
    rows = [("a.xlsx", "S", 1, HEADER, 1462), ("a.xlsx", "S", 2, ["1", "2", "x", "1", "99999999", "1", "1", "UK"], 1462),
            ("a.xlsx", "S", 3, ["1", "2", "x", "1", "42746.5", "1", "1", "UK"], 1462)]
    sheets = spark.createDataFrame(rows, "file_name string, sheet_name string, row_no int, cells array<string>, day_offset int")
    aliases = spark.createDataFrame(ALIASES, "alias string, column_name string")
    [rejected] = workbooks.reject_invalid_sheet_rows(sheets, aliases).collect()
    assert (rejected.row_no, rejected.cell, rejected.reason) == (2, "99999999", "not a date")
    assert workbooks.load_workbooks(sheets, aliases).first().invoice_date == dt.datetime(2021, 1, 12, 12)


@pytest.mark.parametrize("text, expected", [
    ("13085", 13085), ("13085.0", 13085), (" -12.000000000000000 ", -12), ("1.3085E4", 13085), ("1.30850E+4", 13085), ("120e-1", 12), ("0.0", 0), ("0E9", 0), ("5.", 5),
    ("12.00000000001", None), ("1.30850000000000001E4", None), ("12E-1", None), ("1E-30", None), (".5", None), ("2147483648", None), ("1E40", None), ("1E99999999999", None), (".", None), ("12a", None), ("", None)])
def test_only_whole_numbers_are_integers(spark, text, expected):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(workbooks._integer(frame.t).alias("n")).first().n == expected
