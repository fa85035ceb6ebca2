"""Workbook loading rules on small sheets made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_lifecycle.operators.cleaning import clean_lines
from retail_lifecycle.plans.loading import resume_workbook_load
from retail_lifecycle.sources import workbooks
from retail_lifecycle.sources.tables import read_table

ALIASES = [("invoiceno", "invoice"), ("invoice", "invoice"), ("stockcode", "stock_code"),
           ("description", "description"), ("quantity", "quantity"), ("invoicedate", "invoice_date"),
           ("unitprice", "price"), ("price", "price"), ("customerid", "customer_id"),
           ("customer_id", "customer_id"), ("country", "country")]


def sheet(spark, rows):
    return spark.createDataFrame(rows, "file_name string, sheet_name string, row_no int, cells array<string>")


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame(ALIASES, "alias string, column_name string")


@pytest.fixture()
def books(spark):
    # Workbook sheets made up for the test: header variants, a serial date, an
    # over-long invoice, a fractional customer id and an impossible date.
    standard = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    shuffled = [" Customer ID", "Invoice ", "InvoiceDate", "StockCode", "Description", "Quantity", "Unit Price",
                "Country", "Unnamed: 8"]
    return sheet(spark, [
        ("a.xlsx", "Sheet1", 1, standard),
        ("a.xlsx", "Sheet1", 2, ["1", "85123A", "MUG", "6", "2021-01-02 07:51:00", "2.5", "13085.0", "UK"]),
        ("a.xlsx", "Sheet1", 3, ["2", "20001", None, "", "44208.63958333", "0.001", "", "UK"]),
        ("a.xlsx", "Sheet1", 4, ["3", "20001", "x", "2", "2021-01-02 07:51:00", "1", "13085.5", "UK"]),
        ("a.xlsx", "Sheet1", 5, ["8000710-REISSUE-DUPLICATE", "1", "x", "1", "2021-01-02 07:51:00", "1", "1", "UK"]),
        ("a.xlsx", "Sheet1", 6, ["4", "20001", "x", "two", "2021-02-30 07:51:00", "1", "1", "UK"]),
        ("a.xlsx", "Sheet1", 7, ["5", "20001", "x", "1", "2021-02-30 07:51:00", "abc", "1", "UK"]),
        ("a.xlsx", "Sheet1", 8, ["6", "20001"]),
        ("a.xlsx", "Sheet1", 9, ["1", "85123A", "MUG", "6", "2021-01-02 07:51:00", "2.5", "13085.0", "UK"]),
        ("a.xlsx", "Notes", 1, ["Note"]),
        ("a.xlsx", "Notes", 2, ["remember the float"]),
        ("b.xlsx", "Part 1", 1, shuffled),
        ("b.xlsx", "Part 1", 2, ["13085", "7", "44209.5", "84029E", "BOX", "3", "1.005", "France", "extra"]),
    ])


def test_header_mapping(books, aliases):
    got = {(r.file_name, r.sheet_name): r for r in workbooks.normalize_headers(books, aliases).collect()}
    a = got[("a.xlsx", "Sheet1")]
    assert (a.pos_invoice, a.pos_customer_id, a.missing_columns, a.extra_columns) == (0, 6, 0, 0)
    b = got[("b.xlsx", "Part 1")]
    assert (b.pos_customer_id, b.pos_invoice, b.pos_price, b.missing_columns, b.extra_columns) == (0, 1, 6, 0, 1)
    notes = got[("a.xlsx", "Notes")]
    assert (notes.missing_columns, notes.extra_columns) == (8, 1)


def test_typing_and_quarantine(books, aliases):
    loaded = {(r.file_name, r.row_no): r for r in workbooks.load_workbooks(books, aliases).collect()}
    assert set(loaded) == {("a.xlsx", 2), ("a.xlsx", 3), ("a.xlsx", 8), ("a.xlsx", 9), ("b.xlsx", 2)}
    first = loaded[("a.xlsx", 2)]
    assert (first.quantity, first.price, first.customer_id) == (6, Decimal("2.50"), 13085)
    assert first.invoice_date == dt.datetime(2021, 1, 2, 7, 51)
    serial = loaded[("a.xlsx", 3)]
    assert (serial.quantity, serial.price, serial.customer_id, serial.description) == (None, Decimal("0.00"), None, None)
    assert serial.invoice_date == dt.datetime(2021, 1, 12, 15, 21)
    short = loaded[("a.xlsx", 8)]
    assert (short.invoice, short.stock_code, short.country) == ("6", "20001", None)
    moved = loaded[("b.xlsx", 2)]
    assert (moved.invoice, moved.customer_id, moved.price, moved.invoice_date) == (
        "7", 13085, Decimal("1.01"), dt.datetime(2021, 1, 13, 12, 0))

    rejects = {(r.file_name, r.sheet_name, r.row_no): (r.column_name, r.cell, r.reason)
               for r in workbooks.reject_invalid_sheet_rows(books, aliases).collect()}
    assert rejects == {
        ("a.xlsx", "Notes", None): (None, None, "missing column"),
        ("a.xlsx", "Sheet1", 4): ("customer_id", "13085.5", "not an integer"),
        ("a.xlsx", "Sheet1", 5): ("invoice", "8000710-REISSUE-DUPLICATE", "too long"),
        ("a.xlsx", "Sheet1", 6): ("quantity", "two", "not an integer"),
        ("a.xlsx", "Sheet1", 7): ("invoice_date", "2021-02-30 07:51:00", "not a date"),
    }


def test_resume_loads_each_workbook_once(spark, books, aliases, scratch_dir):
    def load(rows):
        got = resume_workbook_load(spark, rows, aliases, "workbook_tests.resumed", f"{scratch_dir}/raw")
        return {r.file_name: r.rows_loaded for r in got.collect()}

    assert load(books.where("file_name = 'a.xlsx'")) == {"a.xlsx": 4}
    assert load(books) == {"a.xlsx": 4, "b.xlsx": 1}
    assert load(books) == {"a.xlsx": 4, "b.xlsx": 1}
    # A stop between the commit and its record: the workbook is loaded again, and still once.
    lost = f"{scratch_dir}/other"
    spark.read.parquet(f"{scratch_dir}/raw").write.partitionBy("workbook").parquet(lost)
    spark.sql("DROP TABLE workbook_tests.resumed")
    resume_workbook_load(spark, books, aliases, "workbook_tests.resumed", lost)
    raw = spark.read.parquet(lost)
    assert raw.count() == 5 and clean_lines(raw).count() == clean_lines(workbooks.load_workbooks(books, aliases)).count()


def test_rows_of_few_workbooks_are_typed_in_several_tasks(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    read_table(spark, folder, "sheet_rows").repartition(4).write.parquet(f"{scratch_dir}/rows")
    loaded = workbooks.load_workbooks(spark.read.parquet(f"{scratch_dir}/rows"), read_table(spark, folder, "header_aliases"))
    assert loaded.select(F.spark_partition_id()).distinct().count() == 4
