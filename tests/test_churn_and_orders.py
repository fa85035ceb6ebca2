"""Churn forecasts learn from the past alone; order tables become clean lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retail_lifecycle.operators.churn import churn_risk
from retail_lifecycle.operators.cleaning import clean_lines
from retail_lifecycle.operators.rfm import rfm_as_of
from retail_lifecycle.sources.orders import order_table_lines
from retail_lifecycle.sources.tables import read_invoice_lines

START = dt.date(2023, 1, 1)


def test_forecasts_tell_leaving_customers_from_returning_ones(spark, data_root):
    raw = read_invoice_lines(spark, str(data_root / "sf0.01"))
    lines, customers = clean_lines(raw), rfm_as_of(raw, START)
    found = {r.customer_id: r for r in churn_risk(lines, customers, START).collect()}
    assert len(found) == customers.count()
    left, stayed = ([r.churn_probability for r in found.values() if r.churned is c] for c in (True, False))
    won = sum((a > b) + (a == b) / 2 for a in left for b in stayed)
    assert won >= 0.85 * len(left) * len(stayed)
    share = len(left) / len(found)
    assert sum((r.churn_probability - r.churned) ** 2 for r in found.values()) / len(found) <= 0.8 * share * (1 - share)

    # Without the later lines the forecasts are the same, and what came of them isn't known yet.
    early = churn_risk(lines.where(F.col("invoice_date") < F.lit(START).cast("timestamp_ntz")), customers, START).collect()
    assert all(r.churned is None and abs(r.churn_probability - found[r.customer_id].churn_probability) < 1e-6 for r in early)


def test_forecasts_without_a_past(spark, data_root):
    raw = read_invoice_lines(spark, str(data_root / "sf0.001"))
    customers = rfm_as_of(raw, "2021-02-01")
    found = churn_risk(clean_lines(raw), customers, dt.date(2021, 2, 1)).collect()
    assert len(found) == customers.count() > 0 and all(0 <= r.churn_probability <= 1 for r in found)
    assert churn_risk(clean_lines(raw.limit(0)), customers.limit(0), START).count() == 0


def test_order_tables_become_clean_lines(spark):
    at, nan = dt.datetime(2021, 5, 6), float("nan")
    customers = spark.createDataFrame([(6, "a"), (7, "b"), (8, "c")], "c_custkey long, c_name string")
    orders = spark.createDataFrame([(1, 6, at), (2, 7, None), (3, 99, at), (4, None, at)], "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    rows = [(1, 10, 100.005, 0.05, "N"), (1, 10, 100.005, 0.05, "N"), (1, 11, 10.0, 0.05, "R"), (2, 12, 33.33, 0.15, None), (2, 13, 5.0, nan, "A"),
            (2, None, 5.0, 0.0, "A"), (2, 14, nan, 0.0, "A"), (2, 15, 0.004, 0.0, "A"), (2, 16, float("inf"), 0.0, "A"), (3, 17, 1.0, 0.0, "A"), (4, 18, 1.0, 0.0, "A"), (None, 19, 1.0, 0.0, "A")]
    lines = spark.createDataFrame(rows, "l_orderkey long, l_partkey long, l_extendedprice double, l_discount double, l_returnflag string")
    found = order_table_lines(customers, orders, lines, F.shiftright("c_custkey", 1)).orderBy("stock_code").collect()
    assert [(r.invoice, r.stock_code, r.customer_id, r.invoice_date, r.line_revenue) for r in found] == [
        ("1", "10", 3, at, Decimal("95.01")), ("1", "11", 3, at, 0), ("2", "12", 3, None, Decimal("28.33")), ("2", "13", 3, None, None)]
    assert not any(r.is_cancellation for r in found)
