"""Chart data of segments, and retention counted in one pass, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retail_lifecycle.operators.cohorts import cohort_activity, cohort_retention
from retail_lifecycle.operators.cleaning import clean_lines
from retail_lifecycle.operators.segments import segment_priority_matrix
from retail_lifecycle.sources.tables import read_invoice_lines


def test_priority_matrix_with_ties(spark):
    rows = [("Loyal", 50, Decimal(10), Decimal("80.00")), ("At Risk", 200, Decimal(90), Decimal("80.00")),
            ("Champions", 100, Decimal(5), Decimal("300.00")), ("New", 1, Decimal(2), None)]
    summary = spark.createDataFrame(rows, "rfm_segment string, customers long, avg_recency_days decimal(12,0), avg_total_estimated_clv decimal(20,2)")
    found = [(r.rfm_segment, r.color_index, r.bubble_size, r.label) for r in segment_priority_matrix(summary).collect()]
    # An unknown value comes first, as in the summary; equal ones go by name.
    assert found == [("New", 0, 312.5, "New\n(1 customers)"), ("Champions", 1, 1550.0, "Champions\n(100 customers)"),
                     ("At Risk", 2, 2800.0, "At Risk\n(200 customers)"), ("Loyal", 3, 925.0, "Loyal\n(50 customers)")]


def test_retention_reads_activity_once(spark, data_root):
    month = lambda m: dt.date(2021, m, 1)
    activity = spark.createDataFrame(
        [(1, month(1), 0), (2, month(1), 0), (3, month(1), 0), (1, month(1), 2), (4, month(2), 0), (4, month(2), None), (5, None, None)],
        "customer_id int, cohort_month date, period_number int")
    found = {(r.cohort_month, r.period_number): (r.active_customers, r.cohort_size, r.retention_pct) for r in cohort_retention(activity).collect()}
    assert found == {(month(1), 0): (3, 3, Decimal("100.0")), (month(1), 2): (1, 3, Decimal("33.3")),
                     (month(2), 0): (1, 1, Decimal("100.0")), (month(2), None): (1, 1, Decimal("100.0"))}
    lines = clean_lines(read_invoice_lines(spark, str(data_root / "sf0.001")))
    plan = cohort_retention(cohort_activity(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
