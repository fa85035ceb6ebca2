"""Segment transitions and forecast errors against what the point-in-time segmentation says."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from retail_lifecycle.operators.calibration import clv_calibration
from retail_lifecycle.operators.cleaning import clean_lines
from retail_lifecycle.operators.rfm import rfm_as_of
from retail_lifecycle.operators.trends import segment_transition_rates
from retail_lifecycle.sources.tables import read_invoice_lines


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_invoice_lines(spark, str(data_root / "sf0.001"))


def test_transitions_follow_the_segments_at_each_month_end(raw):
    some = raw.where("invoice_date >= '2021-01-01' and invoice_date < '2021-05-01'")
    ends = [dict(rfm_as_of(some, f"2021-{month:02d}-01").select("customer_id", "rfm_segment").collect())
            for month in (2, 3, 4, 5)]
    moves = Counter((before.get(c), segment) for before, after in zip(ends, ends[1:]) for c, segment in after.items())
    leaving = Counter()
    for (start, _), n in moves.items():
        leaving[start] += n
    got = {(r.from_segment, r.to_segment): (r.moves, r.probability) for r in segment_transition_rates(some).collect()}
    assert got == {pair: (n, pytest.approx(n / leaving[pair[0]])) for pair, n in moves.items()}


def test_later_lines_change_no_forecast(raw):
    rows = {r.rfm_segment: r for r in clv_calibration(raw).collect()}
    everyone = rows.pop(None)
    assert everyone.customers == rfm_as_of(raw, "2023-01-01").count() == sum(r.customers for r in rows.values())
    assert everyone.actual_revenue == sum(r.actual_revenue for r in rows.values())
    known = rfm_as_of(raw, "2023-01-01").select("customer_id")
    year = clean_lines(raw).where("invoice_date >= '2023-01-01' and invoice_date < '2024-01-01'")
    assert everyone.actual_revenue == year.join(known, "customer_id").agg(F.sum("line_revenue")).first()[0]

    before = {r.rfm_segment: r for r in clv_calibration(raw.where("invoice_date < '2023-01-01'")).collect()}
    assert before[None].actual_revenue == 0
    assert before[None].projected_revenue == everyone.projected_revenue
    assert before[None].model_revenue == everyone.model_revenue
