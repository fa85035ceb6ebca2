"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retail_lifecycle.operators import approx, cleaning, rfm, sales
from retail_lifecycle.sources.tables import read_invoice_lines


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return cleaning.clean_lines(read_invoice_lines(spark, str(data_root / "sf0.01")))


def _exact_cut_scores(values: pd.Series, ascending: bool, nulls_first: bool, null_score: int):
    """Brute force: cuts at ranks ceil(k n / 5) of the full order, scores from the cuts."""
    n = len(values)
    ordered = values.sort_values(ascending=ascending, na_position="first" if nulls_first else "last").tolist()
    cuts = [ordered[math.ceil(k * n / 5) - 1] for k in range(1, 5)]
    cuts = [c for c in cuts if not pd.isna(c)]

    def score(v):
        if pd.isna(v):
            return null_score
        return 1 + sum(1 for c in cuts if (c < v if ascending else c > v))
    return values.map(score)


def test_approx_scores_within_one_of_exact_cuts(lines):
    metrics = rfm.customer_metrics(lines)
    got = approx.approx_rfm_scores(metrics).toPandas().set_index("customer_id").sort_index()
    m = metrics.toPandas().set_index("customer_id").sort_index()
    m["monetary"] = m["monetary"].astype(float)
    exact = {
        "r_score": _exact_cut_scores(m["recency_days"], ascending=False, nulls_first=True, null_score=1),
        "f_score": _exact_cut_scores(m["frequency"], ascending=True, nulls_first=False, null_score=1),
        "m_score": _exact_cut_scores(m["monetary"], ascending=True, nulls_first=False, null_score=5),
    }
    for col, want in exact.items():
        diff = (got[col] - want).abs()
        assert diff.max() <= 1, col
        assert (diff > 0).mean() <= 0.05, col
    # Equal values share a score.
    joined = got.join(m)
    assert joined.groupby("frequency")["f_score"].nunique().max() == 1


def test_approx_monthly_customers_within_five_percent(lines):
    got = approx.approx_monthly_customers(lines)
    exact = (lines.where("not is_cancellation and invoice_date is not null")
             .groupBy(F.trunc(F.to_date("invoice_date"), "month").alias("sales_month"))
             .agg(F.count_distinct("customer_id").alias("n")))
    worst = got.join(exact, "sales_month").select(F.max(F.abs(F.col("approx_customers") / F.col("n") - 1))).first()[0]
    assert worst <= 0.05
    assert got.count() == exact.count()


def test_order_value_percentiles_have_bounded_rank_error(lines):
    scored = rfm.customer_rfm(rfm.rfm_scores(rfm.customer_metrics(lines)))
    orders = sales.invoice_totals(lines)
    got = approx.approx_order_value_percentiles(orders, scored).toPandas().set_index("rfm_segment")
    vals = (orders.where("not is_cancellation and invoice_value is not null")
            .join(scored.select("customer_id", "rfm_segment"), "customer_id").toPandas())
    for seg, grp in vals.groupby("rfm_segment"):
        ordered = sorted(grp["invoice_value"].tolist())
        m = len(ordered)
        assert got.loc[seg, "orders"] == m
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(p * m)
            v = got.loc[seg, col]
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks, (seg, col)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * m, 1), (seg, col)
