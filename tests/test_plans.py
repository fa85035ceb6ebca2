"""Plan checks: pushdown, no single-partition windows over customers, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from retail_lifecycle.operators import cleaning, rfm, segments
from retail_lifecycle.sources.tables import read_invoice_lines


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_filters_reach_the_scan(spark, data_root):
    lines = cleaning.clean_lines(read_invoice_lines(spark, str(data_root / "sf0.001")))
    plan = _plan(lines)
    assert "IsNotNull(customer_id)" in plan and "GreaterThan(price,0.00)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    raw = read_invoice_lines(spark, str(data_root / "sf0.001"))
    plan = _plan(raw.where(F.col("customer_id").isNull()).agg(F.count(F.lit(1))))
    assert "ReadSchema: struct<customer_id:int>" in plan


def test_rfm_scores_have_no_single_partition_window(spark, data_root):
    lines = cleaning.clean_lines(read_invoice_lines(spark, str(data_root / "sf0.001")))
    scores = rfm.rfm_scores(rfm.customer_metrics(lines))
    plan = _plan(scores)
    windows = [sec for sec in plan.split("\n\n") if sec.lstrip().startswith("(") and ") Window" in sec.split("\n")[0]]
    # The only windows run over the per-partition count table (one row per sorted partition).
    assert windows and all("_rows" in sec for sec in windows)
    assert "PythonUDF" not in plan


def test_segment_holdout_counts(spark, data_root):
    lines = cleaning.clean_lines(read_invoice_lines(spark, str(data_root / "sf0.001")))
    scored = rfm.customer_rfm(rfm.rfm_scores(rfm.customer_metrics(lines)))
    groups = segments.segment_holdout_groups(scored)
    counts = groups.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("n"), F.count_if("holdout").alias("h"))
    for row in counts.collect():
        assert row.h == (row.n * 10 + 50) // 100
    again = segments.segment_holdout_groups(scored.repartition(3))
    assert sorted(groups.collect()) == sorted(again.collect())


def test_top_k_per_group_limits_before_the_shuffle(spark, data_root):
    from retail_lifecycle.operators import cohorts

    lines = cleaning.clean_lines(read_invoice_lines(spark, str(data_root / "sf0.001")))
    scored = rfm.customer_rfm(rfm.rfm_scores(rfm.customer_metrics(lines)))
    for df in (segments.top_products_by_segment(lines, scored),
               cohorts.second_purchase_timing(lines, cohorts.customer_cohort(lines))):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_customer_metrics_spread_large_accounts_over_invoices(spark, data_root):
    lines = cleaning.clean_lines(read_invoice_lines(spark, str(data_root / "sf0.001")))
    plan = _plan(rfm.customer_metrics(lines))
    # The first shuffle is keyed by (customer, invoice), the second by customer alone.
    assert "hashpartitioning(customer_id" in plan and ", invoice" in plan
