"""Results ignore row order, input partitioning and a doubled input."""

from __future__ import annotations

import pytest

from retail_lifecycle.operators import cleaning, clv, cohorts, rfm, segments
from retail_lifecycle.sources.tables import read_invoice_lines
from tests.compare import as_bag


def _summary(raw):
    lines = cleaning.clean_lines(raw)
    scored = rfm.customer_rfm(rfm.rfm_scores(rfm.customer_metrics(lines)))
    retention = cohorts.cohort_retention(cohorts.cohort_activity(lines))
    values = clv.customer_clv(scored, clv.customer_tenure(lines, cohorts.customer_cohort(lines)),
                              clv.expected_active_months(clv.overall_retention_curve(retention)))
    return scored, retention, segments.segment_summary(values, scored)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_invoice_lines(spark, str(data_root / "odd"))


@pytest.mark.parametrize("variant", ["doubled", "shuffled"])
def test_invariant_to_copies_and_partitioning(raw, variant):
    other = raw.unionByName(raw) if variant == "doubled" else raw.repartition(13, "country")
    base = _summary(raw)
    changed = _summary(other)
    for a, b in zip(base, changed):
        assert as_bag(a.collect()) == as_bag(b.collect())


def test_period_zero_and_sizes(raw):
    lines = cleaning.clean_lines(raw)
    retention = cohorts.cohort_retention(cohorts.cohort_activity(lines))
    assert {str(r.retention_pct) for r in retention.where("period_number = 0").collect()} == {"100.0"}
    dated_customers = cohorts.customer_cohort(lines).where("cohort_month is not null").count()
    assert cohorts.cohort_sizes(cohorts.cohort_activity(lines)).groupBy().sum("cohort_size").first()[0] == dated_customers
    scored = rfm.customer_rfm(rfm.rfm_scores(rfm.customer_metrics(lines)))
    n = scored.count()
    for col in ("r_score", "f_score", "m_score"):
        sizes = sorted((r[1] for r in scored.groupBy(col).count().collect()), reverse=True)
        assert sizes == [n // 5 + 1] * (n % 5) + [n // 5] * (5 - n % 5)


def test_matrix_and_labels(raw):
    lines = cleaning.clean_lines(raw)
    retention = cohorts.cohort_retention(cohorts.cohort_activity(lines))
    matrix = cohorts.retention_matrix(retention)
    periods = {r.period_number for r in retention.where("period_number is not null").select("period_number").distinct().collect()}
    assert set(matrix.columns) == {"cohort_month"} | {str(p) for p in periods}
    label = cohorts.cohort_labels(retention).first()
    assert label.cohort_label == f"{label.cohort_month:%Y-%m} (n={label.cohort_size})"
