"""The staged batch pipeline: raw lines to the segment summary, in lineage order.

    clean_lines             <- raw invoice lines
    customer_rfm            <- clean_lines
    customer_cohort         <- clean_lines
    cohort_retention        <- clean_lines
    overall_retention_curve <- cohort_retention
    customer_clv            <- customer_rfm, clean_lines, customer_cohort, overall_retention_curve
    segment_summary         <- customer_clv, customer_rfm

Each stage is written whole to the stage store and later stages read the
stored result, so the five-reader ``clean_lines`` is computed once and every
table can be inspected. Given a stable ``run_key`` (for example the load batch
being processed), a rerun after a stop skips the stages already committed for
that key and continues with the first unfinished one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.operators import clv as clv_ops
from retail_lifecycle.operators import cohorts as cohort_ops
from retail_lifecycle.operators import rfm as rfm_ops
from retail_lifecycle.operators import segments as segment_ops
from retail_lifecycle.operators.cleaning import clean_lines
from retail_lifecycle.sources.stages import StageStore

# Descriptions recorded on each stage table.
DESCRIPTIONS = {
    "clean_lines": (
        "One row per distinct invoice line that names a customer, has a positive price and a "
        "product code. Cancellations are kept (is_cancellation) so summed line_revenue is net "
        "spend; leave them out when counting purchases."),
    "customer_rfm": (
        "One row per customer with a purchase: recency in days, purchase invoice count, net "
        "revenue, their 1-5 equal-count scores, the blended F/M score and the segment name."),
    "customer_cohort": "One row per purchasing customer: the month of its first purchase.",
    "cohort_retention": (
        "Per acquisition cohort and calendar months since acquisition: customers of the cohort "
        "buying in that month and their share of the cohort in percent."),
    "overall_retention_curve": (
        "Retention for months 1-12 pooled over cohorts, weighted by cohort size."),
    "customer_clv": (
        "Per scored customer: historical value (net revenue) and a 12-month projection from "
        "its monthly spend rate and the expected active months of the pooled retention curve."),
    "segment_summary": (
        "One row per segment: size, shares, recency, repeat rate and historical, projected and "
        "total lifetime value; ranked by average total value."),
}

# Sort keys within written files, for min/max skipping on later reads.
SORT_KEYS = {
    "clean_lines": ("customer_id", "invoice_date"),
    "customer_rfm": ("customer_id",),
    "customer_cohort": ("customer_id",),
    "cohort_retention": ("cohort_month", "period_number"),
    "overall_retention_curve": ("period_number",),
    "customer_clv": ("customer_id",),
}

STAGE_ORDER = ("clean_lines", "customer_rfm", "cohort_retention", "customer_clv", "segment_summary")


class StageRun:
    """One pass of the pipeline against a store, resumable by ``run_key``.

    ``clean`` makes clean lines of ``raw``; shops with other tables give their own.
    """

    def __init__(self, store: StageStore, raw: DataFrame, run_key: str | None = None,
                 clean: Callable[[DataFrame], DataFrame] = clean_lines):
        self.store = store
        self.raw = raw
        self.clean_raw = clean
        # A run without a key is new: nothing of it can have been committed yet.
        self.resumable = run_key is not None
        self.run_key = run_key or f"run-{uuid.uuid4().hex}"
        self.tables: dict[str, DataFrame] = {}

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read ``name`` if this run already committed it, else build and store it."""
        if name not in self.tables:
            if self.resumable and self.store.is_done(name, self.run_key):
                self.tables[name] = self.store.read(name, run_key=self.run_key)
            else:
                self.tables[name] = self.store.write(build(), name, DESCRIPTIONS[name],
                                                     SORT_KEYS.get(name, ()), self.run_key)
        return self.tables[name]

    def clean(self) -> DataFrame:
        return self._table("clean_lines", lambda: self.clean_raw(self.raw))

    def rfm(self) -> DataFrame:
        lines = self.clean()
        return self._table("customer_rfm", lambda: rfm_ops.customer_rfm(
            rfm_ops.rfm_scores(rfm_ops.customer_metrics(lines))))

    def cohorts(self) -> DataFrame:
        lines = self.clean()
        return self._table("customer_cohort", lambda: cohort_ops.customer_cohort(lines))

    def retention(self) -> DataFrame:
        lines = self.clean()
        self.cohorts()
        return self._table("cohort_retention", lambda: cohort_ops.cohort_retention(cohort_ops.cohort_activity(lines)))

    def curve(self) -> DataFrame:
        retention = self.retention()
        return self._table("overall_retention_curve", lambda: clv_ops.overall_retention_curve(retention))

    def clv(self) -> DataFrame:
        lines, rfm, cohorts, curve = self.clean(), self.rfm(), self.cohorts(), self.curve()
        return self._table("customer_clv", lambda: clv_ops.customer_clv(
            rfm, clv_ops.customer_tenure(lines, cohorts), clv_ops.expected_active_months(curve)))

    def summary(self) -> DataFrame:
        clv, rfm = self.clv(), self.rfm()
        stored = self._table("segment_summary", lambda: segment_ops.segment_summary(clv, rfm))
        return stored.orderBy(*segment_ops.summary_order())


def unfinished_run_key(store: StageStore, raw: DataFrame, name: str) -> str:
    """Key of the run ``name`` over the rows that ``raw`` has now: the stopped run's, if there is one.

    A finished run, or lines loaded or corrected since, give a new key, so that every stage is rebuilt.
    """
    rows, content = raw.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first()
    prefix = f"{name}@{rows}@{content}@"
    finished = store.entries(STAGE_ORDER[-1]).where(F.col("run_key").startswith(prefix)).select("run_key").distinct()
    return f"{prefix}{finished.count()}"


def refresh_all_stages(store: StageStore, raw: DataFrame, run_key: str | None = None) -> DataFrame:
    """Rebuild every stage in lineage order; return the stored segment summary."""
    return StageRun(store, raw, run_key).summary()
