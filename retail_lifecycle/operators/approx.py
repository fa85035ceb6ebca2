"""Sketch-based estimates for very large histories.

Exact quintiles need a global sort of every customer; exact distinct counts
per month need every (month, customer) pair shuffled. These variants use
Spark's mergeable sketches instead: ``percentile_approx`` (a quantile summary
with a rank error of at most ``n / accuracy``) and ``approx_count_distinct``
(HyperLogLog++). Both are combined map-side, so their cost is one scan and a
tiny shuffle whatever the size or skew of the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.calendar import month_start
from retail_lifecycle.functions.codes import is_purchase
from retail_lifecycle.operators.ranking import cut_lineage

# Quantile summaries keep rank error within n / ACCURACY: 1e-4 of the rows,
# well inside the 1% the score and percentile reports allow.
ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% miss
# is five standard deviations away.
DISTINCT_RSD = 0.01


def _cut_fractions(n: int, nulls: int, buckets: int, nulls_first: bool) -> list[float | None]:
    """Fractions of the non-NULL values at which the cuts lie, or None for a NULL cut.

    Cut ``k`` is the value at rank ``ceil(k * n / buckets)`` of all ``n`` rows
    with NULLs placed first or last; expressed as a fraction of the non-NULL
    values it can be handed to ``percentile_approx``.
    """
    values = n - nulls
    out = []
    for k in range(1, buckets):
        rank = math.ceil(k * n / buckets)
        pos = rank - nulls if nulls_first else rank
        out.append(None if pos < 1 or pos > values else pos / values)
    return out


def _score(value: Column, cuts: list, higher_is_better: bool, null_score: int) -> Column:
    """1 + number of cuts strictly below (or above) the value; NULL gets ``null_score``."""
    terms = [F.when((value > c) if higher_is_better else (value < c), 1).otherwise(0)
             for c in cuts if c is not None]
    total = F.lit(1)
    for t in terms:
        total = total + t
    return F.when(value.isNull(), F.lit(null_score)).otherwise(total).cast("int")


def approx_rfm_scores(metrics: DataFrame, buckets: int = 5) -> DataFrame:
    """Quintile scores from estimated cut values; equal values always share a score.

    Frequency and monetary cuts are taken on ascending ranks and recency cuts
    on descending ranks (so its sketch runs over negated recency). The cut
    values are a handful of numbers computed by one aggregation. The metrics are
    frozen first, as three passes read them.
    """
    metrics = cut_lineage(metrics)
    counts = metrics.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("recency_days").isNull()).alias("r_nulls"),
                         F.count_if(F.col("monetary").isNull()).alias("m_nulls")).first()
    n = counts["n"]
    if n == 0:
        return metrics.select("customer_id", *[F.lit(None).cast("int").alias(c)
                                               for c in ("r_score", "f_score", "m_score")])
    r_frac = _cut_fractions(n, counts["r_nulls"], buckets, nulls_first=True)
    f_frac = _cut_fractions(n, 0, buckets, nulls_first=False)
    m_frac = _cut_fractions(n, counts["m_nulls"], buckets, nulls_first=False)

    def sketch(col: Column, fracs):
        wanted = [f for f in fracs if f is not None]
        return F.percentile_approx(col, wanted or [0.5], ACCURACY)

    row = metrics.agg(sketch(-F.col("recency_days"), r_frac).alias("r"),
                      sketch(F.col("frequency"), f_frac).alias("f"),
                      sketch(F.col("monetary"), m_frac).alias("m")).first()

    def place(fracs, values):
        it = iter(values or [])
        return [None if f is None else next(it) for f in fracs]

    r_cuts = [None if v is None else -v for v in place(r_frac, row["r"])]
    f_cuts = place(f_frac, row["f"])
    m_cuts = place(m_frac, row["m"])
    return metrics.select(
        "customer_id",
        _score(F.col("recency_days"), r_cuts, higher_is_better=False, null_score=1).alias("r_score"),
        _score(F.col("frequency"), f_cuts, higher_is_better=True, null_score=1).alias("f_score"),
        _score(F.col("monetary"), m_cuts, higher_is_better=True, null_score=buckets).alias("m_score"))


def approx_monthly_customers(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++)."""
    bought = lines.where(is_purchase(F.col("is_cancellation")) & F.col("invoice_date").isNotNull())
    return (bought.groupBy(month_start(F.col("invoice_date")).alias("sales_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_order_value_percentiles(orders: DataFrame, rfm: DataFrame) -> DataFrame:
    """Exact order counts and estimated median and 90th percentile order value per segment."""
    labelled = (orders.where(~F.col("is_cancellation") & F.col("invoice_value").isNotNull())
                .join(rfm.select("customer_id", "rfm_segment"), "customer_id", "inner"))
    q = F.percentile_approx("invoice_value", [0.5, 0.9], ACCURACY)
    return (labelled.groupBy("rfm_segment")
            .agg(F.count(F.lit(1)).cast("long").alias("orders"), q.alias("_q"))
            .select("rfm_segment", "orders", F.col("_q")[0].cast("decimal(20,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(20,2)").alias("p90")))
