"""Stage 3: recency, frequency and monetary value, quintile scores, segments.

Recency counts days from a snapshot (the day after the last clean line) back
to a customer's latest purchase; frequency counts distinct purchase invoices;
monetary is net revenue including returns. Each measure is scored 1..5 into
equal-count buckets over all customers (5 best), and the recency score with
the blended frequency/monetary score names one of nine segments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.codes import is_purchase
from retail_lifecycle.operators.cleaning import clean_lines, product_lines
from retail_lifecycle.operators.ranking import cut_lineage, equal_count_buckets

# The nine segment names, by recency score band (rows) and blended
# frequency/monetary score band (columns: fm 1, fm 2-3, fm 4-5).
SEGMENT_GRID = {
    "high": ("New Customers", "Potential Loyalists", "Champions"),   # r_score 4-5
    "mid": ("About to Sleep", "Needs Attention", "Loyal Customers"),  # r_score 3
    "low": ("Lost", "Hibernating", "At Risk"),                        # r_score 1-2
}
SEGMENTS = tuple(name for row in SEGMENT_GRID.values() for name in row)

QUINTILES = 5


def snapshot_date(lines: DataFrame) -> DataFrame:
    """One row: the calendar date after the latest clean line (NULL if none is dated)."""
    return lines.agg(F.date_add(F.to_date(F.max("invoice_date")), 1).alias("snapshot_date"))


def _customer_activity(lines: DataFrame) -> DataFrame:
    """Per customer: latest line, latest purchase, purchase invoices, net revenue.

    Aggregates first by (customer, invoice) so one very large account spreads
    over its invoices in the first shuffle; the second step sees one row per
    invoice, combined map-side per customer.
    """
    purchase = is_purchase(F.col("is_cancellation"))
    per_invoice = (lines
                   .groupBy("customer_id", "invoice")
                   .agg(F.max("invoice_date").alias("last_line_at"),
                        F.max(F.when(purchase, F.col("invoice_date"))).alias("last_purchase_at"),
                        F.max(purchase).alias("is_purchase"),
                        F.sum("line_revenue").alias("revenue")))
    return (per_invoice
            .groupBy("customer_id")
            .agg(F.max("last_line_at").alias("last_line_at"),
                 F.max("last_purchase_at").alias("last_purchase_at"),
                 F.count_if(F.col("is_purchase")).alias("frequency"),
                 F.sum("revenue").alias("monetary")))


def customer_metrics(lines: DataFrame, dated: DataFrame | None = None) -> DataFrame:
    """Recency days, purchase invoice count and net revenue per purchasing customer.

    The snapshot is taken over all clean lines, cancellations and customers
    that are later dropped included; ``dated`` can give the same lines with
    repeats, which need no shuffle. Customers with only cancellations are
    dropped. Recency is NULL when no purchase is dated.
    """
    activity = _customer_activity(lines)
    # A global max: one scan of one column with a map-side partial max, run once as a scalar subquery.
    snapshot = snapshot_date(lines if dated is None else dated).scalar()
    return (activity
            .where(F.col("frequency") > 0)
            .select("customer_id",
                    F.datediff(snapshot, F.to_date("last_purchase_at")).cast("int").alias("recency_days"),
                    F.col("frequency").cast("long").alias("frequency"),
                    F.col("monetary").cast("decimal(20,2)").alias("monetary")))


def rfm_scores(metrics: DataFrame, buckets: int = QUINTILES, by: Sequence[str] = ()) -> DataFrame:
    """Three equal-count scores; ties are split by ascending customer id.

    Customers are scored against all others, or with ``by`` (for example a month) against
    those with the same values there.

    Recency orders descending with NULL first (long ago or unknown scores 1),
    frequency ascending, monetary ascending with NULL last.

    The three orders are ranked in one pass: each customer appears once per
    measure with nothing but a common sort key (NULL placement flag, value as a decimal,
    customer id), the measure being the ranking group, so one range shuffle
    and one frozen numbering serve all three scores. A final aggregation by
    customer puts the three values and scores back on one row.
    """
    base = cut_lineage(metrics.select(*by, "customer_id", "recency_days", "frequency", "monetary"))

    def measure(kind: str, nulls_after: Column, value: Column) -> DataFrame:
        return base.select(*by, "customer_id", F.lit(kind).alias("_measure"),
                           nulls_after.alias("_nulls_after"), value.cast("decimal(38,2)").alias("_value"))

    long = (measure("r", F.col("recency_days").isNotNull(), -F.col("recency_days"))   # descending, NULL first
            .unionByName(measure("f", F.lit(False), F.col("frequency")))               # ascending
            .unionByName(measure("m", F.col("monetary").isNull(), F.col("monetary"))))  # ascending, NULL last
    order = [F.col("_nulls_after").asc(), F.col("_value").asc_nulls_first(), F.col("customer_id").asc()]
    ranked = equal_count_buckets(long, order, buckets, "_score", ["_measure", *by])

    def score(kind: str) -> Column:
        return F.max(F.when(F.col("_measure") == kind, F.col("_score"))).cast("int")

    def value(kind: str, name: str, sign: int = 1) -> Column:
        return (F.max(F.when(F.col("_measure") == kind, F.col("_value"))) * sign).cast(base.schema[name].dataType).alias(name)

    return (ranked.groupBy(*by, "customer_id")
            .agg(value("r", "recency_days", -1), value("f", "frequency"), value("m", "monetary"),
                 score("r").alias("r_score"), score("f").alias("f_score"), score("m").alias("m_score")))


def segment_of(r_score: Column, fm_score: Column) -> Column:
    """Name the segment from the recency score and the blended F/M score."""
    def band(row):
        low, mid, high = SEGMENT_GRID[row]
        return F.when(fm_score >= 4, high).when(fm_score >= 2, mid).otherwise(low)
    return F.when(r_score >= 4, band("high")).when(r_score == 3, band("mid")).otherwise(band("low"))


def customer_rfm(scores: DataFrame) -> DataFrame:
    """Add the blended score (mean of F and M, half up) and the segment name."""
    fm = F.floor((F.col("f_score") + F.col("m_score") + 1) / 2).cast("int")
    return (scores
            .withColumn("fm_score", fm)
            .withColumn("rfm_segment", segment_of(F.col("r_score"), F.col("fm_score")))
            .select("customer_id", "recency_days", "frequency", "monetary",
                    "r_score", "f_score", "m_score", "fm_score", "rfm_segment"))


def customer_rfm_from_raw(raw: DataFrame) -> DataFrame:
    """The whole of stage 3 from raw invoice lines."""
    return customer_rfm(rfm_scores(customer_metrics(clean_lines(raw), product_lines(raw))))


def lines_before(raw: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Raw lines dated strictly before midnight of ``cutoff`` (undated lines left out)."""
    limit = F.to_timestamp_ntz(F.lit(str(cutoff)))
    return raw.where(F.col("invoice_date") < limit)


def rfm_as_of(raw: DataFrame, cutoff: dt.date | str = "2023-01-01") -> DataFrame:
    """Stage 3 as the business saw it at ``cutoff``: only lines dated before it count."""
    return customer_rfm_from_raw(lines_before(raw, cutoff))
