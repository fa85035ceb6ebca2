"""Segments over time: point-in-time re-scoring and segment transitions.

``monthly_segment_trend`` re-scores every customer at every month end. Instead
of re-reading the history once per month, lines are reduced to per-customer
monthly increments, running totals over each customer's months give the
metrics as of every month end in one pass (a window per customer over at most
one row per calendar month), and the three scores follow from the exact
values at which each month's equal-count buckets end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.functions.calendar import month_start
from retail_lifecycle.functions.codes import is_purchase
from retail_lifecycle.operators.cleaning import clean_lines, order_sums, valid_line
from retail_lifecycle.operators.ranking import bucket_ends, cut_lineage, near_money
from retail_lifecycle.operators.rfm import QUINTILES, customer_rfm_from_raw, rfm_as_of, segment_of


def segment_migration(raw: DataFrame, cutoff: dt.date | str = "2023-01-01") -> DataFrame:
    """Customers moving between segments from ``cutoff`` to now (NULL: absent on that side)."""
    before = rfm_as_of(raw, cutoff).select("customer_id", F.col("rfm_segment").alias("from_segment"))
    after = customer_rfm_from_raw(raw).select("customer_id", F.col("rfm_segment").alias("to_segment"),
                                              F.col("monetary").alias("monetary_after"))
    return (before.join(after, "customer_id", "full_outer")
            .groupBy("from_segment", "to_segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("monetary_after").cast("decimal(20,2)").alias("monetary_after")))


def _month_end_metrics(raw: DataFrame) -> DataFrame:
    """RFM metrics of every customer present at every month end.

    Rows: (snapshot_month, customer_id, recency_days, frequency, monetary) for
    each month M from the first to the last month with a dated clean line, and
    each customer with a purchase dated before the first day after M.
    """
    # Everything below is made of orders, written once, so that lines are shuffled once.
    lines = cut_lineage(order_sums(clean_lines(raw.where(F.col("invoice_date").isNotNull()))))
    lines = lines.withColumn("month", month_start(F.col("invoice_date")))
    purchase = is_purchase(F.col("is_cancellation"))

    # Invoices count from the month of their first purchase line.
    invoice_starts = (lines.where(purchase)
                      .groupBy("customer_id", "invoice").agg(F.min("month").alias("month"))
                      .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("new_invoices")))
    monthly = (lines.groupBy("customer_id", "month")
               .agg(F.sum("line_revenue").alias("revenue"), F.count("line_revenue").alias("revenue_n"),
                    F.max(F.when(purchase, F.col("invoice_date"))).alias("last_purchase_at"))
               .join(invoice_starts, ["customer_id", "month"], "left"))

    # Months of the history and the snapshot at each month end (day after the
    # latest clean line up to then): one row per calendar month.
    month_max = lines.groupBy("month").agg(F.max("invoice_date").alias("latest"))
    bounds = month_max.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = bounds.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    running_latest = F.max("latest").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    snapshots = (months.join(month_max, "month", "left")
                 .select(F.col("month").alias("snapshot_month"),
                         F.date_add(F.to_date(running_latest), 1).alias("snapshot_date")))

    # Totals change only in months with a line, and hold until the month before the next such month.
    by_month = Window.partitionBy("customer_id").orderBy("month")
    upto = by_month.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), bounds.select("last").scalar())
    cumulative = (monthly
                  .select("customer_id", "month", until.alias("_until"),
                          F.coalesce(F.sum("new_invoices").over(upto), F.lit(0)).alias("frequency"),
                          F.sum("revenue").over(upto).alias("_revenue"),
                          F.sum("revenue_n").over(upto).alias("_revenue_n"),
                          F.max("last_purchase_at").over(upto).alias("_last_purchase_at"))
                  .where(F.col("frequency") > 0)
                  .withColumn("snapshot_month", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH")))))
    return (cumulative.join(F.broadcast(snapshots), "snapshot_month", "inner")  # one row per month
            .select("snapshot_month", "customer_id",
                    F.datediff("snapshot_date", F.to_date("_last_purchase_at")).cast("int").alias("recency_days"),
                    F.col("frequency").cast("long"),
                    F.when(F.col("_revenue_n") > 0, F.col("_revenue")).cast("decimal(20,2)").alias("monetary")))


def _month_end_scores(metrics: DataFrame) -> DataFrame:
    """Add the scores of :func:`rfm_scores`, of each month on its own.

    There is a row for every customer and month, so rows stay where they are: only the
    values at which scores change are looked for, and sent to all tasks.
    """
    rows = cut_lineage(metrics)

    def key(value: Column) -> Column:
        return F.struct(value.isNull().alias("last"), value.cast("decimal(20,2)").alias("value"), "customer_id")

    keys = {"r_score": key(-F.col("recency_days")), "f_score": key(F.col("frequency")), "m_score": key(F.col("monetary"))}
    measured = (rows.select("snapshot_month", F.explode(F.create_map(*[c for name, k in keys.items() for c in (F.lit(name), k)])))
                .toDF("snapshot_month", "score", "key"))
    ends = (bucket_ends(measured.withColumn("near", near_money(F.col("key.value"), F.col("key.customer_id"))),
                        QUINTILES, ["snapshot_month", "score"])
            .groupBy("snapshot_month").agg(*[F.first(F.when(F.col("score") == name, F.col("ends")), ignorenulls=True).alias(f"_{name}")
                                             for name in keys]))
    passed = {name: [F.coalesce((k > F.get(f"_{name}", F.lit(i))).cast("int"), F.lit(0)) for i in range(QUINTILES - 1)]
              for name, k in keys.items()}
    return (rows.join(F.broadcast(ends), "snapshot_month")  # one row per month
            .select(*rows.columns, *[sum(p, F.lit(1)).alias(name) for name, p in passed.items()]))


def customer_segment_history(raw: DataFrame) -> DataFrame:
    """Every customer's metrics, scores and segment at every month end of the history.

    Each month is scored on its own over the customers present then, exactly
    as the point-in-time segmentation would score it.
    """
    scored = _month_end_scores(_month_end_metrics(raw))
    fm = F.floor((F.col("f_score") + F.col("m_score") + 1) / 2).cast("int")
    return (scored.withColumn("fm_score", fm)
            .withColumn("rfm_segment", segment_of(F.col("r_score"), F.col("fm_score")))
            .select("snapshot_month", "customer_id", "recency_days", "frequency", "monetary",
                    "r_score", "f_score", "m_score", "fm_score", "rfm_segment"))


def segment_transition_rates(raw: DataFrame) -> DataFrame:
    """Share of a segment's customers that are in each segment one month later.

    ``moves`` counts customers over all pairs of consecutive month ends, staying included;
    a NULL ``from_segment`` stands for customers not scored a month before. The
    probabilities of one ``from_segment`` add up to 1.
    """
    history = customer_segment_history(raw).select("customer_id", "snapshot_month", "rfm_segment")
    first_month = raw.where(valid_line()).agg(F.min(month_start(F.col("invoice_date")))).scalar()
    # Once scored, a customer is scored at every later month end: the row before is the month before.
    by_customer = Window.partitionBy("customer_id").orderBy("snapshot_month")
    moves = (history.withColumn("from_segment", F.lag("rfm_segment").over(by_customer))
             .where(F.col("snapshot_month") > first_month)
             .groupBy("from_segment", F.col("rfm_segment").alias("to_segment"))
             .agg(F.count(F.lit(1)).alias("moves")))
    # At most one row per pair of segments is left.
    return moves.withColumn("probability", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_segment")))


def monthly_segment_trend(raw: DataFrame) -> DataFrame:
    """Segment sizes and value re-scored at every month end across the history."""
    segmented = customer_segment_history(raw)
    return (segmented.groupBy("snapshot_month", "rfm_segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("monetary").cast("decimal(20,2)").alias("monetary_total")))
