"""Shopping sessions: a customer's purchases grouped by idle gaps.

A new session starts when the time since the customer's previous purchase
exceeds the gap. A per-customer window over all purchase times would put a
very large account's whole history in one task, so sessions are first found
within each (customer, calendar day) and then stitched across midnights: only
the first and last session of a day can join a neighbouring day's, so the
stitching window sees at most two rows per customer and day, bounded by the
calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30


def sessionize(points: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions from purchase points (customer_id, invoice_date, invoice, line_revenue).

    Returns one row per session: customer_id, session_start, session_end,
    invoices (distinct) and revenue (sum, NULL when every value is NULL).
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    # All lines of an order have its time, so one row an order is enough for everything below.
    pts = (points.groupBy("customer_id", "invoice_date", "invoice").agg(F.sum("line_revenue").alias("line_revenue"))
           .withColumn("day", F.to_date("invoice_date")))

    # 1. Sessions within each customer and day.
    by_time = Window.partitionBy("customer_id", "day").orderBy("invoice_date")
    starts = (F.lag("invoice_date").over(by_time).isNull()
              | (F.col("invoice_date") > F.lag("invoice_date").over(by_time) + gap))
    local = (pts.withColumn("_start", starts.cast("int"))
             .withColumn("local_id", F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, 0))))
    local_sessions = (local.groupBy("customer_id", "day", "local_id")
                      .agg(F.min("invoice_date").alias("s"), F.max("invoice_date").alias("e")))

    # 2. Stitch the first and last session of each day across midnights.
    per_day = Window.partitionBy("customer_id", "day")
    edges = (local_sessions
             .withColumn("_first", F.min("local_id").over(per_day))
             .withColumn("_last", F.max("local_id").over(per_day))
             .where((F.col("local_id") == F.col("_first")) | (F.col("local_id") == F.col("_last"))))
    along = Window.partitionBy("customer_id").orderBy("s")
    prev_end = F.lag("e").over(along)
    stitched = (edges.withColumn("_new", (prev_end.isNull() | (F.col("s") > prev_end + gap)).cast("int"))
                .withColumn("_chain", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
                .select("customer_id", "day", "local_id",
                        F.min("s").over(Window.partitionBy("customer_id", "_chain")).alias("session_key")))

    # 3. Every point takes its session key: the stitched chain's start for edge
    #    sessions, its own start for sessions in the middle of a day.
    keyed = (local.join(local_sessions, ["customer_id", "day", "local_id"], "inner")
             .join(stitched, ["customer_id", "day", "local_id"], "left")
             .withColumn("session_key", F.coalesce("session_key", "s")))
    return (keyed.groupBy("customer_id", "session_key")
            .agg(F.min("invoice_date").alias("session_start"), F.max("invoice_date").alias("session_end"),
                 F.count_distinct("invoice").cast("long").alias("invoices"),
                 F.sum("line_revenue").cast("decimal(20,2)").alias("revenue"))
            .drop("session_key"))
