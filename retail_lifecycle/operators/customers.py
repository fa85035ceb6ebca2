"""Customer-level views: main country, purchase rhythm, the wide profile, and
cohort revenue and retention broken down by country.

Each customer-grain table is produced by an aggregation keyed on
``customer_id``, so joins between them line up on the same hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.functions.calendar import calendar_month_diff, month_start
from retail_lifecycle.functions.codes import is_purchase
from retail_lifecycle.functions.exact import percent, round_ratio
from retail_lifecycle.operators.cleaning import count_lines
from retail_lifecycle.operators.cohorts import purchases


def customer_main_country(lines: DataFrame) -> DataFrame:
    """The non-NULL country on most of a customer's purchase lines (ties: binary order)."""
    per_country = (purchases(lines).groupBy("customer_id", "country")
                   .agg(count_lines(lines).alias("n")))
    best = F.min(F.when(F.col("country").isNotNull(),
                        F.struct((-F.col("n")).alias("neg_n"), F.col("country").alias("country"))))
    return (per_country.groupBy("customer_id")
            .agg(best.alias("_best"), F.count("country").cast("long").alias("countries"))
            .select("customer_id", F.col("_best.country").alias("country"), "countries"))


def inter_purchase_gaps(lines: DataFrame) -> DataFrame:
    """Mean and longest gap in days between consecutive purchase invoices per repeat customer.

    An invoice's date is the calendar date of its earliest dated line. Gaps
    are taken between distinct dates (same-day invoices add zero gaps), so the
    window per customer runs over at most one row per calendar day.
    """
    inv = (purchases(lines).where(F.col("invoice_date").isNotNull())
           .groupBy("customer_id", "invoice").agg(F.to_date(F.min("invoice_date")).alias("d")))
    per_day = inv.groupBy("customer_id", "d").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("customer_id").orderBy("d")
    gaps = per_day.withColumn("gap", F.datediff("d", F.lag("d").over(w)))
    return (gaps.groupBy("customer_id")
            .agg(F.sum("k").cast("long").alias("purchase_invoices"),
                 F.min("d").alias("_first"), F.max("d").alias("_last"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap_days"))
            .where(F.col("purchase_invoices") >= 2)
            .select("customer_id", "purchase_invoices",
                    round_ratio(F.datediff("_last", "_first"), F.col("purchase_invoices") - 1, 1, 0,
                                "decimal(12,1)").alias("mean_gap_days"),
                    "max_gap_days"))


def customer_profile(rfm: DataFrame, cohorts: DataFrame, clv: DataFrame, main_country: DataFrame,
                     lines: DataFrame) -> DataFrame:
    """One wide row per scored customer: segment, RFM, cohort, CLV, country, purchase dates."""
    purchase = is_purchase(F.col("is_cancellation"))
    activity = (lines.groupBy("customer_id")
                .agg(F.min(F.when(purchase, F.col("invoice_date"))).alias("first_purchase_at"),
                     F.max(F.when(purchase, F.col("invoice_date"))).alias("last_purchase_at"),
                     count_lines(lines).cast("long").alias("clean_lines")))
    return (rfm.select("customer_id", "rfm_segment", "recency_days", "frequency", "monetary")
            .join(cohorts, "customer_id", "left")
            .join(clv.select("customer_id", "total_estimated_clv"), "customer_id", "left")
            .join(main_country.select("customer_id", "country"), "customer_id", "left")
            .join(activity, "customer_id", "left")
            .select("customer_id", "rfm_segment", "recency_days", "frequency", "monetary", "cohort_month",
                    "total_estimated_clv", "country", "first_purchase_at", "last_purchase_at",
                    F.coalesce(F.col("clean_lines"), F.lit(0)).cast("long").alias("clean_lines")))


def cohort_revenue_retention(lines: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Net revenue per (cohort, months since acquisition), relative to period 0.

    Lines are summed per (customer, month) before the join to cohorts; the
    period-0 reference comes from a window over one cohort's cells.
    """
    per_month = (lines.where(F.col("invoice_date").isNotNull())
                 .groupBy("customer_id", month_start(F.col("invoice_date")).alias("month"))
                 .agg(F.sum("line_revenue").alias("revenue")))
    cells = (per_month.join(cohorts.where(F.col("cohort_month").isNotNull()), "customer_id", "inner")
             .withColumn("period_number", calendar_month_diff(F.col("month"), F.col("cohort_month")))
             .where(F.col("period_number") >= 0)
             .groupBy("cohort_month", "period_number")
             .agg(F.sum("revenue").cast("decimal(20,2)").alias("net_revenue")))
    base = F.max(F.when(F.col("period_number") == 0, F.col("net_revenue"))).over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", F.col("period_number").cast("int"), "net_revenue",
                        percent(F.col("net_revenue"), base, 1, 2).alias("revenue_pct"))


def cohort_cumulative_revenue(revenue: DataFrame, sizes: DataFrame, lines: DataFrame) -> DataFrame:
    """Cumulative net revenue per acquired customer, per cohort and period up to the last month.

    Every period from 0 to the month of the latest dated clean line gets a
    row, with or without revenue; the grid is cohorts x months.
    """
    last_month = lines.agg(month_start(F.max("invoice_date"))).scalar()
    grid = (sizes.where(F.col("cohort_month").isNotNull())
            .select("cohort_month", "cohort_size",
                    F.explode(F.sequence(F.lit(0), calendar_month_diff(last_month, F.col("cohort_month"))))
                    .alias("period_number")))
    running = (Window.partitionBy("cohort_month").orderBy("period_number")
               .rowsBetween(Window.unboundedPreceding, 0))
    cum = F.coalesce(F.sum(F.coalesce(F.col("net_revenue"), F.lit(0))).over(running), F.lit(0))
    return (grid.join(revenue.select("cohort_month", "period_number", "net_revenue"),
                      ["cohort_month", "period_number"], "left")
            .select("cohort_month", F.col("period_number").cast("int"), F.col("cohort_size").cast("long"),
                    cum.cast("decimal(20,2)").alias("cumulative_revenue"),
                    round_ratio(cum, F.col("cohort_size"), 2, 2, "decimal(20,2)").alias("revenue_per_customer")))


def retention_by_country(activity: DataFrame, main_country: DataFrame) -> DataFrame:
    """Cohort retention counted within each customer's main country (NULL its own group)."""
    cells = (activity.join(main_country.select("customer_id", "country"), "customer_id", "left")
             .groupBy("country", "cohort_month", "period_number")
             .agg(F.count_distinct("customer_id").alias("active_customers")))
    size = F.max(F.when(F.col("period_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("country", "cohort_month"))
    return (cells.withColumn("cohort_size", size)
            .where(F.col("cohort_size").isNotNull())
            .select("country", "cohort_month", F.col("period_number").cast("int"),
                    F.col("active_customers").cast("long"), F.col("cohort_size").cast("long"),
                    percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct")))
