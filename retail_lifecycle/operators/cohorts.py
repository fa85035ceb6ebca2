"""Stage 4: monthly acquisition cohorts and their retention.

A customer's cohort is the month of its first purchase; it is active in a
later calendar month when it buys in that month. Retention is the active share
of the cohort, per months-since-acquisition period.

The set of months a customer bought in is bounded by the calendar (a few
dozen per customer over years of trading), not by data volume, so one
aggregation per customer collects it; cohort month, activity months and
periods all follow from that one shuffle, without a join back to the lines.
The cohort x period tables are bounded by months squared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.functions.calendar import calendar_month_diff, month_start
from retail_lifecycle.functions.codes import is_purchase
from retail_lifecycle.functions.exact import percent, round_ratio


def purchases(lines: DataFrame) -> DataFrame:
    """Clean lines that are purchases (not cancellations, invoice not NULL)."""
    return lines.where(is_purchase(F.col("is_cancellation")))


def customer_months(lines: DataFrame) -> DataFrame:
    """Per purchasing customer: the set of its purchase months and an undated flag."""
    return (purchases(lines)
            .groupBy("customer_id")
            .agg(F.collect_set(month_start(F.col("invoice_date"))).alias("months"),
                 F.max(F.col("invoice_date").isNull()).alias("has_undated")))


def customer_cohort(lines: DataFrame) -> DataFrame:
    """Month of each customer's first purchase (NULL when no purchase is dated)."""
    return customer_months(lines).select("customer_id", F.array_min("months").alias("cohort_month"))


def _activity_rows(months: DataFrame) -> DataFrame:
    """One row per customer and active month; undated purchases add a NULL month."""
    with_null = F.when(F.col("has_undated"),
                       F.concat(F.col("months"), F.array(F.lit(None).cast("date")))).otherwise(F.col("months"))
    return months.select("customer_id",
                         F.array_min("months").alias("cohort_month"),
                         F.explode(with_null).alias("activity_month"))


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Distinct (customer, purchase month) pairs; at most one NULL month per customer."""
    return _activity_rows(customer_months(lines)).select("customer_id", "activity_month")


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Each active month as whole calendar months since the customer's cohort month."""
    return (_activity_rows(customer_months(lines))
            .select("customer_id", "cohort_month",
                    calendar_month_diff(F.col("activity_month"), F.col("cohort_month")).alias("period_number")))


def cohort_sizes(activity: DataFrame) -> DataFrame:
    """Customers active in period 0 of each cohort month."""
    return (activity.where(F.col("period_number") == 0)
            .groupBy("cohort_month")
            .agg(F.count_distinct("customer_id").alias("cohort_size")))


def period_counts(activity: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort month, period); NULLs form their own cells."""
    return (activity.groupBy("cohort_month", "period_number")
            .agg(F.count_distinct("customer_id").alias("active_customers")))


def retention_from_counts(counts: DataFrame, keys: Sequence[str] = ("cohort_month",)) -> DataFrame:
    """Add each cohort's size and the retention percentage to its cell counts.

    A cohort's size is its count in period 0, so the lines are read once, for the counts.
    A cohort has at most as many cells as there are months of trading.
    """
    size = F.max(F.when(F.col("period_number") == 0, F.col("active_customers")))
    return (counts.where(F.col("cohort_month").isNotNull())
            .withColumn("cohort_size", size.over(Window.partitionBy(*keys))).where(F.col("cohort_size").isNotNull())
            .select(*keys, F.col("period_number").cast("int").alias("period_number"),
                    F.col("active_customers").cast("long").alias("active_customers"),
                    F.col("cohort_size").cast("long").alias("cohort_size"),
                    percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct")))


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Retention table: one row per (cohort month, period) with an active customer."""
    return retention_from_counts(period_counts(activity))


def headline_retention(retention: DataFrame, periods: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """Unweighted mean of the rounded retention percentages at chosen periods."""
    return (retention.where(F.col("period_number").isin(*periods))
            .groupBy("period_number")
            .agg(round_ratio(F.sum("retention_pct"), F.count("retention_pct"), 1, 1,
                             "decimal(12,1)").alias("avg_retention_pct")))


def retention_matrix(retention: DataFrame, periods: Sequence[int] | None = None,
                     value: str = "retention_pct") -> DataFrame:
    """Long-to-wide: one row per cohort, one column per period, NULL where no row exists.

    With ``periods`` None every observed non-NULL period becomes a column
    (Spark finds them with one small distinct query). ``value`` picks the
    cell: the percentage or the active customer count.
    """
    dated = retention.where(F.col("period_number").isNotNull())
    grouped = dated.groupBy("cohort_month")
    wide = (grouped.pivot("period_number", list(periods)) if periods is not None
            else grouped.pivot("period_number"))
    return wide.agg(F.first(value))


def cohort_labels(retention: DataFrame) -> DataFrame:
    """One label per cohort, shaped like '2020-01 (n=4)'."""
    return (retention.groupBy("cohort_month")
            .agg(F.max("cohort_size").alias("cohort_size"))
            .select("cohort_month", "cohort_size",
                    F.format_string("%s (n=%d)", F.date_format("cohort_month", "yyyy-MM"),
                                    F.col("cohort_size")).alias("cohort_label")))


def retention_heatmap(retention: DataFrame, max_period: int = 12) -> DataFrame:
    """One row per cohort: its label and retention for periods 0..max_period.

    A pivot over a fixed list of periods needs no extra pass to discover them.
    Cells without a row (no buyers, or a cohort too young) stay NULL.
    """
    periods = list(range(max_period + 1))
    wide = retention_matrix(retention.where(F.col("period_number").between(0, max_period)), periods)
    return (cohort_labels(retention).join(wide, "cohort_month", "left")
            .select("cohort_month", "cohort_label",
                    *[F.col(str(p)).cast("decimal(12,1)").alias(f"p{p}") for p in periods]))


def retention_heatmap_counts(retention: DataFrame, max_period: int = 12) -> DataFrame:
    """The heatmap with active customer counts in the cells instead of percentages.

    Small cohorts read at their true size: 1 of 2 customers and 500 of 1000
    are both 50% but carry very different weight.
    """
    periods = list(range(max_period + 1))
    wide = retention_matrix(retention.where(F.col("period_number").between(0, max_period)), periods,
                            "active_customers")
    return (cohort_labels(retention).join(wide, "cohort_month", "left")
            .select("cohort_month", "cohort_label",
                    *[F.col(str(p)).cast("long").alias(f"p{p}") for p in periods]))


def repeat_within_days(lines: DataFrame, cohorts: DataFrame, days: int = 90) -> DataFrame:
    """Share of each cohort whose next purchase invoice comes within ``days`` of the first.

    Per (customer, invoice) the earliest dated purchase line is the invoice's
    time. A customer repeats when an invoice other than those at its first time
    starts after that time and at most ``days`` x 24 hours later, i.e. when its
    second-earliest distinct invoice time is within the window. ``dense_rank``
    with a limit of 2 is planned with a partial limit before the shuffle, so a
    very large account sends at most a few rows per task.
    """
    inv = (purchases(lines).where(F.col("invoice_date").isNotNull())
           .groupBy("customer_id", "invoice").agg(F.min("invoice_date").alias("t")))
    w = Window.partitionBy("customer_id").orderBy("t")
    firsts = (inv.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= 2)
              .groupBy("customer_id")
              .agg(F.min("t").alias("t0"), F.min(F.when(F.col("_r") == 2, F.col("t"))).alias("t1")))
    repeats = firsts.select(
        "customer_id",
        (F.col("t1").isNotNull()
         & (F.col("t1") <= F.col("t0") + F.expr(f"INTERVAL {days} DAYS"))).alias("repeats"))
    dated = cohorts.where(F.col("cohort_month").isNotNull())
    return (dated.join(repeats, "customer_id", "inner")
            .groupBy("cohort_month")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if("repeats").alias("repeat_customers"))
            .select("cohort_month", "customers", "repeat_customers",
                    percent(F.col("repeat_customers"), F.col("customers")).alias("repeat_pct")))


def first_two_purchases(lines: DataFrame) -> DataFrame:
    """Per purchasing customer: the day of its first invoice and the days from it to the second, if there is one."""
    inv = (purchases(lines).where(F.col("invoice_date").isNotNull())
           .groupBy("customer_id", "invoice").agg(F.min("invoice_date").alias("t")))
    w = Window.partitionBy("customer_id").orderBy("t", "invoice")
    return (inv.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
            .groupBy("customer_id")
            .agg(F.to_date(F.min(F.when(F.col("_r") == 1, F.col("t")))).alias("first_day"),
                 F.to_date(F.min(F.when(F.col("_r") == 2, F.col("t")))).alias("second_day"))
            .select("customer_id", "first_day", F.datediff("second_day", "first_day").alias("days_to_second")))


def second_purchase_survival(lines: DataFrame) -> DataFrame:
    """Share of customers still without a second order, by days since their first.

    The Kaplan-Meier estimate: customers who haven't ordered again count for as long as they
    have been observed, up to the last day with a line, and then leave without lowering the
    share. There is one row a day of waiting, however many customers there are.
    """
    last_day = lines.agg(F.to_date(F.max("invoice_date"))).scalar()
    waited = F.coalesce("days_to_second", F.datediff(last_day, F.col("first_day")))
    per_day = (first_two_purchases(lines).groupBy(waited.alias("days"))
               .agg(F.count(F.lit(1)).alias("customers"), F.count("days_to_second").alias("second_buyers")))
    # At most one row a day of trading from here on.
    at_least = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.withColumn("at_risk", F.sum("customers").over(at_least)).where(F.col("second_buyers") > 0)
            .select("days", "at_risk", "second_buyers", F.product(1 - F.col("second_buyers") / F.col("at_risk")).over(up_to).alias("share_waiting")))


def second_purchase_timing(lines: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Days from first to second purchase invoice, summarised per cohort.

    Invoices are ordered by their earliest line time, then invoice text. The
    median is the value at ascending rank ceil(n / 2); since day counts are
    bounded by the calendar, it comes from a per-cohort histogram rather than
    a sort of all customers.
    """
    two = first_two_purchases(lines).where(F.col("days_to_second").isNotNull()).withColumnRenamed("days_to_second", "days")
    per_day = (two.join(cohorts.where(F.col("cohort_month").isNotNull()), "customer_id", "inner")
               .groupBy("cohort_month", "days").agg(F.count(F.lit(1)).alias("n")))
    cum = Window.partitionBy("cohort_month").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("cohort_month")
    hist = (per_day.withColumn("_cum", F.sum("n").over(cum))
            .withColumn("_total", F.sum("n").over(whole)))
    half = F.ceil(F.col("_total") / 2)
    return (hist.groupBy("cohort_month")
            .agg(F.max("_total").alias("second_buyers"),
                 F.min(F.when(F.col("_cum") >= half, F.col("days"))).cast("int").alias("median_days"),
                 F.sum(F.when(F.col("days") <= 30, F.col("n")).otherwise(0)).alias("within_30_days"))
            .select("cohort_month", F.col("second_buyers").cast("long"), "median_days",
                    F.col("within_30_days").cast("long")))
