"""Stage 6: per-segment reporting and the segment-level views built on it.

There are at most nine segments, so windows over the summary rows (totals,
ranks) run on a handful of rows. Customer-level inputs are aggregated before
any such window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.functions.exact import exact_mean, percent, round_ratio


def summary_order() -> tuple:
    """Report order of the summary: best average total value first, ties by name."""
    return (F.col("avg_total_estimated_clv").desc_nulls_first(), F.col("rfm_segment").asc())


def segment_summary(clv: DataFrame, rfm: DataFrame) -> DataFrame:
    """Size, shares, recency, repeat rate and CLV per segment, ranked by average total CLV."""
    joined = clv.join(rfm.select("customer_id", "recency_days"), "customer_id", "inner")
    per_segment = (joined.groupBy("rfm_segment")
                   .agg(F.count(F.lit(1)).alias("customers"),
                        exact_mean(F.col("recency_days"), 0, 0, "decimal(12,0)").alias("avg_recency_days"),
                        exact_mean(F.col("frequency"), 1, 0, "decimal(12,1)").alias("avg_frequency"),
                        F.count_if(F.col("frequency") > 1).alias("_repeat"),
                        exact_mean(F.col("historical_clv"), 2, 2, "decimal(20,2)").alias("avg_historical_clv"),
                        F.sum("historical_clv").alias("_hist"),
                        exact_mean(F.col("projected_future_clv"), 2, 2, "decimal(20,2)").alias("avg_projected_future_clv"),
                        exact_mean(F.col("total_estimated_clv"), 2, 2, "decimal(20,2)").alias("avg_total_estimated_clv"),
                        F.sum("total_estimated_clv").alias("_total")))
    everyone = Window.partitionBy()  # at most nine rows
    return (per_segment
            .withColumn("_all_customers", F.sum("customers").over(everyone))
            .withColumn("_all_hist", F.sum("_hist").over(everyone))
            .select("rfm_segment",
                    F.col("customers").cast("long"),
                    percent(F.col("customers"), F.col("_all_customers")).alias("pct_of_customers"),
                    "avg_recency_days", "avg_frequency",
                    percent(F.col("_repeat"), F.col("customers")).alias("pct_repeat_customers"),
                    "avg_historical_clv",
                    F.col("_hist").cast("decimal(20,2)").alias("segment_historical_revenue"),
                    percent(F.col("_hist"), F.col("_all_hist"), 1, 2).alias("pct_of_historical_revenue"),
                    "avg_projected_future_clv", "avg_total_estimated_clv",
                    F.col("_total").cast("decimal(20,2)").alias("segment_total_estimated_clv"))
            .orderBy(*summary_order()))


def segment_priority_matrix(summary: DataFrame) -> DataFrame:
    """Bubble-chart data: position, bubble size, colour index and label per segment."""
    everyone = Window.partitionBy()  # at most nine rows
    rank = Window.orderBy(*summary_order())
    return (summary
            .select("rfm_segment", "customers", "avg_recency_days", "avg_total_estimated_clv",
                    (F.lit(300.0) + F.lit(2500.0) * F.col("customers").cast("double")
                     / F.max("customers").over(everyone).cast("double")).alias("bubble_size"),
                    (F.row_number().over(rank) - 1).cast("int").alias("color_index"),
                    F.format_string("%s\n(%d customers)", F.col("rfm_segment"), F.col("customers")).alias("label"))
            .orderBy("color_index"))


def country_segment_summary(rfm: DataFrame, main_country: DataFrame) -> DataFrame:
    """Segment sizes and value by the customer's main country (NULL country its own group)."""
    return (rfm.join(main_country.select("customer_id", "country"), "customer_id", "left")
            .groupBy("country", "rfm_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("monetary").cast("decimal(20,2)").alias("monetary_total"),
                 exact_mean(F.col("monetary"), 2, 2, "decimal(20,2)").alias("avg_monetary"),
                 exact_mean(F.col("recency_days"), 0, 0, "decimal(12,0)").alias("avg_recency_days"))
            .select("country", "rfm_segment", F.col("customers").cast("long"), "monetary_total",
                    "avg_monetary", "avg_recency_days"))


def segment_clv_by_cohort(clv: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Average historical and total CLV per (cohort month, segment)."""
    return (clv.join(cohorts, "customer_id", "inner")
            .groupBy("cohort_month", "rfm_segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 exact_mean(F.col("historical_clv"), 2, 2, "decimal(20,2)").alias("avg_historical_clv"),
                 exact_mean(F.col("total_estimated_clv"), 2, 2, "decimal(20,2)").alias("avg_total_estimated_clv")))


def win_back_targets(rfm: DataFrame, clv: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most valuable At Risk customers, a ranked campaign list.

    A global top-k: Spark keeps the best ``top`` rows per task before the final
    merge (``TakeOrderedAndProject``), so no full sort of the segment happens.
    """
    at_risk = (rfm.where(F.col("rfm_segment") == "At Risk")
               .join(clv.select("customer_id", "total_estimated_clv"), "customer_id", "left"))
    order = [F.col("monetary").desc_nulls_last(), F.col("total_estimated_clv").desc_nulls_last(),
             F.col("customer_id").asc()]
    best = at_risk.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                       "customer_id", "recency_days", "frequency", "monetary", "total_estimated_clv")


def segment_holdout_groups(rfm: DataFrame, share_pct: int = 10, seed: str = "holdout") -> DataFrame:
    """Mark round(share x n) customers of each segment as a holdout, reproducibly.

    Customers are ordered within their segment by a hash of (seed, customer id),
    which depends on neither row order nor partitioning, and the first
    ``round(n x share)`` (half up) are held out. The per-segment order is the
    exact distributed ranking, so no segment is sorted in one task.
    """
    from retail_lifecycle.operators.ranking import exact_rank

    key = F.xxhash64(F.lit(seed), F.col("customer_id"))
    ranked = exact_rank(rfm.select("customer_id", "rfm_segment"),
                        [key.asc(), F.col("customer_id").asc()], "_pos", ["rfm_segment"], "_n")
    quota = F.floor((F.col("_n") * share_pct + 50) / 100)
    return ranked.select("customer_id", "rfm_segment", (F.col("_pos") <= quota).alias("holdout"))


def top_products_by_segment(lines: DataFrame, rfm: DataFrame, top: int = 10) -> DataFrame:
    """Per segment, the ``top`` stock codes by net revenue (ties by code).

    Revenue is first summed per (customer, code) so the join to segments sees
    one row per pair; the ranking filter is planned with a partial per-task
    limit before the shuffle to the segment.
    """
    from retail_lifecycle.functions.codes import is_purchase

    per_customer = (lines.groupBy("customer_id", "stock_code")
                    .agg(F.sum("line_revenue").alias("revenue"),
                         F.max(is_purchase(F.col("is_cancellation"))).alias("bought")))
    labelled = per_customer.join(rfm.select("customer_id", "rfm_segment"), "customer_id", "inner")
    per_code = (labelled.groupBy("rfm_segment", "stock_code")
                .agg(F.sum("revenue").cast("decimal(20,2)").alias("net_revenue"),
                     F.count_if("bought").cast("long").alias("customers"))
                .where(F.col("net_revenue").isNotNull()))
    w = Window.partitionBy("rfm_segment").orderBy(F.col("net_revenue").desc(), F.col("stock_code").asc())
    return (per_code.withColumn("rank_no", F.row_number().over(w).cast("int"))
            .where(F.col("rank_no") <= top)
            .select("rfm_segment", "rank_no", "stock_code", "net_revenue", "customers"))


def segment_monthly_revenue(lines: DataFrame, rfm: DataFrame) -> DataFrame:
    """Net revenue, buying customers and purchase invoices per (month, current segment).

    Lines are first reduced to (customer, month, invoice) so the join to the
    customer's segment sees invoice-grain rows.
    """
    from retail_lifecycle.functions.calendar import month_start
    from retail_lifecycle.functions.codes import is_purchase

    per_invoice = (lines.where(F.col("invoice_date").isNotNull())
                   .groupBy("customer_id", month_start(F.col("invoice_date")).alias("sales_month"), "invoice")
                   .agg(F.sum("line_revenue").alias("revenue"),
                        F.max(is_purchase(F.col("is_cancellation"))).alias("bought")))
    return (per_invoice.join(rfm.select("customer_id", "rfm_segment"), "customer_id", "inner")
            .groupBy("sales_month", "rfm_segment")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("net_revenue"),
                 F.count_distinct(F.when(F.col("bought"), F.col("customer_id"))).cast("long").alias("customers"),
                 F.count_distinct(F.when(F.col("bought"), F.col("invoice"))).cast("long").alias("purchase_invoices")))
