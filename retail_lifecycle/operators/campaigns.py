"""Results of a segment campaign against the customers held out of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.codes import is_purchase
from retail_lifecycle.functions.exact import round_ratio


def segment_campaign_test(segments: DataFrame, holdout: Column, lines: DataFrame, start: dt.date | str, days: int = 90) -> DataFrame:
    """Per segment: did campaign customers buy more in the ``days`` from ``start`` than the holdout?

    ``segments`` has customer_id and rfm_segment as of ``start``; ``holdout`` is true for customers
    left out of the campaign. The score is that of a two-sided test that both groups have the same
    share of buyers: beyond 1.96 either way, chance alone explains it less than once in 20 times.
    """
    begin = F.to_timestamp_ntz(F.lit(str(start)))
    during = lines.where((F.col("invoice_date") >= begin) & (F.col("invoice_date") < begin + F.expr(f"INTERVAL {days} DAYS")))
    results = during.groupBy("customer_id").agg(F.max(is_purchase(F.col("is_cancellation"))).alias("buyer"), F.sum("line_revenue").alias("revenue"))
    customers = segments.select("customer_id", "rfm_segment", holdout.alias("held")).join(results, "customer_id", "left")

    groups = {"campaign": ~F.col("held"), "holdout": F.col("held")}
    sums = customers.groupBy("rfm_segment").agg(*[
        column for name, group in groups.items() for column in (
            F.count_if(group).alias(f"{name}_customers"), F.count_if(group & F.col("buyer")).alias(f"{name}_buyers"),
            F.coalesce(F.sum(F.when(group, F.col("revenue"))), F.lit(0)).alias(f"{name}_revenue"))])
    n, m, a, b = (F.col(f"{group}_{what}") for what in ("customers", "buyers") for group in groups)
    share = (a + b) / (n + m)
    error = F.sqrt(share * (1 - share) * (1 / n + 1 / m))
    per_customer = lambda name: round_ratio(F.col(f"{name}_revenue"), F.col(f"{name}_customers"), 2, 2, "decimal(20,2)").alias(f"{name}_revenue_per_customer")
    tested = (n > 0) & (m > 0)
    return sums.select(
        "rfm_segment", "campaign_customers", "holdout_customers", "campaign_buyers", "holdout_buyers", per_customer("campaign"), per_customer("holdout"),
        round_ratio(100 * (a * m - b * n), n * m, 1, 0, "decimal(12,1)").alias("uplift_pct"),
        F.when(tested & (a + b > 0) & (a + b < n + m), (a / n - b / m) / error).alias("z_score"))
