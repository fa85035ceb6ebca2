"""How lifetime values forecast at a past date compare with the revenue that followed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.exact import exact_mean
from retail_lifecycle.operators import clv, cohorts, rfm
from retail_lifecycle.operators.cleaning import clean_lines
from retail_lifecycle.operators.probabilistic import probabilistic_clv
from retail_lifecycle.operators.ranking import cut_lineage


def _forecasts(lines: DataFrame) -> DataFrame:
    """Per customer of ``lines``: its segment and both forecasts of the next twelve months."""
    scored = cut_lineage(rfm.customer_rfm(rfm.rfm_scores(rfm.customer_metrics(lines))))
    curve = clv.overall_retention_curve(cohorts.cohort_retention(cohorts.cohort_activity(lines)))
    projected = clv.customer_clv(scored, clv.customer_tenure(lines, cohorts.customer_cohort(lines)),
                                 clv.expected_active_months(curve))
    modelled = probabilistic_clv(lines).select(
        "customer_id", F.round("predicted_clv", 2).try_cast("decimal(20,2)").alias("model"))
    return (projected.select("customer_id", F.col("projected_future_clv").alias("projected"))
            .join(scored.select("customer_id", "rfm_segment"), "customer_id")
            .join(modelled, "customer_id", "left"))


def clv_calibration(raw: DataFrame, cutoff: dt.date | str = "2023-01-01") -> DataFrame:
    """Forecasts made at ``cutoff`` against net revenue in the twelve months from then.

    Only lines dated before ``cutoff`` shape the forecasts. One row per segment as of then,
    and one with a NULL segment for all customers. Customers without a forecast are left out
    of its sums and mean errors; those who bought nothing count with a revenue of 0.
    """
    start = F.to_timestamp_ntz(F.lit(str(cutoff)))
    year = (F.col("invoice_date") >= start) & (F.col("invoice_date") < start + F.expr("INTERVAL 12 MONTHS"))
    followed = clean_lines(raw.where(year)).groupBy("customer_id").agg(F.sum("line_revenue").alias("revenue"))
    compared = cut_lineage(_forecasts(clean_lines(rfm.lines_before(raw, cutoff))).join(followed, "customer_id", "left")
                           .withColumn("actual", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)")))

    def error(forecast: str):
        return exact_mean(F.abs(F.col(forecast) - F.col("actual")), 2, 2, "decimal(20,2)")

    measures = [F.count(F.lit(1)).alias("customers"),
                *[F.sum(c).cast("decimal(20,2)").alias(f"{c}_revenue") for c in ("actual", "projected", "model")],
                error("projected").alias("projected_mean_error"), error("model").alias("model_mean_error")]
    # Unlike a rollup, the total has its row without customers too.
    total = compared.agg(*measures).withColumn("rfm_segment", F.lit(None).cast("string"))
    return compared.groupBy("rfm_segment").agg(*measures).unionByName(total)
