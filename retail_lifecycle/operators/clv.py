"""Stage 5: historical and projected 12-month customer lifetime value.

One size-weighted retention curve over periods 1..12, pooled across cohorts,
gives the expected number of active months in the next year (H), the same for
every customer. A customer's projection is its monthly spend rate over its
tenure times H: ``monetary x H / tenure_months``, computed exactly and then
rounded to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.calendar import calendar_month_diff
from retail_lifecycle.functions.exact import percent, round_ratio
from retail_lifecycle.operators.cohorts import purchases

HORIZON_MONTHS = 12


def overall_retention_curve(retention: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Pooled retention for periods 1..horizon over the cohorts having a row there."""
    return (retention.where(F.col("period_number").between(1, horizon))
            .groupBy("period_number")
            .agg(F.sum("active_customers").cast("long").alias("active_customers"),
                 F.sum("cohort_size").cast("long").alias("total_customers"))
            .select(F.col("period_number").cast("int"), "active_customers", "total_customers",
                    percent(F.col("active_customers"), F.col("total_customers")).alias("retention_pct")))


def expected_active_months(curve: DataFrame) -> DataFrame:
    """One row: the sum of the rounded curve percentages / 100; NULL for an empty curve."""
    return curve.agg((F.sum("retention_pct") / F.lit(100)).cast("decimal(8,3)")
                     .alias("expected_active_months_12mo"))


def customer_tenure(lines: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Months from the cohort month to the last dated purchase, inclusive.

    The latest purchase is aggregated per customer before joining, so the join
    sees one row per customer on each side.
    """
    last = (purchases(lines).groupBy("customer_id")
            .agg(F.max("invoice_date").alias("last_purchase_at")))
    return (cohorts.where(F.col("cohort_month").isNotNull())
            .join(last, "customer_id", "inner")
            .select("customer_id", "cohort_month",
                    (calendar_month_diff(F.col("last_purchase_at"), F.col("cohort_month")) + 1)
                    .cast("int").alias("tenure_months")))


def customer_clv(rfm: DataFrame, tenure: DataFrame, horizon: DataFrame) -> DataFrame:
    """Per scored customer with a cohort: order value, purchase rate and CLV.

    ``horizon`` is the one-row output of :func:`expected_active_months`; it is
    applied as a scalar subquery. Negative values are kept.
    """
    h = horizon.select("expected_active_months_12mo").scalar()
    monetary = F.col("monetary")
    tenure_m = F.col("tenure_months")
    projected = round_ratio(monetary * h, tenure_m, 2, 5, "decimal(20,2)")
    return (rfm.select("customer_id", "rfm_segment", "frequency", "monetary")
            .join(tenure.select("customer_id", "tenure_months"), "customer_id", "inner")
            .select("customer_id", "rfm_segment",
                    F.col("frequency").cast("long").alias("frequency"),
                    monetary.cast("decimal(20,2)").alias("historical_clv"),
                    tenure_m,
                    round_ratio(monetary, F.col("frequency"), 2, 2, "decimal(20,2)").alias("aov"),
                    round_ratio(F.col("frequency"), tenure_m, 3, 0, "decimal(20,3)").alias("monthly_purchase_rate"),
                    h.cast("decimal(8,3)").alias("expected_active_months_12mo"),
                    projected.alias("projected_future_clv"),
                    (monetary + projected).cast("decimal(20,2)").alias("total_estimated_clv")))
