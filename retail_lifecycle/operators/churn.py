"""The chance that a customer buys nothing in the next months, learned from earlier ones.

At several dates before the one of interest it is known who bought again within the period
that followed. A logistic regression, fitted by Spark, learns from each customer's buying up
to those dates, and so follows the shop's own rhythm. No line dated later than the date of
interest takes part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.operators.cohorts import purchases
from retail_lifecycle.operators.ranking import cut_lineage

# Earlier dates to learn from, each one period before the next.
EARLIER_DATES = 4
# Days up to a date in which orders are counted apart.
RECENT_DAYS = (30, 90, 180, 365)


def buying_history(lines: DataFrame, dates: list[dt.date], days: int) -> DataFrame:
    """Per date and customer that bought before it: measures of that buying, and ``churned``.

    ``churned`` is 1.0 if the customer bought nothing in the ``days`` from the date.
    """
    orders = (purchases(lines).where(F.col("invoice_date").isNotNull())
              .groupBy("customer_id", "invoice").agg(F.to_date(F.min("invoice_date")).alias("day"), F.sum("line_revenue").alias("revenue")))
    until = F.datediff("at", "day")
    seen = orders.withColumn("at", F.explode(F.array(*[F.lit(d) for d in dates]))).where(until > -days)
    before = until > 0
    last, first = F.min(F.when(before, until)), F.max(F.when(before, until))
    count = F.count_if(before)
    measured = seen.groupBy("at", "customer_id").agg(
        F.when(F.count_if(~before) > 0, 0.0).otherwise(1.0).alias("churned"), count.alias("orders"), last.alias("last"), first.alias("first"),
        F.sum(F.when(before, F.greatest("revenue", F.lit(0)))).cast("double").alias("revenue"),
        *[F.count_if(before & (until <= d)).alias(f"within_{d}") for d in RECENT_DAYS])
    gap = (F.col("first") - F.col("last")) / (F.col("orders") - 1)
    return measured.where(F.col("orders") > 0).select(
        "at", "customer_id", "churned", (F.col("orders") == 1).cast("double").alias("once"),
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in ("orders", "last", "first", "revenue", *[f"within_{d}" for d in RECENT_DAYS])],
        # How overdue the next order is by the customer's own rhythm.
        F.coalesce(F.log((F.col("last") + 1) / (F.when(F.col("orders") > 1, gap) + 1)), F.lit(0.0)).alias("overdue"))


def churn_probability(lines: DataFrame, at: dt.date, days: int = 90) -> DataFrame:
    """For each customer that bought before ``at``: the chance of no purchase in the ``days`` from then.

    ``lines`` are the clean lines dated before ``at``. Without customers to learn from it is 0.5.
    """
    earlier = [at - dt.timedelta(days=days * k) for k in range(1, EARLIER_DATES + 1)]
    history = buying_history(lines, [at, *earlier], days)
    columns = [c for c in history.columns if c not in ("at", "customer_id", "churned")]
    rows = cut_lineage(VectorAssembler(inputCols=columns, outputCol="features").transform(history).select("at", "customer_id", "churned", "features"))
    known, now = rows.where(F.col("at") < at), rows.where(F.col("at") == at)
    customers, churned = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("churned"), F.lit(0.0))).first()
    if 0 < churned < customers:
        model = LogisticRegression(labelCol="churned", regParam=1e-3).fit(known)
        return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))
    return now.select("customer_id", F.lit((churned + 1) / (customers + 2)).alias("churn_probability"))


def churn_risk(lines: DataFrame, customers: DataFrame, at: dt.date, days: int = 90) -> DataFrame:
    """The estimate for each of ``customers``, and whether it came true: NULL while the ``days`` aren't over."""
    before = lines.where(F.col("invoice_date") < F.lit(at).cast("timestamp_ntz"))
    end = at + dt.timedelta(days=days)
    bought = purchases(lines).where(F.to_date("invoice_date").between(at, end - dt.timedelta(days=1))).select("customer_id", F.lit(False).alias("left")).distinct()
    over: Column = lines.agg(F.date_add(F.to_date(F.max("invoice_date")), 1)).scalar() >= F.lit(end)
    return (customers.select("customer_id").join(churn_probability(before, at, days), "customer_id", "left").join(bought, "customer_id", "left")
            .select("customer_id", F.coalesce("churn_probability", F.lit(0.5)).alias("churn_probability"), F.when(over, F.coalesce("left", F.lit(True))).alias("churned")))
