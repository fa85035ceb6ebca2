"""Returned products and the purchases they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_returns(lines: DataFrame) -> DataFrame:
    """Each returned product with the latest earlier purchase of it by the same customer.

    An as-of join in one pass: purchases and returns of a customer's product stand in one order
    of time, and each return takes the last purchase before it. Lines are reduced to one row
    for each time of a purchase first. Returns without an earlier purchase stay, unmatched.
    """
    dated = lines.where(F.col("invoice").isNotNull() & F.col("invoice_date").isNotNull())
    bought = (dated.where(~F.col("is_cancellation")).groupBy("customer_id", "stock_code", F.col("invoice_date").alias("at"))
              .agg(F.min("invoice").alias("purchase_invoice")).withColumn("purchased_at", F.col("at")))
    returned = (dated.where("is_cancellation").groupBy("customer_id", "stock_code", F.col("invoice").alias("return_invoice"))
                .agg(F.min("invoice_date").alias("at"), (-F.sum("quantity")).alias("units_returned")))
    # At equal times returns come first, as only earlier purchases count.
    before = (Window.partitionBy("customer_id", "stock_code").orderBy("at", F.col("purchased_at").isNotNull())
              .rowsBetween(Window.unboundedPreceding, -1))
    last = F.last(F.when(F.col("purchased_at").isNotNull(), F.struct("purchase_invoice", "purchased_at")), ignorenulls=True).over(before)
    return (bought.unionByName(returned, allowMissingColumns=True).withColumn("match", last).where(F.col("return_invoice").isNotNull())
            .select("return_invoice", "customer_id", "stock_code", F.col("at").alias("returned_at"), "units_returned", "match.purchase_invoice", "match.purchased_at",
                    F.datediff(F.to_date("at"), F.to_date("match.purchased_at")).alias("days_to_return")))
