"""Trading reports over clean lines: invoices, months, products, cancellations.

Lines are reduced to invoice grain (or customer-month grain) before any step
that needs a second grouping or a join, so a very large account or a popular
product is combined map-side rather than shuffled line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.calendar import month_start
from retail_lifecycle.functions.codes import is_purchase
from retail_lifecycle.functions.exact import percent, round_ratio
from retail_lifecycle.operators.cleaning import count_lines

def _purchase() -> F.Column:
    return is_purchase(F.col("is_cancellation"))


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One row per (invoice, customer): first line time, flag, lines, units, value."""
    return (lines.where(F.col("invoice").isNotNull())
            .groupBy("invoice", "customer_id")
            .agg(F.min("invoice_date").alias("invoice_date"),
                 F.max("is_cancellation").alias("is_cancellation"),
                 count_lines(lines).cast("long").alias("lines"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum("line_revenue").cast("decimal(20,2)").alias("invoice_value")))


def monthly_kpis(lines: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Net revenue, orders, active and new customers, order value and cancellations per month.

    New customers per month come from the cohort table (one row per customer)
    and are joined on the month, which has one row per calendar month.
    """
    dated = lines.where(F.col("invoice_date").isNotNull())
    per_invoice = (dated.groupBy(month_start(F.col("invoice_date")).alias("sales_month"), "invoice", "customer_id")
                   .agg(F.sum("line_revenue").alias("revenue"),
                        F.sum(F.when(_purchase(), F.col("line_revenue"))).alias("purchase_revenue"),
                        F.max(_purchase()).alias("bought"),
                        F.max(F.coalesce(F.col("is_cancellation"), F.lit(False))).alias("cancelled")))
    months = (per_invoice.groupBy("sales_month")
              .agg(F.sum("revenue").cast("decimal(20,2)").alias("net_revenue"),
                   F.count_distinct(F.when(F.col("bought"), F.col("invoice"))).cast("long").alias("purchase_invoices"),
                   F.count_distinct(F.when(F.col("bought"), F.col("customer_id"))).cast("long").alias("active_customers"),
                   F.count_distinct(F.when(F.col("cancelled"), F.col("invoice"))).cast("long").alias("cancellation_invoices"),
                   F.sum("purchase_revenue").alias("_purchase_revenue")))
    new = (cohorts.where(F.col("cohort_month").isNotNull())
           .groupBy(F.col("cohort_month").alias("sales_month"))
           .agg(F.count(F.lit(1)).cast("long").alias("new_customers")))
    return (months.join(new, "sales_month", "left")
            .select("sales_month", "net_revenue", "purchase_invoices", "active_customers",
                    F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers"),
                    "cancellation_invoices",
                    round_ratio(F.col("_purchase_revenue"), F.col("purchase_invoices"), 2, 2,
                                "decimal(20,2)").alias("avg_order_value")))


def new_vs_returning_revenue(lines: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Monthly purchase revenue and customers split by first-month versus returning."""
    per_customer_month = (lines.where(_purchase() & F.col("invoice_date").isNotNull())
                          .groupBy("customer_id", month_start(F.col("invoice_date")).alias("sales_month"))
                          .agg(F.sum("line_revenue").alias("revenue")))
    labelled = per_customer_month.join(cohorts, "customer_id", "left")
    is_new = F.coalesce(F.col("sales_month") == F.col("cohort_month"), F.lit(False))
    return (labelled.groupBy("sales_month")
            .agg(F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)").alias("new_revenue"),
                 F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)")
                 .alias("returning_revenue"),
                 F.count_if(is_new).cast("long").alias("new_customers"),
                 F.count_if(~is_new).cast("long").alias("returning_customers")))


def price_history(lines: DataFrame) -> DataFrame:
    """Monthly price range, units and average realised price per product."""
    sold = lines.where(_purchase() & F.col("invoice_date").isNotNull() & F.col("quantity").isNotNull())
    return (sold.groupBy("stock_code", month_start(F.col("invoice_date")).alias("sales_month"))
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.sum("quantity").cast("long").alias("units"),
                 F.sum("line_revenue").alias("_revenue"))
            .select("stock_code", "sales_month", "min_price", "max_price", "units",
                    round_ratio(F.col("_revenue"), F.col("units"), 4, 2, "decimal(16,4)").alias("avg_price")))


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Units sold and returned, net revenue and return rate per stock code."""
    cancel = F.coalesce(F.col("is_cancellation"), F.lit(False))
    per_code = (lines.groupBy("stock_code")
                .agg(F.coalesce(F.sum(F.when(_purchase(), F.col("quantity"))), F.lit(0)).cast("long").alias("units_sold"),
                     F.coalesce(-F.sum(F.when(cancel, F.col("quantity"))), F.lit(0)).cast("long").alias("units_returned"),
                     F.sum("line_revenue").cast("decimal(20,2)").alias("net_revenue")))
    return per_code.withColumn("return_rate", round_ratio(F.col("units_returned"), F.col("units_sold"), 4, 0,
                                                          "decimal(12,4)"))


def cancellation_summary(lines: DataFrame) -> DataFrame:
    """Cancelled lines, credit notes, value and share of gross sales per month."""
    cancel = F.coalesce(F.col("is_cancellation"), F.lit(False))
    per_invoice = (lines.where(F.col("invoice_date").isNotNull())
                   .groupBy(month_start(F.col("invoice_date")).alias("sales_month"), "invoice")
                   .agg(F.count_if(cancel).alias("_cancel_lines"),
                        F.sum(F.when(cancel, F.col("line_revenue"))).alias("_cancel_value"),
                        F.sum(F.when(_purchase(), F.col("line_revenue"))).alias("_gross")))
    months = (per_invoice.groupBy("sales_month")
              .agg(F.sum("_cancel_lines").cast("long").alias("cancellation_lines"),
                   F.count_if((F.col("_cancel_lines") > 0) & F.col("invoice").isNotNull()).cast("long")
                   .alias("cancellation_invoices"),
                   F.coalesce(-F.sum("_cancel_value"), F.lit(0)).cast("decimal(20,2)").alias("cancelled_value"),
                   F.coalesce(F.sum("_gross"), F.lit(0)).cast("decimal(20,2)").alias("gross_sales")))
    return months.withColumn("cancelled_pct", percent(F.col("cancelled_value"), F.col("gross_sales"), 1, 2))
