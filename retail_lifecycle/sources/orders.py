"""Clean lines from a shop that keeps customers, orders and order lines in separate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.exact import round_half_away

# Flag of an order line whose price was paid back.
REFUNDED = "R"


def _cents(amount: Column) -> Column:
    """A floating-point amount rounded to cents; NULL for NaN, infinity and what no shop charges."""
    return F.when(~F.isnan(amount) & (F.abs(amount) < 1e16), F.round(amount, 2).cast("decimal(18,2)"))


def order_table_lines(customers: DataFrame, orders: DataFrame, order_lines: DataFrame, person: Column) -> DataFrame:
    """Order lines in the layout of clean lines, with ``person`` (of ``customers``) as the customer.

    Several accounts of one person count as one customer. Lines equal in every column count
    once; those without an order, an account, a product or a positive price are left out. All are
    purchases. A refunded line brings in nothing.
    """
    owners = customers.select(F.col("c_custkey").alias("o_custkey"), person.alias("customer_id"))
    sold = orders.select("o_orderkey", "o_custkey", "o_orderdate").join(owners, "o_custkey")
    price, discount = _cents(F.col("l_extendedprice")), _cents(F.col("l_discount")).cast("decimal(10,2)")
    revenue = F.when(F.col("l_returnflag") == REFUNDED, F.lit(0)).otherwise(round_half_away(price * (1 - discount), 2, 4, "decimal(20,2)"))
    lines = order_lines.distinct().where(F.col("l_partkey").isNotNull() & (price > 0))
    return lines.join(sold, F.col("l_orderkey") == F.col("o_orderkey")).select(
        F.col("o_orderkey").cast("string").alias("invoice"), F.col("l_partkey").cast("string").alias("stock_code"), F.col("o_orderdate").alias("invoice_date"),
        price.alias("price"), "customer_id", F.lit(False).alias("is_cancellation"), revenue.cast("decimal(20,2)").alias("line_revenue"))
