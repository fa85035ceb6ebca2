"""Data-quality views of the raw invoice lines, to watch the source over time.

All of these are single aggregations (some in two steps) over the raw lines;
none needs a join to the lines. Groupings by the eight source columns come
after one shuffle that keeps the lines of an order together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.functions.codes import SOURCE_COLUMNS, is_cancellation, is_product_code
from retail_lifecycle.functions.exact import percent
from retail_lifecycle.operators.cleaning import deal_by_order, valid_line


def load_profile(raw: DataFrame) -> DataFrame:
    """One row: rows, rows without a customer (count and percent), cancellation lines."""
    return (raw.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
                    F.count_if(is_cancellation(F.col("invoice"))).alias("cancellation_lines"))
            .select(F.col("total_rows").cast("long"), F.col("missing_customer").cast("long"),
                    percent(F.col("missing_customer"), F.col("total_rows")).alias("missing_customer_pct"),
                    F.col("cancellation_lines").cast("long")))


def data_quality_report(raw: DataFrame) -> DataFrame:
    """One row counting every known defect; a row can count in several measures.

    Row-level counts and distinct-row counts come from one grouping by the
    eight columns: each group contributes its copy count to the row-level
    measures and 1 to the distinct and clean counts.
    """
    groups = deal_by_order(raw).groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")

    def rows_where(cond):
        return F.sum(F.when(cond, c).otherwise(0))

    return (groups.agg(
        F.sum(c).alias("total_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        rows_where(F.col("customer_id").isNull()).alias("missing_customer"),
        rows_where(F.coalesce(F.col("price") <= 0, F.lit(True))).alias("bad_price"),
        rows_where(F.coalesce(~is_product_code(F.col("stock_code")), F.lit(True))).alias("non_product"),
        rows_where(F.coalesce(is_cancellation(F.col("invoice")), F.lit(False))).alias("cancellation_lines"),
        rows_where(F.col("invoice_date").isNull()).alias("missing_date"),
        F.count_if(F.coalesce(valid_line(), F.lit(False))).alias("clean_rows"))
        .select(F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
                (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("surplus_duplicates"),
                *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in
                  ("missing_customer", "bad_price", "non_product", "cancellation_lines", "missing_date")],
                F.col("clean_rows").cast("long")))


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Raw lines that occur more than once, with copies, files and loads.

    Lines are shuffled once, by order; only those with copies are then counted
    by load, file and line, where they are.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy(*SOURCE_COLUMNS))
    repeated = deal_by_order(raw).withColumn("copies", copies).where(F.col("copies") > 1)
    line = (*SOURCE_COLUMNS, "copies")
    return (repeated.select(*line, "source_file", "loaded_at").distinct()
            .groupBy(*line, "source_file").agg(F.count(F.lit(1)).alias("loads"))
            .groupBy(*line).agg(F.count(F.lit(1)).cast("long").alias("files"), F.sum("loads").cast("long").alias("loads")))


def load_file_audit(raw: DataFrame) -> DataFrame:
    """Per export file: rows, distinct rows, loads, first load, missing customers, date range.

    Distinct rows per file come from grouping by (file, eight columns) first,
    and loads from grouping by (file, load time); each per-file result has one
    row per file, and the two are joined on the file name.
    """
    per_line = (deal_by_order(raw).groupBy("source_file", *SOURCE_COLUMNS)
                .agg(F.count(F.lit(1)).alias("_rows")))
    lines = (per_line.groupBy("source_file")
             .agg(F.sum("_rows").cast("long").alias("row_count"),
                  F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                  F.sum(F.when(F.col("customer_id").isNull(), F.col("_rows")).otherwise(0)).cast("long")
                  .alias("missing_customer"),
                  F.min("invoice_date").alias("min_invoice_date"),
                  F.max("invoice_date").alias("max_invoice_date")))
    loads = (raw.select("source_file", "loaded_at").distinct()
             .groupBy("source_file")
             .agg(F.count(F.lit(1)).cast("long").alias("loads"),
                  F.min("loaded_at").alias("first_loaded_at")))
    return (lines.join(loads, "source_file", "inner")
            .select("source_file", "row_count", "distinct_rows", "loads", "first_loaded_at",
                    "missing_customer", "min_invoice_date", "max_invoice_date"))


def late_line_report(raw: DataFrame, grace_days: int = 3) -> DataFrame:
    """Per file, lines whose load date is more than ``grace_days`` after the invoice date."""
    delay = F.datediff(F.to_date("loaded_at"), F.to_date("invoice_date"))
    return (raw.where(F.col("invoice_date").isNotNull() & (delay > grace_days))
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).cast("long").alias("late_lines"),
                 F.min("invoice_date").alias("earliest_invoice_date"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def description_variants(raw: DataFrame) -> DataFrame:
    """Stock codes with several description texts, and the most used one.

    Ties for the most rows go to the first text in binary order: the minimum
    of (-rows, text) per code picks it in one combinable aggregate.
    """
    per_text = (raw.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
                .groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("rows")))
    best = F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("description").alias("text")))
    return (per_text.groupBy("stock_code")
            .agg(F.count(F.lit(1)).cast("long").alias("variants"), best.alias("_best"))
            .where(F.col("variants") >= 2)
            .select("stock_code", "variants", F.col("_best.text").alias("canonical_description"),
                    (-F.col("_best.neg_rows")).cast("long").alias("canonical_rows")))


def non_product_codes(raw: DataFrame) -> DataFrame:
    """Non-product codes (postage, fees, vouchers...): lines, net value, customers."""
    value = F.col("quantity") * F.col("price")
    return (raw.where(F.col("stock_code").isNotNull() & ~is_product_code(F.col("stock_code")))
            .groupBy("stock_code")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.coalesce(F.sum(value), F.lit(0)).cast("decimal(20,2)").alias("net_value"),
                 F.count_distinct("customer_id").cast("long").alias("customers")))
