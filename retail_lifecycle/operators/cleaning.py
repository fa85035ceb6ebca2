"""Stage 2: turn raw invoice lines into clean, attributable product lines.

Raw lines carry export artefacts (exact repeats, files loaded twice), guest
checkouts without a customer, zero or negative prices, and non-product codes
such as postage or bank charges. Cleaning collapses exact repeats, keeps the
lines that name a customer, have a positive price and a product code, and adds
the cancellation flag and line revenue. Cancellations stay so that revenue is
net of returns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.functions.codes import (
    SOURCE_COLUMNS,
    is_cancellation,
    is_product_code,
    line_revenue,
)


# Lines that one task gathers at most, about: some 200 MB in memory.
TASK_LINES = 1_000_000


def tasks_for(lines: DataFrame, makes: int = 1) -> int | None:
    """Tasks to share ``lines`` among, or None where a task for each core is enough.

    ``makes`` is the number of rows that a task makes of a line, about.

    Left to itself, adaptive execution merges the partitions of a shuffle by their compressed size, however many
    the session has: a task's lines would then take several times that in memory, and spill.
    Counting lines straight from files reads no column.
    """
    spark = lines.sparkSession
    tasks = math.ceil(lines.count() * makes / TASK_LINES)
    enough = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return tasks if tasks > enough else None


def deal_by_order(lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """The same lines, those of an order together in one partition.

    Later groupings by all source columns then need no shuffle of their own. Few lines are copies, so
    a table of the lines of each task before the shuffle would fill memory and spill for little.
    The columns are those that the lines of an order share; orders without a number are told apart by the others.
    ``source``, a table that holds at least these lines, is counted in their place to size the partitions.
    """
    tasks = tasks_for(lines if source is None else source)
    order = ("invoice", "customer_id", "invoice_date", "country")
    return lines.repartition(tasks, *order) if tasks else lines.repartition(*order)


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight source columns.

    NULLs compare equal; load bookkeeping (source file, load time) is ignored,
    so a file loaded twice adds nothing. Text is compared exactly.
    """
    return deal_by_order(raw.select(*SOURCE_COLUMNS)).distinct()


def valid_line() -> F.Column:
    """Predicate of a line worth keeping: a customer, a positive price, a product code.

    NULL price or stock code gives NULL, which a filter treats as false. The
    plain conjunction lets the null and range tests reach the Parquet scan.
    """
    return (F.col("customer_id").isNotNull()
            & (F.col("price") > 0)
            & is_product_code(F.col("stock_code")))


def filter_valid_lines(raw: DataFrame) -> DataFrame:
    """Keep raw lines (repeats kept) that pass the cleaning rules; eight columns."""
    return raw.select(*SOURCE_COLUMNS).where(valid_line())


def flag_lines(lines: DataFrame, *carried: str) -> DataFrame:
    """Add ``is_cancellation`` and ``line_revenue`` to eight-column lines; ``carried`` columns come last."""
    return lines.select(
        *SOURCE_COLUMNS,
        is_cancellation(F.col("invoice")).alias("is_cancellation"),
        line_revenue(F.col("quantity"), F.col("price")).alias("line_revenue"),
        *carried,
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Distinct valid lines with the cancellation flag and line revenue.

    The filter is written before the distinct; it tests the row's own values,
    so the result is the same either way, and the null and range tests reach
    the Parquet scan.
    """
    return flag_lines(deal_by_order(filter_valid_lines(raw), raw).distinct())


def order_sums(lines: DataFrame) -> DataFrame:
    """Clean lines added up by order: like lines, with ``lines``, how many there are, and no products.

    Lines of an order are together already, so this needs no shuffle, and it has about a tenth of the rows.
    """
    return (lines.groupBy("customer_id", "invoice", "invoice_date", "country", "is_cancellation")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("line_revenue").alias("line_revenue")))


def count_lines(lines: DataFrame) -> F.Column:
    """How many lines there are, also where they are added up by order."""
    return F.sum("lines") if "lines" in lines.columns else F.count(F.lit(1))


def product_lines(raw: DataFrame) -> DataFrame:
    """Like :func:`clean_lines` with repeats kept, for results that repeats can't change: no shuffle."""
    return flag_lines(filter_valid_lines(raw))


def quarantine_reason() -> F.Column:
    """First cleaning rule a line breaks, or NULL for a clean line."""
    return (F.when(F.col("customer_id").isNull(), F.lit("no customer"))
            .when(F.coalesce(F.col("price") <= 0, F.lit(True)), F.lit("bad price"))
            .when(F.coalesce(~is_product_code(F.col("stock_code")), F.lit(True)), F.lit("not a product")))


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines that cleaning drops, each with the first rule it breaks.

    Together with :func:`clean_lines` this holds every distinct line exactly once.
    """
    return (dedupe_lines(raw.where(~F.coalesce(valid_line(), F.lit(False))))
            .withColumn("reason", quarantine_reason()))
