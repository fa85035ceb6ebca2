"""Incremental maintenance of stored tables as new raw lines are loaded.

``merge_new_lines`` inserts into a stored clean-lines folder only the cleaned
batch rows not already stored. Those are found by order first, so that of the
large table only order numbers are shuffled. Inserted rows are appended as new
files; a rerun finds them stored and inserts nothing.

``upsert_customer_cohort`` applies load batches (calendar months of
``loaded_at``) in order to a stored cohort table: a new customer is inserted,
a known one keeps the earlier month. Each applied batch is one committed
version in the stage store, recorded with its batch month, so a restart
resumes after the last applied batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lifecycle.functions.calendar import month_start
from retail_lifecycle.functions.codes import SOURCE_COLUMNS, is_cancellation, is_purchase
from retail_lifecycle.operators.cleaning import clean_lines, filter_valid_lines, flag_lines, tasks_for, valid_line
from retail_lifecycle.operators.ranking import cut_lineage
from retail_lifecycle.sources.stages import StageStore



def _same(left: str, right: str, columns: Sequence[str]) -> F.Column:
    """Null-safe equality of ``columns`` between two aliases."""
    return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


# Stored clean lines are partitioned by invoice month (undated lines under a
# fixed placeholder month), so a merge reads only the months its batch touches.
MONTH_COLUMN = "invoice_month"
UNDATED_MONTH = "1900-01-01"


def invoice_month() -> F.Column:
    return F.coalesce(month_start(F.col("invoice_date")), F.lit(UNDATED_MONTH).cast("date"))


def clean_by_date(raw: DataFrame) -> DataFrame:
    """The lines of :func:`clean_lines`, those of a month in few partitions, as a stored table needs them.

    Copies have the same time and order, so one shuffle serves both the de-duplication and the writing by month.
    """
    tasks, order = tasks_for(raw), ("invoice_date", "invoice", "customer_id")
    valid = filter_valid_lines(raw)
    return flag_lines((valid.repartitionByRange(tasks, *order) if tasks else valid.repartitionByRange(*order)).distinct())


def write_clean_store(lines: DataFrame, path: str, by_date: bool = False) -> None:
    """Start a stored clean-lines table at ``path``, partitioned by invoice month.

    ``by_date`` tells that the lines come from :func:`clean_by_date` and need no shuffle before they are written.
    """
    lines = lines.withColumn(MONTH_COLUMN, invoice_month())
    (lines if by_date else lines.hint("rebalance", MONTH_COLUMN)).write.partitionBy(MONTH_COLUMN).parquet(path)


_ORDER = (MONTH_COLUMN, "customer_id", "invoice")


def new_clean_rows(stored: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Cleaned, distinct batch rows whose eight columns are not in ``stored``.

    Orders are compared first: only their numbers are shuffled, not the stored lines. Lines are then
    compared for the orders that are on both sides, usually few; adaptive execution picks the joins by size.
    """
    batch = cut_lineage(clean_by_date(batch_raw).withColumn(MONTH_COLUMN, invoice_month()))
    both = cut_lineage(stored.select(*_ORDER).distinct().alias("s")
                       .join(batch.select(*_ORDER).distinct().alias("b"), _same("s", "b", _ORDER), "left_semi"))
    already = stored.alias("s").join(both.alias("b"), _same("s", "b", _ORDER), "left_semi").select(*SOURCE_COLUMNS)
    return batch.alias("x").join(already.alias("a"), _same("x", "a", SOURCE_COLUMNS), "left_anti").select(*batch.columns)


def merge_new_lines(spark: SparkSession, stored_path: str, batch_raw: DataFrame) -> DataFrame:
    """Append the new clean rows of ``batch_raw`` to the clean lines stored at ``stored_path``.

    The store is a Parquet table partitioned by invoice month (see
    :func:`write_clean_store`). Stored rows are never rewritten: new rows are
    appended as new files. Rerunning the same merge inserts nothing, and a
    merge stopped before its commit left no rows behind.
    """
    # The schema is given, as a store to which nothing was written yet has no files to tell it.
    schema = clean_lines(batch_raw).withColumn(MONTH_COLUMN, invoice_month()).schema
    stored = spark.read.schema(schema).parquet(stored_path)
    (new_clean_rows(stored, batch_raw)
     .hint("rebalance", MONTH_COLUMN)  # files follow the data's size, not tasks times months
     .write.mode("append").partitionBy(MONTH_COLUMN).parquet(stored_path))
    return spark.read.schema(schema).parquet(stored_path).drop(MONTH_COLUMN)


def load_month_cohorts(raw: DataFrame) -> DataFrame:
    """Per (load month, customer): the cohort month that load batch alone gives.

    A customer appears in a batch when the batch has a purchase line of it
    (clean, not a cancellation); its cohort month there is the month of its
    earliest dated purchase line in the batch, NULL when none is dated. One
    aggregation over all loads, instead of one scan per batch.
    """
    lines = clean_lines_with_load_month(raw)
    return (lines.where(is_purchase(F.col("is_cancellation")))
            .groupBy("load_month", "customer_id")
            .agg(F.min(month_start(F.col("invoice_date"))).alias("new_month")))


def clean_lines_with_load_month(raw: DataFrame) -> DataFrame:
    """Clean lines of each load month (de-duplicated within the month), tagged with it."""
    tagged = raw.withColumn("load_month", F.trunc(F.to_date("loaded_at"), "month"))
    return (tagged.where(valid_line()).select("load_month", *SOURCE_COLUMNS).distinct()
            .withColumn("is_cancellation", is_cancellation(F.col("invoice"))))


def upsert_customer_cohort(store: StageStore, raw: DataFrame, table: str = "customer_cohort_current",
                           key: str = "cohort-upsert") -> DataFrame:
    """Apply every load month not yet applied under ``key``, in order; return the table.

    Each month's contribution comes from one pass over the lines loaded since the last applied month, frozen
    in the shared checkpoint folder partitioned by load month, so applying a
    batch reads only its own partition. Every applied batch is a committed
    version of the table recorded with its month; a restart applies the
    last one again, as more loads of that month may have come since; the minimum of
    two months makes that harmless. The list of load months is bounded by the calendar and comes to
    the driver.
    """
    spark = raw.sparkSession
    applied = (store.entries(table).where(F.col("run_key").startswith(f"{key}@"))
               .agg(F.max("run_key")).collect()[0][0])
    current = store.read(table, run_key=applied) if applied else None
    if applied:
        last_applied = dt.date.fromisoformat(applied.split("@", 1)[1])
        raw = raw.where(F.col("loaded_at") >= F.lit(last_applied).cast("timestamp_ntz"))
    contributions = cut_lineage_partitioned(load_month_cohorts(raw), "load_month")
    batches = [r[0] for r in contributions.select("load_month").distinct().orderBy("load_month").collect()]
    for month in batches:
        fresh = contributions.where(F.col("load_month") == F.lit(month)).select("customer_id", "new_month")
        if current is None:
            merged = fresh.select("customer_id", F.col("new_month").alias("cohort_month"))
        else:
            merged = (current.join(fresh, "customer_id", "full_outer")
                      .select("customer_id", F.least("cohort_month", "new_month").alias("cohort_month")))
        current = store.write(merged, table,
                              f"Customer cohorts after applying load batches up to {month:%Y-%m}.",
                              ("customer_id",), run_key=f"{key}@{month.isoformat()}")
    if current is None:
        return spark.createDataFrame([], "customer_id int, cohort_month date")
    return current


def cut_lineage_partitioned(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` partitioned by ``column`` into the shared checkpoint folder; read it back."""
    import uuid

    from retail_lifecycle.sources.stages import shared_folder

    path = f"{shared_folder(df.sparkSession)}/lineage/{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
