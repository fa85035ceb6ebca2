"""Loading workbook batches into the raw invoice-lines table.

``load_workbook_batch`` is one load: it types the sheets, writes the
quarantine list and the batch profile to the stage store, and appends the
loaded rows to the raw table. ``load_workbook_files`` does the same from the
workbook files themselves. ``resume_workbook_load`` is the restart-safe
form: each workbook's rows land in their own partition of a raw table,
replaced whole at job commit, and finished workbooks are recorded, so a rerun
after any stop skips them and never loads a workbook twice or in part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lifecycle.operators.quality import load_profile
from retail_lifecycle.operators.ranking import cut_lineage
from retail_lifecycle.plans.pipeline import refresh_all_stages
from retail_lifecycle.sources import workbooks
from retail_lifecycle.sources.stages import StageStore
from retail_lifecycle.sources.tables import INVOICE_LINES_SCHEMA, conform
from retail_lifecycle.sources.xlsx import parse_workbooks, readable_rows

RAW_TABLE_DESCRIPTION = (
    "One row per invoice line as loaded, before cleaning: repeats, cancellations, lines "
    "without a customer and non-product codes are all still present.")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def ensure_raw_table(spark: SparkSession, table: str, location: str, partition: str | None = None) -> None:
    """Create the namespace and the typed raw-lines table at ``location`` if absent.

    ``partition`` names a text column more, by which the table is partitioned.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    more, by = (f", {partition} STRING", f"PARTITIONED BY ({partition}) ") if partition else ("", "")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(INVOICE_LINES_SCHEMA)}{more}) USING parquet {by}"
              f"LOCATION '{location}' COMMENT '{RAW_TABLE_DESCRIPTION}'")


def append_raw(batch: DataFrame, table: str) -> None:
    """Append a typed batch to the raw table; existing rows are never rewritten."""
    conform(batch, INVOICE_LINES_SCHEMA).write.insertInto(table, overwrite=False)


def now_ntz() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def ntz_literal(value: dt.datetime):
    """A zone-less timestamp literal, independent of the session and machine zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def load_workbook_batch(store: StageStore, sheet_rows: DataFrame, aliases: DataFrame, raw_table: str,
                        loaded_at: dt.datetime | None = None) -> DataFrame:
    """Type the sheets, quarantine bad rows and sheets, append the rest, profile the batch.

    Returns the loaded rows (file, sheet, row number and the eight typed
    columns). The batch is stored once and every later step reads it.
    """
    stamp = ntz_literal(loaded_at or now_ntz())
    store.write(workbooks.reject_invalid_sheet_rows(sheet_rows, aliases), "workbook_rejects",
                "Sheets lacking a required column and sheet rows with a cell that cannot be typed.",
                ("file_name", "sheet_name"))
    batch = store.write(workbooks.load_workbooks(sheet_rows, aliases), "workbook_batch",
                        "Typed workbook rows of the latest load batch.", ("file_name", "sheet_name", "row_no"))
    raw_rows = workbooks.as_raw_lines(batch, stamp)
    append_raw(raw_rows, raw_table)
    store.write(load_profile(raw_rows), "workbook_load_profile", "Load profile of the latest workbook batch.")
    return batch


def load_workbook_files(store: StageStore, files: DataFrame, aliases: DataFrame, raw_table: str,
                        loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load workbooks, given as (file_name, content), into the raw table; return the appended rows.

    Each workbook is parsed once. The stage table ``unreadable_workbooks`` lists those that
    can't be read, and ``workbook_rejects`` the sheets and rows that can't be loaded; they
    stop nothing else. :func:`retail_lifecycle.sources.xlsx.workbook_files` lists a folder.
    """
    loaded_at = loaded_at or now_ntz()
    parsed = cut_lineage(parse_workbooks(files))
    store.write(parsed.where(F.col("unreadable").isNotNull()).select("file_name", F.col("unreadable").alias("reason")),
                "unreadable_workbooks", "Workbooks of the latest load that could not be read, with the reason.")
    batch = load_workbook_batch(store, readable_rows(parsed), aliases, raw_table, loaded_at)
    return workbooks.as_raw_lines(batch, ntz_literal(loaded_at))


_PROGRESS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("finished_at", T.StringType()),
])


def _finished(spark: SparkSession, progress: str) -> DataFrame:
    try:
        return spark.read.schema(_PROGRESS_SCHEMA).json(progress)
    except Exception as err:  # nothing finished yet: the folder does not exist
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _PROGRESS_SCHEMA)
        raise


def workbook_key(file_name):
    """Partition value naming one workbook's rows in a raw table kept by workbook."""
    return F.sha2(file_name, 256)


def resume_workbook_load(spark: SparkSession, sheet_rows: DataFrame, aliases: DataFrame, table: str, location: str,
                         loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load every unfinished workbook into a raw-lines table exactly once; report rows per workbook.

    ``table`` is created at ``location`` if absent, partitioned by workbook, and read like
    any other raw-lines table. One Spark job writes all pending workbooks with dynamic
    partition overwrite: a workbook's partition is replaced whole when
    the job commits, so a job stopped before commit leaves nothing and a rerun
    of a workbook replaces rather than adds. After the commit the workbooks
    are recorded as finished (``<location>_progress``) and skipped from then on.
    """
    ensure_raw_table(spark, table, location, partition="workbook")
    progress = f"{location.rstrip('/')}_progress"
    files = sheet_rows.select("file_name").distinct()
    done = _finished(spark, progress).select("file_name").distinct()
    pending = cut_lineage(files.join(done, "file_name", "left_anti"))
    pending_rows = sheet_rows.join(pending, "file_name", "left_semi")
    loaded = workbooks.as_raw_lines(workbooks.load_workbooks(pending_rows, aliases), ntz_literal(loaded_at or now_ntz()))
    (conform(loaded, INVOICE_LINES_SCHEMA)
     .withColumn("workbook", workbook_key(F.col("source_file")))
     .hint("rebalance", "workbook")  # few files for each workbook, however many tasks there are
     # Inserting into the table would follow the session's overwrite setting and could replace it whole.
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("workbook").parquet(location))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    finished_now = pending.select("file_name", F.lit(dt.datetime.now(dt.timezone.utc).isoformat())
                                  .alias("finished_at"))
    finished_now.coalesce(1).write.mode("append").json(progress)
    counts = spark.table(table).groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("n"))
    return (files.join(counts, "file_name", "left")
            .select("file_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("rows_loaded")))


def refresh_from_workbooks(store: StageStore, files: DataFrame, aliases: DataFrame, raw_table: str) -> DataFrame:
    """Load workbooks into the raw table, rebuild every stage from it and return the segment summary.

    The raw table is created if absent. Loading the same workbooks again adds repeated
    lines, which cleaning collapses; workbooks that can't be read stop nothing.
    """
    ensure_raw_table(store.spark, raw_table, f"{store.root}/{raw_table.split('.')[-1]}")
    load_workbook_files(store, files, aliases, raw_table)
    return refresh_all_stages(store, store.spark.table(raw_table))
