"""Streaming jobs over newly landed invoice-line files.

The source is a folder that export files land in; the file source picks new
files up in arrival order and the checkpoint remembers which were read, so a
restarted query continues where it stopped. The lines and order numbers seen
before are kept as tables on disk, one folder per micro-batch (see
:mod:`retail_lifecycle.streaming.batches`), and running figures as what each
batch adds to them. Every write is keyed by the micro-batch id, so a batch that
is replayed after a failure replaces rather than adds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from retail_lifecycle.functions.calendar import month_start
from retail_lifecycle.functions.codes import SOURCE_COLUMNS, is_purchase
from retail_lifecycle.operators.cleaning import flag_lines, tasks_for, valid_line
from retail_lifecycle.sources.stages import StageStore
from retail_lifecycle.sources.tables import INVOICE_LINES_SCHEMA
from retail_lifecycle.streaming.batches import BatchTables, DistinctRows, NewLines, RunningTotals


def read_line_stream(spark: SparkSession, folder: str, names: str = "invoice_lines*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the invoice-line Parquet files landing in ``folder``, or in tables of part files there."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{names}")


def landed_tasks(spark: SparkSession, folder: str, names: str = "invoice_lines*.parquet") -> int | None:
    """Tasks to share a batch among, should it bring all lines in ``folder``; their files tell how many those are."""
    try:
        return tasks_for(spark.read.schema(INVOICE_LINES_SCHEMA).parquet(f"{folder.rstrip('/')}/{names}"))
    except AnalysisException as err:  # nothing landed yet
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class UpsertSink:
    """``foreachBatch`` target keeping the latest row per key of an update-mode stream.

    Each micro-batch writes only the rows it changed, into its own folder
    (``updates/batch=<id>``, replaced if the batch is replayed), so the cost of
    a batch follows the rows it touches, not the size of the table. The current
    table is the newest row per key; every ``compact_every`` batches it is
    written as a snapshot, and readers combine the latest snapshot with the
    updates after it.
    """

    def __init__(self, store: StageStore, table: str, keys: Sequence[str], description: str,
                 compact_every: int = 50):
        self.spark = store.spark
        self.path = f"{store.root}/{table}"
        self.keys = list(keys)
        self.description = description
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/updates/batch={batch_id}")
        if batch_id and batch_id % self.compact_every == 0:
            latest = self._latest(batch.schema, upto=batch_id)
            latest.write.mode("overwrite").parquet(f"{self.path}/snapshots/batch={batch_id}")

    def _read(self, part: str, schema) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(f"{self.path}/{part}")
        except Exception as err:  # nothing written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], full)
            raise

    def _latest(self, schema, upto: int | None = None) -> DataFrame:
        snapshots = self._read("snapshots", schema)
        updates = self._read("updates", schema)
        if upto is not None:
            # A snapshot taken at batch ``upto`` starts from earlier snapshots
            # only, so recomputing it after a replay gives the same table.
            snapshots = snapshots.where(F.col("batch") < upto)
            updates = updates.where(F.col("batch") <= upto)
        base_id = snapshots.agg(F.max("batch")).first()[0]
        if base_id is not None:
            rows = snapshots.where(F.col("batch") == base_id).unionByName(updates.where(F.col("batch") > base_id))
        else:
            rows = updates
        values = [c for c in schema.fieldNames() if c not in self.keys]
        newest = F.max_by(F.struct(*values), F.col("batch"))
        return (rows.groupBy(*self.keys).agg(newest.alias("_row"))
                .select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]))

    def result(self, schema: str) -> DataFrame:
        """The current table: the newest row of every key."""
        struct = self.spark.createDataFrame([], schema).schema
        return self._latest(struct).select(*struct.fieldNames())


def stream_clean_lines(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean and de-duplicate the line stream into a Parquet sink (exactly once); return the sink."""
    new_lines = NewLines(BatchTables(spark, sink, landed_tasks(spark, folder)))
    stream = read_line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(new_lines), checkpoint)
    return new_lines.result()


def _purchase_lines(raw: DataFrame) -> DataFrame:
    return flag_lines(raw.where(valid_line())).where(is_purchase(F.col("is_cancellation")))


def stream_daily_revenue(spark: SparkSession, folder: str, store: StageStore, name: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-day lines, net revenue and purchase invoices; late rows update their day.

    One stream adds up figures over de-duplicated lines, the other collects the
    distinct (day, purchase invoice) pairs.
    """
    tables, day = BatchTables(spark, store.root, landed_tasks(spark, folder)), T.StructField("invoice_day", T.DateType())

    def dated(lines: DataFrame) -> DataFrame:
        return lines.where(F.col("invoice_date").isNotNull()).withColumn("invoice_day", F.to_date("invoice_date"))

    sums = RunningTotals(tables, f"{name}_sums", [day], {
        "lines": (F.count(F.lit(1)), F.sum, T.LongType()),
        "net_revenue": (F.sum("line_revenue"), F.sum, T.DecimalType(30, 2))}, dated)
    stream = read_line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(sums), f"{checkpoint}/sums")

    pairs = DistinctRows(tables, f"{name}_invoices", T.StructType([day, T.StructField("invoice", T.StringType())]),
                         lambda raw: dated(_purchase_lines(raw)).select("invoice_day", "invoice"))
    stream = read_line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(pairs), f"{checkpoint}/invoices")

    invoices = pairs.result().groupBy("invoice_day").agg(F.count(F.lit(1)).alias("purchase_invoices"))
    return (sums.result().join(invoices, "invoice_day", "left")
            .select("invoice_day", "lines", F.col("net_revenue").cast("decimal(20,2)").alias("net_revenue"),
                    F.coalesce(F.col("purchase_invoices"), F.lit(0)).cast("long").alias("purchase_invoices")))


def stream_first_purchases(spark: SparkSession, folder: str, store: StageStore, name: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each customer's first dated purchase; an earlier purchase arriving late replaces it."""
    lines = read_line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    purchases = (flag_lines(lines.where(valid_line()).select(*SOURCE_COLUMNS))
                 .where(is_purchase(F.col("is_cancellation")) & F.col("invoice_date").isNotNull()))
    firsts = (purchases.groupBy("customer_id")
              .agg(F.min(F.struct(F.col("invoice_date").alias("at"), F.col("invoice").alias("invoice")))
                   .alias("first")))
    sink = UpsertSink(store, name, ["customer_id"], "First purchase per customer from the load stream.")
    run_available(firsts.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    stored = sink.result("customer_id int, first struct<at: timestamp_ntz, invoice: string>")
    return stored.select("customer_id", F.col("first.at").alias("first_purchase_at"),
                         F.col("first.invoice").alias("first_invoice"),
                         month_start(F.col("first.at")).alias("cohort_month"))


def stream_customer_metrics(spark: SparkSession, folder: str, store: StageStore, name: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer recency, frequency and monetary inputs kept current as lines stream in.

    One stream over de-duplicated lines keeps net revenue and the latest line
    and purchase times; another collects the distinct purchase invoices.
    Recency is measured from the snapshot of everything seen.
    """
    tables, customer = BatchTables(spark, store.root, landed_tasks(spark, folder)), T.StructField("customer_id", T.IntegerType())
    purchased_at = F.when(is_purchase(F.col("is_cancellation")), F.col("invoice_date"))
    totals = RunningTotals(tables, f"{name}_totals", [customer], {
        "revenue": (F.sum("line_revenue"), F.sum, T.DecimalType(30, 2)),
        "last_line_at": (F.max("invoice_date"), F.max, T.TimestampNTZType()),
        "last_purchase_at": (F.max(purchased_at), F.max, T.TimestampNTZType())})
    stream = read_line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(totals), f"{checkpoint}/totals")

    invoices = DistinctRows(tables, f"{name}_invoices", T.StructType([customer, T.StructField("invoice", T.StringType())]),
                            lambda raw: _purchase_lines(raw).select("customer_id", "invoice"))
    stream = read_line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(invoices), f"{checkpoint}/invoices")

    t = totals.result()
    f = invoices.result().groupBy("customer_id").agg(F.count(F.lit(1)).cast("long").alias("frequency"))
    snapshot = t.agg(F.date_add(F.to_date(F.max("last_line_at")), 1)).scalar()
    return (t.join(f, "customer_id", "inner")
            .select("customer_id",
                    F.datediff(snapshot, F.to_date("last_purchase_at")).cast("int").alias("recency_days"),
                    "frequency", F.col("revenue").cast("decimal(20,2)").alias("monetary")))
