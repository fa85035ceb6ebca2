"""Streaming jobs that depend on when lines arrived or on a customer's other purchases.

``stream_hourly_country_revenue`` applies a watermark defined by arrivals:
the watermark of a load (one ``loaded_at`` value) is the latest invoice time
of all earlier loads minus three days, so the result does not depend on how
loads are grouped into micro-batches. ``stream_shopping_sessions`` keeps the
de-duplicated purchases and recomputes the sessions of the customers a
batch touches, so a late purchase can join or merge sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lifecycle.functions.codes import is_purchase
from retail_lifecycle.operators.ranking import cut_lineage
from retail_lifecycle.operators.sessions import sessionize
from retail_lifecycle.streaming.batches import BatchTables, NewLines
from retail_lifecycle.streaming.lines import landed_tasks, read_line_stream, run_available

WATERMARK_DAYS = 3


_ARRIVALS = T.StructType([T.StructField("loaded_at", T.TimestampNTZType()),
                          T.StructField("latest", T.TimestampNTZType())])
_DELTAS = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                        T.StructField("country", T.StringType()),
                        T.StructField("lines", T.LongType()),
                        T.StructField("net_revenue", T.DecimalType(30, 2))])
_LATE = T.StructType([T.StructField("late_rows", T.LongType())])


def hour_start(ts):
    """The wall-clock hour a zone-less timestamp falls in, without any zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


class HourlyCountryRevenue:
    """``foreachBatch`` body of the hourly country revenue stream."""

    def __init__(self, tables: BatchTables, watermark_days: int = WATERMARK_DAYS):
        self.tables = tables
        self.days = watermark_days
        self.lines = NewLines(tables)

    def _watermarks(self, loads: DataFrame) -> DataFrame:
        """Every load's watermark, from the latest invoice times of earlier loads.

        Loads are compared within their day, and days by their latest times, so no task meets all loads.
        """
        loads = loads.withColumn("load_day", F.to_date("loaded_at"))
        before = (Window.unboundedPreceding, -1)
        days = (loads.groupBy("load_day").agg(F.max("latest").alias("latest"))
                .select("load_day", F.max("latest").over(Window.orderBy("load_day").rowsBetween(*before)).alias("earlier_days")))
        same_day = F.max("latest").over(Window.partitionBy("load_day").orderBy("loaded_at").rowsBetween(*before))
        return (loads.select("loaded_at", "load_day", same_day.alias("earlier")).join(F.broadcast(days), "load_day")  # one row per day
                .select("loaded_at", (F.greatest("earlier", "earlier_days") - F.expr(f"INTERVAL {self.days} DAYS")).alias("watermark")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        t = self.tables
        t.put(batch.groupBy("loaded_at").agg(F.max("invoice_date").alias("latest")), "arrivals", batch_id)
        loads = (t.read("arrivals", _ARRIVALS, before=batch_id + 1)
                 .groupBy("loaded_at").agg(F.max("latest").alias("latest")))
        # Lines of one load, time and country are late or on time together: few rows meet the watermarks.
        together = (self.lines.add(batch, batch_id).groupBy("arrival", "invoice_date", "country")
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_revenue").alias("net_revenue")))
        judged = (together.join(self._watermarks(loads), F.col("arrival") == F.col("loaded_at"), "left")
                  .withColumn("_late", F.col("invoice_date").isNull()
                              | F.coalesce(F.col("invoice_date") < F.col("watermark"), F.lit(False))))
        # Written once, as both the revenue and the count of late lines are made of it.
        hourly = cut_lineage(judged.groupBy("_late", hour_start(F.col("invoice_date")).alias("window_start"), "country")
                             .agg(F.sum("lines").alias("lines"), F.sum("net_revenue").alias("net_revenue")))
        t.put(hourly.where(~F.col("_late")).select([F.col(f.name).cast(f.dataType) for f in _DELTAS.fields]), "deltas", batch_id)
        late = F.coalesce(F.sum(F.when(F.col("_late"), F.col("lines"))), F.lit(0))
        t.put(hourly.agg(late.cast("long").alias("late_rows")), "late", batch_id)

    def result(self) -> DataFrame:
        deltas = self.tables.read("deltas", _DELTAS)
        return (deltas.groupBy("window_start", "country")
                .agg(F.sum("lines").cast("long").alias("lines"),
                     F.sum("net_revenue").cast("decimal(20,2)").alias("net_revenue"))
                .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "country", "lines", "net_revenue"))

    def late_rows(self) -> DataFrame:
        return self.tables.read("late", _LATE)


def stream_hourly_country_revenue(spark: SparkSession, folder: str, home: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly revenue per country from the load stream, ignoring rows behind the watermark."""
    body = HourlyCountryRevenue(BatchTables(spark, f"{home}/tables", landed_tasks(spark, folder)))
    stream = read_line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(body), f"{home}/checkpoint")
    return body.result()


_POINTS = T.StructType([T.StructField("customer_id", T.IntegerType()),
                        T.StructField("invoice_date", T.TimestampNTZType()),
                        T.StructField("invoice", T.StringType()),
                        T.StructField("line_revenue", T.DecimalType(20, 2))])
_SESSIONS = T.StructType([T.StructField("customer_id", T.IntegerType()),
                          T.StructField("session_start", T.TimestampNTZType()),
                          T.StructField("session_end", T.TimestampNTZType()),
                          T.StructField("invoices", T.LongType()),
                          T.StructField("revenue", T.DecimalType(20, 2))])


class ShoppingSessions:
    """``foreachBatch`` body: store new purchases, re-sessionize touched customers."""

    def __init__(self, tables: BatchTables):
        self.tables = tables
        self.lines = NewLines(tables)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        t = self.tables
        # Lines of an order have its time, so its sum is enough for sessions.
        points = (self.lines.add(batch, batch_id)
                  .where(is_purchase(F.col("is_cancellation")) & F.col("invoice_date").isNotNull())
                  .groupBy("customer_id", "invoice_date", "invoice").agg(F.sum("line_revenue").alias("line_revenue")))
        t.put(points.select([F.col(f.name).cast(f.dataType) for f in _POINTS.fields]), "points", batch_id)
        history = t.read("points", _POINTS, before=batch_id + 1).drop("batch")
        if batch_id:  # the first batch touches every customer there is
            history = history.join(t.read_batch("points", _POINTS, batch_id).select("customer_id").distinct(), "customer_id", "left_semi")
        sessions = sessionize(history)
        t.put(sessions.select(*[f.name for f in _SESSIONS.fields]), "sessions", batch_id)

    def result(self) -> DataFrame:
        sessions = self.tables.read("sessions", _SESSIONS)
        latest = sessions.groupBy("customer_id").agg(F.max("batch").alias("batch"))
        return sessions.join(latest, ["customer_id", "batch"], "left_semi").drop("batch")


def stream_shopping_sessions(spark: SparkSession, folder: str, home: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Shopping sessions from the load stream; late purchases join or merge sessions."""
    body = ShoppingSessions(BatchTables(spark, f"{home}/tables", landed_tasks(spark, folder)))
    stream = read_line_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(body), f"{home}/checkpoint")
    return body.result()
