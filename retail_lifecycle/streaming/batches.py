"""State tables of streams, keyed by micro-batch, and the clean lines that are new in a batch.

Each micro-batch writes what it adds into ``<home>/<table>/batch=<id>`` folders, replacing
that folder if the batch is replayed, and reads earlier state only from batches with smaller
ids. A batch is therefore idempotent, and a restarted query continues from its checkpoint
without losing or repeating rows. The lines seen so far are such a table too, on disk and
not in the executors' memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lifecycle.functions.codes import SOURCE_COLUMNS
from retail_lifecycle.operators.cleaning import flag_lines, valid_line
from retail_lifecycle.sources.tables import INVOICE_LINES_SCHEMA


class BatchTables:
    """Batch-keyed state tables under one folder.

    ``tasks`` share the lines of a batch; without it, as many as the session has for shuffles.
    """

    def __init__(self, spark: SparkSession, home: str, tasks: int | None = None):
        self.spark = spark
        self.tasks = tasks
        self.home = home.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.home}/{table}"

    def put(self, df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/batch={batch_id}")

    def read(self, table: str, schema: T.StructType, before: int | None = None,
             partition_columns: tuple[T.StructField, ...] = ()) -> DataFrame:
        full = T.StructType(schema.fields + list(partition_columns) + [T.StructField("batch", T.LongType())])
        try:
            df = self.spark.read.schema(full).parquet(self.path(table))
        except Exception as err:  # no batch written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], full)
            raise
        return df if before is None else df.where(F.col("batch") < before)

    def read_batch(self, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """What one batch wrote."""
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/batch={batch_id}")


_CLEAN_LINE = T.StructType([*(f for f in INVOICE_LINES_SCHEMA.fields if f.name in SOURCE_COLUMNS),
                            T.StructField("is_cancellation", T.BooleanType()),
                            T.StructField("line_revenue", T.DecimalType(20, 2)),
                            T.StructField("arrival", T.TimestampNTZType())])

# Lines are stored by invoice month, so probing them with a batch reads only
# the months the batch touches (dynamic partition pruning).
_MONTH = T.StructField("invoice_month", T.DateType())
_NO_MONTH = "1900-01-01"


def _invoice_month() -> Column:
    return F.coalesce(F.trunc(F.to_date("invoice_date"), "month"), F.lit(_NO_MONTH).cast("date"))


def _same(left: str, right: str) -> Column:
    cond = F.col(f"{left}.invoice_month") == F.col(f"{right}.invoice_month")
    for c in SOURCE_COLUMNS:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


class NewLines:
    """The clean lines of a stream, each distinct one stored by the batch that brought it first."""

    def __init__(self, tables: BatchTables, name: str = "lines"):
        self.tables = tables
        self.name = name

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's valid distinct lines never seen before; return them as stored.

        Columns: the clean line and its ``arrival``, the earliest load in the batch that has it.
        Lines are dealt by date and order: copies meet in one task without a table of all lines on
        the way there, and a task writes few months. With enough tasks (see
        :class:`BatchTables`) the lines of a task stay in its memory. Lines seen before are found by probing the
        stored months with the batch, so the growing table is scanned where the batch is small.
        """
        order, tasks = ("invoice_date", "invoice", "customer_id"), self.tables.tasks
        valid = batch.where(valid_line()).select(*SOURCE_COLUMNS, "loaded_at")
        fresh = ((valid.repartitionByRange(tasks, *order) if tasks else valid.repartitionByRange(*order))
                 .groupBy(*SOURCE_COLUMNS).agg(F.min("loaded_at").alias("arrival"))
                 .withColumn("invoice_month", _invoice_month()))
        if batch_id:  # nothing comes before the first batch
            keys = [*SOURCE_COLUMNS, "invoice_month"]
            seen = self.tables.read(self.name, _CLEAN_LINE, batch_id, (_MONTH,)).select(*keys)
            already = seen.alias("s").join(fresh.select(*keys).alias("b"), _same("s", "b"), "left_semi")
            fresh = fresh.alias("x").join(already.alias("a"), _same("x", "a"), "left_anti")
        flagged = flag_lines(fresh, "arrival", "invoice_month")
        self.tables.put(flagged, self.name, batch_id, ("invoice_month",))
        return self.tables.read_batch(self.name, _CLEAN_LINE, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.add(batch, batch_id)

    def result(self) -> DataFrame:
        """All lines stored so far."""
        return self.tables.read(self.name, _CLEAN_LINE, partition_columns=(_MONTH,)).drop("arrival", "invoice_month", "batch")


class RunningTotals:
    """``foreachBatch`` body: totals by ``keys`` over each distinct clean line once.

    ``totals`` maps a column to its aggregate over lines, the aggregate that merges the totals of
    several batches, and its type. A batch stores the totals of its new lines only.
    """

    def __init__(self, tables: BatchTables, name: str, keys: Sequence[T.StructField],
                 totals: dict[str, tuple[Column, Callable[[str], Column], T.DataType]],
                 prepare: Callable[[DataFrame], DataFrame] = lambda lines: lines):
        self.tables = tables
        self.name = name
        self.keys = [k.name for k in keys]
        self.totals = totals
        self.prepare = prepare
        self.schema = T.StructType([*keys, *(T.StructField(n, t[2]) for n, t in totals.items())])
        self.lines = NewLines(tables, f"{name}_lines")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self.prepare(self.lines.add(batch, batch_id))
        added = fresh.groupBy(*self.keys).agg(*[t[0].cast(t[2]).alias(n) for n, t in self.totals.items()])
        self.tables.put(added, self.name, batch_id)

    def result(self) -> DataFrame:
        """The totals over all batches."""
        return (self.tables.read(self.name, self.schema).groupBy(*self.keys)
                .agg(*[t[1](n).cast(t[2]).alias(n) for n, t in self.totals.items()]))


class DistinctRows:
    """``foreachBatch`` body: keeps each distinct row that ``select`` makes of the batches, once."""

    def __init__(self, tables: BatchTables, name: str, schema: T.StructType, select: Callable[[DataFrame], DataFrame]):
        self.tables = tables
        self.name = name
        self.schema = schema
        self.select = select

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self.select(batch).distinct()
        if batch_id:
            seen = self.tables.read(self.name, self.schema, batch_id).drop("batch")
            same = F.lit(True)
            for c in self.schema.names:
                same = same & F.col(f"x.{c}").eqNullSafe(F.col(f"s.{c}"))
            fresh = fresh.alias("x").join(seen.alias("s"), same, "left_anti")
        self.tables.put(fresh, self.name, batch_id)

    def result(self) -> DataFrame:
        return self.tables.read(self.name, self.schema).drop("batch")
