"""Readers for the Parquet tables the jobs start from.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Readers apply the typed schema so every job sees the same types
whatever wrote the files, and leave projection and filters to Catalyst, which
pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

HEADER_ALIASES_SCHEMA = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("column_name", T.StringType()),
])

_SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "header_aliases": HEADER_ALIASES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, typed when its schema is known."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = _SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines as landed: eight source columns plus load bookkeeping."""
    return read_table(spark, data_dir, "invoice_lines")
