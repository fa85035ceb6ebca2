"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("invoice_lines", "sheet_rows", "header_aliases")


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() or True else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def run_duck(data_dir: str, sql: str):
    con = duck_connection(data_dir)
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = as_bag(spark_rows), as_bag(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"{sum(a.values())} spark rows vs {sum(b.values())} expected rows; " \
           f"only in spark: {only_spark}; only expected: {only_duck}"
