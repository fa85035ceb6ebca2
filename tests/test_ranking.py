"""The distributed ranking equals Spark's single-partition window functions."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retail_lifecycle.operators.ranking import bucket_ends, equal_count_buckets, exact_rank, near_money


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    # Heavy ties (a few distinct values), NULLs, and a skewed group.
    return [(i, rnd.choice([None, 1, 1, 1, 2, 3, 5, 8]), rnd.choice(["a", "a", "a", "b", "c", None]))
            for i in rnd.sample(range(10 * n), n)]


@pytest.mark.parametrize("n, partitions", [(1, 1), (4, 3), (5, 2), (7, 1), (997, 7), (2500, 32)])
@pytest.mark.parametrize("k", [2, 5, 10])
def test_buckets_equal_ntile(spark, n, partitions, k):
    df = spark.createDataFrame(_rows(n, n * k), "id int, v int, g string").repartition(partitions)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    ours = equal_count_buckets(df, order, k, "b")
    want = df.withColumn("b", F.ntile(k).over(Window.orderBy(*order)))
    assert sorted(ours.collect()) == sorted(want.collect())


@pytest.mark.parametrize("partitions", [1, 5])
def test_grouped_rank_equals_row_number(spark, partitions):
    df = spark.createDataFrame(_rows(1500, 7), "id int, v int, g string").repartition(partitions)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    ours = exact_rank(df, order, "pos", ["g"], "size")
    w = Window.partitionBy("g").orderBy(*order)
    want = (df.withColumn("pos", F.row_number().over(w).cast("long"))
            .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("g")).cast("long")))
    assert sorted(ours.collect()) == sorted(want.select(*ours.columns).collect())


def test_grouped_buckets_equal_ntile(spark):
    df = spark.createDataFrame(_rows(3000, 11), "id int, v int, g string").repartition(6)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    ours = equal_count_buckets(df, order, 5, "b", ["g"])
    want = df.withColumn("b", F.ntile(5).over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(ours.collect()) == sorted(want.collect())


def test_empty_input(spark):
    df = spark.createDataFrame([], "id int, v int")
    assert equal_count_buckets(df, [F.col("v"), F.col("id")], 5, "b").count() == 0


@pytest.mark.parametrize("n, k", [(1, 5), (4, 5), (5, 5), (12, 5), (997, 5), (6000, 5), (6000, 3)])
def test_bucket_ends_equal_ntile(spark, n, k):
    rnd = random.Random(n + k)
    # Two values are the same as doubles.
    values = [None, *map(Decimal, ("1", "1", "1", "1", "2", "2.01", "-3", "123456789012345678.01", "123456789012345678.02"))]
    rows = [(i - n, rnd.choice(values), rnd.choice("aaab")) for i in rnd.sample(range(2 * n), n)]
    df = (spark.createDataFrame(rows, "id int, v decimal(20,2), g string").repartition(5)
          .withColumn("key", F.struct(F.col("v").isNull().alias("last"), "v", "id"))
          .withColumn("near", near_money(F.col("v"), F.col("id"))))
    ends = bucket_ends(df, k, ["g"])
    scored = df.join(ends, "g").withColumn("b", F.size(F.filter("ends", lambda end: F.col("key") > end)) + 1)
    ntile = df.withColumn("b", F.ntile(k).over(Window.partitionBy("g").orderBy("key")))
    assert sorted(scored.select("id", "b").collect()) == sorted(ntile.select("id", "b").collect())
