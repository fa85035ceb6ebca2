"""Products bought together: the best partners of each product, and offers from them.

Counting pairs of products is the heavy step. Each task counts the pairs of many orders in
memory and passes on one row for each pair it met, so the shuffle grows with the range of
products, not with the orders. Orders of very many products are split into parts first, and
each two parts are counted apart, so no task meets all pairs of such an order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.functions.exact import percent
from retail_lifecycle.operators.cleaning import tasks_for
from retail_lifecycle.operators.cohorts import purchases
from retail_lifecycle.operators.ranking import cut_lineage

# Products in one part of an order, about; and pairs that a task holds at once.
PART_PRODUCTS = 500
HELD_PAIRS = 4_000_000

# Pairs are counted in Python workers that may not have this package installed: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (ours, theirs, same) to pairs of products (a before b) with the number of rows that hold both."""
    for batch in (b for b in batches if b.num_rows):
        sides = [batch.column(c) for c in ("ours", "theirs")]
        codes = pa.concat_arrays([s.flatten() for s in sides]).dictionary_encode()
        place = np.empty(len(codes.dictionary), np.int64)
        place[pc.sort_indices(codes.dictionary).to_numpy()] = np.arange(len(place))
        names = codes.dictionary.take(pc.sort_indices(codes.dictionary))
        product = place[codes.indices.to_numpy()]
        first = [s.offsets.to_numpy() - s.offsets[0].as_py() for s in sides]
        first[1] = first[1] + first[0][-1]
        ours, theirs = (np.diff(f) for f in first)
        pairs, same = np.cumsum(ours * theirs), batch.column("same").to_numpy(zero_copy_only=False)
        at = 0
        while at < batch.num_rows:
            done = pairs[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(pairs, done + HELD_PAIRS, "right")))
            each = (ours * theirs)[at:to]
            row = np.repeat(np.arange(at, to), each)
            within = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
            a, b = product[first[0][row] + within // theirs[row]], product[first[1][row] + within % theirs[row]]
            # In a part met with itself every pair comes twice, and every product once with itself.
            some = ~same[row] | (a < b)
            key, orders = np.unique(np.minimum(a, b)[some] * len(names) + np.maximum(a, b)[some], return_counts=True)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(key // len(names))), names.take(pa.array(key % len(names))), pa.array(orders)], names=["a", "b", "orders"])
            at = to


def orders_together(bought: DataFrame) -> DataFrame:
    """From distinct (invoice, stock_code): every two products a < b with ``orders``, those that hold both."""
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("invoice")) / PART_PRODUCTS)
    split = (bought.withColumn("parts", parts)
             .groupBy("invoice", "parts", F.pmod(F.xxhash64("stock_code"), "parts").alias("part"))
             .agg(F.collect_list("stock_code").alias("codes")))
    whole = split.where("parts = 1").select(F.col("codes").alias("ours"), F.col("codes").alias("theirs"), F.lit(True).alias("same"))
    large = split.where("parts > 1")
    other = large.select("invoice", F.col("part").alias("other"), F.col("codes").alias("theirs"))
    met = (large.join(other, "invoice").where(F.col("part") <= F.col("other"))
           .select(F.col("codes").alias("ours"), "theirs", (F.col("part") == F.col("other")).alias("same")))
    return (whole.unionByName(met).mapInArrow(_count_pairs, "a string, b string, orders long")
            .groupBy("a", "b").agg(F.sum("orders").alias("orders")))


def _falling_ratio(part: Column, whole: Column) -> list[Column]:
    """Sort keys for part / whole, falling, that tell any two ratios of numbers below 2**31 apart."""
    first = F.call_function("div", part * F.lit(1 << 31), whole)
    rest = part * F.lit(1 << 31) - first * whole
    return [first.desc(), F.call_function("div", rest * F.lit(1 << 31), whole).desc()]


def product_bundles(lines: DataFrame, top: int = 10) -> DataFrame:
    """For each product its ``top`` partners by orders with both over orders with either."""
    bought = cut_lineage(purchases(lines).select("invoice", "stock_code").distinct())
    held = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("orders"))
    pair = lambda a, b: F.struct(F.col(a).alias("stock_code"), F.col(b).alias("companion_code"))
    both = (orders_together(bought)
            .select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("p"), F.col("orders").alias("orders_together")).select("p.*", "orders_together")
            .join(held.withColumnRenamed("orders", "own"), "stock_code")
            .join(held.select(F.col("stock_code").alias("companion_code"), F.col("orders").alias("others")), "companion_code")
            .withColumn("either", F.col("own") + F.col("others") - F.col("orders_together")))
    best = Window.partitionBy("stock_code").orderBy(*_falling_ratio(F.col("orders_together"), F.col("either")), "companion_code")
    return (both.withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= top)
            .select("stock_code", "rank_no", "companion_code", "orders_together",
                    percent(F.col("orders_together"), F.col("either"), 2, 0, "decimal(12,2)").alias("overlap_pct"),
                    percent(F.col("orders_together"), F.col("own"), 2, 0, "decimal(12,2)").alias("confidence_pct")))


def recommend_products(lines: DataFrame, bundles: DataFrame, top: int = 10) -> DataFrame:
    """For each customer the ``top`` partners of products it has bought that it hasn't bought itself.

    A candidate's score sums its overlap with every such product. The products of a customer
    are dealt to one task first, so that its many candidates are made, added up and ranked there.
    """
    own = cut_lineage(purchases(lines).select("customer_id", "stock_code").distinct())
    tasks = tasks_for(own, makes=top // 2)  # candidates are smaller than lines
    dealt = own.repartition(tasks, "customer_id") if tasks else own.repartition("customer_id")
    offer = F.struct(F.col("companion_code").alias("code"), F.col("overlap_pct").alias("overlap"))
    # Written, this table of one row a product has a known size, by which Spark chooses the join.
    partners = cut_lineage(bundles.groupBy("stock_code").agg(F.collect_list(offer).alias("offers")))
    itself = F.array(F.struct(F.col("stock_code").alias("code"), F.lit(None).cast(bundles.schema["overlap_pct"].dataType).alias("overlap")))
    scored = (dealt.join(partners, "stock_code", "left")
              .select("customer_id", F.inline(F.concat(itself, F.coalesce("offers", F.slice(itself, 1, 0)))))
              .groupBy("customer_id", F.col("code").alias("stock_code"))
              .agg(F.sum("overlap").cast("decimal(20,2)").alias("score"), F.count_if(F.col("overlap").isNull()).alias("bought"))
              .where(F.col("bought") == 0).drop("bought"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    return (scored.withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= top)
            .select("customer_id", "rank_no", "stock_code", "score"))
