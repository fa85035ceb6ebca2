"""Connected components of a link table, without gathering any node's links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.operators.ranking import cut_lineage


def _towards_least(links: DataFrame, smaller: bool) -> DataFrame:
    """One star step: tie a node's larger (or smaller) neighbours to the least one it knows."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    tied = links.join(least, "a")
    if not smaller:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.where("a <> least").select("a", F.col("least").alias("b"))
    return tied.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)


def components(links: DataFrame) -> DataFrame:
    """The least node of the component of every linked node: columns node, component.

    ``links`` has the columns a and b, in either direction; repeats, links of a node with
    itself and nulls don't matter. Larger neighbours and smaller neighbours are tied to
    the least one in turn, until every node hangs from its component's least node; the
    number of steps grows with the logarithm of the longest chain.
    """
    now = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        # Hash and count tell whether a step has changed anything; a sum needs one row only.
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            break
        state = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = cut_lineage(_towards_least(both, smaller=False).distinct())
        now = cut_lineage(_towards_least(large, smaller=True).distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
