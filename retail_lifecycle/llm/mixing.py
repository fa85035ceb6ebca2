"""Mixing the documents of several sources in the shares that their weights ask for.

The mix is a sequence of slots, each filled with one block of words. Every source owns a
run of cells on a line, as long as its share; slot n takes the cell that is n's van der
Corput number (n with its binary digits reversed). So each source gets exactly its number
of slots, and any stretch of the sequence holds the sources nearly in their shares.

Each source is one stream of its documents in shuffled order, started again when it runs
out, and cut into blocks of equal length: the source's n-th slot takes its n-th block.
Only sizes and positions are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.operators.ranking import cut_lineage


class Mix(NamedTuple):
    """``documents``: row, doc_id, source, size, source_size, target. ``pieces``, in the order of slot
    and offset: slot, offset, row, doc_id, start (the document's words before it), length."""

    documents: DataFrame
    pieces: DataFrame


def _running(rows: DataFrame, value: Column, out: str, keys: Sequence[str], order: Sequence[str], about: DataFrame | None = None) -> DataFrame:
    """Add ``out``, the sum of ``value`` over earlier rows with the same keys.

    ``part`` numbers short runs of the order. Only their totals are summed key by key, so
    that no task holds a whole group. ``about`` adds its columns to every row of a key.
    """
    parts = rows.groupBy(*keys, "part").agg(F.sum(value).alias("_total"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_total").over(earlier(Window.partitionBy(*keys).orderBy("part"))), F.lit(0))).drop("_total")
    if about is not None:
        parts = parts.join(about, list(keys))
    inside = F.sum(value).over(earlier(Window.partitionBy(*keys, "part").orderBy(*order)))
    return rows.join(parts, [*keys, "part"]).withColumn(out, F.col("_before") + F.coalesce(inside, F.lit(0))).drop("_before")


def _targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Add ``target``: all words shared by weight, none above ``repeats`` times its source's size."""
    full = F.lit(False)
    while True:
        free, weight, capped = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, repeats * F.col("source_size"))), F.lit(0)),
            F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        share = F.col("weight") * F.lit(free or 0) / F.lit(weight or 1)
        above = full | (share > repeats * F.col("source_size"))
        if sources.where(above).count() == capped:
            return sources.withColumn("target", F.when(full, (repeats * F.col("source_size")).cast("double")).otherwise(share))
        # Sources once full stay so: what they leave only raises the share of the others.
        sources = cut_lineage(sources.withColumn("full", above))
        full = F.col("full")


def mix_sources(docs: DataFrame, weights: DataFrame, block: int = 1024, repeats: int = 3, seed: int = 1,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> Mix:
    """Mix as many words as ``docs`` holds, shared by the sources' weights.

    ``weights`` has one row (source, weight) for each source; null is a source too, and one
    without a row or of weight 0 gives nothing. A source is read ``repeats`` times at most;
    what it can't give goes to the others by weight. Empty and null texts have size 0 and no
    pieces. Rows that repeat an id count as documents of their own. The result depends on
    the rows and the seed alone, not on how they are stored.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    key = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")).alias("key")
    own = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), key(source),
                                  words.alias("size"), F.xxhash64(F.lit(seed), doc_id, text).alias("place"))
                      .withColumn("part", F.shiftrightunsigned("place", 52)))
    sources = (own.groupBy("key").agg(F.sum("size").alias("source_size"))
               .join(weights.select(key("source"), F.greatest(F.col("weight"), F.lit(0)).cast("long").alias("weight")), "key", "left")
               .fillna(0, ["weight"]))
    sources = _targets(cut_lineage(sources), repeats).withColumn("goal", F.least(F.round("target").cast("long"), repeats * F.col("source_size")))
    sources = sources.withColumn("blocks", F.ceil(F.col("goal") / block)).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(256)))
    sources = cut_lineage(_running(sources, F.col("blocks"), "first_cell", [], ["key"]).drop("part"))

    slots = sources.agg(F.sum("blocks")).first()[0] or 0
    digits = max(1, (slots - 1).bit_length())
    many = 4096
    cells = (sources.where("blocks > 0").select("key", "first_cell", "blocks", F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / many))).alias("run"))
             .repartition("key", "run")
             .select("key", F.explode(F.sequence(F.col("first_cell") + F.col("run") * many, F.col("first_cell") + F.least((F.col("run") + 1) * many, "blocks") - 1)).alias("cell")))
    reversed_digits = F.conv(F.reverse(F.lpad(F.bin("cell"), digits, "0")), 2, 10).cast("long")
    turns = _running(cells.select("key", reversed_digits.alias("slot")).withColumn("part", F.shiftright("slot", 14)), F.lit(1), "turn", ["key"], ["slot"]).select("key", "turn", "slot")

    placed = cut_lineage(_running(own, F.col("size"), "at", ["key"], ["place", "size"], sources.select("key", "source_size", "target", "goal")))
    reads = (placed.where((F.col("size") > 0) & (F.col("at") < F.col("goal")))
             .withColumn("read", F.explode(F.sequence(F.lit(0), F.floor((F.col("goal") - F.col("at") - 1) / F.col("source_size")))))
             .withColumn("begin", F.col("at") + F.col("read") * F.col("source_size")).withColumn("end", F.least(F.col("begin") + F.col("size"), "goal")))
    pieces = (reads.withColumn("turn", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block))))
              .withColumn("from", F.greatest("begin", F.col("turn") * block)).withColumn("to", F.least("end", (F.col("turn") + 1) * block)))
    pieces = pieces.join(turns, ["key", "turn"]).select(
        "slot", (F.col("from") - F.col("turn") * block).alias("offset"), "row", "doc_id", (F.col("from") - F.col("begin")).alias("start"), (F.col("to") - F.col("from")).alias("length"))
    return Mix(placed.select("row", "doc_id", "source", "size", "source_size", "target"), pieces)
