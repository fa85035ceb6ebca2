"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. Of each hash function's minimum over the set
only the low bits are kept, packed into a signature. Bands of whole minima propose pairs,
bit counts over two signatures estimate their similarity, corrected for chance matches of
so few bits, and the full sets confirm it.

Large groups never expand into pairs. Equal sets are one node. Of each band bucket the
least member is the hub; every node is first held against its most similar hub. The
components of these links leave few buckets that hold several components, and only there
nodes outside the bucket's main component are held against the rest, in blocks of both
that give back links alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from retail_lifecycle.llm.columns import free_name, in_pieces, list_column
from retail_lifecycle.llm.components import components
from retail_lifecycle.llm.words import SPACES, mix, shingles, words
from retail_lifecycle.operators.ranking import cut_lineage


#: Nodes on either side that one task holds against each other.
BLOCK_NODES = 500
#: Tasks over which the members of one component are spread when they are dealt into blocks.
COPIES = 64


@dataclass(frozen=True)
class MinHash:
    """``bands`` of ``rows`` minima; of each minimum ``bits`` low bits are kept.

    By default a pair of similarity 0.8 shares a band with a probability of 1 - 5e-8, and
    a true link falls below ``slack`` standard errors of its estimate once in 3e6.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 32
    rows: int = 4
    bits: int = 4
    slack: float = 5.0

    @property
    def size(self) -> int:
        return self.bands * self.rows

    @property
    def least_estimate(self) -> float:
        chance = 2.0**-self.bits
        match = self.threshold + (1 - self.threshold) * chance
        return self.threshold - self.slack * (match * (1 - match) / self.size) ** 0.5 / (1 - chance)


def _sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles, ascending, and each row's first one."""
    found, first = shingles(words(column, SPACES, lower=True), shingle)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(first) - 1))]).astype(np.int64)


def _minima(found: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """For each non-empty row the minima of ``size`` hash functions."""
    some = first[:-1][np.diff(first) > 0]
    seeds = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    short, out = (mix(found) >> np.uint64(32)).astype(np.uint32), np.empty((len(some), size), np.uint32)
    for k, seed in enumerate(seeds):
        x = short * np.uint32(seed >> np.uint64(32) | np.uint64(1))
        x ^= x >> np.uint32(15)
        x *= np.uint32(seed & np.uint64(0xFFFFFFFF))
        out[:, k] = np.minimum.reduceat(x, some) if len(some) else 0
    return out


def _placed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents with a key by which to find them again, whatever rows repeat an id or have none."""
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return plain.withColumn("place", F.xxhash64("doc_id", "text"))


def sign(docs: DataFrame, how: MinHash, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: doc_id, place (of its id and text), n_shingles, node (a fingerprint of its set), bands, signature.

    Documents without words have a null node and no bands. A signature is one array of
    longs: for each kept bit the bits of all minima.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", 2 << 20):
            found, first = _sets(batch.column("text"), how.shingle)
            counts = np.diff(first)
            some, minima = counts > 0, _minima(found, first, how.size)
            node = np.zeros(len(counts), np.uint64)
            node[some] = mix(np.add.reduceat(mix(found), first[:-1][some]) + counts[some].astype(np.uint64)) if some.any() else 0
            band = np.zeros((len(minima), how.bands), np.uint64)
            for k in range(how.rows):
                band = mix(band + minima[:, k :: how.rows].astype(np.uint64) + np.uint64(k + 1))
            band = mix(band + np.arange(how.bands, dtype=np.uint64))
            planes = np.packbits(np.stack([minima >> np.uint32(b) & np.uint32(1) for b in range(how.bits)], 1).astype(bool), axis=2) if len(minima) else np.zeros((0, how.bits, how.size // 8), np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("place"), pa.array(counts), pa.array(node.astype(np.int64), mask=~some),
                list_column(pa.array(band.reshape(-1).view(np.int64)), some * how.bands),
                list_column(pa.array(np.ascontiguousarray(planes).reshape(-1).view(np.int64)), some * (how.bits * how.size // 64)),
            ], names=["doc_id", "place", "n_shingles", "node", "bands", "signature"])

    if how.size % 64:
        raise ValueError("bands * rows must be a multiple of 64")
    return _placed(docs, doc_id, text).mapInArrow(run, "doc_id long, place long, n_shingles long, node long, bands array<long>, signature array<long>")


def estimate(one: str, two: str, how: MinHash) -> Column:
    """Similarity of two signature columns, from a count of minima whose kept bits differ."""
    per, chance = how.size // 64, 2.0**-how.bits
    differ = [F.col(one)[i].bitwiseXOR(F.col(two)[i]) for i in range(how.bits * per)]
    count = None
    for word in range(per):
        any_bit = differ[word]
        for b in range(1, how.bits):
            any_bit = any_bit.bitwiseOR(differ[b * per + word])
        count = F.bit_count(any_bit) if count is None else count + F.bit_count(any_bit)
    return (1 - count / F.lit(float(how.size)) - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    share = round(threshold * 1_000_000)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, two))
                same = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(1_000_000 * same >= share * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (sets.select(F.col("node").alias(k), F.col("shingles").alias(v)) for k, v in (("a", "one"), ("b", "two")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(hold, "a long, b long")


def _links_between(how: MinHash) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each node on the left, one link to each other component on the right that has any."""
    per, chance, share = how.size // 64, 2.0**-how.bits, round(how.threshold * 1_000_000)

    def planes(table: pa.Table) -> np.ndarray:
        # Unsigned, as numpy counts the bits of a negative number's absolute value.
        return table.column("signature").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(table.num_rows, how.bits, per)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list[int]] = {"a": [], "b": []}
        if left.num_rows and right.num_rows:
            signatures, components_of, nodes = planes(right), right.column("component").to_numpy(), right.column("node").to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in right.column("shingles")]
            for node, component, signature, own in zip(left.column("node").to_pylist(), left.column("component").to_pylist(), planes(left), left.column("shingles"), strict=True):
                own, linked = np.frombuffer(own.as_buffer(), np.uint64), {component}
                differ = np.bitwise_count(np.bitwise_or.reduce(signatures ^ signature, axis=1)).sum(1, dtype=np.int64)
                similar = (1 - differ / how.size - chance) / (1 - chance)
                for k in np.argsort(-similar, kind="stable")[: np.count_nonzero(similar >= how.least_estimate)].tolist():
                    if components_of[k] in linked or min(len(own), len(sets[k])) < how.threshold * max(len(own), len(sets[k])) - 1e-6:
                        continue
                    at = np.minimum(np.searchsorted(own, sets[k]), len(own) - 1)
                    same = int(np.count_nonzero(own[at] == sets[k]))
                    if 1_000_000 * same >= share * (len(own) + len(sets[k]) - same):
                        linked.add(components_of[k])
                        out["a"].append(node)
                        out["b"].append(int(nodes[k]))
        return pa.table(out, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _between(of_main: DataFrame, most: int) -> PandasCogroupedOps:
    """Blocks of about ``most`` nodes outside each main component, each with every block of about ``most`` of all its nodes."""
    outer = F.col("component") != F.col("main")
    blocks = of_main.groupBy("main").agg(F.ceil(F.count_if(outer) / most).alias("lefts"), F.ceil(F.count(F.lit(1)) / most).alias("rights"))
    # Each main component's row is copied, so that the members of a large one join in many tasks.
    copies = blocks.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    dealt = of_main.withColumn("copy", F.pmod(F.xxhash64("node"), F.lit(COPIES)).cast("int")).join(copies, ["main", "copy"]).drop("copy")
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    part = lambda name: F.pmod(F.xxhash64("node"), name)
    left = dealt.where(outer).withColumn("left", part("lefts")).withColumn("right", every("rights"))
    right = dealt.where("lefts > 0").withColumn("right", part("rights")).withColumn("left", every("lefts"))
    keys, columns = ["main", "left", "right"], [*of_main.columns, "left", "right"]
    # Aliases tell the columns of both sides apart.
    return left.select(columns).groupBy(*keys).cogroup(right.select(*(F.col(c).alias(c) for c in columns)).groupBy(*keys))


def find_groups(docs: DataFrame, how: MinHash = MinHash(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: doc_id, n_shingles, component_id (the least id that links reach).

    Words are split at ASCII white space, with A-Z as a-z. A text of fewer words than a
    shingle is one shingle; one without words, or null, has none and stays alone. Rows
    that repeat an id are documents of their own with that id. An empty table stays empty.
    """
    signed = cut_lineage(sign(docs, how, doc_id, text))
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("place").alias("place"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    members = nodes.select("node", "doc_id", "place", "signature", F.explode("bands").alias("band"))
    full = members.groupBy("band").agg(F.min(F.struct("doc_id", "node", "signature")).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = cut_lineage(members.join(full.select("band", "hub"), "band"))

    # The full sets of all nodes that share a bucket, each from the document that stands for it.
    wanted = shared.select("node", "place").distinct()
    sets = cut_lineage(_full_sets(_placed(docs, doc_id, text).join(wanted, "place").select("node", "text"), how.shingle))

    near = F.col("estimate") >= how.least_estimate
    first = (shared.where("node <> hub.node").withColumn("hub_signature", F.col("hub.signature")).withColumn("estimate", estimate("signature", "hub_signature", how)).where(near)
             .groupBy(F.col("node").alias("a")).agg(F.max_by("hub.node", F.struct("estimate", "hub.node")).alias("b")))
    links = cut_lineage(_confirmed(first, sets, how.threshold))
    joined = components(links)

    # Buckets of several components: hold what is outside the main one against all others.
    known = shared.select("band", "node", "signature").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = known.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts")
    opened = known.join(mixed, "band")
    of_main = cut_lineage(opened.groupBy("main", "node", "component").agg(F.first("signature").alias("signature")).join(sets, "node"))
    more = _between(of_main, BLOCK_NODES).applyInArrow(_links_between(how), "a long, b long")
    final = components(links.unionByName(more))

    ids = nodes.select("node", "doc_id").join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = ids.join(least, "component").select("node", "component_id")
    return signed.select("doc_id", "n_shingles", "node").join(of_node, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _full_sets(texts: DataFrame, shingle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", 2 << 20):
            found, first = _sets(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([found[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())], names=["node", "shingles"])

    return texts.mapInArrow(run, "node long, shingles binary")


def drop_near_duplicates(docs: DataFrame, how: MinHash = MinHash(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the least id; columns and texts unchanged.

    Documents without words all stay, and so do all rows that repeat a kept id. Of a group,
    a row without an id stays only if none has one.
    """
    key = free_name(docs, "kept_id")
    kept = find_groups(docs, how, doc_id, text).where("doc_id <=> component_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(kept, docs[doc_id].eqNullSafe(kept[key]), "left_semi")
