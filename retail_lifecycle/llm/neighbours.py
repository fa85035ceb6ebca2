"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are hashed by direction alone, so that no length crowds the others into few
buckets. In each hash table a vector lies in the bucket of its cells along a few random
Gaussian directions. A query visits buckets in the order of the probability that a
neighbour at distance ``reach`` has moved there, until the visited ones add up to
``mass``. Candidates of all tables are ranked exactly.

Long vectors can have a large inner product with queries of quite another direction, so
the longest ones are compared with every query. A shorter vector that still beats them
must lie in nearly the query's direction, where hashing finds it. Queries for which
hashing finds too few candidates are compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.operators.ranking import cut_lineage

#: Vectors, and queries, that one task compares at once.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 5_000
#: Share of all vectors, the longest ones, that are compared with every query.
LONGEST = 0.02


@dataclass(frozen=True)
class Hashing:
    """``tables`` of ``directions`` cells of ``width`` each.

    Defaults reach 95 % of the twenty nearest of 50,000 directions spread evenly over 64
    dimensions, the hardest case; real, clustered vectors lie closer together.
    """

    tables: int = 3
    directions: int = 6
    width: float = 1.2
    reach: float = 1.1
    mass: float = 0.7
    seed: int = 7

    def projections(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return rng.normal(size=(self.tables, dimensions, self.directions)), rng.random((self.tables, 1, self.directions)) * self.width


_phi = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)), otypes=[float])


def _codes(cells: np.ndarray) -> np.ndarray:
    """One number for each bucket, and in its high bits the first two cells."""
    return ((cells + 128) << np.arange(8 * (cells.shape[-1] - 1), -1, -8, dtype=np.int64)).sum(-1)


def _probes(place: np.ndarray, how: Hashing) -> np.ndarray:
    """Codes of the buckets that a query visits in one table; ``place`` is where it lies, in widths."""
    home = np.floor(place).astype(np.int64)
    steps = np.arange(-3, 4)
    edges = (home[:, None] + np.arange(-3, 5) - place[:, None]) * how.width / how.reach
    chance = np.diff(_phi(edges), axis=1)
    least, code, total = 1e-5, np.zeros(1, np.int64), np.ones(1)
    for k in range(len(place)):
        total = (total[:, None] * chance[k]).ravel()
        code = ((code[:, None] << 8) + (home[k] + steps + 128)).ravel()
        total, code = total[total > least], code[total > least]
    order = np.argsort(-total, kind="stable")
    return code[order[: np.searchsorted(np.cumsum(total[order]), how.mass) + 1]]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), np.float64).reshape(len(column), -1)


def _compare(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return schema.empty_table()
        order = np.argsort(vectors.column("code").to_numpy(), kind="stable")
        code, ids, own = vectors.column("code").to_numpy()[order], vectors.column("id").to_numpy()[order], _matrix(vectors.column("vector"))[order]
        bucket, begin = np.unique(code, return_index=True)
        end = np.append(begin[1:], len(code))
        out: list[tuple[np.ndarray, ...]] = []
        for query, vector, codes in zip(queries.column("id").to_pylist(), _matrix(queries.column("vector")), queries.column("codes"), strict=True):
            at = np.searchsorted(bucket, wanted := np.sort(codes.values.to_numpy()))
            at = at[(at < len(bucket)) & (bucket[np.minimum(at, len(bucket) - 1)] == wanted)]
            some = np.concatenate([np.arange(begin[k], end[k]) for k in at]) if len(at) else at
            rough = (own[begin[at[0]] : end[at[0]]] if len(at) == 1 else own[some]) @ vector
            other = ids[some] != query
            some, rough = some[other], rough[other]
            if len(some) > top:
                some = some[rough >= np.partition(rough, -top)[-top] - 1e-9 * np.abs(rough).max()]
            if len(some):
                # Summed in one order for every row, so that equal vectors get equal scores.
                score = (own[some] * vector).sum(1)
                best = np.lexsort((ids[some], -score))[:top]
                out.append((np.full(len(best), query), ids[some][best], score[best]))
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], schema=schema) if out else schema.empty_table()

    return run


def _meet(queries: DataFrame, vectors: DataFrame, top: int, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The best vectors for each query in each cell that both have; cells of many rows are split, and each part meets all parts of the other side."""
    parts = lambda df, name, most: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / most).alias(name))
    both = parts(vectors, "v_parts", BLOCK_VECTORS).join(parts(queries, "q_parts", block_queries), "cell")
    both = F.broadcast(both)
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    left = queries.join(both, "cell").withColumn("q", F.pmod(F.xxhash64("id"), "q_parts")).withColumn("v", every("v_parts"))
    right = vectors.join(both, "cell").withColumn("v", F.pmod(F.xxhash64("id"), "v_parts")).withColumn("q", every("q_parts"))
    keys = ["cell", "q", "v"]
    return left.select(*keys, "id", "vector", "codes").groupBy(*keys).cogroup(right.select(*keys, "id", "vector", "code").groupBy(*keys)).applyInArrow(_compare(top), "query_id long, vec_id long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20, how: Hashing = Hashing(), vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query its ``top`` best candidates: query_id, rank (from 1), vec_id, score.

    The score is the inner product in double precision; equal ones go by vec_id. A
    query is no candidate of its own id. Null and zero vectors, ones with null or
    non-finite entries, and ones of another length than most take no part. Of rows that
    repeat a vector only as many as a result can hold are compared; of rows that repeat an
    id and a vector, one. Without vectors or queries the result is empty.
    """
    entry = F.col("v")
    valid = F.forall(entry, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(entry, lambda x: x != 0)
    read = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & entry.isNotNull() & valid).distinct()
    usable = read(vectors)
    most = usable.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "n").first()
    dimensions = most["n"] if most else 1
    directions, shift = how.projections(dimensions)
    # Of equal vectors the smallest ids win every tie; one more, as a query isn't its own candidate.
    kept = (usable.where(F.size("v") == dimensions).groupBy("v", F.pmod("id", F.lit(64)).alias("part")).agg(F.slice(F.sort_array(F.collect_set("id")), 1, top + 1).alias("ids"))
            .groupBy("v").agg(F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, top + 1).alias("ids")).select(F.explode("ids").alias("id"), "v"))

    def place(batches: Iterator[pa.RecordBatch], search: bool) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            own = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dimensions)
            unit = own / np.abs(own).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            packed = pa.array([x.tobytes() for x in own], pa.binary())
            for table in range(how.tables):
                where = (unit @ directions[table] + shift[table]) / how.width
                if not search:
                    code = _codes(np.floor(where).astype(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(code), table << 16) + (code >> 8 * (how.directions - 2))), batch.column("id"), packed, pa.array(code)], names=["cell", "id", "vector", "code"])
                    continue
                rows = []
                for name, value, at in zip(batch.column("id").to_pylist(), packed, where, strict=True):
                    codes = np.sort(_probes(at, how))
                    cell, begin = np.unique(codes >> 8 * (how.directions - 2), return_index=True)
                    rows += [((table << 16) + int(c), name, value.as_py(), part) for c, part in zip(cell, np.split(codes, begin[1:]), strict=True)]
                for k in range(0, len(rows), 5000):
                    cell, name, value, codes = zip(*rows[k : k + 5000], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(name), pa.array(value, pa.binary()), pa.array(codes, pa.list_(pa.int64()))], names=["cell", "id", "vector", "codes"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All in one cell and bucket, where every query meets every vector."""
        for batch in (b for b in batches if b.num_rows):
            own = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dimensions)
            none = pa.array(np.zeros(len(own), np.int64))
            yield pa.RecordBatch.from_arrays([none, batch.column("id"), pa.array([x.tobytes() for x in own], pa.binary()), none, pa.array([[0]] * len(own), pa.list_(pa.int64()))], names=["cell", "id", "vector", "code", "codes"])

    def _hashed(vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """The best vectors in the buckets that each query visits."""
        index = cut_lineage(vectors.mapInArrow(lambda b: place(b, False), "cell long, id long, vector binary, code long"))
        asked = cut_lineage(queries.mapInArrow(lambda b: place(b, True), "cell long, id long, vector binary, codes array<long>"))
        return _meet(asked, index, top).distinct()

    together = lambda df: df.select("id", "v").mapInArrow(gather, "cell long, id long, vector binary, code long, codes array<long>")
    kept, wanted = cut_lineage(kept), cut_lineage(read(queries).where(F.size("v") == dimensions))
    # Equal lengths are told apart by a trace of the id's hash, so that a limit falls between them too.
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)) * (1 + F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * 1e-12)
    block = min(BLOCK_QUERIES, max(50, wanted.count() // 64))
    limit = kept.agg(F.coalesce(F.percentile_approx(length, 1 - LONGEST, 100_000), F.lit(0.0))).first()[0]
    hashed = cut_lineage(_hashed(kept, wanted))
    enough = hashed.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= top)
    found = (hashed.unionByName(_meet(together(wanted), together(kept.where(length >= limit)), top, block))
             .unionByName(_meet(together(wanted.join(enough, "id", "left_anti")), together(kept), top, block)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
