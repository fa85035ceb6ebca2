"""Ranked lexical search of many queries over a whole corpus, with exact results.

A document is a sparse vector: for each term that some query asks for, what the term adds to
a score. In every task the posting list of a term is split into geometric blocks: documents
are grouped around some of the list's own, by the similarity of their vectors. A block's
summary holds the largest value of each coordinate, so the sum of a query's coordinates in it
is a bound on the scores of all its documents. Only blocks whose bound is below the score that
a result needs are skipped, and so are lists of terms too weak to lift a document that far.

The score needed starts at that of the last result in a sample of documents, and rises as a
task finds better ones. Both are scores of real documents, so nothing is lost by them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.llm.columns import in_pieces, list_column
from retail_lifecycle.llm.words import PUNCTUATION, words
from retail_lifecycle.operators.ranking import cut_lineage

#: Terms that no query asks for are left out by a bit map of this many places.
PLACES = 1 << 20
#: Pairs of query and term searched for in one pass over the documents' vectors.
BATCH_TERMS = 100_000
#: Entries of documents' vectors that a task holds at once.
HELD_ENTRIES = 1_000_000
#: Documents that a block holds on average, and queries that are compared at once.
BLOCK_DOCUMENTS, BLOCK_QUERIES = 32, 64
#: Documents, on average, from which the scores needed at the start are taken.
SAMPLE_DOCUMENTS = 20_000


def term_counts(texts: DataFrame, places: np.ndarray | None = None) -> DataFrame:
    """For each row (id, text): id, n (its terms, with repeats), terms (fingerprints), counts.

    ``places`` marks the places of the terms to keep; some others may stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            found = words(batch.column("text"), PUNCTUATION, lower=True)
            row, term = found.row, found.hash
            if places is not None:
                some = places[term & np.uint64(PLACES - 1)]
                row, term = row[some], term[some]
            order = np.lexsort((term, row))
            row, term = row[order], term[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
            at = np.flatnonzero(new)
            each = np.bincount(row[at], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.counts.astype(np.int64)), list_column(pa.array(term[at].view(np.int64)), each),
                 list_column(pa.array(np.diff(np.append(at, len(row))).astype(np.int64)), each)], names=["id", "n", "terms", "counts"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n long, terms array<long>, counts array<long>")


@dataclass(frozen=True)
class Queries:
    """A batch of queries. Pair k says that query ``query[k]`` asks for ``terms[term[k]]``; pairs ascend by query."""

    ids: pa.Array
    terms: np.ndarray
    weights: np.ndarray
    query: np.ndarray
    term: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Queries:
        """From rows (item, term, weight)."""
        ids = rows.column("item").combine_chunks().dictionary_encode("encode")
        terms, first, term = np.unique(rows.column("term").to_numpy(), return_index=True, return_inverse=True)
        query = ids.indices.to_numpy()
        order = np.argsort(query, kind="stable")
        return cls(ids.dictionary, terms, rows.column("weight").to_numpy()[first], query[order], term[order])


class Postings:
    """The vectors of some documents, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries, documents: int, length: int) -> None:
        lists = batch.column("terms")
        each = np.diff(lists.offsets.to_numpy())
        row, term, count = np.repeat(np.arange(len(each)), each), lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
        at = np.minimum(np.searchsorted(queries.terms, term), len(queries.terms) - 1)
        asked = queries.terms[at] == term
        row, at, count = row[asked], at[asked], count[asked]
        size = 50 + 50 * batch.column("n").to_numpy() * documents // length
        self.rows = batch.num_rows
        self.row, self.term = row, at.astype(np.int32)
        self.value = queries.weights[at] * (1_000_000_000 * count // (1000 * count + 20 * size[row]))
        self.first = np.searchsorted(row, np.arange(self.rows + 1))
        self.by_term = np.argsort(at, kind="stable")
        self.list_first = np.searchsorted(at[self.by_term], np.arange(len(queries.terms) + 1))
        self.largest = np.zeros(len(queries.terms), np.int64)
        np.maximum.at(self.largest, at, self.value)
        # Signs from the terms' own fingerprints project each vector to 32 numbers of like angles.
        signs = (queries.terms[:, None] >> np.arange(20, 52) & 1) * 2.0 - 1
        self.outline = np.zeros((self.rows, 32))
        for k in range(32):
            self.outline[:, k] = np.bincount(row, self.value * signs[at, k], self.rows)
        self.outline /= np.maximum(np.linalg.norm(self.outline, axis=1, keepdims=True), 1e-300)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a term's posting list, block by block, and where each block begins."""
        docs = self.row[self.by_term[self.list_first[term] : self.list_first[term + 1]]]
        leaders = docs[:: BLOCK_DOCUMENTS]
        nearest = np.argmax(self.outline[docs] @ self.outline[leaders].T, axis=1) if len(leaders) > 1 else np.zeros(len(docs), np.int64)
        order = np.argsort(nearest, kind="stable")
        return docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def coordinates(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The documents' values for the given terms, one row each."""
        place = np.full(len(self.largest), -1, np.int32)
        place[terms] = np.arange(len(terms))
        each = self.first[docs + 1] - self.first[docs]
        at = np.arange(each.sum()) + np.repeat(self.first[docs] - np.cumsum(each) + each, each)
        column = place.take(self.term.take(at))
        some = np.flatnonzero(column >= 0)
        row = np.searchsorted(np.cumsum(each), some, "right")
        out = np.zeros((len(docs), len(terms)))
        out[row, column[some]] = self.value[at[some]]
        return out


def _asks(queries: Queries, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of some queries, and a matrix that says which query asks for which."""
    first, last = np.searchsorted(queries.query, some), np.searchsorted(queries.query, some, "right")
    pairs = np.concatenate([np.arange(a, b) for a, b in zip(first, last, strict=True)])
    terms, at = np.unique(queries.term[pairs], return_inverse=True)
    asks = np.zeros((len(terms), len(some)))
    asks[at, np.repeat(np.arange(len(some)), last - first)] = 1
    return terms, asks


def score_all(held: Postings, queries: Queries, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query, document and score of everything that reaches the score needed, without blocks."""
    docs = np.arange(held.rows)
    for k in range(0, len(needed), BLOCK_QUERIES):
        some = np.arange(k, min(k + BLOCK_QUERIES, len(needed)))
        terms, asks = _asks(queries, some)
        for d in range(0, len(docs), 1000):
            score = held.coordinates(docs[d : d + 1000], terms) @ asks
            row, column = np.nonzero(score >= needed[some])
            yield some[column], docs[d + row], score[row, column]


def score_blocks(held: Postings, queries: Queries, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same from blocks whose bounds reach the score needed; a document may come more than once."""
    # Of each query's terms from the weakest up, those whose values together stay below the score needed open no list.
    largest = held.largest[queries.term]
    order = np.lexsort((largest, queries.query))
    query, term = queries.query[order], queries.term[order]
    sums = np.cumsum(largest[order])
    sums -= np.concatenate([[0], sums])[np.searchsorted(query, query)]
    opens = (sums >= needed[query]) & (held.largest[term] > 0)
    order = np.lexsort((query[opens], term[opens]))
    query, term = query[opens][order], term[opens][order]
    lists, begin = np.unique(term, return_index=True)
    for t, asking in zip(lists, np.split(query, begin[1:]), strict=True) if len(lists) else ():
        docs, starts = held.blocks(t)
        block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(docs))))
        for k in range(0, len(asking), BLOCK_QUERIES):
            some = asking[k : k + BLOCK_QUERIES]
            terms, asks = _asks(queries, some)
            own = held.coordinates(docs, terms)
            # Values are whole numbers, and their sums exact up to 2**53.
            reached = np.maximum.reduceat(own, starts) @ asks >= needed[some]
            left = np.flatnonzero(reached.any(1)[block])
            score = own[left] @ asks
            row, column = np.nonzero(reached[block[left]] & (score >= needed[some]))
            yield some[column], docs[left[row]], score[row, column]


def _best(queries: Queries, needed: dict[int, int], documents: int, length: int, top: int, score: Callable) -> Callable:
    """A function for mapInArrow: the best documents for each query among those a task holds at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones(len(queries.ids), np.int64)
        for query, value in needed.items():
            least[query] = value
        for batch in (part for b in batches for part in _limited(b)):
            parts = list(score(Postings(batch, queries, documents, length), queries, least))
            if not parts:
                continue
            query, row, value = (np.concatenate(x) for x in zip(*parts, strict=True))
            ids = batch.column("id").fill_null(np.iinfo(np.int64).min).to_numpy()
            order = np.lexsort((row, ids[row], -value, query))
            query, row, value = query[order], row[order], value[order].astype(np.int64)
            again = np.zeros(len(query), bool)
            again[1:] = (query[1:] == query[:-1]) & (row[1:] == row[:-1])
            query, row, value = query[~again], row[~again], value[~again]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            last = place == top - 1
            least[query[last]] = np.maximum(least[query[last]], value[last])
            kept = place < top
            query, row, value = query[kept], row[kept], value[kept]
            yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), queries.ids.take(pa.array(query)), batch.column("id").take(pa.array(row)), pa.array(value)],
                                             names=["query", "item_id", "doc_id", "score"])

    return run


def _limited(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of at most HELD_ENTRIES entries, or one document."""
    ends, at = batch.column("terms").offsets.to_numpy(), 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + HELD_ENTRIES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def search(docs: DataFrame, items: DataFrame, top: int = 50, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``top`` documents for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of digits, letters and non-ASCII characters, a-z for A-Z. A score sums over an
    item's distinct terms their rarity times a share that grows with the term's occurrences in the
    document and falls with the document's length; all in whole numbers. Equal scores go by doc_id,
    null first. Only scores above 0 count, so items and documents without terms are in no result.
    Rows that repeat an item's id add their terms to it; those that repeat a document's id count
    as documents of their own.
    """
    asked = cut_lineage(term_counts(items.select(F.col(item_id).alias("id"), F.col(text).alias("text")))
                        .select(F.col("id").alias("item"), F.explode("terms").alias("term")).distinct())
    places = np.zeros(PLACES, bool)
    places[asked.select(F.col("term").bitwiseAND(PLACES - 1).alias("place")).distinct().toArrow().column("place").to_numpy()] = True
    vectors = cut_lineage(term_counts(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")), places))
    documents, length = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    asked = cut_lineage(asked.join(held_by, "term").select("item", "term", weight.alias("weight")))
    batches = -(-asked.count() // BATCH_TERMS)

    kind = asked.schema["item"].dataType.simpleString()
    columns = f"query int, item_id {kind}, doc_id long, score long"
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    found = docs.sparkSession.createDataFrame([], columns)
    for k in range(batches):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(batches)) == k).toArrow()
        if not rows.num_rows:
            continue
        queries = Queries.of(rows)
        sample = vectors.sample(min(1.0, SAMPLE_DOCUMENTS / documents), seed=1)
        first = ranked(sample.mapInArrow(_best(queries, {}, documents, length, top, score_all), columns)).where(F.col("rank") == top)
        needed = {r.query: r.score for r in first.select("query", "score").collect()}
        found = found.unionByName(cut_lineage(vectors.mapInArrow(_best(queries, needed, documents, length, top, score_blocks), columns)))
    return ranked(found).select("item_id", "rank", "doc_id", "score")
