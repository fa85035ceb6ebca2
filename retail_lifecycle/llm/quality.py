"""A quality classifier: histogram gradient-boosted trees over statistics of a text.

The statistics are computed on the executors for every document. Training needs only
those of a bounded sample of labelled documents. The fitted trees are flattened into
arrays, through which whole batches of documents descend at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.llm.columns import appended, free_name, in_pieces, with_fields
from retail_lifecycle.llm.words import SPACES, text_buffer, words

#: Labelled documents to learn from, at most: the first by a hash of their ids.
SAMPLE = 50_000
_BINS = 64
#: Character classes: each is counted apart. Bytes from 0x80 are parts of other characters.
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"'\"", b"-_", b"|", b"#*", b"$%&", b"<>{}[]()", b"/\\:;=+@^~`", bytes(range(128, 256))]


def _repeats(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row: the number of distinct values, and how often its commonest one stands."""
    code, distinct = pd.factorize(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if not len(distinct):
        return np.zeros(rows), np.zeros(rows)
    of = np.zeros(len(distinct), np.int64)
    of[code] = row
    most = np.zeros(rows, np.int64)
    np.maximum.at(most, of, np.bincount(code))
    return np.bincount(of, minlength=rows).astype(float), most.astype(float)


def statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text; a null text is empty."""
    rows = len(column)
    found, lines = words(column, SPACES), words(column, b"\n")
    table = np.full(256, len(_CLASSES), np.int64)
    for k, chars in enumerate(_CLASSES):
        table[list(chars)] = k
    lengths = np.diff(text_buffer(column)[1])
    row = np.repeat(np.arange(rows), lengths)
    width = len(_CLASSES) + 1
    share = np.bincount(row * width + table[found.text], minlength=rows * width).reshape(rows, width)
    size, count, n_lines = np.maximum(lengths, 1), np.maximum(found.counts, 1), np.maximum(lines.counts, 1)
    long = found.end - found.start
    per_word = lambda x: np.bincount(found.row, weights=x, minlength=rows) / count
    mean = per_word(long)
    unlike, commonest = _repeats(found.hash, found.row, rows)
    unlike_lines, commonest_line = _repeats(lines.hash, lines.row, rows)
    marked = np.isin(found.text[found.end - 1], list(b"%#*$&|<>{}")) if len(found.end) else np.zeros(0)
    ends = np.isin(lines.text[lines.end - 1], list(b".!?\"")) if len(lines.end) else np.zeros(0)
    return np.column_stack([
        share / size[:, None], np.log1p(lengths), np.log1p(found.counts), np.log1p(lines.counts), mean,
        np.sqrt(np.maximum(0, per_word(long.astype(float) ** 2) - mean**2)), per_word(long > 15), per_word(long < 3), per_word(marked),
        unlike / count, unlike / np.sqrt(count), commonest / count, unlike_lines / n_lines, commonest_line / n_lines,
        found.counts / n_lines, np.bincount(lines.row, weights=ends, minlength=rows) / n_lines]).astype(np.float32)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, one row each; node i has the children 2 i + 1 and 2 i + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, inner, every = np.full(len(x), self.base), self.feature.shape[1], np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[every, feature[at]] > threshold[at])
            total += value[at - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, shrink: float = 5.0) -> Trees:
    """Boosted trees for labels 0 and 1. One class alone, or no rows, give a constant score."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if not 0 < y.sum() < len(y):
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, _BINS)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)])
    n, features = x.shape
    slot = binned + np.arange(features) * _BINS
    total, out = np.full(n, base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        feature, threshold, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(n, np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            place = ((at - first)[:, None] * (features * _BINS) + slot).ravel()
            g, h = (np.bincount(place, np.repeat(v, features), nodes * features * _BINS).reshape(nodes, features, _BINS).cumsum(2) for v in (grad, hess))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink) - all_g**2 / (all_h + shrink)
            best = gain.reshape(nodes, -1).argmax(1)
            cut = np.full(nodes, _BINS)
            for k, b in enumerate(best.tolist()):
                f, b = divmod(b, _BINS)
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    feature[first + k], threshold[first + k], cut[k] = f, edges[f][b], b
            at = 2 * at + 1 + (binned[np.arange(n), feature[at]] > cut[at - first])
        leaf = at - inner
        value = rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + shrink)
        total += value[leaf]
        out.append((feature, threshold, value))
    return Trees(base, *(np.stack(v) for v in zip(*out, strict=True)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> Trees:
    """Learn a 0/1 label of documents from their texts alone.

    At most ``sample`` labelled documents are used, whatever the size of the corpus.
    Held-out ids, null ids and null labels take no part; of repeated labels one counts.
    """
    marked = labels.select(F.col(doc_id).alias("labelled"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out(F.col("labelled")))
    chosen = marked.groupBy("labelled").agg(F.max("label").alias("label")).orderBy(F.xxhash64("labelled"), "labelled").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            found = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([x.tobytes() for x in found], pa.binary()), batch.column("label")], names=["id", "found", "label"])

    kind = docs.schema[doc_id].dataType.simpleString()
    # The chosen labels are ``sample`` at most, so every task can hold them and measure only their documents.
    read = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
    found = read.select("id", "text", "label").mapInArrow(run, f"id {kind}, found binary, label int")
    rows = found.dropDuplicates(["id"]).orderBy("id").collect()
    if not rows:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    return fit_trees(np.frombuffer(b"".join(r["found"] for r in rows), np.float32).reshape(len(rows), -1), np.array([r["label"] for r in rows], float))


def score_quality(docs: DataFrame, model: Trees, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one column more, and its name: the probability of label 1.

    Every row gets a score from its whole text; null texts count as empty. The new column
    gets another name where ``docs`` has a column ``score``.
    """
    name = free_name(docs, "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, text):
            yield appended(batch, {name: pa.array(shared.value.score(statistics(batch.column(text))))})

    return docs.mapInArrow(run, with_fields(docs, f"`{name}` double")), name
