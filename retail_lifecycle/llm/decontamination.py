"""Benchmark decontamination: find training documents that repeat test items.

The items' normalised words build a generalised suffix automaton. Each document's
words are streamed through it, and the length of the longest match that ends at each
word tells which windows of the items occur there. Only stretches in which every two
neighbouring words also stand side by side in an item can hold a match, so the rest
of a document never reaches the automaton.

Items are taken in blocks of a bounded number of words, each block's automaton is
broadcast, and every document passes every block. Of all passes but the last only the
matches are kept, so further blocks read texts but don't write them again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.llm.columns import appended, free_name, in_pieces, list_column, with_fields
from retail_lifecycle.llm.words import PUNCTUATION, runs_of, text_buffer, words
from retail_lifecycle.operators.ranking import cut_lineage

#: Words in a block of items; an automaton takes about 1 KB for each.
BLOCK_WORDS = 200_000


class SuffixAutomaton:
    """All substrings of several word sequences, with the items whose windows end in each state."""

    def __init__(self, window: int):
        self.window, self.next, self.link, self.length = window, [{}], [-1], [0]
        self.ends: dict[int, set[tuple[int, str]]] = defaultdict(set)
        self.shortest = window
        self.pairs: set[int] = set()
        self.vocabulary: set[int] = set()

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is None:
            state = self._state({}, 0, self.length[last] + 1)
            while last != -1 and word not in self.next[last]:
                self.next[last][word] = state
                last = self.link[last]
            if last == -1:
                return state
            self.link[state] = self._exact(last, word)
            return state
        return self._exact(last, word)

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _exact(self, last: int, word: int) -> int:
        """The state whose longest string is last's longest followed by ``word``; split off if need be."""
        target = self.next[last][word]
        if self.length[target] == self.length[last] + 1:
            return target
        twin = self._state(dict(self.next[target]), self.link[target], self.length[last] + 1)
        self.link[target] = twin
        while last != -1 and self.next[last].get(word) == target:
            self.next[last][word] = twin
            last = self.link[last]
        return twin

    def walk(self, sequence: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest match that ends there."""
        state = length = 0
        for word in sequence:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, str]]:
        """(length, item) of each item window that is a suffix of the match."""
        while state > 0:
            for size, item in self.ends.get(state, ()):
                if size <= length:
                    yield size, item
            state = self.link[state]

    @classmethod
    def of(cls, items: list[tuple[str, np.ndarray]], window: int) -> SuffixAutomaton:
        self = cls(window)
        for _, sequence in items:
            last = 0
            for word in sequence.tolist():
                last = self._extend(last, word)
            self.vocabulary.update(sequence.tolist())
            self.pairs.update(runs_of(sequence, 2).tolist())
            self.shortest = min(self.shortest, len(sequence))
        for item, sequence in items:
            size = min(window, len(sequence))
            for state, length in self.walk(sequence.tolist()):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.ends[state].add((size, item))
        return self


def _blocks(items: DataFrame, item_id: str, text: str, most: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    block: list[tuple[str, np.ndarray]] = []
    taken = 0
    for row in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text).cast("string")).toLocalIterator():
        found = words(pa.array([row[1]], pa.string()), PUNCTUATION, lower=True).hash
        if not len(found):
            continue
        if block and taken + len(found) > most:
            yield block
            block, taken = [], 0
        block.append((row[0], found))
        taken += len(found)
    yield block


def _stretches(follows: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """First and last word of each run in which every word is followed by the next, ``least`` words at least."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], follows, [False]]).astype(np.int8)))
    start, stop = edges[::2], edges[1::2]
    long = stop - start + 1 >= least
    return zip(start[long].tolist(), stop[long].tolist(), strict=True)


def _scan(batch: pa.RecordBatch, text: str, names: list[str], automaton: SuffixAutomaton, keys: np.ndarray, sieve: np.ndarray) -> pa.RecordBatch:
    found = words(batch.column(text), PUNCTUATION, lower=True)
    total, rows = len(found.hash), batch.num_rows
    change = np.zeros(total + 1, np.int32)
    items: list[set[str]] = [set() for _ in range(rows)]
    single = automaton.shortest == 1
    probe = found.hash if single else runs_of(found.hash, 2)
    known = sieve[(probe >> np.uint64(44)).astype(np.int64)]
    at = np.flatnonzero(known)
    if len(keys):
        place = np.minimum(np.searchsorted(keys, probe[at]), len(keys) - 1)
        known[at] = keys[place] == probe[at]
    follows = known[:-1] & known[1:] if single else known
    inner = found.first[1:-1]
    inner = inner[(inner > 0) & (inner <= len(follows))] - 1
    follows[inner] = False
    stretches = list(_stretches(follows, automaton.shortest))
    if single:
        beside = np.zeros(total, bool)
        beside[:-1] |= follows
        beside[1:] |= follows
        stretches += [(i, i) for i in np.flatnonzero(known & ~beside).tolist()]
    for i, j in stretches:
        row = int(np.searchsorted(found.first, i, "right")) - 1
        for k, (state, length) in enumerate(automaton.walk(found.hash[i : j + 1].tolist()), i):
            if length >= automaton.shortest:
                for size, item in automaton.windows(state, length):
                    change[k - size + 1] += 1
                    change[k + 1] -= 1
                    items[row].add(item)
    if names[1] in batch.schema.names:
        for row, (spans, before) in enumerate(zip(batch.column(names[1]).to_pylist(), batch.column(names[2]).to_pylist(), strict=True)):
            items[row].update(before or ())
            for span in spans or ():
                change[found.first[row] + span["first"]] += 1
                change[found.first[row] + span["last"] + 1] -= 1
        batch = batch.select([c for c in batch.schema.names if c not in names])
    hit = np.cumsum(change)[:total] > 0
    starts = hit.copy()
    starts[1:] &= ~hit[:-1]
    starts[found.first[:-1][found.first[:-1] < total]] |= hit[found.first[:-1][found.first[:-1] < total]]
    stops = hit.copy()
    stops[:-1] &= ~hit[1:] | starts[1:]
    start, stop = np.flatnonzero(starts), np.flatnonzero(stops)
    row = np.searchsorted(found.first, start, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array((x - found.first[row]).astype(np.int32)) for x in (start, stop)], ["first", "last"])
    chosen = [sorted(x) for x in items]
    return appended(batch, {
        names[0]: pa.array(found.counts.astype(np.int64)),
        names[1]: list_column(spans, np.bincount(row, minlength=rows)),
        names[2]: pa.array(chosen, pa.list_(pa.string())),
    })


def find_matches(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                 window: int = 13, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, list[str]]:
    """``docs`` with three columns more, and their names: words, matched spans, matched items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z. A span
    (first and last word, from 0) is a stretch of words that windows of ``window`` item
    words cover; a shorter item is one window. Matched items are sorted item ids as text.

    Null and empty texts have no words and match nothing, nor do items without words.
    Repeated documents are judged one by one; repeated item ids count once. Without any
    items all documents are clean. New columns get other names where ``docs`` has theirs.
    """
    spark = docs.sparkSession
    names = [free_name(docs, x) for x in ("n_words", "matched_spans", "matched_items")]
    ddl = f"`{names[0]}` long, `{names[1]}` array<struct<first:int,last:int>>, `{names[2]}` array<string>"
    schema = with_fields(docs, ddl)

    def scanned(frame: DataFrame, block: list[tuple[str, np.ndarray]], schema, only_matches: bool) -> tuple[DataFrame, Broadcast]:
        automaton = SuffixAutomaton.of(block, window)
        keys = np.sort(np.fromiter(automaton.vocabulary if automaton.shortest == 1 else automaton.pairs, np.uint64))
        sieve = np.zeros(1 << 20, bool)
        sieve[(keys >> np.uint64(44)).astype(np.int64)] = True
        shared = spark.sparkContext.broadcast((automaton, keys, sieve))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_pieces(batches, text):
                out = _scan(batch, text, names, *shared.value)
                if only_matches:
                    out = out.filter(pc.greater(pc.list_value_length(out.column(names[2])), 0)).select([row, *names[1:]])
                yield out

        return frame.mapInArrow(scan, schema), shared

    blocks = _blocks(items, item_id, item_text, block_words)
    last, row, found, matches = next(blocks), free_name(docs, "row"), docs, []
    for block in blocks:
        if not matches:
            found = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
        some, shared = scanned(found.select(row, text), last, f"`{row}` long, {ddl.split(', ', 1)[1]}", True)
        matches.append(cut_lineage(some))
        shared.destroy()
        last = block
    if matches:
        by_row = reduce(DataFrame.unionAll, matches).groupBy(row).agg(*(F.flatten(F.collect_list(c)).alias(c) for c in names[1:]))
        found = found.join(by_row, row, "left").drop(row)
    found, _ = scanned(found, last, schema, False)
    return found, names


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", coverage: float = 0.05, **options) -> DataFrame:
    """Documents of which matched item windows cover less than ``coverage``; all their columns, unchanged.

    Options and odd rows are those of :func:`find_matches`. A document that matches
    nothing stays at any ``coverage``.
    """
    found, (n_words, spans, _) = find_matches(docs, items, text, **options)
    hit = matched_words(spans)
    return found.where((hit == 0) | (hit < F.lit(coverage) * F.col(n_words))).select(*(f"`{c}`" for c in docs.columns))


def matched_words(spans: str):
    """How many words the spans of :func:`find_matches` cover."""
    return F.aggregate(F.col(spans), F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def remove_spans(found: DataFrame, spans: str, text: str = "text") -> DataFrame:
    """``found`` with every matched span cut out of its text; other texts stay as they are."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, text):
            at, (data, rows) = words(batch.column(text), PUNCTUATION), text_buffer(batch.column(text))
            out = batch.column(text).to_pylist()
            for row, cuts in enumerate(batch.column(spans).to_pylist()):
                if cuts:
                    first = at.first[row]
                    opens = [rows[row], *(at.end[first + x["last"]] for x in cuts)]
                    closes = [*(at.start[first + x["first"]] for x in cuts), rows[row + 1]]
                    out[row] = b"".join(data[i:j].tobytes() for i, j in zip(opens, closes, strict=True)).decode()
            yield batch.set_column(batch.schema.get_field_index(text), text, pa.array(out, pa.string()))

    return found.mapInArrow(cut, found.schema)
