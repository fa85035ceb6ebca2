"""Token ids of whole text columns, with the ``tokenizers`` library.

Most words of a corpus are repeats, so a worker hands each distinct word to the
tokenizer once and keeps its ids; texts are then put together from these ids. Texts
are cut only where white space begins after other text. That is right for
tokenizers whose own first split never joins text across such a place, as the
byte-level and word-level BPE tokenizers do.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from retail_lifecycle.llm.words import SPACES, fingerprints, text_buffer

#: Words of which a worker keeps the ids; beyond that it starts afresh.
KEPT_WORDS = 3_000_000


@dataclass
class Encoded:
    """Ids of all rows, one after another. ``first[r]`` is the number of row r's first id."""

    ids: np.ndarray
    first: np.ndarray


class Encoder:
    """Encodes text columns with a tokenizer and remembers words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        one, two = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("a", " \na"))
        self.spaces_count = one != two
        self._forget()

    def _forget(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = [np.zeros(0, np.uint32)], np.zeros(1, np.int64)

    def _learn(self, text: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        strings = [text[i:j].tobytes().decode("utf-8", "replace") for i, j in zip(start.tolist(), end.tolist(), strict=True)]
        new = [x.ids for x in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        counts = np.fromiter(map(len, new), np.int64, len(new))
        flat = np.fromiter((i for x in new for i in x), np.uint32, int(counts.sum()))
        self.ids = [np.concatenate([*self.ids, flat])]
        entry = np.arange(len(new)) + len(self.ends) - 1
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        both = np.concatenate([self.known, hashes])
        order = np.argsort(both, kind="stable")
        self.known, self.entry = both[order], np.concatenate([self.entry, entry])[order]

    def encode(self, column: pa.Array) -> Encoded:
        text, rows = text_buffer(column)
        start, end = self._words(text, rows)
        hashes = fingerprints(text, start, end)
        code, distinct = pd.factorize(hashes)
        if len(self.known) + len(distinct) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            some = np.empty(len(distinct), np.int64)
            some[code[::-1]] = np.arange(len(code))[::-1]
            self._learn(text, start[some[new]], end[some[new]], distinct[new])
            at = np.searchsorted(self.known, distinct)
        entry = self.entry[at][code] if len(code) else np.zeros(0, np.int64)
        begin = self.ends[entry]
        counts = self.ends[entry + 1] - begin
        to = np.cumsum(counts)
        ids = self.ids[0][np.arange(to[-1] if len(to) else 0) + np.repeat(begin - to + counts, counts)]
        return Encoded(ids, np.concatenate([[0], to])[np.searchsorted(start, rows)])

    def _words(self, text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spans that the tokenizer may take one by one: white space with the text after it."""
        space = np.zeros(256, bool)
        space[list(SPACES)] = True
        gap = np.zeros(len(text) + 1, bool)
        gap[:-1] = space[text]
        cut = gap[:-1].copy()
        cut[1:] &= ~gap[:-2]
        cut[:1] = False
        # White space beyond ASCII ends in these bytes; no cut after them.
        foreign = np.flatnonzero(cut[1:] & (text[:-1] >= 0x80)) + 1
        cut[foreign[np.isin(text[np.maximum(foreign - 2, 0)], (0xC2, 0x9A, 0x80, 0x81))]] = False
        cut[rows[:-1][np.diff(rows) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(text))[: len(start)]
        if not self.spaces_count:
            left = np.flatnonzero(gap[start])
            while len(left):
                start[left] += 1
                left = left[gap[start[left]] & (start[left] < end[left])]
            start, end = start[start < end], end[start < end]
        return start, end


_encoders: dict[int, Encoder] = {}


class SharedTokenizer:
    """A tokenizer file's content, sent to the workers once; each builds one encoder of it."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.key, self.definition = zlib.crc32(definition.encode()), spark.sparkContext.broadcast(definition)

    def encoder(self) -> Encoder:
        if self.key not in _encoders:
            _encoders[self.key] = Encoder(self.definition.value)
        return _encoders[self.key]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)
