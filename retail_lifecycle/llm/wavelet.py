"""Token-id files as wavelet matrices: one compressed file holds a shard and answers queries on it.

A wavelet matrix keeps a sequence as one bit plane for each bit of its symbols. Each
plane sorts the symbols stably by its bit, so that counting ones (rank) leads from a
plane to the next. That gives any token, the count of a token in any range and the
place of its n-th occurrence, without decoding the sequence.

File layout, little-endian: magic ``WMTX``, uint32 length of a JSON header, the
header, then zstd-compressed parts in the header's order: the alphabet (uint32 ids,
most frequent first), document ids (int64), document ends (int64), one part of packed
bits for each plane from the highest.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lifecycle.llm.columns import in_pieces
from retail_lifecycle.llm.files import create, new_folder, open_file
from retail_lifecycle.llm.tokens import SharedTokenizer
from retail_lifecycle.operators.ranking import cut_lineage

MAGIC = b"WMTX"
#: Token ids that a shard holds before the next one begins; a longer document has one to itself.
SHARD_TOKENS = 4_000_000
#: Stands for a null id in the files.
NO_ID = -(2**63)
#: Tasks that read files, at most; each then reads several.
MOST_TASKS = 20_000
_WORD = 512


class WaveletMatrix:
    """Access, rank and select over a sequence of symbols below ``2 ** len(planes)``."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.size, self.planes = size, planes
        counts = [np.bitwise_count(p).astype(np.int64) for p in planes]
        step = _WORD // 8
        self.before = [np.concatenate([[0], np.cumsum(np.add.reduceat(c, np.arange(0, len(c), step)))]) if len(c) else np.zeros(1, np.int64) for c in counts]
        self.zeros = [size - int(b[-1]) for b in self.before]

    @classmethod
    def of(cls, symbols: np.ndarray, depth: int) -> WaveletMatrix:
        planes, now = [], symbols
        for level in reversed(range(depth)):
            bit = (now >> level & 1).astype(bool)
            planes.append(np.packbits(bit))
            now = np.concatenate([now[~bit], now[bit]])
        return cls(planes, len(symbols))

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block = at // _WORD
        plane, start = self.planes[level], block * _WORD // 8
        count = int(self.before[level][block]) + int(np.bitwise_count(plane[start : at // 8]).sum())
        return count + int(plane[at // 8] >> (8 - at % 8)).bit_count() if at % 8 else count

    def access(self, at: int) -> int:
        """The symbol at a position."""
        symbol = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            symbol = symbol << 1 | bit
        return symbol

    def _range(self, symbol: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            low, high = self._ones(level, start), self._ones(level, end)
            if symbol >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, end = start - low, end - high
        return start, end

    def rank(self, symbol: int, end: int, start: int = 0) -> int:
        """How often a symbol occurs in [start, end)."""
        low, high = self._range(symbol, start, end)
        return high - low

    def select(self, symbol: int, n: int) -> int:
        """The position of a symbol's n-th occurrence, from 0; -1 if there are fewer."""
        low, high = self._range(symbol, 0, self.size)
        if not 0 <= n < high - low:
            return -1
        left, right = 0, self.size
        while left < right:
            middle = (left + right) // 2
            if self.rank(symbol, middle + 1) > n:
                right = middle
            else:
                left = middle + 1
        return left

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        at, out = np.arange(self.size), np.zeros(self.size, np.uint32)
        for plane, zeros in zip(self.planes, self.zeros, strict=True):
            bits = np.unpackbits(plane, count=self.size).astype(bool)
            place = np.where(bits, zeros - 1 + np.cumsum(bits), np.cumsum(~bits) - 1)
            bit, at = bits[at], place[at]
            out = out << 1 | bit
        return out


class TokenFile:
    """A shard read from one file."""

    def __init__(self, stream):
        data = stream.read()
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet token file")
        (length,) = struct.unpack("<I", data[4:8])
        header, at, parts = json.loads(data[8 : 8 + length]), 8 + length, []
        for size in header["parts"]:
            parts.append(zstandard.decompress(data[at : at + size]) if size else b"")
            at += size
        self.alphabet = np.frombuffer(parts[0], np.uint32)
        self.doc_ids, self.ends = (np.frombuffer(x, np.int64) for x in parts[1:3])
        self.matrix = WaveletMatrix([np.frombuffer(x, np.uint8) for x in parts[3:]], header["tokens"])

    def token(self, at: int) -> int:
        return int(self.alphabet[self.matrix.access(at)])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        found = np.flatnonzero(self.alphabet == token)
        return self.matrix.rank(int(found[0]), self.matrix.size if end is None else end, start) if len(found) else 0

    def find(self, token: int, n: int) -> int:
        """Where a token occurs for the n-th time, from 0; -1 if it doesn't."""
        found = np.flatnonzero(self.alphabet == token)
        return self.matrix.select(int(found[0]), n) if len(found) else -1

    def tokens(self) -> np.ndarray:
        return self.alphabet[self.matrix.decode()] if self.matrix.size else np.zeros(0, np.uint32)


def token_file(doc_ids: np.ndarray, ids: list[np.ndarray]) -> bytes:
    """The bytes of a file that holds these documents' ids."""
    flat = np.concatenate(ids)
    counts = np.bincount(flat)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint32)
    symbol = np.zeros(len(counts), np.uint32)
    symbol[alphabet] = np.arange(len(alphabet))
    matrix = WaveletMatrix.of(symbol[flat], max(1, (len(alphabet) - 1).bit_length()))
    raw = [alphabet, doc_ids.astype(np.int64), np.cumsum([len(x) for x in ids]).astype(np.int64), *matrix.planes]
    parts = [zstandard.compress(x.tobytes(), 1) for x in raw]
    header = json.dumps({"tokens": len(flat), "parts": [len(x) for x in parts]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *parts])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text", folder: str | None = None,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write all documents in ascending id order; return a row for each file, in that order.

    ``end_id`` follows each document's ids. Null texts count as empty and hold the end id
    alone. Rows with equal ids stay separate documents, in any order; null ids come
    first. Columns: shard (ascending), uri, documents, tokens, start (tokens in all
    files before it). An empty table gives no files.
    """
    spark = docs.sparkSession
    shared, folder = SharedTokenizer(spark, tokenizer), folder or new_folder(spark, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, n = TaskContext.get().partitionId(), 0
        names: list[int] = []
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            stream, uri = create(folder, ".wmtx")
            with stream:
                stream.write(token_file(np.array(names), held))
            return pa.RecordBatch.from_pydict({"shard": [(part << 32) + n], "uri": [uri], "documents": [len(names)], "tokens": [sum(map(len, held))]})

        for batch in in_pieces(batches, "text"):
            found = shared.encoder().encode(batch.column("text"))
            for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
                if held and sum_held + b - a + 1 > shard_tokens:
                    yield flush()
                    names, held, n = [], [], n + 1
                if not held:
                    sum_held = 0
                sum_held += int(b - a + 1)
                names.append(NO_ID if (name := batch.column("doc_id")[i].as_py()) is None else name)
                held.append(np.append(found.ids[a:b], np.uint32(end_id)))
        if held:
            yield flush()

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = cut_lineage(ordered.mapInArrow(write, "shard long, uri string, documents long, tokens long"))
    # One row for each file, a few million tokens apart: few enough for one task.
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0).cast("long")))


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document in the files: doc_id, start (tokens before it), n_tokens, ids (uint32, little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with open_file(uri) as stream:
                    shard = TokenFile(stream)
                tokens, ends = shard.tokens(), shard.ends
                begins = np.concatenate([[0], ends[:-1]])
                for k in range(0, len(ends), 2000):
                    part = slice(k, k + 2000)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(shard.doc_ids[part], pa.int64(), mask=shard.doc_ids[part] == NO_ID), "start": start + begins[part], "n_tokens": (ends - begins)[part],
                        "ids": pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(begins[part], ends[part], strict=True)], pa.binary())})

    tasks = min(max(1, files.count()), MOST_TASKS)
    return files.select("uri", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")

