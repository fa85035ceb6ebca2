"""Words of an Arrow text column as numpy arrays: where they lie, and 64-bit fingerprints.

The operators here read whole texts of a large corpus. Splitting them into Python
strings would cost most of their time, so words are found and fingerprinted in the
column's own UTF-8 buffer. All that a task holds besides the batch itself is a few
numbers for each word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: ASCII white space.
SPACES = b" \t\n\x0b\x0c\r"
#: Every ASCII character that is neither a digit nor a letter.
PUNCTUATION = bytes(x for x in range(128) if not chr(x).isalnum())

_SLICE = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 5
_WORD_BASE = 0xC2B2AE3D27D4EB4F | 5
_TABLE = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Words:
    """Words of all rows, one after another. ``first[r]`` is the number of row r's first word."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all the others (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


_cached: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _both_powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses, to the n-th at least."""
    if base not in _cached or len(_cached[base][0]) <= n:
        size = max(n, _SLICE)
        _cached[base] = _powers(base, size), _powers(pow(base, -1, 2**64), size)
    return _cached[base]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its rows' offsets in them; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, at - at[0]


def words(column: pa.Array, separators: bytes = SPACES, lower: bool = False) -> Words:
    """Maximal runs of bytes that are no separators; ``lower`` takes A-Z as a-z in fingerprints."""
    text, rows = text_buffer(column)
    table = np.zeros(256, bool)
    table[list(separators)] = True
    gap = np.empty(len(text) + 1, bool)
    gap[1:] = table[text]
    gap[0] = True
    inner = rows[(rows > 0) & (rows < len(text))]
    opens = gap[:-1].copy()
    opens[inner] = True
    opens &= ~gap[1:]
    start = np.flatnonzero(opens)
    closes = np.ones(len(text), bool)
    closes[:-1] = gap[2:]
    closes[inner - 1] = True
    closes &= ~gap[1:]
    end = np.flatnonzero(closes) + 1
    return Words(text, start, end, np.searchsorted(start, rows), fingerprints(text, start, end, lower))


def fingerprints(text: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit fingerprint of each text[start:end]; the spans ascend and don't overlap."""
    table = _TABLE.copy()
    if lower:
        table[65:91] = table[97:123]
    out, k = np.empty(len(start), np.uint64), 0
    while k < len(start):
        low = start[k]
        to = max(k + 1, int(np.searchsorted(end, low + _SLICE, "right")))
        power, inverse = _both_powers(_BASE, int(end[to - 1] - low))
        sums = np.zeros(end[to - 1] - low + 1, np.uint64)
        np.cumsum(np.take(table, text[low : end[to - 1]], mode="clip") * power[: len(sums) - 1], out=sums[1:])
        out[k:to] = (sums[end[k:to] - low] - sums[start[k:to] - low]) * inverse[start[k:to] - low]
        k = to
    return mix(out)


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of every n consecutive entries, whatever rows they belong to."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.empty(len(hashes) - n + 1, np.uint64)
    power, inverse = _both_powers(_WORD_BASE, _SLICE)
    step = _SLICE - n
    for k in range(0, len(out), step):
        part = hashes[k : k + step + n - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[: len(part)], out=sums[1:])
        out[k : k + step] = (sums[n:] - sums[:-n]) * inverse[: len(part) - n + 1]
    return mix(out)


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every n consecutive words of a row, and each row's first one.

    A row of fewer words, but not none, has one shingle: all its words.
    """
    counts = found.counts
    each = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(each)])
    out = np.empty(first[-1], np.uint64)
    long = counts >= n
    whole = runs_of(found.hash, n)
    if len(whole):
        inside = np.ones(len(whole) + 1, bool)[: len(whole)]
        for back in range(1, n):
            at = found.first[1:-1] - back
            inside[at[(at >= 0) & (at < len(inside))]] = False
        starts = np.flatnonzero(inside)
        out[np.repeat(long, each)] = whole[starts]
    for r in np.flatnonzero((counts > 0) & ~long):
        out[first[r]] = runs_of(found.hash[found.first[r] : found.first[r + 1]], int(counts[r]))[0]
    return out, first
