"""License scan: find known license notices in documents.

Documents are covered by overlapping windows, twice as long as a notice and a notice
apart, so that each notice lies whole in one of them. A notice and a window that share
one of many MinHash minima are a candidate pair; with one minimum to a band a notice with
four fifths of its shingles in a window is retrieved with a probability over 1 - 2e-6.
The share of the notice's shingles in the window then decides, and the words that tell
licenses apart (version numbers, conditions) must be the notice's own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.llm.columns import in_pieces
from retail_lifecycle.llm.notices import common_notices
from retail_lifecycle.llm.words import PUNCTUATION, Words, mix, runs_of, shingles, text_buffer, words

NOTICES = common_notices()
#: Words that mean the same in a notice.
_SAME = {"licence": "license", "licenced": "licensed", "released": "licensed", "distributed": "licensed", "available": "licensed", "published": "licensed", "provided": "licensed"}
#: Words that tell licenses of like notices apart: short numbers, also with letters before them, and conditions.
_TELLING = re.compile(rb"[a-z]*[0-9]{1,2}|nc|sa|nd|non|commercial|noncommercial|share|alike|sharealike|no|derivatives?|noderivatives|noderivs|lesser|library|affero")
_TAG = re.compile(rb"spdx-license-identifier:[ \t]*", re.IGNORECASE)
_TAG_ID = re.compile(rb"[ \t(]*([a-z0-9][a-z0-9.+:-]*)[ \t)]*", re.IGNORECASE)
_TAG_NEXT = re.compile(rb"(and|or|with)(?=[ \t(])", re.IGNORECASE)
_BANDS = 64
_SEEDS = mix(np.arange(1, _BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def _parsed(column: pa.Array) -> Words:
    found = words(column, PUNCTUATION, lower=True)
    for word, same in zip(_SAME_HASHES[::2], _SAME_HASHES[1::2], strict=True):
        found.hash[found.hash == word] = same
    return found


_SAME_HASHES = words(pa.array([" ".join(f"{a} {b}" for a, b in _SAME.items())])).hash


def _telling(found: Words, begin: int, end: int) -> list[bytes]:
    """Those of some consecutive words that tell licenses apart."""
    own = (found.text[a:b].tobytes().lower() for a, b in zip(found.start[begin:end], found.end[begin:end], strict=True))
    return [x for x in own if _TELLING.fullmatch(x)]


@dataclass(frozen=True)
class _Notice:
    """``place`` is where each shingle first stands among the notice's ``size`` ones."""

    name: str
    text: str
    size: int
    place: dict[int, int]
    telling: list[bytes]

    def gives_way(self, other: _Notice) -> bool:
        """Whether the other one, found in the same place, says more: a version, or more words."""
        return self.name != other.name and (other.name.startswith(f"{self.name}-") or self.text != other.text and self.text in other.text)


@dataclass(frozen=True)
class _Group:
    """Notices of like length: ``words`` to a shingle, at most ``step`` shingles each."""

    words: int
    step: int
    notices: list[_Notice]
    sets: list[np.ndarray]

    def bands(self) -> tuple[list[dict[int, list[int]]], np.ndarray]:
        """For each band the notices with a minimum, and all shingles that are minima."""
        every, first = np.concatenate(self.sets), np.cumsum([0, *map(len, self.sets[:-1])])
        out, lowest = [], []
        for seed in _SEEDS:
            band, spread = defaultdict(list), every * seed
            least = np.minimum.reduceat(spread, first)
            for k, low in enumerate(least.tolist()):
                band[low].append(k)
            lowest.append(every[np.isin(spread, least)])
            out.append(dict(band))
        return out, np.unique(np.concatenate(lowest))


def _groups(notices: Sequence[tuple[str, str]], shingle: int) -> list[_Group]:
    groups: dict[tuple[int, int], dict[tuple[str, bytes], tuple[_Notice, np.ndarray]]] = defaultdict(dict)
    found = _parsed(pa.array([text for _, text in notices], pa.string()))
    for (name, _), first, end in zip(notices, found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        size = min(shingle, end - first)
        if size:
            own = runs_of(found.hash[first:end], size)
            place = {x: k for k, x in reversed(list(enumerate(own.tolist())))}
            plain = " ".join(map(str, [*found.hash[first:end].tolist(), ""]))
            notice = _Notice(name, f" {plain}", len(own), place, _telling(found, first, end))
            groups[size, 1 << (end - first - size).bit_length()][name, plain] = notice, np.unique(own)
    return [_Group(size, step, *map(list, zip(*own.values(), strict=True))) for (size, step), own in sorted(groups.items())]


@cache
def _prepared(notices: tuple[tuple[str, str], ...], shingle: int) -> list[tuple[_Group, list[dict[int, list[int]]], np.ndarray]]:
    """Groups with their bands, made once in each worker process."""
    return [(g, *g.bands()) for g in _groups(notices, shingle)]


def _windows(found: np.ndarray, first: np.ndarray, step: int, lowest: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row, start, shingles) of each window with a shingle of ``lowest``; no other can share a minimum."""
    likely = np.zeros(1 << 16, bool)
    likely[lowest >> np.uint64(48)] = True
    at = np.flatnonzero(likely[found >> np.uint64(48)])
    at = at[np.isin(found[at], lowest)]
    row = np.searchsorted(first, at, "right") - 1
    start = at - (at - first[row]) % step
    for begin in np.unique(np.concatenate([start, (start - step)[start > first[row]]])).tolist():
        of = int(np.searchsorted(first, begin, "right")) - 1
        yield of, begin - int(first[of]), found[begin : min(begin + 2 * step, first[of + 1])]


def _share(found: Words, row: int, start: int, window: np.ndarray, notice: _Notice, words_each: int, least: float) -> float:
    """The largest share of the notice in a stretch of the window whose telling words are the notice's, or 0."""
    hits = [(k, notice.place[x]) for k, x in enumerate(window.tolist()) if x in notice.place]
    shifts, first, count = sorted({k - at for k, at in hits}), int(found.first[row]), int(found.counts[row])
    best = 0.0
    for begin in shifts:
        for end in reversed(shifts):
            share = len({at for k, at in hits if begin <= k < end + notice.size}) / len(notice.place)
            if share >= least and share > best:
                to = min(start + end + notice.size + words_each - 1, count)
                if _telling(found, first + max(start + begin, 0), first + to) == notice.telling:
                    best = share
    return best


def _denied(found: Words, row: int, at: int) -> bool:
    """Whether the word before a notice says that it doesn't hold."""
    before = int(found.first[row]) + at - 1
    return at > 0 and found.text[found.start[before] : found.end[before]].tobytes().lower() in (b"not", b"never")


def _matches(parsed: Words, group: _Group, bands: list[dict[int, list[int]]], lowest: np.ndarray, least: float) -> Iterator[tuple[int, _Notice, float, int]]:
    """(row, notice, share of the notice, first word) of each window that holds a notice."""
    found, first = shingles(parsed, group.words)
    for row, start, window in _windows(found, first, group.step, lowest):
        minima = (window[:, None] * _SEEDS).min(0).tolist()
        for k in {k for band, low in zip(bands, minima, strict=True) for k in band.get(low, ())}:
            inside = np.isin(window, group.sets[k])
            if len(np.unique(window[inside])) >= least * len(group.sets[k]) and parsed.counts[row] >= group.words:
                share = _share(parsed, row, start, window, group.notices[k], group.words, least)
                if share:
                    yield row, group.notices[k], share, start + int(inside.argmax())


def _tags(column: pa.Array, parsed: Words) -> Iterator[tuple[int, str, int]]:
    """(row, license, first word) of each license that an SPDX-License-Identifier line names."""
    _, rows = text_buffer(column)
    text = parsed.text.tobytes()
    for tag in _TAG.finditer(text):
        row = int(np.searchsorted(rows, tag.start(), "right")) - 1
        at, end, exception = tag.end(), int(rows[row + 1]), False
        while one := _TAG_ID.match(text, at, end):
            name = re.sub(r"(-only|-or-later|\+)$", "", one[1].decode().rstrip(".:-"), flags=re.IGNORECASE)
            if not exception and name.upper() not in ("NONE", "NOASSERTION"):
                yield row, _IDS.get(name.lower(), name), int(np.searchsorted(parsed.start, tag.start()) - parsed.first[row])
            joint = _TAG_NEXT.match(text, one.end(), end)
            if not joint:
                break
            at, exception = joint.end(), joint[1].lower() == b"with"


_IDS = {name.lower(): name for name, _ in NOTICES}


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.8, shingle: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document and license with a notice: doc_id, license_id, containment, first_word.

    ``containment`` is the largest share of a notice's shingles found in one window,
    ``least`` at least; ``first_word`` is where the first such match begins. Words are
    letters, digits and non-ASCII characters, with A-Z as a-z; "released", "distributed"
    and the like count as "licensed". Notices of fewer words than a shingle must occur
    word for word, and so must version numbers and conditions in any notice. A notice
    right after "not" or "never" doesn't count. One without a version, or within a longer one, gives way to the fuller notice found there. Licenses
    in SPDX-License-Identifier lines are found whether ``notices`` has them or not; "only"
    and "or later" are no part of an id. Documents without a notice, null and empty texts
    have no row; rows that repeat an id are scanned one by one.
    """
    notices = tuple(notices)
    kind = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            parsed, best, of_row = _parsed(batch.column("text")), {}, defaultdict(list)
            for group, bands, lowest in _prepared(notices, shingle):
                for row, notice, share, at in _matches(parsed, group, bands, lowest, least):
                    if not _denied(parsed, row, at):
                        of_row[row].append((notice, share, at, at + notice.size + group.words - 1))
            found = [(row, notice.name, share, at) for row, own in of_row.items() for notice, share, at, end in own
                     if not any(a < end and at < b and notice.gives_way(other) for other, _, a, b in own)]
            for row, name, share, at in [*found, *((row, name, 1.0, at) for row, name, at in _tags(batch.column("text"), parsed))]:
                old = best.get((row, name), (0.0, at))
                best[row, name] = max(old[0], share), min(old[1], at)
            keys = sorted(best)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array([r for r, _ in keys], pa.int64())), pa.array([n for _, n in keys], pa.string()),
                pa.array([best[k][0] for k in keys], pa.float64()), pa.array([best[k][1] for k in keys], pa.int64())], names=["doc_id", "license_id", "containment", "first_word"])

    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(scan, f"doc_id {kind}, license_id string, containment double, first_word long")
