"""Substring de-duplication: words in windows that start earlier in the corpus are removed.

Documents are written to blocks, and each block's windows of n consecutive words form an
index. Every document is held against the index of every block, its own included, and a
duplicate span is the longest stretch of words all of whose windows start earlier. This is
not a Lempel-Ziv parse, which follows one copy at a time and misses windows that run over
the end of one copy into the next.

To compare each block with every other, blocks send their distinct windows as sorted
64-bit fingerprints, dealt by ranges of fingerprints. Each range tells each block which of
its windows another document has earlier, one bit for each. A passage that is in a third of
all documents is thus one fingerprint for each block, and no text is moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.llm.columns import free_name, in_pieces, with_fields
from retail_lifecycle.llm.files import create, new_folder, open_file
from retail_lifecycle.llm.words import SPACES, Words, runs_of, words
from retail_lifecycle.operators.ranking import cut_lineage

#: Text in a block, in bytes; a longer document has one to itself.
BLOCK_BYTES = 8 << 20
#: Windows in a range of fingerprints, about.
RANGE_WINDOWS = 1_500_000


def _write_blocks(docs: DataFrame, text: str) -> DataFrame:
    """Documents as Arrow files on the shared file system: uri, windows (at most)."""
    folder = new_folder(docs.sparkSession, "text_blocks")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = count = 0

        def flush() -> pa.RecordBatch:
            stream, uri = create(folder, ".arrow")
            with stream, pa.ipc.new_file(stream, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
                for batch in held:
                    file.write_batch(batch)
            return pa.RecordBatch.from_pydict({"uri": [uri], "n_words": [count]})

        for batch in in_pieces(batches, text, BLOCK_BYTES // 4):
            bytes_here = pc.sum(pc.binary_length(batch.column(text))).as_py() or 0
            if held and size + bytes_here > BLOCK_BYTES:
                yield flush()
                held, size, count = [], 0, 0
            held.append(batch)
            size += bytes_here
            count += pc.sum(pc.count_substring_regex(batch.column(text), r"[^\x20\x09-\x0D]+")).as_py() or 0
        if held:
            yield flush()

    return cut_lineage(docs.mapInArrow(write, "uri string, n_words long"))


def _block(uri: str, doc_id: str) -> pa.RecordBatch:
    """A block's documents in the order of their ids; null ids come last."""
    with open_file(uri) as stream:
        table = pa.ipc.open_file(stream).read_all()
    order = pc.sort_indices(table.column(doc_id), null_placement="at_end")
    return table.take(order).combine_chunks().to_batches()[0]


def _windows(found: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a block: first word of each, in the order of their fingerprints; the distinct
    fingerprints; where each begins in that order; and its earliest window's first word."""
    hashes = runs_of(found.hash, n)
    inside = np.ones(len(hashes), bool)
    counts = found.counts
    for back in range(1, n):
        ends = found.first[1:] - back
        ends = ends[(counts >= back) & (ends < len(hashes))]
        inside[ends] = False
    at = np.flatnonzero(inside)
    order = np.argsort(hashes[at], kind="stable")
    at, hashes = at[order], hashes[at[order]]
    new = np.ones(len(at), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    begin = np.flatnonzero(new)
    return at, hashes[begin], begin, at[begin]


def _ranges(hashes: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` equal ranges of fingerprints begins in an ascending array, and its end."""
    edges = np.array([(k << 64) // count for k in range(count)], np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, all highest bytes first; alike bytes then lie together and compress."""
    return np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").reshape(-1).astype(np.uint64)


def _resolve(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """For each block's windows in a range: a bit for each that an earlier document of another block has."""
    parts = [_from_planes(x.as_py()) for x in table.column("hashes")]
    owners = [_from_planes(x.as_py()).view(np.int64) for x in table.column("docs")]
    uris = table.column("uri").to_pylist()
    order_of_part = sorted(range(len(uris)), key=uris.__getitem__)
    parts, owners, uris = ([x[i] for i in order_of_part] for x in (parts, owners, uris))
    hashes, docs = np.concatenate(parts), np.concatenate(owners)
    order = np.argsort(hashes, kind="stable")
    ordered, of = hashes[order], docs[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(order)))
    least = np.repeat(np.minimum.reduceat(of, begin), count) if len(begin) else of
    # Equal ids in several blocks: the first block has the earliest.
    tied = np.cumsum(of == least)
    before = np.repeat(tied[begin] - (of[begin] == least[begin]), count)
    earliest = (of == least) & (tied - before == 1)
    later = np.empty(len(order), bool)
    later[order] = ~earliest
    at, out = 0, []
    for uri, part in zip(uris, parts, strict=True):
        bits = later[at : at + len(part)]
        at += len(part)
        if bits.any():
            out.append({"uri": uri, "part": key[0].as_py(), "later": np.packbits(bits).tobytes()})
    return pa.Table.from_pylist(out, schema=pa.schema([("uri", pa.string()), ("part", pa.int32()), ("later", pa.binary())]))


def remove_repeats(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, list[str]]:
    """``docs`` without words that repeat, and the names of two columns more: n_words, n_removed.

    A word goes if any window of ``window`` words that covers it also starts earlier: in a
    document with a smaller id, or before in the same one. All windows are judged on the
    input. Words are split at ASCII white space and compared as they are. White space
    after removed words goes with them; other texts stay as they are.

    Null and short texts have no windows and stay. Of documents with equal ids one, any,
    counts as earlier; ids are integers, and null ones come last. New columns get other
    names where ``docs`` has theirs. Windows are equal if their 64-bit fingerprints are.
    """
    names = [free_name(docs, x) for x in ("n_words", "n_removed")]
    schema = with_fields(docs, f"`{names[0]}` long, `{names[1]}` long")
    blocks = _write_blocks(docs, text)
    size = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    tasks, parts = max(1, size[0]), max(1, -(-size[1] // RANGE_WINDOWS))
    last = np.iinfo(np.int64).max

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (u for batch in batches for u in batch.column("uri").to_pylist()):
            block = _block(uri, doc_id)
            found = words(block.column(text))
            _, hashes, _, earliest = _windows(found, window)
            ids = pc.fill_null(block.column(doc_id).cast(pa.int64()), last).to_numpy(zero_copy_only=False)
            owner = ids[np.searchsorted(found.first, earliest, "right") - 1]
            edges = _ranges(hashes, parts)
            for part in np.flatnonzero(np.diff(edges)).tolist():
                some = slice(edges[part], edges[part + 1])
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "uri": [uri], "hashes": [_planes(hashes[some])], "docs": [_planes(owner[some])]})

    sent = blocks.select("uri").repartition(tasks).mapInArrow(index, "part int, uri string, hashes binary, docs binary")
    replies = sent.repartition(parts, "part").groupBy("part").applyInArrow(_resolve, "uri string, part int, later binary")
    # At most one bit for each window of the block.
    by_block = replies.groupBy("uri").agg(F.collect_list(F.struct("part", "later")).alias("later"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, replied in ((u, r) for batch in batches for u, r in zip(batch.column("uri").to_pylist(), batch.column("later").to_pylist(), strict=True)):
            block = _block(uri, doc_id)
            found = words(block.column(text))
            at, hashes, begin, _ = _windows(found, window)
            edges, again = _ranges(hashes, parts), np.ones(len(at), bool)
            again[begin] = False
            for reply in replied or ():
                some = begin[edges[reply["part"]] : edges[reply["part"] + 1]]
                again[some] = np.unpackbits(np.frombuffer(reply["later"], np.uint8), count=len(some)).astype(bool)
            change = np.zeros(len(found.hash) + 1, np.int32)
            starts = np.sort(at[again])
            change[starts] += 1
            np.subtract.at(change, starts + window, 1)
            gone = np.cumsum(change)[:-1] > 0
            yield from _without(block, text, found, gone, names)

    return blocks.select("uri").join(by_block, "uri", "left").repartition(tasks).mapInArrow(clean, schema), names


def _without(block: pa.RecordBatch, text: str, found: Words, gone: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.first])
    texts = block.column(text).to_pylist()
    for row in np.flatnonzero(removed).tolist():
        a, b = found.first[row], found.first[row + 1]
        keep, base, data = ~gone[a:b], found.start[a], texts[row].encode()
        lead = len(data) - len(data.lstrip(SPACES))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
        start = np.append(found.start[a:b] - base + lead, len(data))
        texts[row] = (data[:lead] + b"".join(data[start[i] : start[j]] for i, j in zip(edges[::2], edges[1::2], strict=True))).decode()
    columns = [pa.array(texts, pa.string()) if name == text else column for name, column in zip(block.schema.names, block.columns, strict=True)]
    out = pa.RecordBatch.from_arrays([*columns, pa.array(found.counts.astype(np.int64)), pa.array(removed.astype(np.int64))], names=[*block.schema.names, *names])
    for at in range(0, out.num_rows, 2000):
        yield out.slice(at, 2000)
