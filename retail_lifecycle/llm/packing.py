"""Best-fit packing of tokenised documents into sequences of a fixed length.

Pieces are dealt to groups, and each group packs its own by best-fit decreasing. A
lower bound from dual-feasible functions tells how many sequences its pieces need at
least. A group that meets its bound is certified and done. The others open their
emptiest sequences again: those pieces meet pieces of other groups and are packed anew,
until every group is certified or none is left to exchange with.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.llm.columns import free_name, in_pieces
from retail_lifecycle.llm.tokens import SharedTokenizer
from retail_lifecycle.operators.ranking import cut_lineage

#: Pieces in a group, about. Python packs so many in a second or so.
GROUP_PIECES = 100_000
#: Groups whose open sequences meet in one group of the next round.
MERGED = 8


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, doc_id: str = "doc_id", text: str = "text", ids: bool = True) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids; only longer ones are cut.

    Columns: doc_id, piece (from 0), start, length, ids_crc32, and with ``ids`` the ids
    themselves (uint32, little-endian). ``end_id`` follows each document; a null text is
    empty, so its one piece is that id. Repeated documents have pieces of their own.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            found = shared.encoder().encode(batch.column("text"))
            out: list[tuple] = []
            for name, a, b in zip(batch.column("doc_id").to_pylist(), found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
                whole = np.append(found.ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, at in enumerate(range(0, len(whole), capacity)):
                    raw = whole[at : at + capacity].tobytes()
                    out.append((name, piece, at, len(raw) // 4, zlib.crc32(raw), raw))
            columns = dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "ids"), map(list, zip(*out, strict=True)), strict=True))
            if not ids:
                del columns["ids"]
            types = {"doc_id": batch.column("doc_id").type, "piece": pa.int32(), "ids": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()], names=list(columns))

    kind = docs.schema[doc_id].dataType.simpleString()
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * ids)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    For each threshold k up to half the capacity, the dual-feasible function counts
    lengths above ``capacity - k`` as whole sequences, drops those below k and leaves the
    rest; no sequence then holds more than its capacity.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(capacity // 2 + 1)
    large = pieces[-1] - pieces[capacity - k]
    middle = tokens[capacity - k] - np.where(k > 0, tokens[k - 1], 0)
    return int((large + -(-middle // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int, order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing, or in another order: each piece's sequence and offset, and the room left in each sequence."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room for exactly r more
    left: list[int] = []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in (np.argsort(-lengths, kind="stable") if order is None else order).tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_at[room].pop()
            if not open_at[room]:
                rooms ^= 1 << room
        else:
            at, room = len(left), capacity
            left.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        left[at] = room = room - length
        if room:
            open_at[room].append(at)
            rooms |= 1 << room
    return sequence, offset, np.array(left, np.int64)


def repack(lengths: np.ndarray, capacity: int, sequence: np.ndarray, offset: np.ndarray, left: np.ndarray,
           rounds: int = 30, taken: int = 300) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A packing with fewer sequences where exchanges find one, until it meets the lower bound.

    Each round takes the emptiest sequences and as many others at random, and packs their
    pieces anew, roughly by falling length. What needs more sequences is undone.
    """
    rng, least = np.random.default_rng(len(lengths)), least_sequences(lengths, capacity)
    for _ in range(rounds):
        if len(left) <= least:
            break
        some = np.unique(np.concatenate([np.argsort(-left, kind="stable")[:taken], rng.integers(0, len(left), taken)]))
        own = np.flatnonzero(np.isin(sequence, some))
        at, place, room = best_fit(lengths[own], capacity, np.argsort(-lengths[own] * rng.uniform(0.8, 1, len(own)), kind="stable"))
        if len(room) <= len(some):
            sequence, offset = sequence.copy(), offset.copy()
            # Its sequences take the numbers of those taken apart, and the last ones move up.
            number = np.arange(len(left))
            number[np.setdiff1d(number, some)] = np.arange(len(left) - len(some))
            sequence = number[sequence]
            sequence[own], offset[own] = len(left) - len(some) + at, place
            left = np.concatenate([np.delete(left, some), room])
    return sequence, offset, left


def _placer(capacity: int, length: str, most: int, level: int, last: bool, group: str, settled: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs a group until the bound certifies it.

    What a group can't certify goes on with others: its emptiest sequences stay open, ``most``
    pieces in all. The last group has no others and exchanges pieces among its own sequences.
    """

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame[length].to_numpy(np.int64)
        sequence, offset, left = best_fit(lengths, capacity)
        if last:
            sequence, offset, left = repack(lengths, capacity, sequence, offset, left)
        reopened = np.zeros(len(left), bool)
        if not last and len(left) > least_sequences(lengths, capacity):
            emptiest = np.argsort(-left, kind="stable")
            taken = np.cumsum(np.bincount(sequence, minlength=len(left))[emptiest])
            reopened[emptiest[(taken <= most) & (left[emptiest] > 0)]] = True
        number = int(frame[group].iloc[0])
        return frame.assign(**{"sequence_id": (level << 58) + (number << 32) + sequence, "offset": offset, group: number // MERGED, settled: ~reopened[sequence]})

    return place


def pack(pieces: DataFrame, capacity: int = 4096, length: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset: a place for each in as few sequences as found.

    Lengths lie between 1 and ``capacity``. Offsets in a sequence run from 0 without
    gaps. Keep large columns out and join them later. Repeated rows get places of their
    own. An empty table stays empty. The columns sequence_id and offset of the input, if
    any, are replaced.
    """
    rest = pieces.drop("sequence_id", "offset")
    group, settled = free_name(rest, "group"), free_name(rest, "settled")
    # Frozen with a number for each row, so that a task that runs again deals alike.
    rest = cut_lineage(rest.withColumn(group, F.monotonically_increasing_id()))
    groups = max(1, -(-rest.count() // group_pieces))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema) + f", sequence_id long, offset long, `{settled}` boolean"
    done, level = [], 0
    now = rest.withColumn(group, F.pmod(F.xxhash64(group), F.lit(groups)))
    while True:
        last = groups == 1
        placed = cut_lineage(now.groupBy(group).applyInPandas(_placer(capacity, length, group_pieces // MERGED, level, last, group, settled), schema))
        done.append(placed.where(F.col(settled)))
        now = placed.where(~F.col(settled)).drop("sequence_id", "offset", settled)
        if last or now.isEmpty():
            break
        groups, level = -(-groups // MERGED), level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop(group, settled)
