"""Small helpers for operators that pass rows through Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retail_lifecycle.llm.words import text_buffer


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def with_fields(df: DataFrame, ddl: str) -> T.StructType:
    """The schema of ``df`` with the fields of a DDL string after its own."""
    return T.StructType([*(T.StructField(f.name, f.dataType, True) for f in df.schema), *T.StructType.fromDDL(ddl)])


def give_back_memory() -> None:
    """Return freed memory to the system, which allocators keep for a worker's next task otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def in_pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``size`` bytes of text, or one longer text.

    Freed memory goes back after each piece, so that what earlier tasks of the worker or earlier
    pieces took at their peak doesn't add up with what the next one needs.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, rows = text_buffer(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(rows, rows[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            give_back_memory()
            at = to


def list_column(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list array whose rows take ``counts`` values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def appended(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with more columns."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])
