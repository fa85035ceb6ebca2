"""Reading ``.xlsx`` workbooks into sheet rows, on the executors.

Spark has no spreadsheet source, so workbook files are read with the
``binaryFile`` source and each file is parsed inside ``mapInPandas``: the
workbook is a zip of XML parts, read with the standard library's ``zipfile``
and streaming ``iterparse``. The output has the layout the loader starts from,
one row per sheet row: (file_name, sheet_name, row_no, cells), with cell texts
as stored (numbers and date serials as their digits, shared and inline strings
resolved) and NULL for empty cells.

A workbook cannot be split, so parallelism comes from many files; rows leave
each task in batches rather than as one frame per workbook. Date cells are day
numbers as stored. Workbooks count them from 1900 or from 1904, so every row
also says how many days its workbook's numbers are behind (``day_offset``). A
workbook that can't be read gives no rows, only one that says why.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("sheet_name", T.StringType(), False),
    T.StructField("row_no", T.IntegerType(), False),
    T.StructField("cells", T.ArrayType(T.StringType()), False),
])

PARSED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("day_offset", T.IntegerType()),
    T.StructField("unreadable", T.StringType()),
])

# Days from the first day of the 1900 date system to that of the 1904 system.
DAYS_TO_1904 = 1462

# What reading a damaged, encrypted or incomplete workbook can raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, IndexError, ValueError,
              AttributeError, EOFError, OSError, RuntimeError, NotImplementedError)

# Namespaces of the relationship ids in a workbook's sheet list: those of its usual and its strict
# form. Elements have other names in each form too, and are matched without their namespace.
REL_NS = ("http://schemas.openxmlformats.org/officeDocument/2006/relationships",
          "http://purl.oclc.org/ooxml/officeDocument/relationships")

BATCH_ROWS = 10_000

# The parser runs in Python workers that may not have this package installed
# (for example a notebook session): ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _is(element, name: str) -> bool:
    return element.tag.rpartition("}")[2] == name


def _text_of(element) -> str:
    """Text of a string item: plain, or in formatted runs; reading aids beside it don't count."""
    texts = element.findall("{*}t") + element.findall("{*}r/{*}t")
    return "".join(t.text or "" for t in texts)


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    with book.open("xl/sharedStrings.xml") as part:
        for _, el in ElementTree.iterparse(part):
            if _is(el, "si"):
                out.append(_text_of(el))
                el.clear()
    return out


def _sheets(book: zipfile.ZipFile) -> tuple[int, list[tuple[str, str]]]:
    """The workbook's day offset, and (sheet name, part path) in workbook order."""
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("{*}Relationship")}
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    out = []
    for sheet in workbook.findall("{*}sheets/{*}sheet"):
        target = targets[next(filter(None, (sheet.get(f"{{{ns}}}id") for ns in REL_NS)), None)]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    if not out:
        raise ValueError("no sheets")
    settings = workbook.find("{*}workbookPr")
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    return DAYS_TO_1904 if from_1904 else 0, out


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return _text_of(inline) if inline is not None else None
    value = cell.find("{*}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    if kind == "d":
        # An ISO 8601 date: '2021-01-02T07:51:00.000' or '2021-01-02'.
        day, _, time = value.text.strip().removesuffix("Z").partition("T")
        return f"{day} {time.split('.')[0] or '00:00:00'}"
    return value.text


def workbook_rows(name: str, content: bytes) -> Iterator[tuple[str, str, int, list, int, None]]:
    """Yield one tuple in the layout of ``PARSED_SCHEMA`` for every non-empty row of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        day_offset, sheets = _sheets(book)
        for sheet_name, path in sheets:
            width_hint = row_no = 0
            with book.open(path) as part:
                for _, el in ElementTree.iterparse(part):
                    if _is(el, "dimension"):
                        last = (el.get("ref") or "").split(":")[-1]
                        match = _CELL_REF.match(last)
                        width_hint = _column_index(match.group(1)) + 1 if match else 0
                        continue
                    if not _is(el, "row"):
                        continue
                    cells: dict[int, str | None] = {}
                    next_col = 0
                    for cell in el.findall("{*}c"):
                        ref = cell.get("r")
                        col = _column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
                        cells[col] = _cell_value(cell, shared)
                        next_col = col + 1
                    # The number is optional: a row without one follows the row before it.
                    row_no = int(el.get("r") or row_no + 1)
                    el.clear()
                    if all(v is None for v in cells.values()):
                        continue
                    # Rows span the sheet's used range, as a spreadsheet reader returns them.
                    width = max(max(cells) + 1, width_hint)
                    yield name, sheet_name, row_no, [cells.get(i) for i in range(width)], day_offset, None


def _frames(name: str, content: bytes) -> list[pd.DataFrame]:
    """A workbook's rows in frames of bounded length, or one row that says why it can't be read."""
    rows = workbook_rows(name, content)
    frames = []
    try:
        while part := list(itertools.islice(rows, BATCH_ROWS)):
            frames.append(pd.DataFrame(part, columns=PARSED_SCHEMA.names))
    except UNREADABLE as err:
        reason = f"{type(err).__name__}: {err}"
        return [pd.DataFrame([(name, None, None, None, None, reason)], columns=PARSED_SCHEMA.names)]
    return frames


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"], strict=True):
            yield from _frames(name, content)


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Sheet rows of workbooks given as (file_name, content), parsed on the executors.

    Columns: those of sheet rows; ``day_offset``, the days to add to the workbook's day
    numbers; and ``unreadable``. A workbook that can't be read to its end gives a single
    row, with only ``file_name`` and the reason in ``unreadable``.
    """
    return files.select("file_name", "content").mapInPandas(_parse, PARSED_SCHEMA)


def workbook_files(spark: SparkSession, folder: str, file_glob: str = "*.xlsx",
                   relative_names: bool = True) -> DataFrame:
    """The workbooks under ``folder`` as (file_name, content).

    With ``relative_names`` the file name is the path below ``folder`` (for
    example ``store000/legacy/till_2021_01.xlsx``), which stays the same
    wherever the landing folder is mounted.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", "true").load(folder))
    name = F.col("path")
    if relative_names:
        root = re.escape(folder.rstrip("/").split(":", 1)[-1].lstrip("/"))
        name = F.regexp_extract(name, f"{root}/(.*)$", 1)
    return files.select(name.alias("file_name"), "content")


def readable_rows(parsed: DataFrame) -> DataFrame:
    """The sheet rows among parsed workbook rows."""
    return parsed.where(F.col("unreadable").isNull()).select(*SHEET_ROWS_SCHEMA.names, "day_offset")


def read_workbooks(spark: SparkSession, folder: str, file_glob: str = "*.xlsx",
                   relative_names: bool = True) -> DataFrame:
    """Every row of every sheet of the readable workbooks under ``folder``."""
    parsed = parse_workbooks(workbook_files(spark, folder, file_glob, relative_names))
    return readable_rows(parsed).drop("day_offset")
