"""WARC archives with a two-level capture index.

Each record is a gzip member of its own, so one range of bytes holds one record. The
index sorts captures by reversed-host URL keys. Its lower level are compressed blocks of
a few thousand captures; the upper one is a sparse directory with each block's first
key, at the end of each index file. A lookup finds the index file and the block by
binary search, and then reads two ranges: the block, and the record.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import itertools
import json
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lifecycle.llm.files import create, new_folder, open_file
from retail_lifecycle.operators.ranking import cut_lineage

#: Captures in an index block.
BLOCK_CAPTURES = 3000
_ENTRY = "url_key string, page_id long, file string, offset long, length long"
_RECORD = "url string, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that a site's pages sort together: ``org,example)/path?query``.

    Scheme, default port, user and fragment don't count. What can't be split is its own key.
    """
    url = url or ""
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or ""), parts.port
    except ValueError:
        return url
    if not host:
        return url
    port_text = f":{port}" if port and port != {"http": 80, "https": 443}.get(parts.scheme) else ""
    return f"{','.join(reversed(host.split('.')))}{port_text}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = "" if page_id is None else page_id
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:x-page:{name}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(member: bytes) -> dict:
    """A record's fields; those of a revisit describe the full payload, which it doesn't hold."""
    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda x: int(m[1]) if (m := re.search(r"x-page:(-?\d+)", x or "")) else None
    kind = fields["WARC-Type"]
    return {
        "url": fields["WARC-Target-URI"], "page_id": number(fields["WARC-Record-ID"]), "record_type": kind, "refers_to": number(fields.get("WARC-Refers-To")),
        "payload_bytes": len(payload) if kind == "response" else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": _digest(payload) if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if kind == "response" else None}


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass(frozen=True)
class CaptureIndex:
    """The index files of a set of archives: a row for each file with its first key and directory place."""

    files: DataFrame

    def captures(self) -> DataFrame:
        """Every capture, from all blocks: url_key, page_id, file, offset, length."""

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for uri in batch.column("uri").to_pylist():
                    with open_file(uri) as stream:
                        for block in _directory(stream):
                            yield pa.RecordBatch.from_pylist(_block(stream, block), schema=_ENTRY_TYPE)

        return self.files.select("uri").repartition(max(1, self.files.count())).mapInArrow(read, _ENTRY)

    def lookup(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """Captures of each distinct URL in ``urls`` (null counts as empty), found by binary search."""
        # One row for each index file, thus bounded by the number of tasks that wrote it.
        files = [tuple(r) for r in self.files.orderBy("first_key", "uri").select("first_key", "uri").collect()]

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for value in batch.column("url").to_pylist():
                    yield from _search(files, url_key(value))

        return urls.select(F.coalesce(F.col(url), F.lit("")).alias("url")).distinct().mapInArrow(find, _ENTRY)


_ENTRY_TYPE = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORD_TYPE = pa.schema([("url", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _directory(stream) -> list[list]:
    """An index file's blocks: [first key, offset, length]."""
    end = stream.size()
    at, length = struct.unpack("<QQ", stream.read_at(16, end - 16))
    return json.loads(zlib.decompress(stream.read_at(length, at)))


def _block(stream, block: list) -> list[dict]:
    return [json.loads(line) for line in zlib.decompress(stream.read_at(block[2], block[1])).splitlines()]


def _search(files: list[tuple[str, str]], key: str) -> Iterator[pa.RecordBatch]:
    # A key's captures may have begun in the file or block before the first that starts with it.
    for first, uri in files[max(0, bisect.bisect_left(files, (key,)) - 1) :]:
        if first > key:
            return
        with open_file(uri) as stream:
            blocks = _directory(stream)
            for block in blocks[max(0, bisect.bisect_left(blocks, key, key=lambda b: b[0]) - 1) :]:
                if block[0] > key:
                    return
                found = [x for x in _block(stream, block) if x["url_key"] == key]
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=_ENTRY_TYPE)


def write_archives(pages: DataFrame, date: str, page_id: str = "page_id", url: str = "url", payload: str = "html", revisit_from: int = 0, folder: str | None = None) -> CaptureIndex:
    """Write a record for each page and index them.

    Of pages with equal payloads of at least ``revisit_from`` bytes, those with the
    smallest id are responses and the others revisit them; a null id is larger than any.
    A null payload is empty. Rows that repeat an id have a record each. ``date`` is the
    capture time of all, in WARC's form (``2024-01-31T00:00:00Z``).
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    plain = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), body.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = plain.where(F.length("payload") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages")
    known = plain.join(first, "digest", "left").withColumn("refers_to", F.expr("CASE WHEN first_id <> coalesce(page_id, first_id - 1) THEN first_id END"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        start = next(batches, None)
        if start is None:
            return
        stream, uri = create(f"{folder}/archive", ".warc.gz")
        at = 0
        with stream:
            info = f"format: WARC File Format 1.1\r\nisPartOf: {folder.rpartition('/')[2]}\r\n".encode()
            at += stream.write(gzip.compress(f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x-file:{uri.rpartition('/')[2]}>\r\nWARC-Date: {date}\r\nContent-Type: application/warc-fields\r\nContent-Length: {len(info)}\r\n\r\n".encode() + info + b"\r\n\r\n", mtime=0))
            for batch in itertools.chain([start], batches):
                rows = []
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                    page, link, content, refers = (x.as_py() for x in row)
                    record = _record(page, link, content, _digest(content), refers, date)
                    stream.write(record)
                    rows.append({"url_key": url_key(link), "page_id": page, "file": uri, "offset": at, "length": len(record)})
                    at += len(record)
                yield pa.RecordBatch.from_pylist(rows, schema=_ENTRY_TYPE)

    # Frozen, so that the index names only files of tasks that ended.
    entries = cut_lineage(known.select("page_id", "url", "payload", "refers_to").mapInArrow(write, _ENTRY))
    return index_captures(entries, f"{folder}/index")


def index_captures(entries: DataFrame, folder: str) -> CaptureIndex:
    """Sort captures into index files of compressed blocks, each file with its directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        start = next(rows, None)
        if start is None:
            return
        stream, uri = create(folder, ".idx")
        blocks, at, total = [], 0, 0
        with stream:
            for block in itertools.batched(itertools.chain([start], rows), BLOCK_CAPTURES):
                data = zlib.compress("\n".join(json.dumps(x) for x in block).encode())
                stream.write(data)
                blocks.append([block[0]["url_key"], at, len(data)])
                at, total = at + len(data), total + len(block)
            directory = zlib.compress(json.dumps(blocks).encode())
            stream.write(directory + struct.pack("<QQ", at, len(directory)))
        yield pa.RecordBatch.from_pydict({"uri": [uri], "first_key": [start["url_key"]], "captures": [total]})

    ordered = entries.repartitionByRange("url_key", "file", "offset").sortWithinPartitions("url_key", "file", "offset")
    return CaptureIndex(cut_lineage(ordered.mapInArrow(write, "uri string, first_key string, captures long")))


def read_records(captures: DataFrame) -> DataFrame:
    """The records of captures, each read by its range: url, page_id, record_type, refers_to, payload_bytes, payload_digest, payload.

    Digest and size of a response are those of the payload as read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, stream = None, None
        for batch in batches:
            out, held = [], 0
            for row in batch.to_pylist():
                if row["file"] != uri:
                    uri, stream = row["file"], open_file(row["file"])
                out.append(parse_record(stream.read_at(row["length"], row["offset"])))
                held += out[-1]["payload_bytes"]
                if held > 16 << 20:
                    yield pa.RecordBatch.from_pylist(out, schema=_RECORD_TYPE)
                    out, held = [], 0
            yield pa.RecordBatch.from_pylist(out, schema=_RECORD_TYPE)

    ordered = captures.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, _RECORD)
