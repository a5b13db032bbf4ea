"""WARC archives with a two-level index of captures.

Writing: each task writes one archive of gzipped records.  Of pages with the
same payload the first (by id) is stored as a response, the others as revisits
that refer to it.  Only ids and digests meet to find the first; payloads are dealt
out by row, so one error page on a third of all URLs burdens no single task.

Index: captures are sorted by URL key, the URL with its host reversed
(``com,example)/path``), and packed into compressed blocks.  Each index part
ends with a sparse directory: the first key and the place of every block.

Reading: a lookup finds the part in a short list of first keys, the block in
the part's directory and the capture in the block, each by binary search.
Then it reads just the capture's bytes from its archive.

Archives and index parts are files in a folder that all executors share.  A
repeated task writes files of its own, and only files that finished tasks name
are ever read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import hot_key_join
from ..session import materialize
from .text_bytes import ready_workers, with_row_ids

BLOCK_ENTRIES = 1000
READ_BYTES = 64 << 20
_RESPONSE = "capture string, page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"


def url_key(url: str | None) -> str:
    """The sort key of a URL: reversed host, then path and query."""
    clean = quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")
    try:
        parts = urlsplit(clean)
        host = parts.hostname or ""
    except ValueError:
        return clean
    return ",".join(reversed(host.split("."))) + ")" + parts.path + ("?" + parts.query if parts.query else "")


def record_id(run: str, capture: str) -> str:
    """The id of a capture's record, unlike that of any other run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.UUID(run), capture)}>"


def record(
    own_id: str, page_id: str, url: str | None, payload: bytes, digest: str, refers_to: tuple[str, str] | None
) -> bytes:
    """One WARC record, gzipped: a response with its payload or a revisit
    with the headers alone, which still tell the payload's length.
    ``refers_to`` has the record id and the page of the response."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {own_id}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Page-ID: {page_id}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {refers_to[0]}", f"Refers-To-Page-ID: {refers_to[1]}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, HTTP headers and payload of a gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = lambda text: dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _open(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_from: int = 0
) -> DataFrame:
    """Write one record per row of ``pages`` below ``folder``; returns the
    captures: ``key``, ``capture`` (unique), ``file``, ``place``, ``length``.

    Payloads of at least ``revisit_from`` bytes are stored once.  A null html
    is an empty payload; pages without an id come last among equal ones.
    """
    ready_workers(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = with_row_ids(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html")))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    known = materialize(rows.select("_row", "id", "digest", F.octet_length("html").alias("size"), F.xxhash64("digest").alias("short")))
    first = known.groupBy("digest", F.col("short").alias("first_short")).agg(
        F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    first = first.where("n > 1").select(F.col("digest").alias("first_digest"), "first_short", "first")
    again = hot_key_join(known.where(F.col("size") >= revisit_from), first, "short", "first_short")
    again = again.where("digest = first_digest and _row != first._row").select(
        "_row", F.col("first._row").alias("first_row"), F.coalesce(F.col("first.id").cast("string"), F.lit("")).alias("first_id")
    )
    joined = rows.join(again, "_row", "left").select("id", "url", "html", "_row", "digest", "first_row", "first_id")
    run = str(uuid.uuid4())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open(folder)
        store.create_dir(top, recursive=True)
        name, out, place = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{top}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                page = "" if row["id"] is None else str(row["id"])
                refers = None if row["first_row"] is None else (record_id(run, str(row["first_row"])), row["first_id"])
                data = record(record_id(run, str(row["_row"])), page, row["url"], row["html"].encode(), digest, refers)
                out.write(data)
                found.append({"key": url_key(row["url"]), "capture": str(row["_row"]), "file": name, "place": place, "length": len(data)})
                place += len(data)
            if found:
                yield pa.RecordBatch.from_pylist(found)
        if out:
            out.close()

    return materialize(joined.mapInArrow(write, "key string, capture string, file string, place bigint, length bigint"))


def build_index(captures: DataFrame, folder: str, block_entries: int = BLOCK_ENTRIES) -> list[tuple]:
    """Write the sorted index of ``captures`` below ``folder``.  Returns the
    parts, one for each partition of the sort: first key and capture, file,
    and the place and length of its directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open(folder)
        name, out, place, directory, held = f"{uuid.uuid4().hex}.index", None, 0, [], []

        def flush() -> None:
            nonlocal place, held
            data = gzip.compress(json.dumps(held).encode(), 4, mtime=0)
            out.write(data)
            directory.append([*held[0][:2], place, len(data)])
            place, held = place + len(data), []

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "capture", "file", "place", "length")), strict=True):
                out = out or store.open_output_stream(f"{top}/{name}", compression=None)
                held.append(row)
                if len(held) == block_entries:
                    flush()
        if out:
            if held:
                flush()
            data = gzip.compress(json.dumps(directory).encode(), 4, mtime=0)
            out.write(data)
            out.close()
            yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "capture": directory[0][1], "file": name, "place": place, "length": len(data)}])

    ordered = captures.repartitionByRange("key", "capture").sortWithinPartitions("key", "capture")
    parts = materialize(ordered.mapInArrow(write, "key string, capture string, file string, place bigint, length bigint"))
    return sorted(tuple(r) for r in parts.collect())


class Index:
    """Lookups in the index and archives of one folder."""

    def __init__(self, folder: str, parts: list[tuple]):
        self.store, self.top = _open(folder)
        self.parts = parts
        self.list = lru_cache(maxsize=8)(self._list)
        self.file = lru_cache(maxsize=16)(lambda name: self.store.open_input_file(f"{self.top}/{name}"))

    def _read(self, name: str, place: int, length: int) -> bytes:
        return self.file(name).read_at(length, place)

    def _list(self, name: str, place: int, length: int) -> list[tuple]:
        return [tuple(x) for x in json.loads(gzip.decompress(self._read(name, place, length)))]

    def find(self, key: str, capture: str) -> bytes | None:
        """The record of a capture, or None."""
        last = lambda rows: rows[at - 1] if (at := bisect_right(rows, (key, capture), key=lambda r: r[:2])) else None
        part = last(self.parts)
        block = part and last(self.list(*part[2:]))
        entry = block and last(self.list(part[2], *block[2:]))
        return self._read(*entry[2:]) if entry and entry[:2] == (key, capture) else None


def read_captures(wanted: DataFrame, folder: str, parts: list[tuple]) -> DataFrame:
    """Look up each ``key`` and ``capture`` of ``wanted`` and read its record
    back: id, length and digest of the payload, and what kind of record it is.
    The digest of a stored payload is computed again from its bytes.
    ``wanted`` is sorted by key first, so neighbours share blocks, and dealt to as
    many tasks as the bytes of its records need."""
    size = (wanted.agg(F.sum("length")).first()[0] or 0) if "length" in wanted.columns else 0
    parts_to_read = max(int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // READ_BYTES))
    shared = wanted.sparkSession.sparkContext.broadcast(parts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(folder, shared.value)
        for batch in batches:
            found = []
            for key, capture in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = index.find(key, capture)
                if data is None:
                    continue
                warc, http, payload = parsed(data)
                kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response":
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                refers = warc.get("Refers-To-Page-ID")
                found.append((capture, warc["Page-ID"] or None, int(http["Content-Length"]), digest, kind, refers or None))
            names = [c.split()[0] for c in _RESPONSE.split(", ")]
            kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], names=names)

    ordered = wanted.select("key", "capture").repartitionByRange(parts_to_read, "key", "capture").sortWithinPartitions("key", "capture")
    return ordered.mapInArrow(read, _RESPONSE)
