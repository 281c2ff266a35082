"""Web archives: a writer that stores repeated payloads once, and a reader
that splits large files.

Each record is a gzip member of its own, so a task can start anywhere in a
file: it looks for gzip's first bytes, accepts a place only if what follows
unpacks to a record header, and owns the records that start in its range.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.llm.files import file_splits, open_store
from enginesense.llm.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
# Bytes given to the unpacker at a time.
STEP = 16 << 10
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"


def _record(page: dict, date: str) -> bytes:
    """A response with its payload, or a revisit that names the response."""
    head = {"WARC-Type": "response" if page["refers_to"] is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
            "WARC-Target-URI": "%0A".join("".join((page["url"] or "").split("\r")).split("\n")),
            "WARC-Payload-Digest": f"sha1:{page['payload_digest']}"}
    http, body = _HTTP + f"Content-Length: {page['payload_bytes']}\r\n\r\n", page["payload"]
    if page["refers_to"] is not None:
        body = b""
        head |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http.encode() + body
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, date: str, level: int) -> Callable[[Batches], Batches]:
    def write(batches: Batches) -> Batches:
        path, length, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None and batch.num_rows:
                store, inside = open_store(path)
                store.create_dir(inside.rpartition("/")[0])
                out = store.open_output_stream(inside, compression=None)
            for page in batch.to_pylist():
                pack = zlib.compressobj(level, wbits=31)
                member = pack.compress(_record(page, date)) + pack.flush()
                length += out.write(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "length": [length]})
    return write


def write_archives(pages: DataFrame, folder: str, scratch: Scratch, *, least_bytes: int = 1000,
                   date: str = "2025-01-01T00:00:00Z", level: int = 1) -> DataFrame:
    """Write each page as a record and return the files' ``path`` and ``length``.

    Takes ``page_id``, ``url`` and ``html``. Of pages with equal payloads of at
    least ``least_bytes`` bytes, the one with the largest id is stored as a
    response and the others as revisits of it. A NULL html is an empty
    payload, a NULL url is left out, and other columns are not read. A task
    that fails may leave a file behind; the returned table doesn't name it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").alias("payload_bytes"))
    repeated = scratch.save(known.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                            .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    return scratch.save(known.join(repeated, "payload_digest", "left").withColumn("refers_to", refers)
                        .drop("first").mapInArrow(_writer(folder, date, level), "path string, length long"))


class _Archive:
    """Reads a file piecewise, keeping one stretch of it in memory."""

    def __init__(self, path: str, start: int, end: int):
        store, inside = open_store(path)
        self.file = store.open_input_file(inside)
        self.size = self.file.size()
        self.start, self.data = start, self.file.read_at(min(end, self.size) - start, start)

    def piece(self, at: int) -> bytes:
        """Up to ``STEP`` bytes from a place on."""
        if at + STEP > self.start + len(self.data) and self.start + len(self.data) < self.size:
            self.data = self.data[at - self.start:] + self.file.read_at(4 * STEP, self.start + len(self.data))
            self.start = at
        return self.data[at - self.start:at - self.start + STEP]

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The record whose gzip member starts at a place, and where it ends."""
        unpack, out = zlib.decompressobj(wbits=31), []
        try:
            while not unpack.eof:
                piece = self.piece(at)
                if not piece:
                    return None
                out.append(unpack.decompress(piece))
                at += len(piece)
                if len(out) == 1 and not out[0].startswith(VERSION):
                    return None
        except zlib.error:
            return None
        return b"".join(out), at - len(unpack.unused_data)

    def next_magic(self, at: int, end: int) -> int | None:
        """The next place before ``end`` that could start a gzip member."""
        while at < end:
            piece = self.piece(at)
            found = piece.find(GZIP)
            if found >= 0:
                return at + found if at + found < end else None
            at += max(len(piece) - len(GZIP) + 1, 1)
        return None


def _reader(batches: Batches) -> Batches:
    for batch in batches:
        for split in batch.to_pylist():
            archive, at, end = _Archive(split["path"], split["start"], split["end"]), split["start"], split["end"]
            rows, size = [], 0
            while (at := archive.next_magic(at, end)) is not None:
                found = archive.member(at)
                if found is None:
                    at += 1
                    continue
                rows.append(_parsed(found[0]) | {"path": split["path"], "offset": at})
                at, size = found[1], size + len(found[0])
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, size = [], 0
            archive.file.close()
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


_SCHEMA = pa.schema({"path": pa.string(), "offset": pa.int64(), "record_type": pa.string(),
                     "record_id": pa.string(), "url": pa.string(), "refers_to": pa.string(),
                     "digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()})


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:] if ": " in line)
    response = fields["WARC-Type"] == "response"
    return {"record_type": fields["WARC-Type"], "record_id": fields.get("WARC-Record-ID"),
            "url": fields.get("WARC-Target-URI"), "refers_to": fields.get("WARC-Refers-To"),
            "digest": fields.get("WARC-Payload-Digest"), "payload": payload if response else None,
            "payload_bytes": len(payload) if response else int(stated.get("Content-Length", 0))}


def read_archives(files: DataFrame, *, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the records of gzipped archives, in splits of ``split_bytes``.

    ``files`` has ``path`` and ``length``. Returns a row per record: ``path``,
    ``offset``, ``record_type``, ``record_id``, ``url``, ``refers_to``,
    ``digest``, ``payload_bytes`` and ``payload``. A revisit has no payload and
    states the size of the one it stands for. Damaged members are skipped, and
    reading goes on at the next sound one; empty files give nothing.
    """
    return file_splits(files, split_bytes).mapInArrow(
        _reader, "path string, offset long, record_type string, record_id string, url string, "
                 "refers_to string, digest string, payload_bytes long, payload binary")
