"""WARC archives: written by many tasks at once, read back record by record.

Every record is a gzip member of its own.  A payload that occurs again is
stored once, as the response with the smallest id; the others revisit it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.storage import run_folder

# Payloads below this many bytes are always stored.
MIN_SHARED_BYTES = 100
_READ = 1 << 16
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One gzip member: WARC headers, HTTP headers, and the payload unless it is a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c for c in url or "" if c >= " ")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{_text(page_id)}>",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {target}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _text(page_id: int | None) -> str:
    return "" if page_id is None else str(page_id)


class _Members:
    """Bytes of one gzip member after another, inflated as they are asked for."""

    def __init__(self, source: BinaryIO):
        self.source, self.rest, self.ready = source, b"", bytearray()
        self.inflate = zlib.decompressobj(31)

    def next_member(self) -> bool:
        self.inflate, self.ready = zlib.decompressobj(31), bytearray()
        self.rest = self.rest or self.source.read(_READ)
        return bool(self.rest)

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        data = self.rest or self.source.read(_READ)
        if not data:
            raise ValueError("the archive ends inside a record")
        self.ready += self.inflate.decompress(data, _READ)
        self.rest = self.inflate.unconsumed_tail or self.inflate.unused_data
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.ready.find(mark)) < 0:
            if not self._more():
                raise ValueError("a record's headers do not end")
        return self.take(at + len(mark))[:at]

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self._more():
                raise ValueError("a record is shorter than its Content-Length")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def end(self) -> None:
        """Read what closes the record; nothing may follow it in its member."""
        closed = self.take(4) == b"\r\n\r\n"
        while closed and not self.ready and self._more():  # a source may give a few bytes at a time
            pass
        if not closed or self.ready:
            raise ValueError("a record is longer than its Content-Length")


def _headers(block: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in block.decode().split("\r\n")[1:])}


def read_records(source: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order; raises ValueError if one is damaged.

    Holds one record at a time.  A response's payload is checked against its
    digest; a revisit has no payload, but the length and digest of the one it
    refers to.
    """
    members = _Members(source)
    while members.next_member():
        head = _headers(members.until(b"\r\n\r\n"))
        block = members.take(int(head["content-length"]))
        members.end()
        http, _, payload = block.partition(b"\r\n\r\n")
        size, revisit = int(_headers(http)["content-length"]), head["warc-type"] == "revisit"
        digest = head["warc-payload-digest"].removeprefix("sha256:")
        if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"the payload of {head['warc-record-id']} does not match its digest")
        ids = [head.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("warc-record-id", "warc-refers-to")]
        yield {"page_id": int(ids[0]) if ids[0] else None, "url": head.get("warc-target-uri"),
               "record_type": head["warc-type"], "refers_to": int(ids[1]) if ids[1] else None,
               "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per page below ``folder`` and return the archives' paths.

    ``folder`` is a URI that every machine can reach.  Null html is an empty
    payload.  A page with a null id is always stored whole.  Rows that repeat
    the id of a response are responses too.  A task that runs again writes a
    new archive; only those of the attempts that count are returned.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    rows = rows.join(shared, "digest", "left").withColumn("revisit", F.coalesce(F.expr("page_id > first"), F.lit(False)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        out, name = None, f"{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(row["page_id"], row["url"], row["payload"], row["digest"], row["first"], row["revisit"]))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    return rows.select("page_id", "url", "payload", "digest", "first", "revisit").mapInArrow(write, "archive string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the named archives below ``folder``; see :func:`read_records`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{root}/{name}", compression=None) as source:
                    rows, size = [], 0
                    for row in read_records(source):
                        rows.append(row)
                        size += row["payload_bytes"]
                        if size > 4_000_000 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, types)

    return archives.mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages`` in the shared folder, read them back and list the records."""
    folder = run_folder(spark, "archives")
    names = f"{folder}/names"
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), f"{folder}/warc").write.parquet(names)
    archives = spark.read.parquet(names)
    tasks = max(1, archives.count())
    records = read_archives(archives.repartition(tasks), f"{folder}/warc")
    return records.drop("payload")
