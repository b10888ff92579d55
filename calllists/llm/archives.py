"""Web pages in WARC archives, written and read by an index.

Writing gives an index first: for each record its file, offset, length, URL and
payload digest. Reading takes index rows, sorts them by file and offset, and joins
neighbouring byte ranges into larger reads, so a few records cost a few
reads and all records one pass.

Records are gzip members of their own, as usual for ``.warc.gz``, so each can be
read alone. A payload that an earlier page has too is stored once; the others
are revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.storage import file_system
from calllists.workspace import fresh_folder, stored

#: Payloads below this size are never replaced by a revisit record.
REVISIT_BYTES = 100
#: Where a task begins a new file; how far apart ranges may lie, and how long one read may be.
FILE_BYTES, GAP_BYTES, READ_BYTES = 1_000_000_000, 65_536, 8_000_000
#: What a reading task takes on, about.
TASK_BYTES = 64_000_000
INDEX = "path string, offset long, length long, page_id long, url string, digest string"
PAGES = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    block = _HTTP + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if first is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def _page_id(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _page(record: bytes) -> dict:
    """What a record says, with the digest worked out anew where it has the payload."""
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block[len(_HTTP) : int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To", "")),
        "payload": None if revisit else payload,
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
    }


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives and return their stored index.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    page_id is the response; rows that repeat its id are responses too. Null html
    is an empty payload. ``folder`` must be one that all executors share; by
    default it is a new one. Each attempt of a task writes files of its own, and
    the index names those of the attempts that succeeded.
    """
    folder = folder or fresh_folder(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= REVISIT_BYTES
    firsts = hashed.where(large).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
    repeated = firsts.where("pages > 1").select("digest", "first_id").hint("merge")
    first = F.when(F.col("first_id").eqNullSafe(F.col("page_id")), None).otherwise(F.col("first_id"))
    records = hashed.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", first.alias("first_id"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        out, at = None, 0
        for batch in batches:
            index = []
            for page_id, url, payload, digest, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = _record(page_id, url, payload, digest, first_id, date)
                out.write(data)
                index.append((f"{folder}/{name}", at, len(data), page_id, url, digest))
                at += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index) if index else [[]] * 6, _INDEX_TYPES)], _INDEX_NAMES)
        if out is not None:
            out.close()

    return stored(records.mapInArrow(write, INDEX), "archive-index")


_INDEX_NAMES = ["path", "offset", "length", "page_id", "url", "digest"]
_INDEX_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
_PAGE_TYPES = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def _runs(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted (path, offset, length) in runs that one read each can cover."""
    run: list[tuple[str, int, int]] = []
    for path, offset, length in rows:
        if run and (path != run[0][0] or offset > run[-1][1] + run[-1][2] + GAP_BYTES or offset + length > run[0][1] + READ_BYTES):
            yield run
            run = []
        run.append((path, offset, length))
    if run:
        yield run


def read_archives(index: DataFrame) -> DataFrame:
    """The pages of the records that ``index`` names, one row each.

    A revisit has no payload of its own but the size and digest of the one that
    ``refers_to`` has.
    """
    # Index rows are small, so the tasks are counted by what they have to read.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    ranges = index.select("path", "offset", "length").withColumn("part", F.expr(f"offset div {READ_BYTES}"))
    sorted_ranges = ranges.repartition(tasks, "path", "part").sortWithinPartitions("path", "offset").drop("part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(list(zip(*(c.to_pylist() for c in batch.columns)))):
                store, path = file_system(run[0][0])
                start = run[0][1]
                with store.open_input_file(path) as file:
                    data = file.read_at(run[-1][1] + run[-1][2] - start, start)
                pages = [_page(data[offset - start : offset - start + length]) for _, offset, length in run]
                yield pa.RecordBatch.from_pylist(pages, _PAGE_TYPES)

    return sorted_ranges.mapInArrow(read, PAGES)
