"""WARC archives with an index: write records, then read any selection by byte range.

Records are gzip members of their own, so each can be read alone.  Writing
returns an index row per record (file, offset, length, URL, digest); reading
sorts the selected rows, merges neighbouring ranges into one read and parses
the records.  Files are written under new names and only the index tells which
ones count, so a task that runs twice does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import lookup, stored

FILE_BYTES = 1 << 30
#: Ranges closer than this are read together, up to READ_BYTES at once.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
SEGMENT_BYTES = 1 << 25
INDEX = "record_id string, file string, offset long, length long, url string, digest string, payload_bytes long, record_type string, refers_to string"
RECORD = "record_id string, url string, record_type string, refers_to string, digest string, payload_bytes long, payload binary"


def _header(row: dict, body: bytes) -> bytes:
    """Standard fields; the length of a revisit's omitted payload goes into an extension field."""
    revisit = row["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:record:{row['record_id']}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", None if row["url"] is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"])),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Payload-Length", str(row["payload_bytes"])),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Refers-To", f"<urn:record:{row['refers_to']}>" if revisit else None),
        ("Content-Type", "text/html"),
        ("Content-Length", str(len(body))),
    ]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields if v is not None), "\r\n"]).encode()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (record_id, url, payload, digest, payload_bytes, refers_to) below ``folder``; the stored index.

    digest is the payload's hex SHA-1.  Rows with refers_to become revisit
    records without a payload.  ``folder`` is a URI that all executors reach.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            payloads = batch["payload"]
            for i, row in enumerate(batch.drop_columns(["payload"]).to_pylist()):
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                body = b"" if row["refers_to"] is not None else payloads[i].as_py()
                member = gzip.compress(_header(row, body) + body + b"\r\n\r\n", 1, mtime=0)
                out.write(member)
                kind = "response" if row["refers_to"] is None else "revisit"
                index.append({**row, "file": name, "offset": at, "length": len(member), "record_type": kind})
                at += len(member)
            yield pa.RecordBatch.from_pylist(index, schema=_INDEX_SCHEMA)
        if out is not None:
            out.close()
    return stored(records.mapInArrow(rows, INDEX), "warc-index")


_INDEX_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
    ("digest", pa.string()), ("payload_bytes", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.string()),
])


def _parse(member: bytes) -> dict:
    head, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = body[: int(fields["Content-Length"])]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(fields["WARC-Payload-Length"])
    if fields["WARC-Type"] == "response" and (hashlib.sha1(body).hexdigest(), len(body)) != (digest, size):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    name = lambda x: x and x.removeprefix("<urn:record:").removesuffix(">")
    return {
        "record_id": name(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": name(fields.get("WARC-Refers-To")), "digest": digest, "payload_bytes": size, "payload": body,
    }


def read_archives(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that the ``index`` rows point to; select rows first to read only those.

    A revisit's payload is empty: it is that of the record it refers to.
    Raises if a payload does not match its digest.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        handle, opened = None, None

        def read(ranges: list[tuple]) -> pa.RecordBatch:
            nonlocal handle, opened
            if ranges[0][0] != opened:
                if handle:
                    handle.close()
                opened, handle = ranges[0][0], store.open_input_file(f"{root}/{ranges[0][0]}")
            start = ranges[0][1]
            data = handle.read_at(ranges[-1][1] + ranges[-1][2] - start, start)
            found = [_parse(data[a - start : a - start + n]) for _, a, n in ranges]
            columns = {k: [x[k] for x in found] for k in ("record_id", "url", "record_type", "refers_to", "digest", "payload_bytes")}
            columns["payload"] = pa.array([x["payload"] if payload else None for x in found], pa.binary())
            return pa.RecordBatch.from_pydict(columns, schema=_RECORD_SCHEMA)

        waiting: list[tuple] = []
        for batch in batches:
            for item in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if waiting and (item[0] != waiting[-1][0] or item[1] > waiting[-1][1] + waiting[-1][2] + GAP_BYTES or item[1] + item[2] - waiting[0][1] > READ_BYTES):
                    yield read(waiting)
                    waiting = []
                waiting.append(item)
        if waiting:
            yield read(waiting)
    ranges = index.select("file", "offset", "length").repartition("file", F.floor(F.col("offset") / SEGMENT_BYTES))
    return ranges.sortWithinPartitions("file", "offset").mapInArrow(rows, RECORD)


_RECORD_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def archive_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Pages as records; of equal payloads of at least ``least_bytes`` the largest page_id is kept in full.

    Needs page_id, url and html.  A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    copies = records.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("digest").alias("of")).agg(F.count("*").alias("n"), F.max("page_id").alias("full"))
    copies = lookup(stored(copies.where("n > 1").drop("n"), "copies"))
    refers = F.when(F.col("page_id") < F.col("full"), F.col("full").cast("string"))
    return records.join(copies, F.col("digest") == F.col("of"), "left").select(
        F.col("page_id").cast("string").alias("record_id"), "url", "payload", "digest", "payload_bytes", refers.alias("refers_to"))
