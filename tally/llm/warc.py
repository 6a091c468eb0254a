"""Web archives in WARC format: written in parallel, read in splits.

Every record is a gzip member of its own. A reading task gets a byte range of a file: it looks for
the gzip mark, accepts a place only if a WARC header unpacks there, and reads all records that start
inside its range, the last one beyond the range's end if need be.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
SPLIT_BYTES = 64 << 20
RECORD = "record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(kind: str, record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record holding an HTTP response. A revisit keeps the HTTP header, which tells the length
    of the payload, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    lines += [f"WARC-Target-URI: {' '.join(uri.split())}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}"]
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """(record_id, target_uri, payload, refers_to) -> (path, size): one archive per task in ``folder``.

    A record with ``refers_to`` becomes a revisit of that record, any other one a response. NULL
    payloads are empty, NULL ids and addresses blank. A repeated task writes a new file; only files
    named in the result are whole, so store the result and read by it. ``folder`` must be reachable
    by all executors, under any address that Arrow's file systems know.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                kind = "revisit" if row["refers_to"] is not None else "response"
                record = record_bytes(kind, row["record_id"] or "", row["target_uri"] or "", row["payload"] or b"", row["refers_to"], date)
                packer = zlib.compressobj(level, wbits=31)
                out.write(packer.compress(record) + packer.flush())
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return records.select("record_id", "target_uri", F.col("payload").cast("binary"), "refers_to").mapInArrow(write, "path string, size long")


def _member(file, at: int, size: int) -> tuple[bytes, int] | None:
    """The unpacked WARC record that starts at ``at`` and where it ends; None if there is none."""
    unpacker, parts, position = zlib.decompressobj(wbits=31), [], at
    try:
        while not unpacker.eof:
            packed = file.read_at(min(CHUNK, size - position), position)
            if not packed:
                return None
            position += len(packed)
            parts.append(unpacker.decompress(packed))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), position - len(unpacker.unused_data)


def records_in_range(file, size: int, start: int, end: int) -> Iterator[bytes]:
    """All records that start in [start, end) of a file of ``size`` bytes."""
    at, follows = start, False
    while at < end:
        if not follows:
            window = file.read_at(min(CHUNK, end - at) + len(MAGIC) - 1, at)
            found = window.find(MAGIC)
            if found < 0:
                at += max(len(window) - len(MAGIC) + 1, 1)
                continue
            at += found
        record = _member(file, at, size)
        # Packed data may hold a whole archive record by chance or design; a real one is followed by
        # another member or by the end of the file.
        if record is None or not follows and record[1] < size and file.read_at(3, record[1]) != MAGIC:
            at, follows = at + 1, False
            continue
        yield record[0]
        at, follows = record[1], True


def parse_record(record: bytes) -> dict:
    """Columns of a record. The digest of a payload that is present is computed from it."""
    head, _, block = record.partition(b"\r\n\r\n")
    header = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(header.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in header.get("content-type", "") else (b"", b"", block)
    kind = header.get("warc-type", "")
    length = len(payload)
    if kind == "revisit":
        told = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        length = int(told[0]) if told else None
    return {
        "record_id": header.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "target_uri": header.get("warc-target-uri"),
        "payload_bytes": length,
        "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else sha1_base32(payload),
        "refers_to": header["warc-refers-to"].strip("<>") if "warc-refers-to" in header else None,
        "payload": None if kind == "revisit" else payload,
    }


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """(path, size) -> one row per record: record_id, record_type, target_uri, payload_bytes,
    payload_digest (base32 SHA-1), refers_to, payload.

    Files are cut into ranges of ``split_bytes``, dealt out over tasks. ``folder`` names the file
    system that the paths are in. Bytes between records are skipped. A revisit has no payload; its
    length and digest are those of the payload it stands for. Records that aren't HTTP responses
    have their whole block as payload. An empty list gives no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(part["path"]) as file:
                    rows, held = [], 0
                    for record in records_in_range(file, part["size"], part["start"], min(part["start"] + split_bytes, part["size"])):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held > CHUNK * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = archives.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    # A number keeps adaptive execution from merging ranges, whose rows are tiny and whose files aren't.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORD)


def page_records(pages: DataFrame) -> DataFrame:
    """(page_id, url, html) -> records for ``write_archives``. Of pages with the same HTML the one with
    the largest id is kept in full and the others refer to it. NULL HTML is empty; pages without an id
    refer to one that has one. Rows repeated with that largest id are all kept in full."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    same = pages.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    name = lambda column: F.concat(F.lit("urn:page:"), column)
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), name(F.col("kept")))
    return pages.join(same, "digest", "left").select(name(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), "payload", refers.alias("refers_to"))


def page_id(record_id: F.Column) -> F.Column:
    """The page's id from the name that ``page_records`` gave its record."""
    return F.nullif(F.substring_index(record_id, ":", -1), F.lit("")).cast("long")
