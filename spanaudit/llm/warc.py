"""Web pages as WARC archives, and a reader that splits archives by byte ranges.

Each record is a gzip member of its own, so a reader can begin at any of them.
Pages with equal content are stored once: the page with the smallest id is a
`response` record, the others are `revisit` records that refer to it.

A reading task gets a range of bytes, looks for the first gzip magic number
there that starts a record (its header must decode), and reads on from record
to record. It owns the records that start in its range and finishes the last
one beyond the end, so each record is read once, whatever the ranges.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.storage import store
from spanaudit.session import new_work_dir

#: First bytes of a gzip member with deflated data.
MAGIC = b"\x1f\x8b\x08"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20

RECORDS = "path string, at long, type string, record_id string, refers_to string, target_uri string, digest string, payload_bytes long, intact boolean, payload binary"


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member; fields without a value are left out."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _uri(text: str | None) -> str | None:
    """text without bytes that would end or split a header line."""
    return text and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def _page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    revisit = original is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _uri(url) or None,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _IDENTICAL if revisit else None,
        "WARC-Refers-To": f"<urn:page:{original}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return record(fields, http if revisit else http + payload)


def write_warc(pages: DataFrame, folder: str | None = None, revisit_from: int = 0, file_bytes: int = 1 << 30, date: dt.datetime | None = None) -> DataFrame:
    """Writes a record for every row of pages; returns path and bytes of each archive.

    pages needs page_id, url and html; other columns are ignored. A null html
    is an empty payload, a null or empty url is left out. Of equal payloads of
    at least revisit_from bytes, the smallest page_id holds the response;
    rows that repeat that id and payload hold it too. A row without an id never
    is an original for others. folder must be reachable from every executor
    (default: a new one in the shared work folder). Archives end at about
    file_bytes. A task writes under a name of its own, so files of failed or
    repeated attempts are never listed.
    """
    folder = folder or new_work_dir(pages.sparkSession, "warc")
    written_at = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only payloads found under several ids need a look-up.
    narrow = pages.select(F.col("page_id").cast("long"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")).where(F.length("payload") >= revisit_from)
    ids = narrow.groupBy(F.sha1("payload").alias("digest")).agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    rows = rows.join(ids.where("copies > 1").select("digest", "original"), "digest", "left")
    rows = rows.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, done = None, []
        for page_id, url, payload, original in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            if out is None:
                name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{len(done):04d}.warc.gz"
                out, size = system.open_output_stream(f"{root}/{name}", compression=None), 0
                size += out.write(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:archive:{name}>", "WARC-Date": written_at, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
            size += out.write(_page_record(page_id, url, payload, payload_digest(payload), original, written_at))
            if size >= file_bytes:
                out.close()
                done, out = [*done, (f"{folder}/{name}", size)], None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", size))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.int64())], ["path", "bytes"])

    return store(rows.mapInArrow(write, "path string, bytes long"), "warc-manifest")


class _Member:
    """Reads gzip members one after another from a byte on."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.held = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        data = self.file.read(_READ_BYTES)
        self.held += data
        return bool(data)

    def find(self, end: int) -> bool:
        """Moves to the next magic number that starts before end."""
        while self.at < end:
            k = self.held.find(MAGIC)
            if k >= 0:
                self.at, self.held = self.at + k, self.held[k:]
                return self.at < end
            kept = max(0, len(self.held) - len(MAGIC) + 1)
            self.at, self.held = self.at + kept, self.held[kept:]
            if not self.more():
                return False
        return False

    def read(self) -> tuple[bytes, bytes] | None:
        """Header and block of the record here, which is then left behind; None, without moving, if there is none."""
        unzip, used, parts, head = zlib.decompressobj(31), 0, [], None
        try:
            while not unzip.eof:
                if used == len(self.held) and not self.more():
                    return None
                parts.append(unzip.decompress(self.held[used:] if used else self.held))
                used = len(self.held)
                if head is None:
                    start = b"".join(parts)
                    if not start.startswith(b"WARC/"[: len(start)]):
                        return None
                    if b"\r\n\r\n" in start:
                        head, rest = start.split(b"\r\n\r\n", 1)
                        parts = [rest]
        except zlib.error:
            return None
        if head is None:
            return None
        used = len(self.held) - len(unzip.unused_data)
        self.at, self.held = self.at + used, self.held[used:]
        return head, b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _described(path: str, at: int, head: bytes, block: bytes, payloads: bool) -> dict | None:
    """A row of RECORDS, or None if the header is not one of a record."""
    fields = _fields(head)
    length = fields.get("content-length", "")
    if "warc-type" not in fields or not length.isdigit() or int(length) > len(block):
        return None
    payload, size = block[: int(length)], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest")
    return {
        "path": path,
        "at": at,
        "type": fields["warc-type"],
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "target_uri": fields.get("warc-target-uri"),
        "digest": digest,
        "payload_bytes": int(size) if revisit and size and size.isdigit() else len(payload),
        "intact": payload_digest(payload) == digest if digest and digest.startswith("sha1:") and not revisit else None,
        "payload": payload if payloads and not revisit else None,
    }


def records_in(path: str, begin: int, end: int, payloads: bool = True) -> Iterator[dict]:
    """The records of an archive that start from byte begin up to end, end excluded."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        member = _Member(file, begin)
        while member.find(end):
            at = member.at
            found = member.read()
            row = found and _described(path, at, *found, payloads)
            if row:
                yield row
            elif not found:
                # No record starts here; the next magic number may.
                member.at, member.held = at + 1, member.held[1:]


def read_warc(archives: DataFrame, split_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """The records of gzipped archives, read in ranges of split_bytes.

    archives has path and bytes (size) of each file. Bytes that belong to no
    readable record are passed over, up to the next one that is. Columns: path,
    at (first byte), type, record_id, refers_to, target_uri, digest,
    payload_bytes (of a revisit: what its original had), intact (whether the
    payload read fits its digest; null if it can't be told) and payload (null
    for revisits, and for all records unless payloads is set).
    """
    schema = pa.schema([("path", pa.string()), ("at", pa.int64()), *[(c, pa.string()) for c in ("type", "record_id", "refers_to", "target_uri", "digest")], ("payload_bytes", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, begin, end in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            rows, size = [], 0
            for row in records_in(path, begin, end, payloads):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = archives.select("path", "bytes", F.explode(starts).alias("begin")).select("path", "begin", F.least(F.col("begin") + split_bytes, "bytes").alias("end"))
    # The ranges are few rows; a number given keeps them apart, one or so to a task.
    count = archives.agg(F.sum(F.ceil(F.greatest("bytes", F.lit(1)) / split_bytes))).first()[0]
    return ranges.repartition(int(max(1, count or 1)), "path", "begin").mapInArrow(read, RECORDS)


def page_records(archives: DataFrame) -> DataFrame:
    """Per page record of the archives: page_id, payload_bytes, payload_digest, record_type and refers_to (a page_id)."""
    page = F.regexp_extract(F.col("record_id"), r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_warc(archives, payloads=False).where("record_id like 'urn:page:%'").select(
        page.alias("page_id"),
        "payload_bytes",
        # A payload that no longer fits its digest must not pass for the page.
        F.when(F.coalesce("intact", F.lit(True)), F.substring_index("digest", ":", -1)).otherwise(F.raise_error(F.concat(F.lit("damaged payload in "), F.col("path"), F.lit(" at byte "), F.col("at")))).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", r"^urn:page:(-?\d+)$", 1).try_cast("long").alias("refers_to"),
    )
