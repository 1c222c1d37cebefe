"""Token ids of a corpus in framed binary files with an offset index.

A records file holds one frame per document, in ascending doc_id order over
all files:

    length   8 bytes   bytes of the payload
    check    4 bytes   masked checksum of the 8 length bytes
    payload            ids as little-endian unsigned integers of 2 or 4 bytes
    check    4 bytes   masked checksum of the payload

The index file beside it has one fixed-size entry per frame (doc_id, whether
it is present, byte offset of the frame, ids in it), so a training job can
read frames in any order. The checksum is CRC-32, rotated right by 15 bits
with a constant added, so that a checksum stored inside checked data does not
weaken it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanaudit.llm.storage import store
from spanaudit.llm.tokens import text_encoder
from spanaudit.session import new_work_dir

INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("present", "<u4"), ("n_tokens", "<u4"), ("at", "<u8")])
_MASK = 0xA282EAD8
_READ_BYTES = 8 << 20


def masked_checksum(data: bytes) -> int:
    c = zlib.crc32(data)
    return ((c >> 15 | c << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked_checksum(length).to_bytes(4, "little"), payload, masked_checksum(payload).to_bytes(4, "little")))


def unframe(data: bytes, at: int = 0) -> bytes:
    """The payload of the frame that starts at a byte; raises ValueError if a checksum does not fit."""
    length = data[at : at + 8]
    if masked_checksum(length) != int.from_bytes(data[at + 8 : at + 12], "little"):
        raise ValueError(f"damaged frame length at byte {at}")
    end = at + 12 + int.from_bytes(length, "little")
    payload = data[at + 12 : end]
    if masked_checksum(payload) != int.from_bytes(data[end : end + 4], "little"):
        raise ValueError(f"damaged frame at byte {at}")
    return payload


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_token_records(docs: DataFrame, tokenizer_file: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encodes every document and writes the files; returns the manifest, one row per records file.

    docs needs doc_id and text; other columns are ignored. A null or empty
    text gives a frame holding only end_id. Null ids come first; rows that
    repeat an id get a frame each, in the order of their texts. folder must
    be reachable from every executor (default: a new one in the shared work
    folder). A task writes under a name of its own, so files of failed or
    repeated attempts are never listed in the manifest.

    Manifest: part (order of the files), path, width (bytes per id), n_docs,
    n_tokens, start (ids in all files before it).
    """
    folder = folder or new_work_dir(docs.sparkSession, "token-records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder = text_encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        index, at, tokens, out = [], 0, 0, None
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for k, doc_id in enumerate(ids):
                out = out or system.open_output_stream(f"{root}/{name}.records", buffer_size=1 << 20)
                payload = encoder.ids(texts[k].as_py()).tobytes() + end
                n = len(payload) // encoder.dtype.itemsize
                index.append((doc_id or 0, doc_id is not None, n, at))
                out.write(data := frame(payload))
                at += len(data)
                tokens += n
        if out:
            out.close()
            with system.open_output_stream(f"{root}/{name}.index") as f:
                f.write(np.array(index, INDEX_ENTRY).tobytes())
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "path": [f"{folder}/{name}"], "width": [encoder.dtype.itemsize], "n_docs": [len(index)], "n_tokens": [tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    files = store(ordered.mapInArrow(write, "part long, path string, width long, n_docs long, n_tokens long"), "token-manifest")
    # One row per file.
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def read_token_records(manifest: DataFrame) -> DataFrame:
    """Documents read back from the files of a manifest, their checksums verified.

    One row per frame: doc_id, start (ids of all documents before it),
    n_tokens, tokens (the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            system, path = _open(row["path"])
            with system.open_input_stream(f"{path}.index") as f:
                index = np.frombuffer(f.read(), INDEX_ENTRY)
            starts = np.cumsum(index["n_tokens"], dtype=np.int64) - index["n_tokens"] + row["start"]
            with system.open_input_file(f"{path}.records") as f:
                size, first = f.size(), 0
                while first < len(index):
                    # Whole frames of about _READ_BYTES.
                    last = max(first + 1, int(np.searchsorted(index["at"], index["at"][first] + _READ_BYTES, "right")) - 1)
                    begin = int(index["at"][first])
                    stop = int(index["at"][last]) if last < len(index) else size
                    f.seek(begin)
                    data = f.read(stop - begin)
                    part = index[first:last]
                    ids = [np.frombuffer(unframe(data, int(at) - begin), f"<u{row['width']}").astype("<u4").tobytes() for at in part["at"]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(part["doc_id"], pa.int64(), mask=part["present"] == 0),
                            pa.array(starts[first:last], pa.int64()),
                            pa.array(part["n_tokens"].astype(np.int64)),
                            pa.array(ids, pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "tokens"],
                    )
                    first = last

    # A number given keeps the few rows of the manifest apart, a file or so to a task.
    files = manifest.select("part", "path", "width", "start").repartition(max(1, manifest.count()), "part")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")


def token_table(manifest: DataFrame) -> DataFrame:
    """Per document: doc_id, start, n_tokens and the unsigned CRC-32 of its ids, read from the files."""
    return read_token_records(manifest).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
