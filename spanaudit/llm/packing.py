"""Packing documents into training sequences of bounded length by online best fit.

A packer keeps a fixed number of open sequences. Their free space is a bitset
(bit n is set while a sequence with room for n tokens is open), so the
tightest sequence that still takes a piece is found with a shift and a
lowest-set-bit. When one more sequence must be opened, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.storage import store, text_batches
from spanaudit.llm.tokens import text_encoder

#: Pieces that one task of a repacking pass handles at most; more go to more tasks.
REPACKED_PER_TASK = 200_000


class BestFit:
    """Places pieces one at a time; place() gives the sequence's number and the offset in it."""

    def __init__(self, capacity: int, open_sequences: int):
        self.capacity, self.limit = capacity, open_sequences
        self.free = 0
        self.by_free: dict[int, list[int]] = {}
        self.open = self.opened = 0

    def _take(self, room: int) -> int:
        stack = self.by_free[room]
        number = stack.pop()
        if not stack:
            self.free &= ~(1 << room)
        return number

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
                self.open -= 1
            room, number = self.capacity, self.opened
            self.opened += 1
            self.open += 1
        left = room - length
        if left:
            self.by_free.setdefault(left, []).append(number)
            self.free |= 1 << left
        else:
            self.open -= 1
        return number, self.capacity - room


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096, open_sequences: int = 1024, repack_passes: int = 2) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    docs needs doc_id and text; other columns are ignored. A document is its
    ids and end_id, so a null or empty text still takes one token. Only a
    document longer than capacity is cut, into pieces of capacity tokens and
    a rest. Rows that repeat an id, or have none, are packed like any other.

    Each partition is packed on its own; sequences left with room are then
    treated as pieces themselves and packed again, largest first, over fewer
    tasks, so that partition borders cost little.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    sequence_id and offset (place in the sequence, without gaps from 0).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, fit = text_encoder(tokenizer_file), BestFit(capacity, open_sequences)
        base = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows, texts = [], batch.column(1)
            for k, doc_id in enumerate(batch.column(0).to_pylist()):
                ids = np.append(encoder.ids(texts[k].as_py()), end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    number, offset = fit.place(len(part))
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), base + number, offset))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names) if rows else pa.RecordBatch.from_pylist([], pa.schema(list(zip(names, kinds))))

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    with text_batches(docs.sparkSession):
        pieces = store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema), "packed-pieces")
    for _ in range(repack_passes):
        pieces = _repack(pieces, capacity, open_sequences)
    return pieces


def _repack(pieces: DataFrame, capacity: int, open_sequences: int) -> DataFrame:
    """Joins sequences that have room into fuller ones, each kept whole."""
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("fill"))
    partial = store(filled.where(F.col("fill") < capacity), "open-sequences")
    tasks = -(-partial.count() // REPACKED_PER_TASK)
    if tasks == 0:
        return pieces

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, first = BestFit(capacity, open_sequences), {}
        for batch in batches:
            moved = []
            for sequence, fill in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                number, offset = fit.place(fill)
                moved.append((sequence, first.setdefault(number, sequence), offset))
            if moved:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*moved)], ["sequence_id", "joined_id", "shift"])

    spread = partial.repartition(tasks, F.xxhash64("sequence_id")).sortWithinPartitions(F.desc("fill"), "sequence_id")
    moved = spread.mapInArrow(join, "sequence_id long, joined_id long, shift long")
    return pieces.join(moved, "sequence_id", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("joined_id", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
