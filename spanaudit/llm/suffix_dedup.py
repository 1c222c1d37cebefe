"""Removal of long byte strings that occur more than once, by suffix arrays.

One suffix array over a whole corpus would not fit any machine. Texts are cut
into overlapping pieces such that equal strings lie in pieces with the same
least gram; pieces that share it go to one shard. Equal pieces are counted
before any text moves. Pieces that differ are joined to one text per shard,
whose suffixes are put in order by induced sorting, and a string is repeated
if it is a common prefix of neighbours in that order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.storage import store
from spanaudit.llm.words import chunks, mix, prefix_hashes

#: Bytes of the grams that decide where strings meet.
GRAM = 64
#: Bytes of pieces that are sorted together.
SHARD_BYTES = 2 << 20


def pieces(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cuts each text where the least gram of its strings of `length` bytes changes.

    Yields arrays (row, start, strings, gram, content): the strings that start
    at `strings` places from `start` on share their least gram. Equal strings
    have equal least grams at equal places, wherever they stand.
    """
    width = length - GRAM + 1
    for row, offsets, data in chunks(column):
        if len(data) < length:
            continue
        h, inverse = prefix_hashes(data)
        grams = mix((h[GRAM:] - h[:-GRAM]) * inverse[: len(h) - GRAM])
        # The hash in the high bits, the place in the low ones: the least value is the leftmost least gram.
        bits = np.uint64(max(24, len(data).bit_length()))
        least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
        done = 1
        while 2 * done <= width:
            least = np.minimum(least[:-done], least[done:])
            done *= 2
        if done < width:
            least = np.minimum(least[: len(least) - (width - done)], least[width - done :])
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
        inside = np.arange(len(least)) + length <= offsets[text + 1]
        border = np.ones(len(least), bool)
        border[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(border)
        strings = np.diff(np.append(first, len(least)))
        keep = inside[first]
        first, strings = first[keep], strings[keep]
        at = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        content = mix((h[first + strings + length - 1] - h[first]) * inverse[first] + strings.astype(np.uint64))
        yield row + text[first], first - offsets[text[first]], strings, grams[at].view(np.int64), content.view(np.int64)


def _split(places: np.ndarray, chars: np.ndarray, waiting: list[list[np.ndarray]]) -> None:
    """Appends places to the buckets of their characters, in the order given."""
    if len(places) == 0:
        return
    order = np.argsort(chars, kind="stable")
    chars, places = chars[order], places[order]
    borders = np.flatnonzero(chars[1:] != chars[:-1]) + 1
    for part, char in zip(np.split(places, borders), chars[np.concatenate([[0], borders])].tolist()):
        waiting[char].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost smaller suffixes.

    A larger suffix (its next one is smaller) is placed when the one after it
    is met from the left, a smaller one when it is met from the right. Each
    bucket, of suffixes with one first character, is handled as a whole.
    """
    size = int(text.max()) + 1
    none = np.zeros(0, np.int64)

    def sweep(chars: range, given: list[np.ndarray], waiting: list[list[np.ndarray]], kind: bool) -> list[np.ndarray]:
        placed = [none] * size
        for c in chars:
            here = np.concatenate(waiting[c]) if waiting[c] else none
            found = []
            while len(here):
                found.append(here)
                before = here[here > 0] - 1
                before = before[smaller[before] == kind]
                same = text[before] == c
                here = before[same]
                _split(before[~same], text[before[~same]], waiting)
            before = given[c][given[c] > 0] - 1
            before = before[smaller[before] == kind]
            _split(before, text[before], waiting)
            placed[c] = np.concatenate(found) if found else none
        return placed

    first: list[list[np.ndarray]] = [[] for _ in range(size)]
    _split(seeds, text[seeds], first)
    larger = sweep(range(size), [f[0] if f else none for f in first], [[] for _ in range(size)], False)
    last: list[list[np.ndarray]] = [[] for _ in range(size)]
    last[0].append(np.array([len(text) - 1]))
    less = sweep(range(size - 1, -1, -1), [x[::-1] for x in larger], last, True)
    return np.concatenate([part for c in range(size) for part in (larger[c], less[c][::-1])])


def _run_ranks(names: np.ndarray, known: int, needed: int) -> np.ndarray:
    """Ranks of the suffixes of names by their first `needed` entries, given ranks by `known` of them."""
    if known >= needed or names.max(initial=0) + 1 == len(names):
        return names
    after = np.zeros(len(names), np.int64)
    after[: len(names) - known] = names[known:] + 1
    return _run_ranks(np.unique(names * (len(names) + 1) + after, return_inverse=True)[1], 2 * known, needed)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of text in the order of their first depth characters, at least.

    text holds small whole numbers and ends with its only 0.
    """
    # A suffix is smaller than the next one if its first character is, or is equal and the next one is smaller.
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = text[change] < text[change + 1]
    smaller = np.ones(len(text), bool)
    smaller[:-1] = np.append(rises, True)[np.searchsorted(change, np.arange(len(text) - 1))]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    # Sorted by the characters up to the next leftmost smaller suffix, then named by them.
    rough = _induce(text, smaller, leftmost)
    rough = rough[is_leftmost[rough]]
    h, inverse = prefix_hashes(text)
    ends = np.append(leftmost[1:] + 1, len(text))
    value = np.zeros(len(text), np.uint64)
    value[leftmost] = mix((h[ends] - h[leftmost]) * inverse[leftmost] + (ends - leftmost).astype(np.uint64))
    name = np.zeros(len(text), np.int64)
    name[rough] = np.concatenate([[0], np.cumsum(value[rough[1:]] != value[rough[:-1]])])
    # Each name stands for two characters or more.
    ranks = _run_ranks(name[leftmost], 1, depth // 2 + 1)
    return _induce(text, smaller, leftmost[np.argsort(ranks, kind="stable")])


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, a flag for each start of a string of `length` bytes: whether the string also starts elsewhere in texts."""
    size = np.array([len(t) for t in texts])
    begin = np.cumsum(size + 1) - size - 1
    # 0 ends the whole, 1 ends a text, bytes come after these.
    inside = np.ones(int(size.sum()) + len(texts) + 1, bool)
    inside[begin + size] = inside[-1] = False
    joined = np.ones(len(inside), np.int16)
    joined[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 2
    joined[-1] = 0
    order = suffix_array(joined, length)
    # Common prefixes by place in the text: does the one with the neighbour in the suffix array reach the length?
    h, inverse = prefix_hashes(joined)
    whole = mix((h[length:] - h[:-length]) * inverse[: len(h) - length]) if len(joined) >= length else np.zeros(0, np.uint64)
    order = order[order < len(whole)]
    same = whole[order[1:]] == whole[order[:-1]]
    reaches = np.zeros(len(joined), bool)
    reaches[order[1:][same]] = True
    reaches[order[:-1][same]] = True
    return [reaches[b : b + max(0, n - length + 1)] for b, n in zip(begin.tolist(), size.tolist())]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def repeated_ranges(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte ranges of texts made of strings of `length` bytes that also start elsewhere.

    Returns doc_id, twin (hash of the text) and ranges, an array of
    start * 2**32 + end that may overlap. Rows equal in doc_id and text are
    two texts, each a copy of the other.
    """
    keys = ["doc_id", "twin"]
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("twin"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, strings, gram, content in pieces(batch.column(2), length):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(start, pa.int32()), pa.array(strings, pa.int32()), pa.array(gram), pa.array(content)], [*keys, "start", "strings", "gram", "content"])

    found = store(texts.mapInArrow(cut, "doc_id long, twin long, start int, strings int, gram long, content long"), "text-pieces")
    shared = found.groupBy("gram").agg(F.count(F.lit(1)).alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
    shared = shared.where("times > 1").select("gram", (F.col("low") != F.col("high")).alias("differ"))
    met = store(found.join(shared, "gram"), "shared-pieces")
    # Where all pieces of a gram are equal, so are all their strings. Else each distinct piece is sorted once.
    distinct = met.where("differ").groupBy("gram", "content").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*keys, "start", "strings")).alias("at"))
    distinct = store(distinct, "distinct-pieces")
    copied = met.where("differ").join(distinct.where("times > 1").select("gram", "content"), ["gram", "content"], "left_semi")
    whole = met.where("not differ").select(*keys, "start", "strings").union(copied.select(*keys, "start", "strings"))

    wanted = distinct.select("at.doc_id", "at.twin", F.struct("gram", "times", "at.start", "at.strings").alias("piece")).groupBy(*keys).agg(F.collect_list("piece").alias("pieces"))
    same = [texts["doc_id"].eqNullSafe(wanted["doc_id"]), texts["twin"] == wanted["twin"]]
    held = texts.join(wanted, same).select(texts["doc_id"], texts["twin"], F.col("text").cast("binary").alias("bytes"), "pieces")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, twin, data, parts in zip(*[c.to_pylist() for c in batch.columns]):
                rows = [(p["gram"], p["times"], doc_id, twin, p["start"], data[p["start"] : p["start"] + p["strings"] + length - 1]) for p in parts]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["gram", "times", *keys, "start", "bytes"]
    kinds = [pa.int64()] * 5 + [pa.binary()]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by gram. A shard ends where a gram does, once it is large enough."""
        rows: list[dict] = []
        held = 0
        for batch in batches:
            for row in batch.to_pylist():
                if held >= SHARD_BYTES and row["gram"] != rows[-1]["gram"]:
                    yield shard(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row["bytes"])
        if rows:
            yield shard(rows)

    def shard(rows: list[dict]) -> pa.RecordBatch:
        out = []
        for row, flags in zip(rows, repeated_starts([r["bytes"] for r in rows], length)):
            if row["times"] == 1:
                out += [(row["doc_id"], row["twin"], row["start"] + a, b - a) for a, b in zip(*(x.tolist() for x in _runs(flags)))]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))], [*keys, "start", "strings"])

    loose = held.mapInArrow(take, "gram long, times long, doc_id long, twin long, start long, bytes binary").repartition("gram").sortWithinPartitions("gram")
    part = loose.mapInArrow(sort, "doc_id long, twin long, start int, strings int")
    start = F.col("start").cast("long")
    ranges = whole.union(part).select(*keys, F.shiftleft(start, 32).bitwiseOR(start + F.col("strings") + length - 1).alias("range"))
    return ranges.groupBy(*keys).agg(F.collect_list("range").alias("ranges"))


def delete_repeated_bytes(docs: DataFrame, length: int = 200, texts: bool = True) -> DataFrame:
    """What is left of each text without its repeated strings of `length` bytes or more.

    Every byte covered by such a string is removed, at all of its places, also
    within one text; strings are judged on the texts as given. docs needs
    doc_id and text (null counts as empty); other columns are ignored. Returns
    a row per row: doc_id, n_bytes, n_removed, n_spans (maximal runs removed),
    kept_sha256 and, with texts, kept (bytes, as a cut may split a character).
    """
    cuts = repeated_ranges(docs, length)
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("twin"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    joined = rows.join(cuts, [rows["doc_id"].eqNullSafe(cuts["doc_id"]), rows["twin"] == cuts["twin"]], "left").select(rows["doc_id"], "bytes", "ranges")
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * texts]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                keep, at, spans, removed = [], 0, 0, 0
                last = -1
                for r in sorted(ranges or ()):
                    begin, end = r >> 32, r & 0xFFFFFFFF
                    if begin > last:
                        keep.append(data[at:begin])
                        spans += 1
                        last = begin
                    if end > last:
                        removed += end - last
                        at = last = end
                keep.append(data[at:])
                kept = b"".join(keep)
                out.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest(), *[kept] * texts))
            columns = list(zip(*out)) or [()] * (len(names) - 1)
            kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds)]], names)

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * texts)
