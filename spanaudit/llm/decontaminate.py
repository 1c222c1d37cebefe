"""Finds benchmark items that a corpus text contains, whole and with few edits.

Q-gram lemma: a text that holds an item of m characters with at most k edits
shares at least m + 1 - q (k + 1) of the item's q-grams with it, all on
neighbouring diagonals (position in the text minus position in the item).
Shared q-grams are counted in overlapping bands of diagonals, and only bands
that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.storage import store
from spanaudit.llm.words import LOWER, chunks

#: Characters of a q-gram: eight bytes make one 64-bit integer.
Q = 8
#: Benchmark text that is searched for in one pass over the corpus, in characters; a larger benchmark takes more passes.
BLOCK_CHARS = 4_000_000
_SLOTS = 22

# Letters (lower case), digits and all bytes of non-ASCII characters stay; any other run is one space.
_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The comparable form of joined texts, and where each of its bytes stood."""
    data = _PLAIN[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    at = np.flatnonzero(keep)
    return data[at], at


def _grams(data: np.ndarray) -> np.ndarray:
    g = data.astype(np.uint64)
    for width in (1, 2, 4):
        if len(g) <= width:
            return np.zeros(0, np.uint64)
        g = g[:-width] | g[width:] << np.uint64(8 * width)
    return g


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).astype(np.int64)


@dataclass
class ItemIndex:
    """Postings of every q-gram of the items, and their edit budgets."""

    ids: np.ndarray
    texts: list[bytes]
    edits: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]], edit_share: float) -> "ItemIndex":
        ids, texts, grams, owner, place = [], [], [], [], []
        for item_id, text in items:
            raw = np.frombuffer((text or "").encode(), np.uint8)
            plain = _plain(raw, np.array([0, len(raw)]))[0].tobytes().strip(b" ")
            if len(plain) < Q:
                continue
            g = _grams(np.frombuffer(plain, np.uint8))
            grams.append(g)
            owner.append(np.full(len(g), len(texts)))
            place.append(np.arange(len(g)))
            ids.append(item_id)
            texts.append(plain)
        if not texts:
            none = np.zeros(0, np.int64)
            return cls(none, [], none, none, none.astype(np.uint64), np.zeros(1, np.int64), none, none, np.zeros(1 << _SLOTS, bool))
        g = np.concatenate(grams)
        order = np.argsort(g, kind="stable")
        distinct, first = np.unique(g[order], return_index=True)
        size = np.array([len(t) for t in texts])
        # The largest budget up to the share asked for that still leaves shared q-grams.
        edits = np.minimum((size * edit_share).astype(np.int64), size // Q - 1)
        present = np.zeros(1 << _SLOTS, bool)
        present[_slot(distinct)] = True
        return cls(np.array(ids, np.int64), texts, edits, size + 1 - Q * (edits + 1), distinct, np.append(first, len(g)), np.concatenate(owner)[order], np.concatenate(place)[order], present)

    def bands(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, first diagonal) of bands with enough shared q-grams; data and offsets in comparable form."""
        if not self.texts:
            return []
        grams = _grams(data)
        at = np.flatnonzero(self.present[_slot(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        text = np.searchsorted(offsets, at, "right") - 1
        right = (self.grams[found] == grams[at]) & (at + Q <= offsets[text + 1])
        at, found, text = at[right], found[right], text[right]
        times = self.first[found + 1] - self.first[found]
        posting = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[posting]
        width = self.edits[item] + 1
        # Diagonals are counted from where the text begins, shifted to stay positive.
        band = (np.repeat(at - offsets[text], times) - self.place[posting] + (1 << 20) * width) // width
        if not len(band):
            return []
        # Text and item, and the band, are sorted as separate keys: together they need more than 64 bits.
        owner = np.repeat(text, times) * len(self.texts) + item
        order = np.lexsort((band, owner))
        owner, band = owner[order], band[order]
        begins = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (band[1:] != band[:-1])))
        count = np.diff(np.append(begins, len(band)))
        owner, band = owner[begins], band[begins]
        after = np.zeros(len(band), np.int64)
        after[:-1] = np.where((owner[1:] == owner[:-1]) & (band[1:] == band[:-1] + 1), count[1:], 0)
        text, item = np.divmod(owner, len(self.texts))
        good = count + after >= self.least[item]
        # A band whose right neighbour holds all the rest stands for both.
        return list(zip(text[good].tolist(), item[good].tolist(), ((band - (1 << 20)) * (self.edits[item] + 1))[good].tolist()))


def align(item: bytes, region: bytes, edits: int) -> tuple[int, int] | None:
    """(edits, end) of the item's best place in a region, the first of equal ones; None beyond the edit budget.

    The item may start at any of the region's first places; only diagonals
    that the region's length leaves open are filled.
    """
    exact = region.find(item)
    if exact >= 0:
        return 0, exact + len(item)
    wide = len(region) - len(item) + 1 + edits
    if wide <= 0:
        return None
    r = np.frombuffer(region, np.uint8)
    r = np.concatenate([r, np.zeros(wide + len(item), np.uint8)])
    steps = np.arange(wide)
    cost = np.zeros(wide, np.int64)
    for i, char in enumerate(item):
        here = cost + (r[i : i + wide] != char)
        here[:-1] = np.minimum(here[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(here - steps) + steps
        if cost.min() > edits:
            return None
    ends = np.where(steps + len(item) <= len(region), cost, edits + 1)
    best = int(ends.argmin())
    return (int(ends[best]), best + len(item)) if ends[best] <= edits else None


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """Places where a text of docs holds a whole benchmark item, with at most edit_share edits per character.

    docs needs doc_id and text, benchmark item_id and text; other columns are
    ignored. Case, punctuation and white space do not count. Returns doc_id,
    item_id, first_char and end_char (code points of the text; of an edited
    item, the first one is counted back from the end) and edits. An item that
    occurs several times gives a row each. Items that hold fewer than eight
    characters are too short to be told from chance and match nothing, and so
    do null and empty texts. Rows that repeat a doc_id are searched each.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        items = [(r.item_id, r.text) for r in benchmark.where(block == number).select("item_id", "text").distinct().collect()]
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex.build(items, edit_share))
        # One block is held at a time, however large the benchmark is.
        part = store(_search(docs, shared), "benchmark-matches")
        shared.unpersist()
        found = part if found is None else found.union(part)
    return found


def _search(docs: DataFrame, shared: Broadcast) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = []
            for row, offsets, data in chunks(batch.column(1)):
                plain, at = _plain(data, offsets)
                borders = np.searchsorted(at, offsets)
                best: dict[tuple[int, int, int], tuple[int, int]] = {}
                for text, item, diagonal in index.bands(plain, borders):
                    first, last = borders[text], borders[text + 1]
                    k = int(index.edits[item])
                    begin = max(first, first + diagonal - k)
                    region = plain[begin : min(last, first + diagonal + 2 * (k + 1) + len(index.texts[item]) + k)]
                    if hit := align(index.texts[item], region.tobytes(), k):
                        end = int(begin) + hit[1]
                        best[text, item, end] = min(best.get((text, item, end), hit), hit)
                for (text, item, end), (edits, _) in best.items():
                    start = max(int(borders[text]), end - len(index.texts[item]))
                    chars = [int(np.count_nonzero(data[offsets[text] : p] & 0xC0 != 0x80)) for p in (at[start], at[end - 1] + 1)]
                    rows.append((batch.column(0)[row + text].as_py(), int(index.ids[item]), *chars, edits))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "first_char", "end_char", "edits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, first_char long, end_char long, edits long")
