"""Periodic runs of words inside a text, such as a sentence repeated on the spot.

A run is a stretch of words with a smallest period q, at least two periods
long, that no neighbouring word extends. Its first word i and the word i + q
start suffixes with a common prefix of at least q words, and no suffix between
them shares as much with both.

The suffixes of a text are therefore united into classes by decreasing common
prefix, neighbours in the suffix array first. Each class keeps its positions in
order. Whenever two classes unite, positions that become neighbours and lie no
farther apart than their common prefix seed a run with that distance as its
period. Every run is found, as all its words but the last period and a half
are seeds of it.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.words import SPACE, chunks, mix, powers, word_hashes, word_spans

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _suffix_ranks(words: np.ndarray) -> np.ndarray:
    """The place of every suffix among all, by prefix doubling; the last word must be unlike all others."""
    _, word, copies = np.unique(words, return_inverse=True, return_counts=True)
    rank = (np.cumsum(copies) - copies)[word]
    open_ = np.flatnonzero(copies[word] > 1)
    known = 1
    while len(open_):
        group, following = rank[open_], rank[open_ + known]
        order = np.argsort(group * len(words) + following, kind="stable")
        open_, group, following = open_[order], group[order], following[order]
        at = np.arange(len(open_))
        new_group = np.ones(len(open_), bool)
        new_group[1:] = group[1:] != group[:-1]
        parts = new_group.copy()
        parts[1:] |= following[1:] != following[:-1]
        first = np.maximum.accumulate(np.where(parts, at, 0))
        rank[open_] = group + first - np.maximum.accumulate(np.where(new_group, at, 0))
        alone = parts & np.append(parts[1:], True)
        open_ = open_[~alone]
        known *= 2
    return rank


def _common_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes from a and from b share, by hashes of stretches."""
    power, inverse = powers(len(words) + 1)
    h = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:-1], out=h[1:])
    shared, end = np.zeros(len(a), np.int64), len(words)
    step = 1 << max(0, end.bit_length() - 1)
    while step:
        i, j = a + shared, b + shared
        fits = np.flatnonzero(np.maximum(i, j) + step <= end)
        i, j = i[fits], j[fits]
        same = (h[i + step] - h[i]) * inverse[i] == (h[j + step] - h[j]) * inverse[j]
        shared[fits[same]] += step
        step >>= 1
    return shared


def _seeds(left: list[int], right: list[int], shared: list[int]) -> dict[tuple[int, int], int]:
    """(end, period) and start of runs, from suffixes next to each other in the suffix array, longest common prefix first."""
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs: dict[tuple[int, int], int] = {}

    def root(x: int) -> int:
        if x not in parent:
            parent[x], members[x] = x, [x]
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y, common in zip(left, right, shared):
        x, y = root(x), root(y)
        if len(members[x]) < len(members[y]):
            x, y = y, x
        large, small = members[x], members.pop(y)
        parent[y] = x
        for k, p in enumerate(small):
            at = bisect(large, p)
            # Neighbours that already shared a class are no new ones.
            if at and p - large[at - 1] <= common and (k == 0 or small[k - 1] < large[at - 1]):
                q = large[at - 1]
                key = (p + common, p - q)
                runs[key] = min(runs.get(key, q), q)
            if at < len(large) and large[at] - p <= common and (k + 1 == len(small) or small[k + 1] > large[at]):
                key = (large[at] + common, large[at] - p)
                runs[key] = min(runs.get(key, p), p)
        for p in small:
            insort(large, p)
    return runs


def find_runs(words: np.ndarray, offsets: np.ndarray, min_length: int = 12) -> np.ndarray:
    """start, length and period of the runs of texts given as word hashes, sorted; text k has words offsets[k] to offsets[k + 1].

    Only runs of at least min_length words count. Starts count from the first
    word of all texts.
    """
    none = np.zeros((0, 3), np.int64)
    # The first period of a run that long is followed by at least so many of its words.
    least = -(-min_length // 2)
    n = np.diff(offsets)
    text = np.repeat(np.arange(len(n)), n)
    if len(words) <= least:
        return none
    within = np.flatnonzero(text[: len(words) - least + 1] == text[least - 1 :])
    gram = mix(text[within].astype(np.uint64))
    for k in range(least):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + words[within + k]
    # A text in which no stretch of that many words occurs twice has no runs.
    order = np.argsort(gram)
    twice = within[order[1:][gram[order[1:]] == gram[order[:-1]]]]
    if not len(twice):
        return none
    chosen = np.unique(text[twice])
    kept = np.isin(text, chosen)
    place = np.flatnonzero(kept)
    # A word of its own ends each text, so that no common prefix goes on into the next one.
    ends = np.cumsum(n[chosen])
    joined = np.insert(words[kept], ends, mix(np.arange(len(ends), dtype=np.uint64) + np.uint64(1 << 40)))
    place = np.insert(place, ends, -1)

    rank = _suffix_ranks(joined)
    suffixes = np.empty(len(joined), np.int64)
    suffixes[rank] = np.arange(len(joined))
    left, right = suffixes[:-1], suffixes[1:]
    # Longer common prefixes than the first word are looked for only where there is one.
    alike = joined[left] == joined[right]
    left, right = left[alike], right[alike]
    shared = _common_prefixes(joined, left, right)
    long = np.flatnonzero(shared >= least)
    long = long[np.argsort(-shared[long], kind="stable")]
    runs = _seeds(left[long].tolist(), right[long].tolist(), shared[long].tolist())
    if not runs:
        return none
    found = np.array([(start, end - start, period) for (end, period), start in runs.items()], np.int64)
    found = found[found[:, 1] >= min_length]
    found[:, 0] = place[found[:, 0]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _described(column: pa.Array, min_length: int) -> Iterator[tuple[int, list[list[int]], str]]:
    """Per text: number of words, its runs, and its words without repeats, joined by spaces."""
    for _, offsets, data in chunks(column):
        starts, ends, first = word_spans((~SPACE[data]).view(np.uint8), offsets)
        runs = find_runs(word_hashes(data, starts, ends), first, min_length)
        text_of = np.searchsorted(first, runs[:, 0], "right") - 1
        borders = np.searchsorted(text_of, np.arange(len(first)))
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            words = data[a:b].tobytes().split()
            own = (runs[borders[k] : borders[k + 1]] - [first[k], 0, 0]).tolist()
            repeated = bytearray(len(words))
            for start, length, period in own:
                repeated[start + period : start + length] = b"\1" * (length - period)
            if own:
                words = [w for w, again in zip(words, repeated) if not again]
            yield len(repeated), own, b" ".join(words).decode()


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every row of docs.

    Words are separated by ASCII white space and numbered from 0. runs holds
    start, length and (smallest) period of each periodic run of at least
    min_length words, sorted by start and period. collapsed is the text's words
    joined by one space, without those that a run repeats after its first
    period. A null, empty or blank text has no words, no runs and an empty
    collapsed text. Rows are treated one by one, so repeated rows and repeated
    or null ids stay as they are; other columns are ignored.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, runs, texts = zip(*_described(batch.column(1), min_length)) if batch.num_rows else ((), (), ())
            runs = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(runs, RUNS), pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(describe, schema)


def run_digest(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Per row of docs: doc_id, n_runs, the longest run, and hashes of all runs and of the collapsed text.

    start, length, period and exponent_milli (periods in the run, times 1000)
    describe the longest run, the first of equally long ones; they are null
    where there is none. runs_sha256 is taken of one line "start,length,period"
    a run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    described = periodic_runs(docs, min_length).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return described.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
