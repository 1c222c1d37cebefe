"""Groups of near-duplicate texts by the Jaccard similarity of their word n-grams.

Exact: every pair that reaches the threshold is compared, or already joined
through others. Two sets that similar share an element among the first few of
each in any common order, so sets meet in tiles keyed by such an element.
Rare elements come first in the order, which keeps the tiles small. Within a
tile, set sizes and hashed bitmaps bound the overlap from above before sorted
arrays are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.components import connected_components
from spanaudit.llm.storage import store
from spanaudit.llm.words import mix, shingle_sets

#: 64-bit words of a bitmap signature: of the one that rows of tiles carry, and of the one that pairs are held against before their texts are.
SIGNATURE, WIDE = 8, 64
#: Common elements that the order puts last, at most. They are sent to every task (1.6 MB); fewer or more never change a result.
COMMON = 200_000
#: Texts whose elements are counted together in search of common ones, and in how many of them a common one occurs.
_COUNTED, _COMMON_IN = 2_000, 6
#: Tasks that the comparisons with one text are spread over.
_SPREAD = 64
#: Bits of the filter that tells which texts may have to be compared (8 MB). Fewer or more never change a result.
_FILTER = 1 << 26
_MOST = np.uint64(1 << 63)


def _set_id(s: np.ndarray) -> int:
    return int(mix(np.array([mix(s + np.uint64(len(s))).sum(dtype=np.uint64)]))[0].view(np.int64)) if len(s) else 0


def _common(docs: DataFrame, words: int) -> np.ndarray:
    """Elements found in many texts, most common last, from a count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(gathered), return_counts=True)
            often = times >= _COMMON_IN
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often].astype(np.int64))], ["element", "texts"])

        for batch in batches:
            for s in shingle_sets(batch.column(0), words):
                gathered.append(s)
                if len(gathered) == _COUNTED:
                    yield counted()
                    gathered.clear()
        if gathered:
            yield counted()

    counts = docs.select("text").mapInArrow(count, "element long, texts long").groupBy("element").agg(F.sum("texts").alias("texts"))
    top = counts.orderBy(F.desc("texts"), "element").limit(COMMON).select("element").toPandas()
    return top["element"].to_numpy(np.int64).view(np.uint64)[::-1]


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: doc_id, n_shingles, node (hash of the set), heads (its first elements in the common order) bits and wide (signatures)."""
    common = _common(docs, words)
    place = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[place], place.astype(np.uint64)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            sizes, nodes, heads, bits, wide = [], [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                n = len(s)
                order = s >> np.uint64(1)
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    order = np.where(known[at] == s, _MOST + rank[at], order)
                # Of two sets as similar as asked, neither has more than this share outside the other.
                first = n - -(-percent * n // 100) + 1 if n else 0
                sizes.append(n)
                nodes.append(_set_id(s))
                heads.append((s[np.argpartition(order, first - 1)[:first]] if first < n else s).view(np.int64))
                # A bit tells whether an odd number of elements falls on it.
                odd = (np.bincount((mix(s) >> np.uint64(64 - 12)).astype(np.int64), minlength=64 * WIDE) & 1).astype(np.uint8)
                wide.append(np.packbits(odd).view(np.int64))
                bits.append(np.packbits(odd.reshape(64 * SIGNATURE, -1).sum(axis=1).astype(np.uint8) & 1).view(np.int64))
            lengths = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
            values = pa.array(np.concatenate(heads) if heads else np.zeros(0, np.int64))
            signatures = [pa.array(x, pa.list_(pa.int64())) for x in (bits, wide)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(lengths, values), *signatures], ["doc_id", "n_shingles", "node", "heads", "bits", "wide"])

    schema = "doc_id long, n_shingles long, node long, heads array<long>, bits array<long>, wide array<long>"
    return store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema), "shingle-sets")


def _may_link(percent: int, bits: str = "bits") -> Column:
    """Whether sizes and bitmaps of the sets a and b allow the overlap asked for."""
    small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    # At least `differ` elements lie outside the overlap, so it is at most (small + large - differ) / 2.
    differ = F.aggregate(F.zip_with(f"a.{bits}", f"b.{bits}", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (100 * small >= percent * large) & ((100 + percent) * (small + large - differ) >= 2 * percent * (small + large))


def _among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """id and text of the rows of docs whose id is in ids (column doc_id), and of a few others.

    A join on the id alone would shuffle all texts to find some of them.
    """
    slots = ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER)).alias("slot"))
    marks = slots.groupBy(F.expr("slot div 64").alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas()
    bits = np.zeros(_FILTER // 64, np.int64)
    bits[marks["place"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            yield batch.select([1, 2]).filter(pa.array((shared.value[slot // 64] >> slot % 64 & 1).astype(bool)))

    return docs.select(F.pmod(F.xxhash64("id"), F.lit(_FILTER)).alias("slot"), "id", "text").mapInArrow(marked, "id long, text string")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set hashes whose sets reach the threshold, compared element by element.

    Each text b goes to a task that holds the set of a; the many texts
    compared with one a are spread over tasks.
    """
    a, b = (nodes.select("node", "n_shingles", "wide").alias(side) for side in "ab")
    pairs = pairs.toDF("one", "other").join(a, F.col("one") == F.col("a.node")).join(b, F.col("other") == F.col("b.node"))
    pairs = store(pairs.where(_may_link(percent, "wide")).select(F.col("one").alias("a"), F.col("other").alias("b")), "pairs-to-compare")
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(_SPREAD)))
    sides = pairs.select("a", "part", F.lit(1).alias("side"), F.col("b").alias("node")).union(pairs.select("a", "part", F.lit(0), "a").distinct())
    # Ids are looked up first, so that only texts to be compared move beyond the join with the documents.
    sides = store(sides.join(nodes.select("node", "doc_id"), "node"), "sets-to-compare")
    texts = _among(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), sides)
    rows = sides.join(texts, F.col("doc_id").eqNullSafe(F.col("id"))).select("a", "part", "side", "node", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, base = None, np.zeros(0, np.uint64)
        for batch in batches:
            linked = []
            rows = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist(), shingle_sets(batch.column(4), words))
            for a, side, node, s in rows:
                if _set_id(s) != node:
                    continue  # another text under the same doc_id
                if side == 0:
                    held, base = a, s
                elif held == a:
                    both = len(np.intersect1d(base, s, assume_unique=True))
                    if 100 * both >= percent * (len(base) + len(s) - both):
                        linked.append((a, node))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in linked], pa.int64()) for k in (0, 1)], ["a", "b"])

    return store(rows.repartition("a", "part").sortWithinPartitions("a", "part", "side").mapInArrow(compare, "a long, b long"), "near-duplicate-links")


def _tiles(met: DataFrame, percent: int) -> DataFrame:
    """Rows of met (element, node, n_shingles) with the leader of their tile; of tiles that hold the same sets, one is kept.

    The leader is the set with the fewest elements of its own. In a group of
    copies that were each edited elsewhere, that is the text they come from,
    to which all are closer than to each other.
    """
    heads = F.expr(f"n_shingles - ({percent} * n_shingles + 99) div 100 + 1")
    own = met.groupBy("node").agg((F.first(heads) - F.count(F.lit(1))).alias("own"))
    rows = met.join(own, "node")
    tiles = rows.groupBy("element").agg(
        F.min_by("node", F.struct("own", "node")).alias("leader"),
        # Texts that share a passage meet in a tile for each of its elements.
        F.struct(F.bit_xor(F.xxhash64("node")), F.bit_xor(F.xxhash64(F.lit(7), "node")), F.count(F.lit(1))).alias("members"),
    )
    once = tiles.groupBy("members").agg(F.min(F.struct("element", "leader")).alias("tile")).select("tile.*")
    return met.join(once, "element")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs.

    A text's set holds its distinct runs of words (five, ASCII letters in
    lower case); a shorter text's whole word sequence is its only element,
    and a text without words, or null, has an empty set linked with nothing.
    Two texts are linked when their sets share at least percent of their
    union. component_id is the smallest doc_id reachable by links. Rows that
    repeat an id are compared like others; rows without an id take part and
    get an id only from others. Columns besides doc_id and text are ignored.
    """
    sets = _sets(docs, words, percent)
    full = sets.where("n_shingles > 0")
    # Equal sets are one node from here on.
    first = [F.first(c).alias(c) for c in ("bits", "wide", "heads")]
    nodes = store(full.groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id"), *first), "shingle-nodes")
    met = nodes.select(F.explode("heads").alias("element"), "node", "n_shingles").repartition("element")
    # The sizes are above 0 anyway; with all columns read here too, the join below needs no second shuffle.
    shared = met.groupBy("element").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.max("n_shingles").alias("size")).where("least <> most and size > 0").select("element")
    met = store(met.join(shared.hint("shuffle_hash"), "element"), "shingle-tiles")
    tiles = store(_tiles(met, percent), "shingle-tiles")

    # First each set is compared with the leader that it meets most often. Large groups join here with one comparison a member.
    met_leader = tiles.where("node <> leader").groupBy("node", "leader").agg(F.count(F.lit(1)).alias("times"))
    leaders = met_leader.groupBy("node").agg(F.max_by("leader", F.struct("times", "leader")).alias("leader"))
    links = _verified(leaders.select("leader", "node"), nodes, docs, words, percent)
    joined = store(connected_components(links), "near-duplicate-groups")

    # Then all other pairs of a tile that no link joins yet, if sizes and bitmaps allow the overlap.
    grouped = tiles.select("element", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_tiles = grouped.groupBy("element").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("element")
    side = grouped.join(open_tiles, "element").join(nodes.select("node", "n_shingles", "bits"), "node")
    a, b = side.alias("a"), side.alias("b")
    fits = (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component")) & _may_link(percent)
    rest = a.join(b, (F.col("a.element") == F.col("b.element")) & fits).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    more = _verified(rest, nodes, docs, words, percent)

    groups = store(connected_components(links.union(more)), "near-duplicate-groups")
    smallest = groups.join(nodes, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(smallest, "component").select("node", "component_id").union(nodes.join(groups, "node", "left_anti").select("node", "doc_id"))
    return sets.select("doc_id", "n_shingles", "node").join(named, "node", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
