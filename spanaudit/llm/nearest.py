"""Nearest neighbours by largest inner product, found along several Hilbert curves.

Vectors are projected to a few random directions, shifted, and ordered along
a Hilbert curve, which keeps close points close in the order. Every ordering
is cut into blocks of equal numbers of vectors; a query is compared with the
vectors of its own block and the two beside it. What one curve separates,
another projection and shift keeps together. The finds of all curves are
merged and ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from spanaudit.llm.storage import store

#: Orderings, directions of a projection, and bits of a coordinate.
CURVES, DIRECTIONS, BITS = 12, 4, 8
#: Blocks of an ordering. Vectors without any clusters need windows in proportion to their number, so a block is a share of them.
BLOCKS = 20
#: Distinct vectors of a block for each neighbour wanted, at least; fewer vectors make fewer blocks, down to one that holds all.
LEAST = 5
#: Vectors of a block that one task holds; larger blocks are spread over tasks.
HELD = 20_000
_SEED = 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of rows of whole coordinates below 2**bits."""
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    # From the coarsest halving down, undo the turns and mirrorings of the curve in each cell.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            upper = x[i] >> bit & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | (c ^ flip) >> bit & 1
    return key


def _curve_keys(x: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """A key per vector and curve. One more coordinate gives all vectors the same length, which makes the largest inner product the least distance."""
    size = np.linalg.norm(x, axis=1, keepdims=True)
    x = x / size if query else x / longest
    x = np.hstack([x, np.zeros_like(size) if query else np.sqrt(np.maximum(0, 1 - (size / longest) ** 2))])
    random = np.random.default_rng(_SEED)
    keys = []
    for _ in range(CURVES):
        axes = np.linalg.qr(random.normal(size=(x.shape[1], min(DIRECTIONS, x.shape[1]))))[0]
        # Coordinates of unit vectors spread by about the root of their dimension.
        place = 0.5 + x @ axes * np.sqrt(x.shape[1]) / 6 + random.uniform(-0.1, 0.1, axes.shape[1])
        keys.append(hilbert_keys((np.clip(place, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS))
    return np.stack(keys, axis=1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product with each query, as far as the curves find them.

    Both tables need vec_id and embedding (equally long arrays of numbers).
    Null ids and embeddings, and those that are all zero or hold a null or a
    non-finite number, take no part. A query is never its own neighbour.
    Returns query_id, rank (from 1), vec_id and score (the inner product in
    double precision), ties to the smaller vec_id; fewer than k rows a query
    if there are not as many vectors. Equal vectors are compared once.
    """
    kind = "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "<f8"
    element = "float" if kind == "<f4" else "double"

    def packed(df: DataFrame) -> DataFrame:
        good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids: dict[bytes, list[int]] = {}
                size: dict[bytes, float] = {}
                for vec_id, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                    x = x.values.to_numpy().astype(kind) + 0.0  # no negative zeros
                    ids.setdefault(key := x.tobytes(), []).append(vec_id)
                    size[key] = float(np.linalg.norm(x.astype(float)))
                yield pa.RecordBatch.from_arrays([pa.array(list(ids), pa.binary()), pa.array(list(ids.values()), pa.list_(pa.int64())), pa.array(list(size.values()), pa.float64())], ["vector", "ids", "size"])

        rows = df.where("vec_id is not null and embedding is not null").where(good)
        return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element}>")).mapInArrow(pack, "vector binary, ids array<long>, size double")

    # Of equal vectors only the k + 1 smallest ids can be among anyone's neighbours.
    first = packed(vectors).withColumn("ids", F.slice(F.array_sort("ids"), 1, k + 1))
    points = first.groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids"), F.first("size").alias("size"))
    points = store(points, "distinct-vectors")
    count, longest = points.agg(F.count(F.lit(1)), F.max("size")).first()
    asked = store(packed(queries).select("vector", F.explode("ids").alias("query_id")), "query-vectors")

    def keyed(df: DataFrame, query: bool) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = np.stack([np.frombuffer(v, kind) for v in batch.column(0).to_pylist()]).astype(float)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(_curve_keys(x, longest, query)), pa.list_(pa.int64()))], ["vector", "ids", "keys"])

        return df.mapInArrow(add, "vector binary, ids array<long>, keys array<long>")

    candidates = store(keyed(points.select("vector", "ids"), False), "curve-keys")
    blocks = max(1, min(BLOCKS, (count or 0) // (LEAST * max(k, 1))))
    shares = [i / blocks for i in range(1, blocks)]
    borders = candidates.agg(*[F.percentile_approx(F.col("keys")[c], shares, 10_000) for c in range(CURVES)]).first() if shares else [[]] * CURVES
    # Where many vectors share a key, borders coincide; one of them is kept, so that no block between two others is empty.
    edges = F.array(*[F.array(*[F.lit(int(e)) for e in sorted(set(b or []))]).cast("array<long>") for b in borders])
    placed = F.posexplode(F.transform("keys", lambda key, c: F.size(F.filter(F.get(edges, c), lambda e: e <= key))))
    parts = max(1, -(-(count or 0) // (blocks * HELD)))
    held = candidates.select("vector", "ids", placed.alias("curve", "block")).withColumn("part", F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int"))
    sought = keyed(asked.select("vector").distinct().withColumn("ids", F.array().cast("array<long>")), True)
    sought = sought.select("vector", "ids", placed.alias("curve", "own")).select("vector", "ids", "curve", F.explode(F.sequence(F.col("own") - 1, F.col("own") + 1)).alias("block"))
    sought = sought.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    rows = held.withColumn("asks", F.lit(0)).unionByName(sought.withColumn("asks", F.lit(1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted: the vectors of a block, then the queries that look into it.
        block, near, ids = None, [], []
        table = np.zeros((0, 0))
        for batch in batches:
            columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in range(2, 6)]
            change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            out = []
            for a, b in zip([0, *change], [*change, batch.num_rows]):
                key, asks = tuple(int(c[a]) for c in columns[:3]), columns[3][a]
                vectors_here = batch.column(0).slice(a, b - a).to_pylist()
                if key != block:
                    block, near, ids = key, [], []
                if not asks:
                    near += vectors_here
                    ids += batch.column(1).slice(a, b - a).to_pylist()
                    table = np.zeros((0, 0))
                elif near:
                    table = table if len(table) else np.stack([np.frombuffer(v, kind) for v in near]).astype(float)
                    for begin in range(0, len(vectors_here), 256):
                        some = vectors_here[begin : begin + 256]
                        x = np.stack([np.frombuffer(v, kind) for v in some]).astype(float)
                        scores = x @ table.T
                        # A few more than needed, as the last bits of these products depend on the block.
                        most = min(k + 8, len(near))
                        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                        for vector, q, chosen in zip(some, x, best):
                            exact = (table[chosen] * q).sum(axis=1)
                            found = sorted((-float(s), i) for s, p in zip(exact, chosen) for i in ids[p])[: k + 1]
                            out.append((vector, [{"minus": s, "vec_id": i} for s, i in found]))
            yield pa.RecordBatch.from_arrays([pa.array([v for v, _ in out], pa.binary()), pa.array([f for _, f in out], pa.list_(pa.struct([("minus", pa.float64()), ("vec_id", pa.int64())])))], ["vector", "found"])

    tiles = rows.select("vector", "ids", "curve", "block", "part", "asks").repartition("curve", "block", "part").sortWithinPartitions("curve", "block", "part", "asks")
    found = tiles.mapInArrow(compare, "vector binary, found array<struct<minus:double,vec_id:long>>")
    merged = found.groupBy("vector").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, k + 1).alias("found"))
    others = F.filter("found", lambda f: f["vec_id"] != F.col("query_id"))
    ranked = asked.join(merged, "vector").select("query_id", F.posexplode(F.slice(others, 1, k)).alias("place", "f"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("f.vec_id").alias("vec_id"), (-F.col("f.minus")).alias("score"))
