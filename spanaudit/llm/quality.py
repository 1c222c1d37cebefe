"""Quality scores of texts from random-indexing word vectors and a small network.

Every word has a fixed sparse random vector derived from its hash. A word's
meaning vector is the sum of the random vectors of its neighbours over the
whole corpus, so words used alike get vectors alike, with no labels involved.
A document is described by the mean and the spread of its words' vectors,
which a network of two layers turns into a probability; a temperature fitted
on labelled documents outside the training set calibrates it.

Each word has a vector of its own. The most frequent words make up most of
every text; every task holds their vectors. The vectors of all other words, in
a Spark table that grows with the vocabulary, travel to the texts that hold
them. Texts never travel, and which words are frequent never changes a vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, ByteType, DoubleType, LongType, StructField, StructType

from spanaudit.llm.storage import store, text_batches
from spanaudit.llm.words import SPACE, chunks, word_hashes, word_spans

#: Length of word vectors, a power of two.
DIMENSIONS = 32
#: Neighbours on each side, and non-zero entries of a random vector.
_REACH, _NONZERO = 2, 2
#: Words whose vectors every task holds, at most (10 MB).
COMMON = 1 << 18
#: Frequent words whose contexts are added up together.
_SLICE = 1 << 10
#: Bytes of text whose words are counted together.
_BLOCK_BYTES = 4 << 20
#: Words whose neighbours are added up at a time.
_STRETCH = 1 << 18
#: Bytes of text whose contexts surely add up to less than 2**31: a byte begins one word at most, which has eight entries.
_SUM_BYTES = 1 << 27
#: Vectors are stored as whole numbers of this scale.
_SCALE = 127
#: Labelled documents that the network is fitted on, at most; those with the smallest hash of their id are taken.
TRAINING_ROWS = 20_000
_SEED = 20_240_506

# Kinds of bytes: white space separates, letters and digits form words, and so do runs of other signs.
_KIND = np.full(256, 2, np.uint8)
_KIND[SPACE] = 0
for _first, _last in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _KIND[_first:_last] = 1


def _contexts(vocabulary: np.ndarray, words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Per word of the vocabulary, the sum of its neighbours' random vectors; words are places in the vocabulary."""
    total = np.zeros(len(vocabulary) * DIMENSIONS, np.int32)
    for k in range(_NONZERO):
        bits = (vocabulary >> np.uint64(16 * k)).astype(np.int64)
        place, sign = bits % DIMENSIONS, (1 - 2 * (bits >> 15 & 1)).astype(np.int32)
        for first in range(0, len(words), _STRETCH):
            for step in range(1, _REACH + 1):
                here, there = slice(first, min(first + _STRETCH, len(words) - step)), slice(first + step, first + step + _STRETCH)
                near = text[here] == text[there]
                a, b = words[here][near].astype(np.int64), words[there][near].astype(np.int64)
                np.add.at(total, a * DIMENSIONS + place[b], sign[b])
                np.add.at(total, b * DIMENSIONS + place[a], sign[a])
    return total


def _count_words(columns: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary of all texts, its contexts, and the texts' distinct words one after the other: places in the vocabulary, counts, and each text's border.

    Many tasks do this side by side for whole blocks, so long arrays are few and narrow.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for column in columns:
        for _, offsets, data in chunks(column):
            starts, ends, first = word_spans(_KIND[data], offsets)
            hashes.append(word_hashes(data, starts, ends))
            counts.append(np.diff(first))
    vocabulary = np.unique(np.concatenate([np.unique(h) for h in hashes]))
    for i, h in enumerate(hashes):
        hashes[i] = np.searchsorted(vocabulary, h).astype(np.int32)
    words = np.concatenate(hashes)
    hashes.clear()
    sizes = np.concatenate(counts)
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    contexts = _contexts(vocabulary, words, text)
    size = max(1, len(vocabulary))
    keys = text * np.int64(size)
    del text
    keys += words
    del words
    keys.sort()
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    n = np.diff(new, append=len(keys))
    distinct = keys[new]
    borders = np.searchsorted(distinct, np.arange(len(sizes) + 1) * size)
    return vocabulary, contexts, distinct % size, n, borders


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """The first column of the batches in blocks of some megabytes."""
    held, size = [], 0
    for batch in batches:
        for first in range(0, len(batch), 500):
            held.append(batch.column(0).slice(first, 500))
            size += held[-1].nbytes
            if size >= _BLOCK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _tables(docs: DataFrame) -> DataFrame:
    """The texts in one part per core, so that tables made part by part don't grow in number with the texts."""
    return docs.select("text").coalesce(docs.sparkSession.sparkContext.defaultParallelism)


def _common_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the most frequent words, COMMON at most.

    A task drops its rarest words when it holds too many, so a word at the
    border may be missing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for block in _blocks(batches):
            found = [np.unique(word_hashes(data, *word_spans(_KIND[data], offsets)[:2]), return_counts=True) for column in block for _, offsets, data in chunks(column)]
            words, place = np.unique(np.concatenate([words, *[f[0] for f in found]]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, *[f[1] for f in found]]), len(words)).astype(np.int64)
            if len(words) > 4 * COMMON:
                most = np.sort(np.argpartition(times, -2 * COMMON)[-2 * COMMON :])
                words, times = words[most], times[most]
        often = np.flatnonzero(times > 1)
        if len(often) > COMMON:
            often = often[np.argpartition(times[often], -COMMON)[-COMMON:]]
        yield pa.RecordBatch.from_arrays([pa.array(words[often].view(np.int64)), pa.array(times[often])], ["word", "times"])

    counts = _tables(docs).mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "word").limit(COMMON).select("word").toPandas()
    return np.sort(top["word"].to_numpy(np.int64).view(np.uint64))


def _find(common: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Places of the words among the common ones, len(common) for others."""
    if not len(common):
        return np.zeros(len(words), np.int64)
    place = np.minimum(np.searchsorted(common, words), len(common) - 1)
    return np.where(common[place] == words, place, len(common))


def _unit(sums: np.ndarray) -> np.ndarray:
    """Vectors of length _SCALE in the direction of the sums, in whole numbers."""
    sums = sums.astype(np.float64)
    scaled = sums / np.maximum(np.sqrt((sums * sums).sum(axis=1, keepdims=True)), 1e-9) * _SCALE
    return np.trunc(scaled + np.copysign(0.5, scaled)).astype(np.int8)


def _common_vectors(docs: DataFrame, common: Broadcast) -> np.ndarray:
    """The vectors of the common words, from all texts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros((len(common.value), DIMENSIONS), np.int32), 0
        for block in _blocks(batches):
            more = sum(column.nbytes for column in block)
            if size and size + more > _SUM_BYTES:
                yield from slices(total)
                total[:], size = 0, 0
            size += more
            vocabulary, contexts = _count_words(block)[:2]
            contexts = contexts.reshape(-1, DIMENSIONS)
            place = _find(common.value, vocabulary)
            known = np.flatnonzero(place < len(total))
            for first in range(0, len(known), _SLICE):
                part = known[first : first + _SLICE]
                total[place[part]] += contexts[part]
        yield from slices(total)

    def slices(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(total), _SLICE):
            part = total[first : first + _SLICE].astype(np.int64)
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([_pack(part.reshape(1, -1) << 1 ^ part.reshape(1, -1) >> 63)[0].tobytes()], pa.binary())], ["first", "sums"])

    def add(tables: pa.Table) -> pa.Table:
        total = 0
        for sums in tables["sums"]:
            part = _unpack(np.frombuffer(sums.as_py(), np.uint8).reshape(1, -1))[0]
            total = total + (part >> 1 ^ -(part & 1))
        return pa.table({"first": tables["first"][:1], "vectors": pa.array([_unit(total.reshape(-1, DIMENSIONS)).tobytes()], pa.binary())})

    vectors = np.zeros((len(common.value) + 1, DIMENSIONS), np.int8)  # the last one stands for all other words
    for row in _tables(docs).mapInArrow(gather, "first long, sums binary").groupBy("first").applyInArrow(add, "first long, vectors binary").collect():
        part = np.frombuffer(row.vectors, np.int8).reshape(-1, DIMENSIONS)
        vectors[row.first : row.first + len(part)] = part
    return vectors


def _pack(numbers: np.ndarray) -> np.ndarray:
    """Rows of numbers from 0 as rows of bytes, high bytes side by side: they compress to nearly nothing."""
    return np.ascontiguousarray(numbers.astype("<i8")).view(np.uint8).reshape(*numbers.shape, 8).transpose(0, 2, 1).reshape(len(numbers), -1)


def _unpack(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(len(data), 8, -1).transpose(0, 2, 1)).view("<i8")[:, :, 0]


def _read_blocks(docs: DataFrame, keep: Sequence[str], common: Broadcast | None = None) -> DataFrame:
    """A row per place of a word that is not common: word (its hash), text (hash of the columns keep) and context.

    A context holds seven bits for each entry of the neighbours' random
    vectors: whether there is one, its place and its sign.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value if common else np.zeros(0, np.uint64)
        for batch in batches:
            ids = batch.column(1).to_numpy()
            for row, offsets, data in chunks(batch.column(0)):
                starts, ends, first = word_spans(_KIND[data], offsets)
                words = word_hashes(data, starts, ends)
                text = np.repeat(np.arange(row, row + len(first) - 1), np.diff(first))
                here = np.flatnonzero(_find(known, words) == len(known))
                context = np.zeros(len(here), np.int64)
                for step in (*range(-_REACH, 0), *range(1, _REACH + 1)):
                    there = np.clip(here + step, 0, len(words) - 1)
                    near = (there == here + step) & (text[there] == text[here])
                    for k in range(_NONZERO):
                        bits = (words[there] >> np.uint64(16 * k)).astype(np.int64)
                        context = context << 7 | np.where(near, 64 | bits % DIMENSIONS << 1 | bits >> 15 & 1, 0)
                yield pa.RecordBatch.from_arrays([pa.array(words[here].view(np.int64)), pa.array(ids[text[here]]), pa.array(context)], ["word", "text", "context"])

    return docs.select("text", F.xxhash64(*keep).alias("id")).mapInArrow(read, "word long, text long, context long")


def word_vectors(blocks: DataFrame) -> DataFrame:
    """word, text, times and vector (of length _SCALE, in whole numbers) of every word and text that holds it."""

    def add(word: np.ndarray, text: np.ndarray, context: np.ndarray) -> pa.RecordBatch:
        new = np.concatenate([[True], word[1:] != word[:-1]])
        group = np.cumsum(new) - 1
        sums = np.zeros((group[-1] + 1) * DIMENSIONS, np.int64)
        for k in range(2 * _REACH * _NONZERO):
            entry = context >> 7 * k & 127
            there = entry >= 64
            np.add.at(sums, (group * DIMENSIONS + (entry >> 1) % DIMENSIONS)[there], (1 - 2 * (entry & 1))[there])
        pairs = np.flatnonzero(new | np.concatenate([[True], text[1:] != text[:-1]]))
        vectors = _unit(sums.reshape(-1, DIMENSIONS))[group[pairs]]
        lists = pa.ListArray.from_arrays(np.arange(len(pairs) + 1, dtype=np.int32) * DIMENSIONS, vectors.ravel())
        return pa.RecordBatch.from_arrays([pa.array(word[pairs]), pa.array(text[pairs]), pa.array(np.diff(pairs, append=len(word))), lists], ["word", "text", "times", "vector"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            rows = [c.to_numpy() for c in batch.columns]
            if not len(rows[0]):
                continue
            if held and held[0][0][0] != rows[0][0]:
                yield add(*[np.concatenate(c) for c in zip(*held)])
                held = []
            # The last word may go on in the next batch.
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if last:
                yield add(*[np.concatenate(c) for c in zip(*held, [r[:last] for r in rows])])
                held = []
            held.append([r[last:] for r in rows])
        if held:
            yield add(*[np.concatenate(c) for c in zip(*held)])

    schema = StructType([*[StructField(name, LongType()) for name in ("word", "text", "times")], StructField("vector", ArrayType(ByteType()))])
    return blocks.repartition("word").sortWithinPartitions("word", "text").mapInArrow(merge, schema)


def _pool(vectors: np.ndarray, times: np.ndarray | int, first: np.ndarray) -> np.ndarray:
    """Per stretch of rows from first on, the sums of the vectors and of their squares; exact, so in any order."""
    found = vectors.astype(np.float64)
    weighted = found * times
    out = np.zeros((len(first) - 1, 2 * DIMENSIONS), np.int64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full, :DIMENSIONS] = np.add.reduceat(weighted, first[full], axis=0)
        weighted *= found
        out[full, DIMENSIONS:] = np.add.reduceat(weighted, first[full], axis=0)
    return out


def document_features(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """row (the columns keep) and features (float32 numbers) of every row of docs, with word vectors from all its texts.

    Features are mean and standard deviation of a text's word vectors, zeros
    without words.
    """
    context = docs.sparkSession.sparkContext
    common = context.broadcast(_common_words(docs))
    table = context.broadcast(_common_vectors(docs, common))
    row = StructField("row", docs.select(F.struct(*keep)).schema[0].dataType)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, offsets, data in chunks(batch.column(0)):
                starts, ends, first = word_spans(_KIND[data], offsets)
                place = _find(common.value, word_hashes(data, starts, ends))
                n = np.diff(first)
                rare = np.diff(np.concatenate([[0], np.cumsum(place == len(common.value))])[first])
                sums = _pool(table.value[place], 1, first)
                sums[:, :DIMENSIONS] += _SCALE * n[:, None]  # from 0 on
                packed = [r.tobytes() for r in _pack(sums)]
                yield pa.RecordBatch.from_arrays([*[c.slice(at, len(n)) for c in batch.columns[1:]], pa.array(n), pa.array(rare), pa.array(packed, pa.binary())], ["row", "text", "n", "rare", "sums"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n, rare = (batch.column(i).to_numpy()[:, None] for i in (1, 2))
            sums = _unpack(np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(len(batch), -1))
            sums[:, :DIMENSIONS] -= _SCALE * n
            times, vectors = batch.column(4), batch.column(5)
            first = np.concatenate([[0], np.cumsum(times.value_lengths().fill_null(0).to_numpy())])
            times = times.flatten().to_numpy()
            more = _pool(vectors.flatten().flatten().to_numpy().reshape(-1, DIMENSIONS), times[:, None], first)
            # Equal texts are one here, and their words were counted in each of them.
            copies = np.diff(np.concatenate([[0], np.cumsum(times)])[first])[:, None] // np.maximum(rare, 1)
            sums += more // np.maximum(copies, 1)
            mean, square = np.split(sums / np.maximum(n, 1), 2, axis=1)
            features = np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0))], axis=1) / _SCALE
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.tobytes() for f in features.astype(np.float32)], pa.binary())], ["row", "features"])

    numbers = [StructField(name, LongType()) for name in ("text", "n", "rare")]
    texts = docs.select("text", F.struct(*keep).alias("row"), F.xxhash64("text").alias("id")).mapInArrow(pool, StructType([row, *numbers, StructField("sums", BinaryType())]))
    others = word_vectors(_read_blocks(docs, ["text"], common)).groupBy("text").agg(F.collect_list(F.struct("times", "vector")).alias("words"))
    rows = texts.join(others, "text", "left").select("row", "n", "rare", "sums", "words.times", "words.vector")
    return rows.mapInArrow(describe, StructType([row, StructField("features", BinaryType())]))


@dataclass
class Network:
    """Two dense layers; temperature divides the last layer's output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum((x - self.centre) / self.scale @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, width: int = 32, epochs: int = 40, batch: int = 256) -> Network:
    """Trained on four fifths of the rows, its temperature on the rest.

    With labels of one kind only, or none, every text gets the probability of
    the labels seen (0.5 without any).
    """
    random = np.random.default_rng(_SEED)
    size = x.shape[1]
    if len(np.unique(y)) < 2:
        seen = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
        return Network(np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1), np.zeros(1), float(np.log(seen / (1 - seen))))
    order = random.permutation(len(x))
    held, kept = np.split(order, [len(x) // 5])
    net = Network(x[kept].mean(0), x[kept].std(0) + 1e-4, random.normal(0, (2 / size) ** 0.5, (size, width)), np.zeros(width), random.normal(0, width**-0.5, width), 0.0)
    weights = [net.hidden, net.hidden_bias, net.out, np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(kept), max(1, len(kept) // batch)):
            step += 1
            z = (x[rows] - net.centre) / net.scale
            h = np.maximum(z @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (h > 0)
            for w, g, (m, v) in zip(weights, (z.T @ back + 1e-4 * weights[0], back.sum(0), h.T @ error, error.sum(keepdims=True)), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.out_bias = float(weights[3][0])
    logits = net.logits(x[held])
    loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t).mean() if len(held) else t
    net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",), rows: int = TRAINING_ROWS) -> DataFrame:
    """The columns keep of every row of docs, and score (0 to 1, higher: good quality likelier).

    labels holds doc_id and label (0 or 1) of documents to learn from; at most
    rows of them are used. keep must hold doc_id. Scores depend on the text
    alone. Null and empty texts get the score of a text without words;
    repeated rows are scored one by one; empty docs or labels are no error.
    A column of docs named score is replaced.
    """
    keep = [c for c in keep if c != "score"]
    with text_batches(docs.sparkSession):
        described = store(document_features(docs, keep), "text-features")
    known = labels.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    learnt = described.select(F.col("row.doc_id").alias("doc_id"), "features").join(F.broadcast(known.select("doc_id", F.col("label").cast("long"))), "doc_id")
    learnt = learnt.orderBy(F.xxhash64("doc_id"), "doc_id", "label", "features").limit(rows).collect()
    x = np.array([np.frombuffer(r.features, np.float32) for r in learnt], np.float64).reshape(-1, 2 * DIMENSIONS)
    network = fit_network(x, np.array([r.label for r in learnt], np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([np.frombuffer(f.as_py(), np.float32) for f in batch.column(1)]).reshape(-1, 2 * DIMENSIONS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probabilities(x), pa.float64())], ["row", "score"])

    scored = described.mapInArrow(score, StructType([described.schema["row"], StructField("score", DoubleType())]))
    return scored.select("row.*", "score")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document belongs to the third that is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) of every document.

    labels needs doc_id and quality. Documents of the held-out third are
    never learnt from, though their words count in the word vectors.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality_scores(docs, known).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without those scored under 0.5, columns as given; learns as score_documents does.

    Only ids and hashes of texts go through the scoring, so texts are not
    moved for it. Rows of one id with different texts are judged one by one.
    """
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    short = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    poor = quality_scores(short, known, keep=["doc_id", "text_hash"]).where("score < 0.5").select(F.col("doc_id").alias("id of poor"), "text_hash").distinct()
    return docs.join(poor, F.xxhash64(docs["text"]).eqNullSafe(poor["text_hash"]) & docs["doc_id"].eqNullSafe(poor["id of poor"]), "left_anti")
