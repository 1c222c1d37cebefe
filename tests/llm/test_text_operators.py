"""Operators on texts against plain Python versions, over small rows with odd cases.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spanaudit.llm import decontaminate, license_scan, line_dedup, ngram_join, packing, personal_data, quality, suffix_dedup, token_records
from spanaudit.llm.words import word_hashes
from spanaudit.llm.tokens import TextEncoder
from spanaudit.session import checkpoint_root

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, rank int"


def words(name: str, n: int = 60) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


ODD = [None, "", " ", "\n\n", "a", "é😀 ü", "x" * 30_000, "two words", "\x00 nul", "tab\tand  blanks \n"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, exact and near copies, a repeated row and a row without an id; rank is a column of the user."""
    near = words("near").replace("near59", "last")
    rows = [(i, t, 1) for i, t in enumerate(ODD)] + [(20, words("near"), 1), (21, near, 1), (22, words("near"), 1), (22, words("near"), 1), (30, words("own"), 1), (None, words("near"), 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_line_runs_stay_once(spark, docs, empty):
    passage = "\n".join([words("p", 20), words("q", 20), "", words("r", 20), "tail x"])
    texts = {1: "head\n" + passage + "\nown", 2: "other\n" + passage + "\nelse", 3: words("p", 20), 4: passage, 5: None}
    out = line_dedup.delete_repeated_lines(spark.createDataFrame([(i, t, 1) for i, t in texts.items()], SCHEMA))
    assert {r.doc_id: r.text for r in out.collect()} == texts | {2: "other\nelse", 4: ""}
    assert line_dedup.delete_repeated_lines(docs).count() == docs.count()
    assert line_dedup.delete_repeated_lines(empty).count() == 0


def test_suffix_array_and_repeated_starts():
    rng = random.Random(3)
    for _ in range(100):
        text = np.array([rng.randint(1, 3) for _ in range(rng.randint(0, 50))] + [0], np.int16)
        assert suffix_dedup.suffix_array(text, 10_000).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 40))) for _ in range(4)]
        seen = Counter(t[i : i + 5] for t in texts for i in range(len(t) - 4))
        assert [f.tolist() for f in suffix_dedup.repeated_starts(texts, 5)] == [[seen[t[i : i + 5]] > 1 for i in range(len(t) - 4)] for t in texts]


def test_repeated_bytes_are_removed_everywhere(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    want = []
    for doc_id, t in rows:
        keep = bytearray(b"\1" * len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                keep[i : i + 200] = bytes(200)
        want.append((doc_id, bytes(b for b, k in zip(t, keep) if k), len(re.findall(b"\0+", bytes(keep)))))
    got = [(r.doc_id, bytes(r.kept), r.n_spans) for r in suffix_dedup.delete_repeated_bytes(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert suffix_dedup.delete_repeated_bytes(empty).count() == 0


def test_token_ids_are_the_tokenizers_own():
    rng = random.Random(5)
    pieces = ["a", "B", "é", " ", "  ", "\n", "\t", "1", "!", "'s", "\x1c", "ß", "<|endoftext|>"]
    texts = ["".join(rng.choice(pieces) for _ in range(12)) for _ in range(500)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(os.path.join(TOKENIZERS, name), cached_words=50)
        assert all(encoder.ids(t).tolist() == encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts)


def test_words_that_differ_by_capitals_or_an_end_mark_are_encoded_once():
    encoder = TextEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    texts = ["Harbour harbour. HARBOUR, harbour!\nharbour", "a\x01b \x01 c... d?! <|ENDOFTEXT|> Σ. A\u0301. It's. x_.", "<|endoftext|> Harbour."]
    encoder.ids(texts[0])
    assert set(encoder.known) == {"harbour", ".", ",", "!"}
    assert all(encoder.ids(t).tolist() == encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts)


def test_texts_are_scored_in_short_batches(spark, docs, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, seen, describe = spark.conf.get(setting), [], quality.document_features

    def features(*args):
        seen.append(int(spark.conf.get(setting)))
        return describe(*args)

    monkeypatch.setattr(quality, "document_features", features)
    scores = quality.quality_scores(docs, spark.createDataFrame([(20, 1), (30, 0)], "doc_id long, label int"))
    assert scores.count() == docs.count()
    assert seen == [2_000]
    assert spark.conf.get(setting) == before


def test_token_files_round_trip(docs, empty):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    encoder, start = TextEncoder(path), 0
    got = token_records.read_token_records(token_records.write_token_records(docs, path)).orderBy("start").collect()
    for row, source in zip(got, docs.orderBy("doc_id", "text").collect(), strict=True):
        ids = [*encoder.ids(source.text).tolist(), 0]
        assert (row.doc_id, row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (source.doc_id, start, ids)
        start += len(ids)
    assert token_records.token_table(token_records.write_token_records(empty, path)).count() == 0
    damaged = bytearray(token_records.frame(b"abcd"))
    damaged[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(damaged))


def test_near_duplicates_match_all_pairs(docs, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect() if r.doc_id is not None}
    assert got[20] == (56, 20) and got[21] == (56, 20) and got[22] == (56, 20) and got[30] == (56, 30)
    assert got[0] == (0, 0) and got[3] == (0, 3) and got[7] == (1, 7)
    assert ngram_join.near_duplicates(empty).count() == 0


def test_licences_named_and_quoted(spark, docs, empty):
    texts = {1: "The MIT  License; cc-by\nApache License mit license", 2: "Licensed under CC BY-NC 4.0.", 3: "nothing"}
    rows = {r.doc_id: r for r in license_scan.license_labels(spark.createDataFrame([(i, t, 1) for i, t in texts.items()], SCHEMA)).collect()}
    assert tuple(rows[1])[1:6] == (9, 4, 1, 7, "apache,cc-by,mit")
    assert rows[2].labels == "cc-by,cc-by-nc" and rows[3].labels == "" and rows[3].first_word is None
    assert license_scan.license_labels(docs).count() == docs.count() and license_scan.license_labels(empty).count() == 0


def test_personal_data_and_words_that_disclose_it(spark, docs, empty):
    rows = [(i, f"note {i} zorblatt wrote from boss@corp.example today the") for i in range(6)]
    rows += [(100 + i, f"the other {i} note today") for i in range(60)] + [(200, "who is Zorblatt?"), (201, "1.2.3.4.5.6.7.8 999.1.2.3.4 +1 (171) 555-2028"), (202, "a@b.co_x@c.de 4111111111111111")]
    out = {r.doc_id: r.spans for r in personal_data.personal_data_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[200] == "term:7:15" and out[100] == ""
    assert out[201] == "ip:0:7,ip:8:15,phone:28:45"
    assert out[202] == "email:0:6,email:6:13,card:14:30"
    assert personal_data.sanitise(docs).columns == docs.columns and personal_data.sanitise(empty).count() == 0


def test_words_beside_a_value_mentioned_once_disclose_it(spark):
    # Made-up people and addresses.
    rows = [(i, f"plain talk number {i} of many\nand more talk {i}") for i in range(3000)]
    rows += [(5000, "ask Quimbelby at quimbelby@corp.example for more"), (5001, "Quimbelby of many")]
    rows += [(6000 + i, f"dear Frandolin {i}\nplain talk {i}\nmail u{i}@frand.example") for i in range(12)]
    found = {(r.word, r.value) for r in personal_data.disclosing_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert ("ask", "quimbelby@corp.example") in found and ("frandolin", "@frand.example") in found
    assert not {"plain", "talk", "many", "more", "corp"} & {word for word, _ in found}


def test_counting_words_takes_little_memory():
    texts = pa.array([" ".join(str(k * k % 9973) for k in range(i, i + 500)) for i in range(4000)])
    quality._count_words([texts])  # fills tables kept for later calls
    tracemalloc.start()
    vocabulary, _, _, n, _ = quality._count_words([texts])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n.sum() == 2_000_000 and len(vocabulary) > 1000
    assert peak < 60 * n.sum()


def test_quality_learns_and_takes_odd_rows(spark, docs, empty):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["BUY!!", "NOW!!", "WIN!!"] if i % 2 else ["the", "tree", "grows", "slowly"]) for _ in range(40))) for i in range(600)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")
    out = quality.score_documents(corpus, labels).where("held_out").collect()
    assert np.mean([r.predicted == 1 - r.doc_id % 2 for r in out]) > 0.95
    assert quality.score_documents(docs, labels).where("score between 0 and 1").count() == docs.count()
    assert quality.score_documents(empty, labels.limit(0)).count() == 0


def test_every_word_has_its_own_vector(spark, docs):
    texts = ["red fox runs home", "red dog runs home", "red fox", None, "", "alone"]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, block long").repartition(3)
    vectors = {r.word: np.array(r.vector) for r in quality.word_vectors(quality._read_blocks(corpus, ["doc_id"])).collect()}
    assert len(vectors) == len({w for t in texts if t for w in t.split()})
    lengths = sorted(round(float(np.linalg.norm(v)) / 127, 1) for v in vectors.values())
    assert lengths == [0.0] + [1.0] * 5  # a word without neighbours has no direction

    found = {r.row.doc_id: np.frombuffer(r.features, np.float32) for r in quality.document_features(corpus, corpus.columns).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 5]
    red, fox = (vectors[h] for h in word_ids("red", "fox"))
    assert np.allclose(found[2][: quality.DIMENSIONS], (red.astype(float) + fox) / 2 / 127, atol=1e-4)
    assert not found[3].any() and not found[4].any()


@pytest.mark.parametrize("common", [4, 1 << 18])
def test_features_are_the_same_whichever_words_are_common(spark, monkeypatch, common):
    """Against the vectors of all words, which travel to no text here; some texts are copies."""
    monkeypatch.setattr(quality, "COMMON", common)
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts += texts[:20]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    vectors = {r.word: np.array(r.vector) / 127 for r in quality.word_vectors(quality._read_blocks(corpus, ["doc_id"])).collect()}
    found = {r.row.doc_id: np.frombuffer(r.features, np.float32) for r in quality.document_features(corpus, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        own = np.array([vectors[h] for h in word_ids(*text.split())])
        assert np.allclose(found[i], np.concatenate([own.mean(0), own.std(0)]), atol=1e-5)


def test_scoring_stores_less_than_the_texts(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{rng.randrange(10**5):x}" for _ in range(400))) for i in range(1500)]
    folder = checkpoint_root(spark).removeprefix("file:")
    stored = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)
    before = stored()
    quality.quality_scores(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, label int"))
    assert 0 < stored() - before < sum(len(text) for _, text in rows)


def word_ids(*texts: str) -> list[int]:
    """Hashes of single words, as signed numbers."""
    hashes = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        hashes += word_hashes(data, np.array([0]), np.array([len(data)])).view(np.int64).tolist()
    return hashes


def test_benchmark_items_are_found_with_edits(spark, docs, empty):
    item = words("question", 20)
    edited = item.upper().replace("QUESTION7 ", "QUESTlON7, ")
    rows = [(1, "é before. " + item + " after", 1), (2, edited, 1), (3, item[:60], 1)]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contaminated_spans(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert set(found) == {1, 2} and (found[1].first_char, found[1].end_char, found[1].edits) == (10, 10 + len(item), 0)
    assert decontaminate.contaminated_spans(docs, benchmark).count() == decontaminate.contaminated_spans(empty, benchmark).count() == 0


def test_packed_sequences_hold_every_piece_once(spark, docs, empty):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    encoder = TextEncoder(path)
    rows = packing.pack_documents(docs, path, capacity=64, open_sequences=4).collect()
    used: dict[int, list] = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in used.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 64
    want = Counter()
    for d in docs.collect():
        ids = np.array([*encoder.ids(d.text), 1], "<u4")
        want.update((d.doc_id, s, zlib.crc32(ids[s : s + 64])) for s in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.start, r.ids_crc32) for r in rows) == want
    assert packing.pack_documents(empty, path).count() == 0
