"""Each stage of the corpus pipeline on small made-up documents with odd rows, and the filter on labelled ones."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.conftest import scale_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def words(name: str, n: int = 60) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    item = "which of these made up questions would a reader ask about the harbour"
    texts = {1: None, 2: "", 3: words("a"), 4: words("a").replace("a59", "z"), 5: f"{words('head')}\n{words('b')}", 6: f"own start\n{words('b')}", 7: f"{words('c')} {item} {words('d')}", 8: words("b")}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()] + [(None, words("e"), None, None, None), (9, words("f"), "en", "web", 1), (9, words("f"), "en", "web", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df) -> list[str]:
    return sorted(str(r.doc_id) for r in df.collect())


def test_repeated_lines_are_cut_and_emptied_documents_go(spark, docs):
    out = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert out.columns == docs.columns
    assert ids(out) == ["1", "2", "3", "4", "5", "6", "7", "9", "9", "None"]
    cut = next(r for r in out.collect() if r.doc_id == 6)
    assert (cut.text, cut.n_chars) == ("own start", 9)


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    # 4 is an edited copy of 3, and 8 is all of 6 but two words.
    assert ids(out) == ["1", "2", "3", "5", "6", "7", "9", "9", "None"]


def test_documents_with_benchmark_items_go(spark, docs, tmp_path):
    benchmark = [(1, "Which of these made-up questions would a reader ask about the harbour?"), (2, None)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert ids(out) == ["1", "2", "3", "4", "5", "6", "8", "9", "9", "None"]


def test_every_document_is_packed(spark, docs):
    out = corpus_pipeline.pack(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in out) == ids(docs)
    assert max(r.offset + r.length for r in out) <= 4096


def test_good_documents_pass_the_quality_filter(spark):
    data = scale_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(data, "documents.parquet"))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(data, "labels.parquet")).collect()}
    kept = corpus_pipeline.drop_poor_quality(spark, docs, data)
    assert kept.columns == docs.columns
    kept_ids = {r.doc_id for r in kept.select("doc_id").collect()}
    for quality, share in ((1, 0.97), (0, 0.3)):
        of_kind = [i for i, q in labels.items() if q == quality]
        passed = sum(i in kept_ids for i in of_kind) / len(of_kind)
        assert passed >= share if quality else passed <= share
