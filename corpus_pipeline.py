"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, data_dir) and works on all rows that the one
before it kept. run() writes every stage's result to the shared work folder
and reads it back, so a failure later on never repeats an earlier stage.

Null and empty texts pass the stages that look for copies and leaks. Rows that
share an id are one document: where one goes, all of them do. Rows without an
id can't be told from others by the stages that drop by id, and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanaudit.llm import decontaminate, jobs, line_dedup, ngram_join, packing, quality
from spanaudit.llm.storage import store, table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores under 0.5."""
    return quality.good_documents(docs, table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts later copies of line runs out of the texts; a document that was nothing else goes."""
    cut = line_dedup.delete_repeated_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    copies = ngram_join.near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = decontaminate.contaminated_spans(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents left into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in data_dir."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
