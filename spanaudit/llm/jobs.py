"""Jobs over a folder of corpus tables, each a function of (spark, data_dir).

The tables documents, labels, benchmark, embeddings and pages lie in data_dir as
<name>.parquet. Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spanaudit.llm import decontaminate, license_scan, line_dedup, nearest, ngram_join, packing, personal_data, quality, suffix_dedup, token_records, warc
from spanaudit.llm.storage import table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of line runs of 50 words or more."""
    return line_dedup.delete_repeated_lines(table(spark, data_dir, "documents"))


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 200 or more that occur elsewhere too."""
    return suffix_dedup.delete_repeated_bytes(table(spark, data_dir, "documents"), texts=False)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens written to framed binary files, and described as read back from them."""
    files = token_records.write_token_records(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_records.token_table(files)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share at least 80 % of their five-word runs."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_scan.license_labels(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labels outside the held-out third."""
    return quality.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where documents hold a whole benchmark item, edited or not."""
    return decontaminate.contaminated_spans(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and words that disclose it."""
    return personal_data.personal_data_digest(table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all embeddings."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, equal ones once, and described as read back from them."""
    return warc.page_records(warc.write_warc(table(spark, data_dir, "pages")))
