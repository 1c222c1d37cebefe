"""Archives written and read back; all pages are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import pytest

from spanaudit.llm import warc

SCHEMA = "html string, page_id long, url string, payload int, digest string"


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(2)
    rows = [(None, 1, None), ("", 2, "http://a.example/x y\r\nz"), ("<p>é😀</p>\r\n\r\nWARC/1.1", 3, ""), ("copy", 9, "u"), ("copy", 4, "u"), ("copy", 4, "u"), ("copy", None, "u"), ("only", None, "u")]
    # Text that gzip can't shrink, so that archives span several ranges.
    rows += [("".join(chr(rng.randint(32, 0x2000)) for _ in range(rng.choice([10, 3_000, 40_000]))), i, f"http://b.example/{i}") for i in range(10, 60)]
    return spark.createDataFrame([(*r, 1, "own") for r in rows], SCHEMA).repartition(3).cache()


def expected(rows, least: int = 0) -> list[tuple]:
    data = [(r.page_id, (r.html or "").encode()) for r in rows]
    out = []
    for page_id, payload in data:
        original = min((i for i, p in data if p == payload and i is not None), default=None)
        revisit = len(payload) >= least and original is not None and original != page_id
        out.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", original if revisit else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 1, 5])
def test_pages_come_back(pages, least):
    archives = warc.write_warc(pages, revisit_from=least)
    assert sorted(map(tuple, warc.page_records(archives).collect()), key=str) == expected(pages.collect(), least)


def test_each_record_is_read_once_whatever_the_ranges(pages):
    archives = warc.write_warc(pages, file_bytes=200_000)
    assert archives.count() > 3
    whole = {(r.path, r.at): r for r in warc.read_warc(archives).collect()}
    stored = {r.record_id: r.payload.decode() for r in whole.values() if r.type == "response"}
    texts = {f"urn:page:{'' if r.page_id is None else r.page_id}": r.html or "" for r in pages.where("html <> 'copy' or page_id = 4 or html is null").collect()}
    assert {k: v for k, v in texts.items() if k in stored} == stored
    for split in (1_000, 7_777, 65_536):
        parts = warc.read_warc(archives, split_bytes=split).collect()
        assert len(parts) == len(whole) and {(r.path, r.at): r for r in parts} == whole


def test_foreign_and_damaged_archives(spark, tmp_path):
    """An archive with plain magic numbers between records, another file's header fields, and a cut end."""
    one = warc.record({"WARC-Type": "resource", "warc-record-id": "<urn:x:1>", "Content-Type": "text/plain"}, b"payload \x1f\x8b\x08")
    two = gzip.compress(b"WARC/1.0\r\nwarc-type:metadata\r\nContent-Length:2\r\n\r\nok\r\n\r\n")
    path = os.path.join(tmp_path, "a.warc.gz")
    with open(path, "wb") as f:
        f.write(b"\x1f\x8b\x08 none" + one + gzip.compress(b"no record") + b"\x1f\x8b" + two + one[:-9])
    size = os.path.getsize(path)
    for split in (5, 64, 1 << 20):
        rows = warc.read_warc(spark.createDataFrame([(path, size)], "path string, bytes long"), split).orderBy("at").collect()
        assert [(r.type, r.record_id, bytes(r.payload)) for r in rows] == [("resource", "urn:x:1", b"payload \x1f\x8b\x08"), ("metadata", "", b"ok")]


def test_no_pages(pages):
    assert warc.page_records(warc.write_warc(pages.limit(0))).count() == 0
