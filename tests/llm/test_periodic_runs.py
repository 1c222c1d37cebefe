"""Periodic runs against a search of all starts and periods, over made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spanaudit.llm import periodic_runs


def brute_runs(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """Every stretch extended as far as a period carries, smallest period first."""
    found = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(min_length, 2 * q):
                found.setdefault((i, length), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def random_text(rng: random.Random) -> list[str]:
    words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        at, size = rng.randint(0, len(words)), rng.randint(1, 9)
        words[at:at] = words[at : at + size] * rng.randint(1, 5)
    return words


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_match_a_search_of_all_periods(spark, min_length):
    rng = random.Random(min_length)
    texts = [random_text(rng) for _ in range(300)]
    docs = spark.createDataFrame([(i, " \t".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs.periodic_runs(docs, min_length).collect():
        words = texts[row.doc_id]
        expected = brute_runs(words, min_length)
        assert [tuple(r) for r in row.runs] == expected
        assert (row.n_words, row.collapsed) == (len(words), collapsed(words, expected))


def test_odd_rows_keep_their_place(spark):
    texts = [None, "", " \n\x0b", "one", "é " * 30, "é " * 30, "x\x00y " * 13, "word" * 50_000, "\u00a0 " * 12]
    schema = "text string, doc_id int, runs int, collapsed string"
    docs = spark.createDataFrame([(t, i if i != 5 else None, 7, "kept out") for i, t in enumerate(texts)], schema)
    out = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [(out[i].n_words, out[i].collapsed) for i in range(3)] == [(0, "")] * 3
    assert out[4].collapsed == out[None].collapsed == "é" and [tuple(r) for r in out[4].runs] == [(0, 30, 1)]
    assert out[6].collapsed == "x\x00y" and out[7].runs == [] and out[8].collapsed == "\u00a0"
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_long_texts_take_time_in_proportion():
    """One word a hundred thousand times, and a long period many times over."""
    same = np.full(100_000, 7, np.uint64)
    assert periodic_runs.find_runs(same, np.array([0, 100_000])).tolist() == [[0, 100_000, 1]]
    period = np.random.default_rng(1).integers(1, 1 << 60, 3_000).astype(np.uint64)
    assert periodic_runs.find_runs(np.tile(period, 30), np.array([0, 90_000])).tolist() == [[0, 90_000, 3_000]]
