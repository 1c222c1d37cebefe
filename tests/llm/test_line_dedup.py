"""Deleted line runs against a plain search of all runs; all lines are made up."""

from __future__ import annotations

import random

from spanaudit.llm import line_dedup


def brute_dedup(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Cuts every later copy of a shortest run, forwards or backwards, that holds min_words words."""
    places: dict[tuple, list[tuple[int, int, int]]] = {}
    for doc, text in texts.items():
        lines = [(i, x) for i, x in enumerate(text.split("\n")) if x.strip()]
        for way in (1, -1):
            read = lines[::way]
            for i in range(len(read)):
                for j in range(i, len(read)):
                    if sum(len(x.split()) for _, x in read[i : j + 1]) >= min_words:
                        ends = read[i][0], read[j][0]
                        places.setdefault((way, *(x for _, x in read[i : j + 1])), []).append((doc, min(ends), max(ends)))
                        break
    cut: dict[int, set[int]] = {doc: set() for doc in texts}
    for found in places.values():
        original = min(found)
        for doc, first, last in found:
            cut[doc].update(i for i in range(first, last + 1) if doc != original[0] or i > original[2])
    return {doc: "\n".join(x for i, x in enumerate(text.split("\n")) if i not in cut[doc]) for doc, text in texts.items()}


def test_cuts_match_a_search_of_all_runs(spark):
    rng = random.Random(4)
    lines = ["a", "b c", "d e f", "g", "", "h i j k l m"]
    texts = {i: "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14))) for i in range(60)}
    out = line_dedup.delete_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), min_words=6)
    assert {r.doc_id: r.text for r in out.collect()} == brute_dedup(texts, 6)


def test_lines_repeated_on_the_spot_keep_one_passage(spark):
    line = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "\n".join([line] * 20)), (2, "\n".join(["head", *[line] * 6]))], "doc_id long, text string")
    out = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.delete_repeated_lines(docs).collect()}
    assert out == {1: ("\n".join([line] * 5), 15), 2: ("head", 6)}
