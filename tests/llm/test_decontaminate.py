"""Benchmark items in texts: many short items, and a plain search of all places; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from spanaudit.llm import decontaminate


def test_many_short_items_and_texts_lose_no_match():
    rng = random.Random(1)
    items = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20))) for i in range(190_000)]
    planted = {10: 5, 5_000: 99_999, 9_990: 189_999}
    texts = [(items[planted[i]][1] if i in planted else "plain").encode() for i in range(10_000)]
    index = decontaminate.ItemIndex.build(items, 0.1)
    data = np.frombuffer(b"".join(texts), np.uint8)
    found = index.bands(data, np.cumsum([0, *map(len, texts)]))
    assert {(text, item) for text, item, _ in found} >= set(planted.items())


def edits_of_best_place(item: str, text: str) -> int:
    """Fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_matches_equal_a_search_of_all_places(spark):
    rng = random.Random(2)
    items = ["".join(rng.choices("abcd", k=n)) for n in (40, 60, 90)]
    texts = []
    for i in range(60):
        item = list(items[i % 3])
        for _ in range(rng.randint(0, 12)):
            item[rng.randrange(len(item))] = rng.choice(["", "x", "ay"])
        texts.append("".join(rng.choices("efgh", k=15)) + "".join(item) + "".join(rng.choices("efgh", k=rng.randint(0, 9))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated_spans(docs, benchmark).collect()}
    near = {(i, k): edits_of_best_place(item, text) for i, text in enumerate(texts) for k, item in enumerate(items)}
    assert found == {key for key, edits in near.items() if edits <= len(items[key[1]]) // 10}
