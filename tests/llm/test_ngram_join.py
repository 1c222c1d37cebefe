"""Near-duplicate groups against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import random

from spanaudit.llm import ngram_join


def brute_groups(texts: dict[int, str], words: int = 5) -> dict[int, int]:
    def shingles(text: str) -> set[tuple[str, ...]]:
        w = text.split()
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_match_all_pairs(spark):
    """Texts edited from templates: some link to their template only, some to each other, some to none."""
    rng = random.Random(8)
    texts: dict[int, str] = {}
    for t in range(6):
        template = [f"t{t}w{i}" for i in range(rng.choice([12, 60, 300]))]
        for _ in range(35):
            copy = list(template)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts[rng.randrange(10**6)] = " ".join(copy)
    out = ngram_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in out.collect()} == brute_groups(texts)


def test_only_texts_to_be_compared_are_moved(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(2000)] + [(None, None)], "id long, text string")
    wanted = [None, *range(0, 2000, 50)]
    found = ngram_join._among(docs, spark.createDataFrame([(i,) for i in wanted], "doc_id long")).collect()
    assert {r.id for r in found} >= set(wanted) and len(found) < 60
    assert all(r.text == (r.id if r.id is None else f"text {r.id}") for r in found)
