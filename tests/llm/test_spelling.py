"""Grouping of spellings against a comparison of all pairs of words; all words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from spanaudit.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_forms(texts: list[str | None], min_letters: int, min_count: int, times: int) -> set[tuple]:
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in found.items() if len(w) >= min_letters and k >= min_count}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: vs[0] for w, vs in near.items() if vs and n[vs[0]] >= times * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_forms_match_all_pairs(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", "12 34", "Überall überall Überal Überal", "STRASSEN strassen Straßen"]
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(1, 9)))
        written = [word] * rng.choice([1, 2, 8, 70])
        for _ in range(rng.randint(0, 12)):
            at = rng.randint(0, len(word))
            written += [word[:at] + rng.choice(["", "b", "a"]) + word[at + rng.randint(0, 1) :]] * rng.randint(1, 3)
        texts.append("-".join(written))
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    for limits in [(7, 2, 10), (2, 1, 2), (4, 1, 1000)]:
        rows = [tuple(r) for r in spelling.variant_forms(docs, *limits).collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == brute_forms(texts, *limits)
    assert spelling.variant_forms(docs.limit(0)).count() == 0


def test_roots_follow_chains(spark):
    chain = ["abcdefg", "abcdefh", "abcdeih", "abcdjih", "abckjih", "ablkjih"]
    text = " ".join(w for k, w in enumerate(chain) for _ in range(2 * 3**k))
    out = spelling.variant_forms(spark.createDataFrame([(text,)], "text string"), times=3).collect()
    assert {r.word: r.root for r in out} == dict.fromkeys(chain, chain[-1])
