"""Finds licence notices in texts by a positional index of rare licence words.

Every notice known here is a word sequence. Its rarest words, by inverse
document frequency over all notices, are its anchors: an anchor found in a
text says where the notice would begin. Anchors that agree on the beginning
are one candidate, whose other words are then compared at their places, and
whose key phrase must stand there in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.words import LOWER, chunks, word_hashes, word_spans

#: Short names of licences that count wherever they stand in full: phrase, label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Passages of public licence notices: label, passage, key phrase that must stand in it in full.
NOTICES = [
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("lgpl", "modify it under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("public-domain", "this is free and unencumbered software released into the public domain", "released into the public domain"),
]

#: Anchors of a notice, and the share of its words that must stand at their places.
ANCHORS, SHARE = 3, 0.7
_SLOTS = 1 << 16

# ASCII letters, digits and everything beyond ASCII form words.
_WORD = np.zeros(256, np.uint8)
for _first, _last in ((48, 58), (97, 123), (128, 256)):
    _WORD[_first:_last] = 1


def _hashes(phrase: str) -> np.ndarray:
    data = np.frombuffer(phrase.encode(), np.uint8)
    starts, ends, _ = word_spans(_WORD[data], np.array([0, len(data)]))
    return word_hashes(data, starts, ends)


class NoticeIndex:
    """Anchor words with their postings (notice, place in it)."""

    def __init__(self) -> None:
        self.words = [_hashes(p) for p in NAMES] + [_hashes(p) for _, p, _ in NOTICES]
        self.labels = [*NAMES.values(), *[label for label, _, _ in NOTICES]]
        self.keys = [None] * len(NAMES) + [_hashes(k) for _, _, k in NOTICES]
        spread = Counter(w for words in self.words for w in set(words.tolist()))
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for notice, words in enumerate(self.words):
            # A short name needs one anchor, since all of it must match anyway.
            count = 1 if self.keys[notice] is None else ANCHORS
            for place in sorted(range(len(words)), key=lambda i: (spread[int(words[i])], i))[:count]:
                self.postings.setdefault(int(words[place]), []).append((notice, place))
        self.anchored = np.zeros(_SLOTS, bool)
        self.anchored[np.array(list(self.postings), np.uint64) % np.uint64(_SLOTS)] = True

    def search(self, words: np.ndarray, anchors: np.ndarray) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """(start, label) of every licence name in a text's words, and the notices found with their scores."""
        starts = {(notice, int(at) - place) for at in anchors for notice, place in self.postings.get(int(words[at]), ())}
        names, found = [], {}
        for notice, start in sorted(starts, key=lambda x: (x[1], x[0])):
            wanted, key, label = self.words[notice], self.keys[notice], self.labels[notice]
            begin = max(0, -start)
            here = words[max(0, start) : start + len(wanted)]
            same = int(np.count_nonzero(here == wanted[begin : begin + len(here)]))
            if key is None:
                if same == len(wanted):
                    names.append((start, label))
            elif same >= SHARE * len(wanted):
                # The key phrase may have moved a little against the rest.
                near = words[max(0, start - len(key)) : start + len(wanted) + len(key)]
                if any(np.array_equal(near[i : i + len(key)], key) for i in np.flatnonzero(near == key[0])):
                    found[label] = max(found.get(label, 0.0), same / len(wanted))
        return names, found


def license_labels(docs: DataFrame) -> DataFrame:
    """The licences that each text of docs names or quotes.

    Words are runs of ASCII letters (lower case), digits and non-ASCII
    characters. Returns doc_id, n_words, n_base (places where a licence name
    stands in full), first_word and last_word (smallest and largest start of
    these, from 0; null without any), base_labels (of names), labels (of
    names and notices; both distinct, sorted, comma-joined) and score (1 for
    a name, else the best share of a notice's words found, 0 without any).
    Null and empty texts have no words. Rows that repeat an id are scanned
    each, and columns besides doc_id and text are ignored.
    """
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 5 + [pa.string(), pa.string(), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex()
        for batch in batches:
            rows = []
            for _, offsets, data in chunks(batch.column(1)):
                data = LOWER[data]
                starts, ends, first = word_spans(_WORD[data], offsets)
                words = word_hashes(data, starts, ends)
                anchors = np.flatnonzero(index.anchored[(words % np.uint64(_SLOTS)).astype(np.int64)])
                near = np.searchsorted(anchors, first)
                for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    found, notices = index.search(words[a:b], anchors[near[k] : near[k + 1]] - a) if near[k] < near[k + 1] else ([], {})
                    places = [start for start, _ in found]
                    labels = {label for _, label in found}
                    rows.append((b - a, len(found), min(places, default=None), max(places, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | set(notices))), 1.0 if found else max(notices.values(), default=0.0)))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds[1:])]], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
