"""Token ids of whole texts by a tokenizer file, with the ids of repeated words looked up.

Most words of a corpus have been seen before, and the tokenizers used here
never join text across the spaces at which it is cut below, so the ids of a
text are those of its words in a row. Where spaces leave no trace in the ids,
capitals and marks at the end of a word are told apart from it, if the
tokenizer does so too: fewer words are new then.
"""

from __future__ import annotations

import os
import re
import string
from array import array

import numpy as np

#: Words whose ids one Python worker keeps; further new words are encoded each time they occur.
CACHED_WORDS = 600_000
#: Stands between words that are encoded together.
_BORDER = "\x01"

_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_END_MARK = re.compile(r"[.,;:!?](?<=[A-Za-zß-öø-ÿ].)(?= |\Z)")
_loaded: dict[str, "TextEncoder"] = {}


def text_encoder(path: str) -> "TextEncoder":
    """The encoder of a tokenizer file, kept for later tasks of the same worker."""
    if path not in _loaded:
        _loaded[path] = TextEncoder(path)
    return _loaded[path]


class TextEncoder:
    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.limit = cached_words
        self.known: dict[str, bytes | bool] = {}
        # "a b" gives the ids of "a" and of " b", or of "b" where spaces leave no trace in the ids.
        whole = self._encode(["a b", "b", "a"])
        self.glue = "" if whole[0] == whole[2] + whole[1] else " "
        self.border = self._encode([_BORDER])[0]
        capitals, small = self._encode([string.ascii_uppercase, string.ascii_lowercase])
        self.plain = bytes.maketrans(b"\n", b" ")
        self.folded = bytes.maketrans(f"\n{string.ascii_uppercase}".encode(), f" {string.ascii_lowercase}".encode()) if capitals == small else self.plain
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        pieces = self.tokenizer.pre_tokenizer
        self.splits_marks = pieces is not None and all(len(pieces.pre_tokenize_str(f"b{mark}")) == 2 for mark in ".,;:!?")

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.code, e.ids).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word; from one text where spaces leave no trace, as calls for single words cost more than their ids."""
        width = self.dtype.itemsize
        if not self.glue and len(self.border) == width:
            data = self._encode([f" {_BORDER} ".join(words)])[0]
            ends = (np.flatnonzero(np.frombuffer(data, self.dtype) == np.frombuffer(self.border, self.dtype)) * width).tolist()
            # More borders than that: a word holds one.
            if len(ends) == len(words) - 1:
                return [data[a:b] for a, b in zip([0, *(e + width for e in ends)], [*ends, len(data)])]
        return self._encode([self.glue + w for w in words])

    def _words(self, text: str) -> list[str]:
        """The words of a text, for tokenizers in whose ids spaces leave no trace."""
        data = text.encode()
        folded = data.translate(self.folded).decode()
        if any(a in folded for a in self.added):  # an added token counts only as it is written
            folded = data.translate(self.plain).decode()
        return (_END_MARK.sub(r" \g<0>", folded) if self.splits_marks else folded).split(" ")

    def _look_up(self, parts: list[str]) -> list[bytes | bool]:
        found = list(map(self.known.get, parts))
        if None in found:
            new = list({p for p, f in zip(parts, found) if f is None})
            ids: list[bytes | bool] = self._encode_words(new)
            if self.glue:
                # False: this part stands beside further white space, which belongs to its neighbour's ids too.
                ids = [i if p and not p[0].isspace() and not p[-1].isspace() else False for p, i in zip(new, ids)]
            fresh = dict(zip(new, ids))
            if len(self.known) + len(fresh) <= self.limit:
                self.known.update(fresh)
            found = [fresh[p] if f is None else f for p, f in zip(parts, found)]
        return found

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, as the tokenizer gives them without special tokens; null is empty."""
        if not text:
            return np.zeros(0, self.dtype)
        if not self.glue:
            return np.frombuffer(b"".join(self._look_up(self._words(text))), self.dtype)
        head, *rest = text.split(" ")
        found = self._look_up(rest) if rest else []
        if False in found or not head or head[-1].isspace():
            head, *rest = _INNER_SPACE.split(text)
            return np.frombuffer(b"".join(self._encode([head] + [" " + p for p in rest])), self.dtype)
        return np.frombuffer(self._encode([head])[0] + b"".join(found), self.dtype)
