"""Words of whole batches of texts as arrays of 64-bit hashes.

Texts are handled as the UTF-8 bytes of an Arrow column, many at a time, so
no Python object is made for a word. A word's hash depends on its bytes
alone, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base, and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        made = []
        for factor in (_BASE, _INVERSE):
            p = np.full(size, factor, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        _powers[:] = made
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """h, inverse: the bytes from a to b hash to (h[b] - h[a]) * inverse[a]."""
    power, inverse = powers(len(data) + 1)
    h = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=h[1:])
    return h, inverse


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of runs of whole texts, about limit bytes each; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, at, data = column.buffers()
    if len(column) == 0:
        return
    at = np.frombuffer(at, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, at[first : last + 1] - at[first], data[at[first] : at[last]]
        first = last


def word_spans(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of one non-zero kind of byte, and the first run of each text.

    A run never crosses from one text into the next.
    """
    n = len(kind)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    border = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=border[1:-1])
    border[offsets] = True
    starts = np.flatnonzero(border[:-1] & (kind != 0))
    ends = np.flatnonzero(border[1:] & (kind != 0)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    h, inverse = prefix_hashes(data)
    return mix((h[ends] - h[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of size words.

    Letters A-Z count as lower case; words are separated by white space
    (ASCII). A text with fewer words has its whole word sequence as the only
    element, one without words has none.
    """
    factors = powers(size + 2)[0][1:]
    for _, offsets, data in chunks(column):
        data = LOWER[data]
        starts, ends, first = word_spans((~SPACE[data]).view(np.uint8), offsets)
        words = word_hashes(data, starts, ends)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs += words[k : k + len(runs)] * factors[k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                whole = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
