"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes that a byte table maps to something other than 0, so
one table states both which characters separate words and how letters are
folded. UTF-8 keeps ASCII bytes out of longer characters, which makes byte
tables exact for ASCII rules. Words of different texts never join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))


def _byte_table(separators: set[int]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[sorted(separators)] = 0
    return table


#: Runs of anything but ASCII white space, A-Z in lower case.
SPACED_WORDS = _byte_table({0x20, *range(0x09, 0x0E)})
#: Runs of digits, ASCII letters (in lower case) and non-ASCII characters.
PLAIN_WORDS = _byte_table({*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                           *range(0x7B, 0x80)})


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next call."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            full = np.full(max(n, 2 * _CHUNK_BYTES), base, np.uint64)
            full[0] = 1
            _POWERS[k] = np.multiply.accumulate(full)
    return _POWERS[0], _POWERS[1]


class Words:
    """The words of a run of texts: ``hash``, byte range ``start``..``end`` in
    ``data``, and ``bounds``: text i owns words bounds[i] to bounds[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
        self.data, self.offsets = data, offsets
        mapped = table[data]
        inside = mapped != 0
        n = len(data)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        firsts = offsets[:-1][offsets[:-1] < n]
        starts[firsts] = inside[firsts]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        lasts = offsets[1:][offsets[1:] > 0] - 1
        ends[lasts] = inside[lasts]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, offsets)
        if len(self.start):
            up, down = _powers(n)
            codes = _BYTE_CODES[mapped]
            codes *= up[:n]
            codes[~inside] = 0
            self.hash = mix(np.add.reduceat(codes, self.start) * down[self.start])
        else:
            self.hash = np.zeros(0, np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(offsets: np.ndarray, limit: int = _CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``limit`` bytes; a longer row is a run itself."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to
        at = to


def iter_words(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row, end row, words) for successive runs of rows."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    for a, b in spans(offsets):
        yield a, b, Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], table)


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word shingles of each text and the bounds between texts.

    A text with fewer words than n, but not none, has its whole word sequence
    as its one shingle.
    """
    h, bounds = words.hash, words.bounds
    counts = np.diff(bounds)
    made = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(out_bounds[-1], np.uint64)
    if not len(out):
        return out, out_bounds
    text = np.repeat(np.arange(len(counts)), made)
    first = bounds[:-1][text] + np.arange(len(out)) - out_bounds[:-1][text]
    used = np.minimum(counts, n)[text]
    for k in range(n):
        more = used > k
        step = mix(out * np.uint64(0xA0761D6478BD642F) + h[np.minimum(first + k, len(h) - 1)]
                   + np.uint64(k + 1))
        out = step if more.all() else np.where(more, step, out)
    return out, out_bounds
