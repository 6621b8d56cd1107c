"""Words, lines and n-grams of many texts at once, as numpy hashes over their UTF-8 bytes.

Texts are hashed in slices of about a megabyte, so memory stays bounded however
long a batch is. A text is never split: one that is longer forms its own slice.
A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_NGRAM_FACTORS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTE_HASH = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_HASH_FOLDED = _BYTE_HASH.copy()
_BYTE_HASH_FOLDED[65:91] = _BYTE_HASH[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers_upto(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_upto(max(2 * SLICE_BYTES, 1 << int(size).bit_length()))


class TextSlice:
    """Consecutive texts of one batch: their bytes, words and prefix hashes.

    ``first`` is the batch row of the first text, ``n`` the number of texts,
    ``start`` and ``end`` the byte range of each word and ``doc`` its text,
    counted from 0 within the slice.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int, fold_case: bool):
        self.data, self.bounds, self.first, self.n = data, bounds, first, len(bounds) - 1
        inside = ~_SEPARATOR[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        opens[inner] = inside[inner]
        closes[inner - 1] = inside[inner - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.n_words = np.diff(np.searchsorted(self.start, bounds))
        self.doc = np.repeat(np.arange(self.n), self.n_words)
        up, self._down = _powers(len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_BYTE_HASH_FOLDED if fold_case else _BYTE_HASH)[data] * up[: len(data)], out=self._prefix[1:])

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal ranges of bytes have equal hashes anywhere."""
        return mix((self._prefix[end] - self._prefix[start]) * self._down[start])

    def word_hash(self) -> np.ndarray:
        return self.span_hash(self.start, self.end)


def ngram_hash(words: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n words that begin at each position, and the positions where all n lie in one text."""
    count = max(0, len(words) - n + 1)
    h = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        h += words[k : k + count] * _NGRAM_FACTORS[k]
    at = np.flatnonzero(doc[:count] == doc[n - 1 : n - 1 + count])
    return mix(h[at]), at


def text_slices(texts: pa.Array, fold_case: bool = False) -> Iterator[TextSlice]:
    """The texts of an Arrow string column, null taken as empty, in slices of about ``SLICE_BYTES``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        lo, hi = offsets[first], offsets[last]
        yield TextSlice(data[lo:hi], offsets[first : last + 1] - lo, first, fold_case)
        first = last
