"""Find test items inside training documents.

An item is found in a document that holds at least three quarters of the item's
distinct five-word shingles. Comparing MinHash signatures of whole texts fails when a
short item sits in a long document, so items are partitioned by size and documents
are cut into blocks about as long as the items of each partition. A block and an
item inside it then agree on some of ``HASHES`` minima with near certainty. Items of a
few shingles are looked up by every shingle. Each candidate is verified by exact
shingle containment in the whole document.

Items are read in blocks of ``items_per_block``; the index of one block is all that a
worker holds, so neither the number of items nor that of documents is bounded.
A-Z are lower-cased. An item with fewer than five words is found where all its words
follow each other. Null and empty texts hold nothing.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from cropscope.llm.words import ngram_hash, text_slices

SHINGLE_WORDS = 5
HASHES = 32
FEW_SHINGLES = 8
_FACTORS = np.random.default_rng(5).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("n_found", T.LongType()), T.StructField("n_shingles", T.LongType())]))


class _Table:
    """Values and the items they belong to, behind a bit filter for the many values of no item."""

    def __init__(self, values: list[np.ndarray], items: list[int]):
        flat = np.concatenate(values)
        owner = np.repeat(np.array(items), [len(v) for v in values])
        order = np.argsort(flat, kind="stable")
        self.values, self.items = flat[order], owner[order]
        bits = max(12, (16 * len(flat)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.filter = np.zeros(1 << bits, dtype=bool)
        self.filter[flat >> self.shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` and the items that hold those values."""
        at = np.flatnonzero(self.filter[values >> self.shift])
        low = np.searchsorted(self.values, values[at], "left")
        n = np.searchsorted(self.values, values[at], "right") - low
        each = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(at, n), self.items[each]


class ItemIndex:
    """MinHash tables of test items, one set for each range of item sizes."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.ids, self.shingles = [], []
        by_size: dict[int, list[int]] = {}
        texts = pa.array([text for _, text in items], pa.string())
        for s in text_slices(texts, fold_case=True):
            hashes, at = ngram_hash(s.word_hash(), s.doc, SHINGLE_WORDS)
            ends = np.searchsorted(s.doc[at], np.arange(s.n + 1))
            for k in range(s.n):
                own = np.unique(hashes[ends[k] : ends[k + 1]])
                if len(own):
                    size = 1 if len(own) <= FEW_SHINGLES else 1 << int(len(own) - 1).bit_length()
                    by_size.setdefault(size, []).append(len(self.ids))
                    self.ids.append(items[s.first + k][0])
                    self.shingles.append(own)
        short: dict[int, list[tuple[np.ndarray, int]]] = {}
        for s in text_slices(texts, fold_case=True):
            words, first = s.word_hash(), np.searchsorted(s.doc, np.arange(s.n))
            for k in np.flatnonzero((s.n_words > 0) & (s.n_words < SHINGLE_WORDS)):
                n = int(s.n_words[k])
                whole = ngram_hash(words[first[k] : first[k] + n], np.zeros(n, dtype=np.int64), n)[0]
                short.setdefault(n, []).append((whole, items[s.first + k][0]))
        self.short_ids = {n: [i for _, i in found] for n, found in short.items()}
        self.short = {n: _Table([whole for whole, _ in found], list(range(len(found)))) for n, found in short.items()}
        self.few = _Table([self.shingles[i] for i in by_size[1]], by_size[1]) if 1 in by_size else None
        self.tables = {size: [_Table([np.min(self.shingles[i] * f, keepdims=True) for i in own], own) for f in _FACTORS]
                       for size, own in sorted(by_size.items()) if size > 1}

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of shingle positions (first, last) and the item that may lie there."""
        found = []
        if self.few:
            at, item = self.few.find(hashes)
            found.append((at, at, item))
        smallest = min(self.tables, default=0)
        for k in range(HASHES if smallest else 0):
            minima, width = np.minimum.reduceat(hashes * _FACTORS[k], np.arange(0, len(hashes), smallest)), smallest
            for size, tables in self.tables.items():
                while width < size:
                    minima, width = np.minimum.reduceat(minima, np.arange(0, len(minima), 2)), 2 * width
                at, item = tables[k].find(minima)
                found.append((at * size, np.minimum((at + 1) * size, len(hashes)) - 1, item))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 3

    def search(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """The items that each text contains, with the shingles found and the shingles they have."""
        out = []
        for s in text_slices(texts, fold_case=True):
            matches = [[] for _ in range(s.n)]
            hashes, at = ngram_hash(s.word_hash(), s.doc, SHINGLE_WORDS)
            if len(hashes) and self.ids:
                doc = s.doc[at]
                first, last, item = self.candidates(hashes)
                # A block can reach over several short texts.
                spans = doc[last] - doc[first] + 1
                near = np.repeat(doc[first] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
                pairs = np.unique(near * len(self.ids) + np.repeat(item, spans))
                ends, known, own = np.searchsorted(doc, np.arange(s.n + 1)), -1, None
                for d, i in zip((pairs // len(self.ids)).tolist(), (pairs % len(self.ids)).tolist()):
                    if d != known:
                        known, own = d, np.unique(hashes[ends[d] : ends[d + 1]])
                    wanted = self.shingles[i]
                    n = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum()) if len(own) else 0
                    if 4 * n >= 3 * len(wanted):
                        matches[d].append((self.ids[i], n, len(wanted)))
            for n, table in self.short.items():
                hashes, at = ngram_hash(s.word_hash(), s.doc, n)
                place, item = table.find(hashes)
                for d, i in sorted(set(zip(s.doc[at[place]].tolist(), item.tolist()))):
                    matches[d].append((self.short_ids[n][i], 1, 1))
            out += matches
        return out


def _blocks(items: DataFrame, id_col: str, text_col: str, size: int) -> list[list[tuple[int, str]]]:
    blocks: list[list[tuple[int, str]]] = [[]]
    for row in items.select(items[id_col].cast("long"), items[text_col]).toLocalIterator():
        if len(blocks[-1]) == size:
            blocks.append([])
        blocks[-1].append(tuple(row))
    return blocks


def contained_items(text: Column, items: DataFrame, items_per_block: int = 10_000,
                    id_col: str = "item_id", text_col: str = "text") -> Column:
    """The test items inside each text: an array of ``item_id``, ``n_found`` and ``n_shingles``."""

    def searcher(block: list[tuple[int, str]]):
        index = ItemIndex(block)

        @arrow_udf(_MATCHES)
        def search(texts: pa.Array) -> pa.Array:
            rows = [[dict(zip(("item_id", "n_found", "n_shingles"), m)) for m in row] for row in index.search(texts)]
            return pa.array(rows, to_arrow_type(_MATCHES))

        return search(text)

    return reduce(F.concat, [searcher(block) for block in _blocks(items, id_col, text_col, items_per_block)])


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, n_found, n_shingles) of every document and the test item it contains."""
    found = docs.select(docs[id_col].alias("doc_id"), F.explode(contained_items(docs[text_col], items)).alias("m"))
    return found.select("doc_id", "m.item_id", "m.n_found", "m.n_shingles")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no test item."""
    return docs.where(F.size(contained_items(docs[text_col], items)) == 0)
