"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Every text is hashed once; n-grams of any length are then combined from the word
hashes, so several lengths cost little more than one. Texts are judged one by
one inside Arrow batches: there is no shuffle, and copies or a dominant source
change nothing.

A null or empty text has no words and fails the basic rules.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from cropscope.llm.words import TextSlice, mix, ngram_hash, text_slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Largest share of a text's word characters inside repeated n-grams of each length.
MAX_NGRAM_SHARE = {5: 0.45, 8: 0.40, 12: 0.35}
# Largest share of a text's word characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.40

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = T.StructType([
    *(T.StructField(name, T.LongType()) for name in MEASURES),
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
    *(T.StructField(f"share_{n}grams", T.DoubleType()) for n in MAX_NGRAM_SHARE),
    T.StructField("share_lines", T.DoubleType()),
])


def _repeats(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which hashes occur twice or more in their own text."""
    keys = hashes ^ mix(doc.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _words_in_repeats(words: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Which words lie inside an n-gram that occurs twice or more in their text."""
    hashes, at = ngram_hash(words, doc, n)
    at = at[_repeats(hashes, doc[at])]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[at] += 1
    edges[at + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def _repeated_lines(s: TextSlice, chars_upto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier line, and the word characters in them."""
    cuts = np.unique(np.concatenate([s.bounds, np.flatnonzero(s.data == 10) + 1]))
    start, end = cuts[:-1], cuts[1:] - (s.data[cuts[1:] - 1] == 10)
    worded = np.searchsorted(s.start, end) > np.searchsorted(s.start, start)
    start, end = start[worded], end[worded]
    doc = np.searchsorted(s.bounds, start, "right") - 1
    _, first = np.unique(s.span_hash(start, end) ^ mix(doc.astype(np.uint64) + np.uint64(1)), return_index=True)
    later = np.ones(len(start), dtype=bool)
    later[first] = False
    return (np.bincount(doc[later], minlength=s.n),
            np.bincount(doc[later], chars_upto[end[later]] - chars_upto[start[later]], minlength=s.n))


def _measure(s: TextSlice) -> dict[str, np.ndarray]:
    """All measures of the texts of one slice."""
    inside = np.zeros(len(s.data) + 1, dtype=np.int8)
    inside[s.start] = 1
    inside[s.end] -= 1
    counted = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((s.data & 0xC0) != 0x80)
    chars_upto = np.concatenate([[0], np.cumsum(counted)])
    symbols_upto = np.concatenate([[0], np.cumsum(_SYMBOL[s.data])])
    word_chars = np.diff(chars_upto[s.bounds])
    chars_of_word = chars_upto[s.end] - chars_upto[s.start]
    words = s.word_hash()
    n_lines, line_chars = _repeated_lines(s, chars_upto)
    n_repeat = np.bincount(s.doc[_words_in_repeats(words, s.doc, 3)], minlength=s.n)
    out = {"n_words": s.n_words, "word_chars": word_chars, "n_symbols": np.diff(symbols_upto[s.bounds]),
           "n_dup_lines": n_lines, "n_repeat_words": n_repeat}
    out["base_failed"] = (s.n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * s.n_words)
    kept = ~out["base_failed"]
    total = np.maximum(word_chars, 1)
    shares = {}
    for n, most in MAX_NGRAM_SHARE.items():
        covered = _words_in_repeats(words, s.doc, n)
        shares[f"share_{n}grams"] = np.bincount(s.doc[covered], chars_of_word[covered], minlength=s.n) / total
        kept &= shares[f"share_{n}grams"] <= most
    shares["share_lines"] = line_chars / total
    out["kept"] = kept & (shares["share_lines"] <= MAX_LINE_SHARE)
    return out | shares


@arrow_udf(_RESULT)
def _repetition(texts: pa.Array) -> pa.Array:
    parts = [_measure(s) for s in text_slices(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[f.name] for p in parts]) if parts else [], to_arrow_type(f.dataType)) for f in _RESULT],
        _RESULT.names)


def repetition(text: Column | str) -> Column:
    """A struct with the basic counts, the repeated shares and the verdict ``kept`` of each text.

    ``n_repeat_words`` counts words in 3-word windows that occur twice or more,
    ``n_dup_lines`` lines with a word that equal an earlier line. ``kept`` is false
    if the basic rules fail or a repeated share exceeds its limit.
    """
    return _repetition(F.col(text) if isinstance(text, str) else text)


def keep_unrepetitive(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes the basic rules and the repetition limits, with all their columns."""
    return docs.where(repetition(docs[text_col])["kept"])
