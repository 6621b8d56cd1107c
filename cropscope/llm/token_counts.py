"""Token counts under a unigram model, computed once per shared prefix of distinct words.

The most probable segmentation of a word extends that of its prefixes. The
distinct words of a batch are inserted in a trie; a walk through it keeps the best
score and token count of every prefix on the current path, so words that begin
alike share that work. The count at a word's last node is stored for later
batches, and a text's count is the sum over its words.

Words are separated by white space and carry the vocabulary's mark for a leading
space. Characters outside the vocabulary count one token per UTF-8 byte. A null or
empty text has no tokens. A text is counted whole, even if it is one word of millions of characters.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

SPACE_MARK = "▁"
# A worker forgets its words when it holds this many, which bounds its memory.
MAX_WORDS = 1_000_000

_RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])


def load_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of the pieces of a vocabulary file, from their rank by Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class WordCounter(dict):
    """Maps words to their number of tokens; ``add`` must see a word first."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores))
        self.unknown = min(scores.values()) - 10

    def add(self, words: set[str]) -> None:
        new = words - self.keys()
        if len(self) + len(new) > MAX_WORDS:
            self.clear()
            new = words
        trie: dict = {}
        for word in new:
            node = trie
            for char in word:
                node = node.setdefault(char, {})
            node[""] = word
        first = self._extend(SPACE_MARK, [0.0], [0])
        path = [(trie, SPACE_MARK, [0.0, first[0]], [0, first[1]])]
        while path:
            node, prefix, best, tokens = path.pop()
            for char, child in node.items():
                if char:
                    text = prefix + char
                    score, count = self._extend(text, best, tokens)
                    # No piece reaches further back, so the time grows in proportion to a word's length.
                    if len(text) < self.longest:
                        path.append((child, text, [*best, score], [*tokens, count]))
                    else:
                        path.append((child, text[1:], [*best[1:], score], [*tokens[1:], count]))
                else:
                    self[child] = tokens[-1]

    def _extend(self, text: str, best: list[float], tokens: list[int]) -> tuple[float, int]:
        """Best score and token count at the end of ``text``, given those before each of its characters."""
        score, count = best[-1] + self.unknown, tokens[-1] + len(text[-1].encode("utf-8", "surrogatepass"))
        for start in range(len(text)):
            piece = self.scores.get(text[start:])
            if piece is not None and best[start] + piece > score:
                score, count = best[start] + piece, tokens[start] + 1
        return score, count


_counters: dict[str, WordCounter] = {}


def token_counts(text: Column | str, model_file: str) -> Column:
    """A struct of ``n_words`` and ``n_tokens`` for each whole text."""

    @arrow_udf(_RESULT)
    def count(texts: pa.Array) -> pa.Array:
        if model_file not in _counters:
            _counters[model_file] = WordCounter(load_scores(model_file))
        counter = _counters[model_file]
        n_words, n_tokens = [], []
        for first in range(0, len(texts), 256):
            split = [(t or "").split() for t in texts[first : first + 256].to_pylist()]
            counter.add(set().union(*split))
            n_words += map(len, split)
            n_tokens += [sum(map(counter.__getitem__, words)) for words in split]
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], _RESULT.names)

    return count(F.col(text) if isinstance(text, str) else text)
