"""Token ids of whole texts, by encoders that each Python worker loads once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# A worker forgets its words when it holds this many, which bounds its memory.
MAX_WORDS = 1_000_000
ID_BYTES = 4

# How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes that byte-level vocabularies write as the character of the same number.
PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Longer runs of white space exhaust the stack of the fast encoder's pattern matcher.
MAX_WHITE_SPACE = 100_000
_LONG_WHITE_SPACE = re.compile(rf"\s{{{MAX_WHITE_SPACE}}}")


# How lower-casing word tokenizers cut a text, and the same for words of ASCII and western European letters alone.
WORD_CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WESTERN_CUTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
_WESTERN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# Words longer than this are left to the whole tokenizer.
_SHORT_WORD = 100


def _load(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    return Tokenizer.from_file(path)


def _cuts_words(path: str) -> bool:
    """Whether the tokenizer only composes and lower-cases a text, cuts it by ``WORD_CUTS`` and merges bytes."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    normalizers = (parts["normalizer"] or {}).get("normalizers", [])
    cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    return ([n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"] and normalizers[1]["pattern"] == {"Regex": r"\s+"}
            and [c["type"] for c in cuts] == ["Split", "ByteLevel"] and cuts[0]["pattern"] == {"Regex": WORD_CUTS}
            and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"] and not cuts[1]["add_prefix_space"]
            and not cuts[1]["use_regex"] and parts["post_processor"] is None)


class _IdsOf(dict):
    """Maps a word to its ids as little-endian 32-bit integers; unknown words are encoded.

    Most of the time for a short word goes into normalising and cutting it. Western words
    need no more than lower case and a simple cut, and then go straight to the vocabulary's merges.
    """

    def __init__(self, path: str):
        self.tokenizer = _load(path)
        self.merge = self.tokenizer.model.tokenize if _cuts_words(path) else None
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE)
        self.letters = {i: _byte_letters(chr(i)) for i in range(128, 256)}

    def __missing__(self, word: str) -> bytes:
        if self.merge and len(word) <= _SHORT_WORD and _WESTERN_WORD.fullmatch(word) and not self.added.search(word):
            ids = [token.id for piece in _WESTERN_CUTS.findall(word.lower())
                   for token in self.merge(piece if piece.isascii() else piece.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= MAX_WORDS:
            self.clear()
        return self.setdefault(word, array("I", ids).tobytes())


def _byte_letters(text: str) -> str:
    """A text as byte-level vocabularies write its UTF-8 bytes."""
    others = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    return "".join(chr(b) if b in PRINTABLE_BYTES else chr(256 + others.index(b)) for b in text.encode())


@cache
def word_encoder(path: str) -> Callable[[str | None], bytes]:
    """Encoder for a tokenizer that drops white space, so that every space separates words.

    Words repeat a lot; a worker encodes each once and then joins stored bytes.
    """
    ids_of = _IdsOf(path).__getitem__
    return lambda text: b"".join(map(ids_of, text.replace("\n", " ").split(" "))) if text else b""


class ByteLevelTokenizer:
    """A byte-level vocabulary file whose ids follow the order of its merges."""

    def __init__(self, path: str):
        self._whole = _load(path)
        others = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_of = {chr(b): b for b in PRINTABLE_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token.content: i for i, token in self._whole.get_added_tokens_decoder().items()}
        self.ids = {bytes(byte_of[c] for c in entry): i for entry, i in self._whole.get_vocab().items() if entry not in special}
        self._fast = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_CUTS, mergeable_ranks=self.ids, special_tokens=special)

    def encode(self, text: str, plain: bool = False) -> np.ndarray:
        """Ids of a text; with ``plain``, the strings of special tokens count as ordinary text."""
        if len(text) >= MAX_WHITE_SPACE and _LONG_WHITE_SPACE.search(text):
            self._whole.encode_special_tokens = plain
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special=set() if plain else "all", disallowed_special=())


@cache
def byte_level_tokenizer(path: str) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(path)


def byte_level_encoder(path: str) -> Callable[[str | None], bytes]:
    """Encoder to little-endian 32-bit ids for a byte-level tokenizer."""
    encode = byte_level_tokenizer(path).encode
    return lambda text: encode(text).astype("<u4").tobytes() if text else b""
