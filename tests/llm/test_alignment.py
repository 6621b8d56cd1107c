"""Aligned tokens against plain loops over the tokenizers' own output."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cropscope.llm import alignment
from cropscope.llm.queries import tokenizer_file
from cropscope.llm.tokens import byte_level_tokenizer

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
NOTHING = (0, 0, 0, 0, 0, 0, "")


def grouped(text, a_tokens, a_bytes, b_tokens):
    """Groups of linked ids, or None if the text has no tokens."""
    a = a_tokens.encode(" " + text, add_special_tokens=False).ids if text else []
    b = b_tokens.encode(text) if text else []
    b_bytes = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in map(b_tokens.id_to_piece, b)]
    if not text or b"".join(b_bytes) != b" " + text.encode():
        return None
    groups, a_end, b_end = [([], [])], 0, 0
    while a or b:
        if a_end == b_end and groups[-1][0]:
            groups.append(([], []))
        if a_end <= b_end:
            a_end += len(a_bytes[a[0]])
            groups[-1][0].append(a.pop(0))
        else:
            b_end += len(b_bytes.pop(0))
            groups[-1][1].append(b.pop(0))
    return groups


def expected(texts):
    a_tokens, b_tokens = Tokenizer.from_file(tokenizer_file(A_FILE)), SentencePieceProcessor(model_file=tokenizer_file(B_FILE))
    a_tokens.encode_special_tokens = True
    a_bytes = {i: token for token, i in byte_level_tokenizer(tokenizer_file(A_FILE)).ids.items()}
    aligned = [grouped(t, a_tokens, a_bytes, b_tokens) for t in texts]
    links = [[(a, b) for left, right in groups or () for a in left for b in right] for groups in aligned]
    docs = Counter(link for found in links for link in set(found))
    most = Counter()
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    for groups, found in zip(aligned, links):
        if groups is None:
            yield NOTHING
            continue
        listed = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), len(found),
               sum(docs[link] == most[link[0]] for link in found), sum(docs[link] for link in found), hashlib.sha256(listed.encode()).hexdigest())


@pytest.mark.parametrize("sizes", [{}, {"segment_links": 100, "chunk_chars": 200}])
def test_alignment_equals_plain_loops(spark, sizes):
    rng = random.Random(5)
    words = ["the", "Übung", "漢字", "naïve", "xqzzt", "  ", "\n\n", "<s>", "<|endoftext|>", "12345", "😀", "aaaaaaaaaaaaaaaa", "don't", "\t"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "a▁b", "the", "the", "a" * 5000, " " * 300]
    rows = [(i if i % 7 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, segment string").repartition(3)
    result = alignment.align_tokenizers(docs, tokenizer_file(A_FILE), tokenizer_file(B_FILE), **sizes)
    got = Counter(tuple(row)[1:] for row in result.collect())
    assert got == Counter(expected(texts))


def test_alignment_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(empty, tokenizer_file(A_FILE), tokenizer_file(B_FILE)).count() == 0


def test_long_white_space():
    tokenizer = byte_level_tokenizer(tokenizer_file(A_FILE))
    plain = Tokenizer.from_file(tokenizer_file(A_FILE))
    text = "a" + " " * 1_000_000 + "b"
    assert tokenizer.encode(text).tolist() == plain.encode(text).ids
