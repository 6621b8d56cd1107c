"""Align the tokens of two tokenizers and score each pair of ids by the documents that link it.

Where tokens of both kinds end at the same byte, they cut a text into groups; tokens in
one group are linked. For every pair of ids, bitmaps say which documents link it and how
often. The bitmaps are an inverted index: counting their bits gives the pair's score, and
following them back hands the score to the documents.

A segment holds the documents that one task numbers together. A bitmap keeps only its
non-zero bytes: ``places`` are their positions in the segment, and for each binary digit
of the number of links one plane of bytes tells which documents have that digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cropscope.llm.tokens import byte_level_tokenizer
from cropscope.llm.work import new_folder, written

ID_BITS = 20  # of a token id
SLOT_BITS = 19  # of a document's number in its segment, so that byte positions take 16 bits
# A segment ends with the chunk of texts that takes it beyond this many different links.
SEGMENT_LINKS = 4_000_000
# Texts are aligned together until they have this many characters.
CHUNK_CHARS = 2_000_000

SEPARATORS = (",", "|", ";", "")
INSIDE, A_ENDS, GROUP_ENDS, TEXT_ENDS = range(4)

SPARK_TYPES = {pa.int32(): "int", pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
# Columns of the index besides ``id``: those of a text, then those of a pair's bitmaps.
INDEX_FIELDS = [
    ("segment", pa.int64()), ("slot", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("n_docs", pa.int64()), ("places", pa.binary()), ("planes", pa.binary()),
]


class TokenPair:
    """Both tokenizers, and the bytes and lengths of their tokens."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.a = byte_level_tokenizer(byte_level_file)
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self.b_length = np.array([len(t) for t in self.b_bytes])
        self.a_length = np.zeros(max(self.a.ids.values()) + 1, dtype=np.int64)
        for token, i in self.a.ids.items():
            self.a_length[i] = len(token)
        # every id as text, once for each separator that can follow it
        n = max(len(self.a_length), len(self.b_length))
        self.written = np.array([f"{i}{s}".encode() for s in SEPARATORS for i in range(n)], dtype=object).reshape(len(SEPARATORS), n)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both kinds; nothing where the pieces don't give the text back."""
        if not text:
            return None
        b = self.b.encode(text, num_threads=1)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return None
        return self.a.encode(" " + text, plain=True), np.array(b)  # byte-level tokens always give the text back


@cache
def _token_pair(byte_level_file: str, piece_file: str) -> TokenPair:
    return TokenPair(byte_level_file, piece_file)


def _starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1))


def _ends_in(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    return others[np.minimum(np.searchsorted(others, ends), len(others) - 1)] == ends


def _summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their amounts."""
    order = np.argsort(keys)
    keys, starts = keys[order], _starts(keys[order])
    return keys[starts], np.add.reduceat(amounts[order], starts) if len(starts) else amounts[:0]


def _link_key(a: np.ndarray, b: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << ID_BITS | b) << SLOT_BITS | slot


def _links(pair: TokenPair, encoded: list[tuple[np.ndarray, np.ndarray]], slots: list[int]):
    """Links of a chunk as (key, how many), and for each text its number of groups and their digest."""
    a, b = (np.concatenate([ids[side] for ids in encoded]).astype(np.int64) for side in (0, 1))
    n_a, n_b = (np.array([len(ids[side]) for ids in encoded]) for side in (0, 1))
    a_ends, b_ends = np.cumsum(pair.a_length[a]), np.cumsum(pair.b_length[b])  # texts end together, so one count serves all
    a_closes, b_closes = _ends_in(a_ends, b_ends), _ends_in(b_ends, a_ends)
    a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
    a_size, b_size = np.bincount(a_group), np.bincount(b_group)
    text_of = np.repeat(np.arange(len(encoded)), n_a)[a_closes]
    slot_of = np.array(slots)[text_of]

    # Most groups hold one token of each kind. In the others, equal tokens count together before they pair up.
    single = (a_size == 1) & (b_size == 1)
    keys, counts = np.unique(_link_key(a[single[a_group]], b[single[b_group]], slot_of[single]), return_counts=True)
    a_wide, b_wide = ~single[a_group], ~single[b_group]
    a_keys, a_counts = np.unique(a_group[a_wide] << ID_BITS | a[a_wide], return_counts=True)
    b_keys, b_counts = np.unique(b_group[b_wide] << ID_BITS | b[b_wide], return_counts=True)
    partners = np.bincount(b_keys >> ID_BITS, minlength=len(single))
    first = np.cumsum(partners) - partners
    reps = partners[a_keys >> ID_BITS]
    left = np.repeat(np.arange(len(a_keys)), reps)
    right = first[a_keys[left] >> ID_BITS] + np.arange(len(left)) - np.repeat(np.cumsum(reps) - reps, reps)
    low = (1 << ID_BITS) - 1
    wide = _link_key(a_keys[left] & low, b_keys[right] & low, slot_of[a_keys[left] >> ID_BITS])
    links = _summed(np.concatenate([keys, wide]), np.concatenate([counts, a_counts[left] * b_counts[right]]))

    # Tokens in the order in which they are written: those of a group's first kind, then those of its second.
    parts = np.empty(len(a) + len(b), dtype=object)
    a_end, b_start = np.cumsum(a_size), np.cumsum(b_size) - b_size
    parts[np.arange(len(a)) + b_start[a_group]] = pair.written[np.where(a_closes, A_ENDS, INSIDE), a]
    b_mark = np.where(b_closes, GROUP_ENDS, INSIDE)
    b_mark[np.cumsum(n_b) - 1] = TEXT_ENDS
    parts[np.arange(len(b)) + a_end[b_group]] = pair.written[b_mark, b]
    ends = np.cumsum(n_a + n_b)
    digests = [sha256(b"".join(parts[start:end].tolist())).hexdigest() for start, end in zip(ends - n_a - n_b, ends)]
    return links, np.bincount(text_of, minlength=len(encoded)), digests


def _plane_bytes(n_bytes: np.ndarray, n_planes: np.ndarray, plane: int) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of all bitmaps this plane has, and their places where a bitmap's planes follow each other."""
    bitmap = np.repeat(np.arange(len(n_bytes)), n_bytes)
    within = np.arange(len(bitmap)) - np.repeat(np.cumsum(n_bytes) - n_bytes, n_bytes)
    start = np.cumsum(n_bytes * n_planes) - n_bytes * n_planes
    has = n_planes[bitmap] > plane
    return has, (start[bitmap] + plane * n_bytes[bitmap] + within)[has]


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _bitmaps(keys: np.ndarray, links: np.ndarray) -> dict[str, pa.Array]:
    """One row for each pair of ids, with the bitmaps of a segment's links."""
    cell_start = _starts(keys >> 3)
    cells = keys[cell_start] >> 3
    pairs = cells >> (SLOT_BITS - 3)
    pair_start = _starts(pairs)
    n_bytes = np.diff(pair_start, append=len(cells))
    most = np.maximum.reduceat(links, cell_start[pair_start])
    n_planes = np.frexp(most.astype(np.float64))[1].astype(np.int64)
    bit = np.left_shift(1, keys & 7).astype(np.uint8)
    planes, linked = np.zeros((n_bytes * n_planes).sum(), dtype=np.uint8), np.zeros(len(cells), dtype=np.uint8)
    for plane in range(n_planes.max()):
        digits = np.bitwise_or.reduceat(np.where(links >> plane & 1, bit, 0).astype(np.uint8), cell_start)
        has, at = _plane_bytes(n_bytes, n_planes, plane)
        planes[at] = digits[has]
        linked |= digits
    pair = pairs[pair_start]
    return {
        "a": pa.array((pair >> ID_BITS).astype(np.int32)), "b": pa.array((pair & ((1 << ID_BITS) - 1)).astype(np.int32)),
        "n_docs": pa.array(np.add.reduceat(np.bitwise_count(linked).astype(np.int64), pair_start)),
        "places": _binary((cells & ((1 << (SLOT_BITS - 3)) - 1)).astype("<u2").view(np.uint8), 2 * n_bytes),
        "planes": _binary(planes, n_bytes * n_planes),
    }


def _rows(id_type: pa.DataType, segment: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    schema = pa.schema([("id", id_type), *INDEX_FIELDS])
    n = len(next(iter(columns.values())))
    columns["segment"] = pa.array(np.full(n, segment))
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _index(batches: Iterator[pa.RecordBatch], files: tuple[str, str], segment_links: int, chunk_chars: int) -> Iterator[pa.RecordBatch]:
    """Rows of documents and, after each segment, rows of bitmaps."""
    pair, segment, slot = _token_pair(*files), TaskContext.get().partitionId() << 32, 0
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def chunks() -> Iterator[tuple[pa.Array, list]]:
        for batch in batches:
            start, chars = 0, 0
            encoded = []
            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                encoded.append(pair.encode(text))
                chars += len(text or "")
                if chars >= chunk_chars or i == len(batch) - 1:
                    yield batch["id"][start:i + 1], encoded
                    start, chars, encoded = i + 1, 0, []

    def merged() -> pa.RecordBatch:
        return _rows(ids.type, segment, _bitmaps(*_summed(*map(np.concatenate, zip(*found)))))

    for ids, encoded in chunks():
        n = len(encoded)
        if slot + n > 1 << SLOT_BITS or sum(len(keys) for keys, _ in found) > segment_links:
            if found:
                yield merged()
            segment, slot, found = segment + 1, 0, []
        aligned = [i for i, e in enumerate(encoded) if e]
        groups, digests = np.zeros(n, dtype=np.int64), [""] * n
        if aligned:
            links, groups[aligned], texts = _links(pair, [encoded[i] for i in aligned], [slot + i for i in aligned])
            found.append(links)
            for i, digest in zip(aligned, texts):
                digests[i] = digest
        sizes = [[len(e[side]) if e else 0 for e in encoded] for side in (0, 1)]
        yield _rows(ids.type, segment, {
            "id": ids, "slot": pa.array(np.arange(slot, slot + n)), "n_a": pa.array(sizes[0]), "n_b": pa.array(sizes[1]),
            "n_groups": pa.array(groups), "groups_sha256": pa.array(digests)})
        slot += n
    if found:
        yield merged()


def _bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in a row, and the length of each value."""
    values = column.cast(pa.large_binary()).combine_chunks()
    values = values if isinstance(values, pa.Array) else values.chunk(0)
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(values.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], np.diff(offsets)


def _hand_out(docs: pa.Table, scored: pa.Table) -> pa.Table:
    """Add up, for each document of a segment, the scores of the pairs that it links."""
    size = max(docs["slot"].to_numpy().max(initial=0) + 1, 1)
    links, best, total = (np.zeros(size, dtype=np.int64) for _ in range(3))
    if scored.num_rows:
        places, lengths = _bytes_of(scored["places"])
        places, n_bytes = places.view("<u2").astype(np.int64) * 8, lengths // 2
        planes, lengths = _bytes_of(scored["planes"])
        count = np.repeat(scored["count"].to_numpy(), n_bytes)
        is_best = np.repeat(scored["is_best"].to_numpy().astype(np.int64), n_bytes)
        for plane in range((lengths // n_bytes).max()):
            has, at = _plane_bytes(n_bytes, lengths // n_bytes, plane)
            digits = planes[at]
            for bit in range(8):
                hit = (digits >> bit & 1).astype(bool)
                slot = places[has][hit] + bit
                np.add.at(links, slot, 1 << plane)
                np.add.at(best, slot, is_best[has][hit] << plane)
                np.add.at(total, slot, count[has][hit] << plane)
    slot = docs["slot"].to_numpy()
    sums = {"n_links": links, "n_best": best, "count_sum": total}
    return pa.table({name: docs[name] for name in ("id", "n_a", "n_b", "n_groups")}
                    | {name: pa.array(values[slot]) for name, values in sums.items()} | {"groups_sha256": docs["groups_sha256"]})


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text",
                     segment_links: int = SEGMENT_LINKS, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """For every document, its tokens, groups and links, and how common its links are in all documents.

    ``n_best`` counts the links whose pair no other pair of the same first id beats in
    documents, ties included; ``count_sum`` adds up the documents of every link's pair.

    * A null or empty text, and one that the pieces don't give back exactly, has no tokens:
      all its numbers are 0 and its digest is empty.
    * Every row is a document of its own, also if its id is null or repeated.
    * Other columns of the table are ignored; an empty table gives no rows.
    * A text is encoded whole. Memory grows with the longest text and with the different
      links of its largest group, which in text with words is a word.

    Tokens are aligned once and their index is written. No step gathers more than one
    segment: a pair's count is the sum over its bitmaps, which overlap in no document.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"id {id_type}", *(f"{name} {SPARK_TYPES[type_]}" for name, type_ in INDEX_FIELDS)])
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    files = (byte_level_file, piece_file)
    indexed = source.mapInArrow(lambda batches: _index(batches, files, segment_links, chunk_chars), schema)
    index = written(indexed, new_folder(docs.sparkSession, "token-links"))

    bitmaps = index.where("a is not null")
    counts = bitmaps.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    scores = counts.withColumn("is_best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    scored = bitmaps.select("segment", "a", "b", "places", "planes").join(scores, ["a", "b"]).drop("a", "b")
    texts = index.where("a is null").select(F.col("segment").alias("of"), "id", "slot", "n_a", "n_b", "n_groups", "groups_sha256")
    result = texts.groupBy("of").cogroup(scored.groupBy("segment")).applyInArrow(
        _hand_out, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return result.withColumnRenamed("id", id_col)
