"""Token id files: a context-mixing range coder over blocks that decode on their own.

Documents are sorted by id and cut into groups of about two million token ids. A
group is one row of the written table: the ids and lengths of its documents, and
their token ids as one coded payload.

**Payload.** The ids are cut into blocks of ``BLOCK_IDS``. Within a block, two
tables remember which id last followed the previous id (order 1) and the
previous two ids (order 2); the share of right guesses so far, kept for each
level of confidence, gives each guess its probability. What both miss is coded
with the group's id frequencies (order 0). A 64-bit range coder turns these
probabilities into 32-bit words. All model state starts afresh in each block and
each block carries a CRC-32 of its ids, so damage stays within one block. The
blocks of a group advance in step, one id each, as numpy vectors.

Null and empty texts have only the end id. Rows with equal document ids stay
separate documents, next to each other.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.llm.tokens import word_encoder

BLOCK_IDS = 2048
GROUP_IDS = 1 << 21
_HEADER = struct.Struct("<4sIII")
_MAGIC = b"TIC1"
_SLOTS = 12  # bits of the choice between both guesses and the frequencies
_FREQ = 16  # bits of the id frequencies
_LOW32 = np.uint64(0xFFFFFFFF)
_CONTEXTS = 1024

GROUP_SCHEMA = "part int, seq long, doc_ids array<long>, n_tokens array<long>, payload binary"


class _Guesses:
    """What order 1 and order 2 expect next in each block, and how far to trust them."""

    def __init__(self, n: int):
        self.rows = np.arange(n) * _CONTEXTS
        self.next = [np.zeros(n * _CONTEXTS, dtype=np.uint32) for _ in range(2)]  # id * 4 + confidence
        self.trust = [np.full(n * 4, 1 << 14, dtype=np.int64) for _ in range(2)]  # of 65,536, by confidence
        self.lanes = np.arange(n) * 4
        self.last = np.zeros(n, dtype=np.int64)
        self.before = np.zeros(n, dtype=np.int64)

    def look(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The guessed ids of order 2 and order 1, and the sizes of their slots."""
        self.at = [self.rows + ((self.last * 40503 ^ self.before * 30011) & (_CONTEXTS - 1)),
                   self.rows + (self.last * 40503 >> 4 & (_CONTEXTS - 1))]
        found = [table[at] for table, at in zip(self.next, self.at)]
        self.guess = [(f >> np.uint32(2)).astype(np.int64) for f in found]
        self.level = [self.lanes + (f & np.uint32(3)) for f in found]
        second = (self.trust[0][self.level[0]] * 4000 >> 16) + 1
        first = (self.trust[1][self.level[1]] * (4000 - second) >> 16) + 1
        return self.guess[0], self.guess[1], second, first

    def learn(self, ids: np.ndarray) -> None:
        for table, at, guess, level, trust in zip(self.next, self.at, self.guess, self.level, self.trust):
            hit = guess == ids
            trust[level] += ((hit << 16) - trust[level]) >> 5
            confidence = np.where(hit, np.minimum(level - self.lanes + 1, 3), 0)
            table[at] = (ids << 2 | confidence).astype(np.uint32)
        self.before, self.last = self.last, ids


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 65,536 with every count at least 1."""
    scaled = np.maximum(1, counts * ((1 << _FREQ) - len(counts)) // counts.sum())
    scaled[np.argmax(scaled)] += (1 << _FREQ) - scaled.sum()
    return scaled


def _settle(low: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Blocks whose next 32 bits are due; their range is cut where it would still change those bits."""
    due = np.flatnonzero(size <= _LOW32)
    split = due[((low[due] ^ (low[due] + size[due] - np.uint64(1))) >> np.uint64(32)) != 0]
    size[split] = (~low[split] + np.uint64(1)) & _LOW32
    return due


def encode_ids(ids: np.ndarray) -> bytes:
    """The coded payload of a non-empty array of token ids; raises ValueError for ids of 65,536 or more."""
    n_blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-len(ids) // n_blocks)
    alphabet, counts = np.unique(ids, return_counts=True)
    if alphabet[-1] >= 1 << 16:
        raise ValueError(f"token id {alphabet[-1]} does not fit these files, which hold ids below 65,536")
    freq = _frequencies(counts)
    freq_of, start_of = np.zeros((2, int(alphabet[-1]) + 1), dtype=np.int64)
    freq_of[alphabet], start_of[alphabet] = freq, np.cumsum(freq) - freq
    padded = np.full(n_blocks * steps, alphabet[np.argmax(counts)], dtype=np.int64)
    padded[: len(ids)] = ids
    blocks = padded.reshape(n_blocks, steps)

    model = _Guesses(n_blocks)
    low, size = np.zeros(n_blocks, dtype=np.uint64), np.full(n_blocks, 2**64 - 1, dtype=np.uint64)
    words, used = np.zeros((n_blocks, steps + 2), dtype="<u4"), np.zeros(n_blocks, dtype=np.int64)
    for now in np.ascontiguousarray(blocks.T):
        second_guess, first_guess, second, first = model.look()
        missed = second + first
        rest = (1 << _SLOTS) - missed
        start = np.where(first_guess == now, second << _FREQ, (missed << _FREQ) + start_of[now] * rest)
        width = np.where(first_guess == now, first << _FREQ, freq_of[now] * rest)
        hit = second_guess == now
        start[hit] = 0
        width[hit] = second[hit] << _FREQ
        unit = size >> np.uint64(_SLOTS + _FREQ)
        low += unit * start.astype(np.uint64)
        size = unit * width.astype(np.uint64)
        due = _settle(low, size)
        words[due, used[due]] = low[due] >> np.uint64(32)
        used[due] += 1
        low[due] <<= np.uint64(32)
        size[due] <<= np.uint64(32)
        model.learn(now)
    rows = np.arange(n_blocks)
    words[rows, used] = low >> np.uint64(32)
    words[rows, used + 1] = low & _LOW32
    used += 2
    sums = np.array([zlib.crc32(block.astype("<u4").tobytes()) for block in blocks], dtype="<u4")
    return b"".join([_HEADER.pack(_MAGIC, len(ids), n_blocks, len(alphabet)), alphabet.astype("<u2").tobytes(),
                     (freq - 1).astype("<u2").tobytes(), used.astype("<u4").tobytes(), sums.tobytes(),
                     words[np.arange(steps + 2) < used[:, None]].tobytes()])


def decode_ids(payload: bytes) -> np.ndarray:
    """The ids of a payload; raises ValueError naming the blocks whose checksum fails."""
    magic, n_ids, n_blocks, n_alphabet = _HEADER.unpack_from(payload)
    if magic != _MAGIC:
        raise ValueError("not a token id payload")
    at = _HEADER.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(payload, dtype=kind, count=count, offset=at)
        at += found.nbytes
        return found

    alphabet, freq = take("<u2", n_alphabet).astype(np.int64), take("<u2", n_alphabet).astype(np.int64) + 1
    used, sums = take("<u4", n_blocks).astype(np.int64), take("<u4", n_blocks)
    words = np.concatenate([take("<u4", int(used.sum())), np.zeros(2, dtype="<u4")]).astype(np.uint64)
    rank_at = np.repeat(np.arange(n_alphabet), freq)
    start_of = np.cumsum(freq) - freq
    steps = -(-n_ids // n_blocks)

    model = _Guesses(n_blocks)
    low, size = np.zeros(n_blocks, dtype=np.uint64), np.full(n_blocks, 2**64 - 1, dtype=np.uint64)
    read = np.cumsum(used) - used
    last_word = len(words) - 1
    code = words[read] << np.uint64(32) | words[read + 1]
    read += 2
    blocks = np.empty((steps, n_blocks), dtype=np.int64)
    top = (1 << (_SLOTS + _FREQ)) - 1
    for step in range(steps):
        second_guess, first_guess, second, first = model.look()
        missed = second + first
        rest = (1 << _SLOTS) - missed
        unit = size >> np.uint64(_SLOTS + _FREQ)
        value = np.minimum(((code - low) // unit).astype(np.int64), top)
        slot = value >> _FREQ
        rank = rank_at[np.clip((value - (missed << _FREQ)) // rest, 0, (1 << _FREQ) - 1)]
        now, hit_first, hit = alphabet[rank], slot < missed, slot < second
        start = np.where(hit_first, second << _FREQ, (missed << _FREQ) + start_of[rank] * rest)
        width = np.where(hit_first, first << _FREQ, freq[rank] * rest)
        now[hit_first] = first_guess[hit_first]
        now[hit] = second_guess[hit]
        start[hit] = 0
        width[hit] = second[hit] << _FREQ
        low += unit * start.astype(np.uint64)
        size = unit * width.astype(np.uint64)
        due = _settle(low, size)
        code[due] = code[due] << np.uint64(32) | words[np.minimum(read[due], last_word)]
        read[due] += 1
        low[due] <<= np.uint64(32)
        size[due] <<= np.uint64(32)
        model.learn(now)
        blocks[step] = now
    ids = np.ascontiguousarray(blocks.T).astype("<u4")
    damaged = [k for k, block in enumerate(ids) if zlib.crc32(block.tobytes()) != sums[k]]
    if damaged:
        raise ValueError(f"checksum fails in blocks {damaged[:10]} of {n_blocks}")
    return ids.reshape(-1)[:n_ids]


def _encode_partition(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, encode = TaskContext.get().partitionId(), word_encoder(tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()
    doc_ids: list[int] = []
    lengths: list[int] = []
    pieces: list[bytes] = []
    seq = size = 0

    def group() -> pa.RecordBatch:
        payload = encode_ids(np.frombuffer(b"".join(pieces), dtype="<u4"))
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([seq], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
             pa.array([lengths], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
            ["part", "seq", "doc_ids", "n_tokens", "payload"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py()) + end
            doc_ids.append(doc_id)
            lengths.append(len(ids) // 4)
            pieces.append(ids)
            size += lengths[-1]
            if size >= GROUP_IDS:
                yield group()
                seq += size
                doc_ids, lengths, pieces, size = [], [], [], 0
    if doc_ids:
        yield group()


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all texts to ``path``, in ascending order of ``id_col``.

    Equal ids are ordered by text. ``seq`` of a written group counts the ids
    before it in its partition.
    """
    ordered = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda batches: _encode_partition(batches, tokenizer_file, end_id), GROUP_SCHEMA).write.parquet(path)


def _decode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, seq, doc_ids, lengths, payload in zip(*(c.to_pylist() for c in batch.columns)):
            ids = decode_ids(payload)
            ends = np.cumsum(lengths)
            offsets = np.concatenate([[0], ends]) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), part, dtype=np.int32)), pa.array(doc_ids, pa.int64()),
                 pa.array(seq + ends - lengths), pa.array(lengths, pa.int64()),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                 .cast(pa.binary())],
                ["part", "doc_id", "start", "n_tokens", "ids"])


def read_token_ids(files: DataFrame) -> DataFrame:
    """One row per document of written files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    totals = files.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    # One row per written partition, so one task can keep the running sum.
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("ids_before"))
    found = files.mapInArrow(_decode_groups, "part int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(before, "part").select("doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "n_tokens", "ids")
