"""Pack token sequences of a fixed length from whole documents, wasting as little as possible.

Only the number of pieces of each length matters for a packing, and there are at
most ``size`` lengths, so the plan is made from that histogram whatever the
corpus holds:

1. list patterns of two to four lengths that fill a sequence exactly;
2. fit how often to use each pattern to the histogram by non-negative least squares;
3. round down, within what is left of each length;
4. pack the rest by the same counts, largest piece first, with the best-fitting
   one, two or three pieces beside it.

Spark then numbers the pieces of each length, and the plan says where the k-th
piece of a length goes. No group of equal lengths is gathered anywhere.

A null or empty text is a document of one token, the end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from cropscope.llm.tokens import byte_level_encoder
from cropscope.llm.work import new_folder, written

FIT_STEPS = 300

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
_PLACE = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def _patterns(present: np.ndarray, size: int) -> np.ndarray:
    """Rows of up to four present lengths, padded with 0, that add up to ``size``."""
    has = np.zeros(size + 1, dtype=bool)
    has[present] = True
    has[0] = False
    pairs = present[(2 * present >= size) & (present < size)]
    found = [np.stack([pairs, size - pairs, 0 * pairs, 0 * pairs], 1)]
    shares = np.linspace(0.05, 0.95, 19)
    first = np.repeat(present, len(shares))
    second = np.maximum(1, ((size - first) * np.tile(shares, len(present))).astype(np.int64))
    found.append(np.stack([first, second, size - first - second, 0 * first], 1))
    third = np.maximum(1, (size - first - second) // 3)
    found.append(np.stack([first, second, third, size - first - second - third], 1))
    rows = np.concatenate(found)
    rows = rows[((rows == 0) | has[np.clip(rows, 0, size)]).all(1) & (rows >= 0).all(1) & (rows.sum(1) == size)]
    return np.unique(np.sort(rows, 1)[:, ::-1], axis=0)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to ``counts`` in squared error."""
    use = np.zeros(len(patterns))
    ahead, momentum = use, 1.0
    holds = np.bincount(patterns.ravel(), minlength=len(counts))
    holds[0] = 0
    step = 1.0 / max(1, (4 * holds.max()))
    for _ in range(FIT_STEPS):
        left = np.bincount(patterns.ravel(), np.repeat(ahead, 4), minlength=len(counts)) - counts
        left[0] = 0
        new = np.maximum(0, ahead - step * left[patterns].sum(1))
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / grown * (new - use)
        use, momentum = new, grown
    return use


def _best_beside(length: int, left: np.ndarray, size: int) -> list[int]:
    """The largest piece and the one to three pieces that fill its sequence best."""
    left[length] -= 1
    upto = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
    chosen, gap = [length], size - length
    while gap and upto[gap]:
        second = np.flatnonzero(left[: gap + 1])
        rest = upto[gap - second]
        rest[(rest == second) & (left[second] < 2)] = 0
        best = int(np.argmax(second + rest))
        pieces = [int(second[best])] if second[best] >= upto[gap] or not rest[best] else [int(second[best]), int(rest[best])]
        if sum(pieces) < upto[gap]:
            pieces = [int(upto[gap])]
        for piece in pieces:
            left[piece] -= 1
            gap -= piece
            chosen.append(piece)
        upto = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
    for piece in chosen:
        left[piece] += 1
    return chosen


def plan_packing(counts: np.ndarray, size: int) -> np.ndarray:
    """Where pieces go: rows of length, first piece, first sequence and offset, sorted.

    ``counts[n]`` is the number of pieces of length n. The pieces of a row go to
    consecutive sequences, from its first piece up to the next row of that length.
    """
    left, taken, rows, sequence = counts.astype(np.int64).copy(), np.zeros(size + 1, dtype=np.int64), [], 0
    left[0] = 0

    def put(pieces: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for piece in pieces:
            rows.append((piece, taken[piece], sequence, offset))
            taken[piece] += times
            left[piece] -= times
            offset += piece
        sequence += times

    def possible(pieces: list[int]) -> int:
        return min(int(left[piece]) // pieces.count(piece) for piece in set(pieces))

    if left[size]:
        put([size], int(left[size]))
    patterns = _patterns(np.flatnonzero(left), size)
    if len(patterns):
        use = _fit(patterns, left)
        for k in np.argsort(-use, kind="stable"):
            pieces = [int(x) for x in patterns[k] if x]
            if use[k] >= 1 and (times := min(int(use[k]), possible(pieces))):
                put(pieces, times)
    while left.any():
        pieces = _best_beside(int(np.flatnonzero(left)[-1]), left, size)
        put(pieces, possible(pieces))
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    part, encode = TaskContext.get().partitionId(), byte_level_encoder(tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()
    seen = [0] * (size + 1)
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py()) + end
            start, n = 0, len(ids) // 4
            for piece in range(-(-n // size)):
                length = (n - 1) % size + 1 if piece == 0 else size
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                rows.append((doc_id, piece, start, length, crc, part, seen[length]))
                seen[length] += 1
                start += length
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if name in ("piece", "part") else pa.int64()) for c, name in zip(columns, names)], names)


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents: at most ``size`` ids each, only the first may be shorter.

    ``part`` and ``nth`` number the pieces of a length. They hold only within one
    run, so write the result before packing it.
    """
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")) \
        .mapInArrow(lambda batches: _cut(batches, tokenizer_file, end_id, size), PIECE_SCHEMA)


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give every written piece its ``sequence_id`` and ``offset`` there; offsets have no gaps."""
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():  # at most ``size`` rows
        counts[length] = n
    plan = plan_packing(counts, size)
    keys = plan[:, 0] << 44 | plan[:, 1]

    @arrow_udf(_PLACE)
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        length, nth = length.to_numpy(zero_copy_only=False), nth.to_numpy(zero_copy_only=False)
        row = plan[np.searchsorted(keys, length << 44 | nth, "right") - 1].reshape(-1, 4)
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + nth - row[:, 1]), pa.array(row[:, 3])], _PLACE.names)

    before = by_part.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    placed = pieces.join(before, ["length", "part"]).withColumn("at", place(F.col("length"), F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """Tokenize, cut and pack all documents; the pieces are written once in between."""
    pieces = cut_documents(docs, tokenizer_file, end_id, size)
    return pack(written(pieces, new_folder(docs.sparkSession, "pieces")), size)
