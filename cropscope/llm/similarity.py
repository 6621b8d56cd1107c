"""Link documents with nearly the same word shingles, and group what is linked.

Two documents link when the Jaccard similarity of their sets of five-word shingles
is at least 3/4. No link is missed:

* Each shingle flips one bit of a parity sketch as long as its hash. Of a set's own set
  bits, a linked document lacks at most a quarter. So of any agreed order of bits, two
  linked documents share one among the first quarter and one more of each.
* Within size bands, documents that share such a bit are joined.
* Bits of rare shingles come first in that order. Shared passages and licence lines,
  which say nothing about whole documents, thus bring few documents together.
* Candidates are first held against short sketches, then against the whole texts.

Equal sets count as one text, and a task sends its keys once. Of all texts that share a
bit, each is compared with one pivot. After linked documents are grouped, only those
outside a bit's main group are compared with the others, so a large group of near copies
is never expanded into all its pairs.

A document with fewer than five words has its whole word sequence as the only
shingle. Null texts and texts without words have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from cropscope.llm.components import connected_components, join_components
from cropscope.llm.words import TextSlice, mix, ngram_hash, text_slices
from cropscope.llm.work import new_folder, written

SHINGLE_WORDS = 5
BUCKET_BITS = 20
_BUCKET = np.uint64((1 << BUCKET_BITS) - 1)


def shingle_sets(s: TextSlice) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a slice."""
    words = s.word_hash()
    hashes, at = ngram_hash(words, s.doc, SHINGLE_WORDS)
    ends = np.searchsorted(s.doc[at], np.arange(s.n + 1))
    first = np.searchsorted(s.doc, np.arange(s.n))
    sets = []
    for k in range(s.n):
        if 0 < s.n_words[k] < SHINGLE_WORDS:
            own = words[first[k] : first[k] + s.n_words[k]]
            sets.append(mix(np.bitwise_xor.reduce(mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)), keepdims=True)))
        else:
            sets.append(np.unique(hashes[ends[k] : ends[k + 1]]))
    return sets


def _common_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of 2^20 buckets of shingles, those that stand out in this task, with their counts."""
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for batch in batches:
        for s in text_slices(batch.column(0), fold_case=True):
            hashes, _ = ngram_hash(s.word_hash(), s.doc, SHINGLE_WORDS)
            counts += np.bincount((hashes & _BUCKET).astype(np.int64), minlength=len(counts))
    high = np.flatnonzero(counts >= 8 + 4 * counts.mean())
    yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(counts[high])], ["bucket", "n"])


def common_shingles(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are, as rounded logarithms; always 2^20 bytes."""
    found = texts.mapInArrow(_common_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    level = np.zeros(1 << BUCKET_BITS, dtype=np.uint8)
    level[found["bucket"]] = np.log2(found["n"] + 1).astype(np.uint8)
    return level


def _bands(n: int) -> Iterator[int]:
    """The size bands in which a set of n is joined; each reaches eight times as far as the one below."""
    band = (n // 64).bit_length() + 2
    yield band // 3
    if n >= 64 and 3 * n < 4 * 64 * 8 ** (band // 3 - 1):  # a smaller partner may lie in the band below
        yield band // 3 - 1


def bit_keys(shingles: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which a set shares at least one with every set it links with, and each key's reach.

    Where a key is the first one that two sets share, all before it are missing in the
    other set. The reach is the size that the other set can have at most for a link.
    """
    n = len(shingles)
    first = np.lexsort((shingles, level[(shingles & _BUCKET).astype(np.int64)]))[: n // 4 + 1]
    reach = 7 * (n - np.arange(len(first))) // 3 - n
    bands = list(_bands(n))
    return np.concatenate([mix(shingles[first] + np.uint64(band)) for band in bands]), np.tile(reach, len(bands))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch folded to a power of two of at least two bits a shingle."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length() if len(shingles) else 0)
    flips = np.bincount((shingles >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _fingerprint(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set; equal sets are one text from here on."""
    both = mix(shingles.sum(keepdims=True, dtype=np.uint64)) + np.bitwise_xor.reduce(mix(shingles))
    return int(both.view(np.int64)[0])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in text_slices(batch.column(1), fold_case=True):
            sets = shingle_sets(s)
            sketches = [_sketch(x) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[s.first : s.first + s.n], pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([_fingerprint(x) if len(x) else None for x in sets], pa.int64()),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, sketches)], dtype=np.int32), np.concatenate(sketches))],
                ["doc_id", "n_shingles", "id", "sketch"])


def _keys(batches: Iterator[pa.RecordBatch], level: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for s in text_slices(batch.column(0), fold_case=True):
            keys, reach, ids, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], [], []
            for shingles in shingle_sets(s):
                if len(shingles) and (own := _fingerprint(shingles)) not in seen:
                    seen.add(own)
                    for found, value in zip((keys, reach), bit_keys(shingles, level)):
                        found.append(value)
                    ids.append(own)
                    sizes.append(len(shingles))
            counts = [len(k) for k in keys[1:]]
            columns = np.concatenate(keys).view(np.int64), *(np.repeat(np.array(v, dtype=np.int64), counts) for v in (ids, sizes)), np.concatenate(reach)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id", "n", "reach"])


@arrow_udf(T.BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    found, last, ours = [], None, None
    for x, y in zip(a, b):
        if last is None or x != last:
            last, ours = x, next(iter(shingle_sets(next(text_slices(pa.array([x.as_py()], pa.string()), True)))))
        theirs = shingle_sets(next(text_slices(pa.array([y.as_py()], pa.string()), True)))[0]
        shared = len(np.intersect1d(ours, theirs, assume_unique=True))
        found.append(4 * shared >= 3 * (len(ours) + len(theirs) - shared))
    return pa.array(found, pa.bool_())


def _can_link(a: str, b: str) -> Column:
    """Sizes and folded sketches do not rule out a link."""
    xor = lambda x, y: x.bitwiseXOR(y)

    def folded(sketch: str, other: str) -> Column:
        half = F.size(other)
        halves = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), xor)
        return F.when(F.size(sketch) > half, halves).otherwise(F.col(sketch))

    differing = F.zip_with(folded(f"{a}.sketch", f"{b}.sketch"), folded(f"{b}.sketch", f"{a}.sketch"), xor)
    flips = F.aggregate(differing, F.lit(0), lambda n, x: n + F.bit_count(x))
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (4 * size_a >= 3 * size_b) & (4 * size_b >= 3 * size_a) & (7 * flips <= size_a + size_b)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest id reachable by links. Rows with the same id are
    one document; keep ids unique where texts differ.
    """
    work = new_folder(docs.sparkSession, "near-duplicates")
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    level = common_shingles(docs.select("text"))
    known = written(docs.mapInArrow(_summaries, "doc_id long, n_shingles long, id long, sketch array<long>"), f"{work}/documents")

    bucket = Window.partitionBy("key")
    keys = docs.select("text").mapInArrow(lambda batches: _keys(batches, level), "key long, id long, n long, reach long") \
        .select("*", F.min(F.struct("id", "n", "reach")).over(bucket).alias("pivot"), F.max("id").over(bucket).alias("last"))
    shared = written(keys.where("pivot.id <> last").drop("last").distinct(), f"{work}/shared")
    classes = known.join(shared.select("id").distinct(), "id", "left_semi") \
        .groupBy("id").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("t")).select("id", "t.*")
    classes = written(classes, f"{work}/classes")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        near = pairs.join(classes.alias("x"), F.col("a") == F.col("x.id")).join(classes.alias("y"), F.col("b") == F.col("y.id"))
        near = written(near.where(_can_link("x", "y")).select("a", "b"), f"{work}/{name}-near")
        ids = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        # Written, so that Spark knows its size before it chooses how to join the texts.
        wanted = written(classes.select("id", "doc_id").join(ids, "id", "left_semi"), f"{work}/{name}-wanted")
        texts = written(docs.join(wanted, "doc_id").select("id", "text"), f"{work}/{name}-texts")
        near = near.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b") \
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        return written(near.where(_similar("text_a", "text_b")).select("a", "b").distinct(), f"{work}/{name}-links")

    to_pivot = shared.where("id <> pivot.id AND n <= pivot.reach AND pivot.n <= reach") \
        .select(F.col("pivot.id").alias("a"), F.col("id").alias("b")).distinct()
    links = verified(to_pivot, "pivot")

    # Of two sets that link, the smaller one reaches its own size; only such sets look for others outside their group.
    groups = connected_components(links)
    members = shared.drop("pivot").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups_of = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    members = written(members.join(groups_of.where("least <> most"), "key"), f"{work}/mixed")
    small, large = members.where("n <= reach").alias("s"), members.alias("l")
    fits = F.expr("s.key = l.key AND l.n BETWEEN s.n AND s.reach AND s.n <= l.reach AND s.component <> l.component")
    left = small.join(large, fits).select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")) \
        .distinct().join(to_pivot, ["a", "b"], "left_anti")
    groups = join_components(groups, verified(left, "outside"))

    found = known.select("doc_id", "n_shingles", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = found.where("id is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return found.join(smallest, "component", "left").groupBy("doc_id") \
        .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("smallest", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that a smaller id of their group stands for."""
    groups = near_duplicates(docs, id_col, text_col).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(groups, docs[id_col] == F.col("_copy"), "left_anti")
