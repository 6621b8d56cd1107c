"""Find damaged records in copies of an archive by comparing hash trees.

A record's hash covers its payload. Records are grouped by fixed ranges of their
offset in the file, and ranges by sixteen into larger ranges, up to one root for
each 64 GB of a file. The trees are small next to the archive and can be kept, so an
audit compares roots first and reads only the branches below those that differ.
Offsets set a range's place in the tree, so a missing or added record changes one
branch. A range holds at most ``LEAF_BYTES`` of records and a node sixteen children,
so no group grows with the archive.

A null payload differs from an empty one. Rows that repeat a record count twice in
its range's hash; a copy without them therefore differs. A file that only one
copy has is reported record by record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.llm.work import new_folder, written

LEAF_BITS = 20
FAN_BITS = 4
LEVELS = 5  # above the records: ranges of 1 MB, 16 MB, 256 MB, 4 GB and 64 GB
LEAF_BYTES = 1 << LEAF_BITS


def record_hashes(records: DataFrame) -> DataFrame:
    """(file, offset, hash) of records (file, offset, payload)."""
    payload = F.coalesce(F.sha2("payload", 256), F.lit("null"))
    return records.select("file", "offset", payload.alias("hash"))


def _joined(*keys: str) -> Column:
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*keys))), lambda x: F.concat_ws(
        ":", *(x[k].cast("string") for k in keys))), ",").cast("binary"), 256)


def range_tree(hashes: DataFrame) -> DataFrame:
    """(file, level, node, hash) of all offset ranges over record hashes, root level last."""
    level = hashes.groupBy("file", F.shiftright("offset", LEAF_BITS).alias("node")).agg(_joined("offset", "hash").alias("hash"))
    levels = [level.withColumn("level", F.lit(0))]
    for k in range(1, LEVELS):
        level = level.withColumnRenamed("node", "child").groupBy("file", F.shiftright("child", FAN_BITS).alias("node")) \
            .agg(_joined("child", "hash").alias("hash"))
        levels.append(level.withColumn("level", F.lit(k)))
    return reduce(DataFrame.unionByName, levels).select("file", "level", "node", "hash")


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hash differs between two tables, or that only one of them has."""
    other = theirs.withColumnRenamed("hash", "other_hash")
    return ours.join(other, keys, "full").where(~F.col("hash").eqNullSafe(F.col("other_hash")))


def damaged_ranges(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """(file, node) of the smallest ranges that differ, found from the roots down.

    The few suspects of a level are written before the next level is read.
    """
    suspects, work = None, new_folder(ours.sparkSession, "suspects")
    for k in reversed(range(LEVELS)):
        a, b = (t.where(F.col("level") == k).drop("level") for t in (ours, theirs))
        if suspects is not None:
            a, b = (t.join(suspects, (t["file"] == suspects["_file"]) & (F.shiftright(t["node"], FAN_BITS) == suspects["_node"]), "left_semi")
                    for t in (a, b))
        found = _differing(a, b, ["file", "node"])
        suspects = written(found.select(F.col("file").alias("_file"), F.col("node").alias("_node")), f"{work}/{k}")
    return suspects.select(F.col("_file").alias("file"), F.col("_node").alias("node"))


def audit(ours: DataFrame, our_tree: DataFrame, theirs: DataFrame, their_tree: DataFrame) -> DataFrame:
    """One row per record that differs: file, offset and ``state``.

    ``ours`` and ``theirs`` are record hashes, the trees are made from them. ``state`` is
    ``changed``, ``missing`` (the other copy lacks it) or ``added`` (only the other copy has it).
    """
    ranges = damaged_ranges(our_tree, their_tree)

    def suspects(hashes: DataFrame) -> DataFrame:
        near = hashes.withColumn("node", F.shiftright("offset", LEAF_BITS)).join(ranges, ["file", "node"], "left_semi")
        return near.groupBy("file", "offset").agg(_joined("hash").alias("hash"))

    state = F.when(F.col("other_hash").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("changed")
    return _differing(suspects(ours), suspects(theirs), ["file", "offset"]).select("file", "offset", state.alias("state"))


def audit_records(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Hash two copies of records (file, offset, payload), keep their trees and audit them."""
    work = new_folder(ours.sparkSession, "fixity")
    tables = []
    for name, records in (("ours", ours), ("theirs", theirs)):
        hashes = written(record_hashes(records), f"{work}/{name}-records")
        tables += [hashes, written(range_tree(hashes), f"{work}/{name}-tree")]
    return audit(*tables)
