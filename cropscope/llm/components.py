"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.session import shared_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with the smallest neighbour of u, or u itself."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); a component is named by its smallest id.

    Each step links nodes to the smallest id they can see, so the number of steps
    grows with the logarithm of the longest chain. Only a count and a checksum of
    the links reach the driver.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large)
        edges = small.select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")) \
        .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()


def join_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` of ``connected_components``, as they are once further ``links`` (a, b) count too.

    Links within a group say nothing new, and many links between two groups count as one, so
    the work grows with the groups that meet and not with the pairs that link them.
    """
    def grouped(end: str) -> DataFrame:
        return groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_group"))

    between = links.join(grouped("a"), "a", "left").join(grouped("b"), "b", "left") \
        .select(F.coalesce("a_group", "a").alias("a"), F.coalesce("b_group", "b").alias("b"))
    merged = connected_components(between).select(F.col("id").alias("group"), F.col("component").alias("merged"))
    moved = groups.join(merged, groups["component"] == merged["group"], "left") \
        .select("id", F.coalesce("merged", "component").alias("component"))
    return moved.unionByName(merged.join(groups, merged["group"] == groups["id"], "left_anti")
                             .select(F.col("group").alias("id"), F.col("merged").alias("component")))
