"""Render logged conversations for training, after dropping snapshots that a longer log contains.

Chat services often log a conversation again after every turn, so one dialogue
appears as many prefixes. A rolling hash over the turns gives every prefix of a
conversation one value. A conversation whose whole hash is a proper prefix of
another is dropped by an anti-join; of equal conversations the smallest id stays.

Turns are ordered by turn number, then role and text; exact repeats of a turn
count once. A null role or text is taken as empty; rows without a turn number come
first. The rendered text of a conversation is one value, so a single conversation
must fit a task, but the number of conversations that share a beginning does not
matter: prefixes are reduced to distinct hashes before they meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rolled(turns: Column) -> Column:
    """The hash of every prefix of an array of turn hashes, shortest first."""
    last = lambda seen: F.coalesce(F.try_element_at(seen, F.lit(-1)), F.lit(""))
    return F.aggregate(turns, F.array().cast("array<string>"), lambda seen, turn: F.concat(
        seen, F.array(F.md5(F.concat(last(seen), turn).cast("binary")))))


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """The maximal conversations of (conv_id, turn, role, text), one row each.

    Columns: ``conv_id``, ``turns`` (array of turn, role, text) and ``n_copies``, the
    number of equal conversations it stands for.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    logs = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_set("t")).alias("turns"))
    hashes = F.transform("turns", lambda t: F.md5(F.concat_ws("\u0001", F.md5(t["role"].cast("binary")), F.md5(t["text"].cast("binary")))))
    logs = logs.withColumn("prefixes", _rolled(hashes))
    proper = logs.select(F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1)).alias("whole")).distinct()
    whole = logs.groupBy(F.element_at("prefixes", -1).alias("whole")).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    kept = whole.join(proper, "whole", "left_anti")
    return logs.join(kept, "conv_id").select("conv_id", "turns", "n_copies")


def render(turns: Column) -> Column:
    """ChatML text of an array of turns; control marks inside a message are broken up."""
    clean = lambda text: F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|im_start|>"), clean(t["role"]), F.lit("\n"), clean(t["text"]), F.lit("<|im_end|>\n"))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """The rendered training text of every maximal conversation."""
    return collapse_snapshots(turns).select("conv_id", F.size("turns").alias("n_turns"), "n_copies", render(F.col("turns")).alias("text"))
