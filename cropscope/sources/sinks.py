"""File sinks: headerless delimited text and JSON records in a folder per key."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Quotes are doubled; spaces at the edges of a value stay.
TEXT_AS_IS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_delimited(df: DataFrame, folder: str) -> DataFrame:
    """Write headerless comma-separated part files; return them read back with ``df``'s schema.

    Fields holding commas or quotes are quoted, with quotes doubled.
    """
    df.write.mode("errorifexists").options(**TEXT_AS_IS).csv(folder)
    return df.sparkSession.read.schema(df.schema).options(**TEXT_AS_IS, multiLine=True).csv(folder)


def write_json_by_key(df: DataFrame, key: str, folder: str) -> None:
    """Write each row as a JSON record under ``<folder>/<key>=<value>/``, Unicode intact.

    The time goes into creating a file for each key, not into the few bytes. Keys are therefore
    spread over all cores, and every task puts its own files in place.
    """
    tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
    df.repartition(tasks, key).write.mode("errorifexists").partitionBy(key) \
        .option("mapreduce.fileoutputcommitter.algorithm.version", 2).json(folder)
