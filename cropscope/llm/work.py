"""Folders for tables that an operator writes and reads again."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cropscope.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, on the storage that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read again, so a lost executor costs no earlier work."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
