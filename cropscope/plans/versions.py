"""A log of versions, each naming the folders that make it up.

A version is one saved row, written after all its files are complete; until then
readers find the version before. Nothing is ever changed or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDERS = "map<string, array<string>>"


class VersionLog:
    """Versions numbered from 0 without gaps. One job at a time may write it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _saved(self, number: int) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"folders {FOLDERS}").parquet(f"{self.root}/versions/{number}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def newest(self) -> int:
        """The number of the newest complete version, or -1; looks at as many as a binary search needs."""
        beyond = 1
        while self._saved(beyond - 1) is not None:
            beyond *= 2
        low, high = beyond // 2 - 1, beyond - 1  # ``low`` was found, ``high`` was not
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._saved(middle) is not None else (low, middle)
        # A stop while a version was saved can leave its folder empty.
        return low if low < 0 or not self._saved(low).isEmpty() else low - 1

    def folders(self, number: int) -> dict[str, list[str]]:
        """What makes up the version of this number; nothing before the first one."""
        return self._saved(number).first()["folders"] if number >= 0 else {}

    def save_folders(self, folders: Mapping, number: int) -> None:
        """Make this the version that readers find. Saving a number again, after a stop, does no harm."""
        column = F.from_json(F.lit(json.dumps(folders)), FOLDERS)
        self.spark.range(1, numPartitions=1).select(column.alias("folders")).write.mode("append").parquet(f"{self.root}/versions/{number}")
