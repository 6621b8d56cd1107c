"""Tables kept in one folder per year, so that a change rewrites only the years it touches.

A version of the table is one saved row that lists the folders of every year. It is
saved after all its files are complete; until then readers find the version before.
Files are never changed or deleted: old versions stay readable until your
retention job removes them.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.plans.versions import VersionLog


@dataclass(frozen=True)
class Version:
    """One state of a table; changes give a new one and leave this one as it is."""

    spark: SparkSession
    root: str
    columns: str
    by: str
    folders: dict[int, list[str]] = field(default_factory=dict)

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """All rows, or those of some years, whose files alone are read."""
        paths = [path for year, paths in self.folders.items() if years is None or year in years for path in paths]
        reader = self.spark.read.schema(self.columns)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.columns)

    def add(self, rows: DataFrame) -> Version:
        """With these rows in a further folder for each of their years."""
        path = f"{self.root}/files/{uuid4().hex}"
        # Files hold the year as well, so that each folder can be read by itself.
        rows.withColumn("_year", F.col(self.by)).hint("rebalance", self.by).write.partitionBy("_year").parquet(path)
        written = self.spark.read.schema("_year int").parquet(path).select("_year").distinct().collect()
        added = {year: [*self.folders.get(year, []), f"{path}/_year={year}"] for (year,) in written}
        return replace(self, folders=self.folders | added)

    def replace(self, rows: DataFrame, years: Collection[int]) -> Version:
        """With these rows in place of all rows of ``years``."""
        return replace(self, folders={y: paths for y, paths in self.folders.items() if y not in years}).add(rows)

    def crowded(self, most: int) -> list[int]:
        """Years spread over more than ``most`` folders."""
        return [year for year, paths in self.folders.items() if len(paths) > most]


class YearlyTable(VersionLog):
    """The versions of one table, numbered from 0 without gaps. One job at a time may write it.

    ``by`` names the column that holds a row's year.
    """

    def __init__(self, spark: SparkSession, root: str, columns: str, by: str = "year"):
        super().__init__(spark, root)
        self.columns, self.by = columns, by

    def at(self, number: int) -> Version:
        """The version of this number; before the first one the table is empty."""
        return Version(self.spark, self.root, self.columns, self.by, {int(year): paths for year, paths in self.folders(number).items()})

    def current(self) -> Version:
        return self.at(self.newest())

    def save(self, version: Version, number: int) -> None:
        """Make this the version that readers find. Saving a number again, after a stop, does no harm."""
        self.save_folders(version.folders, number)
