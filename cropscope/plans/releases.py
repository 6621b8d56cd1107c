"""Releases: all result tables of one run, switched together, and what changed between two of them.

The catalog points at one table after the other while a run saves its results. Readers
who need tables that fit each other take a release instead: it appears as a whole after
the last table is complete, and older releases stay readable.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.functions.numeric import ratio
from cropscope.operators.panel import PANEL_CTE
from cropscope.plans.store import TableStore
from cropscope.plans.versions import VersionLog

PANEL_KEY = ("country", "crop", "year")


@dataclass(frozen=True)
class Release:
    """The tables of one release; a reader that holds it never sees those of another."""

    spark: SparkSession
    number: int
    folders: dict[str, list[str]]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders[table])


class Releases(VersionLog):
    """The releases of a group of tables, numbered from 0."""

    def publish(self, store: TableStore, tables: Iterable[str]) -> Release:
        """Publish the newest files that ``store`` wrote of every table as the next release."""
        number = self.newest() + 1
        self.save_folders({table: [store.locations[table]] for table in tables}, number)
        return self.release(number)

    def release(self, number: int) -> Release:
        return Release(self.spark, number, self.folders(number))

    def current(self) -> Release:
        return self.release(self.newest())


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every (country, crop, year) whose panel rows differ between two releases, as added, removed or revised.

    Rows compare in all columns and by how often they occur. They are
    partitioned once, by key; both groupings use that.
    """
    columns = old.columns
    sides = old.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(new.withColumns({"_old": F.lit(0), "_new": F.lit(1)}))
    rows = sides.repartition(*PANEL_KEY).groupBy(*columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))

    def mean(measure: str, side: str) -> Column:
        return ratio(F.sum(F.when(F.col(side) > 0, F.col(measure) * F.col(side))), F.sum(side)).alias(f"{side[1:]}_{measure}")

    keys = rows.groupBy(*PANEL_KEY).agg(
        F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"), F.sum("_old").alias("_old"), F.sum("_new").alias("_new"),
        *[mean(measure, side) for measure in ("yield", "production") for side in ("_old", "_new")])
    change = F.when(F.col("_old") == 0, "added").when(F.col("_new") == 0, "removed").otherwise("revised")
    return keys.where("_differs").select(*PANEL_KEY, change.alias("change"),
                                         "old_yield", "new_yield", "old_production", "new_production")


# Reference SQL (DuckDB) for tests: releases before and after 2010 began (UTC).
RELEASE_CHANGES_SQL = f"""WITH
new AS (WITH {PANEL_CTE} SELECT * FROM panel),
old AS (WITH crop_elements AS (SELECT * FROM main.crop_elements WHERE loaded_at < '2010-01-01'), {PANEL_CTE}
        SELECT * FROM panel),
o AS (SELECT country, crop, year, avg(yield) AS y, avg(production) AS p,
             list_sort(list(CAST((area_harvested, yield, production, producer_price, precipitation, temperature) AS VARCHAR))) AS all_rows
      FROM old GROUP BY ALL),
n AS (SELECT country, crop, year, avg(yield) AS y, avg(production) AS p,
             list_sort(list(CAST((area_harvested, yield, production, producer_price, precipitation, temperature) AS VARCHAR))) AS all_rows
      FROM new GROUP BY ALL)
SELECT country, crop, year, CASE WHEN o.all_rows IS NULL THEN 'added' WHEN n.all_rows IS NULL THEN 'removed' ELSE 'revised' END AS change,
       o.y AS old_yield, n.y AS new_yield, o.p AS old_production, n.p AS new_production
FROM o FULL JOIN n USING (country, crop, year) WHERE o.all_rows IS DISTINCT FROM n.all_rows"""
