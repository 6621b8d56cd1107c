"""Merge new production and price rows into the saved panel instead of rebuilding it.

Three tables are kept by year (``YearlyTable``):

* ``elements``: per (area_code, item_code, year) the latest row of each element, as
  ``latest_elements`` builds it. New rows are added beside the old ones; the latest row of
  both wins, whatever their order, so a repeated merge changes nothing.
* ``prices``: the cleaned long prices, tagged with the batch that brought them. Merging a
  batch again replaces its rows, so repeats inside the data stay.
* ``panel``: the panel itself.

A merge finds the years in which new rows change an element or a price, and rebuilds the
panel of those years alone. The files of other years are neither read nor written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope import schemas
from cropscope.operators import clean, panel
from cropscope.plans.yearly import Version, YearlyTable

ELEMENTS = ("area_harvested", "yield", "production")
# A year's element rows are rewritten as one folder when they lie in more than this many.
MAX_FOLDERS = 8


def latest_of_all(elements: DataFrame) -> DataFrame:
    """One row for each key of rows that ``latest_elements`` built at different times."""
    return elements.groupBy(*clean.ELEMENT_KEY).agg(*[F.max(c).alias(c) for c in ELEMENTS])


def add_elements(elements: Version, latest: DataFrame) -> Version:
    """With further latest elements; years that lie in many folders are compacted."""
    added = elements.add(latest)
    crowded = added.crowded(MAX_FOLDERS)
    return added.replace(latest_of_all(added.read(crowded)), crowded) if crowded else added


def _years(df: DataFrame) -> list[int]:
    return [year for (year,) in df.select("year").distinct().collect()]


def _newer_elements(old: Version, latest: DataFrame) -> DataFrame:
    """The keys of ``latest`` that change what the table says."""
    known = latest_of_all(old.read(_years(latest))).select(*clean.ELEMENT_KEY, *[F.col(c).alias(f"old_{c}") for c in ELEMENTS])
    newer = [F.col(c).isNotNull() & (F.col(f"old_{c}").isNull() | (F.col(c) > F.col(f"old_{c}"))) for c in ELEMENTS]
    return latest.join(known, list(clean.ELEMENT_KEY), "left").where(reduce(or_, newer)).select(*latest.columns)


def _changed_price_years(old: DataFrame, new: DataFrame) -> list[int]:
    """Years in which one batch's old and new rows differ, told by count and an order-free sum of hashes."""
    def digest(rows: DataFrame, name: str) -> DataFrame:
        hashes = F.sum(F.xxhash64(*new.columns).cast("decimal(38,0)"))
        return rows.groupBy("year").agg(F.struct(F.count("*"), hashes).alias(name))

    return _years(digest(old, "a").join(digest(new, "b"), "year", "full").where(~F.col("a").eqNullSafe(F.col("b"))))


@dataclass(frozen=True)
class SavedPanel:
    """The panel and what it is rebuilt from, under one folder of shared storage."""

    spark: SparkSession
    root: str

    @property
    def elements(self) -> YearlyTable:
        return YearlyTable(self.spark, f"{self.root}/elements", schemas.LATEST_ELEMENTS)

    @property
    def prices(self) -> YearlyTable:
        return YearlyTable(self.spark, f"{self.root}/prices", schemas.PRICE_BATCHES)

    @property
    def panel(self) -> YearlyTable:
        return YearlyTable(self.spark, f"{self.root}/panel", schemas.PANEL)

    def read(self) -> DataFrame:
        return self.panel.current().read()

    def merge(self, crop_elements: DataFrame, price_current: DataFrame, price_archive: DataFrame,
              area_codes: DataFrame, climate: DataFrame, batch: str) -> list[int]:
        """Merge one batch of raw rows and return the years whose panel was rebuilt.

        The first merge builds the panel. The lookup and the climate must cover all
        years and stay the same between merges. The panel is published before the
        tables it came from, so a merge that stops in between starts over.
        """
        tables = self.elements, self.prices, self.panel
        numbers = [table.newest() for table in tables]
        elements, prices, built = (table.at(n) for table, n in zip(tables, numbers))

        before = elements.folders
        elements = add_elements(elements, _newer_elements(elements, clean.latest_elements(crop_elements)))
        changed = {year for year, folders in elements.folders.items() if folders != before.get(year)}

        new = clean.clean_prices(price_current, price_archive).withColumn("batch", F.lit(batch))
        ours = F.col("batch") == batch
        repriced = _changed_price_years(prices.read().where(ours), new)
        if repriced:
            kept = prices.read(repriced).where(~ours)
            prices = prices.replace(kept.unionByName(new.where(F.col("year").isin(repriced))), repriced)

        touched = sorted(changed.union(repriced))
        if touched:
            production = clean.production_from_latest(latest_of_all(elements.read(touched)))
            weather = climate.where(F.col("year").isin(touched))
            rows = panel.build_panel(production, prices.read(touched), area_codes, weather)
            for table, version, n in zip(reversed(tables), (built.replace(rows, touched), prices, elements), reversed(numbers)):
                table.save(version, n + 1)
        return touched
