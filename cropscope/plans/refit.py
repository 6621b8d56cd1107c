"""Keep the weather-yield models current from saved sums instead of refitting the whole panel.

A series' model needs only the count, sums and sums of products of its rows. They are
saved per series. When the saved panel moves to a new version, the old rows of the years
that changed are taken out of the sums and their new rows are added; no other year is read.

Taking rows out only works if no sum is ever rounded. Values are therefore summed as
decimals, so the sums are those of a fresh start and a series with constant weather is
still told apart from one that hardly varies. Yields count to six decimal places and
weather to nine, which is all that the published figures have.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.operators.regression import SERIES, plane_mse, solve_plane
from cropscope.plans.versions import VersionLog
from cropscope.plans.yearly import YearlyTable

VALUES = {"y": "yield", "1": "precipitation", "2": "temperature"}
PLACES = {"y": 6, "1": 9, "2": 9}
PAIRS = ("yy", "11", "22", "12", "1y", "2y")
TOTALS = {"n": "long"} | {f"t{v}": f"decimal(28,{PLACES[v]})" for v in VALUES} | {
    f"t{a}{b}": f"decimal(38,{PLACES[a] + PLACES[b]})" for a, b in PAIRS}
SUMS = "country string, crop string, " + ", ".join(f"{name} {kind}" for name, kind in TOTALS.items())


def _exact(column: Column, v: str) -> Column:
    """A value, or a series' sum of values, whose product with another keeps all places."""
    return column.cast(f"decimal(18,{PLACES[v]})")


def series_sums(rows: DataFrame) -> DataFrame:
    """The sums of every series of panel rows; rows with a ``sign`` of -1 are taken out."""
    value = {v: _exact(F.col(column), v) for v, column in VALUES.items()}
    signed = {v: F.when(F.col("sign") < 0, -value[v]).otherwise(value[v]) for v in VALUES}
    terms = {"n": F.col("sign")} | {f"t{v}": signed[v] for v in VALUES} | {f"t{a}{b}": signed[a] * value[b] for a, b in PAIRS}
    return _totals(rows.select(*SERIES, *[term.alias(name) for name, term in terms.items()]))


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SERIES).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in TOTALS.items()])


def models(sums: DataFrame) -> DataFrame:
    """The least-squares plane and its mean squared error for every series, as ``yield_regression`` fits them."""
    n = F.col("n")

    def centred(a: str, b: str) -> Column:
        products = F.col(f"t{a}{b}").cast(f"decimal(30,{PLACES[a] + PLACES[b]})") * n.cast("decimal(7,0)")
        return ((products - _exact(F.col(f"t{a}"), a) * _exact(F.col(f"t{b}"), b)).cast("double") / n).alias(f"s{a}{b}")

    means = [(F.col(f"t{v}").cast("double") / n).alias(f"m{v}") for v in VALUES]
    moments = sums.select(*SERIES, "n", *means, *[centred(a, b) for a, b in PAIRS])
    solved = solve_plane(moments, *SERIES, "n", *[f"s{p}" for p in PAIRS])
    return solved.select(*SERIES, "coefficient1", "coefficient2", "intercept", plane_mse(F.col("syy") / n, n).alias("mse"))


class SavedModels:
    """The sums behind the models of one saved panel. One job at a time may refresh them."""

    def __init__(self, spark: SparkSession, root: str, panel: YearlyTable):
        self.spark, self.root, self.panel = spark, root.rstrip("/"), panel
        self.log = VersionLog(spark, self.root)

    def refresh(self) -> list[int]:
        """Bring the sums to the newest version of the panel; returns the years that were read."""
        number, newest = self.log.newest(), self.panel.newest()
        saved = self.log.folders(number)
        old, new = self.panel.at(int(saved["panel"][0]) if saved else -1), self.panel.at(newest)
        years = sorted(y for y in old.folders.keys() | new.folders.keys() if old.folders.get(y) != new.folders.get(y))
        if years:
            moved = new.read(years).withColumn("sign", F.lit(1)).unionByName(old.read(years).withColumn("sign", F.lit(-1)))
            sums = _totals(self.sums().unionByName(series_sums(moved))).where("n > 0")
            folder = f"{self.root}/sums/{uuid4().hex}"
            sums.write.parquet(folder)
            self.log.save_folders({"sums": [folder], "panel": [str(newest)]}, number + 1)
        return years

    def sums(self) -> DataFrame:
        saved = self.log.folders(self.log.newest())
        return self.spark.read.schema(SUMS).parquet(*saved["sums"]) if saved else self.spark.createDataFrame([], SUMS)

    def read(self) -> DataFrame:
        """The models as of the last refresh."""
        return models(self.sums())
