"""One weather model per crop over all countries, with a constant for every country and every year.

The design matrix would have a column for each country and year. It is never
built. Solving for the country constants first leaves equations in the years
alone, and each series adds its share to them, so tasks send one small matrix
per crop whatever the number of countries. With the constants known, every row
keeps only the part of its yield and weather that they leave unexplained, and
two features remain to be fitted.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.functions.numeric import ratio, spread_or_zero
from cropscope.session import shared_dir

VALUES = ("yield", "precipitation", "temperature")
PAIRS = [(a, b) for i, a in enumerate(VALUES) for b in VALUES[i:]]
EQUATIONS = "crop string, matrix array<double>, sides array<double>"
YEAR_EFFECTS = "crop string, year int, " + ", ".join(f"year_{v} double" for v in VALUES)


def _year_equations(years: list[int]):
    """Adds up the year equations of the series in a partition: one row per crop."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd
        sums: dict = {}
        for batch in batches:
            for crop, cells in zip(batch["crop"], batch["cells"]):
                at = np.searchsorted(years, [c["year"] for c in cells])
                n = np.array([c["n"] for c in cells], dtype=float)
                means = np.array([[c[v] for v in VALUES] for c in cells])
                matrix, sides = sums.setdefault(crop, (np.zeros((len(years),) * 2), np.zeros((len(years), len(VALUES)))))
                matrix[np.ix_(at, at)] += np.diag(n) - np.outer(n, n) / n.sum()
                sides[at] += n[:, None] * (means - n @ means / n.sum())
        if sums:
            yield pd.DataFrame({"crop": list(sums), "matrix": [m.ravel() for m, _ in sums.values()],
                                "sides": [s.ravel() for _, s in sums.values()]})
    return run


def _solve_years(years: list[int]):
    """Year constants of one crop; those of years without a link to others are free and come out smallest."""
    def run(parts):
        import numpy as np
        import pandas as pd
        matrix = np.sum(parts["matrix"].to_list(), axis=0).reshape(len(years), -1)
        sides = np.sum(parts["sides"].to_list(), axis=0).reshape(len(years), -1)
        effects = np.linalg.pinv(matrix, rcond=1e-12, hermitian=True) @ sides
        return pd.DataFrame({"crop": parts["crop"].iloc[0], "year": years} | {f"year_{v}": effects[:, i] for i, v in enumerate(VALUES)})
    return run


def weather_effects(panel: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per crop: what a unit of precipitation and of temperature does to yield, net of country and year constants.

    A feature that the constants explain but for ``tolerance`` of its spread
    has no coefficient (NULL), as for a crop of a single country; nor has
    either of two features whose remaining parts are proportional.
    """
    shared_dir(panel.sparkSession)
    inside = [F.coalesce(F.regr_sxy(a, b), F.lit(0.0)).alias(f"in_{a}_{b}") for a, b in PAIRS]
    cells = panel.groupBy("crop", "country", "year").agg(
        F.count("*").alias("n"), *[F.avg(v).alias(v) for v in VALUES], *inside).checkpoint()
    years = sorted(year for (year,) in cells.select("year").distinct().collect())  # calendar years
    series = cells.groupBy("crop", "country").agg(F.collect_list(F.struct("year", "n", *VALUES)).alias("cells"))
    effects = series.select("crop", "cells").mapInPandas(_year_equations(years), EQUATIONS) \
        .groupBy("crop").applyInPandas(_solve_years(years), YEAR_EFFECTS)

    net = cells.join(effects, ["crop", "year"]).withColumns({v: F.col(v) - F.col(f"year_{v}") for v in VALUES})
    country = net.groupBy("crop", "country").agg(*[(F.sum(F.col("n") * F.col(v)) / F.sum("n")).alias(f"country_{v}") for v in VALUES])
    rest = net.join(country, ["crop", "country"]).withColumns({v: F.col(v) - F.col(f"country_{v}") for v in VALUES})
    sums = rest.groupBy("crop").agg(*[F.sum(F.col(f"in_{a}_{b}") + F.col("n") * F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in PAIRS])
    spread = panel.groupBy("crop").agg(F.count("*").alias("panel_rows"), *[
        (spread_or_zero(F.var_pop(v), F.col(v)) * F.count(v)).alias(f"all_{v}") for v in VALUES])

    def left(v: str) -> Column:
        return (F.col(f"all_{v}") > 0) & (F.col(f"{v}_{v}") > F.lit(tolerance) * F.col(f"all_{v}"))

    yy, y1, y2, s11, s12, s22 = (F.col(f"{a}_{b}") for a, b in PAIRS)
    has1, has2 = left("precipitation"), left("temperature")
    free = s12 * s12 <= F.lit(1 - tolerance) * s11 * s22
    det = s11 * s22 - s12 * s12
    first = F.when(has1 & has2, F.when(free, ratio(y1 * s22 - y2 * s12, det))).when(has1, ratio(y1, s11))
    second = F.when(has1 & has2, F.when(free, ratio(y2 * s11 - y1 * s12, det))).when(has2, ratio(y2, s22))
    fitted = spread.join(sums, "crop").withColumns({"coefficient1": first, "coefficient2": second})
    explained = F.coalesce(F.col("coefficient1") * y1, F.lit(0.0)) + F.coalesce(F.col("coefficient2") * y2, F.lit(0.0))
    some = F.col("coefficient1").isNotNull() | F.col("coefficient2").isNotNull()
    return fitted.select("crop", "panel_rows", "coefficient1", "coefficient2",
                         F.when(some & left("yield"), ratio(explained, yy)).alias("explained"))
