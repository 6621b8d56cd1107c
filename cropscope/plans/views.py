"""Dashboard data: the tables behind the four dashboard sheets, as parameterised queries.

Filters are bound as literals (``F.lit``), never formatted into SQL text, so
names with apostrophes or commas need no escaping. Without a filter a view
returns every series. What-if values are computed per series from the
fitted models and the chosen scenario values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropscope.functions.numeric import ratio
from cropscope.operators.regression import MODELS_CTE
from cropscope.operators.stats import YIELD_HEATMAP_CTE

SERIES = ["country", "crop"]


def _filter(df: DataFrame, **equal: str | None) -> DataFrame:
    for column, value in equal.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def view_weather_yield(panel: DataFrame, yield_model: DataFrame, country: str | None = None,
                       crop: str | None = None, precipitation: float = 270.0,
                       temperature: float = 20.0) -> DataFrame:
    """Per (country, crop, year): summed weather, mean yield and the what-if yield."""
    rows = _filter(panel, country=country, crop=crop).join(
        yield_model.select(*SERIES, "coefficient1", "coefficient2", "intercept"), SERIES, "left")
    what_if: Column = (F.lit(precipitation) * F.avg("coefficient1") + F.lit(temperature) * F.avg("coefficient2")
                       + F.avg("intercept"))
    return rows.groupBy(*SERIES, "year").agg(
        F.sum("precipitation").alias("precipitation"), F.sum("temperature").alias("temperature"),
        F.avg("yield").alias("yield"), what_if.alias("what_if_yield"))


def view_price_change(changes: DataFrame, price_model: DataFrame, country: str | None = None,
                      crop: str | None = None, production_change: float = 1.0) -> DataFrame:
    """Per (country, crop, year): mean change rates and the what-if price change."""
    rows = _filter(changes, country=country, crop=crop).join(price_model, SERIES, "left")
    what_if = F.lit(production_change) * F.avg("coefficient") + F.avg("intercept")
    return rows.groupBy(*SERIES, "year").agg(
        F.avg("production_change_rate").alias("production_change_rate"),
        F.avg("producer_price_change_rate").alias("producer_price_change_rate"),
        what_if.alias("what_if_price_change"))


def view_top_yields(top10: DataFrame, country: str | None = None) -> DataFrame:
    """A country's ten best crops by total yield (every country without a filter)."""
    return (_filter(top10, country=country).groupBy(*SERIES).agg(F.sum("total_yield").alias("total_yield"))
            .orderBy("country", F.desc("total_yield"), "crop"))


def view_yield_heatmap(heatmap: DataFrame, crop: str | None = None) -> DataFrame:
    """Average yield per weather cell, weighted by row counts: SUM(sum) / SUM(n)."""
    return _filter(heatmap, crop=crop).groupBy("precipitation_bin", "temperature_bin").agg(
        ratio(F.sum("yield_sum"), F.sum("yield_count")).alias("avg_yield"))


# Reference SQL (DuckDB) for tests, with every filter absent.
VIEW_SQL = {
    "view_weather_yield": "WITH " + MODELS_CTE + """
SELECT p.country, p.crop, p.year, sum(p.precipitation) AS precipitation, sum(p.temperature) AS temperature,
       avg(p.yield) AS yield, 270 * avg(m.coefficient1) + 20 * avg(m.coefficient2) + avg(m.intercept) AS what_if_yield
FROM panel p LEFT JOIN yield_model m USING (country, crop) GROUP BY p.country, p.crop, p.year""",
    "view_price_change": "WITH " + MODELS_CTE + """
SELECT c.country, c.crop, c.year, avg(c.production_change_rate) AS production_change_rate,
       avg(c.producer_price_change_rate) AS producer_price_change_rate,
       1.0 * avg(m.coefficient) + avg(m.intercept) AS what_if_price_change
FROM changes c LEFT JOIN price_model m USING (country, crop) GROUP BY c.country, c.crop, c.year""",
    "view_top_yields": "WITH " + MODELS_CTE + """,
series_totals AS (SELECT country, crop, sum(yield) AS total_yield FROM panel GROUP BY ALL)
SELECT country, crop, sum(total_yield) AS total_yield FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_yield DESC, crop) AS rk FROM series_totals)
WHERE rk <= 10 GROUP BY country, crop""",
    "view_yield_heatmap": "WITH " + YIELD_HEATMAP_CTE + """
SELECT precipitation_bin, temperature_bin, sum(yield_sum) / sum(yield_count) AS avg_yield
FROM yield_heatmap GROUP BY ALL""",
}
