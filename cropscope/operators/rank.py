"""Totals and rankings of crops per country.

Top-k per country is ``row_number() <= k`` over a window partitioned by
country. Spark inserts a per-group limit before the shuffle
(WindowGroupLimit), so at most k rows per country and partition move.
Ties are broken by crop name, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.operators.panel import PANEL_CTE

MEASURE_TOTALS = {"yield": "total_yield", "production": "total_production"}


def series_totals(panel: DataFrame) -> DataFrame:
    """(country, crop, total_yield, total_production) over all years, unpriced rows included."""
    return panel.groupBy("country", "crop").agg(F.sum("yield").alias("total_yield"),
                                                 F.sum("production").alias("total_production"))


def total_by_country(panel: DataFrame, measure: str) -> DataFrame:
    """(country, total_<measure>), largest first."""
    total = MEASURE_TOTALS[measure]
    return (panel.groupBy("country").agg(F.sum(measure).alias(total))
            .orderBy(F.desc_nulls_last(total), "country"))


def top_crops(totals: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """The k crops with the largest total of ``measure`` per country; ties by crop name."""
    total = MEASURE_TOTALS[measure]
    order = Window.partitionBy("country").orderBy(F.desc_nulls_last(total), F.asc("crop"))
    return (totals.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= k).select("country", "crop", total))


def top_crop_with_ties(totals: DataFrame, measure: str = "yield") -> DataFrame:
    """Every crop whose total equals its country's largest total of ``measure``."""
    total = MEASURE_TOTALS[measure]
    order = Window.partitionBy("country").orderBy(F.desc_nulls_last(total))
    return (totals.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") == 1)
            .select("country", "crop", F.col(total).alias("total")))


def name_search(top: DataFrame, text: str = "Val d'") -> DataFrame:
    """Rows whose country contains ``text`` (case- and accent-sensitive); '' matches all."""
    return top.where(F.col("country").contains(F.lit(text)))


def country_summary(totals: DataFrame) -> DataFrame:
    """One row per country: crop count, totals and the leading crop by yield and by production.

    One aggregation: ``min_by(crop, (-total, crop))`` picks the largest
    total with the smallest name among ties, combined map-side.
    """
    def leader(total: str):
        return F.min_by("crop", F.struct(-F.col(total), F.col("crop")))
    return totals.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_crops"),
        F.sum("total_yield").alias("total_yield"),
        F.sum("total_production").alias("total_production"),
        leader("total_yield").alias("top_yield_crop"),
        leader("total_production").alias("top_production_crop"))


# Reference SQL (DuckDB) for tests.
SERIES_TOTALS_CTE = PANEL_CTE + """,
series_totals AS (
  SELECT country, crop, sum(yield) AS total_yield, sum(production) AS total_production FROM panel GROUP BY ALL)"""

SERIES_TOTALS_SQL = "WITH " + SERIES_TOTALS_CTE + " SELECT * FROM series_totals"

TOTAL_YIELD_BY_COUNTRY_SQL = "WITH " + PANEL_CTE + " SELECT country, sum(yield) AS total_yield FROM panel GROUP BY ALL"

TOTAL_PRODUCTION_BY_COUNTRY_SQL = ("WITH " + PANEL_CTE
                                   + " SELECT country, sum(production) AS total_production FROM panel GROUP BY ALL")


def _top_sql(total: str, k: int) -> str:
    return "WITH " + SERIES_TOTALS_CTE + f"""
SELECT country, crop, {total} FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY {total} DESC, crop) AS rk FROM series_totals)
WHERE rk <= {k}"""


TOP_CROP_BY_YIELD_SQL = _top_sql("total_yield", 1)
TOP10_CROPS_BY_YIELD_SQL = _top_sql("total_yield", 10)
TOP_CROP_BY_PRODUCTION_SQL = _top_sql("total_production", 1)
TOP10_CROPS_BY_PRODUCTION_SQL = _top_sql("total_production", 10)

TOP_CROP_WITH_TIES_SQL = "WITH " + SERIES_TOTALS_CTE + """
SELECT country, crop, total_yield AS total FROM series_totals s
WHERE total_yield = (SELECT max(total_yield) FROM series_totals m WHERE m.country = s.country)"""

TOP_CROP_NAME_SEARCH_SQL = "WITH " + SERIES_TOTALS_CTE + """
SELECT country, crop, total_yield FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_yield DESC, crop) AS rk FROM series_totals)
WHERE rk = 1 AND contains(country, 'Val d''')"""

COUNTRY_SUMMARY_SQL = "WITH " + SERIES_TOTALS_CTE + """
SELECT country, count(*) AS n_crops, sum(total_yield) AS total_yield, sum(total_production) AS total_production,
       arg_min(crop, (-total_yield, crop)) AS top_yield_crop,
       arg_min(crop, (-total_production, crop)) AS top_production_crop
FROM series_totals GROUP BY country"""
