"""Crops a country doesn't grow yet, ranked by how they yield elsewhere under its usual weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.functions.numeric import exact_sum, floor_bin, ratio
from cropscope.operators.panel import PANEL_CTE, distinct_weather

CELL = ("precipitation_bin", "temperature_bin")


def _in_cells(rows: DataFrame, precipitation_width: int, temperature_width: int) -> DataFrame:
    return rows.withColumns({"precipitation_bin": floor_bin(F.col("precipitation"), precipitation_width),
                             "temperature_bin": floor_bin(F.col("temperature"), temperature_width)})


def crop_candidates(panel: DataFrame, k: int = 10, precipitation_width: int = 10, temperature_width: int = 1) -> DataFrame:
    """For every country, the ``k`` crops new to it with the best yield in its weather cell, relative to their mean yield.

    The panel is first reduced to one row per crop, cell and country; every
    later step reads that. Equal relative yields rank by crop name.
    """
    widths = precipitation_width, temperature_width
    mean = {c: exact_sum(F.col(c)) / F.count(c) for c in ("precipitation", "temperature")}
    usual = _in_cells(distinct_weather(panel).groupBy("country").agg(*[m.alias(c) for c, m in mean.items()]), *widths)
    grown = _in_cells(panel, *widths).groupBy("crop", *CELL, "country").agg(F.sum("yield").alias("total"), F.count("*").alias("n"))
    in_cell = grown.groupBy("crop", *CELL).agg(ratio(F.sum("total"), F.sum("n")).alias("here"), F.count("*").alias("grown_in"))
    overall = grown.groupBy("crop").agg(ratio(F.sum("total"), F.sum("n")).alias("overall"))
    new = (usual.select("country", *CELL).join(in_cell, list(CELL))
           .join(grown.select("country", "crop").distinct(), ["country", "crop"], "left_anti").join(overall, "crop"))
    rated = new.withColumn("relative_yield", ratio(F.col("here"), F.col("overall"))).where("relative_yield IS NOT NULL")
    best = Window.partitionBy("country").orderBy(F.desc("relative_yield"), "crop")
    return rated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("country", "rank", "crop", *CELL, "relative_yield", "grown_in")


# Reference SQL (DuckDB) for tests.
CROP_CANDIDATES_SQL = f"""WITH {PANEL_CTE},
usual AS (
  SELECT country, CAST(floor(avg(precipitation) / 10) * 10 AS BIGINT) AS precipitation_bin,
         CAST(floor(avg(temperature)) AS BIGINT) AS temperature_bin
  FROM (SELECT DISTINCT country, year, precipitation, temperature FROM panel) GROUP BY country),
cells AS (
  SELECT crop, CAST(floor(precipitation / 10) * 10 AS BIGINT) AS precipitation_bin,
         CAST(floor(temperature) AS BIGINT) AS temperature_bin, avg(yield) AS here, count(DISTINCT country) AS grown_in
  FROM panel GROUP BY ALL),
overall AS (SELECT crop, avg(yield) AS overall FROM panel GROUP BY crop HAVING avg(yield) <> 0),
rated AS (
  SELECT country, crop, precipitation_bin, temperature_bin, here / overall AS relative_yield, grown_in
  FROM usual JOIN cells USING (precipitation_bin, temperature_bin) JOIN overall USING (crop)
  WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.country = usual.country AND p.crop = cells.crop))
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY relative_yield DESC, crop) AS INTEGER) AS rank,
       crop, precipitation_bin, temperature_bin, relative_yield, grown_in
FROM rated QUALIFY rank <= 10"""
