"""Regional supply, and which sources know each reporting area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.functions.numeric import ratio
from cropscope.operators.clean import CLEAN_PRODUCTION_CTE
from cropscope.operators.panel import PANEL_CTE, area_weather, attach_prices
from cropscope.sources.catalog import INGEST_AREA_CATALOG_SQL

WORLD = "World"


def regional_supply(production: DataFrame, area_codes: DataFrame, areas: DataFrame) -> DataFrame:
    """Area, production, yield and world share per catalogue region, crop and year.

    ``areas`` holds the catalogue's real areas. A country in several regions counts
    fully in each and once in ``World``, which also covers countries without a region.
    """
    regions = (area_codes.join(areas.select("id", "region"), F.col("iso3") == F.col("id"))
               .where((F.col("region") != "") & (F.col("region") != WORLD))
               .groupBy(F.col("faostat").alias("country_code")).agg(F.collect_set("region").alias("regions")))
    countries = production.groupBy("country_code", "crop", "year") \
        .agg(F.sum("area_harvested").alias("area_harvested"), F.sum("production").alias("production"))
    memberships = F.concat(F.array(F.lit(WORLD)), F.coalesce("regions", F.array().cast("array<string>")))
    supply = (countries.join(regions, "country_code", "left").withColumn("region", F.explode(memberships))
              .groupBy("region", "crop", "year")
              .agg(F.count("*").alias("countries"), F.sum("area_harvested").alias("area_harvested"),
                   F.sum("production").alias("production")))
    # One row per region, so a window over a crop and year stays small.
    world = F.max(F.when(F.col("region") == WORLD, F.col("production"))).over(Window.partitionBy("crop", "year"))
    return supply.withColumns({"yield": ratio(10000 * F.col("production"), F.col("area_harvested")),
                               "world_share": ratio(F.col("production"), world)})


def area_source_coverage(crop_elements: DataFrame, price_current: DataFrame, price_archive: DataFrame,
                         area_codes: DataFrame, areas: DataFrame, production: DataFrame, prices: DataFrame,
                         climate: DataFrame) -> DataFrame:
    """Per area code: rows in each cleaned source and in the panel, and the first reason why it has none there."""
    panel_rows = attach_prices(production, prices).join(area_weather(area_codes, climate), ["country_code", "year"])
    sources = [(crop_elements, "area_code", ""), (price_current, "area_code", ""), (price_archive, "area_code", ""),
               (area_codes, "faostat", "lookup"), (production, "country_code", "production"),
               (prices, "country_code", "price"), (panel_rows, "country_code", "panel")]
    seen = reduce(DataFrame.unionByName, [df.select(F.col(code).cast("long").alias("area_code"), F.lit(name).alias("source"))
                                          for df, code, name in sources])

    def count_of(name: str) -> F.Column:
        return F.count_if(F.col("source") == name)

    counts = seen.where("area_code is not null").groupBy("area_code").agg(
        count_of("production").alias("production_rows"), count_of("price").alias("price_rows"),
        (count_of("lookup") > 0).alias("in_lookup"), count_of("panel").alias("panel_rows"))

    known = areas.select(F.col("id").alias("iso3"), F.lit("catalog").alias("source")) \
        .unionByName(climate.select("iso3", F.col("measure").alias("source"))).distinct()
    flags = {"in_catalog": "catalog", "has_precipitation": "precipitation", "has_temperature": "temperature"}
    by_area = area_codes.join(known, "iso3").groupBy(F.col("faostat").alias("area_code")) \
        .agg(*[(count_of(source) > 0).alias(flag) for flag, source in flags.items()])
    gap = (F.when(F.col("panel_rows") > 0, "none").when(F.col("production_rows") == 0, "no_production")
           .when(~F.col("in_lookup"), "no_lookup").when(~F.col("has_precipitation"), "no_precipitation")
           .when(~F.col("has_temperature"), "no_temperature").otherwise("no_common_year"))
    return (counts.join(by_area, "area_code", "left").na.fill(False, list(flags))
            .select("area_code", "production_rows", "price_rows", "in_lookup", *flags, "panel_rows", gap.alias("gap")))


# Reference SQL (DuckDB) for tests. Views carry the raw table names.
REGIONAL_SUPPLY_SQL = "WITH " + CLEAN_PRODUCTION_CTE + ", catalog AS (" + INGEST_AREA_CATALOG_SQL + """),
regions AS (
  SELECT DISTINCT a.faostat AS country_code, c.region FROM area_codes a JOIN catalog c ON c.id = a.iso3
  WHERE c.region NOT IN ('', 'World')
  UNION ALL SELECT DISTINCT country_code, 'World' FROM clean_production),
supply AS (
  SELECT region, crop, year, count(DISTINCT country_code) AS countries, sum(area_harvested) AS area_harvested,
         sum(production) AS production
  FROM clean_production JOIN regions USING (country_code) GROUP BY ALL)
SELECT s.*, 10000 * s.production / nullif(s.area_harvested, 0) AS yield,
       s.production / nullif(w.production, 0) AS world_share
FROM supply s JOIN supply w ON w.region = 'World' AND w.crop = s.crop AND w.year = s.year"""

AREA_SOURCE_COVERAGE_SQL = "WITH " + PANEL_CTE + ", catalog AS (" + INGEST_AREA_CATALOG_SQL + """),
codes AS (
  SELECT area_code FROM crop_elements UNION SELECT area_code FROM price_current
  UNION SELECT area_code FROM price_archive UNION SELECT faostat FROM area_codes WHERE faostat IS NOT NULL),
panel_codes AS (
  SELECT l.country_code FROM with_lookup l
  JOIN clean_climate p ON p.measure = 'precipitation' AND p.iso3 = l.iso3 AND p.year = l.year
  JOIN clean_climate t ON t.measure = 'temperature' AND t.iso3 = l.iso3 AND t.year = l.year),
found AS (
  SELECT area_code,
    (SELECT count(*) FROM clean_production p WHERE p.country_code = area_code) AS production_rows,
    (SELECT count(*) FROM clean_prices p WHERE p.country_code = area_code) AS price_rows,
    area_code IN (SELECT faostat FROM area_codes WHERE faostat IS NOT NULL) AS in_lookup,
    area_code IN (SELECT faostat FROM area_codes a JOIN catalog c ON c.id = a.iso3 WHERE faostat IS NOT NULL) AS in_catalog,
    area_code IN (SELECT faostat FROM area_codes a JOIN clean_climate c ON c.iso3 = a.iso3
                  WHERE measure = 'precipitation' AND faostat IS NOT NULL) AS has_precipitation,
    area_code IN (SELECT faostat FROM area_codes a JOIN clean_climate c ON c.iso3 = a.iso3
                  WHERE measure = 'temperature' AND faostat IS NOT NULL) AS has_temperature,
    (SELECT count(*) FROM panel_codes p WHERE p.country_code = area_code) AS panel_rows
  FROM codes)
SELECT *, CASE WHEN panel_rows > 0 THEN 'none' WHEN production_rows = 0 THEN 'no_production'
  WHEN NOT in_lookup THEN 'no_lookup' WHEN NOT has_precipitation THEN 'no_precipitation'
  WHEN NOT has_temperature THEN 'no_temperature' ELSE 'no_common_year' END AS gap
FROM found"""
