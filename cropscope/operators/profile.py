"""Profiles that reconcile raw inputs with cleaned tables.

Each profile is one aggregation (or a union of one-row aggregations run as
a single plan), not a job per statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.operators.clean import CLEAN_PRICES_CTE, CLEAN_PRODUCTION_CTE
from cropscope.operators.climate import CLEAN_CLIMATE_CTE, line_fields, tag_lines

PRODUCTION_PROFILE_COLUMNS = ("year", "area_harvested", "yield", "production")


def profile_production(production: DataFrame) -> DataFrame:
    """(column, n, min, max, sum, avg) of year and the three measures, year as a double."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in PRODUCTION_PROFILE_COLUMNS:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max"),
                 F.sum(v).alias(f"{c}_sum"), F.avg(v).alias(f"{c}_avg")]
    one = production.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col("n").alias("n"), F.col(f"{c}_min").alias("min"),
                              F.col(f"{c}_max").alias("max"), F.col(f"{c}_sum").alias("sum"),
                              F.col(f"{c}_avg").alias("avg")) for c in PRODUCTION_PROFILE_COLUMNS])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def _count(stage: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def profile_prices(price_current: DataFrame, price_archive: DataFrame, current_long: DataFrame,
                   archive_long: DataFrame, combined: DataFrame, dense: DataFrame,
                   unit: str = "LCU") -> DataFrame:
    """(stage, rows) along price cleaning; combined_long = current_long + archive_long."""
    return _union([
        _count("current_raw", price_current),
        _count("current_lcu", price_current.where(F.col("unit") == unit)),
        _count("current_long", current_long),
        _count("archive_raw", price_archive),
        _count("archive_long", archive_long),
        _count("combined_long", combined),
        _count("dense_wide", dense),
    ])


def profile_climate(climate_lines: DataFrame) -> DataFrame:
    """Per measure: files, files with data, raw lines, clean rows, year and value ranges.

    Lines are reduced per file in one aggregation (headers included in
    ``raw_lines``), then the per-file rows are reduced per measure.
    """
    parsed = tag_lines(climate_lines).withColumns(line_fields())
    ok = (F.col("line_no") != 1) & F.col("year").isNotNull() & F.col("value").isNotNull()
    per_file = parsed.groupBy("measure", "path").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(ok).alias("clean_rows"),
        F.min(F.when(ok, F.col("year"))).alias("min_year"), F.max(F.when(ok, F.col("year"))).alias("max_year"),
        F.min(F.when(ok, F.col("value"))).alias("min_value"), F.max(F.when(ok, F.col("value"))).alias("max_value"))
    return per_file.groupBy("measure").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("clean_rows") > 0).alias("keys_with_data"),
        F.sum("raw_lines").cast("bigint").alias("raw_lines"),
        F.sum("clean_rows").cast("bigint").alias("clean_rows"),
        F.min("min_year").alias("min_year"), F.max("max_year").alias("max_year"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def climate_year_gaps(climate: DataFrame) -> DataFrame:
    """(measure, year, n, expected): years with fewer reporting areas than the measure has."""
    per_year = climate.groupBy("measure", "year").agg(F.countDistinct("iso3").alias("n"))
    expected = climate.groupBy("measure").agg(F.countDistinct("iso3").alias("expected"))
    return (per_year.join(expected, "measure").where(F.col("n") < F.col("expected"))
            .select("measure", "year", "n", "expected"))


# Reference SQL (DuckDB) for tests.
PROFILE_PRODUCTION_SQL = "WITH " + CLEAN_PRODUCTION_CTE + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS n, min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max, "
    f"sum({c}::DOUBLE) AS sum, avg({c}::DOUBLE) AS avg FROM clean_production"
    for c in PRODUCTION_PROFILE_COLUMNS)

PROFILE_PRICES_SQL = "WITH " + CLEAN_PRICES_CTE + """
SELECT 'current_raw' AS stage, count(*) AS rows FROM price_current
UNION ALL SELECT 'current_lcu', count(*) FROM price_current WHERE unit = 'LCU'
UNION ALL SELECT 'current_long', count(*) FROM
  (UNPIVOT (SELECT COLUMNS('^y[0-9]{4}$') FROM price_current WHERE unit = 'LCU') ON COLUMNS(*) INTO NAME y VALUE v)
UNION ALL SELECT 'archive_raw', count(*) FROM price_archive
UNION ALL SELECT 'archive_long', count(*) FROM price_archive WHERE value IS NOT NULL
UNION ALL SELECT 'combined_long', count(*) FROM clean_prices
UNION ALL SELECT 'dense_wide', count(*) FROM (SELECT DISTINCT country_code, country, crop_code, crop FROM clean_prices)"""

PROFILE_CLIMATE_SQL = "WITH " + CLEAN_CLIMATE_CTE + """,
per_file AS (
  SELECT t.measure, t.path, count(*) AS raw_lines,
         count(*) FILTER (WHERE p.year IS NOT NULL AND p.value IS NOT NULL) AS clean_rows
  FROM climate_tagged t LEFT JOIN climate_parsed p ON p.path = t.path AND p.line_no = t.line_no
  WHERE t.measure IN ('precipitation', 'temperature') GROUP BY ALL),
ranges AS (
  SELECT measure, min(year) AS min_year, max(year) AS max_year, min(value) AS min_value, max(value) AS max_value
  FROM clean_climate GROUP BY measure)
SELECT f.measure, count(*) AS files, count(*) FILTER (WHERE clean_rows > 0) AS keys_with_data,
       sum(raw_lines)::BIGINT AS raw_lines, sum(clean_rows)::BIGINT AS clean_rows,
       any_value(min_year) AS min_year, any_value(max_year) AS max_year,
       any_value(min_value) AS min_value, any_value(max_value) AS max_value
FROM per_file f LEFT JOIN ranges r USING (measure) GROUP BY f.measure"""

CLIMATE_YEAR_GAPS_SQL = "WITH " + CLEAN_CLIMATE_CTE + """,
expected AS (SELECT measure, count(DISTINCT iso3) AS expected FROM clean_climate GROUP BY measure),
per_year AS (SELECT measure, year, count(DISTINCT iso3) AS n FROM clean_climate GROUP BY ALL)
SELECT p.measure, p.year, p.n, e.expected FROM per_year p JOIN expected e USING (measure) WHERE p.n < e.expected"""
