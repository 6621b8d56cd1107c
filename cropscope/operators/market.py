"""Market supply: output and price indices per country, and prices in dollars against the world price."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropscope import schemas
from cropscope.functions.numeric import ratio
from cropscope.operators.clean import CLEAN_PRICES_CTE, CLEAN_PRODUCTION_CTE

BASE_YEARS = (2004, 2005, 2006)


def _usable(price: Column) -> Column:
    """The price where it is positive and finite, else NULL (NaN sorts above infinity)."""
    return F.when((price > 0) & (price < F.lit(math.inf)), price)


def output_price_index(production: DataFrame, prices: DataFrame, base_years: tuple[int, ...] = BASE_YEARS) -> DataFrame:
    """Per country and year: crop output at base prices and producer prices at base quantities, base years = 100.

    A country's basket holds the crops that have both a price and a
    production above 0 in the base years. Each index compares only crops
    known that year with the same crops in the base years, so a missing
    figure doesn't read as a fall.
    """
    key = ("country_code", "crop_code", "year")
    facts = production.select(*key, "production", F.lit(None).cast("double").alias("price")).unionByName(
        prices.select(*key, F.lit(None).cast("double").alias("production"), _usable(F.col("producer_price")).alias("price")))
    yearly = facts.groupBy(*key).agg(F.max("production").alias("production"), F.avg("price").alias("price"))
    series = Window.partitionBy("country_code", "crop_code")  # at most one row a year
    in_base = F.col("year").isin(*base_years)
    basket = yearly.withColumns({"p0": F.avg(F.when(in_base, F.col("price"))).over(series),
                                 "q0": F.avg(F.when(in_base, F.col("production"))).over(series)}) \
        .where("p0 > 0 AND q0 > 0 AND (production IS NOT NULL OR price IS NOT NULL)")

    def index(now: Column, known: str) -> Column:
        base = F.sum(F.when(F.col(known).isNotNull(), F.col("p0") * F.col("q0")))
        return 100 * ratio(F.sum(now), base)

    return basket.groupBy("country_code", "year").agg(
        index(F.col("p0") * F.col("production"), "production").alias("output_index"),
        F.count("production").alias("output_crops"),
        index(F.col("price") * F.col("q0"), "price").alias("price_index"),
        F.count("price").alias("price_crops"))


def dollar_prices(price_current: DataFrame, production: DataFrame) -> DataFrame:
    """Every producer price in dollars, with the crop's production-weighted world price of that year.

    Where a crop has no dollar price, its local price is converted at the
    area's rate of that year: the median of local over dollar price among the
    crops that have both, which one mistyped cell cannot move far.
    """
    years = [f"y{year}" for year in schemas.CURRENT_PRICE_YEARS]
    cells = price_current.where(F.col("unit").isin("LCU", "USD")) \
        .unpivot(["area_code", "item_code", "unit"], years, "cell", "price") \
        .select(F.col("area_code").alias("country_code"), F.col("item_code").alias("crop_code"),
                F.substring("cell", 2, 4).cast("int").alias("year"), "unit", _usable(F.col("price")).alias("price")) \
        .where("price IS NOT NULL")
    priced = cells.groupBy("country_code", "crop_code", "year").agg(
        F.avg(F.when(F.col("unit") == "LCU", F.col("price"))).alias("local"),
        F.avg(F.when(F.col("unit") == "USD", F.col("price"))).alias("dollar"))
    area_year = Window.partitionBy("country_code", "year")  # at most one row a crop
    rate = F.median(ratio(F.col("local"), F.col("dollar"))).over(area_year)
    in_dollars = priced.withColumn("rate", rate).select(
        "country_code", "crop_code", "year", F.coalesce("dollar", ratio(F.col("local"), F.col("rate"))).alias("usd_price"),
        F.col("dollar").isNull().alias("converted")).where("usd_price IS NOT NULL")
    rows = in_dollars.join(production.select("country_code", "crop_code", "year", "production"),
                           ["country_code", "crop_code", "year"], "left")
    # An aggregate joined back, not a window: all countries of a staple crop needn't meet in one task.
    world = rows.where("production IS NOT NULL").groupBy("crop_code", "year").agg(
        ratio(F.sum(F.col("usd_price") * F.col("production")), F.sum("production")).alias("world_price"))
    return rows.join(world, ["crop_code", "year"], "left").select(
        "country_code", "crop_code", "year", "usd_price", "converted", "production", "world_price",
        ratio(F.col("usd_price"), F.col("world_price")).alias("relative_price"))


# Reference SQL (DuckDB) for tests.
OUTPUT_PRICE_INDEX_SQL = f"""WITH {CLEAN_PRODUCTION_CTE}, {CLEAN_PRICES_CTE},
price AS (
  SELECT country_code, crop_code, year, avg(producer_price) AS price FROM clean_prices
  WHERE producer_price > 0 AND isfinite(producer_price) GROUP BY ALL),
p0 AS (SELECT country_code, crop_code, avg(price) AS p0 FROM price WHERE year BETWEEN 2004 AND 2006 GROUP BY ALL),
q0 AS (SELECT country_code, crop_code, avg(production) AS q0 FROM clean_production WHERE year BETWEEN 2004 AND 2006 GROUP BY ALL),
basket AS (SELECT * FROM p0 JOIN q0 USING (country_code, crop_code) WHERE p0 > 0 AND q0 > 0),
output AS (
  SELECT country_code, year, 100 * sum(p0 * production) / sum(p0 * q0) AS output_index, count(*) AS output_crops
  FROM clean_production JOIN basket USING (country_code, crop_code) GROUP BY ALL),
prices AS (
  SELECT country_code, year, 100 * sum(price * q0) / sum(p0 * q0) AS price_index, count(*) AS price_crops
  FROM price JOIN basket USING (country_code, crop_code) GROUP BY ALL)
SELECT country_code, year, output_index, coalesce(output_crops, 0) AS output_crops, price_index,
       coalesce(price_crops, 0) AS price_crops
FROM output FULL JOIN prices USING (country_code, year)"""

DOLLAR_PRICES_SQL = f"""WITH {CLEAN_PRODUCTION_CTE},
cells AS (
  SELECT area_code AS country_code, item_code AS crop_code, unit, CAST(substr(cell, 2) AS INTEGER) AS year, price
  FROM (UNPIVOT price_current ON COLUMNS('^y[0-9]+$') INTO NAME cell VALUE price)
  WHERE price > 0 AND isfinite(price)),
priced AS (
  SELECT country_code, crop_code, year, avg(price) FILTER (unit = 'LCU') AS local, avg(price) FILTER (unit = 'USD') AS dollar
  FROM cells GROUP BY ALL),
rates AS (
  SELECT country_code, year, median(local / dollar) AS rate FROM priced
  WHERE local IS NOT NULL AND dollar IS NOT NULL GROUP BY ALL),
usd AS (
  SELECT country_code, crop_code, year, coalesce(dollar, local / rate) AS usd_price, dollar IS NULL AS converted
  FROM priced LEFT JOIN rates USING (country_code, year) WHERE coalesce(dollar, local / rate) IS NOT NULL),
stated AS (SELECT usd.*, p.production FROM usd LEFT JOIN clean_production p USING (country_code, crop_code, year)),
world AS (
  SELECT crop_code, year, sum(usd_price * production) / nullif(sum(production), 0) AS world_price
  FROM stated WHERE production IS NOT NULL GROUP BY ALL)
SELECT country_code, crop_code, year, usd_price, converted, production, world_price, usd_price / world_price AS relative_price
FROM stated LEFT JOIN world USING (crop_code, year)"""
