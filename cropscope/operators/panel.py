"""The country-crop-year panel and the small lookups derived from it.

The panel joins cleaned production to prices (left: unpriced years stay),
then to the area lookup and to both climate measures (inner). The lookup and
the climate are first joined to each other into one (country_code, year)
weather table, so the large production side meets them in one join. Spark
chooses broadcast or sort-merge for each join from measured sizes (AQE); no
side is broadcast on faith.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.operators.clean import CLEAN_PRICES_CTE, CLEAN_PRODUCTION_CTE
from cropscope.operators.climate import CLEAN_CLIMATE_CTE, measure_table

SERIES_KEY = ("country", "crop")


def area_weather(area_codes: DataFrame, climate: DataFrame) -> DataFrame:
    """(country_code, year, country, precipitation, temperature) for areas with both measures.

    Every lookup entry and every climate row take part, so repeated entries
    or rows multiply, as a join of all matches should.
    """
    lookup = area_codes.select(F.col("faostat").alias("country_code"),
                               F.col("short_name").alias("country"), "iso3")
    return (lookup.join(measure_table(climate, "precipitation"), "iso3")
            .join(measure_table(climate, "temperature"), ["iso3", "year"])
            .drop("iso3"))


def attach_prices(production: DataFrame, prices: DataFrame) -> DataFrame:
    """Production rows with every matching price; NULL price where none matches."""
    price = prices.select("country_code", "crop_code", "year", "producer_price")
    return production.join(price, ["country_code", "crop_code", "year"], "left")


def build_panel(production: DataFrame, prices: DataFrame, area_codes: DataFrame,
                climate: DataFrame, *keep: str) -> DataFrame:
    """The panel: country, crop, year, three production measures, price and weather; then the columns to ``keep``."""
    priced = attach_prices(production, prices).drop("country")
    joined = priced.join(area_weather(area_codes, climate), ["country_code", "year"])
    return joined.select("country", "crop", "year", "area_harvested", "yield", "production",
                         "producer_price", "precipitation", "temperature", *keep)


def panel_stage_counts(production: DataFrame, prices: DataFrame, area_codes: DataFrame,
                       climate: DataFrame) -> DataFrame:
    """(stage, rows) along the panel build: what each join keeps and drops."""
    priced = attach_prices(production, prices)
    lookup = area_codes.select(F.col("faostat").alias("country_code"))
    with_lookup = priced.join(lookup, "country_code")
    panel = build_panel(production, prices, area_codes, climate)

    def count(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")

    def distinct_count(stage: str, *columns: str) -> DataFrame:
        return count(stage, panel.select(*columns).distinct())

    parts = [
        count("production", production),
        count("with_prices", priced),
        count("without_price", priced.where(F.col("producer_price").isNull())),
        count("with_lookup", with_lookup),
        count("panel", panel),
        count("panel_without_price", panel.where(F.col("producer_price").isNull())),
        distinct_count("series", "country", "crop"),
        distinct_count("countries", "country"),
        distinct_count("crops", "crop"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def distinct_countries(panel: DataFrame) -> DataFrame:
    return panel.select("country").distinct()


def distinct_crops(panel: DataFrame) -> DataFrame:
    return panel.select("crop").distinct()


def distinct_weather(panel: DataFrame) -> DataFrame:
    return panel.select("country", "year", "precipitation", "temperature").distinct()


def dense_ids(df: DataFrame, keys: tuple[str, ...], id_column: str = "id") -> DataFrame:
    """Number the distinct ``keys`` 0..G-1 in ascending key order, without one global task.

    Rows are range-partitioned and sorted by the keys, so partition p holds a
    contiguous key range. ``monotonically_increasing_id`` gives each row's
    position inside its partition; the per-partition counts (one row per
    partition, a proven size bound) give each partition's offset.
    """
    distinct = df.select(*keys).distinct()
    ordered = distinct.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = ordered.select(*keys, F.spark_partition_id().alias("_part"),
                              F.monotonically_increasing_id().alias("_mid"))
    positioned = numbered.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    return (positioned.join(F.broadcast(offsets), "_part")
            .select(*keys, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).alias(id_column)))


def series_ids(panel: DataFrame) -> DataFrame:
    """Every panel series (country, crop) with a dense id in key order."""
    return dense_ids(panel, SERIES_KEY, "series_id")


def existing_pairs(panel: DataFrame) -> DataFrame:
    """Pairs of a country and a crop that have panel rows."""
    return panel.select("country", "crop").distinct()


def series_observations(panel: DataFrame, country: str | None = None, crop: str = "Maize") -> DataFrame:
    """Year, yield and weather of one series; the default country is the first by name growing ``crop``."""
    rows = panel.where(F.col("crop") == F.lit(crop))
    if country is None:
        first = rows.groupBy("crop").agg(F.min("country").alias("country"))
        rows = rows.join(first, ["crop", "country"], "left_semi")
    else:
        rows = rows.where(F.col("country") == F.lit(country))
    return rows.select("year", "yield", "precipitation", "temperature")


# Reference SQL (DuckDB) for tests. Views carry the raw table names.
PANEL_CTE = ",".join([CLEAN_PRODUCTION_CTE, CLEAN_PRICES_CTE, CLEAN_CLIMATE_CTE, """
with_prices AS (
  SELECT p.*, r.producer_price FROM clean_production p
  LEFT JOIN clean_prices r ON p.country_code = r.country_code AND p.crop_code = r.crop_code AND p.year = r.year),
with_lookup AS (
  SELECT w.*, a.short_name, a.iso3 FROM with_prices w JOIN area_codes a ON a.faostat = w.country_code),
panel AS (
  SELECT l.short_name AS country, l.crop, l.year, l.area_harvested, l.yield, l.production, l.producer_price,
         pr.value AS precipitation, te.value AS temperature
  FROM with_lookup l
  JOIN clean_climate pr ON pr.measure = 'precipitation' AND pr.iso3 = l.iso3 AND pr.year = l.year
  JOIN clean_climate te ON te.measure = 'temperature' AND te.iso3 = l.iso3 AND te.year = l.year)
"""])

PANEL_SQL = "WITH " + PANEL_CTE + " SELECT * FROM panel"

DISTINCT_COUNTRIES_SQL = "WITH " + PANEL_CTE + " SELECT DISTINCT country FROM panel"

DISTINCT_CROPS_SQL = "WITH " + PANEL_CTE + " SELECT DISTINCT crop FROM panel"

DISTINCT_WEATHER_SQL = "WITH " + PANEL_CTE + " SELECT DISTINCT country, year, precipitation, temperature FROM panel"

EXISTING_PAIRS_SQL = "WITH " + PANEL_CTE + " SELECT DISTINCT country, crop FROM panel"

SERIES_IDS_SQL = "WITH " + PANEL_CTE + """
SELECT country, crop, row_number() OVER (ORDER BY country, crop) - 1 AS series_id
FROM (SELECT DISTINCT country, crop FROM panel)"""

SERIES_OBSERVATIONS_SQL = "WITH " + PANEL_CTE + """
SELECT year, yield, precipitation, temperature FROM panel
WHERE crop = 'Maize' AND country = (SELECT min(country) FROM panel WHERE crop = 'Maize')"""

PROFILE_PANEL_COUNTS_SQL = "WITH " + PANEL_CTE + """
SELECT 'production' AS stage, count(*) AS rows FROM clean_production
UNION ALL SELECT 'with_prices', count(*) FROM with_prices
UNION ALL SELECT 'without_price', count(*) FROM with_prices WHERE producer_price IS NULL
UNION ALL SELECT 'with_lookup', count(*) FROM with_lookup
UNION ALL SELECT 'panel', count(*) FROM panel
UNION ALL SELECT 'panel_without_price', count(*) FROM panel WHERE producer_price IS NULL
UNION ALL SELECT 'series', count(*) FROM (SELECT DISTINCT country, crop FROM panel)
UNION ALL SELECT 'countries', count(DISTINCT country) FROM panel
UNION ALL SELECT 'crops', count(DISTINCT crop) FROM panel"""



def attach_series_ids(facts: DataFrame, ids: DataFrame) -> DataFrame:
    """Tag each observation with its series' dense id (left join: unknown series get NULL)."""
    return facts.join(ids.select(*SERIES_KEY, "series_id"), list(SERIES_KEY), "left")


def has_rows(df: DataFrame) -> DataFrame:
    """One row with ``exists``: whether ``df`` has any row, reading at most one."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("exists"))
