"""Correlations, the yield heat map and approximate distribution statistics.

Every statistic is a declarative aggregate (centred sums, counts, sketches),
so Spark combines it map-side: a crop that holds a large share of the rows
still reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.functions.numeric import floor_bin, pearson, ratio, spread_or_zero
from cropscope.operators.change import CHANGES_CTE
from cropscope.operators.panel import PANEL_CTE

PRICE_CHANGE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def series_correlation(rows: DataFrame, y: str, x: str) -> DataFrame:
    """(country, crop, corr, abs_corr) per series; undefined correlations give no row."""
    corr = rows.groupBy("country", "crop").agg(pearson(F.col(y), F.col(x)).alias("corr"))
    return corr.where(F.col("corr").isNotNull()).withColumn("abs_corr", F.abs("corr"))


def corr_price_production(panel: DataFrame) -> DataFrame:
    return series_correlation(panel.na.drop(), "production", "producer_price")


def _both_rates(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("production_change_rate").isNotNull()
                         & F.col("producer_price_change_rate").isNotNull())


def corr_change_rates(changes: DataFrame) -> DataFrame:
    return series_correlation(_both_rates(changes), "production_change_rate", "producer_price_change_rate")


def corr_summary(named: dict[str, DataFrame]) -> DataFrame:
    """One row per correlation table: mean |r|, least and greatest r."""
    parts = [df.agg(F.avg("abs_corr").alias("avg_abs_corr"), F.min("corr").alias("min_corr"),
                    F.max("corr").alias("max_corr")).select(F.lit(source).alias("source"), "*")
             for source, df in named.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def corr_yield_weather(panel: DataFrame) -> DataFrame:
    """Per crop over all its rows: r of yield with precipitation and with temperature (NULL kept)."""
    corr = panel.groupBy("crop").agg(pearson(F.col("yield"), F.col("precipitation")).alias("precipitation_corr"),
                                     pearson(F.col("yield"), F.col("temperature")).alias("temperature_corr"))
    return corr.withColumns({
        "abs_precipitation_corr": F.abs("precipitation_corr"),
        "abs_temperature_corr": F.abs("temperature_corr"),
    }).withColumn("max_abs_corr", F.greatest("abs_precipitation_corr", "abs_temperature_corr"))


def corr_yield_weather_summary(correlations: DataFrame) -> DataFrame:
    return correlations.agg(
        F.avg("abs_precipitation_corr").alias("avg_abs_precipitation_corr"),
        F.avg("abs_temperature_corr").alias("avg_abs_temperature_corr"),
        F.avg("max_abs_corr").alias("avg_max_abs_corr"),
        F.max("abs_precipitation_corr").alias("max_abs_precipitation_corr"),
        F.max("abs_temperature_corr").alias("max_abs_temperature_corr"))


def yield_heatmap(panel: DataFrame, precipitation_width: int = 10, temperature_width: int = 1) -> DataFrame:
    """Yield per crop and weather cell (floor bins of the given widths)."""
    cells = panel.groupBy(
        "crop",
        floor_bin(F.col("precipitation"), precipitation_width).alias("precipitation_bin"),
        floor_bin(F.col("temperature"), temperature_width).alias("temperature_bin"),
    ).agg(F.sum("yield").alias("yield_sum"), F.count(F.lit(1)).alias("yield_count"))
    return cells.withColumn("yield_avg", ratio(F.col("yield_sum"), F.col("yield_count")))


def approx_yield_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per crop: exact row count and approximate median and 90th percentile of yield.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy) and returns values that occur in the data.
    """
    quantiles = panel.groupBy("crop").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("yield", [0.5, 0.9], accuracy).alias("_q"))
    return quantiles.select("crop", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def approx_price_change_quantiles(changes_clean: DataFrame, quantiles=PRICE_CHANGE_QUANTILES,
                                  accuracy: int = 100000) -> DataFrame:
    """One row per quantile of the cleaned price change rates (rank error about 1 / accuracy)."""
    values = changes_clean.agg(F.percentile_approx("producer_price_change_rate", list(quantiles),
                                                   accuracy).alias("_v"))
    levels = F.array(*[F.lit(float(q)) for q in quantiles])
    zipped = values.select(F.explode(F.arrays_zip(levels.alias("quantile"), F.col("_v").alias("value"))).alias("z"))
    return zipped.select(F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"))


def approx_countries_per_crop(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per crop, a HyperLogLog++ estimate of its distinct countries."""
    return panel.groupBy("crop").agg(F.approx_count_distinct("country", rsd).alias("countries"))


# Reference SQL (DuckDB) for tests. corr is computed from centred sums so a
# constant series gives NULL, as in the Spark version.
def _corr_sql(y: str, x: str) -> str:
    r = f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"
    return f"CASE WHEN {r} IS NULL THEN NULL ELSE greatest(-1.0, least(1.0, {r})) END"


CORR_PRICE_PRODUCTION_SQL = "WITH " + CHANGES_CTE + f"""
SELECT country, crop, corr, abs(corr) AS abs_corr FROM (
  SELECT country, crop, {_corr_sql('production', 'producer_price')} AS corr FROM observed GROUP BY ALL)
WHERE corr IS NOT NULL"""

CORR_CHANGE_RATES_SQL = "WITH " + CHANGES_CTE + f"""
SELECT country, crop, corr, abs(corr) AS abs_corr FROM (
  SELECT country, crop, {_corr_sql('production_change_rate', 'producer_price_change_rate')} AS corr FROM changes
  WHERE production_change_rate IS NOT NULL AND producer_price_change_rate IS NOT NULL GROUP BY ALL)
WHERE corr IS NOT NULL"""

CORR_CHANGE_RATES_CLEAN_SQL = "WITH " + CHANGES_CTE + f"""
SELECT country, crop, corr, abs(corr) AS abs_corr FROM (
  SELECT country, crop, {_corr_sql('production_change_rate', 'producer_price_change_rate')} AS corr
  FROM changes_clean GROUP BY ALL)
WHERE corr IS NOT NULL"""

CORR_SUMMARY_SQL = "WITH " + CHANGES_CTE + f""",
c1 AS (SELECT {_corr_sql('production', 'producer_price')} AS corr FROM observed GROUP BY country, crop),
c2 AS (SELECT {_corr_sql('production_change_rate', 'producer_price_change_rate')} AS corr FROM changes
       WHERE production_change_rate IS NOT NULL AND producer_price_change_rate IS NOT NULL GROUP BY country, crop),
c3 AS (SELECT {_corr_sql('production_change_rate', 'producer_price_change_rate')} AS corr FROM changes_clean
       GROUP BY country, crop)
SELECT 'price_production' AS source, avg(abs(corr)) AS avg_abs_corr, min(corr) AS min_corr, max(corr) AS max_corr
FROM c1 WHERE corr IS NOT NULL
UNION ALL SELECT 'change_rates', avg(abs(corr)), min(corr), max(corr) FROM c2 WHERE corr IS NOT NULL
UNION ALL SELECT 'change_rates_clean', avg(abs(corr)), min(corr), max(corr) FROM c3 WHERE corr IS NOT NULL"""

CORR_YIELD_WEATHER_CTE = PANEL_CTE + f""",
yield_corr AS (
  SELECT crop, {_corr_sql('yield', 'precipitation')} AS precipitation_corr,
         {_corr_sql('yield', 'temperature')} AS temperature_corr FROM panel GROUP BY crop),
yield_correlation AS (
  SELECT crop, precipitation_corr, temperature_corr, abs(precipitation_corr) AS abs_precipitation_corr,
         abs(temperature_corr) AS abs_temperature_corr,
         greatest(abs(precipitation_corr), abs(temperature_corr)) AS max_abs_corr FROM yield_corr)"""

CORR_YIELD_WEATHER_SQL = "WITH " + CORR_YIELD_WEATHER_CTE + " SELECT * FROM yield_correlation"

CORR_YIELD_WEATHER_SUMMARY_SQL = "WITH " + CORR_YIELD_WEATHER_CTE + """
SELECT avg(abs_precipitation_corr) AS avg_abs_precipitation_corr, avg(abs_temperature_corr) AS avg_abs_temperature_corr,
       avg(max_abs_corr) AS avg_max_abs_corr, max(abs_precipitation_corr) AS max_abs_precipitation_corr,
       max(abs_temperature_corr) AS max_abs_temperature_corr FROM yield_correlation"""

YIELD_HEATMAP_CTE = PANEL_CTE + """,
yield_heatmap AS (
  SELECT crop, CAST(floor(precipitation / 10) * 10 AS BIGINT) AS precipitation_bin,
         CAST(floor(temperature) AS BIGINT) AS temperature_bin, sum(yield) AS yield_sum, count(*) AS yield_count,
         sum(yield) / count(*) AS yield_avg
  FROM panel GROUP BY ALL)"""

YIELD_HEATMAP_SQL = "WITH " + YIELD_HEATMAP_CTE + " SELECT * FROM yield_heatmap"

APPROX_COUNTRIES_PER_CROP_EXACT_SQL = "WITH " + PANEL_CTE + """
SELECT crop, count(DISTINCT country) AS countries FROM panel GROUP BY crop"""


def yield_trend(panel: DataFrame) -> DataFrame:
    """Per series: the least-squares slope of yield on year, its intercept at year 0, and n.

    A steady productivity trend shows up here, separate from the weather
    effects of the yield model. A series with one year gets slope 0.
    """
    sums = panel.groupBy("country", "crop").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy(F.col("yield"), F.col("year")).alias("_sxy"),
        spread_or_zero(F.regr_sxx(F.col("yield"), F.col("year")), F.col("year"), F.col("yield")).alias("_sxx"),
        F.avg("year").alias("_my"), F.avg("yield").alias("_mv"))
    slope = F.when(F.col("_sxx") > 0, ratio(F.col("_sxy"), F.col("_sxx"))).otherwise(F.lit(0.0))
    return sums.withColumn("slope", slope).select(
        "country", "crop", "n", "slope", (F.col("_mv") - F.col("slope") * F.col("_my")).alias("intercept"))


def panel_coverage_by_year(panel: DataFrame) -> DataFrame:
    """Per year: panel rows, countries, crops and the share of rows that carry a price."""
    return panel.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("country").alias("countries"),
        F.countDistinct("crop").alias("crops"),
        (F.count("producer_price") / F.count(F.lit(1))).alias("priced_share"))


def yield_by_weather_band(panel: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per crop, measure and weather band: rows and mean yield relative to the series' own mean.

    A country's weather record is its distinct (year, precipitation,
    temperature) rows, so each year counts once however many crops it has.
    A panel row's value of a measure is scored against that record as a
    z-score: ``low`` at or below ``-threshold``, ``high`` at or above it,
    else ``normal``. Rows without the measure, or whose country's record has
    no spread, get no band. Relative yield is yield / the series' mean yield,
    so crops of very different yield levels can be pooled. The per-country
    and per-series statistics are small aggregates joined back on their keys.
    """
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                         for m in ("precipitation", "temperature")])
    weather = (panel.select("country", "year", "precipitation", "temperature").distinct()
               .select("country", F.inline(measures)).where(F.col("value").isNotNull()))
    record = weather.groupBy("country", "measure").agg(
        F.avg("value").alias("_mean"), spread_or_zero(F.stddev_samp("value"), F.col("value")).alias("_sd"))
    series = panel.groupBy("country", "crop").agg(F.avg("yield").alias("_series_yield"))
    rows = (panel.select("country", "crop", "yield", F.inline(measures))
            .where(F.col("value").isNotNull())
            .join(record, ["country", "measure"]).where(F.col("_sd") > 0)
            .join(series, ["country", "crop"]))
    z = ratio(F.col("value") - F.col("_mean"), F.col("_sd"))
    band = F.when(z <= -threshold, "low").when(z >= threshold, "high").otherwise("normal")
    return (rows.select("crop", "measure", band.alias("band"),
                        ratio(F.col("yield"), F.col("_series_yield")).alias("_relative"))
            .groupBy("crop", "measure", "band")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("_relative").alias("avg_relative_yield")))


YIELD_TREND_SQL = "WITH " + PANEL_CTE + """
SELECT country, crop, n, slope, mv - slope * my AS intercept FROM (
  SELECT country, crop, count(*) AS n, avg(year) AS my, avg(yield) AS mv,
         CASE WHEN regr_sxx(yield, year) > 0 THEN regr_sxy(yield, year) / regr_sxx(yield, year) ELSE 0.0 END AS slope
  FROM panel GROUP BY ALL)"""

PANEL_COVERAGE_BY_YEAR_SQL = "WITH " + PANEL_CTE + """
SELECT year, count(*) AS rows, count(DISTINCT country) AS countries, count(DISTINCT crop) AS crops,
       count(producer_price) / count(*) AS priced_share
FROM panel GROUP BY year"""

YIELD_BY_WEATHER_BAND_SQL = "WITH " + PANEL_CTE + """,
weather AS (
  SELECT country, 'precipitation' AS measure, precipitation AS value
  FROM (SELECT DISTINCT country, year, precipitation, temperature FROM panel) WHERE precipitation IS NOT NULL
  UNION ALL
  SELECT country, 'temperature', temperature
  FROM (SELECT DISTINCT country, year, precipitation, temperature FROM panel) WHERE temperature IS NOT NULL),
record AS (SELECT country, measure, avg(value) AS mean, stddev_samp(value) AS sd FROM weather GROUP BY ALL),
series AS (SELECT country, crop, avg(yield) AS series_yield FROM panel GROUP BY ALL),
rows AS (
  SELECT country, crop, yield, 'precipitation' AS measure, precipitation AS value FROM panel
  WHERE precipitation IS NOT NULL
  UNION ALL
  SELECT country, crop, yield, 'temperature', temperature FROM panel WHERE temperature IS NOT NULL),
scored AS (
  SELECT r.crop, r.measure, (r.value - w.mean) / w.sd AS z,
         CASE WHEN s.series_yield <> 0 THEN r.yield / s.series_yield END AS relative
  FROM rows r JOIN record w USING (country, measure) JOIN series s USING (country, crop) WHERE w.sd > 0)
SELECT crop, measure, CASE WHEN z <= -2.0 THEN 'low' WHEN z >= 2.0 THEN 'high' ELSE 'normal' END AS band,
       count(*) AS n_rows, avg(relative) AS avg_relative_yield
FROM scored GROUP BY ALL"""
