"""Year-over-year changes and the abnormal-period filter.

A change pairs a fully observed panel row of year y with every fully
observed row of the same series in year y - 1: an equi-join on
(country, crop, year) against the panel shifted by one year. A gap gives no
row and a zero base gives a NULL rate. Country-years where at least 90% of
the price changes collapse, or at least 90% more than double (currency
changes, most likely), are then removed as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropscope.functions.numeric import change_rate, ratio, round_tenth
from cropscope.operators.clean import CLEAN_PRICES_CTE
from cropscope.operators.panel import PANEL_CTE

CHANGE_COLUMNS = ("country", "crop", "year", "production", "production_change_rate",
                  "producer_price", "producer_price_change_rate")
CLEAN_CHANGE_COLUMNS = ("country", "year", "crop", "production", "production_change_rate",
                        "producer_price", "producer_price_change_rate")


def yoy_change(panel: DataFrame) -> DataFrame:
    """Change rates of production and price against the previous year of the same series."""
    observed = panel.na.drop()  # NULL or NaN in any column
    previous = observed.select("country", "crop", (F.col("year") + 1).alias("year"),
                               F.col("production").alias("_prev_production"),
                               F.col("producer_price").alias("_prev_price"))
    pairs = observed.join(previous, ["country", "crop", "year"])
    return pairs.select(
        "country", "crop", "year", "production",
        change_rate(F.col("production"), F.col("_prev_production")).alias("production_change_rate"),
        "producer_price",
        change_rate(F.col("producer_price"), F.col("_prev_price")).alias("producer_price_change_rate"))


def flag_extreme_changes(changes: DataFrame, low: float = -0.8, high: float = 1.0) -> DataFrame:
    """Price changes with strict flags: is_low = rate < low, is_high = rate > high."""
    rate = F.col("producer_price_change_rate")
    return changes.where(rate.isNotNull()).select(
        "country", "crop", "year", rate.alias("rate"),
        (rate < F.lit(low)).alias("is_low"), (rate > F.lit(high)).alias("is_high"))


def abnormal_period_counts(flags: DataFrame) -> DataFrame:
    """Per (country, year): price changes, and how many are flagged low and high."""
    return flags.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_low")).alias("n_low"),
        F.count_if(F.col("is_high")).alias("n_high"))


def normal_periods(counts: DataFrame, share: float = 0.9) -> DataFrame:
    """Country-years where neither the low nor the high share reaches ``share`` (judged separately)."""
    return counts.where((ratio(F.col("n_low"), F.col("n")) < F.lit(share))
                        & (ratio(F.col("n_high"), F.col("n")) < F.lit(share))).select("country", "year")


def drop_abnormal_periods(changes: DataFrame, normal: DataFrame) -> DataFrame:
    """Changes of normal country-years that have both rates; year placed before crop."""
    kept = changes.join(normal, ["country", "year"], "left_semi")
    kept = kept.where(F.col("production_change_rate").isNotNull()
                      & F.col("producer_price_change_rate").isNotNull())
    return kept.select(*CLEAN_CHANGE_COLUMNS)


def lowest_price_changes(changes: DataFrame, k: int = 100) -> DataFrame:
    """The k steepest price falls (NULL rates last), ranked 1..k."""
    order = [F.asc_nulls_last("producer_price_change_rate"), F.asc("country"), F.asc("crop"), F.asc("year"),
             F.asc_nulls_last("production"), F.asc_nulls_last("producer_price")]
    top = changes.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *CHANGE_COLUMNS)


def most_abnormal_periods(counts: DataFrame, k: int = 50) -> DataFrame:
    """Per side ('low', 'high'): the k country-years with the most flagged changes."""
    sides = []
    for side, column in (("low", "n_low"), ("high", "n_high")):
        order = [F.desc_nulls_last(column), F.asc("country"), F.asc("year")]
        top = counts.orderBy(*order).limit(k)
        sides.append(top.select(F.lit(side).alias("side"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                "country", "year", "n", "n_low", "n_high"))
    return sides[0].unionByName(sides[1])


def histogram(values: DataFrame, column: str) -> DataFrame:
    """(bin, n) with bins of 0.1, rounding halves away from zero; largest bin first."""
    return (values.groupBy(round_tenth(F.col(column)).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("bin")))


def hist_price_change(changes_clean: DataFrame, cap: float = 1.0) -> DataFrame:
    """Histogram of cleaned price change rates up to ``cap``."""
    return histogram(changes_clean.where(F.col("producer_price_change_rate") <= F.lit(cap)),
                     "producer_price_change_rate")


def _drop_and_rise(drop_below: float):
    drop = F.col("producer_price_change_rate") < F.lit(drop_below)
    return drop, drop & (F.col("production_change_rate") > F.lit(0.0))


def hist_production_change(changes_clean: DataFrame, drop_below: float = -0.5) -> DataFrame:
    """Histogram of production change rates where the price fell below ``drop_below`` and production rose."""
    _, rise = _drop_and_rise(drop_below)
    return histogram(changes_clean.where(rise), "production_change_rate")


def price_drop_share(changes_clean: DataFrame, drop_below: float = -0.5) -> DataFrame:
    """(n_drop, n_drop_and_rise, share): of the price drops, how many saw production rise."""
    drop, rise = _drop_and_rise(drop_below)
    counts = changes_clean.agg(F.count_if(drop).alias("n_drop"), F.count_if(rise).alias("n_drop_and_rise"))
    return counts.withColumn("share", ratio(F.col("n_drop_and_rise").cast("double"), F.col("n_drop")))


# Reference SQL (DuckDB) for tests.
CHANGES_CTE = PANEL_CTE + """,
observed AS (
  SELECT * FROM panel WHERE NOT (isnan(area_harvested) OR isnan(yield) OR isnan(production)
    OR isnan(producer_price) OR isnan(precipitation) OR isnan(temperature))
    AND producer_price IS NOT NULL),
changes AS (
  SELECT a.country, a.crop, a.year, a.production,
         (a.production - b.production) / nullif(b.production, 0) AS production_change_rate,
         a.producer_price,
         (a.producer_price - b.producer_price) / nullif(b.producer_price, 0) AS producer_price_change_rate
  FROM observed a JOIN observed b ON a.country = b.country AND a.crop = b.crop AND a.year = b.year + 1),
flags AS (
  SELECT country, crop, year, producer_price_change_rate AS rate,
         producer_price_change_rate < -0.8 AS is_low, producer_price_change_rate > 1.0 AS is_high
  FROM changes WHERE producer_price_change_rate IS NOT NULL),
period_counts AS (
  SELECT country, year, count(*) AS n, count(*) FILTER (WHERE is_low) AS n_low,
         count(*) FILTER (WHERE is_high) AS n_high FROM flags GROUP BY ALL),
normal AS (
  SELECT country, year FROM period_counts WHERE n_low / n < 0.9 AND n_high / n < 0.9),
changes_clean AS (
  SELECT c.country, c.year, c.crop, c.production, c.production_change_rate, c.producer_price,
         c.producer_price_change_rate
  FROM changes c SEMI JOIN normal USING (country, year)
  WHERE production_change_rate IS NOT NULL AND producer_price_change_rate IS NOT NULL)"""

YOY_CHANGE_SQL = "WITH " + CHANGES_CTE + " SELECT * FROM changes"
FLAG_EXTREME_CHANGES_SQL = "WITH " + CHANGES_CTE + " SELECT * FROM flags"
ABNORMAL_PERIOD_COUNTS_SQL = "WITH " + CHANGES_CTE + " SELECT * FROM period_counts"
NORMAL_PERIODS_SQL = "WITH " + CHANGES_CTE + " SELECT * FROM normal"
DROP_ABNORMAL_PERIODS_SQL = "WITH " + CHANGES_CTE + " SELECT * FROM changes_clean"

LOWEST_PRICE_CHANGES_SQL = "WITH " + CHANGES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY producer_price_change_rate ASC NULLS LAST, country, crop, year,
                                  production, producer_price) AS INTEGER) AS rank, *
FROM changes ORDER BY rank LIMIT 100"""

MOST_ABNORMAL_PERIODS_SQL = "WITH " + CHANGES_CTE + """
SELECT * FROM (
  SELECT 'low' AS side, CAST(row_number() OVER (ORDER BY n_low DESC, country, year) AS INTEGER) AS rank, *
  FROM period_counts) WHERE rank <= 50
UNION ALL
SELECT * FROM (
  SELECT 'high' AS side, CAST(row_number() OVER (ORDER BY n_high DESC, country, year) AS INTEGER) AS rank, *
  FROM period_counts) WHERE rank <= 50"""

HIST_PRICE_CHANGE_SQL = "WITH " + CHANGES_CTE + """
SELECT round(producer_price_change_rate, 1) + 0.0 AS bin, count(*) AS n FROM changes_clean
WHERE producer_price_change_rate <= 1 GROUP BY 1"""

HIST_PRODUCTION_CHANGE_SQL = "WITH " + CHANGES_CTE + """
SELECT round(production_change_rate, 1) + 0.0 AS bin, count(*) AS n FROM changes_clean
WHERE producer_price_change_rate < -0.5 AND production_change_rate > 0 GROUP BY 1"""

PRICE_DROP_SHARE_SQL = "WITH " + CHANGES_CTE + """
SELECT count(*) FILTER (WHERE producer_price_change_rate < -0.5) AS n_drop,
       count(*) FILTER (WHERE producer_price_change_rate < -0.5 AND production_change_rate > 0) AS n_drop_and_rise,
       (count(*) FILTER (WHERE producer_price_change_rate < -0.5 AND production_change_rate > 0))::DOUBLE
         / nullif(count(*) FILTER (WHERE producer_price_change_rate < -0.5), 0) AS share
FROM changes_clean"""


def currency_jumps(prices: DataFrame, factor: float = 100.0) -> DataFrame:
    """Area-years where local prices jump or collapse by at least ``factor`` against the year before.

    A currency change moves the prices of all crops of an area at once, so
    the share of jumping crops per (country_code, year) separates it from a
    single crop's price shock. Repeated or overlapping prices of a series-year
    count once, by their largest value. Only area-years with a jump are kept.
    """
    series_year = prices.groupBy("country_code", "crop_code", "year").agg(F.max("producer_price").alias("price"))
    previous = series_year.select("country_code", "crop_code", (F.col("year") + 1).alias("year"),
                                  F.col("price").alias("_prev"))
    paired = series_year.join(previous, ["country_code", "crop_code", "year"]) \
        .withColumn("_ratio", ratio(F.col("price"), F.col("_prev")))
    counts = paired.where(F.col("_ratio").isNotNull()).groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_ratio") >= F.lit(factor)).alias("n_up"),
        F.count_if(F.col("_ratio") <= F.lit(1.0 / factor)).alias("n_down"))
    return (counts.where(F.col("n_up") + F.col("n_down") > 0)
            .withColumn("share", (F.col("n_up") + F.col("n_down")) / F.col("n")))


CURRENCY_JUMPS_SQL = "WITH " + CLEAN_PRICES_CTE + """,
series_year AS (SELECT country_code, crop_code, year, max(producer_price) AS price FROM clean_prices GROUP BY ALL),
paired AS (
  SELECT a.country_code, a.year, a.price / nullif(b.price, 0) AS r FROM series_year a
  JOIN series_year b ON a.country_code = b.country_code AND a.crop_code = b.crop_code AND a.year = b.year + 1),
counts AS (
  SELECT country_code, year, count(*) AS n, count(*) FILTER (WHERE r >= 100) AS n_up,
         count(*) FILTER (WHERE r <= 0.01) AS n_down FROM paired WHERE r IS NOT NULL GROUP BY ALL)
SELECT *, (n_up + n_down) / n AS share FROM counts WHERE n_up + n_down > 0"""
