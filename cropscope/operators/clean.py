"""Cleaning jobs: raw production elements and producer prices to long tables.

Production arrives as one row per (area, crop, element, year) with repeats,
revisions (a later ``loaded_at`` with another value) and late rows. The
latest row of each element wins, and a key is kept only when all three
elements it needs (area harvested, yield, production) have usable values.
That is computed in ONE aggregation keyed by (area, crop, year): per element,
``max(struct(loaded_at, value, ...))`` picks the latest row. Spark combines it
map-side, so exact repeats and revisions collapse before the shuffle, and the
result does not depend on arrival order (the streaming ingest reuses it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropscope import schemas
from cropscope.functions.numeric import parse_double
from cropscope.functions.text import price_name, production_name

ELEMENT_KEY = ("area_code", "item_code", "year")


def _latest_of(code: int, *fields: str) -> Column:
    return F.max(F.when(F.col("element_code") == code, F.struct("loaded_at", *fields)))


def latest_elements(crop_elements: DataFrame, *by: str) -> DataFrame:
    """One row per (area_code, item_code, year), and the columns ``by``, with the latest row of each element.

    Columns ``area_harvested``, ``yield`` and ``production`` are structs
    (loaded_at, value[, area, item]); a missing element is NULL. Rows that
    share the key and ``loaded_at`` are copies, so the struct max is exact.
    """
    return (crop_elements
            .where(F.col("element_code").isin(*schemas.PRODUCTION_ELEMENTS))
            .groupBy(*ELEMENT_KEY, *by)
            .agg(_latest_of(schemas.AREA_HARVESTED, "value").alias("area_harvested"),
                 _latest_of(schemas.YIELD, "value").alias("yield"),
                 _latest_of(schemas.PRODUCTION, "value", "area", "item").alias("production")))


def parse_latest(latest: DataFrame, *keep: str) -> DataFrame:
    """Every key of ``latest_elements`` with names cleaned and values parsed (NULL when unusable); then the columns to ``keep``."""
    return latest.select(
        F.col("area_code").alias("country_code"),
        production_name(F.col("production.area")).alias("country"),
        F.col("item_code").alias("crop_code"),
        production_name(F.col("production.item")).alias("crop"),
        "year",
        parse_double(F.col("area_harvested.value")).alias("area_harvested"),
        parse_double(F.col("yield.value")).alias("yield"),
        parse_double(F.col("production.value")).alias("production"), *keep,
    )


def is_complete() -> Column:
    """All three measures of a parsed key are usable."""
    return F.col("area_harvested").isNotNull() & F.col("yield").isNotNull() & F.col("production").isNotNull()


def production_from_latest(latest: DataFrame) -> DataFrame:
    """Cleaned production rows from ``latest_elements``; incomplete keys are dropped."""
    return parse_latest(latest).where(is_complete())


def clean_production(crop_elements: DataFrame) -> DataFrame:
    """Long production elements -> one row per (country_code, crop_code, year)."""
    return production_from_latest(latest_elements(crop_elements))


def classify_production_rows(crop_elements: DataFrame) -> DataFrame:
    """Every distinct raw row with its copy count and the reason it is kept or rejected.

    Columns: the raw columns, ``copies`` (how often the row occurs) and
    ``reason``: other_element, superseded, bad_value, incomplete or kept. Of
    ``copies`` equal rows, ``copies - 1`` are 'repeat' and one carries
    ``reason``; other_element applies to all copies (see ``expand_reasons``).

    Copies are counted first, with a map-side partial aggregate, so even a
    copy group holding a large share of all rows reaches the shuffle as one
    partial count per task. The distinct rows are then partitioned by
    (area_code, item_code, year), which feeds both windows without another
    exchange.
    """
    raw_columns = crop_elements.columns
    distinct = (crop_elements.groupBy(*raw_columns).agg(F.count(F.lit(1)).alias("copies"))
                .repartition(*ELEMENT_KEY))
    counted = F.col("element_code").isin(*schemas.PRODUCTION_ELEMENTS)
    element_window = Window.partitionBy(*ELEMENT_KEY, "element_code")
    key_window = Window.partitionBy(*ELEMENT_KEY)
    usable = parse_double(F.col("value")).isNotNull()
    is_latest = F.col("loaded_at") == F.max("loaded_at").over(element_window)
    flagged = distinct.withColumns({"is_latest": is_latest, "usable": usable})
    good_elements = F.size(F.collect_set(
        F.when(counted & F.col("is_latest") & F.col("usable"), F.col("element_code"))).over(key_window))
    reason = (F.when(~counted, "other_element")
              .when(~F.col("is_latest"), "superseded")
              .when(~F.col("usable"), "bad_value")
              .when(good_elements < 3, "incomplete")
              .otherwise("kept"))
    return flagged.withColumn("reason", reason).drop("is_latest", "usable")


def expand_reasons(classified: DataFrame, chunk: int = 100_000) -> DataFrame:
    """One row per raw row: the copies of a distinct row become 'repeat' rows.

    Every distinct row is cut into chunks of copies, and chunks are spread
    over tasks, so no single task writes a huge copy group.
    """
    last_chunk = F.floor((F.col("copies") - 1) / F.lit(chunk)).cast("int")
    chunks = (classified.select("*", F.explode(F.sequence(F.lit(0), last_chunk)).alias("_chunk"))
              .repartition(F.xxhash64(*classified.columns, "_chunk")))
    first = F.col("_chunk").cast("long") * F.lit(chunk) + 1
    copy_no = F.explode(F.sequence(first, F.least(F.col("copies"), first + F.lit(chunk - 1))))
    rows = chunks.select("*", copy_no.alias("copy_no"))
    reason = F.when((F.col("copy_no") > 1) & (F.col("reason") != "other_element"), "repeat") \
        .otherwise(F.col("reason"))
    return rows.withColumn("reason", reason).drop("copies", "copy_no", "_chunk")


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Every raw row that does not reach the cleaned table, with its reason."""
    touched = classified.where((F.col("reason") != "kept") | (F.col("copies") > 1))
    return expand_reasons(touched).where(F.col("reason") != "kept")


def reason_counts(classified: DataFrame) -> DataFrame:
    """(reason, rows): raw rows per reason, without expanding the copies.

    Each distinct row adds its own reason once (all copies for other_element)
    and ``copies - 1`` to 'repeat', in one pass over the classified rows.
    """
    other = F.col("reason") == "other_element"
    contributions = F.array(
        F.struct(F.col("reason").alias("reason"), F.when(other, F.col("copies")).otherwise(F.lit(1)).alias("n")),
        F.struct(F.lit("repeat").alias("reason"), F.when(other, F.lit(0)).otherwise(F.col("copies") - 1).alias("n")))
    return (classified.select(F.inline(contributions)).groupBy("reason")
            .agg(F.sum("n").cast("bigint").alias("rows")).where(F.col("rows") > 0))


def current_prices_long(price_current: DataFrame, unit: str = "LCU") -> DataFrame:
    """Wide current prices of one unit -> one row per non-NULL yearly cell."""
    year_columns = [f"y{year}" for year in schemas.CURRENT_PRICE_YEARS]
    long = (price_current.where(F.col("unit") == unit)
            .unpivot(["area_code", "area", "item_code", "item"], year_columns, "year_column", "producer_price")
            .where(F.col("producer_price").isNotNull()))
    return long.select(
        F.col("area_code").alias("country_code"), price_name(F.col("area")).alias("country"),
        F.col("item_code").alias("crop_code"), price_name(F.col("item")).alias("crop"),
        F.substring("year_column", 2, 4).cast("int").alias("year"), "producer_price")


def archive_prices_long(price_archive: DataFrame) -> DataFrame:
    """Archive prices with a value; no unit filter."""
    return price_archive.where(F.col("value").isNotNull()).select(
        F.col("area_code").alias("country_code"), price_name(F.col("area")).alias("country"),
        F.col("item_code").alias("crop_code"), price_name(F.col("item")).alias("crop"),
        "year", F.col("value").alias("producer_price"))


def clean_prices(price_current: DataFrame, price_archive: DataFrame) -> DataFrame:
    """The long producer-price history: archive rows, then current cells; repeats stay."""
    return archive_prices_long(price_archive).unionByName(current_prices_long(price_current))


PRICE_SERIES_KEY = ("country_code", "country", "crop_code", "crop")


def prices_dense_wide(prices: DataFrame, years=schemas.PRICE_GRID_YEARS, missing: float = -1.0) -> DataFrame:
    """One row per price series with a column per grid year; the largest price wins, gaps get ``missing``.

    Conditional aggregates over a fixed year list compile to one hash
    aggregate with a buffer per year, combined map-side.
    """
    cells = [F.coalesce(F.max(F.when(F.col("year") == year, F.col("producer_price"))), F.lit(missing))
             .alias(f"y{year}") for year in years]
    return prices.groupBy(*PRICE_SERIES_KEY).agg(*cells)


def collect_price_series(prices: DataFrame) -> DataFrame:
    """Each (country_code, crop_code) series as one list of (year, price), by year then price.

    Repeated (year, price) entries are counted map-side first and only
    expanded back into the list at the end, so repeats do not travel
    through the shuffle one by one.
    """
    counted = prices.groupBy("country_code", "crop_code", "year", "producer_price").agg(
        F.count(F.lit(1)).alias("_n"))
    entries = F.sort_array(F.collect_list(F.struct("year", "producer_price", "_n")))
    per_series = counted.groupBy("country_code", "crop_code").agg(F.sum("_n").alias("n"), entries.alias("_e"))
    expanded = F.flatten(F.transform("_e", lambda e: F.array_repeat(
        F.struct(e["year"].alias("year"), e["producer_price"].alias("producer_price")), e["_n"].cast("int"))))
    return per_series.select("country_code", "crop_code", F.col("n").cast("bigint").alias("n"),
                             expanded.alias("prices"))


def price_series_gaps(prices: DataFrame) -> DataFrame:
    """Per (country_code, crop_code): first and last priced year, priced years, and the years missing between.

    The set of distinct years per series is bounded by the calendar (at most
    one entry per year), so it is safe to gather per series.
    """
    spans = prices.groupBy("country_code", "crop_code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.countDistinct("year").alias("years"), F.collect_set("year").alias("_seen"))
    missing = F.array_sort(F.array_except(F.sequence("first_year", "last_year"), "_seen"))
    return spans.select("country_code", "crop_code", "first_year", "last_year", "years",
                        (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("bigint").alias("n_missing"),
                        missing.alias("missing_years"))


def unit_consistency(price_current: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per (country_code, year): how the local-currency (LCU) and standard-local-currency (SLC) prices relate.

    For every crop priced in both units in a year, the ratio LCU / SLC is the
    conversion factor between the two currencies. A redenomination rescales
    all crops of an area by one factor, so ``same_factor`` (largest ratio
    within ``tolerance`` of the smallest) tells it apart from a single bad
    cell. Repeated cells of a unit count once, by their largest value; cells
    that are NULL or not positive give no ratio. Both aggregations combine
    map-side, so repeats collapse before each shuffle.
    """
    year_columns = [f"y{year}" for year in schemas.CURRENT_PRICE_YEARS]
    cells = (price_current.where(F.col("unit").isin("LCU", "SLC"))
             .unpivot(["area_code", "item_code", "unit"], year_columns, "year_column", "price")
             .where(F.col("price") > 0))
    per_crop = cells.groupBy("area_code", "item_code", "year_column").agg(
        F.max(F.when(F.col("unit") == "LCU", F.col("price"))).alias("lcu"),
        F.max(F.when(F.col("unit") == "SLC", F.col("price"))).alias("slc"))
    ratios = per_crop.where(F.col("lcu").isNotNull() & F.col("slc").isNotNull()).select(
        F.col("area_code").alias("country_code"),
        F.substring("year_column", 2, 4).cast("int").alias("year"),
        (F.col("lcu") / F.col("slc")).alias("ratio"))
    return (ratios.groupBy("country_code", "year")
            .agg(F.count(F.lit(1)).alias("n_crops"), F.min("ratio").alias("min_ratio"),
                 F.max("ratio").alias("max_ratio"))
            .withColumn("same_factor", F.col("max_ratio") <= F.col("min_ratio") * (1.0 + tolerance)))


# Reference SQL (DuckDB) for tests. Views carry the raw table names.
CLEAN_PRODUCTION_CTE = r"""
ce_latest AS (
  SELECT * FROM (
    SELECT *, TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS v,
           rank() OVER (PARTITION BY area_code, item_code, element_code, year ORDER BY loaded_at DESC) AS rk
    FROM crop_elements WHERE element_code IN (5312, 5419, 5510)) WHERE rk = 1),
clean_production AS (
  SELECT area_code AS country_code,
         translate(any_value(area) FILTER (WHERE element_code = 5510), ',()', '') AS country,
         item_code AS crop_code,
         translate(any_value(item) FILTER (WHERE element_code = 5510), ',()', '') AS crop,
         year,
         max(v) FILTER (WHERE element_code = 5312) AS area_harvested,
         max(v) FILTER (WHERE element_code = 5419) AS yield,
         max(v) FILTER (WHERE element_code = 5510) AS production
  FROM ce_latest GROUP BY area_code, item_code, year
  HAVING count(v) FILTER (WHERE element_code = 5312) > 0
     AND count(v) FILTER (WHERE element_code = 5419) > 0
     AND count(v) FILTER (WHERE element_code = 5510) > 0)
"""

CLEAN_PRICES_CTE = r"""
clean_prices AS (
  SELECT area_code AS country_code, replace(replace(area, ', ', ' '), '"', '') AS country,
         item_code AS crop_code, replace(replace(item, ', ', ' '), '"', '') AS crop,
         CAST(substr(year_column, 2) AS INTEGER) AS year, producer_price
  FROM (UNPIVOT (SELECT area_code, area, item_code, item, COLUMNS('^y[0-9]{4}$') FROM price_current WHERE unit = 'LCU')
        ON COLUMNS('^y[0-9]{4}$') INTO NAME year_column VALUE producer_price)
  UNION ALL
  SELECT area_code, replace(replace(area, ', ', ' '), '"', ''), item_code, replace(replace(item, ', ', ' '), '"', ''),
         year, value FROM price_archive WHERE value IS NOT NULL)
"""

CLEAN_PRODUCTION_SQL = "WITH " + CLEAN_PRODUCTION_CTE + " SELECT * FROM clean_production"

CLEAN_PRICES_SQL = "WITH " + CLEAN_PRICES_CTE + " SELECT * FROM clean_prices"

PRICES_DENSE_WIDE_SQL = "WITH " + CLEAN_PRICES_CTE + """
SELECT country_code, country, crop_code, crop, """ + ", ".join(
    f"coalesce(max(producer_price) FILTER (WHERE year = {y}), -1.0) AS y{y}" for y in schemas.PRICE_GRID_YEARS) + """
FROM clean_prices GROUP BY country_code, country, crop_code, crop"""

COLLECT_PRICE_SERIES_SQL = "WITH " + CLEAN_PRICES_CTE + """
SELECT country_code, crop_code, count(*) AS n,
       list({'year': year, 'producer_price': producer_price} ORDER BY year, producer_price) AS prices
FROM clean_prices GROUP BY country_code, crop_code"""

PRODUCTION_REASONS_CTE = r"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY area_code, area, item_code, item, element_code, element, year_code,
                                           year, unit, value, flag, loaded_at) AS copy_no,
         max(loaded_at) OVER (PARTITION BY area_code, item_code, element_code, year) AS latest,
         TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS v
  FROM crop_elements),
good AS (
  SELECT area_code, item_code, year, count(DISTINCT element_code) AS n_good FROM numbered
  WHERE element_code IN (5312, 5419, 5510) AND loaded_at = latest AND v IS NOT NULL
  GROUP BY ALL),
labelled AS (
  SELECT area_code, area, item_code, item, element_code, element, year_code, year, unit, value, flag, loaded_at,
         CASE WHEN element_code NOT IN (5312, 5419, 5510) THEN 'other_element'
              WHEN copy_no > 1 THEN 'repeat'
              WHEN loaded_at < latest THEN 'superseded'
              WHEN v IS NULL THEN 'bad_value'
              WHEN coalesce(n_good, 0) < 3 THEN 'incomplete'
              ELSE 'kept' END AS reason
  FROM numbered LEFT JOIN good USING (area_code, item_code, year))
"""

QUARANTINE_REASON_COUNTS_SQL = "WITH " + PRODUCTION_REASONS_CTE + \
    " SELECT reason, count(*) AS rows FROM labelled GROUP BY reason"

PRODUCTION_REJECTS_SQL = "WITH " + PRODUCTION_REASONS_CTE + " SELECT * FROM labelled WHERE reason <> 'kept'"

PRICE_SERIES_GAPS_SQL = "WITH " + CLEAN_PRICES_CTE + """,
spans AS (SELECT country_code, crop_code, min(year) AS first_year, max(year) AS last_year,
                 count(DISTINCT year) AS years, list(DISTINCT year) AS seen FROM clean_prices GROUP BY ALL)
SELECT country_code, crop_code, first_year, last_year, years,
       CAST(last_year - first_year + 1 - years AS BIGINT) AS n_missing,
       list_sort(list_filter(range(first_year, last_year + 1), lambda y: NOT list_contains(seen, y))) AS missing_years
FROM spans"""

PRICE_UNIT_CONSISTENCY_SQL = r"""
WITH cells AS (
  SELECT area_code, item_code, unit, CAST(substr(year_column, 2) AS INTEGER) AS year, price
  FROM (UNPIVOT (SELECT area_code, item_code, unit, COLUMNS('^y[0-9]{4}$') FROM price_current
                 WHERE unit IN ('LCU', 'SLC'))
        ON COLUMNS('^y[0-9]{4}$') INTO NAME year_column VALUE price)
  WHERE price > 0),
per_crop AS (
  SELECT area_code, item_code, year, max(price) FILTER (WHERE unit = 'LCU') AS lcu,
         max(price) FILTER (WHERE unit = 'SLC') AS slc FROM cells GROUP BY ALL)
SELECT area_code AS country_code, year, count(*) AS n_crops, min(lcu / slc) AS min_ratio,
       max(lcu / slc) AS max_ratio, max(lcu / slc) <= min(lcu / slc) * (1 + 1e-6) AS same_factor
FROM per_crop WHERE lcu IS NOT NULL AND slc IS NOT NULL GROUP BY ALL"""
