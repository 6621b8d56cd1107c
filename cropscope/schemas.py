"""Declared schemas of the raw inputs and of the cleaned tables.

Every reader passes one of these, so no scan pays for schema inference and a
column that changes type fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Element codes of the production statistics.
AREA_HARVESTED = 5312
YIELD = 5419
PRODUCTION = 5510
PRODUCTION_ELEMENTS = (AREA_HARVESTED, YIELD, PRODUCTION)

# Years of the wide current-price table and of the dense price grid.
CURRENT_PRICE_YEARS = tuple(range(1991, 2019))
PRICE_GRID_YEARS = tuple(range(1966, 2019))

CROP_ELEMENTS = T.StructType([
    T.StructField("area_code", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("item_code", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("element_code", T.IntegerType()),
    T.StructField("element", T.StringType()),
    T.StructField("year_code", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PRICE_CURRENT = T.StructType(
    [
        T.StructField("area_code", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("item_code", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("element_code", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
    + [T.StructField(f"y{year}", T.DoubleType()) for year in CURRENT_PRICE_YEARS]
)

PRICE_ARCHIVE = T.StructType([
    T.StructField("area_code", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("item_code", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("element_code", T.IntegerType()),
    T.StructField("element", T.StringType()),
    T.StructField("year_code", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("flag", T.StringType()),
])

CLIMATE_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

AREA_CODES = T.StructType([
    T.StructField("short_name", T.StringType()),
    T.StructField("official_name", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("faostat", T.LongType()),
])

CATALOG_PAGES = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RAW_SCHEMAS = {
    "crop_elements": CROP_ELEMENTS,
    "price_current": PRICE_CURRENT,
    "price_archive": PRICE_ARCHIVE,
    "climate_lines": CLIMATE_LINES,
    "area_codes": AREA_CODES,
    "catalog_pages": CATALOG_PAGES,
}

# Cleaned tables.
PRODUCTION_TABLE = T.StructType([
    T.StructField("country_code", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("crop_code", T.IntegerType()),
    T.StructField("crop", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("area_harvested", T.DoubleType()),
    T.StructField("yield", T.DoubleType()),
    T.StructField("production", T.DoubleType()),
])

PRICES_TABLE = T.StructType([
    T.StructField("country_code", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("crop_code", T.IntegerType()),
    T.StructField("crop", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("producer_price", T.DoubleType()),
])

CLIMATE_TABLE = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

PANEL_COLUMNS = ("country", "crop", "year", "area_harvested", "yield", "production",
                 "producer_price", "precipitation", "temperature")

# Tables kept by year.
PANEL = "country string, crop string, year int, area_harvested double, yield double, production double, " \
    "producer_price double, precipitation double, temperature double"
PRICE_BATCHES = "country_code long, country string, crop_code int, crop string, year int, producer_price double, batch string"
LATEST_ELEMENTS = "area_code long, item_code int, year int, area_harvested struct<loaded_at: timestamp, value: string>, " \
    "yield struct<loaded_at: timestamp, value: string>, " \
    "production struct<loaded_at: timestamp, value: string, area: string, item: string>"
