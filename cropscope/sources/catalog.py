"""The JSON area catalogue: landed pages of ``[meta, [record, ...]]``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("iso2Code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StructType([T.StructField("id", T.StringType()),
                                          T.StructField("value", T.StringType())])),
    T.StructField("incomeLevel", T.StructType([T.StructField("id", T.StringType()),
                                               T.StructField("value", T.StringType())])),
    T.StructField("capitalCity", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("latitude", T.StringType()),
])


def catalog_records(pages: DataFrame) -> DataFrame:
    """Every record of element 1 of each page body, one row each (repeats across pages stay)."""
    records = F.from_json(F.get_json_object("body", "$[1]"), T.ArrayType(CATALOG_RECORD))
    return pages.select(F.explode(records).alias("r")).select("r.*")


def real_areas(records: DataFrame) -> DataFrame:
    """Drop regional aggregates, known by an empty or missing longitude or latitude."""
    has = (F.coalesce(F.length("longitude"), F.lit(0)) > 0) & (F.coalesce(F.length("latitude"), F.lit(0)) > 0)
    return records.where(has).select("id", "name", F.col("region.value").alias("region"), "longitude", "latitude")


def ingest_area_catalog(pages: DataFrame) -> DataFrame:
    """(id, name, region, longitude, latitude) of every real area record."""
    return real_areas(catalog_records(pages))


INGEST_AREA_CATALOG_SQL = """
WITH recs AS (
  SELECT unnest(CAST(json_extract(body, '$[1]') AS JSON[])) AS r FROM catalog_pages)
SELECT r->>'id' AS id, r->>'name' AS name, r->'region'->>'value' AS region,
       r->>'longitude' AS longitude, r->>'latitude' AS latitude
FROM recs WHERE coalesce(length(r->>'longitude'), 0) > 0 AND coalesce(length(r->>'latitude'), 0) > 0"""
