"""Readers of the raw input tables, always with a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope import schemas
from cropscope.sources import files


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs of one study, as lazily scanned DataFrames."""

    crop_elements: DataFrame
    price_current: DataFrame
    price_archive: DataFrame
    climate_lines: DataFrame
    area_codes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawInputs":
        return cls(**{name: read_raw(spark, data_dir, name) for name in
                      ("crop_elements", "price_current", "price_archive", "climate_lines", "area_codes")})

    @classmethod
    def landed(cls, spark: SparkSession, folder: str) -> "RawInputs":
        """The inputs as landed files: a folder of headed CSV per table and ``climate/<measure>/<CODE>.csv``."""
        tables = {name: files.read_headed(spark, f"{folder}/{name}", schemas.RAW_SCHEMAS[name])
                  for name in ("crop_elements", "price_current", "price_archive", "area_codes")}
        return cls(climate_lines=files.read_climate_files(spark, f"{folder}/climate"), **tables)


def inputs_fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A short text that changes whenever any file of the named raw tables changes.

    Spark lists the files (path, size, modification time; no content is read)
    and combines them on the executors into a count, a total size and an
    order-free hash, so the driver receives one row however many files there are.
    """
    listings = [spark.read.format("binaryFile").load(f"{data_dir.rstrip('/')}/{name}.parquet")
                .select("path", "modificationTime", "length") for name in names]
    files = listings[0]
    for listing in listings[1:]:
        files = files.unionByName(listing)
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"),
                    F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['size']}:{row['h']}"
