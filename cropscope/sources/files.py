"""Readers of the statistics as landed files: quoted CSV exports and per-area climate files.

Each reader returns the same columns as the corresponding raw table in
``cropscope.schemas``, so the cleaning operators run unchanged on either.
Fields are read by position as text with a declared schema (no inference),
then cast; records with another number of fields are dropped, as are header
lines. Quoted fields may hold commas, and the file encoding is an argument
(ISO-8859-1 exports keep their accents).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropscope import schemas
from cropscope.sources.sinks import TEXT_AS_IS

_BAD = "_bad_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_fields(spark: SparkSession, path: str, columns: list[str], header: bool = True,
                encoding: str = "UTF-8") -> DataFrame:
    """Text fields by position; keeps only records with exactly ``len(columns)`` fields.

    Adds ``_landed_at``, the modification time of the file a record came from.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [T.StructField(_BAD, T.StringType())])
    rows = (spark.read.schema(schema).option("header", header).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("columnNameOfCorruptRecord", _BAD)
            .option("mode", "PERMISSIVE").csv(path))
    return (rows.withColumn("_landed_at", F.col("_metadata.file_modification_time"))
            .where(F.col(_BAD).isNull()).drop(_BAD))


def _cast_to(rows: DataFrame, schema: T.StructType) -> DataFrame:
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_headed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headed UTF-8 CSV that holds all of ``schema``'s columns in order; text comes back unchanged, line breaks included."""
    return spark.read.schema(schema).options(**TEXT_AS_IS, header=True, multiLine=True, timestampFormat=TIMESTAMP_FORMAT).csv(path)


# A whole field in quotes, in which quotes are doubled; it may hold commas and line breaks.
QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'
REJECTIONS = ("too_few_fields", "too_many_fields", "bad_type")


def read_audited(spark: SparkSession, path: str, schema: T.StructType, file: Column | None = None) -> DataFrame:
    """Every record of headed UTF-8 CSV files: ``schema``'s columns, ``file``, ``record`` and ``reason``.

    ``reason`` is NULL for a sound record. Otherwise it is one of ``REJECTIONS``, and
    ``record`` holds the text as it landed: a record needs as many fields as the schema
    has columns, and its number and time columns need such values. Quoted fields may hold
    commas, quotes and line breaks. ``file`` names the file; its own name is the default.
    """
    csv = {**TEXT_AS_IS, "timestampFormat": TIMESTAMP_FORMAT}
    # Without pruning, records are judged by all their fields whatever a query selects.
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(_BAD, T.StringType())])) \
        .options(**csv, header=True, multiLine=True, columnPruning=False, columnNameOfCorruptRecord=_BAD).csv(path)
    fields = F.size(F.split(F.regexp_replace(_BAD, QUOTED_FIELD, ""), ",", -1))
    miscounted = F.when(fields < len(schema), "too_few_fields").when(fields > len(schema), "too_many_fields")
    typed = [F.col(f.name).isNull() for f in schema if isinstance(f.dataType, (T.IntegralType, T.TimestampType))]
    reason = F.coalesce(miscounted, F.when(reduce(or_, typed, F.col(_BAD).isNotNull()), "bad_type"))
    record = F.when(reason.isNotNull(), F.coalesce(_BAD, F.to_csv(F.struct(*schema.names), {key: str(value) for key, value in csv.items()})))
    return rows.select(*schema.names, (F.col("_metadata.file_name") if file is None else file).alias("file"),
                       record.alias("record"), reason.alias("reason"))


def audit_counts(audited: DataFrame) -> DataFrame:
    """Per file: its records, those kept and those rejected for each reason."""
    reason = F.col("reason")
    return audited.groupBy("file").agg(F.count("*").alias("records"), F.count_if(reason.isNull()).alias("kept"),
                                       *[F.count_if(reason.eqNullSafe(name)).alias(name) for name in REJECTIONS])


def read_crop_elements_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Production elements, 11 quoted fields; ``loaded_at`` is when the file landed (its modification time)."""
    columns = [f.name for f in schemas.CROP_ELEMENTS.fields if f.name != "loaded_at"]
    rows = read_fields(spark, path, columns, encoding=encoding).withColumnRenamed("_landed_at", "loaded_at")
    return _cast_to(rows, schemas.CROP_ELEMENTS)


def read_price_current_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Wide current prices: 4 key fields, element code and name, unit, then 28 yearly prices."""
    return _cast_to(read_fields(spark, path, schemas.PRICE_CURRENT.fieldNames(), encoding=encoding),
                    schemas.PRICE_CURRENT)


def read_price_archive_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Long archive prices: year in field 7 and price in field 9."""
    return _cast_to(read_fields(spark, path, schemas.PRICE_ARCHIVE.fieldNames(), encoding=encoding),
                    schemas.PRICE_ARCHIVE)


def read_area_codes_csv(spark: SparkSession, path: str, encoding: str = "UTF-8",
                        names: dict[str, str] | None = None) -> DataFrame:
    """The area lookup from a headed CSV, picking columns by header name."""
    names = names or {"short_name": "Short name", "official_name": "Official name", "iso3": "ISO3",
                      "faostat": "FAOSTAT"}
    rows = (spark.read.option("header", True).option("encoding", encoding).option("quote", '"')
            .option("escape", '"').option("inferSchema", False).csv(path))
    picked = rows.select(*[(F.col(f"`{source}`") if source in rows.columns else F.lit(None)).alias(target)
                           for target, source in names.items()])
    return _cast_to(picked, schemas.AREA_CODES)


def read_climate_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``<root>/<measure>/<CODE>.csv`` as (path, line_no, line) rows, one per text line.

    A file is read whole (climate files hold about a hundred lines) so each
    line keeps its number; a final line break ends the last line rather
    than starting an empty one. Zero-byte files give no rows.
    """
    files = (spark.read.text(f"{root.rstrip('/')}/*/*.csv", wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value")))
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")) \
        .otherwise(F.col("value"))
    lines = files.where(F.length("value") > 0).select("path", F.posexplode(F.split(body, "\n", -1)))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), F.col("col").alias("line"))
