"""Streaming ingest of climate files as they land in the two measure folders.

A landed file carries all lines of one or more climate files (path,
line_no, line). Cleaning a line needs nothing but the line itself (line 1
is the header), so the stream is stateless: each line becomes a
precipitation row, a temperature row or a quarantined line. One parquet
file sink, partitioned by target table, writes all three; its commit log
makes the output exactly-once, and the checkpoint lets a restart skip the
files already done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cropscope import schemas
from cropscope.operators.climate import line_fields, tag_lines


def routed_lines(climate_lines: DataFrame) -> DataFrame:
    """Data lines with ``target`` = their measure, or 'quarantine' when unparsable."""
    parsed = tag_lines(climate_lines).where(F.col("line_no") != 1).withColumns(line_fields())
    ok = F.col("year").isNotNull() & F.col("value").isNotNull()
    return parsed.select(F.when(ok, F.col("measure")).otherwise(F.lit("quarantine")).alias("target"),
                         "measure", "iso3", "year", "value", "path", "line_no", "line")


def start_climate_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the climate ingest; restart with the same ``checkpoint_dir`` to resume."""
    reader = spark.readStream.schema(schemas.CLIMATE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (routed_lines(reader.parquet(landing_dir)).writeStream.format("parquet")
              .partitionBy("target").option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_climate(spark: SparkSession, output_dir: str) -> DataFrame:
    """(measure, iso3, year, value) rows committed so far."""
    return (spark.read.parquet(output_dir).where(F.col("target") != "quarantine")
            .select("measure", "iso3", "year", "value"))


def ingested_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return (spark.read.parquet(output_dir).where(F.col("target") == "quarantine")
            .select("path", "line_no", "line"))
