"""Streaming ingest of production elements: keep the cleaned production table current.

Element rows land as files in a landing folder. Each micro-batch is reduced to the latest
row of every element and added to a table kept by year (``YearlyTable``). Of all rows of
a key the latest by ``loaded_at`` wins, as in the batch cleaner, so repeats, revisions and
rows landing years late resolve the same way whatever the batch boundaries.

A year whose rows lie in many folders is compacted to one row for each key, so reading
costs the same after any number of batches. The stream itself keeps no state: a late
revision may change any year, and the table holds all of them.

Every batch saves the version of its own number, on top of the version before. A batch
that is repeated after a stop therefore replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cropscope import schemas
from cropscope.operators.clean import latest_elements, production_from_latest
from cropscope.plans.upsert import add_elements, latest_of_all
from cropscope.plans.yearly import YearlyTable


def _elements(spark: SparkSession, table_dir: str) -> YearlyTable:
    return YearlyTable(spark, table_dir, schemas.LATEST_ELEMENTS)


def _merge_into(table_dir: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        table = _elements(batch.sparkSession, table_dir)
        table.save(add_elements(table.at(batch_id - 1), latest_elements(batch)), batch_id)
    return merge


def start_production_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the ingest over ``landing_dir``; returns the running query.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running. Restart with the same ``checkpoint_dir`` and
    ``table_dir`` to resume where it stopped.
    """
    reader = spark.readStream.schema(schemas.CROP_ELEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing_dir).writeStream.foreachBatch(_merge_into(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_production(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned production table as of the last complete batch."""
    return production_from_latest(latest_of_all(_elements(spark, table_dir).current().read()))
