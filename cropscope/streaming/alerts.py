"""Streaming alerts: a landing yield far below the average of the years before it.

Each landing is judged by what was known before it, so an alert is final: later rows
never change or withdraw it. The stream keeps the yields of every series (area and crop)
as keyed state, a few numbers a year, with all series of an area under one key. Alerts go to a file sink, which together with the
checkpoint writes each of them once, across stops and restarts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cropscope import schemas
from cropscope.functions.numeric import parse_double

ALERT = "area_code long, item_code int, year int, loaded_at timestamp, yield double, average double"
KNOWN = "item_code array<int>, year array<int>, landed array<long>, yield array<double>"


def _known_before(versions: list[tuple[int, float]], moment: int) -> float | None:
    """The latest value that landed before ``moment``; None without one."""
    earlier = [version for version in versions if version[0] < moment]
    return max(earlier)[1] if earlier else None


def _judge(share: float, years: int):
    """Judges the landings of one area's series in the order in which they landed."""
    def judge(key: tuple, batches: Iterator, state: GroupState) -> Iterator:
        import pandas as pd
        known: dict[tuple[int, int], list[tuple[int, float]]] = {}
        if state.exists:
            for item, year, moment, value in zip(*state.get):
                known.setdefault((item, year), []).append((moment, value))
        # Copies of a row share all of these fields and collapse here.
        landings = {tuple(key): value for batch in batches
                    for *key, value in zip(*(batch[c].tolist() for c in ("landed", "item_code", "year", "yield")))}
        alerts = []
        for (moment, item, year), value in sorted(landings.items()):
            versions = known.setdefault((item, year), [])
            if any(moment == seen for seen, _ in versions):
                continue
            before = [_known_before(known.get((item, y), []), moment) for y in range(year - years, year)]
            versions.append((moment, value))
            if not math.isnan(value) and all(v is not None and not math.isnan(v) for v in before):
                average = sum(before) / years
                if value < share * average:
                    alerts.append((*key, item, year, moment, value, average))
        entries = [(*series_year, *version) for series_year, versions in known.items() for version in versions]
        state.update(tuple(map(list, zip(*entries))))
        if alerts:
            yield pd.DataFrame(alerts, columns=["area_code", "item_code", "year", "landed", "yield", "average"])
    return judge


def yield_alerts(crop_elements: DataFrame, share: float = 0.75, years: int = 5) -> DataFrame:
    """From a stream of production rows in landing order: yields below ``share`` of the average of the ``years`` before.

    There is no alert where one of those years has no value yet, or an unusable one. Series
    are judged by area, as each call of a Python function costs far more than a few more rows.
    """
    landings = crop_elements.where(F.col("element_code") == schemas.YIELD).select(
        "area_code", "item_code", "year", F.unix_micros("loaded_at").alias("landed"),
        F.coalesce(parse_double(F.col("value")), F.lit(math.nan)).alias("yield"))
    alerts = landings.groupBy("area_code").applyInPandasWithState(
        _judge(share, years), ALERT.replace("loaded_at timestamp", "landed long"), KNOWN, "append", GroupStateTimeout.NoTimeout)
    return alerts.select("area_code", "item_code", "year", F.timestamp_micros("landed").alias("loaded_at"), "yield", "average")


def start_yield_alerts(spark: SparkSession, landing_dir: str, alerts_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the alerts over files that land in ``landing_dir``; restart with the same folders to resume."""
    rows = spark.readStream.schema(schemas.CROP_ELEMENTS).parquet(landing_dir)
    writer = yield_alerts(rows).writeStream.format("parquet").outputMode("append") \
        .option("path", alerts_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def raised_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT).parquet(alerts_dir)


# Reference SQL (DuckDB) for tests.
YIELD_ALERTS_SQL = r"""WITH landed AS (
  SELECT DISTINCT area_code, item_code, year, loaded_at, TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) AS v
  FROM crop_elements WHERE element_code = 5419),
known AS (
  SELECT l.area_code, l.item_code, l.year, l.loaded_at, l.v, b.year AS before, arg_max(struct_pack(v := b.v), b.loaded_at).v AS value
  FROM landed l JOIN landed b ON b.area_code = l.area_code AND b.item_code = l.item_code
    AND b.year BETWEEN l.year - 5 AND l.year - 1 AND b.loaded_at < l.loaded_at
  WHERE l.v IS NOT NULL GROUP BY ALL)
SELECT area_code, item_code, year, loaded_at, v AS yield, avg(value) AS average
FROM known GROUP BY ALL HAVING count(value) = 5 AND v < 0.75 * avg(value)"""
