"""Climate files: per-area yearly precipitation and temperature.

Each file ``climate/<measure>/<CODE>.csv`` holds a header line and then
``year,value`` lines. The input is one row per file line (path, line_no,
line), so one scan reads every file of both measures; the key comes from
the path, not from fixed offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.functions.numeric import NUMBER, spread_or_zero

MEASURES = ("precipitation", "temperature")


def tag_lines(climate_lines: DataFrame) -> DataFrame:
    """Add ``measure`` and ``iso3`` from the path ``.../<measure>/<iso3>.csv``; other files' lines are dropped."""
    measure = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    file = F.substring_index("path", "/", -1)
    return (climate_lines.withColumns({"measure": measure, "iso3": F.left(file, F.length(file) - 4)})
            .where(F.col("measure").isin(*MEASURES) & F.col("path").endswith(".csv") & (F.col("iso3") != "")))


def line_fields() -> dict:
    """``year`` and ``value`` of a 'year,value' line, white space around it aside; NULL where unparsable.

    Spark computes both for the filter and again for the result, so each takes one match of the whole line.
    """
    line = F.col("line")
    year = F.when(line.rlike(r"^\s*[+-]?[0-9]+,[^,]*$"), F.substring_index(line, ",", 1).try_cast("int"))
    value = F.when(line.rlike(f"^[^,]*,{NUMBER}$"), F.substring_index(line, ",", -1).try_cast("double"))
    return {"year": year, "value": value}


def parse_lines(tagged: DataFrame) -> DataFrame:
    """Data lines (not line 1) with ``year`` and ``value`` parsed; NULL where unparsable."""
    return tagged.where(F.col("line_no") != 1).withColumns(line_fields())


def clean_climate(climate_lines: DataFrame) -> DataFrame:
    """(measure, iso3, year, value) for every parsable data line; repeats stay."""
    parsed = parse_lines(tag_lines(climate_lines))
    return (parsed.where(F.col("year").isNotNull() & F.col("value").isNotNull())
            .select("measure", "iso3", "year", "value"))


def climate_quarantine(climate_lines: DataFrame) -> DataFrame:
    """Data lines that do not parse, with their file and line number."""
    parsed = parse_lines(tag_lines(climate_lines))
    return (parsed.where(F.col("year").isNull() | F.col("value").isNull())
            .select("measure", "iso3", "path", "line_no", "line"))


def measure_table(climate: DataFrame, measure: str) -> DataFrame:
    """(iso3, year, <measure>) rows of one measure."""
    return (climate.where(F.col("measure") == measure)
            .select("iso3", "year", F.col("value").alias(measure)))


def weather_outer(climate: DataFrame) -> DataFrame:
    """Precipitation and temperature paired by (iso3, year), keeping one-sided years."""
    return measure_table(climate, "precipitation").join(
        measure_table(climate, "temperature"), ["iso3", "year"], "full")


def climate_anomalies(climate: DataFrame) -> DataFrame:
    """Each climate value against its area's long-run record of the same measure.

    Adds the area's number of values, mean and sample standard deviation,
    the anomaly (value - mean) and its z-score (NULL where the deviation is
    NULL or zero), so a year's weather can be judged as usual or extreme
    before reading its yield. The per-area statistics are one small
    aggregate joined back on (measure, iso3); unlike a window, the join
    does not put all rows of one large area into one task.
    """
    stats = climate.groupBy("measure", "iso3").agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("value").alias("area_mean"),
        spread_or_zero(F.stddev_samp("value"), F.col("value")).alias("area_stddev"))
    anomaly = F.col("value") - F.col("area_mean")
    return (climate.join(stats, ["measure", "iso3"])
            .select("measure", "iso3", "year", "value", "n_values", "area_mean", "area_stddev",
                    anomaly.alias("anomaly"),
                    F.when(F.col("area_stddev") > 0, anomaly / F.col("area_stddev")).alias("z_score")))


CLEAN_CLIMATE_CTE = r"""
climate_tagged AS (
  SELECT *, regexp_extract(path, '([^/]+)/([^/]+)\.csv$', 1) AS measure,
         regexp_extract(path, '([^/]+)/([^/]+)\.csv$', 2) AS iso3,
         string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',') AS parts
  FROM climate_lines),
climate_parsed AS (
  SELECT measure, iso3, path, line_no,
         CASE WHEN len(parts) = 2 AND regexp_matches(parts[1], '^[+-]?[0-9]+$') THEN TRY_CAST(parts[1] AS INTEGER) END AS year,
         CASE WHEN len(parts) = 2 THEN TRY_CAST(parts[2] AS DOUBLE) END AS value
  FROM climate_tagged WHERE measure IN ('precipitation', 'temperature') AND line_no <> 1),
clean_climate AS (
  SELECT measure, iso3, year, value FROM climate_parsed WHERE year IS NOT NULL AND value IS NOT NULL)
"""

CLEAN_CLIMATE_SQL = "WITH " + CLEAN_CLIMATE_CTE + " SELECT * FROM clean_climate"

WEATHER_OUTER_SQL = "WITH " + CLEAN_CLIMATE_CTE + """
SELECT coalesce(p.iso3, t.iso3) AS iso3, coalesce(p.year, t.year) AS year, p.value AS precipitation, t.value AS temperature
FROM (SELECT * FROM clean_climate WHERE measure = 'precipitation') p
FULL OUTER JOIN (SELECT * FROM clean_climate WHERE measure = 'temperature') t
  ON p.iso3 = t.iso3 AND p.year = t.year"""

CLIMATE_QUARANTINE_SQL = "WITH " + CLEAN_CLIMATE_CTE + """
SELECT p.measure, p.iso3, p.path, p.line_no, l.line FROM climate_parsed p
JOIN climate_lines l ON l.path = p.path AND l.line_no = p.line_no
WHERE p.year IS NULL OR p.value IS NULL"""

CLIMATE_ANOMALIES_SQL = "WITH " + CLEAN_CLIMATE_CTE + """,
area_stats AS (
  SELECT measure, iso3, count(*) AS n_values, avg(value) AS area_mean, stddev_samp(value) AS area_stddev
  FROM clean_climate GROUP BY ALL)
SELECT c.measure, c.iso3, c.year, c.value, s.n_values, s.area_mean, s.area_stddev, c.value - s.area_mean AS anomaly,
       CASE WHEN s.area_stddev > 0 THEN (c.value - s.area_mean) / s.area_stddev END AS z_score
FROM clean_climate c JOIN area_stats s USING (measure, iso3)"""
