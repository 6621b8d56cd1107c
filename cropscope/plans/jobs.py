"""Stage jobs: clean the raw inputs, build the panel, run the five analyses, export.

Stages hand data to each other only through saved tables, so each stage can
be rerun on its own and a stopped run restarts cleanly: every table write
publishes a complete new version (see ``TableStore``). Each job returns
(table, rows) for what it wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropscope.operators import change, clean, climate, panel, rank, regression, stats
from cropscope.plans.releases import Release, Releases
from cropscope.plans.store import TableStore
from cropscope.sources import files
from cropscope.sources.raw import RawInputs
from cropscope.sources.sinks import TEXT_AS_IS

RESULT_TABLES = ("panel", "countries", "crops", "changes", "changes_clean", "top_yield", "top10_yield",
                 "top_production", "top10_production", "total_yield", "total_production", "yield_correlation",
                 "yield_heatmap", "weather", "price_model", "yield_model")

_COUNTS = T.StructType([T.StructField("table", T.StringType()), T.StructField("rows", T.LongType())])


def _counts(spark: SparkSession, written: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(name, int(rows)) for name, rows in written.items()], _COUNTS)


# Cleaning stages ----------------------------------------------------------

def clean_production_job(store: TableStore, raw: RawInputs) -> dict[str, int]:
    """Write the cleaned table ``production``."""
    return {"production": store.write("production", clean.clean_production(raw.crop_elements))}


def landed_production_job(store: TableStore, audited: DataFrame) -> DataFrame:
    """From landed production records (``files.read_audited``), write ``landed_records`` once and from it
    ``production``, cleaned from the sound ones, and ``rejected_records`` with file and reason.

    Returns the counts per file, which account for every record.
    """
    store.write("landed_records", audited)
    landed = store.read("landed_records")
    store.write("production", clean.clean_production(landed.where("reason IS NULL")))
    store.write("rejected_records", landed.where("reason IS NOT NULL").select("file", "reason", "record"))
    return files.audit_counts(landed)


def quarantine_production_job(store: TableStore, raw: RawInputs) -> dict[str, int]:
    """Write ``production_quarantine`` (rejected raw rows with their reason) and
    ``production_reasons`` (raw rows per reason) from one classification of the raw rows.

    The classification is kept in memory and on disk while both are written;
    a lost block is recomputed from the raw scan.
    """
    classified = clean.classify_production_rows(raw.crop_elements).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {"production_quarantine": store.write("production_quarantine", clean.rejected_rows(classified)),
                "production_reasons": store.write("production_reasons", clean.reason_counts(classified))}
    finally:
        classified.unpersist()


def clean_prices_job(store: TableStore, raw: RawInputs) -> dict[str, int]:
    """Write the combined long price table ``prices``."""
    return {"prices": store.write("prices", clean.clean_prices(raw.price_current, raw.price_archive))}


def clean_climate_job(store: TableStore, raw: RawInputs) -> dict[str, int]:
    """Write ``precipitation``, ``temperature`` and ``climate_quarantine`` from one scan of the lines."""
    cleaned = climate.clean_climate(raw.climate_lines)
    written = {measure: store.write(measure, climate.measure_table(cleaned, measure))
               for measure in climate.MEASURES}
    written["climate_quarantine"] = store.write("climate_quarantine", climate.climate_quarantine(raw.climate_lines))
    return written


def saved_climate(store: TableStore) -> DataFrame:
    """The saved climate tables back in (measure, iso3, year, value) form."""
    parts = [store.read(m).select(F.lit(m).alias("measure"), "iso3", "year", F.col(m).alias("value"))
             for m in climate.MEASURES]
    return parts[0].unionByName(parts[1])


# Analysis stages ----------------------------------------------------------

def panel_job(store: TableStore, area_codes: DataFrame) -> dict[str, int]:
    """Join the saved cleaned inputs into ``panel``; write ``countries`` and ``crops`` from it."""
    production = store.read("production")
    built = panel.build_panel(production, store.read("prices"), area_codes, saved_climate(store))
    written = {"panel": store.write("panel", built)}
    saved = store.read("panel")
    written["countries"] = store.write("countries", panel.distinct_countries(saved))
    written["crops"] = store.write("crops", panel.distinct_crops(saved))
    return written


def price_change_job(store: TableStore) -> dict[str, int]:
    """From the saved panel: ``changes`` and ``changes_clean`` (abnormal country-years removed)."""
    written = {"changes": store.write("changes", change.yoy_change(store.read("panel")))}
    saved = store.read("changes")
    normal = change.normal_periods(change.abnormal_period_counts(change.flag_extreme_changes(saved)))
    written["changes_clean"] = store.write("changes_clean", change.drop_abnormal_periods(saved, normal))
    return written


def yield_ranking_job(store: TableStore) -> dict[str, int]:
    """From the saved panel: the four ranking tables and the two country totals."""
    saved = store.read("panel")
    totals = rank.series_totals(saved)
    return {
        "top_yield": store.write("top_yield", rank.top_crops(totals, "yield", 1)),
        "top10_yield": store.write("top10_yield", rank.top_crops(totals, "yield", 10)),
        "top_production": store.write("top_production", rank.top_crops(totals, "production", 1)),
        "top10_production": store.write("top10_production", rank.top_crops(totals, "production", 10)),
        "total_yield": store.write("total_yield", rank.total_by_country(saved, "yield")),
        "total_production": store.write("total_production", rank.total_by_country(saved, "production")),
    }


def yield_weather_job(store: TableStore) -> dict[str, int]:
    """From the saved panel: crop correlations, the heat map and the distinct weather."""
    saved = store.read("panel")
    return {
        "yield_correlation": store.write("yield_correlation", stats.corr_yield_weather(saved)),
        "yield_heatmap": store.write("yield_heatmap", stats.yield_heatmap(saved)),
        "weather": store.write("weather", panel.distinct_weather(saved)),
    }


def price_regression_job(store: TableStore) -> dict[str, int]:
    """From the saved cleaned changes: the per-series price model ``price_model``."""
    return {"price_model": store.write("price_model", regression.price_regression(store.read("changes_clean")))}


def yield_regression_job(store: TableStore) -> dict[str, int]:
    """From the saved panel: the per-series weather-yield model with its MSE, ``yield_model``."""
    return {"yield_model": store.write("yield_model", regression.yield_regression(store.read("panel")))}


def clean_all(store: TableStore, raw: RawInputs) -> dict[str, int]:
    written = clean_production_job(store, raw)
    written.update(clean_prices_job(store, raw))
    written.update(clean_climate_job(store, raw))
    return written


def run_all(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run all stages on the raw inputs and publish a release; (table, rows) of the 16 results.

    Readers of ``releases(store)`` never see tables of two runs.
    """
    store = store or TableStore(spark)
    written = build_results(store, RawInputs.load(spark, data_dir))
    releases(store).publish(store, RESULT_TABLES)
    return _counts(spark, written)


def releases(store: TableStore) -> Releases:
    """The releases of the sixteen result tables that ``run_all`` published from this store's folder."""
    return Releases(store.spark, f"{store.root}/_releases/{store.database}")


def build_results(store: TableStore, raw: RawInputs) -> dict[str, int]:
    """Clean the raw inputs, build the panel, run the five analyses; rows of each of the 16 results."""
    clean_all(store, raw)
    written = panel_job(store, raw.area_codes)
    for job in (price_change_job, yield_ranking_job, yield_weather_job, price_regression_job,
                yield_regression_job):
        written.update(job(store))
    return {name: written[name] for name in RESULT_TABLES}


def publish_releases(store: TableStore, raw: RawInputs, cut: dt.datetime) -> tuple[Release, Release]:
    """Two releases of all result tables: without the production rows that landed from ``cut`` on, and with them."""
    before = replace(raw, crop_elements=raw.crop_elements.where(F.col("loaded_at") < F.lit(cut)))
    published = []
    for inputs in (before, raw):
        build_results(store, inputs)
        published.append(releases(store).publish(store, RESULT_TABLES))
    return published[0], published[1]


# Export -------------------------------------------------------------------

def export_csv(store: TableStore, name: str, folder: str) -> int:
    """Write table ``name`` as headed UTF-8 CSV with ``<table>.<column>`` lower-case headers.

    Fields holding commas or quotes are quoted, quotes doubled. Returns the
    number of data lines, counted while they are written.
    """
    table = store.read(name)
    headers = [f"{name}.{column}".lower() for column in table.columns]
    target = f"{folder.rstrip('/')}/{name}"
    written = Observation()
    (table.toDF(*headers).observe(written, F.count(F.lit(1)).alias("lines")).write.mode("errorifexists")
     .options(**TEXT_AS_IS, header=True, encoding="UTF-8").csv(target))
    return written.get["lines"]


def export_dashboard_csv(store: TableStore, folder: str, tables=RESULT_TABLES) -> DataFrame:
    """Export every result table to its own CSV folder; (table, rows) per table."""
    return _counts(store.spark, {name: export_csv(store, name, folder) for name in tables})
