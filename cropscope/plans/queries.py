"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. Queries that only
read return a lazy DataFrame; the stage jobs write tables first (see
``cropscope.plans.jobs``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.operators import (change, clean, climate, market, outlook, panel, pooled, profile, rank, regression, stats,
                                 suitability, supply)
from cropscope.plans import history, jobs, releases, views
from cropscope.plans.store import TableStore
from cropscope.plans.study import Study
from cropscope.session import shared_dir
from cropscope.sources import catalog, sinks
from cropscope.sources.raw import RawInputs, inputs_fingerprint, read_raw


# Cleaning ---------------------------------------------------------------

def clean_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).production


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).prices


def prices_dense_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.prices_dense_wide(Study(spark, data_dir).prices)


def collect_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.collect_price_series(Study(spark, data_dir).prices)


def clean_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).climate


def weather_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.weather_outer(Study(spark, data_dir).climate)


# Panel ------------------------------------------------------------------

def panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).panel


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.distinct_countries(Study(spark, data_dir).panel)


def distinct_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.distinct_crops(Study(spark, data_dir).panel)


def distinct_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.distinct_weather(Study(spark, data_dir).panel)


def profile_panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return panel.panel_stage_counts(s.production, s.prices, s.raw.area_codes, s.climate)


def series_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.series_ids(Study(spark, data_dir).panel)


def existing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.existing_pairs(Study(spark, data_dir).panel)


def series_observations(spark: SparkSession, data_dir: str, country: str | None = None,
                        crop: str = "Maize") -> DataFrame:
    return panel.series_observations(Study(spark, data_dir).panel, country, crop)


# Rankings ---------------------------------------------------------------

def series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).totals


def total_yield_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.total_by_country(Study(spark, data_dir).panel, "yield")


def total_production_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.total_by_country(Study(spark, data_dir).panel, "production")


def top_crop_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.top_crops(Study(spark, data_dir).totals, "yield", 1)


def top10_crops_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.top_crops(Study(spark, data_dir).totals, "yield", 10)


def top_crop_by_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.top_crops(Study(spark, data_dir).totals, "production", 1)


def top10_crops_by_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.top_crops(Study(spark, data_dir).totals, "production", 10)


def top_crop_with_ties(spark: SparkSession, data_dir: str, measure: str = "yield") -> DataFrame:
    return rank.top_crop_with_ties(Study(spark, data_dir).totals, measure)


def top_crop_name_search(spark: SparkSession, data_dir: str, text: str = "Val d'") -> DataFrame:
    return rank.name_search(rank.top_crops(Study(spark, data_dir).totals, "yield", 1), text)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.country_summary(Study(spark, data_dir).totals)


# Changes ----------------------------------------------------------------

def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).changes


def flag_extreme_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).flags


def abnormal_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).period_counts


def normal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).normal


def drop_abnormal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).changes_clean


def lowest_price_changes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return change.lowest_price_changes(Study(spark, data_dir).changes, k)


def most_abnormal_periods(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return change.most_abnormal_periods(Study(spark, data_dir).period_counts, k)


def hist_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return change.hist_price_change(Study(spark, data_dir).changes_clean)


def hist_production_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return change.hist_production_change(Study(spark, data_dir).changes_clean)


def price_drop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return change.price_drop_share(Study(spark, data_dir).changes_clean)


# Statistics -------------------------------------------------------------

def corr_price_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_price_production(Study(spark, data_dir).panel)


def corr_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_change_rates(Study(spark, data_dir).changes)


def corr_change_rates_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_change_rates(Study(spark, data_dir).changes_clean)


def corr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return stats.corr_summary({"price_production": stats.corr_price_production(s.panel),
                               "change_rates": stats.corr_change_rates(s.changes),
                               "change_rates_clean": stats.corr_change_rates(s.changes_clean)})


def corr_yield_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).yield_correlation


def corr_yield_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.corr_yield_weather_summary(Study(spark, data_dir).yield_correlation)


def yield_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).heatmap


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_yield_quantiles(Study(spark, data_dir).panel)


def approx_price_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_price_change_quantiles(Study(spark, data_dir).changes_clean)


def approx_countries_per_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_countries_per_crop(Study(spark, data_dir).panel)


# Models -----------------------------------------------------------------

def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).price_model


def price_regression_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.price_regression_gd(Study(spark, data_dir).changes_clean)


def yield_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).yield_model


def yield_regression_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.yield_regression_gd(Study(spark, data_dir).panel)


def elastic_net_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.elastic_net_regression(Study(spark, data_dir).panel)


def predict_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return regression.predict_yield(s.panel, s.yield_model)


def predict_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).price_scored


def price_series_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).price_mse


def yield_series_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return regression.series_mse(regression.predict_yield(s.panel, s.yield_model))


def price_mse_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.mse_describe(Study(spark, data_dir).price_mse)


def yield_mse_summary(spark: SparkSession, data_dir: str, cap: float = 1e11) -> DataFrame:
    return regression.mse_summary(Study(spark, data_dir).yield_model, cap)


def series_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return regression.series_model_summary(s.panel, s.price_model, s.price_mse, s.yield_model)


# Dashboard views ----------------------------------------------------------

def view_top_yields(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    return views.view_top_yields(rank.top_crops(Study(spark, data_dir).totals, "yield", 10), country)


def view_yield_heatmap(spark: SparkSession, data_dir: str, crop: str | None = None) -> DataFrame:
    return views.view_yield_heatmap(Study(spark, data_dir).heatmap, crop)


def view_weather_yield(spark: SparkSession, data_dir: str, country: str | None = None,
                       crop: str | None = None, precipitation: float = 270.0,
                       temperature: float = 20.0) -> DataFrame:
    s = Study(spark, data_dir)
    return views.view_weather_yield(s.panel, s.yield_model, country, crop, precipitation, temperature)


def view_price_change(spark: SparkSession, data_dir: str, country: str | None = None,
                      crop: str | None = None, production_change: float = 1.0) -> DataFrame:
    s = Study(spark, data_dir)
    return views.view_price_change(s.changes, s.price_model, country, crop, production_change)


# Profiles and catalogue ---------------------------------------------------

def profile_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_production(Study(spark, data_dir).production)


def profile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return profile.profile_prices(s.raw.price_current, s.raw.price_archive,
                                  clean.current_prices_long(s.raw.price_current),
                                  clean.archive_prices_long(s.raw.price_archive),
                                  s.prices, clean.prices_dense_wide(s.prices))


def profile_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_climate(Study(spark, data_dir).raw.climate_lines)


def climate_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.climate_year_gaps(Study(spark, data_dir).climate)


def climate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each climate value with its deviation from the area's long-run mean of that measure."""
    return climate.climate_anomalies(Study(spark, data_dir).climate)


# Stage jobs -----------------------------------------------------------------
# Each wrapper runs the stages the job reads from, then the job itself, into a
# store in the session's shared folder.

RAW_TABLES = ("crop_elements", "price_current", "price_archive", "climate_lines", "area_codes")
CLEANED_TABLES = ("production", "prices", "precipitation", "temperature", "climate_quarantine")
PANEL_TABLES = ("panel", "countries", "crops")


def _store(spark: SparkSession, data_dir: str) -> tuple[TableStore, RawInputs]:
    store = TableStore(spark)
    store.inputs_tag = inputs_fingerprint(spark, data_dir, RAW_TABLES)
    return store, RawInputs.load(spark, data_dir)


def _cleaned_store(spark: SparkSession, data_dir: str) -> tuple[TableStore, RawInputs]:
    """A store whose cleaned tables match the raw inputs, cleaning only if they do not."""
    store, raw = _store(spark, data_dir)
    if not store.is_current(CLEANED_TABLES):
        jobs.clean_all(store, raw)
    return store, raw


def _panel_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A store whose panel matches the raw inputs, rebuilding upstream stages only when needed."""
    store, raw = _cleaned_store(spark, data_dir)
    if not store.is_current(PANEL_TABLES):
        jobs.panel_job(store, raw.area_codes)
    return store


def clean_production_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    store, raw = _store(spark, data_dir)
    jobs.clean_production_job(store, raw)
    return store.read("production")


def quarantine_production_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    store, raw = _store(spark, data_dir)
    jobs.quarantine_production_job(store, raw)
    return store.read("production_reasons")


def clean_prices_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    store, raw = _store(spark, data_dir)
    jobs.clean_prices_job(store, raw)
    return store.read("prices")


def clean_climate_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    store, raw = _store(spark, data_dir)
    jobs.clean_climate_job(store, raw)
    return jobs.saved_climate(store)


def panel_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_store(spark, data_dir).read("panel")


def price_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs._counts(spark, jobs.price_change_job(_panel_store(spark, data_dir)))


def yield_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs._counts(spark, jobs.yield_ranking_job(_panel_store(spark, data_dir)))


def yield_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs._counts(spark, jobs.yield_weather_job(_panel_store(spark, data_dir)))


def price_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _panel_store(spark, data_dir)
    if not store.is_current(("changes", "changes_clean")):
        jobs.price_change_job(store)
    jobs.price_regression_job(store)
    return store.read("price_model")


def yield_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _panel_store(spark, data_dir)
    jobs.yield_regression_job(store)
    return store.read("yield_model")


def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = _store(spark, data_dir)
    return jobs.run_all(spark, data_dir, store)


def _results_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A store whose sixteen result tables match the raw inputs, running the analyses only if they do not."""
    store = _panel_store(spark, data_dir)
    if not store.is_current(jobs.RESULT_TABLES):
        for job in (jobs.price_change_job, jobs.yield_ranking_job, jobs.yield_weather_job,
                    jobs.price_regression_job, jobs.yield_regression_job):
            job(store)
    return store


def export_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _results_store(spark, data_dir)
    return jobs.export_dashboard_csv(store, f"{store.root}/export/{store.run_id}")


def prices_dense_wide_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark)
    wide = clean.prices_dense_wide(Study(spark, data_dir).prices)
    return sinks.write_delimited(wide, f"{store.root}/prices_dense_wide/{store.run_id}")


def ingest_area_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark)
    areas = catalog.ingest_area_catalog(read_raw(spark, data_dir, "catalog_pages"))
    sinks.write_json_by_key(areas, "id", f"{store.root}/area_catalog/{store.run_id}")
    return areas


# Quality checks -------------------------------------------------------------

def climate_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate data lines that do not parse, with their file and line number."""
    return climate.climate_quarantine(Study(spark, data_dir).raw.climate_lines)


def production_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw production row that does not reach the cleaned table, with its reason."""
    classified = clean.classify_production_rows(Study(spark, data_dir).raw.crop_elements)
    return clean.rejected_rows(classified)


def price_currency_jumps(spark: SparkSession, data_dir: str, factor: float = 100.0) -> DataFrame:
    """Area-years whose local prices jump or collapse by ``factor`` or more, with the share of crops."""
    return change.currency_jumps(Study(spark, data_dir).prices, factor)


def yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the least-squares slope of yield on year."""
    return stats.yield_trend(Study(spark, data_dir).panel)


def panel_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how many rows, countries and crops the panel has and how much of it is priced."""
    return stats.panel_coverage_by_year(Study(spark, data_dir).panel)


def price_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price series, the years missing between its first and last priced year."""
    return clean.price_series_gaps(Study(spark, data_dir).prices)


def price_unit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area-year, whether the LCU and SLC prices of all crops differ by one conversion factor."""
    return clean.unit_consistency(Study(spark, data_dir).raw.price_current)


def yield_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop, how yields in unusually dry, wet, hot or cold years compare with normal years.

    It reads the panel three times (weather record, series means, rows), so
    it reads the saved panel, rebuilt only when the raw inputs changed.
    """
    return stats.yield_by_weather_band(_panel_store(spark, data_dir).read("panel"))


# Supply and outlook -----------------------------------------------------

def _real_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.ingest_area_catalog(read_raw(spark, data_dir, "catalog_pages"))


def regional_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return supply.regional_supply(s.production, s.raw.area_codes, _real_areas(spark, data_dir))


def area_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return supply.area_source_coverage(s.raw.crop_elements, s.raw.price_current, s.raw.price_archive, s.raw.area_codes,
                                       _real_areas(spark, data_dir), s.production, s.prices, s.climate)


def harvest_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return outlook.harvest_outlook(s.panel, s.yield_model, s.price_model)


def yield_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every scored row as table ``yield_backtest_rows``; returns the errors per crop."""
    store = _panel_store(spark, data_dir)
    store.write("yield_backtest_rows", outlook.backtest_rows(store.read("panel")))
    return outlook.backtest_summary(store.read("yield_backtest_rows"))


def elastic_net_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each series' best model as table ``tuned_yield_model`` and returns it."""
    store = _panel_store(spark, data_dir)
    store.write("tuned_yield_model", outlook.tuned_elastic_net(store.read("panel")))
    return store.read("tuned_yield_model")


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather-yield models of every yearly data release, in a new history."""
    return history.add_releases(spark, RawInputs.load(spark, data_dir), f"{shared_dir(spark)}/model-history-{uuid4().hex}")


def release_changes(spark: SparkSession, data_dir: str,
                    cut: dt.datetime = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Publishes the result tables as known at ``cut`` and as known now; returns the panel entries that differ.

    The releases go to a database of their own, so the current result tables stay as they are.
    """
    store = TableStore(spark, f"{shared_dir(spark)}/releases-{uuid4().hex}", "cropscope_releases")
    old, new = jobs.publish_releases(store, RawInputs.load(spark, data_dir), cut)
    return releases.panel_changes(old.read("panel"), new.read("panel"))


# Markets and growing conditions -------------------------------------------

def output_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return market.output_price_index(s.production, s.prices)


def dollar_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return market.dollar_prices(s.raw.price_current, s.production)


def crop_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return suitability.crop_candidates(_panel_store(spark, data_dir).read("panel"))


def weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooled.weather_effects(_panel_store(spark, data_dir).read("panel"))
