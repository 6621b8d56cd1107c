"""Every query with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

import oracle
from cropscope.operators import (change, clean, climate, market, panel, profile, rank, regression, stats, suitability,
                                 supply)
from cropscope.plans import queries as q
from cropscope.plans import releases, views
from cropscope.sources import catalog

PAIRS = {
    "clean_production": (q.clean_production, clean.CLEAN_PRODUCTION_SQL),
    "clean_production_saved": (q.clean_production_saved, clean.CLEAN_PRODUCTION_SQL),
    "quarantine_production_rows": (q.quarantine_production_rows, clean.QUARANTINE_REASON_COUNTS_SQL),
    "clean_prices": (q.clean_prices, clean.CLEAN_PRICES_SQL),
    "prices_dense_wide": (q.prices_dense_wide_saved, clean.PRICES_DENSE_WIDE_SQL),
    "collect_price_series": (q.collect_price_series, clean.COLLECT_PRICE_SERIES_SQL),
    "clean_climate": (q.clean_climate_saved, climate.CLEAN_CLIMATE_SQL),
    "weather_outer": (q.weather_outer, climate.WEATHER_OUTER_SQL),
    "ingest_area_catalog": (q.ingest_area_catalog, catalog.INGEST_AREA_CATALOG_SQL),
    "profile_production": (q.profile_production, profile.PROFILE_PRODUCTION_SQL),
    "profile_prices": (q.profile_prices, profile.PROFILE_PRICES_SQL),
    "profile_climate": (q.profile_climate, profile.PROFILE_CLIMATE_SQL),
    "climate_year_gaps": (q.climate_year_gaps, profile.CLIMATE_YEAR_GAPS_SQL),
    "panel": (q.panel_saved, panel.PANEL_SQL),
    "distinct_countries": (q.distinct_countries, panel.DISTINCT_COUNTRIES_SQL),
    "distinct_crops": (q.distinct_crops, panel.DISTINCT_CROPS_SQL),
    "distinct_weather": (q.distinct_weather, panel.DISTINCT_WEATHER_SQL),
    "profile_panel_counts": (q.profile_panel_counts, panel.PROFILE_PANEL_COUNTS_SQL),
    "series_ids": (q.series_ids, panel.SERIES_IDS_SQL),
    "existing_pairs": (q.existing_pairs, panel.EXISTING_PAIRS_SQL),
    "series_observations": (q.series_observations, panel.SERIES_OBSERVATIONS_SQL),
    "country_summary": (q.country_summary, rank.COUNTRY_SUMMARY_SQL),
    "series_totals": (q.series_totals, rank.SERIES_TOTALS_SQL),
    "total_yield_by_country": (q.total_yield_by_country, rank.TOTAL_YIELD_BY_COUNTRY_SQL),
    "total_production_by_country": (q.total_production_by_country, rank.TOTAL_PRODUCTION_BY_COUNTRY_SQL),
    "top_crop_by_yield": (q.top_crop_by_yield, rank.TOP_CROP_BY_YIELD_SQL),
    "top10_crops_by_yield": (q.top10_crops_by_yield, rank.TOP10_CROPS_BY_YIELD_SQL),
    "top_crop_by_production": (q.top_crop_by_production, rank.TOP_CROP_BY_PRODUCTION_SQL),
    "top10_crops_by_production": (q.top10_crops_by_production, rank.TOP10_CROPS_BY_PRODUCTION_SQL),
    "top_crop_with_ties": (q.top_crop_with_ties, rank.TOP_CROP_WITH_TIES_SQL),
    "top_crop_name_search": (q.top_crop_name_search, rank.TOP_CROP_NAME_SEARCH_SQL),
    "yoy_change": (q.yoy_change, change.YOY_CHANGE_SQL),
    "flag_extreme_changes": (q.flag_extreme_changes, change.FLAG_EXTREME_CHANGES_SQL),
    "abnormal_period_counts": (q.abnormal_period_counts, change.ABNORMAL_PERIOD_COUNTS_SQL),
    "normal_periods": (q.normal_periods, change.NORMAL_PERIODS_SQL),
    "drop_abnormal_periods": (q.drop_abnormal_periods, change.DROP_ABNORMAL_PERIODS_SQL),
    "lowest_price_changes": (q.lowest_price_changes, change.LOWEST_PRICE_CHANGES_SQL),
    "most_abnormal_periods": (q.most_abnormal_periods, change.MOST_ABNORMAL_PERIODS_SQL),
    "hist_price_change": (q.hist_price_change, change.HIST_PRICE_CHANGE_SQL),
    "hist_production_change": (q.hist_production_change, change.HIST_PRODUCTION_CHANGE_SQL),
    "price_drop_share": (q.price_drop_share, change.PRICE_DROP_SHARE_SQL),
    "corr_price_production": (q.corr_price_production, stats.CORR_PRICE_PRODUCTION_SQL),
    "corr_change_rates": (q.corr_change_rates, stats.CORR_CHANGE_RATES_SQL),
    "corr_change_rates_clean": (q.corr_change_rates_clean, stats.CORR_CHANGE_RATES_CLEAN_SQL),
    "corr_summary": (q.corr_summary, stats.CORR_SUMMARY_SQL),
    "corr_yield_weather": (q.corr_yield_weather, stats.CORR_YIELD_WEATHER_SQL),
    "corr_yield_weather_summary": (q.corr_yield_weather_summary, stats.CORR_YIELD_WEATHER_SUMMARY_SQL),
    "yield_heatmap": (q.yield_heatmap, stats.YIELD_HEATMAP_SQL),
    "price_regression": (q.price_regression, regression.PRICE_REGRESSION_SQL),
    "yield_regression": (q.yield_regression, regression.YIELD_REGRESSION_SQL),
    "predict_yield": (q.predict_yield, regression.PREDICT_YIELD_SQL),
    "predict_price_change": (q.predict_price_change, regression.PREDICT_PRICE_CHANGE_SQL),
    "price_series_mse": (q.price_series_mse, regression.PRICE_SERIES_MSE_SQL),
    "yield_series_mse": (q.yield_series_mse, regression.YIELD_SERIES_MSE_SQL),
    "price_mse_describe": (q.price_mse_describe, regression.PRICE_MSE_DESCRIBE_SQL),
    "yield_mse_summary": (q.yield_mse_summary, regression.YIELD_MSE_SUMMARY_SQL),
    "series_model_summary": (q.series_model_summary, regression.SERIES_MODEL_SUMMARY_SQL),
    "price_regression_job": (q.price_regression_job, regression.PRICE_REGRESSION_SQL),
    "yield_regression_job": (q.yield_regression_job, regression.YIELD_REGRESSION_SQL),
    "view_top_yields": (q.view_top_yields, views.VIEW_SQL["view_top_yields"]),
    "view_yield_heatmap": (q.view_yield_heatmap, views.VIEW_SQL["view_yield_heatmap"]),
    "view_weather_yield": (q.view_weather_yield, views.VIEW_SQL["view_weather_yield"]),
    "view_price_change": (q.view_price_change, views.VIEW_SQL["view_price_change"]),
    "climate_quarantine_lines": (q.climate_quarantine_lines, climate.CLIMATE_QUARANTINE_SQL),
    "production_rejects": (q.production_rejects, clean.PRODUCTION_REJECTS_SQL),
    "price_currency_jumps": (q.price_currency_jumps, change.CURRENCY_JUMPS_SQL),
    "yield_trend": (q.yield_trend, stats.YIELD_TREND_SQL),
    "panel_coverage_by_year": (q.panel_coverage_by_year, stats.PANEL_COVERAGE_BY_YEAR_SQL),
    "price_series_gaps": (q.price_series_gaps, clean.PRICE_SERIES_GAPS_SQL),
    "price_unit_consistency": (q.price_unit_consistency, clean.PRICE_UNIT_CONSISTENCY_SQL),
    "climate_anomalies": (q.climate_anomalies, climate.CLIMATE_ANOMALIES_SQL),
    "yield_by_weather_band": (q.yield_by_weather_band, stats.YIELD_BY_WEATHER_BAND_SQL),
    "regional_supply": (q.regional_supply, supply.REGIONAL_SUPPLY_SQL),
    "area_source_coverage": (q.area_source_coverage, supply.AREA_SOURCE_COVERAGE_SQL),
    "output_price_index": (q.output_price_index, market.OUTPUT_PRICE_INDEX_SQL),
    "dollar_prices": (q.dollar_prices, market.DOLLAR_PRICES_SQL),
    "crop_candidates": (q.crop_candidates, suitability.CROP_CANDIDATES_SQL),
    "release_changes": (q.release_changes, releases.RELEASE_CHANGES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, oracle.duck(data_dir)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data, name):
    data_dir, con = data
    query, sql = PAIRS[name]
    oracle.assert_same_rows(query(spark, data_dir).toPandas(), con.execute(sql).df())
