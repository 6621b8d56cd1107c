"""Physical plans: no row-at-a-time Python, and no whole-table window in one partition."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from cropscope.plans import queries as q

LAZY_QUERIES = [
    "clean_production", "clean_prices", "prices_dense_wide", "collect_price_series", "clean_climate", "weather_outer",
    "panel_table", "distinct_countries", "distinct_crops", "distinct_weather", "profile_panel_counts", "series_ids",
    "existing_pairs", "series_observations", "series_totals", "total_yield_by_country",
    "total_production_by_country", "top_crop_by_yield", "top10_crops_by_yield", "top_crop_by_production",
    "top10_crops_by_production", "top_crop_with_ties", "top_crop_name_search", "country_summary", "yoy_change",
    "flag_extreme_changes", "abnormal_period_counts", "normal_periods", "drop_abnormal_periods",
    "lowest_price_changes", "most_abnormal_periods", "hist_price_change", "hist_production_change",
    "price_drop_share", "corr_price_production", "corr_change_rates", "corr_change_rates_clean", "corr_summary",
    "corr_yield_weather", "corr_yield_weather_summary", "yield_heatmap", "approx_yield_quantiles",
    "approx_price_change_quantiles", "approx_countries_per_crop", "price_regression", "price_regression_gd",
    "yield_regression", "yield_regression_gd", "elastic_net_regression", "predict_yield", "predict_price_change",
    "price_series_mse", "yield_series_mse", "price_mse_describe", "yield_mse_summary", "series_model_summary",
    "view_top_yields", "view_yield_heatmap", "view_weather_yield", "view_price_change", "profile_production",
    "profile_prices", "profile_climate", "climate_year_gaps", "climate_quarantine_lines", "production_rejects",
    "price_currency_jumps", "yield_trend", "panel_coverage_by_year", "price_series_gaps",
    "price_unit_consistency", "climate_anomalies", "yield_by_weather_band",
]
# Windows without a partition key run over bounded inputs here: a top-k result, or
# one row per shuffle partition (the offsets of dense ids).
GLOBAL_WINDOW_OK = {"lowest_price_changes", "most_abnormal_periods", "series_ids"}
# The joint descent runs its recurrence over per-series sums in Arrow batches.
PANDAS_OK = {"price_regression_gd", "yield_regression_gd"}


def _is_global_window(line: str) -> bool:
    """A Window node without a partition list.

    The plan prints the expressions, then the partition list (if any), then the
    order list (if any); a lone trailing list is the order list when its entries
    carry ASC or DESC, or when it is empty.
    """
    if not re.search(r"\bWindow \[", line):
        return False
    tail = line[[m.end() for m in re.finditer(r" AS [^,\]]+\]", line)][-1]:].strip()
    if tail.count("], [") > 0:
        return False
    return tail in (", []", "") or " ASC" in tail or " DESC" in tail


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_shape(spark, data_root, name):
    plan = _plan(getattr(q, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in PANDAS_OK:
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan
    global_windows = [line for line in plan.splitlines() if _is_global_window(line)]
    if name not in GLOBAL_WINDOW_OK:
        assert not global_windows, global_windows


def test_scans_are_pruned_and_filtered(spark, data_root):
    plan = _plan(q.top10_crops_by_yield(spark, os.path.join(data_root, "sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "crop_elements" in line)
    assert "PushedFilters: [In(element_code, [5312,5419,5510])" in scan
    assert "flag" not in scan.split("ReadSchema:")[1]


def test_global_window_detection(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert any(_is_global_window(line) for line in _plan(q.lowest_price_changes(spark, data_dir)).splitlines())
    assert not any(_is_global_window(line) for line in _plan(q.top10_crops_by_yield(spark, data_dir)).splitlines())
