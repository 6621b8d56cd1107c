"""Outlook, backtest and tuning against plain loops over the panel's series."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from cropscope.operators import outlook, regression
from cropscope.plans import queries as q


@pytest.fixture(scope="module")
def panel(spark, data_root):
    saved = q.panel_saved(spark, os.path.join(data_root, "sf0.001"))
    crops = [r["crop"] for r in saved.groupBy("crop").count().orderBy(F.desc("count"), "crop").limit(4).collect()]
    return saved.where(F.col("crop").isin(crops))


def backtest_loop(rows):
    """(country, crop, year, yield, prediction, baseline) by a least squares solution per row."""
    found = []
    for (country, crop), series in rows.groupby(["country", "crop"]):
        for year, now in series.groupby("year"):
            past = series[series["year"] < year]
            if past["year"].nunique() < outlook.MIN_YEARS:
                continue
            x, mean = past[["precipitation", "temperature"]].to_numpy(), past["yield"].mean()
            slope = np.linalg.lstsq(x - x.mean(axis=0), past["yield"] - mean, rcond=None)[0]
            for _, row in now.iterrows():
                guess = mean + (row[["precipitation", "temperature"]].to_numpy(dtype=float) - x.mean(axis=0)) @ slope
                found.append((country, crop, year, row["yield"], guess, mean))
    return found


def test_backtest_uses_earlier_years_only(spark, panel):
    repeated = panel.unionByName(panel.where("year % 7 = 0"))
    actual = outlook.backtest_rows(repeated).toPandas()
    expected = backtest_loop(repeated.toPandas())
    assert expected
    oracle.assert_same_rows(actual, type(actual)(expected, columns=actual.columns), rtol=1e-6)


def test_tuning_picks_the_penalty_with_the_least_error_on_left_out_years(spark, panel):
    penalties = ((0.3, 0.8), (3000.0, 0.0))
    keys = ["country", "crop"]
    errors, models = {}, {}
    for reg, l1 in penalties:
        fit = lambda rows: regression.fit_elastic_net(rows, "yield", "precipitation", "temperature", reg, l1)
        scored = [regression.predict_plane(panel.where(F.col("year") % 5 == k), fit(panel.where(F.col("year") % 5 != k)),
                                           "yield", "precipitation", "temperature").toPandas() for k in range(5)]
        errors[reg] = {key: np.mean(np.concatenate([s.loc[(s[keys] == key).all(axis=1), "squared_error"] for s in scored]))
                       for key in {tuple(r) for s in scored for r in s[keys].to_numpy()}}
        models[reg] = {(r["country"], r["crop"]): r for r in fit(panel).collect()}
    tuned = outlook.tuned_elastic_net(panel, penalties).collect()
    assert len(tuned) == len(models[0.3]) and len({r["regularisation"] for r in tuned}) == 2
    for row in tuned:
        key = (row["country"], row["crop"])
        least = min((errors[reg][key], reg) for reg, _ in penalties)
        assert row["regularisation"] == least[1] and row["cv_mse"] == pytest.approx(least[0], rel=1e-7)
        assert row["coefficient1"] == pytest.approx(models[least[1]][key]["coefficient1"], rel=1e-7)


def test_a_series_of_one_year_keeps_the_default_penalties(spark, panel):
    year = panel.agg(F.max("year")).first()[0]
    rows = outlook.tuned_elastic_net(panel.where(F.col("year") == year)).collect()
    assert rows and {(r["regularisation"], r["l1_share"], r["cv_mse"]) for r in rows} == {(0.3, 0.8, None)}


def test_unchanged_weather_leaves_production_unchanged(spark, panel):
    model = regression.yield_regression(panel)
    prices = spark.createDataFrame([], "country string, crop string, coefficient double, intercept double")
    rows = outlook.harvest_outlook(panel, model, prices, 0.0, 0.0).collect()
    assert rows and all(r["expected_production"] == r["production"] for r in rows if r["yield"])
    assert all(r["expected_price"] is None for r in rows)


def test_tuning_shuffles_each_row_once_however_many_models_it_meets(panel):
    assert "left_out" not in "".join(line for line in oracle.plan(outlook.tuned_elastic_net(panel)).splitlines() if "Exchange" in line)
