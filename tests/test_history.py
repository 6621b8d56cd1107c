"""The history of yearly model fits against panels built for each release on its own."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from cropscope.operators import regression
from cropscope.plans.history import MIN_YEARS, add_releases, release_models
from cropscope.plans.study import Study
from cropscope.sources.raw import RawInputs


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return RawInputs.load(spark, os.path.join(data_root, "sf0.001"))


def landed_by(raw, year):
    end = dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)
    return dataclasses.replace(raw, crop_elements=raw.crop_elements.where(F.col("loaded_at") < F.lit(end)))


def test_each_release_equals_a_fit_of_its_own_panel(spark, raw):
    history = add_releases(spark, raw, tempfile.mkdtemp(prefix="history-")).toPandas()
    before = {}
    for release in (2003, 2004, int(history["release"].max())):
        panel = Study(spark, "", landed_by(raw, release)).panel
        rows = {key: sorted(zip(g["year"], g["yield"], g["precipitation"], g["temperature"]))
                for key, g in panel.toPandas().groupby(["country", "crop"]) if g["year"].nunique() >= MIN_YEARS}
        models = {(r["country"], r["crop"]): r for r in regression.yield_regression(panel).collect()}
        found = {(r.country, r.crop): r for r in history[history["release"] == release].itertuples()}
        assert set(found) == set(rows)
        for key, r in found.items():
            assert r.panel_rows == len(rows[key])
            assert [r.coefficient1, r.coefficient2, r.intercept, r.mse] == pytest.approx(list(models[key])[2:], rel=1e-7, abs=1e-7)
            if release == 2004:
                assert r.refitted == (rows[key] != before.get(key))
        before = rows


def test_releases_are_added_once_and_never_change(spark, raw):
    folder = tempfile.mkdtemp(prefix="history-")
    early = add_releases(spark, landed_by(raw, 2010), folder)
    files = early.inputFiles()
    assert early.agg(F.max("release")).first()[0] == 2010
    assert add_releases(spark, landed_by(raw, 2010), folder).inputFiles() == files
    grown = add_releases(spark, raw, folder)
    assert set(files) < set(grown.inputFiles())
    at_once = add_releases(spark, raw, tempfile.mkdtemp(prefix="history-"))
    key = ["release", "country", "crop"]
    a, b = (df.toPandas().sort_values(key).reset_index(drop=True) for df in (grown, at_once))
    assert a[[*key, "panel_rows", "refitted"]].equals(b[[*key, "panel_rows", "refitted"]])


def test_rows_meet_their_releases_within_one_task(spark):
    rows = spark.createDataFrame([], "country string, crop string, year int, yield double, precipitation double, "
                                     "temperature double, since int, until int")
    assert "hashpartitioning(release" not in oracle.plan(release_models(rows, [2001, 2002]))


def test_years_of_a_release_count_once(spark):
    """Two areas share a series: one row of 2000 is replaced, another joins later; 2001 to 2009 have one row each."""
    rows = [(2000, 1.0, 2010, 2012), (2000, 2.0, 2012, None), (2000, 3.0, 2011, None)] + [(y, float(y), 2011, None) for y in range(2001, 2010)]
    table = spark.createDataFrame(rows, "year int, yield double, since int, until int").selectExpr(
        "'c' AS country", "'k' AS crop", "*", "cast(year % 7 AS double) AS precipitation", "cast(year % 5 AS double) AS temperature")
    fitted = release_models(table, [2010, 2011, 2012, 2013]).orderBy("release").select("release", "panel_rows", "refitted").collect()
    assert [tuple(r) for r in fitted] == [(2011, 11, True), (2012, 11, True), (2013, 11, False)]
    assert release_models(table.where("year < 2009"), [2011, 2012]).count() == 0
