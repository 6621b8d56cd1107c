"""Releases that switch as a whole, alerts across stops, and the pooled weather model against a dense solution."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import oracle
from cropscope import schemas
from cropscope.operators import pooled
from cropscope.plans.releases import Releases, panel_changes
from cropscope.plans.store import TableStore
from cropscope.streaming import alerts

PANEL = "country string, crop string, year int, yield double, production double, producer_price double"


def test_a_reader_keeps_its_release_while_the_next_is_written(spark):
    root = tempfile.mkdtemp(prefix="releases-")
    store, log = TableStore(spark, root, "release_test"), Releases(spark, f"{root}/log")
    assert store.write("a", spark.range(3)) == 3 and store.write("b", spark.range(30)) == 30
    log.publish(store, ("a", "b"))
    store.write("a", spark.range(4))  # A run stopped here would have replaced one table of two.
    held = log.current()
    assert (held.read("a").count(), held.read("b").count()) == (3, 30)
    assert store.write("b", spark.range(0)) == 0
    new = log.publish(store, ("a", "b"))
    assert (new.read("a").count(), new.read("b").count()) == (4, 0)
    assert (held.read("a").count(), log.release(0).read("b").count()) == (3, 30)


def test_panel_changes_compare_rows_as_multisets(spark):
    same, twice = ("A", "Rye", 2000, 1.0, 2.0, None), ("A", "Rye", 2001, 1.0, 2.0, 3.0)
    old = spark.createDataFrame([same, twice, ("A", "Oats", 2000, 5.0, 5.0, 5.0)], PANEL)
    new = spark.createDataFrame([same, twice, twice, ("a", "Oats", 2000, 5.0, 5.0, 5.0)], PANEL)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in panel_changes(old, new).collect()}
    assert found == {("A", "Rye", 2001, "revised"): (1.0, 1.0, 2.0, 2.0),
                     ("A", "Oats", 2000, "removed"): (5.0, None, 5.0, None),
                     ("a", "Oats", 2000, "added"): (None, 5.0, None, 5.0)}
    assert panel_changes(old, old).isEmpty()


@pytest.mark.parametrize("landings", [1, 3])
def test_alerts_do_not_depend_on_batches_or_stops(spark, data_root, landings):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{data_dir}/crop_elements.parquet")
    base = tempfile.mkdtemp(prefix="alerts-")
    edges = [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (1900, 1985, 2000)[:landings]] + [dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)]
    for start, end in zip(edges, edges[1:]):
        rows.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))).write.mode("append").parquet(f"{base}/landing")
        alerts.start_yield_alerts(spark, f"{base}/landing", f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    expected = oracle.duck(data_dir).execute(alerts.YIELD_ALERTS_SQL).df()
    assert len(expected) > 0
    oracle.assert_same_rows(alerts.raised_alerts(spark, f"{base}/alerts").toPandas(), expected)


def test_a_revision_or_copy_raises_no_second_alert_and_unusable_years_none(spark):
    def row(year, day, value, item=1):
        moment = dt.datetime(2000, 1, day, tzinfo=dt.timezone.utc)
        return (7, "Area", item, "Crop", schemas.YIELD, "Yield", year, year, "hg/ha", value, None, moment)
    # Made-up yields: crop 1 falls in 1995, crop 2 has an empty value among the years before.
    steady = [row(y, 1, "100") for y in range(1990, 1995)] + [row(y, 1, "100" if y != 1992 else "", 2) for y in range(1990, 1995)]
    falls = [row(1995, 2, "74"), row(1995, 2, "74"), row(1995, 2, "1", 2), row(1995, 3, "75"), row(1990, 4, "900")]
    base = tempfile.mkdtemp(prefix="alerts-")
    for landed in (steady, falls, falls[:2]):
        spark.createDataFrame(landed, schemas.CROP_ELEMENTS).write.mode("append").parquet(f"{base}/landing")
        alerts.start_yield_alerts(spark, f"{base}/landing", f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    assert [(r["item_code"], r["year"], r["yield"], r["average"]) for r in alerts.raised_alerts(spark, f"{base}/alerts").collect()] \
        == [(1, 1995, 74.0, 100.0)]


def dense_effects(rows):
    """Least squares with a written-out column for every country and year."""
    dummies = np.array([[float(r[0] == c) for c in sorted({r[0] for r in rows})] + [float(r[2] == y) for y in sorted({r[2] for r in rows})]
                        for r in rows])
    values = np.array([r[3:] for r in rows])
    rest = values - dummies @ np.linalg.lstsq(dummies, values, rcond=None)[0]
    fit = np.linalg.lstsq(rest[:, 1:], rest[:, 0], rcond=None)[0]
    return *fit, 1 - np.sum((rest[:, 0] - rest[:, 1:] @ fit) ** 2) / np.sum(rest[:, 0] ** 2)


def test_weather_effects_equal_a_dense_solution(spark):
    random = np.random.default_rng(5)
    rows = [(f"C{c}", "Rye", 1990 + y, *map(float, random.normal([5000 + 900 * c + 70 * y, 80 * c, 10 + y / 9], [300, 30, 2])))
            for c in range(9) for y in range(14) if random.random() < 0.6]
    rows += rows[:20] + [("D", "Rye", 2050, 1.0, 2.0, 3.0)]  # repeats, and a country and year of their own
    alone = [("C1", "Hops", 1990 + y, 10.0 * y, 3.0 + y * y, 5.0 + y % 3) for y in range(9)]
    steady = [(c, "Oats", y, float(c == "A") * y % 7, float(y % 5 * (c == "A")), 4.0) for c in "AB" for y in range(2000, 2012)]
    schema = "country string, crop string, year int, yield double, precipitation double, temperature double"
    found = {r["crop"]: tuple(r)[1:] for r in pooled.weather_effects(spark.createDataFrame(rows + alone + steady, schema)).collect()}
    assert found["Rye"][0] == len(rows) and found["Rye"][1:] == pytest.approx(dense_effects(rows), rel=1e-8)
    assert found["Hops"] == (9, None, None, None)  # one country: its years explain everything
    assert found["Oats"][1] is not None and found["Oats"][2] is None
    # Adding an amount to all yields of a country or a year changes nothing.
    moved = [(c, p, y, v + 1000 * (c == "C3") + 500 * (y == 1995), a, b) for c, p, y, v, a, b in rows]
    assert tuple(pooled.weather_effects(spark.createDataFrame(moved, schema)).first())[2:] == pytest.approx(found["Rye"][1:], rel=1e-8)
    assert pooled.weather_effects(spark.createDataFrame([], schema)).isEmpty()


def test_series_of_an_area_are_judged_in_one_call():
    class State:
        exists = False

        def update(self, value):
            self.known = value

    years = list(range(2000, 2006))
    landings = pd.DataFrame({"landed": years * 2, "item_code": [15] * 6 + [27] * 6, "year": years * 2,
                             "yield": [10.0] * 5 + [2.0] + [10.0] * 5 + [9.0]})
    state = State()
    found = pd.concat(alerts._judge(0.75, 5)((1,), iter([landings]), state))
    assert found.values.tolist() == [[1, 15, 2005, 2005, 2.0, 10.0]]
    assert len(state.known[0]) == 12
