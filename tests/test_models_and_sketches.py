"""Queries without exact SQL: descent against a NumPy loop, sketches against their error bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

import oracle
from cropscope.operators import change, outlook, panel
from cropscope.plans import queries as q


@pytest.fixture(scope="module")
def data(data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    return data_dir, oracle.duck(data_dir)


def brute_descent(rows: pd.DataFrame, y: str, features: list[str], step: float, iterations: int,
                  tol: float = 0.001) -> pd.DataFrame:
    keys = sorted(rows.groupby(["country", "crop"]).groups)
    groups = dict(list(rows.groupby(["country", "crop"])))
    a, b = [], []
    for key in keys:
        g = groups[key]
        f = np.column_stack([g[c].to_numpy() for c in features] + [np.ones(len(g))])
        # exact sums of the products, as the library computes them
        a.append([[math.fsum(f[:, i] * f[:, j]) for j in range(f.shape[1])] for i in range(f.shape[1])])
        b.append([math.fsum(f[:, i] * g[y].to_numpy()) for i in range(f.shape[1])])
    a, b = np.array(a), np.array(b)
    w = np.zeros_like(b)
    for t in range(1, iterations + 1):
        new = w - (step / math.sqrt(t)) * ((np.matmul(a, w[:, :, None])[:, :, 0] - b) / len(rows))
        moved, size = math.sqrt(((new - w) ** 2).sum()), math.sqrt((new ** 2).sum())
        w = new
        if t >= 2 and moved < tol * max(size, 1.0):
            break
    out = pd.DataFrame({"country": [k[0] for k in keys], "crop": [k[1] for k in keys]})
    for i in range(w.shape[1]):
        out[f"w{i}"] = w[:, i]
    return out


def test_yield_descent_matches_numpy(spark, data):
    data_dir, con = data
    expected = brute_descent(con.execute(panel.PANEL_SQL).df(), "yield", ["precipitation", "temperature"],
                             0.01, 10000).rename(columns={"w0": "coefficient1", "w1": "coefficient2",
                                                          "w2": "intercept"})
    actual = q.yield_regression_gd(spark, data_dir).toPandas()
    assert actual["mse"].notna().all()
    oracle.assert_same_rows(actual.drop(columns=["mse"]), expected, rtol=1e-9)


def test_price_descent_matches_numpy(spark, data):
    data_dir, con = data
    expected = brute_descent(con.execute(change.DROP_ABNORMAL_PERIODS_SQL).df(), "producer_price_change_rate",
                             ["production_change_rate"], 1.0, 100).rename(
        columns={"w0": "coefficient", "w1": "intercept"})
    actual = q.price_regression_gd(spark, data_dir).toPandas()
    # A few series run away (step 1 against large rates) and amplify the rounding of
    # their smallest products at the 18th decimal place; the rest agree to about 1e-14.
    oracle.assert_same_rows(actual, expected, rtol=1e-5, atol=1e-12)


def _rank_bounds(values: np.ndarray, v: float, q_: float, slack: float) -> bool:
    n = len(values)
    return (v in set(values) and (values < v).sum() <= (q_ + slack) * n
            and (values <= v).sum() >= (q_ - slack) * n)


def test_yield_quantiles_within_rank_error(spark, data):
    data_dir, con = data
    rows = con.execute(panel.PANEL_SQL).df()
    out = q.approx_yield_quantiles(spark, data_dir).toPandas()
    assert set(out["crop"]) == set(rows["crop"])
    for r in out.itertuples():
        values = rows.loc[rows["crop"] == r.crop, "yield"].to_numpy()
        assert r.n == len(values)
        assert _rank_bounds(values, r.q50, 0.5, 0.01) and _rank_bounds(values, r.q90, 0.9, 0.01)


def test_price_change_quantiles_within_rank_error(spark, data):
    data_dir, con = data
    values = con.execute(change.DROP_ABNORMAL_PERIODS_SQL).df()["producer_price_change_rate"].to_numpy()
    out = q.approx_price_change_quantiles(spark, data_dir).toPandas()
    assert list(out["quantile"]) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in out.itertuples():
        assert _rank_bounds(values, r.value, r.quantile, 0.001)


def test_countries_per_crop_within_five_percent(spark, data):
    data_dir, con = data
    exact = con.execute("WITH " + panel.PANEL_CTE + " SELECT crop, count(DISTINCT country) AS n FROM panel "
                        "GROUP BY crop").df().set_index("crop")["n"]
    out = q.approx_countries_per_crop(spark, data_dir).toPandas().set_index("crop")["countries"]
    assert set(out.index) == set(exact.index)
    for crop, n in exact.items():
        assert abs(out[crop] - n) <= round(0.05 * n)


def test_elastic_net_agrees_with_spark_ml(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from cropscope.operators import regression

    # A made-up series: yield rising with rain and falling with heat, plus noise.
    rng = np.random.default_rng(7)
    p = rng.uniform(0, 300, 40)
    t = rng.uniform(-5, 30, 40) + 0.02 * p
    y = 50 + 3.0 * p - 20 * t + rng.normal(0, 400, 40)
    rows = spark.createDataFrame(
        [("A", "c", 2000 + i, 1.0, float(y[i]), 1.0, None, float(p[i]), float(t[i])) for i in range(40)],
        "country string, crop string, year int, area_harvested double, yield double, production double, "
        "producer_price double, precipitation double, temperature double")
    mine = regression.elastic_net_regression(rows).first()
    features = VectorAssembler(inputCols=["precipitation", "temperature"], outputCol="f").transform(rows)
    model = LinearRegression(featuresCol="f", labelCol="yield", regParam=0.3, elasticNetParam=0.8, maxIter=10000,
                             tol=1e-12, standardization=True).fit(features)
    # The closed form standardises with population deviations, Spark ML with sample ones.
    assert mine["coefficient1"] == pytest.approx(model.coefficients[0], rel=1e-3)
    assert mine["coefficient2"] == pytest.approx(model.coefficients[1], rel=1e-3)
    assert mine["intercept"] == pytest.approx(model.intercept, rel=1e-3)


def test_descent_does_not_depend_on_partitioning(spark, data):
    data_dir, _ = data
    from cropscope.operators import regression
    from cropscope.plans.study import Study
    changes = Study(spark, data_dir).changes_clean
    runs = [regression.price_regression_gd(changes.repartition(n)).toPandas().sort_values(["country", "crop"])
            .reset_index(drop=True) for n in (1, 5)]
    pd.testing.assert_frame_equal(runs[0], runs[1])


def test_joint_descent_matches_mllib_on_the_sparse_design(spark):
    import warnings

    from pyspark.mllib.linalg import SparseVector
    from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

    from cropscope.operators import panel as panel_ops
    from cropscope.operators import regression

    # Made-up change rates of three series: price rate about 2 x production rate + series offset.
    rng = np.random.default_rng(3)
    rows = []
    for g, (country, crop) in enumerate([("A", "x"), ("A", "y"), ("B", "x")]):
        for i in range(12):
            x = float(rng.normal(0, 1))
            rows.append((country, crop, 2000 + i, 1.0, x, 1.0, float(2 * x + g + rng.normal(0, 0.1))))
    changes = spark.createDataFrame(
        rows, "country string, crop string, year int, production double, production_change_rate double, "
              "producer_price double, producer_price_change_rate double")
    mine = {(r["country"], r["crop"]): (r["coefficient"], r["intercept"])
            for r in regression.price_regression_gd(changes, step=1.0, iterations=100).collect()}

    ids = panel_ops.series_ids(changes)
    design = regression.block_sparse_features(panel_ops.attach_series_ids(changes, ids), "producer_price_change_rate",
                                              ("production_change_rate",), 3)
    points = design.rdd.map(lambda r: LabeledPoint(r["label"], SparseVector(r["size"], r["indices"], r["values"])))
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", FutureWarning)
        weights = LinearRegressionWithSGD.train(points, iterations=100, step=1.0, intercept=False).weights.toArray()
    for r in ids.collect():
        g = r["series_id"]
        assert mine[(r["country"], r["crop"])] == pytest.approx((weights[g], weights[g + 3]), rel=1e-12, abs=1e-14)


def test_backtest_shuffles_rows_by_series_alone(spark):
    rows = spark.createDataFrame([], "country string, crop string, year int, yield double, precipitation double, temperature double")
    shuffles = [line for line in oracle.plan(outlook.backtest_rows(rows)).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("year" in line for line in shuffles)
