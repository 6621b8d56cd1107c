"""Per-series linear models: exact least squares, joint gradient descent, elastic net.

Each series (country, crop) gets its own model. Every fit starts with ONE
aggregation that reduces a series' observations to a handful of sums, which
Spark combines map-side; the fit itself is column arithmetic on one row per
series. Scoring joins the model back to the observations.

* ``solver='exact'``: least squares from centred sums (stable in one pass).
* Gradient descent follows full-batch descent from zero over ALL series at
  once: each series has its own weights, but the step divides by the row
  count N of the whole input and the stop test sums the weight changes of
  all series. The sums per series are computed in Spark; the recurrence
  runs vectorised over the series of each partition (NumPy in
  ``mapInPandas``), and only one number per step reaches the driver to find
  the stopping step.
* Elastic net: the penalised fit on standardised features, solved exactly by
  checking the KKT conditions of each sign pattern.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropscope.functions.numeric import exact_sum, pearson, ratio, spread_or_zero
from cropscope.operators.change import CHANGES_CTE
from cropscope.session import shared_dir

SERIES = ("country", "crop")


def _finite(col: Column) -> Column:
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(math.inf)), None).otherwise(col)


def by_series(rows: DataFrame) -> DataFrame:
    """The rows with each series in one task, in as many tasks as shuffles have partitions.

    The number is given because Spark otherwise merges partitions that look small, which they
    no longer are where each row is then used many times over.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *SERIES)


# Exact least squares ----------------------------------------------------

def fit_line(rows: DataFrame, y: str, x: str) -> DataFrame:
    """(country, crop, coefficient, intercept): least squares of y on x per series.

    A constant x (one row included) gives coefficient 0 and intercept mean(y).
    """
    sums = rows.groupBy(*SERIES).agg(F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
                                     spread_or_zero(F.regr_sxx(F.col(y), F.col(x)), F.col(x), F.col(y)).alias("sxx"),
                                     F.avg(x).alias("mx"), F.avg(y).alias("my"))
    coefficient = F.when(F.col("sxx") > 0, ratio(F.col("sxy"), F.col("sxx"))).otherwise(F.lit(0.0))
    fitted = sums.withColumn("coefficient", coefficient)
    intercept = F.col("my") - F.col("coefficient") * F.col("mx")
    return fitted.select(*SERIES, "coefficient", intercept.alias("intercept"))


def plane_sums(y: str, x1: str, x2: str) -> list[Column]:
    """The aggregates that ``solve_plane`` needs of a series' rows."""
    Y, X1, X2 = F.col(y), F.col(x1), F.col(x2)
    return [spread_or_zero(F.regr_sxx(Y, X1), X1, Y).alias("s11"), spread_or_zero(F.regr_sxx(Y, X2), X2, Y).alias("s22"),
            F.regr_sxy(X2, X1).alias("s12"),
            F.regr_sxy(Y, X1).alias("s1y"), F.regr_sxy(Y, X2).alias("s2y"),
            F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my")]


def fit_plane(rows: DataFrame, y: str, x1: str, x2: str, det_tol: float = 1e-12) -> DataFrame:
    """(country, crop, coefficient1, coefficient2, intercept): least squares of y on x1, x2 per series.

    A constant feature gets 0 and the other is fitted alone; when both vary
    but are collinear (det <= det_tol * s11 * s22) x1 is fitted alone.
    """
    return solve_plane(rows.groupBy(*SERIES).agg(*plane_sums(y, x1, x2)), *SERIES, det_tol=det_tol)


def solve_plane(s: DataFrame, *keep: str | Column, det_tol: float = 1e-12) -> DataFrame:
    """``keep`` and the plane's coefficients from centred sums (s11, s22, s12, s1y, s2y) and means (m1, m2, my)."""
    s11, s22, s12, s1y, s2y = (F.col(c) for c in ("s11", "s22", "s12", "s1y", "s2y"))
    det = s11 * s22 - s12 * s12
    both = (s11 > 0) & (s22 > 0) & (det > F.lit(det_tol) * s11 * s22)
    c1 = (F.when(both, ratio(s1y * s22 - s2y * s12, det))
          .when(s11 > 0, ratio(s1y, s11)).otherwise(F.lit(0.0)))
    c2 = (F.when(both, ratio(s2y * s11 - s1y * s12, det))
          .when(s11 > 0, F.lit(0.0)).when(s22 > 0, ratio(s2y, s22)).otherwise(F.lit(0.0)))
    fitted = s.withColumns({"coefficient1": c1, "coefficient2": c2})
    intercept = F.col("my") - F.col("coefficient1") * F.col("m1") - F.col("coefficient2") * F.col("m2")
    return fitted.select(*keep, "coefficient1", "coefficient2", intercept.alias("intercept"))


def plane_mse(variance: Column, n: Column) -> Column:
    """The mean squared error of a plane that ``solve_plane`` fitted, from the centred sums and the variance of y.

    What is left of the variance after an exact fit is rounding, and counts as 0.
    """
    c1, c2 = F.col("coefficient1"), F.col("coefficient2")
    explained = (2 * c1 * F.col("s1y") + 2 * c2 * F.col("s2y") - c1 * c1 * F.col("s11") - c2 * c2 * F.col("s22") - 2 * c1 * c2 * F.col("s12")) / n
    return F.when(variance - explained > F.lit(1e-14) * variance, variance - explained).otherwise(F.lit(0.0))


# Scoring ----------------------------------------------------------------

def predict_line(rows: DataFrame, model: DataFrame, y: str, x: str) -> DataFrame:
    """Rows with their series' prediction and squared error (inner join on the series)."""
    scored = rows.join(model, list(SERIES))
    prediction = F.col("coefficient") * F.col(x) + F.col("intercept")
    return scored.withColumn("prediction", prediction) \
        .withColumn("squared_error", F.pow(F.col(y) - F.col("prediction"), 2))


def predict_plane(rows: DataFrame, model: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    scored = rows.join(model, list(SERIES))
    prediction = F.col("coefficient1") * F.col(x1) + F.col("coefficient2") * F.col(x2) + F.col("intercept")
    return scored.withColumn("prediction", prediction) \
        .withColumn("squared_error", F.pow(F.col(y) - F.col("prediction"), 2))


def series_mse(scored: DataFrame) -> DataFrame:
    """(country, crop, n, mse) from scored rows."""
    return scored.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), F.avg("squared_error").alias("mse"))


def with_mse(model: DataFrame, rows: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """The plane model with its in-sample MSE; overflowing values become NULL."""
    mse = series_mse(predict_plane(rows, model, y, x1, x2)).select(*SERIES, "mse")
    out = model.join(mse, list(SERIES), "left")
    return out.select(*SERIES, *[_finite(F.col(c)).alias(c)
                                 for c in ("coefficient1", "coefficient2", "intercept", "mse")])


def mse_describe(mse: DataFrame) -> DataFrame:
    """count, mean, sample standard deviation, min and max of per-series MSE, as numbers."""
    return mse.agg(F.count("mse").alias("count"), F.avg("mse").alias("mean"),
                   F.stddev_samp("mse").alias("stddev"), F.min("mse").alias("min"), F.max("mse").alias("max"))


def mse_summary(model: DataFrame, cap: float = 1e11) -> DataFrame:
    """Two rows, scope 'all' and 'below_cap' (mse < cap): n, mean, min and max MSE."""
    below = F.when(F.col("mse") < F.lit(cap), F.col("mse"))
    stats = model.agg(
        F.count("mse").alias("n_all"), F.avg("mse").alias("avg_all"), F.min("mse").alias("min_all"),
        F.max("mse").alias("max_all"), F.count(below).alias("n_cap"), F.avg(below).alias("avg_cap"),
        F.min(below).alias("min_cap"), F.max(below).alias("max_cap"))
    return stats.select(F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("n_all").alias("n"), F.col("avg_all").alias("avg_mse"),
                 F.col("min_all").alias("min_mse"), F.col("max_all").alias("max_mse")),
        F.struct(F.lit("below_cap").alias("scope"), F.col("n_cap").alias("n"), F.col("avg_cap").alias("avg_mse"),
                 F.col("min_cap").alias("min_mse"), F.col("max_cap").alias("max_mse")))).alias("s")
    ).select("s.*")


# Gradient descent -------------------------------------------------------

def design_sums(rows: DataFrame, y: str, features: tuple[str, ...]) -> DataFrame:
    """Per series: n, A = sum f f' (row-major, f = features + constant 1) and b = sum f y.

    The joint descent amplifies rounding differences in these sums for
    series that run away, so they are summed exactly (see ``exact_sum``)
    and the result is the same however the rows are partitioned.
    """
    f = [F.col(c) for c in features] + [F.lit(1.0)]
    k = len(f)
    a = [exact_sum(f[i] * f[j]) for i in range(k) for j in range(k)]
    b = [exact_sum(f[i] * F.col(y)) for i in range(k)]
    return rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), F.array(*a).alias("a"), F.array(*b).alias("b"))


def _step_norms(k: int, n_total: float, step: float, iterations: int):
    def run(batches):
        import numpy as np
        import pandas as pd
        d2 = np.zeros(iterations)
        w2 = np.zeros(iterations)
        for pdf in batches:
            if pdf.empty:
                continue
            a = np.stack(pdf["a"].to_numpy()).reshape(-1, k, k)
            b = np.stack(pdf["b"].to_numpy())
            w = np.zeros_like(b)
            with np.errstate(all="ignore"):
                for t in range(1, iterations + 1):
                    grad = (np.matmul(a, w[:, :, None])[:, :, 0] - b) / n_total
                    new = w - (step / math.sqrt(t)) * grad
                    d2[t - 1] += np.sum((new - w) ** 2)
                    w2[t - 1] += np.sum(new ** 2)
                    w = new
        # Overflow counts as infinite; NaN would leave as NULL and drop out of the sum.
        d2, w2 = (np.nan_to_num(x, nan=np.inf, posinf=np.inf) for x in (d2, w2))
        yield pd.DataFrame({"step": np.arange(1, iterations + 1, dtype="int32"), "d2": d2, "w2": w2})
    return run


def _weights_at(k: int, n_total: float, step: float, stop: int):
    def run(batches):
        import numpy as np
        import pandas as pd
        for pdf in batches:
            if pdf.empty:
                continue
            a = np.stack(pdf["a"].to_numpy()).reshape(-1, k, k)
            b = np.stack(pdf["b"].to_numpy())
            w = np.zeros_like(b)
            with np.errstate(all="ignore"):
                for t in range(1, stop + 1):
                    w = w - (step / math.sqrt(t)) * ((np.matmul(a, w[:, :, None])[:, :, 0] - b) / n_total)
            out = pd.DataFrame({"country": pdf["country"], "crop": pdf["crop"]})
            for i in range(k):
                out[f"w{i}"] = w[:, i]
            yield out
    return run


def stopping_step(norms: list[tuple[int, float, float]], tol: float) -> int | None:
    """First step t >= 2 with sqrt(sum |dw|^2) < tol * max(sqrt(sum |w|^2), 1), or None."""
    for t, d2, w2 in norms:
        if t >= 2 and math.sqrt(d2) < tol * max(math.sqrt(w2), 1.0):
            return t
    return None


def gradient_descent(rows: DataFrame, y: str, features: tuple[str, ...], step: float,
                     iterations: int, tol: float = 0.001, first_horizon: int = 512) -> DataFrame:
    """Joint full-batch descent from zero: (country, crop, w0..wk) with wk the intercept.

    The per-series sums are checkpointed once (they feed several passes).
    The stopping step is searched over growing horizons (512 steps, then
    four times as many, up to ``iterations``), so a descent that settles
    early costs a few hundred steps, not all of them. Per-step norm sums are
    combined per partition and then per step: the driver receives one row
    per step of the horizon whatever the number of series.
    """
    k = len(features) + 1
    shared_dir(rows.sparkSession)
    sums = design_sums(rows, y, features).checkpoint()
    n_total = float(sums.agg(F.sum("n")).first()[0] or 0)
    if n_total == 0:
        schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("crop", T.StringType())]
                              + [T.StructField(f"w{i}", T.DoubleType()) for i in range(k)])
        return rows.sparkSession.createDataFrame([], schema)
    horizon = min(iterations, first_horizon)
    while True:
        norms = (sums.select("a", "b").mapInPandas(_step_norms(k, n_total, step, horizon),
                                                   "step int, d2 double, w2 double")
                 .groupBy("step").agg(F.sum("d2").alias("d2"), F.sum("w2").alias("w2")).orderBy("step").collect())
        stop = stopping_step([(r["step"], r["d2"], r["w2"]) for r in norms], tol)
        if stop is not None or horizon == iterations:
            break
        horizon = min(iterations, horizon * 4)
    stop = stop or iterations
    weight_schema = "country string, crop string, " + ", ".join(f"w{i} double" for i in range(k))
    return sums.select(*SERIES, "a", "b").mapInPandas(_weights_at(k, n_total, step, stop), weight_schema)


def price_regression_gd(changes_clean: DataFrame, step: float = 1.0, iterations: int = 100,
                        tol: float = 0.001) -> DataFrame:
    w = gradient_descent(changes_clean, "producer_price_change_rate", ("production_change_rate",),
                         step, iterations, tol)
    return w.select(*SERIES, _finite(F.col("w0")).alias("coefficient"), _finite(F.col("w1")).alias("intercept"))


def yield_regression_gd(panel: DataFrame, step: float = 0.01, iterations: int = 10000,
                        tol: float = 0.001) -> DataFrame:
    w = gradient_descent(panel, "yield", ("precipitation", "temperature"), step, iterations, tol)
    model = w.select(*SERIES, F.col("w0").alias("coefficient1"), F.col("w1").alias("coefficient2"),
                     F.col("w2").alias("intercept"))
    return with_mse(model, panel, "yield", "precipitation", "temperature")


# Elastic net ------------------------------------------------------------

def _soft(z: Column, g: Column) -> Column:
    return F.signum(z) * F.greatest(F.abs(z) - g, F.lit(0.0))


def fit_elastic_net(rows: DataFrame, y: str, x1: str, x2: str, reg: float = 0.3,
                    l1_ratio: float = 0.8) -> DataFrame:
    """(country, crop, coefficient1, coefficient2, intercept): penalised fit per series.

    On standardised features (population deviations) the coordinate
    equations are b_j = S(r_jy - r_12 b_k, L*l1) / (1 + L*(1 - l1)) with
    L = reg / sd(y). The objective is strictly convex, so exactly one sign
    pattern of (b1, b2) satisfies its KKT conditions; each pattern is a 2x2
    linear solve, checked in a fixed order.
    """
    return elastic_net(elastic_net_moments(rows, y, x1, x2), F.lit(reg), F.lit(l1_ratio))


def elastic_net_moments(rows: DataFrame, y: str, x1: str, x2: str, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """Means, deviations and correlations per key, all that ``elastic_net`` needs of the rows."""
    return rows.groupBy(*keys).agg(
        *(spread_or_zero(F.stddev_pop(name), F.col(name)).alias(alias) for name, alias in ((y, "sy"), (x1, "s1"), (x2, "s2"))),
        pearson(F.col(y), F.col(x1)).alias("r1"), pearson(F.col(y), F.col(x2)).alias("r2"),
        pearson(F.col(x1), F.col(x2)).alias("c"),
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"))


def elastic_net(s: DataFrame, reg: Column, l1_ratio: Column, keys: tuple[str, ...] = SERIES) -> DataFrame:
    """The penalised fit from moments; the penalties may differ by row."""
    sy, s1, s2 = F.col("sy"), F.col("s1"), F.col("s2")
    r1, r2 = F.coalesce(F.col("r1"), F.lit(0.0)), F.coalesce(F.col("r2"), F.lit(0.0))
    c = F.coalesce(F.col("c"), F.lit(0.0))
    lam = ratio(reg, sy)
    g = lam * l1_ratio
    h = F.lit(1.0) + lam * (F.lit(1.0) - l1_ratio)
    only1 = _soft(r1, g) / h
    only2 = _soft(r2, g) / h
    det = h * h - c * c
    # Both features vary: try (0, 0), (b1, 0), (0, b2), then the four sign patterns.
    cases = [((F.abs(r1) <= g) & (F.abs(r2) <= g), F.lit(0.0), F.lit(0.0)),
             ((F.abs(r1) > g) & (F.abs(r2 - c * only1) <= g), only1, F.lit(0.0)),
             ((F.abs(r2) > g) & (F.abs(r1 - c * only2) <= g), F.lit(0.0), only2)]
    for sign1 in (1.0, -1.0):
        for sign2 in (1.0, -1.0):
            z1 = r1 - g * F.lit(sign1)
            z2 = r2 - g * F.lit(sign2)
            b1 = (h * z1 - c * z2) / det
            b2 = (h * z2 - c * z1) / det
            cases.append(((F.signum(b1) == F.lit(sign1)) & (F.signum(b2) == F.lit(sign2)), b1, b2))
    b1_choice, b2_choice = None, None
    for condition, b1, b2 in cases:
        b1_choice = F.when(condition, b1) if b1_choice is None else b1_choice.when(condition, b1)
        b2_choice = F.when(condition, b2) if b2_choice is None else b2_choice.when(condition, b2)
    both_vary = (s1 > 0) & (s2 > 0)
    b1_final = (F.when(~(sy > 0), F.lit(0.0)).when(both_vary, b1_choice)
                .when(s1 > 0, only1).otherwise(F.lit(0.0)))
    b2_final = (F.when(~(sy > 0), F.lit(0.0)).when(both_vary, b2_choice)
                .when(s2 > 0, only2).otherwise(F.lit(0.0)))
    coefficient1 = F.coalesce(ratio(b1_final * sy, s1), F.lit(0.0))
    coefficient2 = F.coalesce(ratio(b2_final * sy, s2), F.lit(0.0))
    fitted = s.withColumns({"coefficient1": coefficient1, "coefficient2": coefficient2})
    intercept = F.col("my") - F.col("coefficient1") * F.col("m1") - F.col("coefficient2") * F.col("m2")
    return fitted.select(*keys, "coefficient1", "coefficient2", intercept.alias("intercept"))


# Named models -----------------------------------------------------------

PRICE_X, PRICE_Y = "production_change_rate", "producer_price_change_rate"


def price_regression(changes_clean: DataFrame) -> DataFrame:
    return fit_line(changes_clean, PRICE_Y, PRICE_X)


def yield_regression(panel: DataFrame) -> DataFrame:
    model = fit_plane(panel, "yield", "precipitation", "temperature")
    return with_mse(model, panel, "yield", "precipitation", "temperature")


def elastic_net_regression(panel: DataFrame, reg: float = 0.3, l1_ratio: float = 0.8) -> DataFrame:
    return fit_elastic_net(panel, "yield", "precipitation", "temperature", reg, l1_ratio)


def predict_yield(panel: DataFrame, model: DataFrame) -> DataFrame:
    scored = predict_plane(panel, model.select(*SERIES, "coefficient1", "coefficient2", "intercept"),
                           "yield", "precipitation", "temperature")
    return scored.select(*SERIES, "year", "yield", "prediction", "squared_error")


def predict_price_change(changes_clean: DataFrame, model: DataFrame) -> DataFrame:
    scored = predict_line(changes_clean, model, PRICE_Y, PRICE_X)
    return scored.select(*SERIES, "year", PRICE_Y, "prediction", "squared_error")


def series_model_summary(panel: DataFrame, price_model: DataFrame, price_mse: DataFrame,
                         yield_model: DataFrame) -> DataFrame:
    """Both models of every panel series side by side."""
    series = panel.select(*SERIES).distinct()
    price = price_model.select(*SERIES, F.col("coefficient").alias("price_coefficient"),
                               F.col("intercept").alias("price_intercept"))
    return (series.join(price, list(SERIES), "left")
            .join(price_mse.select(*SERIES, F.col("mse").alias("price_mse")), list(SERIES), "left")
            .join(yield_model, list(SERIES), "left")
            .select(*SERIES, "price_coefficient", "price_intercept", "price_mse",
                    "coefficient1", "coefficient2", "intercept", "mse"))


# Reference SQL (DuckDB) for tests.
MODELS_CTE = CHANGES_CTE + """,
price_sums AS (
  SELECT country, crop, regr_sxy(producer_price_change_rate, production_change_rate) AS sxy,
         regr_sxx(producer_price_change_rate, production_change_rate) AS sxx,
         avg(production_change_rate) AS mx, avg(producer_price_change_rate) AS my
  FROM changes_clean GROUP BY ALL),
price_model AS (
  SELECT country, crop, coefficient, my - coefficient * mx AS intercept FROM (
    SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0.0 END AS coefficient FROM price_sums)),
price_scored AS (
  SELECT c.country, c.crop, c.year, c.producer_price_change_rate,
         m.coefficient * c.production_change_rate + m.intercept AS prediction
  FROM changes_clean c JOIN price_model m USING (country, crop)),
price_mse AS (
  SELECT country, crop, count(*) AS n, avg(power(producer_price_change_rate - prediction, 2)) AS mse
  FROM price_scored GROUP BY ALL),
plane_sums AS (
  SELECT country, crop, regr_sxx(yield, precipitation) AS s11, regr_sxx(yield, temperature) AS s22,
         regr_sxy(temperature, precipitation) AS s12, regr_sxy(yield, precipitation) AS s1y,
         regr_sxy(yield, temperature) AS s2y, avg(precipitation) AS m1, avg(temperature) AS m2, avg(yield) AS my
  FROM panel GROUP BY ALL),
plane_fit AS (
  SELECT *,
    CASE WHEN s11 > 0 AND s22 > 0 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22
         THEN (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12)
         WHEN s11 > 0 THEN s1y / s11 ELSE 0.0 END AS coefficient1,
    CASE WHEN s11 > 0 AND s22 > 0 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22
         THEN (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12)
         WHEN s11 > 0 THEN 0.0 WHEN s22 > 0 THEN s2y / s22 ELSE 0.0 END AS coefficient2
  FROM plane_sums),
plane_model AS (
  SELECT country, crop, coefficient1, coefficient2, my - coefficient1 * m1 - coefficient2 * m2 AS intercept
  FROM plane_fit),
yield_scored AS (
  SELECT p.country, p.crop, p.year, p.yield,
         m.coefficient1 * p.precipitation + m.coefficient2 * p.temperature + m.intercept AS prediction
  FROM panel p JOIN plane_model m USING (country, crop)),
yield_mse AS (
  SELECT country, crop, count(*) AS n, avg(power(yield - prediction, 2)) AS mse FROM yield_scored GROUP BY ALL),
yield_model AS (
  SELECT m.*, e.mse FROM plane_model m LEFT JOIN yield_mse e USING (country, crop))"""

PRICE_REGRESSION_SQL = "WITH " + MODELS_CTE + " SELECT * FROM price_model"
YIELD_REGRESSION_SQL = "WITH " + MODELS_CTE + " SELECT * FROM yield_model"
PREDICT_PRICE_CHANGE_SQL = "WITH " + MODELS_CTE + """
SELECT *, power(producer_price_change_rate - prediction, 2) AS squared_error FROM price_scored"""
PREDICT_YIELD_SQL = "WITH " + MODELS_CTE + " SELECT *, power(yield - prediction, 2) AS squared_error FROM yield_scored"
PRICE_SERIES_MSE_SQL = "WITH " + MODELS_CTE + " SELECT * FROM price_mse"
YIELD_SERIES_MSE_SQL = "WITH " + MODELS_CTE + " SELECT * FROM yield_mse"
PRICE_MSE_DESCRIBE_SQL = "WITH " + MODELS_CTE + """
SELECT count(mse) AS count, avg(mse) AS mean, stddev_samp(mse) AS stddev, min(mse) AS min, max(mse) AS max
FROM price_mse"""
YIELD_MSE_SUMMARY_SQL = "WITH " + MODELS_CTE + """
SELECT 'all' AS scope, count(mse) AS n, avg(mse) AS avg_mse, min(mse) AS min_mse, max(mse) AS max_mse FROM yield_model
UNION ALL
SELECT 'below_cap', count(mse), avg(mse), min(mse), max(mse) FROM yield_model WHERE mse < 1e11"""
SERIES_MODEL_SUMMARY_SQL = "WITH " + MODELS_CTE + """
SELECT s.country, s.crop, p.coefficient AS price_coefficient, p.intercept AS price_intercept, e.mse AS price_mse,
       y.coefficient1, y.coefficient2, y.intercept, y.mse
FROM (SELECT DISTINCT country, crop FROM panel) s
LEFT JOIN price_model p USING (country, crop)
LEFT JOIN price_mse e USING (country, crop)
LEFT JOIN yield_model y USING (country, crop)"""


def block_sparse_features(tagged: DataFrame, label: str, features: tuple[str, ...], n_series: int) -> DataFrame:
    """One sparse design row per observation of a joint model over all series.

    Feature j of series g sits at index ``g + j * n_series``; the last
    feature is the constant 1, so every series has its own intercept.
    ``tagged`` carries ``series_id`` (see ``panel.attach_series_ids``).
    Returns (label, size, indices, values). The per-series fits above never
    need this matrix; it is the input format of sparse linear learners.
    """
    g = F.col("series_id")
    values = [F.col(c).cast("double") for c in features] + [F.lit(1.0)]
    indices = [(g + F.lit(j * n_series)).cast("int") for j in range(len(values))]
    return tagged.select(F.col(label).alias("label"), F.lit(len(values) * n_series).alias("size"),
                         F.array(*indices).alias("indices"), F.array(*values).alias("values"))
