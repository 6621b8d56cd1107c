"""What the fitted models say about harvests to come, and how far to trust them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropscope.functions.numeric import ratio
from cropscope.operators.regression import SERIES, by_series, elastic_net, elastic_net_moments, solve_plane

MIN_YEARS = 10
YEAR_FOLDS = 5
MEASURES = ("yield", "precipitation", "temperature")
PENALTIES = tuple((reg, l1) for reg in (0.3, 30.0, 300.0, 3000.0, 30000.0) for l1 in (0.0, 0.8))


def _at_least_minus_one(rate: Column) -> Column:
    return F.when(rate < -1, F.lit(-1.0)).otherwise(rate)


def harvest_outlook(panel: DataFrame, yield_model: DataFrame, price_model: DataFrame,
                    precipitation_change: float = -0.1, temperature_change: float = 1.0) -> DataFrame:
    """Each series' latest harvest and price, and what both become under changed weather.

    ``precipitation_change`` is relative, ``temperature_change`` in degrees. The yield
    model gives the change in yield and so in production at an unchanged area; the
    price model turns that into a price change. A missing model gives NULL.
    """
    means = ("yield", "production", "producer_price", "precipitation")
    latest = (panel.groupBy(*SERIES, "year").agg(*[F.avg(c).alias(c) for c in means])
              .groupBy(*SERIES).agg(F.max(F.struct("year", *means)).alias("latest")).select(*SERIES, "latest.*"))
    weather = yield_model.select(*SERIES, "coefficient1", "coefficient2")
    price = price_model.select(*SERIES, "coefficient", "intercept")
    yield_change = F.col("coefficient1") * precipitation_change * F.col("precipitation") \
        + F.col("coefficient2") * temperature_change
    return (latest.join(weather, list(SERIES), "left").join(price, list(SERIES), "left")
            .withColumn("yield_change", yield_change)
            .withColumn("production_change_rate", _at_least_minus_one(ratio(F.col("yield_change"), F.col("yield"))))
            .withColumn("price_change_rate", _at_least_minus_one(
                F.col("coefficient") * F.col("production_change_rate") + F.col("intercept")))
            .select(*SERIES, "year", "yield", "production", "producer_price", "yield_change", "production_change_rate",
                    (F.col("production") * (1 + F.col("production_change_rate"))).alias("expected_production"),
                    "price_change_rate",
                    (F.col("producer_price") * (1 + F.col("price_change_rate"))).alias("expected_price")))


def earlier_year_models(panel: DataFrame) -> DataFrame:
    """For each series and year: the weather-yield plane and the mean yield of the years before it.

    Nothing is shuffled if ``panel`` is partitioned by series. Rows are first reduced to sums per year, so a window holds one row per year
    however often rows repeat. Values count from those of the series' first year,
    which keeps the running sums precise.
    """
    y, x1, x2 = F.col("yield"), F.col("precipitation"), F.col("temperature")
    values = {"y": y, "1": x1, "2": x2}
    pairs = ("11", "22", "12", "1y", "2y")
    yearly = panel.groupBy(*SERIES, "year").agg(
        F.count("*").alias("n"), *[F.avg(v).alias(f"mean{k}") for k, v in values.items()],
        *[F.regr_sxy(values[b], values[a]).alias(f"c{a}{b}") for a, b in pairs],
        *[f(values[k]).alias(f"{name}{k}") for k in "12" for name, f in (("low", F.min), ("high", F.max))])
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    before = by_year.rowsBetween(Window.unboundedPreceding, -1)
    shifted = yearly.withColumns({f"first{k}": F.first(f"mean{k}").over(by_year) for k in values}) \
        .withColumns({f"d{k}": F.col(f"mean{k}") - F.col(f"first{k}") for k in values})
    n = F.col("n")
    sums = shifted.select(
        *SERIES, "year", *[f"first{k}" for k in values], F.count("*").over(before).alias("years"), F.sum("n").over(before).alias("rows"),
        *[F.sum(n * F.col(f"d{k}")).over(before).alias(f"t{k}") for k in values],
        *[F.sum(F.col(f"c{a}{b}") + n * F.col(f"d{a}") * F.col(f"d{b}")).over(before).alias(f"q{a}{b}") for a, b in pairs],
        *[(F.min(f"low{k}").over(before) < F.max(f"high{k}").over(before)).alias(f"varies{k}") for k in "12"])
    centred = {f"s{a}{b}": F.col(f"q{a}{b}") - F.col(f"t{a}") * F.col(f"t{b}") / F.col("rows") for a, b in pairs}
    for k in "12":
        centred[f"s{k}{k}"] = F.when(F.col(f"varies{k}"), centred[f"s{k}{k}"]).otherwise(F.lit(0.0))
    means = {f"m{k}": F.col(f"first{k}") + F.col(f"t{k}") / F.col("rows") for k in values}
    return solve_plane(sums.where("rows > 0").withColumns(centred | means), *SERIES, "year", "years", F.col("my").alias("baseline"))


def with_models(rows: DataFrame, models: DataFrame, by: str, value: Column) -> DataFrame:
    """Each row with every model of its series whose column ``by`` equals ``value``; rows without one are dropped.

    A series' few models are gathered in one row. The join then needs the series alone as its
    key, and inputs that are partitioned by series are not shuffled again.
    """
    fitted = [c for c in models.columns if c not in SERIES]
    gathered = models.groupBy(*SERIES).agg(F.collect_list(F.struct(*fitted)).alias("_models"))
    own = F.filter("_models", lambda m: m[by] == value)
    return rows.join(gathered, list(SERIES)).withColumn("_own", own) \
        .select(*rows.columns, F.explode("_own").alias("_model")) \
        .select(*rows.columns, *[F.col(f"_model.{c}") for c in fitted if c not in rows.columns])


def backtest_rows(panel: DataFrame, min_years: int = MIN_YEARS) -> DataFrame:
    """Panel rows with at least ``min_years`` earlier years, predicted from those years alone."""
    rows = by_series(panel.select(*SERIES, "year", *MEASURES))
    models = earlier_year_models(rows).where(F.col("years") >= min_years)
    prediction = F.col("coefficient1") * F.col("precipitation") + F.col("coefficient2") * F.col("temperature") + F.col("intercept")
    return with_models(rows, models.drop("years"), "year", F.col("year")) \
        .select(*SERIES, "year", "yield", prediction.alias("prediction"), "baseline")


def backtest_summary(scored: DataFrame) -> DataFrame:
    """Per crop: mean squared error of the model and of the plain average."""
    return scored.groupBy("crop").agg(F.count("*").alias("scored_rows"),
                                      F.avg(F.pow(F.col("yield") - F.col("prediction"), 2)).alias("model_mse"),
                                      F.avg(F.pow(F.col("yield") - F.col("baseline"), 2)).alias("baseline_mse"))


def tuned_elastic_net(panel: DataFrame, penalties: tuple[tuple[float, float], ...] = PENALTIES,
                      folds: int = YEAR_FOLDS) -> DataFrame:
    """Each series' elastic net with the penalties that predict left-out years best.

    Years fall into ``folds`` groups by remainder. Errors within a relative 1e-9 tie;
    the lowest regularisation, then the lowest L1 share wins. A series that cannot be
    scored keeps the defaults 0.3 and 0.8, with a NULL error.
    """
    fold = F.pmod("year", F.lit(folds))
    rows = by_series(panel.select(*SERIES, "year", *MEASURES))
    trained_in = F.array_except(F.array(*[F.lit(k) for k in range(-1, folds)]), F.array(fold))  # -1: all years
    moments = elastic_net_moments(rows.withColumn("left_out", F.explode(trained_in)),
                                  "yield", "precipitation", "temperature", (*SERIES, "left_out"))
    choices = F.array(*[F.struct(F.lit(reg).alias("regularisation"), F.lit(l1).alias("l1_share")) for reg, l1 in penalties])
    models = elastic_net(moments.select("*", F.inline(choices)), F.col("regularisation"), F.col("l1_share"),
                         (*SERIES, "left_out", "regularisation", "l1_share"))
    prediction = F.col("coefficient1") * F.col("precipitation") + F.col("coefficient2") * F.col("temperature") + F.col("intercept")
    errors = (with_models(rows, models, "left_out", fold)
              .groupBy(*SERIES, "regularisation", "l1_share").agg(F.avg(F.pow(F.col("yield") - prediction, 2)).alias("cv_mse")))
    tried = errors.groupBy(*SERIES).agg(F.min("cv_mse").alias("least"),
                                        F.collect_list(F.struct("regularisation", "l1_share", "cv_mse")).alias("tried"))
    best = tried.select(*SERIES, F.array_min(F.filter("tried", lambda t: t.cv_mse <= F.col("least") * (1 + 1e-9))).alias("best"))
    final = models.where("left_out = -1").join(best, list(SERIES), "left")
    chosen = (F.col("regularisation") == F.coalesce("best.regularisation", F.lit(0.3))) \
        & (F.col("l1_share") == F.coalesce("best.l1_share", F.lit(0.8)))
    return final.where(chosen).select(*SERIES, "regularisation", "l1_share", F.col("best.cv_mse").alias("cv_mse"),
                                      "coefficient1", "coefficient2", "intercept")
