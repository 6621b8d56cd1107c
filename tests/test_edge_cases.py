"""Small hand-built inputs for the semantics that are easy to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import oracle
from cropscope import schemas
from cropscope.functions.numeric import parse_double
from cropscope.operators import change, clean, climate, panel, rank, regression, stats
from cropscope.plans import views
from cropscope.sources import sinks

PANEL_SCHEMA = ("country string, crop string, year int, area_harvested double, yield double, production double, "
                "producer_price double, precipitation double, temperature double")
CHANGE_SCHEMA = ("country string, crop string, year int, production double, production_change_rate double, "
                 "producer_price double, producer_price_change_rate double")


def ts(year, month=1):
    return dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)


def element(area_code, item_code, code, year, value, loaded, area="Northland", item="Beans, dry"):
    return (area_code, area, item_code, item, code, "x", year, year, "u", value, "", loaded)


def elements_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CROP_ELEMENTS)


# Cleaning -------------------------------------------------------------------

def test_clean_production_latest_row_wins_and_incomplete_keys_drop(spark):
    rows = [
        # reverse element order, one revision (later loaded_at) of the yield
        element(1, 10, 5510, 2000, "300.000000", ts(2001)),
        element(1, 10, 5419, 2000, "15000.000000", ts(2001)),
        element(1, 10, 5419, 2000, " 16000.000000", ts(2003)),
        element(1, 10, 5312, 2000, "200.000000", ts(2001)),
        element(1, 10, 5312, 2000, "200.000000", ts(2001)),  # exact repeat
        # key lacking 5419
        element(1, 10, 5510, 2001, "1", ts(2002)),
        element(1, 10, 5312, 2001, "1", ts(2002)),
        # latest value unusable although an older one was fine
        element(2, 11, 5510, 2000, "5", ts(2001), area="Val d'Kora (East)", item="Pepper (piper spp.)"),
        element(2, 11, 5419, 2000, "5", ts(2001)),
        element(2, 11, 5312, 2000, "5", ts(2001)),
        element(2, 11, 5312, 2000, "", ts(2002)),
        # other element only
        element(3, 12, 5525, 2000, "9", ts(2001)),
    ]
    out = clean.clean_production(elements_df(spark, rows)).collect()
    assert [tuple(r) for r in out] == [(1, "Northland", 10, "Beans dry", 2000, 200.0, 16000.0, 300.0)]

    counts = {r["reason"]: r["rows"] for r in clean.reason_counts(
        clean.classify_production_rows(elements_df(spark, rows))).collect()}
    assert counts == {"kept": 3, "repeat": 1, "superseded": 2, "incomplete": 4, "bad_value": 1,
                      "other_element": 1}
    assert sum(counts.values()) == len(rows)
    expanded = clean.expand_reasons(clean.classify_production_rows(elements_df(spark, rows)))
    assert expanded.count() == len(rows)


def test_clean_prices_unit_filter_and_names(spark):
    lcu_prices = (5.0,) + (None,) * 26 + (7.0,)  # priced in 1991 and 2018 only
    current = [(1, '"Côte d\'Or, East"', 10, "Beans, dry", 5532, "e", "LCU", *lcu_prices),
               (1, "Northland", 10, "Beans, dry", 5530, "e", "USD", *([1.0] * 28))]
    price_current = spark.createDataFrame(current, schemas.PRICE_CURRENT)
    price_archive = spark.createDataFrame(
        [(1, "Northland", 10, "Beans, dry", 5532, "e", 1966, 1966, "LCU", 3.0, ""),
         (1, "Northland", 10, "Beans, dry", 5532, "e", 1967, 1967, "LCU", None, "")], schemas.PRICE_ARCHIVE)
    prices = clean.clean_prices(price_current, price_archive)
    rows = sorted(tuple(r) for r in prices.collect())
    assert rows == [(1, "Côte d'Or East", 10, "Beans dry", 1991, 5.0),
                    (1, "Côte d'Or East", 10, "Beans dry", 2018, 7.0),
                    (1, "Northland", 10, "Beans dry", 1966, 3.0)]
    wide = {r["country"]: r for r in clean.prices_dense_wide(prices).collect()}
    north = wide["Northland"]
    grid = [north[f"y{y}"] for y in schemas.PRICE_GRID_YEARS]
    assert len(grid) == 53 and grid[0] == 3.0 and grid.count(-1.0) == 52


def test_unit_consistency_factor_per_area_year(spark):
    def row(area_code, item_code, unit, prices_1991_1992):
        return (area_code, "Northland", item_code, "Beans", 5530, "e", unit, *prices_1991_1992, *([None] * 26))

    current = [
        # area 1, 1991: both crops at factor 1000; 1992: crop 11 is off (a bad cell)
        row(1, 10, "LCU", (1000.0, 2000.0)), row(1, 10, "SLC", (1.0, 2.0)),
        row(1, 11, "LCU", (5000.0, 3.0)), row(1, 11, "SLC", (5.0, 3.0)),
        # a repeated SLC row with a smaller value: the largest cell counts
        row(1, 11, "SLC", (4.0, None)),
        # area 2: a zero SLC price gives no ratio; a USD row is ignored
        row(2, 10, "LCU", (8.0, 8.0)), row(2, 10, "SLC", (0.0, 4.0)), row(2, 10, "USD", (1.0, 1.0)),
        # area 3: LCU only, so no pair
        row(3, 10, "LCU", (1.0, 1.0)),
    ]
    result = clean.unit_consistency(spark.createDataFrame(current, schemas.PRICE_CURRENT))
    rows = sorted(tuple(r) for r in result.collect())
    assert rows == [(1, 1991, 2, 1000.0, 1000.0, True), (1, 1992, 2, 1.0, 1000.0, False),
                    (2, 1992, 1, 2.0, 2.0, True)]


def test_climate_files_headers_and_bad_lines(spark):
    lines = spark.createDataFrame([
        ("climate/precipitation/NOL.csv", 1, "year,data"),
        ("climate/precipitation/NOL.csv", 2, "1901,36.97\r"),
        ("climate/precipitation/NOL.csv", 3, "1902,NA"),
        ("climate/precipitation/NOL.csv", 4, " 1903,12.5 "),
        ("climate/precipitation/NOL.csv", 5, ""),
        ("climate/precipitation/EMP.csv", 1, "year,data"),
    ], schemas.CLIMATE_LINES)
    cleaned = sorted(tuple(r) for r in climate.clean_climate(lines).collect())
    assert cleaned == [("precipitation", "NOL", 1901, 36.97), ("precipitation", "NOL", 1903, 12.5)]
    assert climate.climate_quarantine(lines).count() == 2
    from cropscope.operators.profile import profile_climate
    (p,) = profile_climate(lines).collect()
    assert (p["files"], p["keys_with_data"], p["raw_lines"], p["clean_rows"]) == (2, 1, 6, 2)


def test_climate_anomalies_per_area_and_measure(spark):
    lines = spark.createDataFrame([
        ("climate/temperature/NOL.csv", 1, "year,data"),
        ("climate/temperature/NOL.csv", 2, "1901,10.0"),
        ("climate/temperature/NOL.csv", 3, "1902,14.0"),
        ("climate/temperature/NOL.csv", 4, "1903,NA"),
        # the same code under the other measure is a separate record
        ("climate/precipitation/NOL.csv", 1, "year,data"),
        ("climate/precipitation/NOL.csv", 2, "1901,50.0"),
        # one value: no deviation; equal values: zero deviation, no z-score
        ("climate/temperature/ONE.csv", 1, "year,data"),
        ("climate/temperature/ONE.csv", 2, "1901,3.0"),
        ("climate/temperature/EQL.csv", 1, "year,data"),
        ("climate/temperature/EQL.csv", 2, "1901,2.0"),
        ("climate/temperature/EQL.csv", 3, "1902,2.0"),
    ], schemas.CLIMATE_LINES)
    rows = {(r["measure"], r["iso3"], r["year"]): r for r in
            climate.climate_anomalies(climate.clean_climate(lines)).collect()}
    assert len(rows) == 6
    hot = rows[("temperature", "NOL", 1902)]
    assert (hot["n_values"], hot["area_mean"], hot["anomaly"]) == (2, 12.0, 2.0)
    assert math.isclose(hot["area_stddev"], math.sqrt(8.0)) and math.isclose(hot["z_score"], 2.0 / math.sqrt(8.0))
    assert rows[("precipitation", "NOL", 1901)]["area_mean"] == 50.0
    assert rows[("temperature", "ONE", 1901)]["area_stddev"] is None
    assert rows[("temperature", "ONE", 1901)]["z_score"] is None
    assert rows[("temperature", "EQL", 1902)]["area_stddev"] == 0.0
    assert rows[("temperature", "EQL", 1902)]["z_score"] is None


# Panel and changes -----------------------------------------------------------

def test_panel_joins_keep_unpriced_and_drop_unmatched(spark):
    production = spark.createDataFrame([
        (1, "Northland", 10, "Beans", 2000, 1.0, 2.0, 3.0),   # no price: stays
        (2, "Southland", 10, "Beans", 2000, 1.0, 2.0, 3.0),   # no lookup entry: goes
        (1, "Northland", 10, "Beans", 2001, 1.0, 2.0, 3.0),   # no temperature: goes
    ], schemas.PRODUCTION_TABLE)
    prices = spark.createDataFrame([], schemas.PRICES_TABLE)
    area_codes = spark.createDataFrame([("Northland", None, "NOL", 1)], schemas.AREA_CODES)
    clim = spark.createDataFrame([("precipitation", "NOL", 2000, 5.0), ("temperature", "NOL", 2000, 1.0),
                                  ("precipitation", "NOL", 2001, 5.0)], schemas.CLIMATE_TABLE)
    out = panel.build_panel(production, prices, area_codes, clim).collect()
    assert [tuple(r) for r in out] == [("Northland", "Beans", 2000, 1.0, 2.0, 3.0, None, 5.0, 1.0)]


def _panel(spark, rows):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_yoy_gap_and_zero_base(spark):
    rows = [("A", "c", 2000, 1.0, 1.0, 2.0, 10.0, 1.0, 1.0), ("A", "c", 2001, 1.0, 1.0, 2.0, 15.0, 1.0, 1.0),
            ("A", "c", 2003, 1.0, 1.0, 2.0, 30.0, 1.0, 1.0),
            ("B", "c", 2000, 1.0, 1.0, 0.0, 10.0, 1.0, 1.0), ("B", "c", 2001, 1.0, 1.0, 5.0, 10.0, 1.0, 1.0),
            ("B", "c", 2002, 1.0, 1.0, 5.0, float("nan"), 1.0, 1.0)]
    changes = change.yoy_change(_panel(spark, rows))
    out = sorted(tuple(r) for r in changes.collect())
    assert out == [("A", "c", 2001, 2.0, 0.0, 15.0, 0.5), ("B", "c", 2001, 5.0, None, 10.0, 0.0)]
    normal = change.normal_periods(change.abnormal_period_counts(change.flag_extreme_changes(changes)))
    cleaned = change.drop_abnormal_periods(changes, normal).collect()
    assert [(r["country"], r["year"]) for r in cleaned] == [("A", 2001)]


def _changes(spark, rates, country="A", year=2000):
    return spark.createDataFrame([(country, f"c{i}", year, 1.0, 0.1, 1.0, r) for i, r in enumerate(rates)],
                                 CHANGE_SCHEMA)


def test_flags_are_strict_and_shares_judged_separately(spark):
    flags = change.flag_extreme_changes(_changes(spark, [-0.8, 1.0, -0.81, 1.01])).collect()
    assert [(r["is_low"], r["is_high"]) for r in flags] == [(False, False), (False, False), (True, False),
                                                             (False, True)]
    nine_high = _changes(spark, [2.0] * 9 + [0.0], "A")
    eight_high = _changes(spark, [2.0] * 8 + [0.0, 0.0], "B")
    split = _changes(spark, [2.0] * 5 + [-0.9] * 5, "C")
    counts = change.abnormal_period_counts(change.flag_extreme_changes(
        nine_high.unionByName(eight_high).unionByName(split)))
    assert sorted(r["country"] for r in change.normal_periods(counts).collect()) == ["B", "C"]


def test_histogram_bins_and_empty_share(spark):
    hist = change.hist_price_change(_changes(spark, [0.25, -0.25, -0.04, 1.04]).select(*change.CLEAN_CHANGE_COLUMNS))
    assert sorted((r["bin"], r["n"]) for r in hist.collect()) == [(-0.3, 1), (0.0, 1), (0.3, 1)]
    assert all(math.copysign(1, r["bin"]) > 0 for r in hist.collect() if r["bin"] == 0)
    (share,) = change.price_drop_share(_changes(spark, [0.1, 0.2])).collect()
    assert tuple(share) == (0, 0, None)


def test_correlations_of_constant_and_single_row_series(spark):
    rows = [("A", "flat", y, 1.0, 5.0, 3.0, 2.0, 1.0 + y, 1.0) for y in range(2000, 2004)]
    rows += [("A", "single", 2000, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    rows += [("A", "line", y, 1.0, float(y), float(y), 2.0 * y, 1.0 + y, -float(y)) for y in range(2000, 2004)]
    p = _panel(spark, rows)
    assert [r["crop"] for r in stats.corr_price_production(p).collect()] == ["line"]
    weather = {r["crop"]: r for r in stats.corr_yield_weather(p).collect()}
    assert weather["single"]["precipitation_corr"] is None and weather["single"]["max_abs_corr"] is None
    assert weather["flat"]["precipitation_corr"] is None
    assert weather["line"]["precipitation_corr"] == pytest.approx(1.0)
    assert weather["line"]["temperature_corr"] == pytest.approx(-1.0)
    assert -1.0 <= weather["line"]["temperature_corr"] <= 1.0


def test_yield_by_weather_band(spark):
    rows = []
    precipitation = [10.0, 10.0, 10.0, 10.0, 10.0, 70.0]  # 2005 is about two deviations wet
    for year, (p, y) in enumerate(zip(precipitation, [1.0, 1.0, 1.0, 1.0, 1.0, 7.0]), start=2000):
        rows.append(("Northland", "Beans", year, 1.0, y, 1.0, None, p, 20.0))
    # a second crop repeats two weather years; each year counts once in the record
    rows += [("Northland", "Rye", 2000, 1.0, 2.0, 1.0, None, 10.0, 20.0),
             ("Northland", "Rye", 2005, 1.0, 2.0, 1.0, None, 70.0, 20.0)]
    # no weather, and a country with one year of weather: no band
    rows += [("Southland", "Beans", 2000, 1.0, 5.0, 1.0, None, None, None),
             ("Eastland", "Beans", 2000, 1.0, 5.0, 1.0, None, 30.0, 10.0)]
    panel_df = spark.createDataFrame(rows, PANEL_SCHEMA)
    out = {(r["crop"], r["measure"], r["band"]): (r["n_rows"], r["avg_relative_yield"])
           for r in stats.yield_by_weather_band(panel_df).collect()}
    assert out == {("Beans", "precipitation", "normal"): (5, 0.5), ("Beans", "precipitation", "high"): (1, 3.5),
                   ("Rye", "precipitation", "normal"): (1, 1.0), ("Rye", "precipitation", "high"): (1, 1.0)}


def test_heatmap_bins_round_down(spark):
    cells = stats.yield_heatmap(_panel(spark, [("A", "c", 2000, 1.0, 7.0, 1.0, None, 19.9, -0.5)])).collect()
    assert [(r["precipitation_bin"], r["temperature_bin"]) for r in cells] == [(10, -1)]


def test_weighted_heatmap_view(spark):
    cells = spark.createDataFrame([("a", 10, 1, 10.0, 1, 10.0), ("b", 10, 1, 60.0, 3, 20.0)],
                                  "crop string, precipitation_bin bigint, temperature_bin bigint, yield_sum double, "
                                  "yield_count bigint, yield_avg double")
    (cell,) = views.view_yield_heatmap(cells).collect()
    assert cell["avg_yield"] == pytest.approx(17.5)


# Rankings -----------------------------------------------------------------

def test_ties_break_by_crop_name(spark):
    totals = spark.createDataFrame([("A", "b", 5.0, 1.0), ("A", "a", 5.0, 1.0), ("A", "c", 1.0, 9.0)],
                                   "country string, crop string, total_yield double, total_production double")
    assert [r["crop"] for r in rank.top_crops(totals, "yield", 1).collect()] == ["a"]
    assert sorted(r["crop"] for r in rank.top_crop_with_ties(totals, "yield").collect()) == ["a", "b"]
    (summary,) = rank.country_summary(totals).collect()
    assert (summary["top_yield_crop"], summary["top_production_crop"], summary["n_crops"]) == ("a", "c", 3)


def test_series_ids_are_dense_in_key_order(spark):
    rows = [(f"country {i % 7}", f"crop {i % 5}", 2000, 1.0, 1.0, 1.0, None, 1.0, 1.0) for i in range(60)]
    ids = panel.series_ids(_panel(spark, rows).repartition(5)).orderBy("series_id").collect()
    keys = [(r["country"], r["crop"]) for r in ids]
    assert [r["series_id"] for r in ids] == list(range(len(keys)))
    assert keys == sorted(keys) and len(set(keys)) == len(keys)


# Models -------------------------------------------------------------------

def _line_rows(spark):
    return spark.createDataFrame([("A", "c", 2000 + i, 1.0, float(x), 1.0, float(y)) for i, (x, y) in
                                  enumerate([(0, 1), (1, 3), (2, 5)])], CHANGE_SCHEMA)


def test_price_regression_exact_and_one_descent_step(spark):
    (m,) = regression.price_regression(_line_rows(spark)).collect()
    assert (m["coefficient"], m["intercept"]) == pytest.approx((2.0, 1.0))
    (g,) = regression.price_regression_gd(_line_rows(spark), step=1.0, iterations=1).collect()
    assert (g["coefficient"], g["intercept"]) == pytest.approx((13 / 3, 3.0))


def test_yield_regression_one_row_series(spark):
    (m,) = regression.yield_regression(_panel(spark, [("A", "c", 2000, 1.0, 7.0, 1.0, None, 3.0, 4.0)])).collect()
    assert (m["coefficient1"], m["coefficient2"], m["intercept"], m["mse"]) == (0.0, 0.0, 7.0, 0.0)


def test_what_if_yield(spark):
    p = _panel(spark, [("A", "c", 2000, 1.0, 7.0, 1.0, None, 3.0, 4.0), ("A", "c", 2001, 1.0, 8.0, 1.0, None, 3.0, 4.0)])
    model = spark.createDataFrame([("A", "c", 2.0, 3.0, 5.0, 0.0)],
                                  "country string, crop string, coefficient1 double, coefficient2 double, "
                                  "intercept double, mse double")
    assert {r["what_if_yield"] for r in views.view_weather_yield(p, model).collect()} == {605.0}


def test_elastic_net_satisfies_optimality(spark, data_root):
    import numpy as np
    from cropscope.plans import queries as q
    data_dir = f"{data_root}/sf0.001"
    fitted = q.elastic_net_regression(spark, data_dir).toPandas().set_index(["country", "crop"])
    rows = q.panel_table(spark, data_dir).toPandas()
    for (country, crop), g in rows.groupby(["country", "crop"]):
        y, x = g["yield"].to_numpy(), g[["precipitation", "temperature"]].to_numpy()
        sy, sx = y.std(), x.std(axis=0)
        coef = fitted.loc[(country, crop)][["coefficient1", "coefficient2"]].to_numpy(dtype=float)
        if sy == 0 or (sx == 0).any():
            continue
        z = (x - x.mean(0)) / sx
        yz = (y - y.mean()) / sy
        r, corr = z.T @ yz / len(y), z.T @ z / len(y)
        lam = 0.3 / sy
        b = coef * sx / sy
        gradient = corr @ b - r + lam * 0.2 * b
        for j in range(2):
            if b[j] != 0:
                assert gradient[j] + lam * 0.8 * np.sign(b[j]) == pytest.approx(0.0, abs=1e-8)
            else:
                assert abs(gradient[j]) <= lam * 0.8 + 1e-9


def test_mse_summary_scopes(spark):
    model = spark.createDataFrame([("A", "a", 1.0), ("A", "b", 1e12)], "country string, crop string, mse double")
    rows = {r["scope"]: r for r in regression.mse_summary(model, 1e11).collect()}
    assert (rows["all"]["n"], rows["below_cap"]["n"], rows["below_cap"]["max_mse"]) == (2, 1, 1.0)


def test_block_sparse_rows_and_existence(spark):
    rows = [("A", "a", 2000, 1.0, 7.0, 1.0, None, 3.0, 4.0), ("B", "b", 2000, 1.0, 8.0, 1.0, None, 5.0, 6.0)]
    p = _panel(spark, rows)
    tagged = panel.attach_series_ids(p, panel.series_ids(p))
    design = {r["label"]: r for r in regression.block_sparse_features(
        tagged, "yield", ("precipitation", "temperature"), 2).collect()}
    assert design[8.0]["size"] == 6 and design[8.0]["indices"] == [1, 3, 5]
    assert design[8.0]["values"] == [5.0, 6.0, 1.0]
    assert panel.has_rows(p).first()["exists"] is True
    assert panel.has_rows(p.where("year < 0")).first()["exists"] is False


def test_large_copy_groups_expand_in_chunks(spark):
    rows = [element(1, 10, 5312, 2000, "1", ts(2001))] * 7 + [element(1, 10, 5525, 2000, "1", ts(2001))] * 3
    classified = clean.classify_production_rows(elements_df(spark, rows))
    expanded = clean.expand_reasons(classified, chunk=2).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in expanded} == {"incomplete": 1, "repeat": 6, "other_element": 3}


def test_constant_series_have_no_correlation_and_no_slope_in_any_partitioning(spark):
    rows = (spark.range(2000 * 20).selectExpr("concat('c', id % 2000) AS country", "'k' AS crop", "cast(id as int) AS year",
                                              "round((id % 2000) / 100 + 0.07, 2) AS x", "cast(id as double) AS y")
            .repartition(7))
    assert stats.series_correlation(rows, "y", "x").count() == 0
    assert regression.fit_line(rows, "y", "x").where("coefficient <> 0").count() == 0
    planes = regression.fit_plane(rows.withColumn("x2", F.col("x") * 3), "y", "x", "x2")
    assert planes.where("coefficient1 <> 0 OR coefficient2 <> 0").count() == 0


def test_only_real_numbers_parse(spark):
    rows = spark.createDataFrame([(" 1.5 ",), ("-2e3",), (".5",), ("NaN",), ("Infinity",), ("1.5d",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(parse_double(F.col("t"))).collect()] == [1.5, -2000.0, 0.5] + [None] * 5


def test_delimited_text_keeps_spaces_breaks_quotes_and_accents(spark, tmp_path):
    rows = [(" North ", 1), ("two\nlines", 2), ('a "b", c', 3), ("Vélmer", 4)]
    back = sinks.write_delimited(spark.createDataFrame(rows, "name string, n int"), str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_descent_survives_an_overflowing_series(spark):
    rows = [("a", "k", float(i), float(i % 3)) for i in range(20)] + [("b", "k", 1e200 * i, 1e150) for i in range(20)] \
        + [("c", "k", 1e11 * i, 1e10 * i) for i in range(20)]
    data = spark.createDataFrame(rows, "country string, crop string, y double, x double").repartition(5)
    found = {r["country"]: r for r in regression.gradient_descent(data, "y", ("x",), 0.01, 20).collect()}
    assert set(found) == {"a", "b", "c"} and abs(found["a"]["w0"]) < 100


def test_climate_lines_are_parsed_without_rewriting_them(spark):
    lines = spark.createDataFrame([
        ("a/precipitation/NOL.csv", 2, "\t+1901,.5 \r"), ("a/precipitation/NOL.csv", 3, "1902 ,1"), ("a/precipitation/NOL.csv", 4, "1903,1,2"),
        ("a/precipitation/NOL.csv", 5, "1904"), ("a/precipitation/.csv", 2, "1905,1"), ("a/rain/NOL.csv", 2, "1906,1"),
        ("a/temperature/NOL.txt", 2, "1907,1"), ("temperature/X.csv.csv", 2, "1908,-1e1")], schemas.CLIMATE_LINES)
    cleaned = climate.clean_climate(lines)
    assert sorted(map(tuple, cleaned.collect())) == [("precipitation", "NOL", 1901, 0.5), ("temperature", "X.csv", 1908, -10.0)]
    assert climate.climate_quarantine(lines).count() == 3
    assert "regexp_replace" not in oracle.plan(cleaned)
