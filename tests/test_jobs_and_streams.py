"""Stage jobs, export, the panel merge and the streaming ingests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

import oracle
from cropscope import schemas
from cropscope.operators import clean, climate
from cropscope.plans import jobs
from cropscope.plans.store import TableStore
from cropscope.plans.upsert import MAX_FOLDERS, SavedPanel
from cropscope.plans.yearly import YearlyTable
from cropscope.sources.raw import RawInputs
from cropscope.streaming import climate as climate_stream
from cropscope.streaming import production as production_stream


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df) -> pd.DataFrame:
    return df.toPandas()


def test_run_all_twice_gives_the_same_tables(spark, data_dir):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="store-"))
    first = {r["table"]: r["rows"] for r in jobs.run_all(spark, data_dir, store).collect()}
    assert list(first) == list(jobs.RESULT_TABLES)
    panel_before = _rows(store.read("panel"))
    second = {r["table"]: r["rows"] for r in jobs.run_all(spark, data_dir, store).collect()}
    assert first == second
    oracle.assert_same_rows(_rows(store.read("panel")), panel_before)
    con = oracle.duck(data_dir)
    from cropscope.operators.panel import PANEL_SQL
    assert first["panel"] == len(con.execute(PANEL_SQL).df())


def test_export_round_trip_keeps_accents(spark, data_dir):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="store-"))
    jobs.run_all(spark, data_dir, store)
    folder = tempfile.mkdtemp(prefix="export-")
    counts = {r["table"]: r["rows"] for r in jobs.export_dashboard_csv(store, folder, ("panel", "total_yield"))
              .collect()}
    assert counts == {"panel": store.read("panel").count(), "total_yield": store.read("total_yield").count()}
    back = spark.read.option("header", True).option("escape", '"').csv(f"{folder}/total_yield")
    assert back.columns == ["total_yield.country", "total_yield.total_yield"]
    names = {r[0] for r in back.collect()}
    assert names == {r["country"] for r in store.read("total_yield").collect()}


def test_export_reuses_current_result_tables(spark, data_dir):
    from cropscope.plans import queries as q
    built = {r["table"]: r["rows"] for r in q.run_all(spark, data_dir).collect()}
    store = TableStore(spark)
    files = {name: sorted(store.read(name).inputFiles()) for name in jobs.RESULT_TABLES}
    exported = {r["table"]: r["rows"] for r in q.export_dashboard_csv(spark, data_dir).collect()}
    assert exported == built
    assert {name: sorted(store.read(name).inputFiles()) for name in jobs.RESULT_TABLES} == files


def test_panel_merge_equals_full_build(spark, data_dir):
    raw = RawInputs.load(spark, data_dir)
    later = F.col("loaded_at") > F.lit(dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc))
    clim = climate.clean_climate(raw.climate_lines)
    saved = SavedPanel(spark, tempfile.mkdtemp(prefix="merge-"))
    early_archive = F.col("year") < 1980
    saved.merge(raw.crop_elements.where(~later), spark.createDataFrame([], schemas.PRICE_CURRENT),
                raw.price_archive.where(early_archive), raw.area_codes, clim, batch="first")
    rest = raw.crop_elements.where(later), raw.price_current, raw.price_archive.where(~early_archive), raw.area_codes, clim
    assert saved.merge(*rest, batch="rest")
    files = saved.read().inputFiles()
    assert saved.merge(*rest, batch="rest") == [] and saved.read().inputFiles() == files
    con = oracle.duck(data_dir)
    from cropscope.operators.panel import PANEL_SQL
    oracle.assert_same_rows(_rows(saved.read()), con.execute(PANEL_SQL).df())


def _ts(year):
    return dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc)


def test_production_stream_handles_revisions_late_rows_and_restarts(spark):
    # Made-up element rows: a revision landing later and a row landing years late.
    def row(code, year, value, loaded):
        return (1, "Northland", 10, "Maize", code, "e", year, year, "u", value, "", loaded)

    first = [row(5312, 2000, "10", _ts(2001)), row(5419, 2000, "20", _ts(2001)), row(5510, 2000, "30", _ts(2001)),
             row(5312, 2001, "1", _ts(2002)), row(5419, 2001, "2", _ts(2002))]
    second = [row(5510, 2001, "3", _ts(2009)),            # late: completes 2001
              row(5419, 2000, "25", _ts(2004)),            # revision of 2000
              row(5312, 2000, "10", _ts(2001))]            # exact repeat
    base = tempfile.mkdtemp(prefix="stream-")
    landing, log, checkpoint = f"{base}/landing", f"{base}/log", f"{base}/checkpoint"
    spark.createDataFrame(first, schemas.CROP_ELEMENTS).coalesce(1).write.parquet(landing, mode="append")
    production_stream.start_production_stream(spark, landing, log, checkpoint).awaitTermination()
    assert production_stream.current_production(spark, log).count() == 1
    spark.createDataFrame(second, schemas.CROP_ELEMENTS).coalesce(1).write.parquet(landing, mode="append")
    production_stream.start_production_stream(spark, landing, log, checkpoint).awaitTermination()
    result = _rows(production_stream.current_production(spark, log))
    expected = _rows(clean.clean_production(spark.createDataFrame(first + second, schemas.CROP_ELEMENTS)))
    oracle.assert_same_rows(result, expected)
    assert sorted(result["yield"]) == [2.0, 25.0]


def test_climate_stream_skips_done_files_after_restart(spark):
    lines = [("climate/precipitation/NOL.csv", 1, "year,data"), ("climate/precipitation/NOL.csv", 2, "1901,5.5"),
             ("climate/temperature/NOL.csv", 1, "year,data"), ("climate/temperature/NOL.csv", 2, "1901,NA"),
             ("climate/temperature/NOL.csv", 3, "1902,-3.25")]
    base = tempfile.mkdtemp(prefix="stream-")
    landing, output, checkpoint = f"{base}/landing", f"{base}/output", f"{base}/checkpoint"
    spark.createDataFrame(lines[:2], schemas.CLIMATE_LINES).coalesce(1).write.parquet(landing, mode="append")
    climate_stream.start_climate_stream(spark, landing, output, checkpoint).awaitTermination()
    spark.createDataFrame(lines[2:], schemas.CLIMATE_LINES).coalesce(1).write.parquet(landing, mode="append")
    climate_stream.start_climate_stream(spark, landing, output, checkpoint).awaitTermination()
    rows = sorted(tuple(r) for r in climate_stream.ingested_climate(spark, output).collect())
    assert rows == [("precipitation", "NOL", 1901, 5.5), ("temperature", "NOL", 1902, -3.25)]
    assert climate_stream.ingested_quarantine(spark, output).count() == 1


def test_stage_jobs_reuse_upstream_tables_only_while_inputs_are_unchanged(spark, data_dir):
    import shutil

    from cropscope.plans import queries as q

    copy = tempfile.mkdtemp(prefix="inputs-")
    for name in ("crop_elements", "price_current", "price_archive", "climate_lines", "area_codes"):
        shutil.copyfile(os.path.join(data_dir, f"{name}.parquet"), os.path.join(copy, f"{name}.parquet"))
    first = {r["table"]: r["rows"] for r in q.yield_ranking_job(spark, copy).collect()}
    again = {r["table"]: r["rows"] for r in q.yield_ranking_job(spark, copy).collect()}
    assert first == again
    # Replace the lookup by a smaller one: the saved panel no longer matches and is rebuilt.
    lookup = spark.read.parquet(os.path.join(copy, "area_codes.parquet")).orderBy("iso3").toPandas()
    smaller = lookup.iloc[: len(lookup) // 2]
    smaller.to_parquet(os.path.join(copy, "area_codes.parquet"), index=False)
    changed = {r["table"]: r["rows"] for r in q.yield_ranking_job(spark, copy).collect()}
    expected_countries = q.total_yield_by_country(spark, copy).count()
    assert changed["total_yield"] == expected_countries < first["total_yield"]


def test_panel_files_do_not_multiply_with_partitions(spark, data_dir):
    from cropscope.plans import queries as q

    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    copy = tempfile.mkdtemp(prefix="inputs-")
    for name in ("crop_elements", "price_current", "price_archive", "climate_lines", "area_codes"):
        spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).write.parquet(os.path.join(copy, f"{name}.parquet"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "32")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert len(q.panel_saved(spark, copy).inputFiles()) <= 32
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _made_up_elements(spark, code, name, year, value, day, elements=(5312, 5419, 5510)):
    at = dt.datetime(2001, 1, day)
    return spark.createDataFrame([(1, "Nolland", code, name, element, "e", year, year, "u", value, "", at) for element in elements], schemas.CROP_ELEMENTS)


def _made_up_places(spark, years):
    areas = spark.createDataFrame([("Nolland", None, "NOL", 1)], "short_name string, official_name string, iso3 string, faostat long")
    weather = [(measure, "NOL", year, 5.0) for measure in ("precipitation", "temperature") for year in years]
    return areas, spark.createDataFrame(weather, "measure string, iso3 string, year int, value double")


def test_merge_keeps_crops_whose_names_clean_to_one(spark):
    # Made-up rows: two item codes that differ only by a comma in their name.
    saved, places = SavedPanel(spark, tempfile.mkdtemp(prefix="merge-")), _made_up_places(spark, [2000])
    prices = spark.createDataFrame([], schemas.PRICE_CURRENT), spark.createDataFrame([], schemas.PRICE_ARCHIVE)
    first = _made_up_elements(spark, 1, "Beans, dry", 2000, "10", 1).unionByName(_made_up_elements(spark, 2, "Beans dry", 2000, "20", 1))
    saved.merge(first, *prices, *places, "first")
    assert sorted(r["yield"] for r in saved.read().collect()) == [10.0, 20.0]
    saved.merge(_made_up_elements(spark, 1, "Beans, dry", 2000, "30", 2), *prices, *places, "second")
    assert sorted(r["yield"] for r in saved.read().collect()) == [20.0, 30.0]


def test_merge_leaves_files_of_other_years_alone(spark):
    # Made-up rows: one crop in three years; then one year is revised and one loses a usable value.
    saved, places = SavedPanel(spark, tempfile.mkdtemp(prefix="merge-")), _made_up_places(spark, [2000, 2001, 2002])
    prices = spark.createDataFrame([], schemas.PRICE_CURRENT), spark.createDataFrame([], schemas.PRICE_ARCHIVE)
    rows = [_made_up_elements(spark, 1, "Maize", year, "10", 1) for year in (2000, 2001, 2002)]
    assert saved.merge(rows[0].union(rows[1]).union(rows[2]), *prices, *places, "first") == [2000, 2001, 2002]
    before = saved.panel.current().folders
    revised = _made_up_elements(spark, 1, "Maize", 2001, "12", 2).union(_made_up_elements(spark, 1, "Maize", 2002, "", 2, [5510]))
    stale = _made_up_elements(spark, 1, "Maize", 2000, "99", 1, [5525])  # an element that the panel doesn't use
    assert saved.merge(revised.union(stale), *prices, *places, "second") == [2001, 2002]
    after = saved.panel.current()
    assert after.folders[2000] == before[2000] and after.folders[2001] != before[2001]
    assert sorted((r["year"], r["yield"]) for r in after.read().collect()) == [(2000, 10.0), (2001, 12.0)]
    assert saved.panel.at(0).read().count() == 3  # the version before stays readable


def test_yearly_table_versions(spark):
    table = YearlyTable(spark, tempfile.mkdtemp(prefix="yearly-"), "year int, x int")
    assert table.newest() == -1 and table.current().read().count() == 0
    version = table.current()
    for n in range(6):
        version = version.add(spark.createDataFrame([(2000, n), (2001 + n, n)], "year int, x int"))
        table.save(version, n)
        assert table.newest() == n
    assert sorted(r["x"] for r in table.current().read([2000]).collect()) == list(range(6))
    assert version.crowded(5) == [2000]
    os.mkdir(f"{table.root}/versions/6")  # as a stop while saving leaves it
    assert table.newest() == 5
    table.save(version.replace(version.read([2000]).where("x = 3"), [2000]), 6)
    assert [r["x"] for r in table.current().read([2000]).collect()] == [3]


def test_production_stream_survives_a_stop_between_batches(spark, monkeypatch):
    # Made-up rows, a file for each batch; the third batch fails after its files are written.
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, checkpoint = f"{base}/landing", f"{base}/table", f"{base}/checkpoint"
    batches = [_made_up_elements(spark, 1, "Maize", 2000 + day % 3, str(day), day) for day in range(1, 13)]
    for batch in batches:
        batch.coalesce(1).write.parquet(landing, mode="append")
    save = YearlyTable.save

    def stopped(self, version, number):
        if number == 2:
            raise RuntimeError("stopped")
        save(self, version, number)

    monkeypatch.setattr(YearlyTable, "save", stopped)
    with pytest.raises(Exception, match="stopped"):
        production_stream.start_production_stream(spark, landing, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert YearlyTable(spark, table, schemas.LATEST_ELEMENTS).newest() == 1
    monkeypatch.setattr(YearlyTable, "save", save)
    production_stream.start_production_stream(spark, landing, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    result = _rows(production_stream.current_production(spark, table))
    assert sorted(zip(result["year"], result["yield"])) == [(2000, 12.0), (2001, 10.0), (2002, 11.0)]
    assert max(map(len, YearlyTable(spark, table, schemas.LATEST_ELEMENTS).current().folders.values())) <= MAX_FOLDERS
