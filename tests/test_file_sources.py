"""Landed files: the tables written in their export layouts read back to the same rows and panel."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import oracle
from cropscope.operators import clean, climate, panel
from cropscope.sources import files, sinks
from cropscope.sources.raw import RawInputs


@pytest.fixture(scope="module")
def landed(spark, data_root):
    raw = RawInputs.load(spark, os.path.join(data_root, "sf0.001"))
    folder = tempfile.mkdtemp(prefix="landed-")

    def export(df, name, encoding="UTF-8"):
        (df.coalesce(1).write.option("header", True).option("quoteAll", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("encoding", encoding).csv(f"{folder}/{name}"))

    export(raw.crop_elements.drop("loaded_at"), "production")
    export(raw.price_current, "price_current", "ISO-8859-1")
    export(raw.price_archive, "price_archive", "ISO-8859-1")
    export(raw.area_codes.toDF("Short name", "Official name", "ISO3", "FAOSTAT"), "area_codes")
    lines = raw.climate_lines.toPandas().sort_values(["path", "line_no"])
    for path, group in lines.groupby("path"):
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(group["line"]) + "\n")
    return raw, folder


def test_production_csv_round_trip(spark, landed):
    raw, folder = landed
    back = files.read_crop_elements_csv(spark, f"{folder}/production")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in raw.crop_elements.schema]
    # CSV does not keep NULL apart from empty text; cleaning treats both as unusable.
    def blank_to_null(df):
        return df.drop("loaded_at").withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in ("value", "flag")})
    oracle.assert_same_rows(blank_to_null(back).toPandas(), blank_to_null(raw.crop_elements).toPandas())


def test_latin1_prices_rebuild_the_same_long_prices(spark, landed):
    raw, folder = landed
    current = files.read_price_current_csv(spark, f"{folder}/price_current", "ISO-8859-1")
    archive = files.read_price_archive_csv(spark, f"{folder}/price_archive", "ISO-8859-1")
    oracle.assert_same_rows(clean.clean_prices(current, archive).toPandas(),
                            clean.clean_prices(raw.price_current, raw.price_archive).toPandas())


def test_climate_files_and_lookup_rebuild_the_same_panel(spark, landed):
    raw, folder = landed
    lines = files.read_climate_files(spark, f"{folder}/climate")
    expected_lines = raw.climate_lines.withColumn("path", F.regexp_extract("path", r"(climate/.*)$", 1))
    actual_lines = lines.withColumn("path", F.regexp_extract("path", r"(climate/.*)$", 1))
    oracle.assert_same_rows(actual_lines.toPandas(), expected_lines.toPandas())
    areas = files.read_area_codes_csv(spark, f"{folder}/area_codes")
    production = clean.clean_production(raw.crop_elements)
    prices = clean.clean_prices(raw.price_current, raw.price_archive)
    rebuilt = panel.build_panel(production, prices, areas, climate.clean_climate(lines))
    original = panel.build_panel(production, prices, raw.area_codes, climate.clean_climate(raw.climate_lines))
    oracle.assert_same_rows(rebuilt.toPandas(), original.toPandas())


def test_records_with_other_field_counts_are_dropped(spark):
    folder = tempfile.mkdtemp(prefix="fields-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as handle:
        # made-up export lines with 10, 11 and 12 fields
        handle.write('"h1","h2","h3","h4","h5","h6","h7","h8","h9","h10","h11"\n')
        handle.write('"1","A","2","B","5312","x","2000","2000","ha","1.0"\n')
        handle.write('"1","A","2","B, dry","5312","x","2000","2000","ha","1.0",""\n')
        handle.write('"1","A","2","B","5312","x","2000","2000","ha","1.0","","extra"\n')
    rows = files.read_crop_elements_csv(spark, folder).collect()
    assert [r["item"] for r in rows] == ["B, dry"]


def test_audit_accounts_for_every_landed_record(spark):
    # Made-up records, some broken: text with a comma, a quote and a line break stays sound.
    schema = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("at", T.TimestampType()), T.StructField("value", T.StringType())])
    time = "2001-02-03T04:05:06.000000Z"
    sound = [f'1,"a, ""b""\nc",{time},x', f"1,,{time},", f"1,,{time},"]
    broken = {"too_few_fields": [f"2,b,{time}", "2"], "too_many_fields": [f"3,c,{time},x,y", f"3,c,{time},,"],
              "bad_type": [f"n/a,d,{time},x", "4,d,soon,x", f",d,{time},x"]}
    folder = tempfile.mkdtemp(prefix="landed-")
    for name, records in {"one.csv": sound + sum(broken.values(), []), "two.csv": sound[:1], "none.csv": []}.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(["code,name,at,value", *records]) + "\n")
    audited = files.read_audited(spark, folder, schema)
    rejected = {}
    for row in audited.where("reason IS NOT NULL").collect():
        rejected.setdefault(row["reason"], []).append(row["record"])
    assert {reason: sorted(records) for reason, records in rejected.items()} == {r: sorted(records) for r, records in broken.items()}
    assert [r["name"] for r in audited.where("reason IS NULL AND name IS NOT NULL").collect()] == ['a, "b"\nc'] * 2
    counts = {r["file"]: tuple(r)[1:] for r in files.audit_counts(audited).collect()}
    assert counts == {"one.csv": (10, 3, 2, 2, 3), "two.csv": (1, 1, 0, 0, 0)}


def test_json_folders_are_written_by_many_tasks(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="json-"), "areas")
    sinks.write_json_by_key(spark.range(0, 60, 1, 1).selectExpr("concat('k', id) AS id", "'é' AS name"), "id", folder)
    parts = [name.split("-")[1] for key in os.listdir(folder) if key.startswith("id=") for name in os.listdir(f"{folder}/{key}") if name.startswith("part-")]
    assert len(parts) == 60 and len(set(parts)) > 1
    assert spark.read.json(folder).where("name = 'é'").count() == 60
