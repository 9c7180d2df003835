"""Answers follow the tables and the session's settings of the moment. All rows are made up."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tests import builders as B
from wardbook import jobs
from wardbook.functions.normalize import age_group
from wardbook.functions.parsing import leading_int
from wardbook.operators.clustering import cluster_names
from wardbook.operators.tables import insert_missing
from wardbook.plans.reports import demographic_splits
from wardbook.sources.extracts import export_extracts, read_extract
from wardbook.sources.tables import read_staging
from wardbook.streaming.jobs import _arrival_date


def test_replaced_table_gives_the_new_answer(spark, sf0001, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("discharges", "facilities", "counties"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", root / f"{name}.parquet")
    before = {r[0]: r[1] for r in jobs.county_burden(spark, str(root)).select("county_name", "total_admissions").collect()}
    jobs.exact_charge_quantiles_by_diagnosis(spark, str(root)).collect()
    import pyarrow.parquet as pq
    facilities = pq.read_table(f"{sf0001}/facilities.parquet")
    pq.write_table(facilities.slice(0, 3), f"{root}/facilities.parquet")
    facts = pq.read_table(f"{sf0001}/discharges.parquet").slice(0, 100)
    pq.write_table(facts, f"{root}/discharges.parquet")
    spark.catalog.refreshByPath(str(root))
    after = {r[0]: r[1] for r in jobs.county_burden(spark, str(root)).select("county_name", "total_admissions").collect()}
    kept = set(facilities.slice(0, 3)["facility_id"].to_pylist())
    assert sum(after.values()) == sum(f in kept for f in facts["facility_id"].to_pylist()) < sum(before.values())
    quantiles = jobs.exact_charge_quantiles_by_diagnosis(spark, str(root))
    assert quantiles.agg(F.sum(quantiles.columns[1])).first()[0] == sum(c is not None for c in facts["total_charges"].to_pylist())


def test_spelling_stays_within_its_dimension(spark):
    fact = B.fact(spark, [{"gender": "OTHER", "race_ethnicity": "Other"}])
    shown = {(r.dimension, r.value) for r in demographic_splits(fact).collect()}
    assert {("gender", "OTHER"), ("race_ethnicity", "Other")} <= shown


def test_very_long_age_is_the_oldest_group(spark):
    df = spark.createDataFrame([("9" * 40,), ("-" + "9" * 40,), ("x",)], "a string")
    assert [r[0] for r in df.select(age_group(leading_int("a", clamp=True))).collect()] == ["65+", "0–17", None]


@pytest.mark.parametrize("text", ["two\nlines", 'a "quoted", word', "back\\slash"])
def test_extract_reads_back(spark, tmp_path, text):
    df = spark.createDataFrame([(text, 1), ("plain", 2)], "d string, n int")
    assert export_extracts({"x": df}, str(tmp_path)).first().rows == 2
    assert {tuple(r) for r in read_extract(spark, f"{tmp_path}/x", df.schema).collect()} == {(text, 1), ("plain", 2)}


def test_csv_without_a_declared_column_is_refused(spark, tmp_path):
    df = B.staging(spark, [{"source_row_id": "1"}]).drop("facility_name_raw")
    df.write.option("header", True).csv(str(tmp_path / "short"))
    with pytest.raises(Exception):
        read_staging(spark, str(tmp_path / "short"), fmt="csv").collect()


def test_arrival_date_is_utc_in_any_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 5, 2, 1, 30, tzinfo=dt.timezone.utc),)], "received_at timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(_arrival_date()).first()[0] == dt.date(2023, 5, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_incoming_rows_do_not_collide_with_each_other(spark):
    target = spark.createDataFrame([("A", "Alpha")], "code string, name string")
    rows = spark.createDataFrame([("B", "Beta"), ("b", "Other"), ("C", "BETA"), ("D", "alpha"), ("E", "Epsilon")], target.schema)
    codes = [r.code for r in insert_missing(target, rows, ["code", "name"]).collect()]
    assert sorted(codes)[0] == "A" and len([c for c in codes if c in "BbC"]) <= 2 and "D" not in codes and "E" in codes
    assert len({c.lower() for c in codes}) == len(codes)


def test_a_long_chain_of_names_is_one_cluster(spark):
    rows = [(i + 1, "1" * i + "X", "K1") for i in range(60)]
    out = cluster_names(B.facilities(spark, rows)).collect()
    assert {r.cluster_id for r in out} == {1} and {r.cluster_size for r in out} == {60}
