"""Loads that build on each other, and loads under a user's own rules. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import builders
from wardbook import jobs
from wardbook.plans import cleaning, loads, publishing


def _warehouse(spark, home):
    start = {"counties": builders.counties(spark, [("ALB", "Albany")]), "facilities": builders.facilities(spark, [(1, "Mercy", "ALB")]),
             "payers": loads.empty_table(spark, "payers"), "discharges": builders.fact(spark, [{}, {}])}
    return publishing.PublishedWarehouse(spark, str(home), start)


def _staging(spark, path):
    """Two years of records; New Year's Eve in New York is already the next year in UTC."""
    rows = [{"facility_name_raw": n, "received_at": t} for n, t in [
        ("MERCY", dt.datetime(2021, 5, 1)), ("Hope", dt.datetime(2021, 6, 1)), (None, dt.datetime(2021, 7, 1)),
        ("hope ", dt.datetime(2022, 1, 1, 2)), ("Saint Ann", dt.datetime(2022, 3, 1)), ("Saint Ann", dt.datetime(2022, 3, 1))]]
    builders.staging(spark, rows).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_years_build_on_each_other_and_a_failed_one_changes_nothing(spark, tmp_path, monkeypatch):
    warehouse, staging = _warehouse(spark, tmp_path / "home"), _staging(spark, tmp_path / "staging")
    report = loads.load_report

    def fails_on_second_year(spark, batch, tables):
        if batch.where(F.col("facility_name_raw") == "Saint Ann").count():
            raise RuntimeError("stopped by the test")
        return report(spark, batch, tables)

    monkeypatch.setattr(loads, "load_report", fails_on_second_year)
    with pytest.raises(RuntimeError, match="stopped"):
        publishing.backfill_by_year(staging, warehouse)
    assert [p.batch for p in warehouse.published()] == ["2021"]
    assert warehouse.tables()["discharges"].count() == 5
    monkeypatch.setattr(loads, "load_report", report)
    out = publishing.backfill_by_year(staging, warehouse)
    assert [tuple(r) for r in out.orderBy("batch_year").collect()] == [(2021, 3, 1, 1, 5), (2022, 3, 1, 0, 8)]
    tables = warehouse.tables()
    assert tables["discharges"].select("discharge_id").distinct().count() == 8
    assert {r.facility_name for r in tables["facilities"].collect()} == {"Mercy", "Hope", "Saint Ann", "Unknown Facility"}


def test_own_rules(spark, sf0001, tmp_path):
    staging = builders.staging(spark, [
        {"race_ethnicity_raw": "Caucasian", "payer_raw": "Private Health Insurance", "admission_date_raw": "2022-01-01",
         "discharge_date_raw": "2022-01-01"},
        {"race_ethnicity_raw": "caucasian", "payer_raw": "Medicare", "length_of_stay_raw": "3"}])
    found = {tuple(r) for r in cleaning.rule_differences(staging, jobs.OWN_RULES).collect()}
    assert found == {("race_ethnicity", "Asian", "White", 2), ("payer", "Other", "Commercial", 1), ("length_of_stay", "0", None, 1)}
    assert cleaning.rule_differences(staging, cleaning.CleaningRules()).count() == 0
    out = str(tmp_path / "fact")
    jobs.load_with_own_rules(spark, sf0001, out=out)
    assert spark.read.parquet(out).where("length_of_stay = 0").count() == 0
