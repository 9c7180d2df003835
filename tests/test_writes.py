"""Sinks and snapshots: partitioned fact layout, extracts, schema evolution,
snapshot jobs and restartable loads."""

import contextlib
import datetime
import io
import os

import pytest
from pyspark.sql import functions as F

from wardbook import jobs
from wardbook.plans import analysis, loads
from wardbook.schemas import FACT_COLUMNS
from wardbook.sources import extracts
from wardbook.sources.tables import Warehouse


def test_partitioned_fact_round_trip_and_pruning(spark, sf0001, tmp_path):
    fact = Warehouse(spark, sf0001).fact
    path = str(tmp_path / "fact")
    back = extracts.write_partitioned_fact(fact, path)
    folders = sorted(d for d in os.listdir(path) if d.startswith("admission_year="))
    assert folders and all(d.split("=")[1] in {"2021", "2022", "__HIVE_DEFAULT_PARTITION__"} for d in folders)
    assert back.drop("admission_year").exceptAll(fact).count() == 0
    assert fact.exceptAll(back.drop("admission_year")).count() == 0
    from wardbook.plans.reports import extract_period
    import datetime as dt
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        extract_period(spark.read.parquet(path), dt.date(2022, 1, 1), dt.date(2022, 6, 30)).explain()
    assert "PartitionFilters: [isnotnull(admission_year" in buf.getvalue()


def test_extracts_read_back_whole(spark, sf0001, tmp_path):
    w = Warehouse(spark, sf0001)
    ex = {"payer_mix": analysis.payer_mix(w.fact), "county_burden": analysis.county_burden(w.fact, w.facilities, w.counties)}
    manifest = {r[0]: r[1] for r in extracts.export_extracts(ex, str(tmp_path)).collect()}
    for name, df in ex.items():
        back = extracts.read_extract(spark, str(tmp_path / name), df.schema)
        assert manifest[name] == df.count() == back.count()
        assert back.columns == df.columns
        assert back.exceptAll(df).count() == 0


def test_old_snapshots_read_under_the_current_schema(spark, sf0001, tmp_path):
    fact = Warehouse(spark, sf0001).fact
    old = str(tmp_path / "old")
    new = str(tmp_path / "new")
    fact.where("discharge_id % 2 = 0").drop("age_group").write.parquet(old)
    fact.where("discharge_id % 2 = 1").write.parquet(new)
    both = extracts.read_fact_snapshots(spark, [old, new])
    assert both.columns == FACT_COLUMNS
    assert both.count() == fact.count()
    assert both.where("discharge_id % 2 = 0 AND age_group IS NOT NULL").count() == 0
    kept = both.where("discharge_id % 2 = 1")
    assert kept.exceptAll(fact.where("discharge_id % 2 = 1")).count() == 0


def test_sanitize_job_nulls_bad_measures_and_stamps(spark, sf0001):
    out = jobs.sanitize_measures(spark, sf0001)
    fact = Warehouse(spark, sf0001).fact
    assert out.count() == fact.count()
    assert out.where("length_of_stay < 0 OR total_charges < 0 OR age < 0 OR age > 120").count() == 0
    assert out.where("changed AND updated_at IS NULL").count() == 0
    bad = fact.where("length_of_stay < 0 OR total_charges < 0 OR age < 0 OR age > 120").count()
    assert out.where("changed").count() == bad


def test_assigned_ids_are_new_and_distinct(spark, sf0001):
    out = jobs.assign_discharge_ids(spark, sf0001)
    top = Warehouse(spark, sf0001).fact.agg(F.max("discharge_id")).first()[0]
    ids = [r[0] for r in out.select("discharge_id").collect()]
    assert len(ids) == Warehouse(spark, sf0001).staging.count()
    assert len(set(ids)) == len(ids) and min(ids) == top + 1 and max(ids) == top + len(ids)


def test_a_load_killed_inside_two_steps_ends_like_an_uninterrupted_one(spark, sf0001, tmp_path, monkeypatch):
    w, now = Warehouse(spark, sf0001), datetime.datetime(2024, 5, 1)
    base = {"counties": w.counties, "facilities": w.facilities, "payers": w.payers, "discharges": w.fact}
    load = lambda folder: loads.run_load(spark, w.staging, str(tmp_path / folder), base, now, staging_is_scan=True)
    write = loads.write_snapshot
    for table in ("facilities", "discharges"):
        def write_part(df, path):
            if f"/{table}/" not in path:
                return write(df, path)
            df.limit(1).write.parquet(path)
            raise InterruptedError
        monkeypatch.setattr(loads, "write_snapshot", write_part)
        with pytest.raises(InterruptedError):
            load("stopped")
    monkeypatch.setattr(loads, "write_snapshot", write)
    resumed, single = load("stopped"), load("single")
    for name in loads.STEPS:
        assert resumed[name].count() == single[name].count()
        assert resumed[name].exceptAll(single[name]).count() == 0


def test_charge_corrections_keep_other_rows(spark, sf0001):
    report, fact = jobs.merge_charge_corrections(spark, sf0001), Warehouse(spark, sf0001).fact
    old = report.join(fact.select("discharge_id", "total_charges"), "discharge_id")
    assert report.where("changed").count() > 0
    assert old.where("NOT old_charges <=> total_charges OR changed = (old_charges <=> new_charges)").count() == 0


def test_merge_on_trace_key_is_idempotent_for_keyed_rows(spark, sf0001):
    out = jobs.merge_batch_on_source_row(spark, sf0001)
    assert out.where("source_row_id IS NOT NULL AND from_batch AND rows <> 1").count() == 0
    keyed_new = out.where("source_row_id IS NOT NULL AND from_batch").select("source_row_id")
    existing = Warehouse(spark, sf0001).fact.select("source_row_id")
    assert keyed_new.join(existing, "source_row_id").count() == 0
