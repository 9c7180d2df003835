"""Physical plan shapes that keep jobs cheap on large inputs."""

import contextlib
import datetime as dt
import io
import re

from tests import builders as B
from wardbook import jobs
from wardbook.functions.parsing import parse_charges
from wardbook.plans import analysis, cleaning, maintenance, reports
from wardbook.sources.tables import Warehouse


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_load_runs_no_python(spark, sf0001):
    w = Warehouse(spark, sf0001)
    text = plan(cleaning.load_discharges(w.staging, w.facilities, w.fact))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_analysis_scans_the_fact_once_and_collates_only_aggregates(spark, sf0001):
    text = plan(analysis.diagnosis_summary(Warehouse(spark, sf0001).fact))
    assert text.count("discharges.parquet") == 1
    # No sort-based collated grouping may sit directly on a scan of the fact.
    assert not re.search(r"SortAggregate[^\n]*\n(\s*\+- (Sort|Project|Filter)[^\n]*\n)*\s*\+- FileScan", text)


def test_county_reports_aggregate_before_a_broadcast_join(spark, sf0001):
    w = Warehouse(spark, sf0001)
    text = plan(analysis.county_burden(w.fact, w.facilities, w.counties))
    assert "BroadcastHashJoin" in text
    join_at = text.index("BroadcastHashJoin")
    assert "HashAggregate(keys=[facility_id" in text[join_at:]
    assert "SortMergeJoin" not in text[:join_at]


def test_top_k_per_county_is_limited_before_the_shuffle(spark, sf0001):
    text = plan(jobs.top_diagnoses_by_county(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_winner_per_key_is_an_aggregation_not_a_window(spark, sf0001):
    text = plan(jobs.latest_staging_versions(spark, sf0001))
    assert "Window" not in text
    assert "partial_min" in text


def test_latest_versions_sort_rows_in_bounded_portions(spark, monkeypatch):
    monkeypatch.setattr(maintenance, "SORTED_ROWS", 4)
    keys = ["a", " a ", "a", "b", "c", "c", "", None, *["often"] * 9]
    staging = B.staging(spark, [{"source_row_id": k, "total_charges_raw": str(i % 7), "received_at": B.T0 + dt.timedelta(days=i % 3)} for i, k in enumerate(keys)])
    latest = maintenance.latest_staging_versions(staging)
    # 14 rows have a key that comes again.
    assert re.search(r"hashpartitioning\(source_row_id.*, 4\), REPARTITION_BY_NUM", plan(latest))
    assert sorted((r.source_row_id, r.total_charges_raw, r.received_at.day, r.versions) for r in latest.collect()) == [
        ("a", "2", 3, 3), ("b", "3", 1, 1), ("c", "5", 3, 2), ("often", "0", 3, 9)]


def test_shares_of_small_amounts_are_exact(spark):
    pareto = lambda *charges: [(r.primary_diagnosis, r.cumulative_pct) for r in reports.charges_pareto_by_diagnosis(B.fact(
        spark, [{"primary_diagnosis": d, "total_charges": c} for d, c in charges])).orderBy("position").collect()]
    assert pareto(("a", "1.00"), ("b", "0.50")) == [("a", 66.67), ("b", 100.0)]
    assert pareto(("a", "0.30"), ("b", "0.10")) == [("a", 75.0), ("b", 100.0)]


def test_charges_followed_by_a_line_feed_are_no_money(spark):
    texts = spark.createDataFrame([("12.50\n",), ("12.50",), ("12\n.50",)], "c string")
    assert [r[0] and str(r[0]) for r in texts.select(parse_charges("c")).collect()] == [None, "12.50", None]
