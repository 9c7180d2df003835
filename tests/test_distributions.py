"""Sketch-based and distributed-quantile jobs against brute force."""

import random
from decimal import Decimal

import numpy as np
import pytest
from tests.compare import duckdb_rows
from wardbook import jobs
from wardbook.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_with_a_hot_group_and_ties(spark):
    rnd = random.Random(7)
    data = []
    for g, n in [("hot", 30000), ("small", 7), ("one", 1), (None, 50)]:
        for _ in range(n):
            v = rnd.choice([0.0, 1.0, 2.0]) if rnd.random() < 0.3 else round(rnd.uniform(-10, 1000), 2)
            data.append((g, v))
    data.append(("nullonly", None))
    df = spark.createDataFrame(data, "g string, v double")
    for limit in (100_000, 20):
        # The default sends every group to the direct path; 20 sends the large ones to refinement.
        got = {r["g"]: r for r in exact_quantiles(df, "g", "v", [0.1, 0.5, 0.9], ["a", "b", "c"],
                                                  small_group_limit=limit).collect()}
        _check(got, data)


def _check(got, data):
    assert "nullonly" not in got
    for g in ["hot", "small", "one", None]:
        vals = np.array([v for k, v in data if k == g and v is not None])
        for name, p in [("a", 0.1), ("b", 0.5), ("c", 0.9)]:
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-9)
        assert got[g]["n"] == len(vals)


def test_exact_quantiles_survive_a_coarse_sketch(spark):
    # A tiny sketch accuracy makes the brackets miss; the fallback keeps results exact.
    data = [("g", float(i % 97)) for i in range(5000)]
    df = spark.createDataFrame(data, "g string, v double")
    got = exact_quantiles(df, "g", "v", [0.5, 0.9], ["p50", "p90"], accuracy=10, small_group_limit=10).first()
    vals = np.array([v for _, v in data])
    assert got["p50"] == pytest.approx(np.quantile(vals, 0.5))
    assert got["p90"] == pytest.approx(np.quantile(vals, 0.9))


def _exact(folder, sql):
    return {r[0]: r[1:] for r in duckdb_rows(folder, sql)[1]}


def test_approx_distinct_diagnoses_within_5_percent(spark, sf001):
    exact = _exact(sf001, """
      WITH j AS (SELECT c.county_name, d.primary_diagnosis FROM discharges d
                 JOIN facilities f ON d.facility_id = f.facility_id
                 JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code)))
      SELECT min(county_name), count(*), count(DISTINCT lower(strip_accents(primary_diagnosis)))
      FROM j GROUP BY lower(strip_accents(county_name))""")
    got = {r[0]: r[1:] for r in jobs.approx_distinct_diagnoses_by_county(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (rows, distinct) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - distinct) <= 0.05 * distinct


def test_approx_distinct_records_within_5_percent(spark, sf001):
    exact = _exact(sf001, """
      SELECT min(nullif(trim(facility_name_raw, ' '), '')), count(*),
             count(DISTINCT nullif(trim(source_row_id, ' '), ''))
      FROM stg_discharges GROUP BY lower(strip_accents(nullif(trim(facility_name_raw, ' '), '')))""")
    got = {r[0]: r[1:] for r in jobs.approx_distinct_records_by_facility(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (rows, distinct) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - distinct) <= 0.05 * distinct


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    vals = {}
    for dx, v in duckdb_rows(sf001, """
        SELECT min(primary_diagnosis) OVER (PARTITION BY lower(strip_accents(primary_diagnosis))), total_charges
        FROM discharges WHERE total_charges IS NOT NULL""")[1]:
        vals.setdefault(dx, []).append(float(v))
    for r in jobs.approx_charge_quantiles_by_diagnosis(spark, sf001).collect():
        xs = np.sort(np.array(vals[r["primary_diagnosis"]]))
        n = len(xs)
        assert r["charged_rows"] == n
        for q, p in [(r["p50"], 0.5), (r["p90"], 0.9)]:
            below = int((xs < q).sum())
            exact_q = np.quantile(xs, p)
            assert abs(below - p * n) <= 0.01 * n + 1 or abs(q - exact_q) <= 0.05 * abs(exact_q)


def test_heavy_hitters_cover_every_diagnosis_above_one_percent(spark, sf001):
    shares = _exact(sf001, """
      WITH s AS (SELECT nullif(trim(primary_diagnosis_raw, ' '), '') AS dx FROM stg_discharges)
      SELECT min(dx), count(*) * 100.0 / (SELECT count(*) FROM stg_discharges) FROM s WHERE dx IS NOT NULL
      GROUP BY lower(strip_accents(dx))""")
    got = {r[0]: r[1] for r in jobs.heavy_hitter_diagnoses(spark, sf001).collect()}
    for dx, (share,) in shares.items():
        if share >= 1.0:
            assert dx in got and abs(got[dx] - share) <= 0.1
        if share < 0.9:
            assert dx not in got
