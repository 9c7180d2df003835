"""Learned jobs: stay prediction quality, cost segments, and name clustering."""

import itertools

import pytest

from tests import builders as B
from tests.conftest import data_dir
from wardbook.operators.clustering import cluster_names
from wardbook.plans import models
from wardbook.sources.tables import Warehouse


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_stay_model_beats_the_diagnosis_mean_on_the_holdout(spark, size):
    fact = Warehouse(spark, f"{data_dir()}/{size}").fact
    pred = models.predict_length_of_stay(fact)
    assert pred.count() == fact.count()
    assert pred.where("predicted_los IS NULL OR predicted_los < 0").count() == 0
    err = models.holdout_errors(fact, pred).first()
    assert err["holdout_rows"] > 0
    assert err["model_mae"] <= err["baseline_mae"]


def test_cost_segments_cover_every_diagnosis_with_means(spark, sf001):
    fact = Warehouse(spark, sf001).fact
    seg = models.segment_diagnoses_by_cost(fact, k=4)
    rows = seg.collect()
    assert {r["segment"] for r in rows} <= {0, 1, 2, 3}
    assert len({r["primary_diagnosis"] for r in rows}) == len(rows)
    by_seg = {}
    for r in rows:
        by_seg.setdefault(r["segment"], []).append(r["avg_charges"])
    means = [sum(v) / len(v) for _, v in sorted(by_seg.items())]
    assert means[0] == min(means)


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_clusters(rows, k):
    import unicodedata

    def std(n):
        n = "".join(ch for ch in unicodedata.normalize("NFD", n) if not unicodedata.combining(ch))
        return n.upper().replace(" ", "")
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in itertools.combinations(rows, 2):
        if a[2] == b[2] and _levenshtein(std(a[1]), std(b[1])) <= k:
            ra, rb = find(a[0]), find(b[0])
            parent[max(ra, rb)] = min(ra, rb)
    return {r[0]: find(r[0]) for r in rows}


def test_clusters_match_pairwise_brute_force(spark):
    # Made-up hospital names: one-letter variants, spacing, accents, a chain, other counties.
    names = [(1, "Saint Mary", "K1"), (2, "Saint Mery", "K1"), (3, "SaintMary", "K1"), (4, "Saint Máry", "K1"),
             (5, "Saint Merz", "K1"), (6, "Hope General", "K1"), (7, "Saint Mary", "K2"), (8, "ab", "K3"),
             (9, "ba", "K3"), (10, "abc", "K3"), (11, "Hospital 1", "K4"), (12, "Hospital 2", "K4"),
             (13, "Hospital 12", "K4")]
    fac = B.facilities(spark, names)
    got = {r["facility_id"]: (r["cluster_id"], r["cluster_size"]) for r in cluster_names(fac, 1).collect()}
    want = _brute_clusters(names, 1)
    assert {k: v[0] for k, v in got.items()} == want
    for fid, (cid, size) in got.items():
        assert size == sum(1 for v in want.values() if v == cid)


def test_clusters_on_the_facility_table_match_brute_force(spark, sf0001):
    fac = Warehouse(spark, sf0001).facilities
    rows = [(r["facility_id"], r["facility_name"], r["county_code"]) for r in fac.collect()]
    got = {r["facility_id"]: r["cluster_id"] for r in cluster_names(fac, 1).collect()}
    assert got == _brute_clusters(rows, 1)
