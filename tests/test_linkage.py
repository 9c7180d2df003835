"""Linking deliveries without a trace key, on records made up for the test."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from tests import builders as B
from wardbook.operators.joins import with_may_match
from wardbook.plans import linkage


def test_whichever_two_values_differ_a_block_is_left():
    assert all(any(not {a, b} & set(block) for block in linkage.BLOCKS) for a, b in itertools.combinations(linkage.COMPARED, 2))
    assert all(set(block) <= set(linkage.COMPARED) for block in linkage.BLOCKS)


def test_rows_meet_only_if_six_values_agree():
    assert all(len(set(block)) == 6 for block in linkage.BLOCKS)


def test_a_filter_loses_no_key_and_lets_few_others_through(spark, tmp_path):
    spark.range(0, 60_000, 3).select(F.xxhash64("id").alias("hash")).write.parquet(f"{tmp_path}/keys")
    keys = spark.read.parquet(f"{tmp_path}/keys")
    rows = with_may_match(spark.range(60_000), F.xxhash64("id"), keys)
    assert rows.columns == ["id", "may_match"] and rows.count() == 60_000
    assert rows.where("id % 3 = 0 AND NOT may_match").count() == 0
    assert rows.where("id % 3 != 0 AND may_match").count() < 1_000
    nothing = F.lit(None).cast("long")
    assert with_may_match(spark.range(5), nothing, keys).where("may_match").count() == 0
    assert with_may_match(spark.range(5), F.xxhash64("id"), keys.limit(0)).where("may_match").count() == 0


def test_links_match_comparing_all_pairs(spark):
    r, rows = random.Random(8), []
    record = lambda: {"facility_name_raw": r.choice(["Mercy", "North", None]), "admission_date_raw": f"2022-01-{r.randrange(1, 9):02d}",
                      "discharge_date_raw": f"2022-02-{r.randrange(1, 9):02d}", "age_raw": str(r.randrange(30, 40)), "gender_raw": r.choice("MF"),
                      "race_ethnicity_raw": r.choice(["White", "Black"]), "primary_diagnosis_raw": r.choice(["Flu", "Rash", ""]),
                      "payer_raw": r.choice(["HMO", "Medicare"]), "total_charges_raw": str(r.randrange(100, 110))}
    known = [record() | {"source_row_id": f"k{i:03d}"} for i in range(150)]
    known += [known[5] | {"source_row_id": "k000b"}]
    for i in range(120):
        changed = dict(r.choice(known), source_row_id=None)
        for name in r.sample([c for c in changed if c != "source_row_id"], r.choice([0, 1, 2, 3])):
            changed[name] = record()[name]
        rows.append(changed | {"facility_name_raw": (changed["facility_name_raw"] or "").upper()})
    rows += [rows[0], {}]
    staging = B.staging(spark, known + [x | {"received_at": dt.datetime(2023, 2, 1)} for x in rows])
    table = linkage.compared_values(staging.withColumn("trace_key", F.col("source_row_id"))).collect()
    best = []
    for a in (t for t in table if t.trace_key is None):
        score = [(-sum(a[c] is not None and a[c] == b[c] for c in linkage.COMPARED), b.trace_key) for b in table if b.trace_key]
        n, key = min(score)
        best.append((key, -n) if -n >= 7 else (None, None))
    out = linkage.link_untraced(linkage.compared_values(staging.withColumn("trace_key", F.col("source_row_id"))))
    assert sorted(((r.linked_key, r.agreeing) for r in out.collect()), key=str) == sorted(best, key=str)
    assert 60 < sum(k is not None for k, _ in best) < 122


def test_quality_counts_found_keys_and_right_links(spark):
    links = spark.createDataFrame([("a", "a"), ("b", "c"), ("d", None), (None, "e"), (None, None)], "lost string, linked_key string")
    assert linkage.link_quality(links, "lost").first() == (1 / 3, 1 / 3)
