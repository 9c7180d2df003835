"""County histories, change feeds and resubmitted months on rows made up for the test."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests import builders as B
from wardbook import schemas
from wardbook.plans import histories

D = dt.date


def test_periods_follow_the_monthly_loads(spark):
    load = lambda month, *rows: [{"facility_name_raw": n, "county_code_raw": c, "received_at": dt.datetime(2022, month, 20)} for n, c in rows]
    staging = B.staging(spark, load(2, ("mercy", "K2"), ("MERCY", "K2"), ("Mercy", "K1")) + load(3, ("Mercy", "k2"), ("Other", "K1")) + load(5, ("Mercy", "K1")) + load(6, ("Mercy", "nowhere")))
    counties = B.counties(spark, [("K1", "One"), ("K2", "Two"), ("UNK", "Unknown")])
    facilities = B.facilities(spark, [(7, "Mercy", "K1"), (8, "Quiet", "K2")])
    history = histories.facility_county_history(staging, counties, facilities)
    fact = B.fact(spark, [{"facility_id": f, "admission_date": d} for f, d in [
        (7, D(2020, 1, 1)), (7, D(2022, 1, 31)), (7, D(2022, 2, 1)), (7, D(2022, 4, 30)), (7, D(2022, 5, 1)), (7, D(2022, 7, 1)), (7, None), (8, D(2022, 1, 1)), (9, D(2022, 1, 1))]])
    assert {tuple(r) for r in histories.admissions_by_period(fact, history).collect()} == {
        (7, "K1", None, D(2022, 1, 31), 2), (7, "K2", D(2022, 2, 1), D(2022, 4, 30), 2), (7, "K1", D(2022, 5, 1), D(2022, 5, 31), 1),
        (7, "UNK", D(2022, 6, 1), None, 1), (8, "K2", None, None, 1)} and history.count() == 5


def test_applying_a_feed_gives_the_new_load(spark):
    old = B.fact(spark, [{"discharge_id": i, "payer": "HMO" if i % 3 else None, "total_charges": i} for i in range(1, 60)])
    new = B.fact(spark, [{"discharge_id": i, "payer": "HMO" if i % 3 and i != 10 else None, "total_charges": i + (i in (10, 20)), "gender": "Male" if i == 30 else None,
                          "created_at": dt.datetime(2024, 1, 1)} for i in range(5, 70)])
    feed = histories.change_feed(old, new, block=8)
    changed = {r.discharge_id: r.changed_columns for r in feed.where("change = 'changed'").collect()}
    assert changed == {10: "payer,total_charges", 20: "total_charges", 30: "gender"}
    assert Counter(r.change for r in feed.collect()) == {"removed": 4, "inserted": 10, "changed": 3}
    values = lambda df: {tuple(r) for r in df.drop("created_at", "updated_at").collect()}
    assert values(histories.apply_feed(old, feed)) == values(new)
    assert histories.change_feed(new, new.withColumn("created_at", F.current_timestamp())).count() == 0


def test_resubmitted_month_replaces_only_itself(spark):
    fact = B.fact(spark, [{"facility_id": f, "admission_date": d} for f, d in [(2, D(2022, 1, 5)), (2, D(2022, 1, 9)), (2, D(2022, 2, 1)), (3, D(2022, 1, 5)), (2, None)]])
    delivered = B.fact(spark, [{"discharge_id": 100 + i, "facility_id": f, "admission_date": d} for i, (f, d) in enumerate(
        [(2, D(2022, 1, 7)), (4, D(2022, 3, 1)), (1, D(2022, 1, 5)), (2, None), (None, D(2022, 1, 1))])])
    placed, aside = histories.split_submissions(delivered, B.facilities(spark, [(1, "unknown facility", "UNK"), (2, "Mercy", "K1")]))
    assert {r.discharge_id for r in aside.collect()} == {102, 103, 104}
    new, report = histories.replace_months(fact, placed)
    want = {(2, D(2022, 1, 1), 2, 1, True), (2, D(2022, 2, 1), 1, 1, False), (3, D(2022, 1, 1), 1, 1, False), (2, None, 1, 1, False), (4, D(2022, 3, 1), 0, 1, True)}
    assert {tuple(r) for r in report.collect()} == want and new.schema == schemas.DISCHARGES
    again, report = histories.replace_months(new, placed)
    assert all(r.rows_before == r.rows_after for r in report.collect()) and again.count() == new.count() == 5
