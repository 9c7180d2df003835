"""Integrity rules on small made-up tables with known violations."""

import datetime as dt

from tests import builders as B
from wardbook.plans import integrity

T0 = dt.datetime(2023, 1, 1)


def _tables(spark, fact_rows):
    counties = B.counties(spark, [("UNK", "Unknown"), ("K1", "Kings"), ("k1x", "KINGS")])
    facilities = B.facilities(spark, [(1, "UNK", "Unknown Facility", "UNK"), (2, None, "Mercy", "K1"),
                                      (3, None, "MERCY", "K9"), (4, None, "X" * 300, "k1")])
    payers = spark.createDataFrame([(p, p, T0) for p in ["Medicare", "Other"]],
                                   "payer_code string, display_name string, created_at timestamp")
    return {"counties": counties, "facilities": facilities, "payers": payers,
            "discharges": B.fact(spark, fact_rows)}


def test_column_rules_count_each_violation(spark):
    t = _tables(spark, [{"age": -1, "payer": "Medicare"}, {"length_of_stay": 70000, "payer": "Unknown"},
                        {"gender": "Non-binary!!", "payer": None}])
    got = {(r["table_name"], r["rule"]): r["violations"] for r in integrity.check_columns(t).collect()}
    assert got[("facilities", "max_length:facility_name")] == 1
    assert got[("discharges", "range:age")] == 1
    assert got[("discharges", "range:length_of_stay")] == 1
    assert got[("discharges", "max_length:gender")] == 1
    assert got[("counties", "not_null:county_code")] == 0
    assert len(got) == 31


def test_unique_keys_ignore_case_and_accents(spark):
    t = _tables(spark, [{}, {}])
    got = {(r["table_name"], r["key_column"]): (r["violations"], r["duplicate_values"])
           for r in integrity.check_unique(t).collect()}
    assert got[("counties", "county_name")] == (2, 1)
    assert got[("facilities", "facility_name")] == (2, 1)
    assert got[("discharges", "discharge_id")] == (0, 0)


def test_foreign_keys_report_orphans(spark):
    t = _tables(spark, [{"facility_id": 2, "payer": "medicare"}, {"facility_id": 99, "payer": "Unknown"},
                        {"facility_id": 99, "payer": None}])
    got = {(r["child_table"], r["child_column"]): (r["violations"], r["missing_keys"])
           for r in integrity.check_foreign_keys(t["counties"], t["facilities"], t["payers"], t["discharges"]).collect()}
    assert got[("facilities", "county_code")] == (1, 1)
    assert got[("discharges", "facility_id")] == (2, 1)
    assert got[("discharges", "payer")] == (1, 1)


def test_cascade_keeps_references_and_orphans(spark):
    counties = B.counties(spark, [("K1", "Kings"), ("K123", "Big"), ("NEWYOR", "New York")])
    facilities = B.facilities(spark, [(1, "a", "K1"), (2, "b", "K7"), (3, "c", "NEWYOR"), (4, "d", "K123")])
    report, new_c, new_f = integrity.cascade_county_recode(counties, facilities)
    assert sorted(r[0] for r in new_c.select("county_code").collect()) == ["K001", "K123", "NEWYOR"]
    assert {r["facility_id"]: r["county_code"] for r in new_f.collect()} == {1: "K001", 2: "K7", 3: "NEWYOR", 4: "K123"}
    assert report.count() == 7


def test_restricted_delete_is_all_or_nothing(spark):
    counties = B.counties(spark, [("K1", "Kings"), ("K2", "Queens"), ("NEWYOR", "New York")])
    used = B.facilities(spark, [(1, "a", "k1")])
    report, after = integrity.restrict_county_delete(counties, used)
    assert {r["county_code"]: (r["referencing_facilities"], r["deleted"]) for r in report.collect()} == {
        "K1": (1, False), "K2": (0, False)}
    assert after.count() == 3
    free = B.facilities(spark, [(1, "a", "NEWYOR")])
    report, after = integrity.restrict_county_delete(counties, free)
    assert all(r["deleted"] for r in report.collect())
    assert [r[0] for r in after.select("county_code").collect()] == ["NEWYOR"]


def test_rule_breakers_are_the_rows_that_the_checks_count(spark):
    t = _tables(spark, [{"age": -1, "payer": "MEDICARE"}, {"length_of_stay": -2, "payer": "Unknown"}, {"facility_id": 99},
                        {"discharge_id": 3, "payer": "Other"}, {"payer": None}])
    found = integrity.rule_breakers(t).groupBy("table_name", "rule").count().collect()
    counted = [(r.table_name, r.rule, r.violations) for r in integrity.check_columns(t).collect()]
    counted += [(r.table_name, f"unique:{r.key_column}", r.violations) for r in integrity.check_unique(t).collect()]
    counted += [(r.child_table, f"foreign_key:{r.child_column}", r.violations) for r in integrity.check_foreign_keys(
        t["counties"], t["facilities"], t["payers"], t["discharges"]).collect()]
    counted += [("discharges", r.rule, r.violations) for r in integrity.check_ranges(t["discharges"]).collect()]
    assert {tuple(r) for r in found} == {c for c in counted if c[2]}
    marked = integrity.with_broken_rules(t["discharges"], integrity.rule_breakers(t)).collect()
    assert {r.discharge_id: r.broken_rules for r in marked} == {
        1: ["chk_age_range", "range:age"], 2: ["chk_los_nonneg", "foreign_key:payer", "range:length_of_stay"],
        3: ["foreign_key:facility_id", "unique:discharge_id"], 5: None}
