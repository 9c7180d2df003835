"""Dimension and analysis rules on small made-up tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests import builders as B
from wardbook.plans import analysis, dimensions as dims, loads, qa
from wardbook.plans.cleaning import load_discharges, resolve_facility_ids


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def test_code_collision_keeps_one_name_per_code(spark):
    stg = B.staging(spark, [{"county_name_raw": "Green Hill"}, {"county_name_raw": "Green Haven"}])
    out = dims.build_counties(stg, B.counties(spark, [("UNK", "Unknown")]))
    got = rows(out, "county_code", "county_name", "is_new")
    assert ("GREENH", "Green Hill", True) in got
    assert len([r for r in got if r[0] == "GREENH"]) == 1


def test_two_codes_one_name_resolve_to_one_county(spark):
    stg = B.staging(spark, [{"county_code_raw": "K1", "county_name_raw": "Kings"},
                            {"county_code_raw": "K2", "county_name_raw": "Kings"},
                            {"county_name_raw": "Kings"}])
    out = dims.build_counties(stg, B.counties(spark, [("UNK", "Unknown")]))
    assert rows(out.where("county_name = 'Kings'"), "county_code") == [("K1",)]


def test_rename_keeps_created_at(spark):
    stg = B.staging(spark, [{"county_code_raw": "K1", "county_name_raw": "Kings County"}])
    out = dims.build_counties(stg, B.counties(spark, [("K1", "Kings")]))
    assert rows(out, "county_code", "county_name", "is_new") == [("K1", "Kings County", False)]


def test_facility_in_two_counties_takes_the_busier_real_one(spark):
    cty = B.counties(spark, [("UNK", "Unknown"), ("K1", "One"), ("K2", "Two")])
    stg = B.staging(spark, [{"facility_name_raw": "Mercy", "county_code_raw": "K1"}]
                    + [{"facility_name_raw": "Mercy", "county_code_raw": "K2"}] * 2
                    + [{"facility_name_raw": "Mercy"}] * 5)
    fac = dims.build_facilities(stg, cty, B.facilities(spark, [(1, "UNK", "Unknown Facility", "UNK")]))
    assert rows(fac.where("facility_name = 'Mercy'"), "county_code", "is_new", "facility_id") == [("K2", True, 2)]


def test_case_and_accent_variants_are_one_facility(spark):
    cty = B.counties(spark, [("UNK", "Unknown")])
    stg = B.staging(spark, [{"facility_name_raw": n} for n in ["Mercy", "MERCY", "Mércy"]])
    fac = dims.build_facilities(stg, cty, B.facilities(spark, [(1, "UNK", "Unknown Facility", "UNK")]))
    assert rows(fac.where("is_new"), "facility_name") == [("MERCY",)]


def test_frozen_dimension_matches_ignoring_spaces_then_unknown(spark):
    fac = B.facilities(spark, [(1, "UNK", "Unknown Facility", "UNK"), (7, None, "St Mary", "K1")])
    stg = B.staging(spark, [{"facility_name_raw": n} for n in ["stmary", "Elsewhere", None, " St Mary "]])
    got = resolve_facility_ids(stg, fac).select("facility_name_raw", "facility_id", "match_tier").collect()
    assert sorted((r[0] or "", r[1], r[2]) for r in got) == [
        ("", 1, 3), (" St Mary ", 7, 1), ("Elsewhere", 1, 3), ("stmary", 7, 2)]


def test_reloading_a_batch_doubles_the_fact_but_not_dimensions(spark, tmp_path):
    stg = B.staging(spark, [{"facility_name_raw": "Mercy", "county_name_raw": "Kings", "source_row_id": "1"},
                            {"facility_name_raw": "Hope", "county_name_raw": "Queens", "source_row_id": "2"}])
    first = loads.run_load(spark, stg, str(tmp_path / "a"))
    second = loads.run_load(spark, stg, str(tmp_path / "b"), base=first)
    assert second["counties"].count() == first["counties"].count()
    assert rows(second["facilities"], "facility_id", "facility_name") == rows(first["facilities"], "facility_id",
                                                                               "facility_name")
    assert second["discharges"].count() == 2 * first["discharges"].count()
    ids = [r[0] for r in second["discharges"].select("discharge_id").collect()]
    assert len(set(ids)) == len(ids)


def test_rank_ties_share_a_rank(spark):
    f = B.fact(spark, [{"primary_diagnosis": "A"}] * 3 + [{"primary_diagnosis": "B"}] * 3
               + [{"primary_diagnosis": "C"}])
    out = analysis.diagnosis_summary(f, limit=None)
    assert rows(out, "primary_diagnosis", "diagnosis_rank") == [("A", 1), ("B", 1), ("C", 3)]


def test_nulls_do_not_count_in_a_mean(spark):
    f = B.fact(spark, [{"primary_diagnosis": "A", "total_charges": "10.00"},
                       {"primary_diagnosis": "A", "total_charges": "10.01"},
                       {"primary_diagnosis": "A"}])
    r = analysis.diagnosis_summary(f).first()
    assert (r["total_admissions"], r["avg_charges"]) == (3, 10.01)


def test_percentile_ties(spark):
    cty = B.counties(spark, [("K1", "A"), ("K2", "B"), ("K3", "C"), ("K4", "D")])
    fac = B.facilities(spark, [(1, "a", "K1"), (2, "b", "K2"), (3, "c", "K3"), (4, "d", "K4")])
    f = B.fact(spark, [{"facility_id": 1}] + [{"facility_id": 2}] * 2 + [{"facility_id": 3}] * 2
               + [{"facility_id": 4}] * 4)
    out = analysis.county_burden(f, fac, cty)
    assert rows(out, "county_name", "burden_percentile") == [("A", 0.0), ("B", 1 / 3), ("C", 1 / 3), ("D", 1.0)]


def test_shares_are_not_forced_to_100(spark):
    f = B.fact(spark, [{"payer": p} for p in ["Medicare", "Medicaid", "Other"]])
    assert {r["pct_of_total"] for r in analysis.payer_mix(f).collect()} == {33.33}


def test_top_five_tie_breaks_by_label(spark):
    cty = B.counties(spark, [("K1", "A")])
    fac = B.facilities(spark, [(1, "a", "K1")])
    f = B.fact(spark, [{"primary_diagnosis": d} for d in "FEDCBA"])
    out = analysis.top_diagnoses_by_county(f, fac, cty)
    assert rows(out, "primary_diagnosis") == [(d,) for d in "ABCDE"]


def test_empty_staging(spark, tmp_path):
    stg = B.staging(spark, [])
    empty_fact = B.fact(spark, [])
    fac = B.facilities(spark, [(1, "UNK", "Unknown Facility", "UNK")])
    cty = B.counties(spark, [("UNK", "Unknown")])
    assert analysis.diagnosis_summary(empty_fact).count() == 0
    assert rows(qa.qa_row_counts(stg, empty_fact), "metric", "value") == [("fact_rows_loaded", 0), ("staging_rows", 0)]
    assert tuple(qa.qa_unknown_counts(empty_fact).first()) == (None, None, None, None)
    assert tuple(qa.qa_facility_coverage(empty_fact, fac).first()) == (0, None, None)
    assert qa.qa_top_burden(empty_fact, fac, cty).count() == 0
    assert load_discharges(stg, fac).count() == 0


def test_load_keeps_one_row_per_staging_row_and_range_rules(spark):
    # Made-up dirty rows, one per kind of defect.
    stg = B.staging(spark, [
        {"facility_name_raw": " Mercy ", "admission_date_raw": "2022-01-01", "discharge_date_raw": "2022-01-05",
         "length_of_stay_raw": "-2", "age_raw": "130", "total_charges_raw": "-5.00", "source_row_id": " 9 "},
        {"facility_name_raw": None, "age_raw": "unk", "total_charges_raw": "$1,000.10"},
        {"facility_name_raw": "Nowhere", "gender_raw": "F"},
    ] * 2)
    fac = B.facilities(spark, [(1, "UNK", "Unknown Facility", "UNK"), (5, None, "Mercy", "K1")])
    out = load_discharges(stg, fac, None)
    assert out.count() == 6
    got = rows(out, "facility_id", "length_of_stay", "age", "age_group", "total_charges", "source_row_id")
    assert got.count((5, 4, None, "65+", None, "9")) == 2
    assert got.count((1, None, None, None, Decimal("1000.10"), None)) == 2
    ids = [r[0] for r in out.select("discharge_id").collect()]
    assert len(set(ids)) == 6 and min(ids) >= 1
    assert out.where(F.col("updated_at").isNotNull()).count() == 0
