"""Episodes and readmissions on stays made up for the test."""

from datetime import date

from wardbook import schemas
from wardbook.plans import episodes


def tables(spark):
    stays = [(1, 7, "2022-01-01", "2022-01-05", "Flu"), (2, 8, "2022-01-06", "2022-01-08", "flu"),
             (3, 7, "2022-01-20", "2022-01-20", "FLU"), (4, 7, "2022-03-01", "2022-03-02", None),
             (5, 7, "2022-01-02", "2022-01-01", "Flu"), (6, 7, "2022-01-02", None, "Flu"), (7, 9, "2022-04-01", "2022-04-01", None)]
    day = lambda d: d and date.fromisoformat(d)
    fact = spark.createDataFrame([{"discharge_id": i, "facility_id": f, "admission_date": day(a), "discharge_date": day(b),
                                   "primary_diagnosis": dx} for i, f, a, b, dx in stays], schemas.DISCHARGES)
    links = spark.createDataFrame([(i, 1) for i in range(1, 7)] + [(7, None), (99, 1)], schemas.PATIENT_LINKS)
    return fact, links


def test_touching_stays_form_one_episode(spark):
    rows = sorted(episodes.build_care_episodes(*tables(spark)).collect())
    assert [(r.episode_start.isoformat(), r.episode_end.isoformat(), r.stays, r.facilities) for r in rows] == [
        ("2022-01-01", "2022-01-08", 2, 2), ("2022-01-20", "2022-01-20", 1, 1), ("2022-03-01", "2022-03-02", 1, 1)]


def test_readmissions_count_each_stay_once(spark):
    rows = {(r[0], r[1]): tuple(r[2:]) for r in episodes.facility_readmissions(*tables(spark)).collect()}
    assert rows == {(7, "FLU"): (2, 1, 1, 50.0), (8, "FLU"): (1, 1, 0, 100.0), (7, None): (1, 0, 0, 0.0)}


def test_pathways_count_each_patient_once_per_pair(spark):
    stays = [(1, "Flu", 1), (1, "flu", 9), (1, "Rash", 5), (2, "Flu", 3), (2, "Rash", 3), (3, "RASH", 1), (3, "Flu", 2), (3, "Cough", 8), (4, "Flu", 1), (None, "Flu", 1), (5, None, 1)]
    fact = spark.createDataFrame([{"discharge_id": i, "admission_date": date(2022, 1, d), "primary_diagnosis": dx} for i, (_, dx, d) in enumerate(stays)], schemas.DISCHARGES)
    links = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(stays)], schemas.PATIENT_LINKS)
    # Four patients have a diagnosed stay: all have flu, three a rash, one a cough.
    assert {tuple(r) for r in episodes.diagnosis_pathways(fact, links).collect()} == {
        ("Flu", "RASH", 1, 25.0, 0.3333), ("RASH", "Flu", 1, 33.33, 0.3333), ("RASH", "Cough", 1, 33.33, 1.3333), ("Flu", "Cough", 1, 25.0, 1.0)}
