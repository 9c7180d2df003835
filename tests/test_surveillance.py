"""Alerts, drift, late reports and forecasts on rows made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest

from tests import builders as B
from wardbook.plans import surveillance as S

MONDAY = dt.date(2022, 1, 3)


def weeks(diagnosis, counts):
    return [{"primary_diagnosis": diagnosis, "admission_date": MONDAY + dt.timedelta(7 * w + i % 7)} for w, n in enumerate(counts) for i in range(n)]


def test_surge_needs_more_than_three_deviations(spark):
    # Eight weeks of 4, 4, 4, 4 and none: mean 2, deviation 2. Eight is exactly three deviations above, nine is more.
    rows = weeks("Flu", [4, 4, 4, 4, 0, 0, 0, 0, 8]) + weeks("flú", [0] * 20 + [1]) + weeks("Cough", [4, 0, 4, 0, 4, 0, 4, 0, 9]) + weeks("Rash", [0] * 8 + [4, 5])
    out = {(r.primary_diagnosis, (r.week_start - MONDAY).days // 7): r for r in S.diagnosis_surge_alerts(B.fact(spark, rows)).collect()}
    assert {k for k, r in out.items() if r.alert} == {("Cough", 8), ("Rash", 9)}
    assert out["Flu", 8].baseline_mean == out["Cough", 8].baseline_mean == 2 and out["Flu", 3].baseline_mean is None
    assert out["Rash", 8].baseline_mean == 0 and out["Rash", 9].baseline_mean == 0.5 and out["Flu", 20].admissions == 1


def test_drift_between_no_change_and_nothing_in_common(spark):
    month = lambda m, *labels: [{"payer_raw": p, "received_at": dt.datetime(2022, m, 5)} for p in labels]
    rows = month(1, "Medicare", "HMO", " ") + month(2, "MEDICARE", "hmo ", None) + month(3, "01", "02") + month(5, "medicare", "01")
    out = {r.batch_month.month: r for r in S.check_batch_drift(B.staging(spark, rows), ["payer_raw"]).collect()}
    assert [(m, out[m].unseen_records, out[m].distance) for m in (1, 2, 3)] == [(1, None, None), (2, 0, 0.0), (3, 2, 1.0)]
    # Earlier: two of eight each for medicare, hmo and blank, one for 01 and 02. Overlap with a half each: 2/8 + 1/8.
    assert out[5].distance == pytest.approx(1 - 3 / 8) and out[5].unseen_records == 0


def test_nowcast_makes_up_for_late_reports(spark):
    r, today, rows = random.Random(5), dt.date(2022, 6, 29), []
    for day in range(300):
        for _ in range(12):
            discharged = today - dt.timedelta(day - 20)
            at = dt.datetime.combine(discharged, dt.time(3)) + dt.timedelta(r.choice([0, 3, 9, 20, 45]))
            rows.append({"source_row_id": f"k{len(rows)}", "discharge_date_raw": discharged.isoformat(), "received_at": at})
    rows += [x | {"received_at": x["received_at"] + dt.timedelta(30)} for x in rows[::3]]  # delivered twice, the same stays
    out = S.nowcast_weekly_discharges(B.staging(spark, rows), today).orderBy("week_start").collect()
    assert len(out) == 12 and out[-1].week_start == dt.date(2022, 6, 20) and {o.eventual for o in out} == {84}
    assert out[-1].reported < 45 and all(o.estimate >= o.reported for o in out)
    # A tenth of the error without an estimate, besides the chance in how many reports are early.
    assert sum((o.estimate - 84) ** 2 for o in out) < 0.1 * sum((o.reported - 84) ** 2 for o in out) + 84 * 12


def test_forecast_follows_weekdays_and_a_lasting_change(spark):
    last, r = dt.date(2022, 12, 3), np.random.default_rng(3)
    day = lambda i: last + dt.timedelta(int(i))
    steady = [(2, i) for i in range(-363, 29) for _ in range(r.poisson(6 if day(i).weekday() < 5 else 2))]
    grown = [(3, i) for i in range(-363, 29) for _ in range(r.poisson(2 if i < -120 else 9))]
    rows = steady + grown + [(2, -900), (4, 5)]
    fact = B.fact(spark, [{"facility_id": f, "admission_date": day(i)} for f, i in rows])
    facilities = B.facilities(spark, [(2, "North", "N1"), (3, "South", "s1"), (4, "New", "W1")])
    out = S.forecast_county_admissions(fact, facilities, B.counties(spark, [("N1", "North"), ("S1", "South"), ("W1", "West")]), last).collect()
    assert {o.county_name for o in out} == {"North", "South"} and len(out) == 56 and all(o.forecast >= 0 for o in out)
    north = {o.day: o for o in out if o.county_name == "North"}
    assert all((o.forecast > 4.5) == (d.weekday() < 5) for d, o in north.items())
    assert {d: o.admissions for d, o in north.items()} == {day(i): sum(x == (2, i) for x in rows) for i in range(1, 29)}
    assert 7.5 < np.mean([o.forecast for o in out if o.county_name == "South"]) < 10.5
