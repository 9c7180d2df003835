"""Weekly admissions by watermark: weeks are emitted once, late records are dropped."""

import datetime as dt
import os

from tests import builders as B
from wardbook.streaming import jobs as S
from wardbook.streaming.sinks import EpochTable


def _land(spark, landing, name, rows):
    B.staging(spark, rows).coalesce(1).write.parquet(os.path.join(landing, name))


def test_weeks_finalise_and_late_records_drop(spark, tmp_path):
    # Made-up arrivals: a first batch in March, then one record for a January week
    # that arrives after the watermark has passed it.
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    feed = f"{landing}/*"
    _land(spark, landing, "b1", [{"facility_name_raw": "Mercy", "discharge_date_raw": d}
                                 for d in ["2022-01-03", "2022-01-04", "2022-03-01", "2022-03-20"]])
    S.weekly_admissions(S.staging_stream(spark, feed), out, ck, lateness="14 days")
    _land(spark, landing, "b2", [{"facility_name_raw": "Mercy", "discharge_date_raw": "2022-01-05"},
                                 {"facility_name_raw": "Mercy", "discharge_date_raw": "2022-04-30"}])
    S.weekly_admissions(S.staging_stream(spark, feed), out, ck, lateness="14 days")
    rows = {(r["week_start"], r["admissions"]) for r in EpochTable(out).read_all(spark, S.WEEKLY).collect()}
    # The January week was finalised with two admissions; the late third one is dropped.
    assert (dt.date(2022, 1, 3), 2) in rows
    assert all(d.weekday() == 0 for d, _ in rows)
    assert (dt.date(2022, 1, 3), 3) not in rows
    assert len([d for d, _ in rows if d == dt.date(2022, 1, 3)]) == 1
