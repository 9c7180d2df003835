"""Streaming jobs: a stop and restart neither loses nor double-counts records, and
results do not depend on how arrivals were batched."""

import datetime as dt
import os
import shutil
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import builders as B
from tests.compare import duckdb_rows, same_rows
from wardbook import jobs
from wardbook.sources.tables import Warehouse
from wardbook.streaming import jobs as S
from wardbook.streaming import sinks
from wardbook.streaming.sinks import EpochTable


def _land_in_batches(spark, src_folder, landing, parts=3):
    """Yield after landing each of ``parts`` arrival-ordered slices of staging as its
    own folder under ``landing``, as a feed would deliver them."""
    order = Window.orderBy("received_at", "source_row_id")
    stg = Warehouse(spark, src_folder).staging.withColumn("_b", F.ntile(parts).over(order))
    for b in range(1, parts + 1):
        stg.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(landing, f"b{b}"))
        yield b


def test_restart_counts_every_record_once(spark, sf0001, tmp_path):
    landing = str(tmp_path / "landing")
    feed = f"{landing}/*"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    late_out, late_ck = str(tmp_path / "late"), str(tmp_path / "late_ck")
    latest_out, latest_ck = str(tmp_path / "latest"), str(tmp_path / "latest_ck")
    for _ in _land_in_batches(spark, sf0001, landing):
        S.arrivals_per_day(S.staging_stream(spark, feed, max_files_per_trigger=1), out, ck)
        S.late_arrivals(S.staging_stream(spark, feed), late_out, late_ck)
        S.latest_versions(S.staging_stream(spark, feed), latest_out, latest_ck)
    # A rerun with nothing new changes nothing.
    S.arrivals_per_day(S.staging_stream(spark, feed), out, ck)
    got = EpochTable(out).read_latest(spark, ["arrival_date"], S.ARRIVALS).collect()
    total = sum(r["records"] for r in got)
    assert total == Warehouse(spark, sf0001).staging.count()
    from wardbook.plans.sql import expected_sql
    _, want = duckdb_rows(sf0001, expected_sql()["stream_arrivals_per_day"])
    assert same_rows([tuple(r) for r in got], want)[0]
    _, want_late = duckdb_rows(sf0001, expected_sql()["stream_late_arrivals"])
    got_late = EpochTable(late_out).read_all(spark, S.LATE).collect()
    assert same_rows([tuple(r) for r in got_late], want_late)[0]
    _, want_latest = duckdb_rows(sf0001, expected_sql()["stream_latest_versions"])
    got_latest = EpochTable(latest_out).read_latest(spark, ["source_row_id"], S.LATEST).collect()
    assert same_rows([tuple(r) for r in got_latest], want_latest)[0]


def test_table_of_many_files_gives_what_one_file_gives(spark, sf0001, tmp_path):
    one, four = tmp_path / "one", tmp_path / "four"
    for root, files in ((one, 1), (four, 4)):
        w = Warehouse(spark, sf0001)
        (w.staging.repartition(files) if files > 1 else w.staging.coalesce(1)).write.parquet(f"{root}/stg_discharges.parquet")
        for name in ("discharges", "facilities"):
            shutil.copyfile(f"{sf0001}/{name}.parquet", root / f"{name}.parquet")
    for job, columns in ((jobs.stream_arrivals_per_day, "*"), (jobs.stream_late_arrivals, "*"), (jobs.stream_latest_versions, "*"),
                         (jobs.stream_running_payer_mix, "*"), (jobs.stream_unknown_facility_alerts, "*"),
                         (jobs.stream_weekly_admissions_watermark, "*"), (jobs.stream_load_discharges, "struct(* EXCEPT (discharge_id))")):
        found = [Counter(map(tuple, job(spark, str(root)).selectExpr(columns).collect())) for root in (sf0001, one, four)]
        assert found[0] == found[1] == found[2] and sum(found[0].values()) > 0, job.__name__


def test_replayed_epoch_overwrites_itself(spark, tmp_path):
    table = EpochTable(str(tmp_path / "t"))
    df = spark.createDataFrame([("a", 1)], "k string, v long")
    table.write(df, 0)
    table.write(df, 0)
    assert table.read_all(spark, df.schema).count() == 1


def test_merged_epochs_are_not_read_again(spark, tmp_path, monkeypatch):
    """Made-up counts: key k0 is only written by the first epoch, key all by every one.

    Each epoch is run twice, as after a crash before its commit.
    """
    monkeypatch.setattr(sinks, "MERGE_EVERY", 3)
    path, schema = str(tmp_path / "t"), "k string, v long"
    state = lambda n, v=None: spark.createDataFrame([("all", n), (f"k{n}", v or n + 10), (None, n)], schema)
    latest = lambda **until: dict(EpochTable(path).read_latest(spark, ["k"], state(0).schema, **until).collect())
    table = EpochTable(path, ["k"])
    for n in range(8):
        table.write(state(n), n)
        table.write(state(n), n)
        assert latest() == {"all": n, None: n} | {f"k{i}": i + 10 for i in range(n + 1)}
    EpochTable(path).write(state(0, 99), 0)
    assert latest()["k0"] == 10 and latest(until=1)["k0"] == 99


def test_stream_goes_on_from_merged_state(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for _ in _land_in_batches(spark, sf0001, landing, parts=5):
        S.latest_versions(S.staging_stream(spark, f"{landing}/*"), out, ck)
    from wardbook.plans.sql import expected_sql
    got = EpochTable(out).read_latest(spark, ["source_row_id"], S.LATEST).collect()
    assert same_rows([tuple(r) for r in got], duckdb_rows(sf0001, expected_sql()["stream_latest_versions"])[1])[0]
    assert len(os.listdir(f"{out}_merged")) == 2


def test_continuous_load_restart_adds_no_duplicates(spark, sf0001, tmp_path):
    w = Warehouse(spark, sf0001)
    out, ck = str(tmp_path / "fact"), str(tmp_path / "ck")
    stream = S.staging_stream(spark, sf0001, pattern="stg_discharges.parquet")
    S.continuous_load(stream, w.facilities, 10**6, out, ck)
    S.continuous_load(S.staging_stream(spark, sf0001, pattern="stg_discharges.parquet"), w.facilities, 10**6, out, ck)
    from wardbook.schemas import DISCHARGES
    loaded = EpochTable(out).read_all(spark, DISCHARGES)
    assert loaded.count() == w.staging.count()
    assert loaded.select("discharge_id").distinct().count() == loaded.count()
    lo, hi = loaded.agg(F.min("discharge_id"), F.max("discharge_id")).first()
    assert (lo, hi) == (10**6 + 1, 10**6 + loaded.count())


def test_bursts_and_corrections_do_not_depend_on_batches(spark, sf0001, tmp_path):
    """The feed of one table in five batches, each read by a process of its own, against the whole table at once."""
    landing, w = str(tmp_path / "landing"), Warehouse(spark, sf0001)
    paths = {name: (str(tmp_path / name), str(tmp_path / f"{name}_ck")) for name in ("bursts", "corrections")}
    for _ in _land_in_batches(spark, sf0001, landing, parts=5):
        S.delivery_bursts(S.staging_stream(spark, f"{landing}/*"), w.facilities, *paths["bursts"])
        S.match_corrections(S.staging_stream(spark, f"{landing}/*"), *paths["corrections"])
    from wardbook.plans.sql import expected_sql
    bursts = S.joined_bursts(EpochTable(paths["bursts"][0]).read_all(spark, S.BURSTS))
    corrections = EpochTable(paths["corrections"][0]).read_all(spark, S.CORRECTIONS)
    for name, got in (("stream_delivery_bursts", bursts), ("stream_match_corrections", corrections)):
        same, why = same_rows([tuple(r) for r in got.collect()], duckdb_rows(sf0001, expected_sql()[name])[1])
        assert same and got.count() > 0, why


def test_records_exactly_at_the_limits(spark, tmp_path):
    """Made-up deliveries 168 hours apart are two bursts; one 720 hours later still matches, and no later one."""
    start = dt.datetime(2022, 1, 1)
    hours = lambda key, *at: [{"facility_name_raw": "Mercy", "source_row_id": key, "received_at": start + dt.timedelta(hours=h), "total_charges_raw": str(c)} for h, c in at]
    B.staging(spark, hours("a", (0, 10), (167, 10), (335, 10), (335, 10), (720, 11))).write.parquet(str(tmp_path / "in"))
    facilities = B.facilities(spark, [(7, "MERCY", "K1")])
    stream = lambda: S.staging_stream(spark, str(tmp_path / "in"))
    S.delivery_bursts(stream(), facilities, str(tmp_path / "b"), str(tmp_path / "b_ck"))
    bursts = S.joined_bursts(EpochTable(str(tmp_path / "b")).read_all(spark, S.BURSTS)).orderBy("burst_start").collect()
    assert [r.records for r in bursts] == [2, 2, 1] and bursts[1].silent_since == start + dt.timedelta(hours=167)
    S.match_corrections(stream(), str(tmp_path / "c"), str(tmp_path / "c_ck"))
    found = EpochTable(str(tmp_path / "c")).read_all(spark, S.CORRECTIONS).collect()
    assert [(r.first_received_at, str(r.first_charges), str(r.new_charges)) for r in found] == [(start, "10.00", "11.00")]
    B.staging(spark, hours("a", (721, 12))).write.mode("append").parquet(str(tmp_path / "in"))
    S.match_corrections(stream(), str(tmp_path / "c"), str(tmp_path / "c_ck"))
    found = EpochTable(str(tmp_path / "c")).read_all(spark, S.CORRECTIONS).orderBy("received_at").collect()
    assert len(found) == 2 and found[1].first_received_at == start + dt.timedelta(hours=167)
