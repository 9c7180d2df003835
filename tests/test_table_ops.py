"""Table maintenance operators on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.operators.keys import assign_ids_above, dense_ids_above
from wardbook.operators.tables import (add_column_if_missing, insert_missing, update_where, upsert,
                                       with_audit_columns)
from wardbook.plans import loads
from wardbook.sources.snapshots import append_rows


def test_insert_missing_keeps_existing_rows(spark):
    target = spark.createDataFrame([("Medicare", "Medicare"), ("Other", "Other")], "payer_code string, display_name string")
    rows = spark.createDataFrame([("MEDICARE", "x"), ("Medicaid", "Medicaid"), ("Unknown", "Other")],
                                 "payer_code string, display_name string")
    out = insert_missing(target, rows, ["payer_code", "display_name"])
    assert sorted(tuple(r) for r in out.collect()) == [("Medicaid", "Medicaid"), ("Medicare", "Medicare"),
                                                       ("Other", "Other")]


def test_upsert_updates_named_columns_only(spark):
    target = spark.createDataFrame([("K1", "Kings", 1), ("K2", "Queens", 2)], "code string, name string, v int")
    rows = spark.createDataFrame([("K1", "Kings County", 9), ("K3", "Bronx", 3)], "code string, name string, v int")
    out = upsert(target, rows, "code", ["name"])
    assert sorted(tuple(r) for r in out.collect()) == [("K1", "Kings County", 1), ("K2", "Queens", 2), ("K3", "Bronx", 3)]


def test_update_where_stamps_changed_rows(spark):
    df = spark.createDataFrame([(1, -3, None), (2, 4, None), (3, None, None)], "id int, los int, updated_at timestamp")
    now = dt.datetime(2024, 1, 1)
    out = update_where(df, F.col("los") < 0, {"los": F.lit(None).cast("int")}, stamp=F.lit(now))
    assert sorted(tuple(r) for r in out.collect()) == [(1, None, now), (2, 4, None), (3, None, None)]


def test_add_column_if_missing_is_idempotent(spark):
    df = spark.createDataFrame([(1, 30)], "id int, age int")
    once = add_column_if_missing(df, "age_group", T.StringType(), after="age")
    twice = add_column_if_missing(once, "age_group", T.StringType(), after="age")
    assert once.columns == twice.columns == ["id", "age", "age_group"]
    assert once.first()["age_group"] is None


def test_audit_columns(spark):
    now = dt.datetime(2024, 1, 1)
    out = with_audit_columns(spark.createDataFrame([(1,)], "id int"), now).first()
    assert (out["created_at"], out["updated_at"]) == (now, None)


def test_surrogate_keys(spark):
    existing = spark.createDataFrame([(5,), (9,)], "id long")
    rows = spark.createDataFrame([(n,) for n in "cab"], "name string")
    dense = dense_ids_above(rows, existing, "id", [F.col("name")], "id")
    assert sorted((r["name"], r["id"]) for r in dense.collect()) == [("a", 10), ("b", 11), ("c", 12)]
    sparse = [r["_row_id"] for r in assign_ids_above(rows.repartition(3), existing, "id").collect()]
    assert len(set(sparse)) == 3 and min(sparse) >= 10


def test_init_warehouse_and_append(spark, tmp_path):
    tables = loads.init_warehouse(spark, str(tmp_path / "wh"))
    assert set(tables) == {"counties", "facilities", "payers", "discharges"}
    assert all(t.count() == 0 for t in tables.values())
    path = str(tmp_path / "wh" / "payers.parquet")
    batch = spark.createDataFrame([("Medicare", "Medicare", dt.datetime(2024, 1, 1))], tables["payers"].schema)
    append_rows(batch, path)
    append_rows(batch, path)
    assert spark.read.parquet(path).count() == 2


def test_upsert_takes_the_first_of_several_rows_and_ignores_case(spark):
    target = spark.createDataFrame([("K1", "One", 1), ("K2", "Two", 1)], "code string, name string, n int")
    rows = spark.createDataFrame([("k1", "Uno", 9), ("K1", "Eins", 3), ("K3", "Three", 7)], target.schema)
    out = {tuple(r) for r in upsert(target, rows, "code", ["name"], order_by=["n"]).collect()}
    assert out == {("K1", "Eins", 1), ("K2", "Two", 1), ("K3", "Three", 7)}
