"""Comparing a Spark result with an expected DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["stg_discharges", "discharges", "facilities", "counties", "payers", "county_population", "patient_links"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return ("v", v)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return a[1] == b[1] or math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((k, round(v, 6) if k == "num" else v) if v is not None else ("", "") for k, v in row)


def same_rows(actual: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) if v is not None else None for v in r) for r in actual), key=lambda r: repr(_key([x or ("", None) for x in r])))
    e = sorted((tuple(_norm(v) if v is not None else None for v in r) for r in expected), key=lambda r: repr(_key([x or ("", None) for x in r])))
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if x is None or y is None:
                if x is not y:
                    return False, f"{ra} != {re_}"
            elif not _close(x, y):
                return False, f"{ra} != {re_}"
    return True, ""
