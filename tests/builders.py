"""Small hand-built tables for tests. All names, codes and figures are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wardbook import schemas

T0 = dt.datetime(2023, 1, 1)


def staging(spark, rows: list[dict]):
    """Staging rows from dicts; missing raw columns are NULL, received_at defaults to T0."""
    cols = schemas.STAGING.fieldNames()
    data = [tuple(r.get(c, T0 if c == "received_at" else None) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.STAGING)


def fact(spark, rows: list[dict]):
    """Fact rows from dicts; ids default to positions, created_at to T0."""
    cols = schemas.DISCHARGES.fieldNames()
    out = []
    for i, r in enumerate(rows, start=1):
        r = dict(r)
        r.setdefault("discharge_id", i)
        r.setdefault("facility_id", 1)
        r.setdefault("created_at", T0)
        if isinstance(r.get("total_charges"), (int, float, str)):
            r["total_charges"] = Decimal(str(r["total_charges"]))
        out.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(out, schemas.DISCHARGES)


def counties(spark, rows: list[tuple]):
    return spark.createDataFrame([(c, n, T0) for c, n in rows], schemas.COUNTIES)


def facilities(spark, rows: list[tuple]):
    """(id, name, county_code) or (id, code, name, county_code)."""
    out = []
    for r in rows:
        if len(r) == 3:
            out.append((r[0], None, r[1], r[2], T0))
        else:
            out.append((r[0], r[1], r[2], r[3], T0))
    return spark.createDataFrame(out, schemas.FACILITIES)
