"""Facility -> county resolution used by every per-county report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import ci


def facility_counties(facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """``(facility_id, county_code, county_name)`` for facilities whose county code
    matches a county ignoring case and accents. Facilities without a match drop
    out, as in an inner join; both inputs are dimension-sized."""
    f = facilities.select("facility_id", F.col("county_code").alias("f_code"))
    c = counties.select("county_code", "county_name")
    return f.join(c, ci(F.col("f_code")) == ci(F.col("county_code"))).select(
        "facility_id", "county_code", "county_name")


def county_rollup(per_facility: DataFrame, facilities: DataFrame, counties: DataFrame, keys: list[str],
                  sums: list[str], extra: dict | None = None) -> DataFrame:
    """Attach counties to a per-facility aggregate and sum ``sums`` per (county
    spelling, code, ``keys``), so later steps see one row per county spelling rather
    than one per hospital. ``extra`` adds other re-aggregations (name -> Column)."""
    joined = attach_county(per_facility, facilities, counties)
    aggs = [F.sum(c).alias(c) for c in sums] + [e.alias(n) for n, e in (extra or {}).items()]
    return joined.groupBy("county_name", "county_code", *keys).agg(*aggs)


def attach_county(per_facility: DataFrame, facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Join a per-facility aggregate of the fact to its county.

    The fact is always aggregated by ``facility_id`` first, so this join touches
    one row per facility (and other group keys), never fact rows.
    """
    lookup = facility_counties(facilities, counties)
    return per_facility.join(lookup, "facility_id")
