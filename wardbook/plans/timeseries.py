"""Day-level views: in-house census per facility and rolling admissions per county.

Stays are never expanded day by day. A stay contributes +1 on its first covered
day and -1 after its last; the deltas are aggregated per (facility, day), a
calendar of each facility's active span is generated, and a running sum over
that calendar gives the census. Work grows with stays plus facility-days, not
with the total length of all stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.canonical import merge_ci
from wardbook.operators.geography import county_rollup


def _calendar(spans: DataFrame, key: str) -> DataFrame:
    """Every day from ``first`` to ``last`` per ``key``."""
    return spans.select(key, F.explode(F.sequence("first", "last")).alias("day"))


def daily_census_by_facility(fact: DataFrame) -> DataFrame:
    """Patients in house per facility and day: a stay covers admission_date up to the
    day before discharge_date (a same-day stay covers its admission day)."""
    stays = fact.where(F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull() &
                       (F.col("discharge_date") >= F.col("admission_date"))).select(
        "facility_id", F.col("admission_date").alias("a"),
        F.greatest(F.col("discharge_date"), F.date_add("admission_date", 1)).alias("e"))
    deltas = stays.select("facility_id", F.inline(F.array(
        F.struct(F.col("a").alias("day"), F.lit(1).alias("d")),
        F.struct(F.col("e").alias("day"), F.lit(-1).alias("d")),
    ))).groupBy("facility_id", "day").agg(F.sum("d").alias("delta"))
    spans = stays.groupBy("facility_id").agg(F.min("a").alias("first"),
                                             F.date_sub(F.max("e"), 1).alias("last"))
    days = _calendar(spans, "facility_id").join(deltas, ["facility_id", "day"], "left")
    w = Window.partitionBy("facility_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    census = days.withColumn("census", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long"))
    return census.where(F.col("census") > 0).select("facility_id", "day", "census")


def rolling_28_day_admissions(fact: DataFrame, facilities: DataFrame, counties: DataFrame,
                              days: int = 28) -> DataFrame:
    """Daily admissions per county over its full span (zero days included) with a
    trailing ``days``-day total."""
    per = fact.where(F.col("admission_date").isNotNull()).groupBy(
        "facility_id", F.col("admission_date").alias("day")).agg(F.count(F.lit(1)).alias("admissions"))
    daily = merge_ci(county_rollup(per, facilities, counties, ["day"], ["admissions"]), ["county_name"],
                     {"admissions": F.sum("admissions")}, keys=["day"])
    spans = daily.groupBy("county_name").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    filled = _calendar(spans, "county_name").join(daily, ["county_name", "day"], "left").withColumn(
        "admissions", F.coalesce("admissions", F.lit(0)).cast("long"))
    w = Window.partitionBy("county_name").orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return filled.select("county_name", "day", "admissions", F.sum("admissions").over(w).cast("long").alias("rolling_28"))
