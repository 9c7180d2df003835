"""Changes over time: hospitals' counties by period, what differs between two loads, and resubmitted months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.text import ci
from wardbook.operators.joins import lookup as saved_lookup
from wardbook.plans import dimensions as dims
from wardbook.plans.surveillance import UTC_DATE

# ---- counties of hospitals ----------------------------------------------------------------


def facility_county_history(staging: DataFrame, counties: DataFrame, facilities: DataFrame) -> DataFrame:
    """(facility_id, county_code, valid_from, valid_to): the unbroken periods in which a hospital had one county.

    Each month of arrivals is a load, and gives the hospitals it names the county most of its
    rows point to, from the first day of that month. The first period has no beginning and the last no end.
    """
    month = F.trunc(UTC_DATE("received_at"), "month")
    loads = dims.chosen_counties(staging.withColumn("load_month", month), counties, by=["load_month"])
    given = facilities.select("facility_id", "facility_name").join(loads, ci("facility_name") == ci("w_name")).select(
        "facility_id", F.col("w_code").alias("county_code"), F.col("load_month").alias("valid_from"))
    steps = facilities.select("facility_id", "county_code", F.lit(None).cast("date").alias("valid_from")).unionByName(given)
    order = Window.partitionBy("facility_id").orderBy(F.asc_nulls_first("valid_from"))
    changes = steps.withColumn("_was", F.lag("county_code").over(order)).where(F.col("valid_from").isNull() | ~F.col("_was").eqNullSafe(F.col("county_code")))
    return changes.select("facility_id", "county_code", "valid_from", F.date_sub(F.lead("valid_from").over(order), 1).alias("valid_to"))


def admissions_by_period(fact: DataFrame, history: DataFrame) -> DataFrame:
    """``history`` with the stays admitted in each period. Stays are counted per hospital and day before they meet it."""
    per = fact.where("admission_date IS NOT NULL").groupBy("facility_id", "admission_date").agg(F.count(F.lit(1)).alias("n"))
    within = F.expr("p.facility_id = d.facility_id AND (valid_from IS NULL OR admission_date >= valid_from) AND (valid_to IS NULL OR admission_date <= valid_to)")
    return history.alias("p").join(per.alias("d"), within, "left").groupBy(
        "p.facility_id", "county_code", "valid_from", "valid_to").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("admissions"))


# ---- two loads ------------------------------------------------------------------------------

def change_feed(old: DataFrame, new: DataFrame, key: str = "discharge_id", ignored: tuple = ("created_at", "updated_at"), block: int = 4096) -> DataFrame:
    """What turns ``old`` into ``new``: (key, change, changed_columns, and the new values of inserted and changed rows).

    Ids are taken in blocks of ``block`` neighbours. One checksum per block is compared first, and
    only rows of blocks that differ are sent to be compared value by value.
    """
    columns = [c for c in new.columns if c != key]
    compared = [c for c in columns if c not in ignored]
    of_block = F.floor(F.col(key) / block).alias("_block")

    def sums(df: DataFrame, sign: int) -> DataFrame:
        row = F.md5(F.to_json(F.struct(key, *compared)).cast("binary"))
        half = lambda start: F.conv(F.substring(row, start, 15), 16, 10).cast("decimal(38,0)") * sign
        return df.select(of_block, half(1).alias("_a"), half(16).alias("_b"))

    differ = saved_lookup(sums(old, -1).unionByName(sums(new, 1)).groupBy("_block").agg(
        F.sum("_a").alias("_a"), F.sum("_b").alias("_b")).where("_a != 0 OR _b != 0").select("_block"))
    side = lambda df, name: df.select(F.col(key), F.struct(*columns).alias(name), of_block).join(differ, "_block", "left_semi").drop("_block")
    both = side(old, "_old").join(side(new, "_new"), key, "full_outer")
    unlike = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in compared]))
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "removed").when(F.size(unlike) > 0, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        key, "change", F.when(F.col("change") == "changed", F.array_join(unlike, ",")).alias("changed_columns"), "_new.*")


def apply_feed(old: DataFrame, feed: DataFrame, key: str = "discharge_id") -> DataFrame:
    """A copy of the old load brought up to date by a change feed."""
    kept = old.join(feed.select(key), key, "left_anti").select(*old.columns)
    return kept.unionByName(feed.where("change != 'removed'").select(*old.columns))


# ---- resubmitted months -----------------------------------------------------------------------

def split_submissions(delivered: DataFrame, facilities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loaded rows that name a hospital and a day of admission, and those set aside because they don't."""
    unknown = facilities.where(ci("facility_name") == "Unknown Facility").select("facility_id")
    marked = delivered.join(F.broadcast(unknown.withColumn("_unknown", F.lit(True))), "facility_id", "left")  # the Unknown members
    placed = F.col("facility_id").isNotNull() & F.col("_unknown").isNull() & F.col("admission_date").isNotNull()
    return marked.where(placed).select(*delivered.columns), marked.where(~placed).select(*delivered.columns)


def replace_months(fact: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact in which every hospital's month that was ``delivered`` again holds only the delivered rows, and
    the report of rows per hospital and month before and after."""
    month = F.trunc("admission_date", "month").alias("admission_month")
    months = saved_lookup(delivered.select("facility_id", month).distinct())
    kept = fact.withColumn("admission_month", F.trunc("admission_date", "month")).join(months, ["facility_id", "admission_month"], "left_anti").select(*fact.columns)
    count = lambda df, before, after: df.groupBy("facility_id", month).agg(F.count(F.lit(1)).alias("n")).select(
        "facility_id", "admission_month", (F.col("n") * before).alias("before"), (F.col("n") * after).alias("after"))
    counts = count(fact, 1, 0).unionByName(count(kept, 0, 1)).unionByName(count(delivered, 0, 1))
    per = counts.groupBy("facility_id", "admission_month").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"))
    marked = per.join(months.withColumn("_replaced", F.lit(True)), ["facility_id", "admission_month"], "left")
    return kept.unionByName(delivered.select(*fact.columns)), marked.select(
        "facility_id", "admission_month", "rows_before", "rows_after", F.coalesce("_replaced", F.lit(False)).alias("replaced"))
