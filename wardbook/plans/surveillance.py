"""Watching what comes in: diagnosis surges, changed codings, late reports and expected admissions.

Long series are first counted per day or week in Spark. What is fitted afterwards has one row
per county and day, or per day and delay.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.parsing import parse_date
from wardbook.functions.text import blank_to_null
from wardbook.operators.canonical import merge_ci
from wardbook.operators.geography import county_rollup
from wardbook.plans.maintenance import dedupe_fact_reloads

UTC_DATE = lambda c: F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


# ---- surges ---------------------------------------------------------------------------

def diagnosis_surge_alerts(fact: DataFrame, weeks: int = 8, least: int = 5, deviations: int = 3) -> DataFrame:
    """Per diagnosis and week: whether it was admitted far more often than in the weeks before.

    Weeks without any count as 0. All comparisons are made on whole numbers, so they are exact.
    """
    used = dedupe_fact_reloads(fact).where("kept AND admission_date IS NOT NULL AND primary_diagnosis IS NOT NULL")
    week = F.floor((F.unix_date("admission_date") + 3) / 7).cast("long")  # 1970-01-01 was a Thursday
    per = merge_ci(used.groupBy("primary_diagnosis", week.alias("week")).agg(F.count(F.lit(1)).alias("n")), ["primary_diagnosis"],
                   {"admissions": F.sum("n")}, keys=["week"])
    before = Window.partitionBy("primary_diagnosis").orderBy("week").rangeBetween(-weeks, -1)
    total = F.coalesce(F.sum("admissions").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("admissions") * F.col("admissions")).over(before), F.lit(0))
    first = per.agg(F.min("week").alias("_first"))
    known = per.withColumns({"_sum": total, "_squares": squares}).crossJoin(F.broadcast(first)).withColumn(  # one row
        "_known", F.col("week") - weeks >= F.col("_first"))
    above = weeks * F.col("admissions") - F.col("_sum")
    spread = (weeks * F.col("_squares") - F.col("_sum") * F.col("_sum")) * deviations ** 2
    surge = F.col("_known") & (F.col("admissions") >= least) & (above > 0) & (above * above > spread)
    return known.select("primary_diagnosis", F.date_from_unix_date((F.col("week") * 7 - 3).cast("int")).alias("week_start"), "admissions",
                        F.when(F.col("_known"), F.col("_sum") / F.lit(float(weeks))).alias("baseline_mean"), surge.alias("alert"))


# ---- drift ------------------------------------------------------------------------------

DRIFT_COLUMNS = ["facility_name_raw", "county_name_raw", "gender_raw", "race_ethnicity_raw", "primary_diagnosis_raw", "payer_raw"]


def check_batch_drift(staging: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per month of arrival and raw column: records with a value no earlier month had, and how far the mix
    of values lies from that of all earlier months (0: the same, 1: nothing in common)."""
    month = F.trunc(UTC_DATE("received_at"), "month").alias("batch_month")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), blank_to_null(c).alias("value")) for c in columns or DRIFT_COLUMNS])
    per = staging.select(month, F.inline(values)).groupBy("batch_month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per = merge_ci(per, ["value"], {"n": F.sum("n")}, keys=["batch_month", "column_name"], within=["column_name"])
    wide = lambda c: c.cast("decimal(38,0)")
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("batch_month").rowsBetween(Window.unboundedPreceding, -1)
    batches = per.groupBy("column_name", "batch_month").agg(F.sum("n").alias("records")).withColumn(
        "before", F.sum("records").over(earlier("column_name")))
    seen = per.withColumn("seen", F.sum("n").over(earlier("column_name", "value"))).join(batches, ["column_name", "batch_month"])
    # Shares overlap by the smaller of the two; over a common denominator that is a whole number.
    common = F.least(wide(F.col("n")) * F.col("before"), wide(F.coalesce("seen", F.lit(0))) * F.col("records"))
    out = seen.groupBy("batch_month", "column_name", "records", "before").agg(
        F.sum(F.when(F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("unseen"), F.sum(wide(common)).alias("common"))
    whole = wide(F.col("records")) * F.col("before")
    return out.select("batch_month", "column_name", "records", F.when(F.col("before").isNotNull(), F.col("unseen")).alias("unseen_records"),
                      ((whole - F.col("common")).cast("double") / whole.cast("double")).alias("distance"))


# ---- late reports -------------------------------------------------------------------------

def reported_stays(staging: DataFrame) -> DataFrame:
    """(received, discharged): one row per stay, as in its first delivery. Rows without a trace key are stays of their own."""
    rows = staging.select(blank_to_null("source_row_id").alias("key"), "received_at", parse_date("discharge_date_raw").alias("discharged")).where(
        "discharged IS NOT NULL")
    first = rows.where("key IS NOT NULL").groupBy("key").agg(F.min(F.struct("received_at", "discharged")).alias("first")).select("first.*")
    return first.unionByName(rows.where("key IS NULL").drop("key")).select(UTC_DATE("received_at").alias("received"), "discharged")


def reported_share(counts: pd.DataFrame, today: int) -> np.ndarray:
    """For each age in days, the share of stays reported by then, from (discharged, delay, n) of what is reported so far.

    Of a recent day only short delays can be known. So each delay d is judged on the days that are at
    least d old: what share of their stays known after d days came on day d itself.
    """
    delay, age, n = counts.delay.clip(lower=0).to_numpy(), today - counts.discharged.to_numpy(), counts.n.to_numpy(float)
    longest = int(delay.max(initial=0))
    share = np.ones(longest + 2)
    for d in range(longest, 0, -1):
        old = age >= d
        known, on_day = n[old & (delay <= d)].sum(), n[old & (delay == d)].sum()
        share[d - 1] = share[d] * (1 - on_day / known if known > on_day else 1)
    return share


def nowcast_weekly_discharges(staging: DataFrame, today: date, weeks: int = 12, learn_days: int = 365) -> DataFrame:
    """For the last full weeks up to ``today``: stays reported by then, the number expected in the end, and that number as now known.

    Reporting delays are learned from stays discharged in the last ``learn_days`` and reported by ``today``.
    """
    stays = reported_stays(staging)
    per_day = stays.where(F.col("discharged").between(today - timedelta(learn_days), today)).groupBy(
        F.unix_date("discharged").alias("discharged"), F.datediff("received", "discharged").alias("delay"),
        (F.col("received") <= F.lit(today)).alias("known")).agg(F.count(F.lit(1)).alias("n")).toPandas()  # days times delays of a year
    epoch, known = (today - date(1970, 1, 1)).days, per_day[per_day.known]
    share = reported_share(known, epoch)
    monday = epoch - (today.weekday() + 1) % 7 - 7 * weeks + 1
    rows = []
    for start in range(monday, monday + 7 * weeks, 7):
        in_week = lambda df: df[df.discharged.between(start, start + 6)]
        reported = in_week(known)
        ages = np.minimum(epoch - reported.discharged.to_numpy(), len(share) - 1)
        rows.append((date(1970, 1, 1) + timedelta(start), int(reported.n.sum()), int(in_week(per_day).n.sum()), float((reported.n / share[ages]).sum())))
    return staging.sparkSession.createDataFrame(rows, "week_start date, reported bigint, eventual bigint, estimate double")


# ---- forecast -------------------------------------------------------------------------------

def fit_level(y: np.ndarray, weekly: np.ndarray, horizon: int) -> float:
    """The expected day without its weekday effect: the mean, or recent days weighted more where that would
    have forecast this county's past better."""
    level = y / weekly
    scores = {}
    for half_life in (0, 180, 90, 45, 21):
        weight = 0.5 ** (np.arange(len(y))[::-1] / half_life) if half_life else np.ones(len(y))
        missed = 0.0
        for cut in range(len(y) // 2, len(y) - horizon + 1, horizon):
            expected = np.average(level[:cut], weights=weight[-cut:])
            missed += ((y[cut:cut + horizon] - expected * weekly[cut:cut + horizon]) ** 2).sum()
        scores[half_life] = missed, np.average(level, weights=weight)
    best = min(scores, key=lambda h: scores[h][0])
    return scores[best][1] if scores[best][0] < 0.97 * scores[0][0] else scores[0][1]


def forecast_county_admissions(fact: DataFrame, facilities: DataFrame, counties: DataFrame, last_day: date, horizon: int = 28,
                               history: int = 364) -> DataFrame:
    """Each county's expected admissions on the days after ``last_day``, with what really came.

    One model per county, fitted in parallel on its days up to ``last_day``: a level times a
    weekday profile. The profile leans on that of all counties as far as the county's own is thin.
    """
    per = fact.where("admission_date IS NOT NULL").groupBy("facility_id", F.col("admission_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    daily = merge_ci(county_rollup(per, facilities, counties, ["day"], ["n"]), ["county_name"], {"n": F.sum("n")}, keys=["day"])
    daily = daily.select("county_name", F.datediff("day", F.lit(last_day)).alias("after"), "n").where(F.col("after").between(1 - history, horizon))
    known = F.col("after") <= 0
    profile = {r[0]: r[1] for r in daily.where(known).groupBy(F.pmod("after", F.lit(7))).agg(F.sum("n")).collect()}
    pooled = np.array([profile.get(d, 0) for d in range(7)], float) + 1
    pooled *= 7 / pooled.sum()

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        past = rows[rows.after <= 0]
        days = np.arange(1, horizon + 1)
        y = np.zeros(history)
        y[past.after.to_numpy() + history - 1] = past.n
        weekday = np.arange(1 - history, 1) % 7
        own = np.bincount(weekday, y, 7)
        weekly = (own + 100 * pooled / 7) / (own.sum() + 100) * 7  # a hundred admissions' worth of the common profile
        came = rows[rows.after > 0].set_index("after").n.reindex(days, fill_value=0)
        return pd.DataFrame({"county_name": rows.county_name.iloc[0], "after": days, "admissions": came.to_numpy(),
                             "forecast": fit_level(y, weekly[weekday], horizon) * weekly[days % 7]})

    has_past = F.min("after").over(Window.partitionBy("county_name")) <= 0
    out = daily.withColumn("_past", has_past).where("_past").drop("_past").groupBy("county_name").applyInPandas(forecast, "county_name string, after int, admissions bigint, forecast double")
    return out.select("county_name", F.date_add(F.lit(last_day), F.col("after")).alias("day"), "admissions", "forecast")
