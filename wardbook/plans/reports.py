"""Dashboard reports beyond the five core analyses: county map data, age and
demographic profiles, cost rankings, slices, per-capita rates, facility
scorecards, trends, lifts and distributions.

All follow the same plan shape as ``wardbook.plans.analysis``: one hash
aggregation of the fact on plain keys (``facility_id`` where a county is
needed), a broadcast join of the small result to the county lookup, a merge of
case/accent variants, and group-level windows only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.numeric import mean_money, round_ratio, share_pct
from wardbook.functions.text import ci, ci_equals, ci_isin
from wardbook.operators.canonical import merge_ci
from wardbook.operators.geography import county_rollup
from wardbook.plans.analysis import _merged_measures, _partial_measures, diagnosis_summary, with_means

def _everything() -> Window:
    """A window over all groups of an aggregated result (bounded by the group count)."""
    return Window.partitionBy()


def _money22(c) -> Column:
    return c.cast("decimal(22,2)")


def county_totals(fact: DataFrame, facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Admissions and exact total charges per county, with its code (smallest if several)."""
    per_facility = fact.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("admissions"), F.sum("total_charges").alias("charges"))
    merged = merge_ci(county_rollup(per_facility, facilities, counties, [], ["admissions", "charges"]),
                      ["county_name"], {
        "county_code": F.min("county_code"),
        "admissions": F.sum("admissions"),
        "total_charges": F.sum("charges"),
    })
    return merged.select("county_name", "county_code", "admissions",
                         _money22(F.col("total_charges")).alias("total_charges"))


def age_group_profile(fact: DataFrame) -> DataFrame:
    """Admissions, share, exact total and mean charges per stored age group (NULL included)."""
    g = fact.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("admissions"), F.sum("total_charges").alias("charges"),
        F.count("total_charges").alias("charges_n"))
    return g.select(
        "age_group", "admissions",
        share_pct(F.col("admissions"), F.sum("admissions").over(_everything())).alias("pct_of_total"),
        _money22(F.col("charges")).alias("total_charges"),
        mean_money(F.col("charges"), F.col("charges_n")).alias("avg_charges"),
    )


SPLIT_DIMENSIONS = ["gender", "race_ethnicity", "age_group"]


def demographic_splits(fact: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """One-way counts and shares for each dimension, stacked as (dimension, value)."""
    dims = dimensions or SPLIT_DIMENSIONS
    counted = fact.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"))
    stacked = counted.select("n", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])))
    per_value = stacked.groupBy("dimension", "value").agg(F.sum("n").alias("admissions"))
    merged = merge_ci(per_value, ["value"], {"admissions": F.sum("admissions")}, keys=["dimension"], within=["dimension"])
    total = F.sum("admissions").over(Window.partitionBy("dimension"))
    return merged.select("dimension", "value", "admissions",
                         share_pct(F.col("admissions"), total).alias("pct_of_total"))


def _rank_desc(c: str) -> Column:
    """1 + the number of groups with a greater value; NULL values get no rank."""
    return F.when(F.col(c).isNotNull(), F.rank().over(Window.orderBy(F.desc_nulls_last(c)))).cast("int")


def diagnosis_cost_ranking(fact: DataFrame, min_admissions: int = 30) -> DataFrame:
    """Per diagnosis: means, charges per day of stay, ranks by mean charges and by mean
    stay (ties share a rank; NULL means get no rank) and a low-volume flag."""
    both = F.col("total_charges").isNotNull() & F.col("length_of_stay").isNotNull()
    per = fact.where(F.col("primary_diagnosis").isNotNull()).groupBy("primary_diagnosis").agg(
        *_partial_measures(),
        F.sum(F.when(both, F.col("total_charges"))).alias("both_charges"),
        F.sum(F.when(both, F.col("length_of_stay").cast("long"))).alias("both_days"),
    )
    aggs = _merged_measures()
    aggs.update({"both_charges": F.sum("both_charges"), "both_days": F.sum("both_days")})
    merged = with_means(merge_ci(per, ["primary_diagnosis"], aggs))
    return merged.select(
        "primary_diagnosis", "admissions", "avg_charges", "avg_los",
        F.when(F.col("both_days") > 0, round_ratio(F.col("both_charges"), F.col("both_days"), 2, num_scale=2)
               ).alias("charges_per_day"),
        _rank_desc("avg_charges").alias("charge_rank"),
        _rank_desc("avg_los").alias("los_rank"),
        (F.col("admissions") < min_admissions).alias("low_volume"),
    )


def slice_discharges(fact: DataFrame, genders: list[str] | None = None,
                     races: list[str] | None = None) -> DataFrame:
    """The dashboard's global filters (ignoring case and accents; NULL never matches),
    applied before any analysis so ranks and shares recompute on the slice."""
    out = fact
    if genders is not None:
        out = out.where(ci_isin("gender", genders))
    if races is not None:
        out = out.where(ci_isin("race_ethnicity", races))
    return out


DEFAULT_SLICE = (["Female"], ["Black/African American", "Hispanic/Latino"])


def sliced_diagnosis_summary(fact: DataFrame, genders: list[str] | None = None,
                             races: list[str] | None = None, limit: int = 50) -> DataFrame:
    g = DEFAULT_SLICE[0] if genders is None else genders
    r = DEFAULT_SLICE[1] if races is None else races
    return diagnosis_summary(slice_discharges(fact, g, r), limit=limit)


def extract_period(fact: DataFrame, start: date = date(2022, 1, 1), end: date = date(2022, 6, 30)) -> DataFrame:
    """Fact rows admitted within [start, end] with ``admission_year``. On a fact laid
    out by ``write_partitioned_fact`` the year predicate prunes whole partitions."""
    cond = F.col("admission_date").between(F.lit(start), F.lit(end))
    if "admission_year" in fact.columns:
        cond = cond & F.col("admission_year").between(start.year, end.year)
        return fact.where(cond)
    return fact.where(cond).withColumn("admission_year", F.year("admission_date"))


SUMMARY_KEYS = ["admission_month", "facility_id", "primary_diagnosis", "gender", "race_ethnicity",
                "age_group", "payer"]


def summary_table(fact: DataFrame) -> DataFrame:
    """Counts and exact sums per (month, facility, diagnosis, demographics, payer):
    additive measures from which every dashboard analysis re-aggregates."""
    keyed = fact.withColumn("admission_month", F.trunc("admission_date", "month"))
    return keyed.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("admissions"),
        _money22(F.sum("total_charges")).alias("charges_sum"),
        F.count("total_charges").alias("charges_count"),
        F.sum(F.col("length_of_stay").cast("long")).alias("los_sum"),
        F.count("length_of_stay").alias("los_count"),
    )


def admissions_per_capita(fact: DataFrame, facilities: DataFrame, counties: DataFrame,
                          population: DataFrame, year: int = 2022) -> DataFrame:
    """Admissions per 100,000 residents by county for one population year.

    Published names are trimmed and lose a final ' County' before matching the
    county name ignoring case and accents; duplicates keep the greatest figure.
    """
    totals = county_totals(fact, facilities, counties).select("county_name", "admissions")
    pop = population.where(F.col("year") == year).select(
        F.regexp_replace(F.trim("county_name"), r"(?i) county$", "").alias("_pname"), "population")
    pop = pop.groupBy(ci("_pname").alias("_pk")).agg(F.max("population").alias("population"))
    joined = totals.join(pop, ci("county_name") == F.col("_pk"), "left")
    return joined.select(
        "county_name", "admissions", "population",
        F.when(F.col("population") > 0, round_ratio(F.col("admissions") * F.lit(100000), F.col("population"), 2)
               ).alias("per_100k"))


def facility_profile(fact: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per facility: volume, means, Medicare share and share of its county's admissions."""
    per = fact.groupBy("facility_id").agg(
        *_partial_measures(),
        F.sum(F.when(F.upper("payer") == "MEDICARE", 1).otherwise(0)).alias("medicare"))
    dims = facilities.select("facility_id", "facility_name", "county_code")
    joined = with_means(per.join(dims, "facility_id"))
    county_total = F.sum("admissions").over(Window.partitionBy("county_code"))
    return joined.select(
        "facility_id", "facility_name", "county_code", "admissions", "avg_charges", "avg_los",
        share_pct(F.col("medicare"), F.col("admissions")).alias("medicare_pct"),
        share_pct(F.col("admissions"), county_total).alias("county_share_pct"),
    )


def payer_mix_by_county(fact: DataFrame, facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Share of each county's admissions per payer category."""
    per = fact.groupBy("facility_id", "payer").agg(F.count(F.lit(1)).alias("admissions"))
    merged = merge_ci(county_rollup(per, facilities, counties, ["payer"], ["admissions"]), ["county_name", "payer"],
                      {"admissions": F.sum("admissions")})
    county_total = F.sum("admissions").over(Window.partitionBy("county_name"))
    return merged.select("county_name", "payer", "admissions",
                         share_pct(F.col("admissions"), county_total).alias("pct_of_county"))


def payer_mix_trend(fact: DataFrame, facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Share of each county's monthly admissions per payer category, for trend views
    of the payer mix (NULL months and payers kept as values)."""
    per = fact.groupBy("facility_id", F.trunc("admission_date", "month").alias("admission_month"), "payer").agg(
        F.count(F.lit(1)).alias("admissions"))
    merged = merge_ci(county_rollup(per, facilities, counties, ["admission_month", "payer"], ["admissions"]),
                      ["county_name", "payer"], {"admissions": F.sum("admissions")}, keys=["admission_month"])
    month_total = F.sum("admissions").over(Window.partitionBy("county_name", "admission_month"))
    return merged.select("county_name", "admission_month", "payer", "admissions",
                         share_pct(F.col("admissions"), month_total).alias("pct_of_month"))


def monthly_admissions_by_county(fact: DataFrame, facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Admissions and exact charges per county and admission month (NULL month kept)."""
    per = fact.groupBy("facility_id", F.trunc("admission_date", "month").alias("admission_month")).agg(
        F.count(F.lit(1)).alias("admissions"), F.sum("total_charges").alias("charges"))
    merged = merge_ci(county_rollup(per, facilities, counties, ["admission_month"], ["admissions", "charges"]),
                      ["county_name"], {"admissions": F.sum("admissions"), "total_charges": F.sum("charges")},
                      keys=["admission_month"])
    return merged.select("county_name", "admission_month", "admissions",
                         _money22(F.col("total_charges")).alias("total_charges"))


def gender_ratio_by_age_group(fact: DataFrame) -> DataFrame:
    """Female-to-male admissions per age group plus an 'All' row (a rollup)."""
    rolled = fact.rollup("age_group").agg(
        F.sum(F.when(ci_equals("gender", "Female"), 1).otherwise(0)).cast("long").alias("female"),
        F.sum(F.when(ci_equals("gender", "Male"), 1).otherwise(0)).cast("long").alias("male"),
        F.grouping("age_group").alias("_all"),
    )
    return rolled.select(
        F.when(F.col("_all") == 1, F.lit("All")).otherwise(F.col("age_group")).alias("age_group"),
        F.coalesce("female", F.lit(0)).alias("female"), F.coalesce("male", F.lit(0)).alias("male"),
        F.when(F.col("male") > 0, round_ratio(F.col("female"), F.col("male"), 4)).alias("female_to_male"),
    )


def diagnosis_lift_by_county(fact: DataFrame, facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """(share of a diagnosis in a county) / (its share statewide), 4 decimals."""
    per = fact.where(F.col("primary_diagnosis").isNotNull()).groupBy("facility_id", "primary_diagnosis").agg(
        F.count(F.lit(1)).alias("admissions"))
    merged = merge_ci(county_rollup(per, facilities, counties, ["primary_diagnosis"], ["admissions"]),
                      ["county_name", "primary_diagnosis"], {"admissions": F.sum("admissions")})
    county_rows = F.sum("admissions").over(Window.partitionBy("county_name"))
    dx_rows = F.sum("admissions").over(Window.partitionBy("primary_diagnosis"))
    all_rows = F.sum("admissions").over(_everything())
    num = F.col("admissions").cast("decimal(38,0)") * all_rows.cast("decimal(38,0)")
    den = county_rows.cast("decimal(38,0)") * dx_rows.cast("decimal(38,0)")
    return merged.select("county_name", "primary_diagnosis", "admissions",
                         round_ratio(num, den, 4).alias("lift"))


def admissions_by_weekday(fact: DataFrame) -> DataFrame:
    """Admissions and mean stay by weekday of admission (1 Monday .. 7 Sunday)."""
    per = fact.where(F.col("admission_date").isNotNull()).groupBy(
        (F.weekday("admission_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("admissions"), F.sum(F.col("length_of_stay").cast("long")).alias("s"),
        F.count("length_of_stay").alias("n"))
    return per.select(F.col("weekday").cast("int"), "admissions", round_ratio(F.col("s"), F.col("n"), 1).alias("avg_los"))


# Stay bands: (label, lowest day, highest day); 'negative' below 0 and 'missing' for NULL.
STAY_BANDS = [("0", 0, 0), ("1", 1, 1), ("2", 2, 2), ("3", 3, 3), ("4-7", 4, 7), ("8-14", 8, 14),
              ("15-30", 15, 30), ("31-90", 31, 90), ("91+", 91, None)]


def length_of_stay_histogram(fact: DataFrame) -> DataFrame:
    """Admissions and share per length-of-stay band."""
    los = F.col("length_of_stay")
    band = F.when(los.isNull(), F.lit("missing")).when(los < 0, F.lit("negative"))
    for label, lo, hi in STAY_BANDS:
        band = band.when(los >= lo if hi is None else los.between(lo, hi), F.lit(label))
    per = fact.groupBy(band.alias("stay_band")).agg(F.count(F.lit(1)).alias("admissions"))
    return per.select("stay_band", "admissions",
                      share_pct(F.col("admissions"), F.sum("admissions").over(_everything())).alias("pct_of_total"))


def charges_pareto_by_diagnosis(fact: DataFrame) -> DataFrame:
    """Diagnoses by exact total charges, descending, with the cumulative share."""
    per = fact.groupBy("primary_diagnosis").agg(F.sum("total_charges").alias("charges"),
                                                F.count("total_charges").alias("n"))
    merged = merge_ci(per, ["primary_diagnosis"], {"charges": F.sum("charges"), "n": F.sum("n")}) \
        .where(F.col("n") > 0)
    order = Window.orderBy(F.desc("charges"), F.asc_nulls_first("primary_diagnosis"))
    running = F.sum("charges").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    grand = F.sum("charges").over(_everything())
    return merged.select(
        "primary_diagnosis", _money22(F.col("charges")).alias("total_charges"),
        F.row_number().over(order).cast("int").alias("position"),
        round_ratio(running * F.lit(100), grand, 2, num_scale=2).alias("cumulative_pct"),
    )


def high_cost_short_stay_diagnoses(fact: DataFrame, min_rows: int = 30) -> DataFrame:
    """Diagnoses in the top decile of mean charges whose mean stay is at most the
    median of all candidates' mean stays."""
    per = fact.where(F.col("primary_diagnosis").isNotNull()).groupBy("primary_diagnosis").agg(*_partial_measures())
    cand = merge_ci(per, ["primary_diagnosis"], _merged_measures()).where(
        (F.col("admissions") >= min_rows) & (F.col("charges_n") > 0) & (F.col("los_n") > 0))
    cand = cand.withColumns({
        "_mean_charges": F.col("charges_sum").cast("decimal(38,2)") / F.col("charges_n").cast("decimal(20,0)"),
        "_mean_los": F.col("los_sum").cast("double") / F.col("los_n").cast("double"),
    })
    scored = cand.withColumns({
        "charge_rank": F.rank().over(Window.orderBy(F.desc("_mean_charges"))).cast("int"),
        "_n": F.count(F.lit(1)).over(_everything()),
        "_median_los": F.percentile(F.col("_mean_los"), F.lit(0.5)).over(_everything()),
    })
    kept = scored.where((F.col("charge_rank") <= F.ceil(F.col("_n") / 10)) &
                        (F.col("_mean_los") <= F.col("_median_los")))
    return with_means(kept).select("primary_diagnosis", "admissions", "avg_charges", "avg_los", "charge_rank")
