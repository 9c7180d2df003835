"""The five dashboard analyses: diagnosis ranking, county burden, demographic
breakdown, payer mix and top diagnoses per county.

Every analysis aggregates the fact once on plain values (hash aggregation with
map-side combine, so a hot diagnosis or hospital never lands whole in one task),
then merges spellings that differ only in case or accents on the small result,
and ranks or shares groups, never fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.numeric import mean_money, round_ratio, share_pct
from wardbook.operators.canonical import merge_ci
from wardbook.operators.geography import attach_county, county_rollup

MEASURE_NAMES = ["admissions", "charges_sum", "charges_n", "los_sum", "los_n"]


def _partial_measures() -> list:
    """Additive measures of a group of fact rows; means derive from them exactly."""
    return [
        F.count(F.lit(1)).alias("admissions"),
        F.sum("total_charges").alias("charges_sum"),
        F.count("total_charges").alias("charges_n"),
        F.sum(F.col("length_of_stay").cast("long")).alias("los_sum"),
        F.count("length_of_stay").alias("los_n"),
    ]


def _merged_measures() -> dict:
    return {name: F.sum(name) for name in MEASURE_NAMES}


def diagnosis_measures(fact: DataFrame) -> DataFrame:
    """Per canonical diagnosis (NULL is a group): admissions and exact sums/counts of
    charges and stay, from which means are derived without re-reading the fact."""
    per_spelling = fact.groupBy("primary_diagnosis").agg(*_partial_measures())
    return merge_ci(per_spelling, ["primary_diagnosis"], _merged_measures())


def with_means(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "avg_charges": mean_money(F.col("charges_sum"), F.col("charges_n"), 2),
        "avg_los": round_ratio(F.col("los_sum"), F.col("los_n"), 1),
    })


def diagnosis_summary(fact: DataFrame, limit: int | None = 50) -> DataFrame:
    """Admissions, mean charges (2 dp), mean stay (1 dp) and admission rank per
    diagnosis; ties share a rank. ``limit`` keeps the first rows by rank, ties at the
    cut broken by diagnosis (binary, NULL first); ``None`` keeps every diagnosis."""
    ranked = with_means(diagnosis_measures(fact)).withColumn(
        "diagnosis_rank", F.rank().over(Window.orderBy(F.desc("admissions"))).cast("int"))
    out = ranked.select(
        "primary_diagnosis",
        F.col("admissions").alias("total_admissions"),
        "avg_charges", "avg_los", "diagnosis_rank",
    ).orderBy("diagnosis_rank", F.asc_nulls_first("primary_diagnosis"))
    return out.limit(limit) if limit is not None else out


def county_load(fact: DataFrame, facilities: DataFrame, counties: DataFrame, rows: str | None = None) -> DataFrame:
    """Per canonical county: admissions and hospitals with at least one admission.
    Where ``fact`` is already counted, ``rows`` names the column with the counts."""
    per_facility = fact.groupBy("facility_id").agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("admissions"))
    joined = attach_county(per_facility, facilities, counties)
    return merge_ci(joined, ["county_name"], {
        "total_admissions": F.sum("admissions"),
        "hospital_count": F.count_distinct("facility_id"),
    })


def county_burden(fact: DataFrame, facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Admissions per hospital by county and its percent rank (ascending, on the
    rounded ratio); sorted by ratio descending. The Unknown county counts like any other."""
    load = county_load(fact, facilities, counties).withColumn(
        "admissions_per_hospital", round_ratio(F.col("total_admissions"), F.col("hospital_count"), 2))
    return load.withColumn(
        "burden_percentile", F.percent_rank().over(Window.orderBy("admissions_per_hospital"))
    ).select("county_name", "total_admissions", "hospital_count", "admissions_per_hospital",
             "burden_percentile").orderBy(F.desc("admissions_per_hospital"), F.desc("total_admissions"),
                                          "county_name")


def _shares(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Admissions per canonical value of ``keys`` and its share of all fact rows."""
    per_value = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("admissions"))
    merged = merge_ci(per_value, keys, {"admissions": F.sum("admissions")})
    total = F.sum("admissions").over(Window.partitionBy())
    return merged.withColumn("pct_of_total", share_pct(F.col("admissions"), total))


def demographic_breakdown(fact: DataFrame) -> DataFrame:
    """Admissions and percent of all admissions per (gender, race/ethnicity) pair."""
    return _shares(fact, ["gender", "race_ethnicity"]).select(
        "gender", "race_ethnicity", "admissions", "pct_of_total"
    ).orderBy(F.asc_nulls_first("race_ethnicity"), F.asc_nulls_first("gender"))


def payer_mix(fact: DataFrame) -> DataFrame:
    """Admissions and percent of all admissions per payer category (not forced to 100)."""
    return _shares(fact, ["payer"]).select("payer", "admissions", "pct_of_total").orderBy(
        F.desc("pct_of_total"), F.asc_nulls_first("payer"))


def top_diagnoses_by_county(fact: DataFrame, facilities: DataFrame, counties: DataFrame,
                            n: int = 5) -> DataFrame:
    """At most ``n`` most frequent diagnoses per county (NULL counts as a diagnosis);
    ties broken by diagnosis, binary ascending with NULL first."""
    per_pair = fact.groupBy("facility_id", "primary_diagnosis").agg(F.count(F.lit(1)).alias("admissions"))
    joined = county_rollup(per_pair, facilities, counties, ["primary_diagnosis"], ["admissions"])
    merged = merge_ci(joined, ["county_name", "primary_diagnosis"], {"admissions": F.sum("admissions")})
    w = Window.partitionBy("county_name").orderBy(F.desc("admissions"), F.asc_nulls_first("primary_diagnosis"))
    return (merged.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
            .select("county_name", "primary_diagnosis", "admissions")
            .orderBy("county_name", F.desc("admissions"), F.asc_nulls_first("primary_diagnosis")))


__all__ = ["diagnosis_summary", "county_burden", "demographic_breakdown", "payer_mix",
           "top_diagnoses_by_county", "diagnosis_measures", "county_load", "with_means"]
