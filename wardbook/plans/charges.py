"""Why charges differ: hospitals against their case mix, and age groups against all patients.

The fact is summed once per combination of the compared columns; everything after that works
on those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.canonical import merge_ci
from wardbook.operators.joins import lookup as saved_lookup


def _summed(fact: DataFrame, texts: list[str], keys: list[str] | None = None) -> DataFrame:
    """Admissions ``n`` and their exact ``charges`` per combination, for rows with charges of 0 or more."""
    per = fact.where("total_charges >= 0").groupBy(*texts, *(keys or [])).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_charges").alias("charges"))
    return merge_ci(per, texts, {"n": F.sum("n"), "charges": F.sum("charges")}, keys=keys or [])


def case_mix_adjusted_charges(fact: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per hospital its charges, and what they would be if each stay cost the mean of its diagnosis and age group."""
    known = facilities.select("facility_id", "facility_name")
    sums = _summed(fact.join(known, "facility_id", "left_semi"), ["primary_diagnosis", "age_group"], ["facility_id"])
    alike = Window.partitionBy("primary_diagnosis", "age_group")
    mean = F.sum("charges").over(alike).cast("double") / F.sum("n").over(alike)
    per = sums.withColumn("expected", mean * F.col("n")).groupBy("facility_id").agg(
        F.sum("n").alias("admissions"), F.sum("charges").cast("decimal(22,2)").alias("actual_charges"), F.sum("expected").alias("expected_charges"))
    index = F.when(F.col("expected_charges") != 0, F.col("actual_charges").cast("double") / F.col("expected_charges"))
    return per.join(known, "facility_id").select(
        "facility_id", "facility_name", "admissions", "actual_charges", "expected_charges", index.alias("charge_index"))


def charge_gap_drivers(fact: DataFrame) -> DataFrame:
    """Per age group and diagnosis, two parts of the gap between the group's mean charges and everyone's:
    how often the group has the diagnosis (mix), and what it is charged for it (rate)."""
    met = saved_lookup(_summed(fact, ["age_group", "primary_diagnosis"]))
    number = lambda c: F.col(c).cast("double")
    totals = met.agg(F.sum("n").alias("all_n"), F.sum("charges").alias("all_charges"))
    groups = met.groupBy("age_group").agg(F.sum("n").alias("group_n")).agg(F.collect_list(F.struct("age_group", "group_n")).alias("groups"))
    diagnoses = met.groupBy("primary_diagnosis").agg(F.sum("n").alias("dx_n"), F.sum("charges").alias("dx_charges"))
    # Both crossed tables are one row: the totals, and the handful of age groups.
    pairs = diagnoses.crossJoin(F.broadcast(totals)).crossJoin(F.broadcast(groups)).select(
        "*", F.inline("groups")).drop("groups").alias("p")
    joined = pairs.join(met.alias("m"), F.expr("p.age_group <=> m.age_group AND p.primary_diagnosis <=> m.primary_diagnosis"), "left").select(
        "p.*", F.coalesce("m.n", F.lit(0)).alias("admissions"), F.col("m.charges").alias("own_charges"))
    share, mean = number("admissions") / F.col("group_n"), number("dx_charges") / F.col("dx_n")
    mix = (share - number("dx_n") / F.col("all_n")) * (mean - number("all_charges") / F.col("all_n"))
    rate = F.when(F.col("admissions") > 0, share * (number("own_charges") / F.col("admissions") - mean)).otherwise(0.0)
    return joined.select("age_group", "primary_diagnosis", "admissions", F.round(mix, 2).alias("mix_effect"), F.round(rate, 2).alias("rate_effect"))
