"""Stays of the same patient: episodes of care and readmissions.

``patient_links`` names the patient of a fact row. Both jobs order each patient's stays once
in a window; stays are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.numeric import round_ratio, share_pct
from wardbook.operators.canonical import with_canonical
from wardbook.plans.maintenance import dedupe_fact_reloads
from wardbook.session import saved

READMISSION_DAYS = 30


def diagnosis_pathways(fact: DataFrame, links: DataFrame) -> DataFrame:
    """Ordered pairs of diagnoses: patients who had the later one first on a later day, their share of all with the
    first, and how many times more often than chance that is. A patient counts once per diagnosis."""
    known = links.where(F.col("patient_id").isNotNull()).select("discharge_id", "patient_id")
    stays = dedupe_fact_reloads(fact).where("kept AND admission_date IS NOT NULL AND primary_diagnosis IS NOT NULL").join(known, "discharge_id")
    first = saved(with_canonical(stays.select("patient_id", "admission_date", "primary_diagnosis"), "primary_diagnosis").groupBy(
        "patient_id", "primary_diagnosis").agg(F.min("admission_date").alias("since")), "first-diagnoses")
    earlier = first.select("patient_id", F.col("primary_diagnosis").alias("first_diagnosis"), F.col("since").alias("first_since"))
    later = first.select("patient_id", F.col("primary_diagnosis").alias("later_diagnosis"), F.col("since").alias("later_since"))
    pairs = earlier.join(later, "patient_id").where("first_since < later_since").groupBy("first_diagnosis", "later_diagnosis").agg(
        F.count(F.lit(1)).alias("patients"))
    having = first.groupBy("primary_diagnosis").agg(F.count(F.lit(1)).alias("n"))
    everyone = first.agg(F.count_distinct("patient_id").alias("all_patients"))
    sizes = pairs.join(having.select(F.col("primary_diagnosis").alias("first_diagnosis"), F.col("n").alias("n_first")), "first_diagnosis").join(
        having.select(F.col("primary_diagnosis").alias("later_diagnosis"), F.col("n").alias("n_later")), "later_diagnosis").crossJoin(
        F.broadcast(everyone))  # one row
    return sizes.select("first_diagnosis", "later_diagnosis", "patients", share_pct("patients", "n_first").alias("followed_pct"),
                        round_ratio(F.col("patients") * F.col("all_patients"), F.col("n_first") * F.col("n_later"), 4).alias("lift"))


def patient_stays(fact: DataFrame, links: DataFrame) -> DataFrame:
    """Fact rows of known patients with both dates in order; reload copies count once."""
    known = links.where(F.col("patient_id").isNotNull()).select("discharge_id", "patient_id")
    return dedupe_fact_reloads(fact).where("kept AND discharge_date >= admission_date").join(known, "discharge_id")


def build_care_episodes(fact: DataFrame, links: DataFrame) -> DataFrame:
    """Stays that overlap, or begin the day after another ends, joined into one episode."""
    order = Window.partitionBy("patient_id").orderBy("admission_date", "discharge_date", "discharge_id")
    earlier_end = F.max("discharge_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("admission_date") <= F.date_add(earlier_end, 1), 0).otherwise(1)
    numbered = patient_stays(fact, links).withColumn("_begins", begins).withColumn(
        "_episode", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("patient_id", "_episode").agg(
        F.min("admission_date").alias("episode_start"), F.max("discharge_date").alias("episode_end"),
        F.count(F.lit(1)).alias("stays"), F.count_distinct("facility_id").alias("facilities"),
        F.sum("total_charges").alias("total_charges")).drop("_episode")


def facility_readmissions(fact: DataFrame, links: DataFrame) -> DataFrame:
    """Per facility and diagnosis: stays, and those followed by another within 30 days of discharge."""
    stays = with_canonical(saved(patient_stays(fact, links).select(
        "patient_id", "facility_id", "primary_diagnosis", "admission_date", "discharge_date"), "patient-stays"), "primary_diagnosis")
    # Each stay is two events; a discharge looks for admissions in the days after it.
    events = stays.select("patient_id", "facility_id", "primary_diagnosis", F.inline(F.array(
        F.struct(F.unix_date("admission_date").alias("day"), F.lit(1).alias("admission")),
        F.struct(F.unix_date("discharge_date").alias("day"), F.lit(0).alias("admission")))))
    follows = lambda *keys: F.max("admission").over(Window.partitionBy(*keys).orderBy("day").rangeBetween(1, READMISSION_DAYS))
    followed = events.withColumns({"_any": follows("patient_id"), "_same": follows("patient_id", "facility_id", "primary_diagnosis")})
    out = followed.where("admission = 0").groupBy("facility_id", "primary_diagnosis").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(F.col("_any") == 1).alias("readmitted"),
        F.count_if(F.col("_same") == 1).alias("readmitted_same"))
    return out.withColumn("readmitted_pct", share_pct("readmitted", "stays"))
