"""A public-use file: the fact without identities, in which every described group is large enough.

Small groups are masked step by step: first the county goes, then race, then age. What is
still in a small group after that is withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.text import ci
from wardbook.operators.joins import lookup as saved_lookup
from wardbook.plans.maintenance import dedupe_fact_reloads

DESCRIBES = ["county_code", "age_group", "gender", "race_ethnicity"]
MASK_ORDER = ["county_code", "race_ethnicity", "age_group"]
MASK = "*"
# Measures that are published. Days and exact amounts could point to one stay, so dates are
# given by year and charges in steps of 500 dollars.
MEASURES = {"admission_year": "year(admission_date)", "length_of_stay": "length_of_stay", "payer": "payer",
            "charges_from": "floor(total_charges / 500) * 500"}


def described_stays(fact: DataFrame, facilities: DataFrame) -> DataFrame:
    """Fact rows without reload copies, with the county code of their hospital (NULL if it has none)."""
    codes = facilities.select(F.col("facility_id").alias("_id"), "county_code")
    stays = dedupe_fact_reloads(fact).where("kept")
    return stays.join(codes, F.col("facility_id") == F.col("_id"), "left").drop("_id")


def masking_plan(stays: DataFrame, least: int = 11) -> DataFrame:
    """Per combination of described columns: its stays, the values to publish, and how many are ``masked``
    (NULL: withheld). Has one row per combination, so the stays are only counted."""
    plan = stays.groupBy(*DESCRIBES).agg(F.count(F.lit(1)).alias("n")).withColumns(
        {f"shown_{c}": F.min(c).over(Window.partitionBy(ci(c))) for c in DESCRIBES}).withColumn("masked", F.lit(None).cast("int"))
    for step in range(len(MASK_ORDER) + 1):
        shown = [f"shown_{c}" for c in DESCRIBES if c not in MASK_ORDER[:step]]
        # Only what is still unpublished counts; its groups are as large as what they hold together.
        left = F.sum(F.when(F.col("masked").isNull(), F.col("n"))).over(Window.partitionBy(*shown))
        plan = plan.withColumn("masked", F.coalesce("masked", F.when(left >= least, F.lit(step))))
    hide = lambda c: F.when(F.col("masked") > MASK_ORDER.index(c), MASK).otherwise(F.col(f"shown_{c}")) if c in MASK_ORDER else F.col(f"shown_{c}")
    return plan.select(*DESCRIBES, "n", *[hide(c).alias(f"shown_{c}") for c in DESCRIBES], "masked")


def public_use_file(stays: DataFrame, plan: DataFrame) -> DataFrame:
    """The published stays: described columns as masked, and measures that name nobody."""
    same = F.lit(True)
    for c in DESCRIBES:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"p.{c}"))
    published = saved_lookup(plan.where("masked IS NOT NULL"))
    return stays.select(*DESCRIBES, *[F.expr(v).alias(c) for c, v in MEASURES.items()]).alias("s").join(published.alias("p"), same).select(
        *[F.col(f"p.shown_{c}").alias(c) for c in DESCRIBES], *[f"s.{c}" for c in MEASURES])


def published_groups(plan: DataFrame) -> DataFrame:
    """Each published group with how many of its columns are masked and how many stays it has."""
    return plan.where("masked IS NOT NULL").groupBy(*[F.col(f"shown_{c}").alias(c) for c in DESCRIBES], "masked").agg(F.sum("n").alias("admissions"))
