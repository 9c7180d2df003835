"""Post-load QA reports: row reconciliation, unknown-member counts, facility
coverage and the counties with the most admissions per hospital, plus a staging
parse report that counts what a load would reject instead of aborting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.numeric import round_ratio
from wardbook.functions.parsing import LEADING_INT, money_text, parse_charges, parse_date
from wardbook.functions.text import ci, ci_equals
from wardbook.operators.partitioning import spread_rows
from wardbook.plans.analysis import county_load
from wardbook.schemas import STAGING_RAW_COLUMNS


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def qa_row_counts(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Staging rows (repeats included) next to fact rows."""
    return (staging.agg(F.count(F.lit(1)).alias("value")).select(F.lit("staging_rows").alias("metric"), "value")
            .unionByName(fact.agg(F.count(F.lit(1)).alias("value"))
                         .select(F.lit("fact_rows_loaded").alias("metric"), "value")))


def unknown_values() -> dict[str, F.Column]:
    """What counts as unknown in the fact, by the name of its count."""
    return {"unknown_gender": ci_equals("gender", "Unknown"), "unknown_race_eth": ci_equals("race_ethnicity", "Unknown"),
            "null_primary_dx": F.col("primary_diagnosis").isNull(), "unknown_payer": ci_equals("payer", "Unknown")}


def qa_unknown_counts(fact: DataFrame) -> DataFrame:
    """Counts (not rates) of Unknown gender, race and payer and of missing diagnoses;
    sums, so an empty fact gives NULLs."""
    return fact.agg(*[F.sum(_flag(unknown)).cast("long").alias(name) for name, unknown in unknown_values().items()])


def unknown_facility_id(facilities: DataFrame) -> DataFrame:
    """One row: the smallest id among facilities named 'Unknown Facility' (NULL if none)."""
    return facilities.where(ci("facility_name") == "Unknown Facility").agg(
        F.min("facility_id").alias("unknown_id"))


def qa_facility_coverage(fact: DataFrame, facilities: DataFrame) -> DataFrame:
    """Fact rows in total, without a facility id, and on the Unknown Facility."""
    unk = F.broadcast(unknown_facility_id(facilities))  # exactly one row
    tagged = fact.select("facility_id").crossJoin(unk)
    agg = tagged.agg(
        F.count(F.lit(1)).alias("discharges_rows"),
        F.sum(_flag(F.col("facility_id").isNull())).cast("long").alias("null_facility_id"),
        F.sum(_flag(F.col("facility_id") == F.col("unknown_id"))).cast("long").alias("unknown_facility_rows"),
        F.first("unknown_id", ignorenulls=True).alias("unknown_id"),
    )
    return agg.select(
        "discharges_rows", "null_facility_id",
        F.when(F.col("unknown_id").isNotNull(), F.col("unknown_facility_rows")).alias("unknown_facility_rows"))


def qa_top_burden(fact: DataFrame, facilities: DataFrame, counties: DataFrame, n: int = 10, rows: str | None = None) -> DataFrame:
    """The ``n`` counties with the most admissions per hospital (ties by name)."""
    load = county_load(fact, facilities, counties, rows).withColumn(
        "adm_per_hosp", round_ratio(F.col("total_admissions"), F.col("hospital_count"), 2))
    return load.select("county_name", "total_admissions", "hospital_count", "adm_per_hosp").orderBy(
        F.desc("adm_per_hosp"), F.asc_nulls_first("county_name")).limit(n)


def staging_parse_report(staging: DataFrame) -> DataFrame:
    """Per raw column: rows, blank values, and non-blank values the load would reject.
    One pass over staging; bad values are counted, never raised."""
    aggs = []
    for c in STAGING_RAW_COLUMNS:
        blank = F.nullif(F.trim(F.col(c)), F.lit("")).isNull()
        if c in ("admission_date_raw", "discharge_date_raw"):
            bad = parse_date(c).isNull()
        elif c in ("length_of_stay_raw", "age_raw"):
            bad = ~F.coalesce(F.col(c).rlike(LEADING_INT), F.lit(False))
        elif c == "total_charges_raw":
            bad = parse_charges(c).isNull() & money_text(c).isNotNull()
        else:
            bad = F.lit(False)
        aggs += [F.sum(_flag(blank)).alias(f"{c}__blank"), F.sum(_flag(~blank & bad)).alias(f"{c}__bad")]
    wide = spread_rows(staging).agg(F.count(F.lit(1)).alias("rows_total"), *aggs)
    stack = ", ".join(f"'{c}', `{c}__blank`, `{c}__bad`" for c in STAGING_RAW_COLUMNS)
    return wide.selectExpr(
        "rows_total",
        f"stack({len(STAGING_RAW_COLUMNS)}, {stack}) as (column_name, blank_rows, unparseable_rows)",
    ).select("column_name", F.col("rows_total").cast("long"),
             F.coalesce(F.col("blank_rows"), F.lit(0)).cast("long").alias("blank_rows"),
             F.coalesce(F.col("unparseable_rows"), F.lit(0)).cast("long").alias("unparseable_rows"))
