"""Staging -> fact: per-column cleaning reports and the fact load itself.

``clean_staging`` turns every staging row into one typed fact row: dates parsed,
stay derived, age bounded and banded, categories normalised, money parsed
exactly, and the facility resolved through a small name lookup. The staging scan
is joined only to broadcast lookups, so the load never shuffles staging rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.normalize import (
    age_group,
    bounded_age,
    normalize_gender,
    normalize_payer,
    normalize_race_ethnicity,
)
from wardbook.functions.parsing import leading_int, parse_charges, parse_date
from wardbook.functions.text import blank_to_null
from wardbook.operators.joins import lookup as saved_lookup
from wardbook.operators.keys import assign_ids_above
from wardbook.operators.partitioning import spread_rows
from wardbook.operators.tables import update_where, with_audit_columns
from wardbook.plans.dimensions import facility_name_lookup
from wardbook.schemas import FACT_COLUMNS


@dataclass(frozen=True)
class CleaningRules:
    """What a user may change about a load; the defaults are the warehouse's own rules."""

    payers: list | None = None  # (label, category), see PAYER_SEED
    races: list | None = None  # ([text to find], category), the first match wins, see RACE_RULES
    zero_stay_is_null: bool = False

    def columns(self) -> dict[str, Column]:
        """The columns that follow these rules, for staging rows with parsed dates."""
        return {
            "length_of_stay": length_of_stay(F.col("length_of_stay_raw"), F.col("admission_date"), F.col("discharge_date"),
                                             self.zero_stay_is_null).cast("int"),
            "race_ethnicity": normalize_race_ethnicity("race_ethnicity_raw", self.races),
            "payer": normalize_payer("payer_raw", self.payers),
        }


def clean_text_fields(staging: DataFrame) -> DataFrame:
    """Diagnosis and trace key trimmed of spaces, blank as NULL, next to the raw values."""
    return staging.select(
        F.col("source_row_id").alias("source_row_id_raw"),
        "primary_diagnosis_raw",
        blank_to_null("source_row_id").alias("source_row_id"),
        blank_to_null("primary_diagnosis_raw").alias("primary_diagnosis"),
    )


def parsed_dates(staging: DataFrame) -> DataFrame:
    """Both raw dates with their parsed values (NULL where the text is not a real date)."""
    return staging.select(
        "admission_date_raw", "discharge_date_raw",
        parse_date("admission_date_raw").alias("admission_date"),
        parse_date("discharge_date_raw").alias("discharge_date"),
    )


def length_of_stay(raw, admitted, discharged, zero_as_null: bool = False):
    """A positive reported stay wins; otherwise the days between the parsed dates,
    floored at 0; NULL when a date is missing. ``zero_as_null`` turns a final 0 into NULL."""
    n = leading_int(raw)
    from_dates = F.when(admitted.isNotNull() & discharged.isNotNull(),
                        F.greatest(F.datediff(discharged, admitted), F.lit(0)))
    out = F.when(n > 0, n).otherwise(from_dates)
    return F.nullif(out, F.lit(0)) if zero_as_null else out


def clean_length_of_stay(staging: DataFrame) -> DataFrame:
    """The three raw inputs of the stay and the cleaned stay in days."""
    return staging.select(
        "length_of_stay_raw", "admission_date_raw", "discharge_date_raw",
        length_of_stay(F.col("length_of_stay_raw"), parse_date("admission_date_raw"),
                       parse_date("discharge_date_raw")).cast("int").alias("length_of_stay"),
    )


def clean_age_and_group(staging: DataFrame) -> DataFrame:
    """Bounded age (0..120) and the five-band group of the unbounded raw age."""
    return staging.select("age_raw", bounded_age("age_raw").alias("age"),
                          age_group(leading_int("age_raw", clamp=True)).alias("age_group"))


def gender_column(staging: DataFrame) -> DataFrame:
    return staging.select("gender_raw", normalize_gender("gender_raw").alias("gender"))


def race_ethnicity_column(staging: DataFrame) -> DataFrame:
    return staging.select("race_ethnicity_raw",
                          normalize_race_ethnicity("race_ethnicity_raw").alias("race_ethnicity"))


def payer_column(staging: DataFrame) -> DataFrame:
    return staging.select("payer_raw", normalize_payer("payer_raw").alias("payer"))


def total_charges_column(staging: DataFrame) -> DataFrame:
    return staging.select("total_charges_raw", parse_charges("total_charges_raw").alias("total_charges"))


def rule_differences(staging: DataFrame, rules: CleaningRules) -> DataFrame:
    """Per column and pair of values that differ between the default rules and ``rules``: staging rows."""
    dated = staging.withColumns({c: parse_date(f"{c}_raw") for c in ("admission_date", "discharge_date")})
    default, own = CleaningRules().columns(), rules.columns()
    # Few combinations of values are left before each row is split into its columns.
    counts = dated.groupBy(*[v.alias(f"default_{c}") for c, v in default.items()],
                           *[v.alias(f"own_{c}") for c, v in own.items()]).agg(F.count(F.lit(1)).alias("rows"))
    pairs = counts.select("rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"default_{c}").cast("string").alias("default_value"),
                 F.col(f"own_{c}").cast("string").alias("own_value")) for c in default])))
    return pairs.where(~F.col("default_value").eqNullSafe(F.col("own_value"))).groupBy(
        "field", "default_value", "own_value").agg(F.sum("rows").alias("rows"))


def cleaned_columns(staging: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Every fact measure and attribute derived from the raw text (no ids yet).

    Dates are parsed once in an inner projection and reused by the stay rule.
    """
    parsed = staging.select(
        "*",
        parse_date("admission_date_raw").alias("admission_date"),
        parse_date("discharge_date_raw").alias("discharge_date"),
        leading_int("age_raw", clamp=True).alias("_age_n"),
    )
    return parsed.select(
        "*",
        *[value.alias(name) for name, value in rules.columns().items()],
        F.when(F.col("_age_n").between(0, 120), F.col("_age_n")).cast("smallint").alias("age"),
        age_group(F.col("_age_n")).alias("age_group"),
        normalize_gender("gender_raw").alias("gender"),
        blank_to_null("primary_diagnosis_raw").alias("primary_diagnosis"),
        parse_charges("total_charges_raw").alias("total_charges"),
        blank_to_null("source_row_id").alias("source_row_id_clean"),
    )


def sanitize(fact: DataFrame, now=None) -> DataFrame:
    """Null out negative stays and charges and ages outside 0..120; stamp
    ``updated_at`` on rows that changed and add ``changed``."""
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    los_bad = F.col("length_of_stay") < 0
    chg_bad = F.col("total_charges") < 0
    age_bad = (F.col("age") < 0) | (F.col("age") > 120)
    changed = F.coalesce(los_bad, F.lit(False)) | F.coalesce(chg_bad, F.lit(False)) | \
        F.coalesce(age_bad, F.lit(False))
    kept = {c: F.when(~F.coalesce(bad, F.lit(False)), F.col(c)) for c, bad in
            (("length_of_stay", los_bad), ("total_charges", chg_bad), ("age", age_bad))}
    return update_where(fact.withColumn("changed", changed), F.col("changed"), kept, stamp)


def resolve_facility_ids(staging: DataFrame, facilities: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Staging rows with ``facility_id`` and ``match_tier`` (1 exact name, 2 ignoring
    spaces, 3 Unknown Facility). The lookup has one row per distinct trimmed name;
    ``names`` (column ``name``) may supply them, e.g. from a staging profile."""
    if names is None:
        names = staging.select(blank_to_null("facility_name_raw").alias("name"))
    names = names.select("name").where(F.col("name").isNotNull()).distinct()
    lookup = facility_name_lookup(names, facilities)
    unknown = facilities.where(F.collate(F.col("facility_name"), "UNICODE_CI_AI") == "Unknown Facility") \
        .agg(F.min("facility_id").alias("unknown_id"))
    with_name = staging.withColumn("_name", blank_to_null("facility_name_raw"))
    joined = with_name.join(saved_lookup(lookup), F.col("_name") == F.col("name"), "left") \
        .crossJoin(F.broadcast(unknown))  # one row
    return joined.withColumns({
        "facility_id": F.coalesce(F.col("matched_id"), F.col("unknown_id")),
        "match_tier": F.coalesce(F.col("tier"), F.lit(3)).cast("int"),
    }).drop("_name", "name", "matched_id", "tier", "unknown_id")


def clean_staging(staging: DataFrame, facilities: DataFrame, names: DataFrame | None = None,
                  rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Typed fact rows (without ``discharge_id`` and audit columns), one per staging row."""
    rows = cleaned_columns(resolve_facility_ids(staging, facilities, names), rules)
    fact = rows.select(
        F.col("facility_id").cast("long"),
        "admission_date", "discharge_date", "length_of_stay", "age", "age_group", "gender",
        "race_ethnicity", "primary_diagnosis", "payer", "total_charges",
        F.col("source_row_id_clean").alias("source_row_id"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        *[c for c in ("_row_id", "received_at") if c in staging.columns],
    )
    return fact


def load_discharges(staging: DataFrame, facilities: DataFrame, existing_fact: DataFrame | None = None,
                    now: datetime | None = None, names: DataFrame | None = None,
                    staging_is_scan: bool = False, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Clean, sanitize and key a staging batch into fact rows with the declared columns.

    Ids are consecutive above the existing fact's largest id, assigned on the staging
    scan's own partitioning before any join or repartition, so a recomputed task
    reproduces the same ids. Pass ``staging_is_scan=True`` when ``staging`` is a table
    scan; other inputs are checkpointed first so both id passes see the same rows.
    """
    keyed = spread_rows(assign_ids_above(staging, existing_fact, "discharge_id", deterministic=staging_is_scan),
                        source=staging)
    fact = clean_staging(keyed, facilities, names, rules).withColumn("discharge_id", F.col("_row_id"))
    # Sanitizing at load time stamps nothing: updated_at marks later corrections only.
    return with_audit_columns(sanitize(fact, now), now).select(*FACT_COLUMNS)
