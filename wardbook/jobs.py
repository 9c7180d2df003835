"""Job entry points: each takes a SparkSession and a warehouse root folder (one
``<table>.parquet`` per table) and returns the job's result as a DataFrame.

These are what a scheduler or notebook calls; the transformations they compose
live in ``wardbook.plans``, ``wardbook.operators`` and ``wardbook.streaming``.
Jobs that write (snapshots, extracts, streaming sinks) put their output in a
fresh folder under ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.normalize import PAYER_SEED, RACE_RULES
from wardbook.functions.text import blank_to_null
from wardbook.operators import clustering
from wardbook.operators.keys import assign_ids_above
from wardbook.plans import (analysis, charges, cleaning, dimensions, disclosure, distributions, episodes, histories, integrity,
                            loads, maintenance, models, publishing, qa, reports, surveillance, timeseries)
from wardbook.schemas import DISCHARGES, FACT_COLUMNS
from wardbook.session import ensure_checkpoint_dir, new_run_dir, saved
from wardbook.sources import extracts
from wardbook.sources.snapshots import write_snapshot
from wardbook.sources.tables import Warehouse, table_path
from wardbook.streaming import jobs as stream_jobs
from wardbook.streaming.sinks import EpochTable


# ---- dashboard analyses -------------------------------------------------------

def diagnosis_summary(spark: SparkSession, root: str) -> DataFrame:
    """Top fifty diagnoses by admissions with mean charges and stay."""
    return analysis.diagnosis_summary(Warehouse(spark, root).fact, limit=50)


def diagnosis_summary_all(spark: SparkSession, root: str) -> DataFrame:
    """Every diagnosis with admissions, means and rank, without a row limit."""
    return analysis.diagnosis_summary(Warehouse(spark, root).fact, limit=None)


def county_burden(spark: SparkSession, root: str) -> DataFrame:
    """Admissions per hospital by county with its percentile."""
    w = Warehouse(spark, root)
    return analysis.county_burden(w.fact, w.facilities, w.counties)


def demographic_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and share per gender and race/ethnicity pair."""
    return analysis.demographic_breakdown(Warehouse(spark, root).fact)


def payer_mix(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and share per payer category."""
    return analysis.payer_mix(Warehouse(spark, root).fact)


def top_diagnoses_by_county(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent diagnoses in each county."""
    w = Warehouse(spark, root)
    return analysis.top_diagnoses_by_county(w.fact, w.facilities, w.counties)


# ---- QA ---------------------------------------------------------------------------

def qa_row_counts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return qa.qa_row_counts(w.staging, w.fact)


def qa_unknown_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.qa_unknown_counts(Warehouse(spark, root).fact)


def qa_facility_coverage(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return qa.qa_facility_coverage(w.fact, w.facilities)


def qa_top_burden(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return qa.qa_top_burden(w.fact, w.facilities, w.counties)


def staging_parse_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.staging_parse_report(Warehouse(spark, root).staging)


# ---- reports --------------------------------------------------------------------------


def county_totals(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and total charges per county (the dashboard map)."""
    w = Warehouse(spark, root)
    return reports.county_totals(w.fact, w.facilities, w.counties)


def age_group_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.age_group_profile(Warehouse(spark, root).fact)


def demographic_splits(spark: SparkSession, root: str) -> DataFrame:
    return reports.demographic_splits(Warehouse(spark, root).fact)


def diagnosis_cost_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.diagnosis_cost_ranking(Warehouse(spark, root).fact)


def sliced_diagnosis_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.sliced_diagnosis_summary(Warehouse(spark, root).fact)


def extract_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.extract_period(Warehouse(spark, root).fact, date(2022, 1, 1), date(2022, 6, 30))


def admissions_per_capita(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return reports.admissions_per_capita(w.fact, w.facilities, w.counties, w.population, 2022)


def facility_profile(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return reports.facility_profile(w.fact, w.facilities)


def payer_mix_by_county(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return reports.payer_mix_by_county(w.fact, w.facilities, w.counties)


def payer_mix_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payer shares per county."""
    w = Warehouse(spark, root)
    return reports.payer_mix_trend(w.fact, w.facilities, w.counties)


def monthly_admissions_by_county(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return reports.monthly_admissions_by_county(w.fact, w.facilities, w.counties)


def gender_ratio_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return reports.gender_ratio_by_age_group(Warehouse(spark, root).fact)


def diagnosis_lift_by_county(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return reports.diagnosis_lift_by_county(w.fact, w.facilities, w.counties)


def admissions_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.admissions_by_weekday(Warehouse(spark, root).fact)


def length_of_stay_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.length_of_stay_histogram(Warehouse(spark, root).fact)


def charges_pareto_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return reports.charges_pareto_by_diagnosis(Warehouse(spark, root).fact)


def high_cost_short_stay_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return reports.high_cost_short_stay_diagnoses(Warehouse(spark, root).fact)


def materialize_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the re-aggregatable summary table and return it read back."""
    table = reports.summary_table(Warehouse(spark, root).fact)
    return write_snapshot(table, new_run_dir(spark, "summary"))


def daily_census_by_facility(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.daily_census_by_facility(Warehouse(spark, root).fact)


def rolling_28_day_admissions(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return timeseries.rolling_28_day_admissions(w.fact, w.facilities, w.counties)


def case_mix_adjusted_charges(spark: SparkSession, root: str) -> DataFrame:
    """Each hospital's charges against what its diagnoses and ages would lead one to expect."""
    w = Warehouse(spark, root)
    return charges.case_mix_adjusted_charges(w.fact, w.facilities)


def charge_gap_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Why age groups' mean charges differ: their diagnoses, or what they are charged for them."""
    return charges.charge_gap_drivers(Warehouse(spark, root).fact)


def publish_public_use_file(spark: SparkSession, root: str, out: str | None = None, least: int = 11) -> DataFrame:
    """Write the de-identified stays (to ``out``) and report the published groups."""
    w = Warehouse(spark, root)
    stays = disclosure.described_stays(w.fact, w.facilities)
    plan = saved(disclosure.masking_plan(stays, least), "masking-plan")
    write_snapshot(disclosure.public_use_file(stays, plan), out or new_run_dir(spark, "public_use"))
    return disclosure.published_groups(plan)


# ---- surveillance and planning ---------------------------------------------------------

def diagnosis_surge_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a diagnosis is admitted far more often than in the eight weeks before."""
    return surveillance.diagnosis_surge_alerts(Warehouse(spark, root).fact)


def forecast_county_admissions(spark: SparkSession, root: str, last_day: date = date(2022, 12, 3)) -> DataFrame:
    """Each county's expected admissions for the four weeks after ``last_day``."""
    w = Warehouse(spark, root)
    return surveillance.forecast_county_admissions(w.fact, w.facilities, w.counties, last_day)


def nowcast_weekly_discharges(spark: SparkSession, root: str, today: date = date(2022, 9, 30)) -> DataFrame:
    """Stays of recent weeks: reported by ``today``, and expected once all reports are in."""
    return surveillance.nowcast_weekly_discharges(Warehouse(spark, root).staging, today)


def check_batch_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each month's raw labels differ from those of earlier months."""
    return surveillance.check_batch_drift(Warehouse(spark, root).staging)


# ---- patients ----------------------------------------------------------------------------

def build_care_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Touching or overlapping stays of one patient as episodes of care."""
    w = Warehouse(spark, root)
    return episodes.build_care_episodes(w.fact, w.table("patient_links"))


def facility_readmission_proxy(spark: SparkSession, root: str) -> DataFrame:
    """Readmissions within 30 days per facility and diagnosis."""
    w = Warehouse(spark, root)
    return episodes.facility_readmissions(w.fact, w.table("patient_links"))


def diagnosis_pathways(spark: SparkSession, root: str) -> DataFrame:
    """Which diagnoses follow one another in the same patients."""
    w = Warehouse(spark, root)
    return episodes.diagnosis_pathways(w.fact, w.table("patient_links"))


# ---- distributions and sketches ----------------------------------------------------------

def exact_charge_quantiles_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return distributions.exact_charge_quantiles_by_diagnosis(Warehouse(spark, root).fact)


def approx_charge_quantiles_by_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return distributions.approx_charge_quantiles_by_diagnosis(Warehouse(spark, root).fact)


def charge_outliers(spark: SparkSession, root: str) -> DataFrame:
    return distributions.charge_outliers(Warehouse(spark, root).fact)


def approx_distinct_diagnoses_by_county(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return distributions.approx_distinct_diagnoses_by_county(w.fact, w.facilities, w.counties)


def approx_distinct_records_by_facility(spark: SparkSession, root: str) -> DataFrame:
    return distributions.approx_distinct_records_by_facility(Warehouse(spark, root).staging)


def heavy_hitter_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return distributions.heavy_hitter_diagnoses(Warehouse(spark, root).staging)


# ---- models -------------------------------------------------------------------------------

def predict_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    return models.predict_length_of_stay(Warehouse(spark, root).fact)


def segment_diagnoses_by_cost(spark: SparkSession, root: str) -> DataFrame:
    return models.segment_diagnoses_by_cost(Warehouse(spark, root).fact)


# ---- cleaning ------------------------------------------------------------------------

def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """The raw extract under its declared all-text schema, unchanged."""
    return Warehouse(spark, root).staging


def clean_text_fields(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_text_fields(Warehouse(spark, root).staging)


def parse_admission_discharge_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parsed_dates(Warehouse(spark, root).staging)


def clean_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_length_of_stay(Warehouse(spark, root).staging)


def clean_age_and_group(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_age_and_group(Warehouse(spark, root).staging)


def normalize_gender(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.gender_column(Warehouse(spark, root).staging)


def normalize_race_ethnicity(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.race_ethnicity_column(Warehouse(spark, root).staging)


def normalize_payer(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.payer_column(Warehouse(spark, root).staging)


def parse_total_charges(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.total_charges_column(Warehouse(spark, root).staging)


def sanitize_measures(spark: SparkSession, root: str) -> DataFrame:
    """Write the sanitized fact as a new snapshot; report the three measures per row."""
    sanitized = maintenance.sanitize_measures(Warehouse(spark, root).fact)
    written = write_snapshot(sanitized, new_run_dir(spark, "sanitized_fact"))
    return written.select("discharge_id", "length_of_stay", "age", "total_charges", "changed", "updated_at")


def latest_staging_versions(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.latest_staging_versions(Warehouse(spark, root).staging)


def dedupe_exact_staging_rows(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.dedupe_exact_staging_rows(Warehouse(spark, root).staging)


def load_discharges(spark: SparkSession, root: str) -> DataFrame:
    """Clean every staging row against the facility dimension and write the fact."""
    w = Warehouse(spark, root)
    fact = cleaning.load_discharges(w.staging, w.facilities, None, staging_is_scan=True)
    return write_snapshot(fact, new_run_dir(spark, "loaded_fact"))


def assign_discharge_ids(spark: SparkSession, root: str) -> DataFrame:
    """New fact ids for a staging batch, all above the existing fact's ids."""
    w = Warehouse(spark, root)
    keyed = assign_ids_above(w.staging, w.fact, "discharge_id", deterministic=True)
    return keyed.select(blank_to_null("source_row_id").alias("source_row_id"), "received_at",
                        F.col("_row_id").alias("discharge_id"))


# ---- dimensions ----------------------------------------------------------------------------

def bootstrap_unknown_members(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    counties, facilities = dimensions.bootstrap_unknowns(w.counties, w.facilities)
    return dimensions.unknown_members_report(counties, facilities)


def derive_county_codes(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.derive_county_codes(Warehouse(spark, root).staging)


def build_counties(spark: SparkSession, root: str) -> DataFrame:
    """Upsert counties from staging into a new dimension snapshot."""
    w = Warehouse(spark, root)
    built = write_snapshot(dimensions.build_counties(w.staging, w.counties), new_run_dir(spark, "counties"))
    return built.select("county_code", "county_name", "is_new")


def build_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Upsert facilities from staging into a new dimension snapshot."""
    w = Warehouse(spark, root)
    built = dimensions.build_facilities(w.staging, w.counties, w.facilities)
    written = write_snapshot(built, new_run_dir(spark, "facilities"))
    return written.select("facility_id", "facility_code", "facility_name", "county_code", "is_new")


def resolve_facility_county(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return dimensions.resolve_facility_county(w.staging, w.counties)


def build_payer_map(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.build_payer_map(Warehouse(spark, root).staging)


def resolve_facility_id(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return dimensions.resolve_facility_id(w.staging, w.facilities)


def new_facilities_in_batch(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return dimensions.new_facilities_in_batch(w.staging, w.facilities)


def facility_county_conflicts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return dimensions.facility_county_conflicts(w.staging, w.counties)


def county_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return dimensions.county_code_collisions(w.staging, w.counties)


def unmapped_payer_labels(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.unmapped_payer_labels(Warehouse(spark, root).staging)


def dedupe_facilities(spark: SparkSession, root: str) -> DataFrame:
    return clustering.dedupe_names(Warehouse(spark, root).facilities)


def cluster_facility_names(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return clustering.cluster_names(Warehouse(spark, root).facilities, max_distance=1)


# ---- integrity -------------------------------------------------------------------------------

def _dims_and_fact(w: Warehouse) -> dict:
    return {"counties": w.counties, "facilities": w.facilities, "payers": w.payers, "discharges": w.fact}


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_columns(_dims_and_fact(Warehouse(spark, root)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(_dims_and_fact(Warehouse(spark, root)))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return integrity.check_foreign_keys(w.counties, w.facilities, w.payers, w.fact)


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_ranges(Warehouse(spark, root).fact)


def quarantine_rule_breakers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Name every row that breaks a warehouse rule, and split the fact (below ``out``) into
    ``quarantine``, with the rules each row breaks, and ``discharges``, the rows that keep them all."""
    tables, out = _dims_and_fact(Warehouse(spark, root)), out or new_run_dir(spark, "quarantine")
    breakers = write_snapshot(integrity.rule_breakers(tables), f"{out}/breakers")
    marked = integrity.with_broken_rules(tables["discharges"], breakers)
    write_snapshot(marked.where("broken_rules IS NOT NULL"), f"{out}/quarantine")
    write_snapshot(marked.where("broken_rules IS NULL").select(*FACT_COLUMNS), f"{out}/discharges")
    return breakers


def cascade_county_recode(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    report, _, _ = integrity.cascade_county_recode(w.counties, w.facilities)
    return report


def restrict_county_delete(spark: SparkSession, root: str) -> DataFrame:
    """Refuse or perform the deletion; a performed one writes the new county snapshot."""
    w = Warehouse(spark, root)
    report, after = integrity.restrict_county_delete(w.counties, w.facilities)
    report = saved(report, "county-delete")
    if report.where("deleted").limit(1).count() > 0:
        write_snapshot(after, new_run_dir(spark, "counties"))
    return report


# ---- fact maintenance --------------------------------------------------------------------------

def dedupe_fact_reloads(spark: SparkSession, root: str) -> DataFrame:
    """Mark reload copies and write the deduplicated fact as a new snapshot."""
    marked = maintenance.dedupe_fact_reloads(Warehouse(spark, root).fact)
    run = new_run_dir(spark, "dedupe_fact")
    written = write_snapshot(marked, f"{run}/marked")
    write_snapshot(written.where("kept").select(*FACT_COLUMNS), f"{run}/discharges")
    return written.select("discharge_id", "kept", "kept_id")


def merge_charge_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Apply re-delivered charges to the fact (new snapshot) and report each match."""
    w = Warehouse(spark, root)
    run = new_run_dir(spark, "charge_corrections")
    marked = write_snapshot(maintenance.merge_charge_corrections(w.fact, w.staging), f"{run}/marked")
    write_snapshot(marked.select(*FACT_COLUMNS), f"{run}/discharges")
    return marked.where("matched").select("discharge_id", "source_row_id", "old_charges",
                                          F.col("total_charges").alias("new_charges"), "changed")


def merge_batch_on_source_row(spark: SparkSession, root: str) -> DataFrame:
    """Insert only staging records whose trace key the fact lacks; write the merged fact."""
    w = Warehouse(spark, root)
    inserts = maintenance.batch_rows_to_insert(w.fact, w.staging)
    new_rows = cleaning.load_discharges(inserts, w.facilities, w.fact)
    merged = w.fact.withColumn("from_batch", F.lit(False)).unionByName(
        new_rows.withColumn("from_batch", F.lit(True)))
    written = write_snapshot(merged, new_run_dir(spark, "merged_fact"))
    return maintenance.merge_report(written)


def replace_hospital_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Swap hospitals' resubmitted months for the staging rows. The new fact and the rows set aside are written
    below ``out``; the old fact is left as it is."""
    w, out = Warehouse(spark, root), out or new_run_dir(spark, "resubmissions")
    delivered = write_snapshot(cleaning.load_discharges(w.staging, w.facilities, w.fact, staging_is_scan=True), f"{out}/delivered")
    placed, aside = histories.split_submissions(delivered, w.facilities)
    write_snapshot(aside, f"{out}/set_aside")
    fact, report = histories.replace_months(w.fact, placed)
    report = write_snapshot(report, f"{out}/report")
    write_snapshot(fact, f"{out}/discharges")
    return report


def track_hospital_counties(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the history of each hospital's county (to ``out``) and count stays in the county of their day."""
    w = Warehouse(spark, root)
    history = write_snapshot(histories.facility_county_history(w.staging, w.counties, w.facilities), out or new_run_dir(spark, "facility_history"))
    return histories.admissions_by_period(w.fact, history)


# ---- loads -----------------------------------------------------------------------------------------

def full_refresh_run(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse from staging and report counts, checks and QA.
    Given the ``run_dir`` of a stopped run, only its unfinished steps are done."""
    return loads.full_refresh(spark, Warehouse(spark, root).staging, run_dir or new_run_dir(spark, "full_refresh"),
                              staging_is_scan=True)


def incremental_load(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Load the staging batch into the existing warehouse and report the result.
    Given the ``run_dir`` of a stopped run, only its unfinished steps are done."""
    w = Warehouse(spark, root)
    return loads.incremental(spark, w.staging, _dims_and_fact(w), run_dir or new_run_dir(spark, "incremental"),
                             staging_is_scan=True)


def backfill_yearly_batches(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Load several years of staging one after another, each on top of what the last one published.
    ``home`` keeps the published loads; given that of a stopped run, the remaining years are loaded."""
    w = Warehouse(spark, root)
    warehouse = publishing.PublishedWarehouse(spark, home or new_run_dir(spark, "backfill"), _dims_and_fact(w))
    return publishing.backfill_by_year(w.staging, warehouse)


# Corrects labels that the default rules file under a category they only happen to contain,
# and adds two payer labels.
OWN_RULES = cleaning.CleaningRules(
    payers=PAYER_SEED + [("PRIVATE HEALTH INSURANCE", "Commercial"), ("BLUE CROSS/BLUE SHIELD", "Commercial")],
    races=[(["CAUCASIAN"], "White"), (["WHITE"], "White"), (["AFRICAN AMERICAN"], "Black/African American"),
           (["HAWAII"], "Native Hawaiian/Other Pacific Islander"), (["UNKNOWN"], "Unknown")] + RACE_RULES,
    zero_stay_is_null=True)


def load_with_own_rules(spark: SparkSession, root: str, rules: cleaning.CleaningRules = OWN_RULES,
                        out: str | None = None) -> DataFrame:
    """Write the fact as loaded under the user's own rules (to ``out``) and report the values they change."""
    w = Warehouse(spark, root)
    fact = cleaning.load_discharges(w.staging, w.facilities, staging_is_scan=True, rules=rules)
    write_snapshot(fact, out or new_run_dir(spark, "own_rules_fact"))
    return cleaning.rule_differences(w.staging, rules)


def write_partitioned_fact(spark: SparkSession, root: str) -> DataFrame:
    return extracts.write_partitioned_fact(Warehouse(spark, root).fact, new_run_dir(spark, "fact_by_year"))


def export_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Write the five dashboard extracts as CSV folders and return the manifest."""
    w = Warehouse(spark, root)
    return extracts.export_extracts({
        "diagnosis_summary": analysis.diagnosis_summary(w.fact),
        "county_burden": analysis.county_burden(w.fact, w.facilities, w.counties),
        "demographic_breakdown": analysis.demographic_breakdown(w.fact),
        "payer_mix": analysis.payer_mix(w.fact),
        "top_diagnoses_by_county": analysis.top_diagnoses_by_county(w.fact, w.facilities, w.counties),
    }, new_run_dir(spark, "extracts"))


def evolve_fact_schema(spark: SparkSession, root: str) -> DataFrame:
    """Fact snapshots read under the current declared schema (missing columns NULL)."""
    return extracts.read_fact_snapshots(spark, [table_path(root, "discharges")])


# ---- streaming --------------------------------------------------------------------------------------

def _stream(spark: SparkSession, root: str):
    return stream_jobs.table_stream(spark, table_path(root, "stg_discharges"))


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return f"{run}/table", f"{run}/checkpoint"


def stream_arrivals_per_day(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "arrivals_per_day")
    stream_jobs.arrivals_per_day(_stream(spark, root), out, ck)
    return EpochTable(out).read_latest(spark, ["arrival_date"], stream_jobs.ARRIVALS)


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "late_arrivals")
    stream_jobs.late_arrivals(_stream(spark, root), out, ck)
    return EpochTable(out).read_all(spark, stream_jobs.LATE)


def stream_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "latest_versions")
    stream_jobs.latest_versions(_stream(spark, root), out, ck)
    return EpochTable(out).read_latest(spark, ["source_row_id"], stream_jobs.LATEST)


def stream_running_payer_mix(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "payer_mix")
    stream_jobs.running_payer_mix(_stream(spark, root), out, ck)
    return EpochTable(out).read_latest(spark, ["payer"], stream_jobs.PAYER_MIX)


def stream_unknown_facility_alerts(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "unknown_facility_alerts")
    stream_jobs.unknown_facility_alerts(_stream(spark, root), Warehouse(spark, root).facilities, out, ck)
    return EpochTable(out).read_latest(spark, ["arrival_date"], stream_jobs.ALERTS).where(
        F.col("unmatched_records") > 0)


def stream_load_discharges(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "stream_load")
    w = Warehouse(spark, root)
    floor = w.fact.agg(F.coalesce(F.max("discharge_id"), F.lit(0))).first()[0]
    stream_jobs.continuous_load(_stream(spark, root), w.facilities, int(floor), out, ck)
    return EpochTable(out).read_all(spark, DISCHARGES)


def stream_weekly_admissions_watermark(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_dirs(spark, "weekly_admissions")
    stream_jobs.weekly_admissions(_stream(spark, root), out, ck)
    return EpochTable(out).read_all(spark, stream_jobs.WEEKLY)


def stream_delivery_bursts(spark: SparkSession, root: str) -> DataFrame:
    """When each hospital delivered, how much, and how long it was silent before."""
    out, ck = _stream_dirs(spark, "delivery_bursts")
    stream_jobs.delivery_bursts(_stream(spark, root), Warehouse(spark, root).facilities, out, ck)
    return stream_jobs.joined_bursts(EpochTable(out).read_all(spark, stream_jobs.BURSTS))


def stream_match_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Re-deliveries with other charges, each with the stay's first delivery in the 30 days before."""
    out, ck = _stream_dirs(spark, "corrections")
    stream_jobs.match_corrections(_stream(spark, root), out, ck)
    return EpochTable(out).read_all(spark, stream_jobs.CORRECTIONS)
