"""Dimension upkeep from a staging batch: Unknown members, counties, facilities,
the payer label map, and the reports that explain what an upsert will do.

Staging is reduced first (distinct names, codes and their row counts, with
map-side combine); every rule then runs on those few thousand rows against the
dimension tables, so none of this shuffles staging rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.normalize import PAYER_SEED, derive_county_code
from wardbook.functions.text import blank_to_null, ci, no_spaces
from wardbook.operators.canonical import merge_ci
from wardbook.operators.keys import dense_ids_above
from wardbook.operators.tables import upsert
from wardbook.session import saved

UNKNOWN_COUNTY = ("UNK", "Unknown")
UNKNOWN_FACILITY = ("UNK", "Unknown Facility", "UNK")


def _spark(df: DataFrame):
    return df.sparkSession


def staging_profile(staging: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """One pass over staging: row counts per distinct (trimmed facility name, trimmed
    county code, trimmed county name, columns ``by``), blanks as NULL.

    Every dimension rule needs only these columns, so a load scans staging once for
    all of them; the profile is bounded by hospitals x counties, not by rows.
    """
    return staging.groupBy(
        blank_to_null("facility_name_raw").alias("name"),
        blank_to_null("county_code_raw").alias("code"),
        blank_to_null("county_name_raw").alias("cname"), *by,
    ).agg(F.count(F.lit(1)).alias("rows"))


def _profile(staging_or_profile: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Accept either raw staging or an already computed profile."""
    if "facility_name_raw" in staging_or_profile.columns:
        return staging_profile(staging_or_profile, by)
    return staging_or_profile


# ---- Unknown members ---------------------------------------------------------------

def bootstrap_unknowns(counties: DataFrame, facilities: DataFrame, now=None):
    """Counties and facilities with the Unknown county and Unknown Facility present,
    added only when missing (existing rows win). Returns ``(counties, facilities)``."""
    spark = _spark(counties)
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    has_county = counties.where((F.col("county_code") == UNKNOWN_COUNTY[0]) |
                                (ci("county_name") == UNKNOWN_COUNTY[1])).limit(1)
    new_county = (spark.createDataFrame([UNKNOWN_COUNTY], "county_code string, county_name string")
                  .join(has_county.select("county_code").withColumnRenamed("county_code", "_c"),
                        F.lit(True), "left_anti")
                  .withColumn("created_at", stamp.cast("timestamp")))
    counties_out = counties.unionByName(new_county)

    has_fac = facilities.where(ci("facility_name") == UNKNOWN_FACILITY[1]).limit(1)
    new_fac = (spark.createDataFrame([UNKNOWN_FACILITY], "facility_code string, facility_name string, "
                                                         "county_code string")
               .join(has_fac.select("facility_id"), F.lit(True), "left_anti"))
    new_fac = dense_ids_above(new_fac, facilities, "facility_id", [F.lit(1)], "facility_id") \
        .withColumn("created_at", stamp.cast("timestamp"))
    facilities_out = facilities.unionByName(new_fac.select(*facilities.columns))
    return counties_out, facilities_out


def unknown_members_report(counties: DataFrame, facilities: DataFrame) -> DataFrame:
    """Which rows are the Unknown members, and each table's row count."""
    c = counties.where((F.col("county_code") == UNKNOWN_COUNTY[0]) | (ci("county_name") == UNKNOWN_COUNTY[1]))
    c_pick = c.select(
        F.lit("counties").alias("table_name"), F.col("county_code").alias("member_key"),
        F.col("county_name").alias("member_name"),
        F.when(F.col("county_code") == UNKNOWN_COUNTY[0], 0).otherwise(1).alias("_pref"),
    ).orderBy("_pref", "member_key").limit(1).drop("_pref")
    f_pick = facilities.where(ci("facility_name") == UNKNOWN_FACILITY[1]).select(
        F.lit("facilities").alias("table_name"), F.col("facility_id").cast("string").alias("member_key"),
        F.col("facility_name").alias("member_name"), F.col("facility_id").alias("_id"),
    ).orderBy("_id").limit(1).drop("_id")
    counts = (counties.agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit("counties"))
              .unionByName(facilities.agg(F.count(F.lit(1)).alias("rows_after"))
                           .withColumn("table_name", F.lit("facilities"))))
    return c_pick.unionByName(f_pick).join(counts, "table_name").select(
        "table_name", "member_key", "member_name", "rows_after")


# ---- counties ---------------------------------------------------------------------

def derive_county_codes(staging: DataFrame) -> DataFrame:
    """Per distinct raw (code, name) pair: the code and name the county dimension uses."""
    pairs = staging.groupBy("county_code_raw", "county_name_raw").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.select(
        "county_code_raw", "county_name_raw",
        derive_county_code("county_code_raw", "county_name_raw").alias("county_code"),
        F.coalesce(blank_to_null("county_name_raw"), F.lit(UNKNOWN_COUNTY[1])).alias("county_name"),
        "rows",
    )


def _six_letter_code(name) -> F.Column:
    return F.left(F.upper(no_spaces(name)), F.lit(6))


def build_counties(staging: DataFrame, counties: DataFrame, now=None) -> DataFrame:
    """Upserted county dimension with ``is_new``.

    Each staged county name (ignoring case and accents; blank and 'Unknown' skipped)
    gets one code: the dimension's code for that name, else its smallest supplied
    code, else the six-letter derived code. Each code then takes the binary-greatest
    spelling among its names: new codes are added, known codes renamed (never UNK).
    """
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    cand = saved(_profile(staging).select(F.col("cname").alias("name"), F.col("code").alias("supplied")).where(
        F.col("name").isNotNull() & (ci("name") != UNKNOWN_COUNTY[1])).distinct(), "county-names")  # read three times
    per_name = cand.groupBy(ci("name").alias("_k")).agg(
        F.min("supplied").alias("supplied"),
        F.min(_six_letter_code(F.col("name"))).alias("derived"),
    )
    existing_by_name = counties.groupBy(ci("county_name").alias("_k2")).agg(F.min("county_code").alias("existing"))
    coded = per_name.join(existing_by_name, F.col("_k") == F.col("_k2"), "left").select(
        "_k", F.coalesce("existing", "supplied", "derived").alias("code"))
    spellings = cand.join(coded, ci("name") == F.col("_k")).groupBy("code").agg(F.max("name").alias("new_name"))

    old = counties.select("county_code", "county_name", "created_at")
    joined = old.join(spellings, F.col("county_code") == F.col("code"), "full_outer")
    renamed = F.when(F.col("county_code").isNull(), F.col("new_name")).when(
        (F.col("county_code") != UNKNOWN_COUNTY[0]) & F.col("new_name").isNotNull(), F.col("new_name")
    ).otherwise(F.col("county_name"))
    return joined.select(
        F.coalesce("county_code", "code").alias("county_code"),
        renamed.alias("county_name"),
        F.coalesce(F.col("created_at"), stamp.cast("timestamp")).alias("created_at"),
        F.col("county_code").isNull().alias("is_new"),
    )


def county_code_collisions(staging: DataFrame, counties: DataFrame) -> DataFrame:
    """Distinct county names (ignoring case and accents) that derive the same
    six-character code, with whether the dimension already holds each name."""
    staged = staging.select(blank_to_null("county_name_raw").alias("name")).where(
        F.col("name").isNotNull()).distinct().withColumn("in_dim", F.lit(False))
    dim = counties.select(F.col("county_name").alias("name")).withColumn("in_dim", F.lit(True))
    names = merge_ci(staged.unionByName(dim), ["name"], {"in_dimension": F.max("in_dim")})
    coded = names.withColumn("derived_code", _six_letter_code(F.col("name")))
    shared = coded.groupBy("derived_code").agg(F.count(F.lit(1)).alias("_names")).where("_names >= 2")
    return coded.join(shared, "derived_code").select(
        "derived_code", F.col("name").alias("county_name"), "in_dimension")


# ---- facilities ---------------------------------------------------------------------

def facility_name_lookup(names: DataFrame, facilities: DataFrame) -> DataFrame:
    """For distinct trimmed names (column ``name``): ``matched_id`` and ``tier`` —
    1 when a facility name equals it ignoring case and accents, 2 when equal once
    spaces are removed from both; the smallest id wins within a tier."""
    f = facilities.select(F.col("facility_id").alias("_fid"), F.col("facility_name").alias("_fname"))
    t1 = names.join(f, ci("name") == ci("_fname")).groupBy("name").agg(F.min("_fid").alias("_t1"))
    t2 = names.join(f, ci(no_spaces(F.col("name"))) == ci(no_spaces(F.col("_fname")))) \
        .groupBy("name").agg(F.min("_fid").alias("_t2"))
    out = names.join(t1, "name", "left").join(t2, "name", "left")
    return out.select(
        "name",
        F.coalesce("_t1", "_t2").alias("matched_id"),
        F.when(F.col("_t1").isNotNull(), 1).when(F.col("_t2").isNotNull(), 2).alias("tier"),
    )


def staged_facility_names(staging: DataFrame) -> DataFrame:
    """Trimmed non-blank facility names with their staging row counts."""
    return staging.select(blank_to_null("facility_name_raw").alias("name")).where(
        F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))


def new_facilities_in_batch(staging: DataFrame, facilities: DataFrame) -> DataFrame:
    """Staged hospital names the facility dimension does not know by either name match."""
    names = staged_facility_names(staging)
    lookup = facility_name_lookup(names.select("name"), facilities)
    unknown = names.join(lookup.where(F.col("matched_id").isNull()), "name")
    return merge_ci(unknown, ["name"], {"rows": F.sum("rows")}).select(
        F.col("name").alias("facility_name"), "rows")


def _row_counties(staging: DataFrame, counties: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Per (trimmed facility name, resolved county code, columns ``by``): staging rows.

    A row's county is the dimension's code matching its trimmed raw code (ignoring
    case), else the county whose name equals its trimmed raw name ('Unknown' when
    blank), else 'UNK'."""
    triples = saved(_profile(staging, by).where(F.col("name").isNotNull()).select(
        "name", F.col("code").alias("raw_code"),
        F.coalesce(F.col("cname"), F.lit(UNKNOWN_COUNTY[1])).alias("raw_county"), "rows", *by), "facility-counties")  # read three times
    codes = triples.select("raw_code").where(F.col("raw_code").isNotNull()).distinct()
    by_code = codes.join(counties.select("county_code"), ci("raw_code") == ci("county_code")) \
        .groupBy("raw_code").agg(F.min("county_code").alias("_by_code"))
    cnames = triples.select("raw_county").distinct()
    by_name = cnames.join(counties.select("county_code", "county_name"), ci("raw_county") == ci("county_name")) \
        .groupBy("raw_county").agg(F.min("county_code").alias("_by_name"))
    resolved = triples.join(by_code, "raw_code", "left").join(by_name, "raw_county", "left")
    return resolved.select(
        "name", F.coalesce("_by_code", "_by_name", F.lit(UNKNOWN_COUNTY[0])).alias("county_code"), "rows", *by)


def resolve_facility_county(staging: DataFrame, counties: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Per facility name (ignoring case and accents), resolved county and columns ``by``: staging rows."""
    per = _row_counties(staging, counties, by)
    return merge_ci(per, ["name"], {"rows": F.sum("rows")}, keys=["county_code", *by]).select(
        F.col("name").alias("facility_name"), "county_code", "rows", *by)


def _with_choice(pairs: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Mark the county a facility keeps: a real county first, then most rows, then smallest code."""
    w = Window.partitionBy("facility_name", *by).orderBy(
        (F.col("county_code") == UNKNOWN_COUNTY[0]).asc(), F.desc("rows"), F.asc("county_code"))
    return pairs.withColumn("chosen", F.row_number().over(w) == 1)


def chosen_counties(staging: DataFrame, counties: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """(w_name, w_code, columns ``by``): the county that each staged hospital name keeps."""
    return _with_choice(resolve_facility_county(staging, counties, by), by).where("chosen").select(
        F.col("facility_name").alias("w_name"), F.col("county_code").alias("w_code"), *by)


def facility_county_conflicts(staging: DataFrame, counties: DataFrame) -> DataFrame:
    """Facility names whose rows point to two or more counties, with the one kept."""
    pairs = resolve_facility_county(staging, counties)
    multi = pairs.groupBy("facility_name").agg(F.count(F.lit(1)).alias("_k")).where("_k >= 2")
    return _with_choice(pairs.join(multi, "facility_name")).select(
        "facility_name", "county_code", "rows", "chosen")


def build_facilities(staging: DataFrame, counties: DataFrame, facilities: DataFrame, now=None) -> DataFrame:
    """Upserted facility dimension with ``is_new``: known names (ignoring case and
    accents) take this batch's winning county; unknown names become rows with ids
    consecutive above the old maximum in binary name order and a NULL code.
    ``staging`` may be raw staging or its ``staging_profile``."""
    profile = _profile(staging)
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    # One row per hospital name, used by both the update and the insert branch.
    winners = saved(chosen_counties(profile, counties), "facility-choice")
    known = facilities.drop("county_code").join(winners, ci("facility_name") == ci("w_name")).select(
        *[F.col("w_code").alias(c) if c == "county_code" else F.col(c) for c in facilities.columns], F.lit(True).alias("is_new"))
    unmatched = winners.join(facilities.select("facility_name"), ci("w_name") == ci("facility_name"), "left_anti")
    new = dense_ids_above(unmatched, facilities, "facility_id", [F.col("w_name")], "facility_id").select(
        "facility_id", F.lit(None).cast("string").alias("facility_code"), F.col("w_name").alias("facility_name"),
        F.col("w_code").alias("county_code"), stamp.cast("timestamp").alias("created_at"),
        F.lit(True).alias("is_new"))
    return upsert(facilities.withColumn("is_new", F.lit(False)), known.unionByName(new), "facility_id", ["county_code"])


def resolve_facility_id(staging: DataFrame, facilities: DataFrame) -> DataFrame:
    """Each staging row's facility id and match tier against a frozen dimension."""
    from wardbook.plans.cleaning import resolve_facility_ids
    return resolve_facility_ids(staging.select("facility_name_raw"), facilities).select(
        "facility_name_raw", "facility_id", "match_tier")


# ---- payers -------------------------------------------------------------------------

def seed_payers(spark, now=None) -> DataFrame:
    """The payer dimension's five categories; display name equals code."""
    from wardbook.functions.normalize import PAYER_CATEGORIES
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    return spark.createDataFrame([(c, c) for c in PAYER_CATEGORIES], "payer_code string, display_name string") \
        .withColumn("created_at", stamp.cast("timestamp"))


def payer_seed_frame(spark) -> DataFrame:
    return spark.createDataFrame(PAYER_SEED, "raw_label string, payer_code string")


def staged_payer_labels(staging: DataFrame) -> DataFrame:
    """Upper-cased trimmed non-blank payer labels with staging row counts."""
    return staging.select(F.upper(blank_to_null("payer_raw")).alias("raw_label")).where(
        F.col("raw_label").isNotNull()).groupBy("raw_label").agg(F.count(F.lit(1)).alias("rows"))


def build_payer_map(staging: DataFrame) -> DataFrame:
    """The seed labels plus every other observed label mapped to Other (seed wins)."""
    seed = F.broadcast(payer_seed_frame(_spark(staging)))  # ten rows
    observed = staged_payer_labels(staging).join(seed, "raw_label", "left_anti").select(
        "raw_label", F.lit("Other").alias("payer_code"))
    return seed.unionByName(observed)


def unmapped_payer_labels(staging: DataFrame) -> DataFrame:
    """Staging row counts of payer labels the seed map does not know."""
    seed = F.broadcast(payer_seed_frame(_spark(staging)))  # ten rows
    return staged_payer_labels(staging).join(seed, "raw_label", "left_anti").select("raw_label", "rows")
