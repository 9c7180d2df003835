"""Keeping the fact and staging clean: exact repeats, re-delivered versions,
reload copies, sanitizing, corrections and idempotent merges.

Every "one winner per key" rule is an aggregation (``min`` over an ordered
struct), not a window, so a hot key is combined map-side instead of being
sorted whole in one task. Such an aggregation sorts its rows, so whole staging
rows are dealt to it in portions of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.parsing import parse_charges
from wardbook.functions.text import blank_to_null
from wardbook.operators.joins import lookup as saved_lookup
from wardbook.operators.joins import with_may_match
from wardbook.operators.partitioning import spread_rows
from wardbook.plans.cleaning import sanitize
from wardbook.schemas import FACT_COLUMNS, STAGING_RAW_COLUMNS
from wardbook.session import saved

STAGING_COLUMNS = STAGING_RAW_COLUMNS + ["received_at"]
SORTED_ROWS = 250_000  # whole staging rows that one task sorts


def dedupe_exact_staging_rows(staging: DataFrame) -> DataFrame:
    """One row per distinct full staging row (NULL equals NULL) with its number of copies."""
    return spread_rows(staging).groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _latest_first(received: str = "received_at") -> F.Column:
    """Sort key whose minimum is the most recent arrival."""
    return (-F.unix_micros(F.col(received))).alias("_newest")


def latest_staging_versions(staging: DataFrame) -> DataFrame:
    """Latest delivered version per trimmed trace key (blank keys dropped); ties on
    arrival go to the row whose raw columns, in table order, are smallest."""
    keyed = staging.withColumn("_key", blank_to_null("source_row_id")).where(F.col("_key").isNotNull())
    hashed = F.xxhash64("_key")
    repeated = saved(keyed.groupBy(hashed.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-keys")
    rows = with_may_match(keyed, hashed, repeated)
    # A key that comes once is its own latest version; its row stays where it is.
    once = rows.where(~F.col("may_match")).select(F.col("_key").alias("source_row_id"), *STAGING_COLUMNS[1:], F.lit(1).cast("long").alias("versions"))
    # The others are dealt out by all values, so that the rows of a frequent key are sorted in many places.
    portions = 1 + (repeated.agg(F.sum("n")).first()[0] or 0) // SORTED_ROWS
    several = rows.where("may_match").repartition(portions, *STAGING_COLUMNS)
    best = F.min(F.struct(_latest_first(), *[F.col(c) for c in STAGING_COLUMNS])).alias("_w")
    agg = several.groupBy("_key").agg(best, F.count(F.lit(1)).alias("versions"))
    return once.unionByName(agg.select(F.col("_key").alias("source_row_id"),
                                       *[F.col(f"_w.{c}").alias(c) for c in STAGING_COLUMNS[1:]], "versions"))


RELOAD_IGNORED = {"discharge_id", "created_at", "updated_at"}


def dedupe_fact_reloads(fact: DataFrame) -> DataFrame:
    """Per fact row: whether it is kept and the id kept for its reload group. Reload
    copies share a non-NULL trace key and every value but id and audit times."""
    value_cols = [c for c in FACT_COLUMNS if c not in RELOAD_IGNORED]
    # Few trace keys occur twice. Only their rows are grouped by all values, so the fact itself isn't shuffled.
    repeated = saved_lookup(fact.where(F.col("source_row_id").isNotNull()).groupBy("source_row_id").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").select("source_row_id"))
    groups = saved_lookup(fact.join(repeated, "source_row_id", "left_semi").groupBy(*value_cols).agg(
        F.min("discharge_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in value_cols], "kept_id")
    cond = None
    for c in value_cols:
        e = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = e if cond is None else cond & e
    joined = fact.join(g, cond, "left")
    return joined.select(
        *FACT_COLUMNS,
        F.coalesce("kept_id", "discharge_id").alias("kept_id"),
    ).withColumn("kept", F.col("kept_id") == F.col("discharge_id"))


def sanitize_measures(fact: DataFrame, now=None) -> DataFrame:
    """The fact with range-breaking measures nulled, ``changed`` and stamped ``updated_at``."""
    return sanitize(fact, now)


def latest_charge_versions(staging: DataFrame) -> DataFrame:
    """Per trimmed trace key: the latest version's parsed charges (ties: smallest raw text)."""
    keyed = staging.withColumn("_key", blank_to_null("source_row_id")).where(F.col("_key").isNotNull())
    agg = keyed.groupBy("_key").agg(F.min(F.struct(_latest_first(), F.col("total_charges_raw"))).alias("_w"))
    return agg.select(F.col("_key").alias("source_row_id"), parse_charges(F.col("_w.total_charges_raw")).alias("_new"))


def merge_charge_corrections(fact: DataFrame, staging: DataFrame, now=None):
    """The fact with charges corrected from re-delivered records of the same trace key, plus
    ``old_charges``, ``matched`` and ``changed``; changed rows get ``updated_at``."""
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    corr = saved_lookup(latest_charge_versions(staging).withColumnRenamed("source_row_id", "_sid"))
    joined = fact.join(corr, F.col("source_row_id") == F.col("_sid"), "left")
    new = F.coalesce("_new", "total_charges").cast("decimal(12,2)")
    return joined.withColumns({
        "old_charges": F.col("total_charges"), "matched": F.col("_sid").isNotNull(),
        "changed": ~new.eqNullSafe(F.col("total_charges")), "total_charges": new,
    }).withColumn("updated_at", F.when(F.col("changed"), stamp).otherwise(F.col("updated_at"))).drop("_sid", "_new")


def batch_rows_to_insert(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Staging rows an idempotent merge inserts: the latest version of each trace key
    absent from the fact, and every row without a key."""
    latest = latest_staging_versions(staging).drop("versions")
    # Only fact keys that also occur in the batch matter: filter the fact by a broadcast
    # of the batch keys (when bounded) before the anti join, so fact keys are not shuffled.
    batch_keys = saved_lookup(latest.select(F.col("source_row_id").alias("_bk")))
    existing = fact.select(F.col("source_row_id").alias("_sid")).join(
        batch_keys, F.col("_sid") == F.col("_bk"), "left_semi").distinct()
    new_keys = latest.join(existing, F.col("source_row_id") == F.col("_sid"), "left_anti")
    keyless = staging.where(blank_to_null("source_row_id").isNull())
    return new_keys.unionByName(keyless.select(*STAGING_COLUMNS))


def merge_report(merged: DataFrame) -> DataFrame:
    """Rows of the merged fact per (trace key, came from the batch)."""
    return merged.groupBy("source_row_id", "from_batch").agg(F.count(F.lit(1)).alias("rows"))
