"""Warehouse loads: full refresh, incremental batches, restartable runs and
idempotent merges.

A load is a sequence of steps, each writing one table snapshot into the run's
folder. Dimensions are small and
rewritten whole; the fact is append-only, so a batch writes only its own rows. Later steps read the
snapshots earlier steps wrote (cutting lineage), never the plans. A restarted
run skips finished steps and redoes the rest into fresh folders, so it ends with exactly the tables of an uninterrupted run:
fact ids are derived deterministically from the staging scan and the previous
maximum id, so redoing the fact step reproduces the same ids.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook import schemas
from wardbook.plans import dimensions as dims
from wardbook.plans import integrity, qa
from wardbook.plans.cleaning import load_discharges
from wardbook.session import saved
from wardbook.sources.snapshots import write_snapshot

STEPS = ["counties", "facilities", "payers", "discharges"]
PROFILE = T.StructType([T.StructField("name", T.StringType()), T.StructField("code", T.StringType()),
                        T.StructField("cname", T.StringType()), T.StructField("rows", T.LongType())])
REPORT = T.StructType([T.StructField("item", T.StringType()), T.StructField("value", T.LongType())])
STARTED = T.StructType([T.StructField("at", T.TimestampType())])
FINISHED = T.StructType([T.StructField("table", T.StringType()), T.StructField("folder", T.StringType())])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A table reset to no rows under its declared schema."""
    return spark.createDataFrame([], schemas.TABLES[name])


def init_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """A new, empty warehouse at ``root``: the four typed tables with no rows."""
    from wardbook.sources.snapshots import init_tables
    return init_tables(spark, root, {name: schemas.TABLES[name] for name in STEPS})


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class LoadRun:
    """One load in the folder ``run_dir``, which a later process can continue.

    Every attempt at a step writes to a folder of its own, and a finished one is entered in
    the run's list of steps. What a stopped attempt left behind is never read.
    """

    def __init__(self, spark: SparkSession, run_dir: str, now: datetime | None = None):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        started = self.step("started", lambda: spark.createDataFrame([(now or _utc_now(),)], STARTED), STARTED)
        self.now = started.first()[0]

    def finished(self, table: str) -> str | None:
        """The folder of the step's finished table, if there is one."""
        try:
            steps = self.spark.read.schema(FINISHED).parquet(f"{self.run_dir}/finished")
            return steps.where(F.col("table") == table).agg(F.min("folder")).first()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def step(self, table: str, build, schema: T.StructType | None = None) -> DataFrame:
        """The step's table: read if an earlier attempt finished it, else built and written."""
        schema = schema or schemas.TABLES[table]
        folder = self.finished(table)
        if not folder:
            folder = f"{self.run_dir}/{table}/{uuid.uuid4().hex}"
            write_snapshot(build().select(*schema.fieldNames()), folder)
            self.spark.createDataFrame([(table, folder)], FINISHED).coalesce(1).write.mode("append").parquet(f"{self.run_dir}/finished")
        return self.spark.read.schema(schema).parquet(folder)


def run_load(spark: SparkSession, staging: DataFrame, run_dir: str, base: dict[str, DataFrame] | None = None,
             now: datetime | None = None, stop_after: str | None = None,
             staging_is_scan: bool = False) -> dict[str, DataFrame]:
    """Build dimensions from ``staging`` and append its cleaned rows to the fact.

    ``base`` holds the warehouse before the batch (``counties``, ``facilities``,
    ``payers``, ``discharges``); absent tables start empty (a full refresh).
    ``stop_after`` ends the run after the named step, as an interruption would.
    ``staging_is_scan`` tells the fact step that ``staging`` is a table scan, so ids
    need no checkpoint of the batch first (see ``load_discharges``).
    """
    run = LoadRun(spark, run_dir, now)
    base = dict(base or {})
    for name in STEPS:
        base.setdefault(name, empty_table(spark, name))
    out: dict[str, DataFrame] = {}
    # One pass over staging feeds every dimension rule and the facility name lookup.
    profile = run.step("staging_profile", lambda: dims.staging_profile(staging), PROFILE)

    def counties_step():
        c, _ = dims.bootstrap_unknowns(base["counties"], base["facilities"], run.now)
        return dims.build_counties(profile, c, run.now).drop("is_new")

    out["counties"] = run.step("counties", counties_step)
    if stop_after == "counties":
        return out

    def facilities_step():
        _, f = dims.bootstrap_unknowns(base["counties"], base["facilities"], run.now)
        return dims.build_facilities(profile, out["counties"], f, run.now).drop("is_new")

    out["facilities"] = run.step("facilities", facilities_step)
    if stop_after == "facilities":
        return out

    def payers_step():
        seed = dims.seed_payers(spark, run.now)
        from wardbook.operators.tables import insert_missing
        return insert_missing(base["payers"], seed, ["payer_code", "display_name"])

    out["payers"] = run.step("payers", payers_step)
    if stop_after == "payers":
        return out

    def fact_step():
        return load_discharges(staging, out["facilities"], base["discharges"], run.now, names=profile,
                               staging_is_scan=staging_is_scan)

    # The fact is append-only: the batch's rows form their own committed folder and
    # the warehouse fact is the earlier folders plus this one, never a full rewrite.
    new_rows = run.step("discharges", fact_step)
    out["discharges"] = base["discharges"].unionByName(new_rows)
    out["new_discharges"] = new_rows
    return out


def fact_profile(fact: DataFrame) -> DataFrame:
    """One pass over the fact: per hospital and payer its ``rows``, and for each report item (a column named
    after it) the rows that break a rule or lack a value. Everything a load reports is summed from this."""
    items = {f"violations:discharges.{rule}": bad for rule, bad in (integrity.column_rules("discharges") | integrity.value_rules()).items()}
    items |= {f"qa:{name}": unknown for name, unknown in qa.unknown_values().items()}
    return fact.groupBy("facility_id", "payer").agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(bad).alias(item) for item, bad in items.items()])


def load_report(spark: SparkSession, staging: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table, violations of each integrity rule and QA figures of a finished load."""
    def values(checks: DataFrame, value: str, *name) -> DataFrame:
        return checks.select(F.concat(*[F.lit(n) if ":" in n or n == "." else F.col(n) for n in name]).alias("item"), F.col(value).cast("long").alias("value"))

    profile = saved(fact_profile(tables["discharges"]), "fact-profile")
    dims_ = {name: tables[name] for name in STEPS if name != "discharges"}
    unknown = F.broadcast(qa.unknown_facility_id(tables["facilities"]))  # one row
    items = [c for c in profile.columns if ":" in c]
    sums = profile.crossJoin(unknown).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), *[F.coalesce(F.sum(f"`{c}`"), F.lit(0)).alias(c) for c in items],
        F.sum(F.when(F.col("facility_id") == F.col("unknown_id"), F.col("rows")).otherwise(0)).alias("qa:unknown_facility_rows"))
    named = [(c, c) for c in [*items, "qa:unknown_facility_rows"]] + [("rows:discharges", "rows"), ("qa:fact_rows_loaded", "rows")]
    report = sums.select(F.inline(F.array(*[F.struct(F.lit(item).alias("item"), F.col(f"`{c}`").cast("long").alias("value")) for item, c in named])))
    counts = [t.agg(F.count(F.lit(1)).alias("value")).select(F.lit(f"rows:{name}").alias("item"), "value") for name, t in dims_.items()]
    counts.append(staging.agg(F.count(F.lit(1)).alias("value")).select(F.lit("qa:staging_rows").alias("item"), "value"))
    # New ids lie above all earlier ones, so only the batch's own rows can repeat one.
    parts = [*counts, values(integrity.check_columns(dims_), "violations", "violations:", "table_name", ".", "rule"),
             values(integrity.check_unique(tables | {"discharges": tables["new_discharges"]}), "violations", "violations:", "table_name", ".unique:", "key_column"),
             values(integrity.check_foreign_keys(*dims_.values(), profile, rows="rows"), "violations", "violations:", "child_table", ".foreign_key:", "child_column"),
             values(qa.qa_top_burden(profile, tables["facilities"], tables["counties"], rows="rows"), "total_admissions", "qa:top_burden_admissions:", "county_name")]
    for part in parts:
        report = report.unionByName(part)
    return report


def full_refresh(spark: SparkSession, staging: DataFrame, run_dir: str, now: datetime | None = None,
                 staging_is_scan: bool = False) -> DataFrame:
    """Reset the warehouse, build every dimension from staging, load, sanitize,
    validate and report QA."""
    tables = run_load(spark, staging, run_dir, None, now, staging_is_scan=staging_is_scan)
    return load_report(spark, staging, tables)


def incremental(spark: SparkSession, staging: DataFrame, base: dict[str, DataFrame], run_dir: str,
                now: datetime | None = None, staging_is_scan: bool = False) -> DataFrame:
    """Load one more staging batch into an existing warehouse; existing ids stay."""
    tables = run_load(spark, staging, run_dir, base, now, staging_is_scan=staging_is_scan)
    return load_report(spark, staging, tables)
