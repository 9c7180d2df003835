"""Streaming views of the staging feed: arrivals, late records, latest versions,
running payer mix, unknown-facility alerts, a continuous fact load and weekly
admissions finalised by watermark.

Every job reads staging with the declared schema as a file stream, keeps its
progress in a checkpoint folder, and writes through ``EpochTable`` so a stop and
restart neither loses nor double-counts records. Aggregations keep their running
state in Spark's state store; results depend only on which records arrived, not
on how they were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook import schemas
from wardbook.functions.normalize import normalize_payer
from wardbook.functions.parsing import parse_charges, parse_date
from wardbook.functions.text import blank_to_null, ci, no_spaces
from wardbook.session import saved
from wardbook.streaming.sinks import EpochTable, run_until_caught_up

LATE_AFTER_DAYS = 60


def staging_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Staging files arriving in ``folder`` (matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schemas.STAGING).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """The staging table at ``path`` as a stream, whether it is one file or a folder of part files."""
    folder, name = path.rsplit("/", 1)
    # As a pattern, a path may name either; as a plain path, a stream takes folders only.
    return spark.readStream.schema(schemas.STAGING).parquet(f"{folder}/{{{name}}}")


def _arrival_date() -> F.Column:
    """The UTC date of the arrival, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))


def _days_late() -> F.Column:
    return F.datediff(_arrival_date(), parse_date("discharge_date_raw"))


ARRIVALS = T.StructType([T.StructField("arrival_date", T.DateType()), T.StructField("records", T.LongType()),
                         T.StructField("late_records", T.LongType())])


def arrivals_per_day(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Records per arrival day and how many arrived over 60 days after discharge."""
    late = F.coalesce(_days_late() > LATE_AFTER_DAYS, F.lit(False))
    agg = stream.groupBy(_arrival_date().alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_records"))
    table = EpochTable(out, ["arrival_date"])
    run_until_caught_up(agg, checkpoint, table.write, "update")


LATE = T.StructType([T.StructField("source_row_id", T.StringType()), T.StructField("discharge_date", T.DateType()),
                     T.StructField("received_at", T.TimestampType()), T.StructField("days_late", T.IntegerType())])


def late_arrivals(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append records arriving over 60 days after discharge to their own table."""
    rows = stream.select(blank_to_null("source_row_id").alias("source_row_id"),
                         parse_date("discharge_date_raw").alias("discharge_date"), "received_at",
                         _days_late().cast("int").alias("days_late")).where(F.col("days_late") > LATE_AFTER_DAYS)
    table = EpochTable(out)
    run_until_caught_up(rows, checkpoint, table.write, "append")


LATEST = T.StructType([T.StructField("source_row_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
                       T.StructField("total_charges_raw", T.StringType()), T.StructField("versions", T.LongType())])


def latest_versions(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keyed table of the latest version per trimmed trace key, upserted as versions
    arrive (ties on arrival: smallest raw charge text, NULL first)."""
    keyed = stream.withColumn("_key", blank_to_null("source_row_id")).where(F.col("_key").isNotNull())
    agg = keyed.groupBy("_key").agg(
        F.min(F.struct((-F.unix_micros("received_at")).alias("r"), F.col("total_charges_raw"),
                       F.col("received_at"))).alias("_w"),
        F.count(F.lit(1)).alias("versions"))
    rows = agg.select(F.col("_key").alias("source_row_id"), F.col("_w.received_at").alias("received_at"),
                      F.col("_w.total_charges_raw").alias("total_charges_raw"), "versions")
    table = EpochTable(out, ["source_row_id"])
    run_until_caught_up(rows, checkpoint, table.write, "update")


PAYER_MIX = T.StructType([T.StructField("payer", T.StringType()), T.StructField("records", T.LongType())])


def running_payer_mix(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Running record count per payer category."""
    agg = stream.groupBy(normalize_payer("payer_raw").alias("payer")).agg(F.count(F.lit(1)).alias("records"))
    table = EpochTable(out, ["payer"])
    run_until_caught_up(agg, checkpoint, table.write, "update")


ALERTS = T.StructType([T.StructField("arrival_date", T.DateType()), T.StructField("unmatched_records", T.LongType()),
                       T.StructField("records", T.LongType())])


def facility_name_keys(facilities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct match keys of the facility dimension: whole name, and name without
    spaces (both compared ignoring case and accents)."""
    whole = facilities.select(F.col("facility_name").alias("_k1")).distinct()
    spaced = facilities.select(no_spaces(F.col("facility_name")).alias("_k2")).distinct()
    return whole, spaced


def unknown_facility_alerts(stream: DataFrame, facilities: DataFrame, out: str, checkpoint: str) -> None:
    """Per arrival day: records whose hospital name matches no facility, and all records."""
    whole, spaced = facility_name_keys(facilities)
    whole = whole.groupBy(ci("_k1").alias("_c1")).agg(F.lit(True).alias("_m1"))
    spaced = spaced.groupBy(ci("_k2").alias("_c2")).agg(F.lit(True).alias("_m2"))
    named = stream.withColumn("_name", blank_to_null("facility_name_raw"))
    joined = named.join(whole, ci("_name") == F.col("_c1"), "left").join(
        spaced, ci(no_spaces(F.col("_name"))) == F.col("_c2"), "left")
    unmatched = F.col("_name").isNull() | (F.col("_m1").isNull() & F.col("_m2").isNull())
    agg = joined.groupBy(_arrival_date().alias("arrival_date")).agg(
        F.sum(F.when(unmatched, 1).otherwise(0)).cast("long").alias("unmatched_records"),
        F.count(F.lit(1)).alias("records"))
    table = EpochTable(out, ["arrival_date"])
    run_until_caught_up(agg, checkpoint, table.write, "update")


ID_LEDGER = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("last_id", T.LongType())])


def continuous_load(stream: DataFrame, facilities: DataFrame, id_floor: int, out: str, checkpoint: str) -> None:
    """Clean arriving staging records into fact rows and append them.

    Each epoch's ids are consecutive above the last id of the latest earlier epoch
    (or ``id_floor``), read from a small ledger written next to the table; a
    replayed epoch reads the same ledger entry and reproduces the same ids.
    """
    from wardbook.operators.keys import consecutive_ids
    from wardbook.plans.cleaning import clean_staging, sanitize
    from wardbook.schemas import FACT_COLUMNS

    table = EpochTable(out)
    ledger = EpochTable(f"{out.rstrip('/')}_ids")

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        earlier = ledger.read_all(spark, ID_LEDGER).where(F.col("epoch") < epoch_id)
        base = earlier.agg(F.coalesce(F.max("last_id"), F.lit(id_floor)).alias("_base"))
        kept = batch.persist()
        # The micro-batch is a persisted file read; its partitions are the same in both id passes.
        keyed = consecutive_ids(kept.crossJoin(F.broadcast(base)), F.col("_base"), deterministic=True).drop("_base")
        fact = clean_staging(keyed, facilities).withColumns({
            "discharge_id": F.col("_row_id"),
            "created_at": F.col("received_at"),
        })
        fact = sanitize(fact).withColumn("updated_at", F.lit(None).cast("timestamp"))
        table.write(fact.select(*FACT_COLUMNS), epoch_id)
        written = spark.read.parquet(f"{table.path}/epoch={epoch_id:012d}")
        last = written.agg(F.max("discharge_id").alias("m")).crossJoin(base).select(
            F.lit(epoch_id).cast("long").alias("epoch"), F.coalesce("m", "_base").cast("long").alias("last_id"))
        ledger.write(last, epoch_id)
        kept.unpersist()

    run_until_caught_up(stream, checkpoint, on_batch, "append")


WEEKLY = T.StructType([T.StructField("facility_name", T.StringType()), T.StructField("week_start", T.DateType()),
                       T.StructField("admissions", T.LongType())])


def weekly_admissions(stream: DataFrame, out: str, checkpoint: str, lateness: str = "14 days") -> None:
    """Admissions per hospital name and discharge week. A week is emitted once, when
    the watermark (latest discharge seen minus ``lateness``) passes its end; records
    for weeks already finalised are dropped."""
    events = stream.select(
        blank_to_null("facility_name_raw").alias("facility_name"),
        F.to_timestamp(parse_date("discharge_date_raw")).alias("discharged"),
    ).where(F.col("discharged").isNotNull())
    agg = events.withWatermark("discharged", lateness).groupBy(
        "facility_name", F.window("discharged", "7 days", startTime="4 days")).agg(
        F.count(F.lit(1)).alias("admissions"))
    rows = agg.select("facility_name", F.to_date("window.start").alias("week_start"), "admissions")
    table = EpochTable(out)
    run_until_caught_up(rows, checkpoint, table.write, "append")


BURSTS = T.StructType([T.StructField("facility_id", T.LongType()), T.StructField("burst_start", T.TimestampType()),
                       T.StructField("burst_end", T.TimestampType()), T.StructField("records", T.LongType())])


def delivery_bursts(stream: DataFrame, facilities: DataFrame, out: str, checkpoint: str, gap_hours: int = 168) -> None:
    """Append each micro-batch's bursts of deliveries per hospital; ``joined_bursts`` puts them together.

    Arrivals become session windows within their batch, so what is kept grows with bursts, not
    records, no arrival is ever too late, and no window stays open in the stream's state.
    """
    from wardbook.plans.cleaning import resolve_facility_ids

    table = EpochTable(out)
    # Just under the gap: records exactly that far apart belong to two bursts.
    gap = f"{gap_hours * 3600 * 1_000_000 - 1} microseconds"

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        placed = resolve_facility_ids(batch.select("facility_name_raw", "received_at"), facilities).where("match_tier < 3")
        bursts = placed.groupBy("facility_id", F.session_window("received_at", gap)).agg(
            F.min("received_at").alias("burst_start"), F.max("received_at").alias("burst_end"), F.count(F.lit(1)).alias("records"))
        table.write(bursts.select(*BURSTS.fieldNames()), epoch_id)

    run_until_caught_up(stream, checkpoint, on_batch, "append")


def joined_bursts(parts: DataFrame, gap_hours: int = 168) -> DataFrame:
    """The bursts of all batches, joined where less than the gap lies between them, each with the end of the one before."""
    order = Window.partitionBy("facility_id").orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.unix_micros("burst_start") - F.unix_micros(reached) < gap_hours * 3600 * 1_000_000, 0).otherwise(1)
    numbered = parts.withColumn("_begins", begins).withColumn("_burst", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("facility_id", "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("records").alias("records"))
    return whole.select("facility_id", "burst_start", "burst_end", "records",
                        F.lag("burst_end").over(Window.partitionBy("facility_id").orderBy("_burst")).alias("silent_since"))


CORRECTIONS = T.StructType([
    T.StructField("source_row_id", T.StringType()), T.StructField("first_received_at", T.TimestampType()),
    T.StructField("first_charges", schemas.MONEY), T.StructField("received_at", T.TimestampType()), T.StructField("new_charges", schemas.MONEY)])
DELIVERIES = T.StructType([T.StructField("key", T.StringType()), T.StructField("received_at", T.TimestampType()), T.StructField("charges", T.StringType())])


def match_corrections(stream: DataFrame, out: str, checkpoint: str, within_hours: int = 720) -> None:
    """Append each re-delivery whose charges differ from the same key's first delivery in the hours before it.

    What each key delivered is kept beside the table, one row per key and instant. A batch reads
    the part of it that its own records can reach back to, and looks back in one ordered pass per
    key, so a key delivered very often costs no pairs. Records are expected in order of arrival.
    """
    table, past = EpochTable(out), EpochTable(f"{out.rstrip('/')}_deliveries")
    reach = within_hours * 3600 * 1_000_000

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = saved(batch.select(blank_to_null("source_row_id").alias("key"), "received_at", F.col("total_charges_raw").alias("charges")).where(
            "key IS NOT NULL"), "deliveries")
        # Of one instant the smallest text counts; a missing one is smaller than any.
        smallest = F.min(F.struct("charges"))["charges"].alias("charges")
        past.write(rows.groupBy("key", "received_at").agg(smallest), epoch_id)
        since = rows.agg(F.min(F.unix_micros("received_at"))).first()[0]
        if since is None:
            return table.write(spark.createDataFrame([], CORRECTIONS), epoch_id)
        known = past.read_until(spark, DELIVERIES, epoch_id).where(F.col("received_at") >= F.timestamp_micros(F.lit(since - reach)))
        instants = known.join(rows.select("key").distinct(), "key", "left_semi").groupBy("key", "received_at").agg(smallest)
        before = Window.partitionBy("key").orderBy(F.unix_micros("received_at")).rangeBetween(-reach, -1)
        first = instants.select("key", "received_at", F.min(F.struct("received_at", "charges")).over(before).alias("first")).where("first IS NOT NULL")
        matched = rows.join(first, ["key", "received_at"]).select(
            F.col("key").alias("source_row_id"), F.col("first.received_at").alias("first_received_at"),
            parse_charges("first.charges").alias("first_charges"), "received_at", parse_charges("charges").alias("new_charges"))
        table.write(matched.where(~F.col("first_charges").eqNullSafe(F.col("new_charges"))), epoch_id)

    run_until_caught_up(stream, checkpoint, on_batch, "append")
