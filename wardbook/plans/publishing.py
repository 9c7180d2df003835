"""Loads that take effect: a warehouse's current tables are those its published loads left.

A load writes its tables to folders of its own, which nobody reads until the load is complete.
Then one row, in one file, is added to the list of published loads. Readers follow that list,
so they see a load whole or not at all, and a load that fails changes nothing.
One process at a time may publish to a warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook import schemas
from wardbook.functions.text import ci
from wardbook.plans import loads

PUBLISHED = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("batch", T.StringType()),
    T.StructField("folders", T.MapType(T.StringType(), T.StringType())),
    T.StructField("figures", T.MapType(T.StringType(), T.LongType()))])


class PublishedWarehouse:
    """The warehouse kept in ``home``, which began with the tables ``start``."""

    def __init__(self, spark: SparkSession, home: str, start: dict[str, DataFrame]):
        self.spark = spark
        self.home = home.rstrip("/")
        self.start = start

    def published(self) -> list[Row]:
        """One row per published load, oldest first."""
        try:
            found = self.spark.read.schema(PUBLISHED).parquet(f"{self.home}/published")
            return found.orderBy("position").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def tables(self) -> dict[str, DataFrame]:
        """The current tables: dimensions as the last load left them, and the fact rows of all loads."""
        out, done = dict(self.start), self.published()
        for name in loads.STEPS if done else []:
            folders = [load.folders[name] for load in done]
            read = self.spark.read.schema(schemas.TABLES[name])
            out[name] = self.start[name].unionByName(read.parquet(*folders)) if name == "discharges" else read.parquet(folders[-1])
        return out

    def load(self, staging: DataFrame, batch: str, now: datetime | None = None, staging_is_scan: bool = False) -> Row:
        """Load a batch on top of the current tables and publish it; a published batch is not loaded again.

        A stopped load of the same batch is continued. The load's report is left in the batch's folder.
        """
        done = self.published()
        for load in done:
            if load.batch == batch:
                return load
        base, folder = self.tables(), f"{self.home}/loads/{batch}"
        tables = loads.run_load(self.spark, staging, folder, base, now, staging_is_scan=staging_is_scan)
        run = loads.LoadRun(self.spark, folder)
        run.step("report", lambda: loads.load_report(self.spark, staging, tables), loads.REPORT)
        unnamed = F.col("name").isNull() | (ci("name") == "Unknown Facility")
        rows = run.step("staging_profile", None, loads.PROFILE).agg(
            F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum(F.when(unnamed, F.col("rows"))), F.lit(0))).first()
        added = tables["facilities"].join(base["facilities"], "facility_id", "left_anti").where(ci("facility_name") != "Unknown Facility")
        figures = {"staging_rows": rows[0], "unknown_facility_rows": rows[1], "new_facilities": added.count(),
                   "fact_rows": tables["discharges"].count()}
        entry = (len(done) + 1, batch, {name: run.finished(name) for name in loads.STEPS}, figures)
        self.spark.createDataFrame([entry], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.home}/published")
        return self.published()[-1]


def backfill_by_year(staging: DataFrame, warehouse: PublishedWarehouse) -> DataFrame:
    """Load staging year by year (UTC year of arrival), each on top of what the last one published.

    Run again after a stop, it goes on after the last published year.
    """
    year = F.year(F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")))
    years = sorted(r[0] for r in staging.select(year).distinct().collect())
    done = [(y, warehouse.load(staging.where(year == y), str(y), staging_is_scan=True).figures) for y in years]
    names = ["staging_rows", "new_facilities", "unknown_facility_rows", "fact_rows"]
    return warehouse.spark.createDataFrame([(y, *[f[n] for n in names]) for y, f in done],
                                           "batch_year int, " + ", ".join(f"{n} bigint" for n in names))
