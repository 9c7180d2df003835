"""File sinks: dashboard extracts for a BI tool, the year-partitioned fact, the
summary table, and reading fact snapshots written under older schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.schemas import DISCHARGES, FACT_COLUMNS
from wardbook.sources.snapshots import write_snapshot


def export_extracts(extracts: dict[str, DataFrame], root: str, fmt: str = "csv") -> DataFrame:
    """Write each extract to ``<root>/<name>`` (CSV with a header row, or Parquet) and
    return a manifest of (extract_name, rows) counted from the written files.

    Extracts are aggregates bounded by the number of groups, so each is written as
    a single file, which BI tools open directly.
    """
    spark = next(iter(extracts.values())).sparkSession
    manifest = None
    for name, df in extracts.items():
        path = f"{root.rstrip('/')}/{name}"
        writer = df.coalesce(1).write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
                .option("ignoreTrailingWhiteSpace", False).csv(path)
            back = read_extract(spark, path, df.schema)
        else:
            writer.parquet(path)
            back = spark.read.parquet(path)
        part = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("extract_name"), "rows")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def read_extract(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """An extract folder read back with its header (values exactly as written)."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False)
    return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)


def with_admission_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("admission_year", F.year("admission_date"))


LAYOUT = ["admission_year", "admission_date", "facility_id", "primary_diagnosis"]


def write_partitioned_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by ``admission_year`` and sorted within files by
    admission date, facility and diagnosis, so date filters prune folders and the
    other filters skip row groups by their min/max statistics. Returns the table
    read back (NULL years live in the default partition and read back as NULL).

    Rows are range-partitioned on the whole layout key, not hashed on the year: a
    year holds a large share of all rows, and range boundaries drawn from a sample
    split it over many tasks, each writing a few sorted files of one or two years.
    """
    laid_out = with_admission_year(fact).repartitionByRange(*LAYOUT)
    write_snapshot(laid_out, path, partition_by=["admission_year"],
                   sort_within=LAYOUT[1:])
    spark = fact.sparkSession
    back = spark.read.parquet(path)
    return back.select(*FACT_COLUMNS, F.col("admission_year").cast("int"))


def read_fact_snapshots(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Fact rows from snapshots written under any earlier schema, under the current
    declared schema: a column a snapshot lacks (such as ``age_group``) reads as NULL,
    present values are returned unchanged."""
    return spark.read.schema(DISCHARGES).parquet(*paths).select(*FACT_COLUMNS)
