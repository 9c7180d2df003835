"""Immutable snapshots.

Parquet has no in-place UPDATE or MERGE, so every change to a table writes a new
snapshot folder and readers switch to it. A snapshot is complete once Spark's
``_SUCCESS`` marker exists; a job that dies midway leaves a folder without it,
which readers ignore and a rerun replaces. The plan that produced a snapshot is
never reading the folder it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back.

    Reading back cuts the lineage: later steps scan the written files instead of
    recomputing the plan, and a lost executor only costs a re-read.
    """
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows to the table at ``path`` without deduplicating (a reloaded batch
    appears twice; see ``dedupe_fact_reloads`` and ``merge_batch_on_source_row``)."""
    rows.write.mode("append").parquet(path)


def init_tables(spark: SparkSession, root: str, schemas_by_name: dict) -> dict[str, DataFrame]:
    """Write every table empty under its declared schema into a new warehouse folder
    ``root`` (one ``<table>.parquet`` each) and return them read back."""
    out = {}
    for name, schema in schemas_by_name.items():
        path = f"{root.rstrip('/')}/{name}.parquet"
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        out[name] = spark.read.schema(schema).parquet(path)
    return out
