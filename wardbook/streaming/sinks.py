"""Exactly-once file sinks for ``foreachBatch``.

Each micro-batch is written to its own folder ``<path>/epoch=<id>`` with
overwrite semantics. The streaming checkpoint commits an epoch only after its
batch function returns; after a crash the uncommitted epoch is replayed with the
same id and the same input, so it overwrites its own folder instead of adding a
second copy. Readers combine epochs:

* appended rows: every epoch's rows;
* keyed state emitted in update mode: per key, the row from the latest epoch.

A keyed table would gain a folder per epoch for as long as its stream runs. So every
``MERGE_EVERY`` epochs the state so far is written as one folder, and readers take that
and the epochs after it. Merged epochs aren't read again; whoever runs the stream may
delete them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 100
MERGES = "upto long, folder string"


class EpochTable:
    """A table at ``path`` written epoch by epoch. With ``keys`` it holds state, one current row per key."""

    def __init__(self, path: str, keys: list[str] | None = None):
        self.path = path.rstrip("/")
        self.keys = keys

    def write(self, batch: DataFrame, epoch_id: int) -> None:
        if self.keys and epoch_id and epoch_id % MERGE_EVERY == 0:
            self._merge(batch.sparkSession, batch.schema, epoch_id - 1)
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id:012d}")

    def _merge(self, spark: SparkSession, schema, upto: int) -> None:
        """Write the state after epoch ``upto`` to a folder of its own, then list it; an unlisted one is never read."""
        folder = f"{self.path}_merged/{uuid.uuid4().hex}"
        self.read_latest(spark, self.keys, schema, upto).write.parquet(folder)
        spark.createDataFrame([(upto, folder)], MERGES).coalesce(1).write.mode("append").parquet(f"{self.path}_merges")

    def _read(self, spark: SparkSession, path: str | None = None) -> DataFrame | None:
        """The table, or None before its first epoch; any other failure to read is an error."""
        try:
            return spark.read.parquet(path or self.path)
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def read_all(self, spark: SparkSession, schema) -> DataFrame:
        """All appended rows (an empty table when nothing was written yet)."""
        rows = self._read(spark)
        return spark.createDataFrame([], schema) if rows is None else rows.drop("epoch")

    def read_until(self, spark: SparkSession, schema, epoch_id: int) -> DataFrame:
        """The rows appended up to and including an epoch; a replayed one never sees later ones."""
        rows = self._read(spark)
        return spark.createDataFrame([], schema) if rows is None else rows.where(F.col("epoch") <= epoch_id).drop("epoch")

    def read_latest(self, spark: SparkSession, keys: list[str], schema, until: int | None = None) -> DataFrame:
        """Per key, the row written by the latest epoch (update-mode state), or by the latest up to ``until``."""
        rows, merges = self._read(spark), self._read(spark, f"{self.path}_merges")
        if rows is None:
            return spark.createDataFrame([], schema)
        if until is not None:
            rows = rows.where(F.col("epoch") <= until)
        merged = None if merges is None else merges.where(F.lit(True) if until is None else F.col("upto") <= until).orderBy(F.desc("upto")).first()
        if merged:
            state = spark.read.schema(schema).parquet(merged.folder).withColumn("epoch", F.lit(merged.upto))
            rows = rows.where(F.col("epoch") > merged.upto).unionByName(state)
        values = [c for c in schema.fieldNames() if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
        return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in schema.fieldNames()])


def run_until_caught_up(stream: DataFrame, checkpoint: str, on_batch, output_mode: str = "append") -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(on_batch).trigger(availableNow=True).start())
    q.awaitTermination()
