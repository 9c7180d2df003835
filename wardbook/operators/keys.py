"""Surrogate keys that never collide with existing ones.

A global ``row_number`` would funnel every row through one task. New ids are consecutive instead:
each row's place in its partition, plus how many rows the partitions before it hold. They are
computed on a scan that splits alike each time, before any shuffle, so a retried task gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_id(existing: DataFrame | None, id_col: str) -> DataFrame:
    """One row holding the largest existing id (0 when there is none)."""
    if existing is None:
        return existing_sessionless_zero()
    return existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_max_id"))


def existing_sessionless_zero() -> DataFrame:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(0,)], "_max_id long")


# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def consecutive_ids(rows: DataFrame, base, out: str = "_row_id", deterministic: bool = False) -> DataFrame:
    """``rows`` plus ``out`` = ``base + 1, base + 2, ...`` without gaps. ``base`` is a
    Column or number.

    The row counts and the ids are computed in two passes that must see the same
    partitions. A table scan does; pass ``deterministic=True`` for one. Any other
    input (the output of a shuffle, whose partitions adaptive execution may merge
    differently in each pass) is first cut by a reliable checkpoint in the shared
    checkpoint folder.
    """
    if not deterministic:
        from wardbook.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint(eager=True)
    tagged = rows.withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT)
    base_col = base if isinstance(base, Column) else F.lit(base)
    # One row per input partition: bounded by the partition count, not by the data.
    joined = tagged.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(out, base_col.cast("long") + F.lit(1) + F.col("_off") + local).drop(
        "_pid", "_mono", "_off")


def assign_ids_above(rows: DataFrame, existing: DataFrame | None, id_col: str,
                     out: str = "_row_id", deterministic: bool = False) -> DataFrame:
    """``rows`` plus ``out``: consecutive ids, each above every id in ``existing[id_col]``.
    ``deterministic`` as in ``consecutive_ids``."""
    if not deterministic:
        from wardbook.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint(eager=True)
    base = F.broadcast(max_id(existing, id_col))  # exactly one row
    return consecutive_ids(rows.crossJoin(base), F.col("_max_id"), out, deterministic=True).drop("_max_id")


def dense_ids_above(rows: DataFrame, existing: DataFrame | None, id_col: str, order_by: list,
                    out: str) -> DataFrame:
    """Consecutive ids from ``max + 1`` in ``order_by`` order, for dimension-sized inputs
    (a global ordering window runs in one task, so never use it on fact rows)."""
    base = F.broadcast(max_id(existing, id_col))  # exactly one row
    w = Window.orderBy(*order_by)
    return rows.crossJoin(base).withColumn(out, F.col("_max_id") + F.row_number().over(w)).drop("_max_id")
