"""Partition-count helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_rows(df: DataFrame, source: DataFrame | None = None, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its input (``source``, default
    ``df``) arrives in fewer partitions than that, e.g. one large unsplittable file.

    Only used before expensive row-wise work. On a large input the scan already
    yields many partitions and this returns ``df`` unchanged, adding no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    have = (source if source is not None else df).rdd.getNumPartitions()
    return df.repartition(target) if have < target else df
