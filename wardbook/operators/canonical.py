"""Grouping text that compares ignoring case and accents.

A value's *canonical spelling* is the binary-smallest spelling among the values
of its group under the ``UNICODE_CI_AI`` collation. Two plans are used:

* ``merge_ci`` re-groups an already aggregated DataFrame by canonical spellings,
  merging partial measures. Jobs aggregate the fact on plain strings first (hash
  aggregation with map-side combine), so the collation only touches the
  aggregated groups.
* ``canonical_map`` / ``with_canonical`` attach the canonical spelling to every
  row through a broadcast lookup built from the distinct spellings, for
  aggregates that do not decompose (quantiles, sketches).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.text import ci
from wardbook.operators.joins import lookup as saved_lookup


def merge_ci(df: DataFrame, text_keys: list[str], aggs: dict[str, Column],
             keys: list[str] | tuple = (), within: list[str] | tuple = ()) -> DataFrame:
    """Group ``df`` by ``text_keys`` compared ignoring case and accents (plus exact
    ``keys``); ``aggs`` merge the measures.

    ``df`` is an aggregate (one row per plain spelling and key). Each text key is
    replaced by its canonical spelling, the binary-smallest of its class over all
    of ``df``, through a window partitioned by the collated value, so a value is
    shown the same way in every group (of equal ``within`` columns, if given) and ``df`` is computed once. The final
    grouping is then a hash aggregation on plain strings.
    """
    out = df
    for k in text_keys:
        out = out.withColumn(k, F.min(F.col(k)).over(Window.partitionBy(*within, ci(k))))
    grouped = out.groupBy(*text_keys, *keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return grouped.select(*text_keys, *keys, *aggs.keys())


def canonical_map(values: DataFrame, col: str) -> DataFrame:
    """``(col, canonical)`` for every distinct non-NULL spelling in ``values[col]``.

    The spellings are counted on plain strings first (hash aggregation) and the
    collated grouping reads that count. A plain ``distinct`` under ``min`` would be
    removed by the optimizer as redundant, which pushes the sort-based collated
    grouping down onto every input row.
    """
    spellings = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    counted = F.when(F.col("__n") > 0, F.col(col))
    groups = spellings.groupBy(ci(col).alias("__k")).agg(F.min(counted).alias("canonical"))
    return spellings.join(groups, ci(col) == F.col("__k")).select(col, "canonical")


def with_canonical(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """``df`` plus ``out`` (default: replaces ``col``) holding the canonical spelling;
    NULL stays NULL. The lookup has one row per distinct spelling."""
    out = out or col
    lookup = canonical_map(df, col).withColumnRenamed(col, "__raw")
    joined = df.join(saved_lookup(lookup), F.col(col) == F.col("__raw"), "left")
    if out == col:
        return joined.withColumn(col, F.col("canonical")).drop("__raw", "canonical")
    return joined.withColumnRenamed("canonical", out).drop("__raw")
