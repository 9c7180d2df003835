"""Grouping hospital names that differ slightly, without comparing all pairs.

Candidate pairs come from deletion neighbourhoods: two strings within edit
distance ``k`` always share a string obtained by deleting at most ``k``
characters from each, so joining on (county, variant) finds every close pair
while only strings sharing a variant meet. Candidates are verified with
``levenshtein``; clusters are the connected components of verified links,
however long the chain between two names is.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.functions.text import ci, no_spaces
from wardbook.operators.components import connected_components


@F.pandas_udf(T.StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Drop combining marks after canonical decomposition ('Mércy' -> 'Mercy')."""
    def one(v):
        if v is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch))
    return s.map(one)


def standard_name(c) -> F.Column:
    """Upper-cased, accent-free name without spaces."""
    return F.upper(no_spaces(strip_accents(c)))


def deletion_variants(col: str, k: int) -> F.Column:
    """The string and every string made by deleting up to ``k`` characters."""
    s = F.col(col)
    variants = F.array(s)
    for _ in range(k):
        variants = F.array_distinct(F.flatten(F.transform(variants, lambda v: F.array_union(
            F.array(v),
            F.transform(F.sequence(F.lit(1), F.greatest(F.length(v), F.lit(1))),
                        lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, F.length(v))))
        ))))
    return variants


def cluster_names(facilities: DataFrame, max_distance: int = 1) -> DataFrame:
    """(facility_id, cluster_id, cluster_size): names in the same county within
    ``max_distance`` edits (after standardising) are linked, transitively."""
    f = facilities.select("facility_id", "county_code", standard_name(F.col("facility_name")).alias("std"))
    nodes = f.groupBy("county_code", "std").agg(F.min("facility_id").alias("label"))
    nodes = nodes.withColumn("node", F.concat_ws("\u0000", "county_code", "std"))
    variants = nodes.select("node", "county_code", "std", F.explode(deletion_variants("std", max_distance)).alias("v"))
    left = variants.alias("l")
    right = variants.alias("r")
    pairs = left.join(right, (F.col("l.county_code") == F.col("r.county_code")) & (F.col("l.v") == F.col("r.v")) &
                      (F.col("l.node") < F.col("r.node"))).select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b"), F.col("l.std").alias("sa"),
        F.col("r.std").alias("sb")).distinct()
    edges = pairs.where(F.levenshtein("sa", "sb", max_distance) >= 0).select("a", "b")
    linked = connected_components(edges)
    comp = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    comp = comp.select("node", F.min("label").over(Window.partitionBy("component")).alias("label"))
    member = f.withColumn("node", F.concat_ws("\u0000", "county_code", "std")).join(comp, "node")
    sizes = member.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return member.join(sizes, "label").select("facility_id", F.col("label").alias("cluster_id"), "cluster_size")


def dedupe_names(facilities: DataFrame) -> DataFrame:
    """(facility_id, canonical_id, variants): facilities whose names agree once spaces
    are removed, ignoring case and accents, share the smallest id."""
    key = ci(no_spaces(F.col("facility_name")))
    groups = facilities.groupBy(key.alias("_k")).agg(F.min("facility_id").alias("canonical_id"),
                                                     F.count(F.lit(1)).alias("variants"))
    return facilities.join(groups, key == F.col("_k")).select("facility_id", "canonical_id", "variants")
