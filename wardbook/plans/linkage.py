"""Linking rows without a trace key to the delivered record they repeat.

Rows are compared by nine values, of which at least seven must agree. Comparing all pairs isn't
needed: whichever two values differ, one of twelve blocks leaves both out, so linked rows agree on
all six values of that block and meet there. Of the rows with a key, only those that may share a
block with a row without one are moved. Rows alike in all nine values are compared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.text import blank_to_null
from wardbook.operators.canonical import with_canonical
from wardbook.operators.joins import lookup as saved_lookup
from wardbook.operators.joins import shuffled, with_may_match
from wardbook.plans.cleaning import cleaned_columns
from wardbook.session import saved

COMPARED = ["facility_name", "admission_date", "discharge_date", "age", "gender", "race_ethnicity", "primary_diagnosis", "payer", "total_charges"]
# Each two of nine values lie in one of these triples: the lines of a three by three grid.
LEFT_OUT = [(0, 1, 2), (3, 4, 5), (6, 7, 8), (0, 3, 6), (1, 4, 7), (2, 5, 8), (0, 4, 8), (1, 5, 6), (2, 3, 7), (0, 5, 7), (1, 3, 8), (2, 4, 6)]
BLOCKS = [[c for i, c in enumerate(COMPARED) if i not in out] for out in LEFT_OUT]
MAY_DIFFER = 2


def compared_values(staging: DataFrame) -> DataFrame:
    """``staging`` plus the nine compared values; text is spelled alike where it only differs in case or accents."""
    rows = cleaned_columns(staging.withColumn("facility_name", blank_to_null("facility_name_raw"))).select(*staging.columns, *COMPARED)
    return with_canonical(with_canonical(rows, "facility_name"), "primary_diagnosis")


def link_untraced(rows: DataFrame, key: str = "trace_key") -> DataFrame:
    """The ``rows`` whose ``key`` is NULL, plus ``linked_key`` and ``agreeing``.

    ``linked_key`` is the key of the row that agrees in most of the values ``COMPARED``, the
    binary-smallest among equals; both are NULL where none agrees in enough. NULL agrees with nothing.
    """
    # Hashes only decide who meets; whether two rows agree is read from the values.
    block = lambda i, columns: F.when(~F.greatest(*[F.col(c).isNull() for c in columns]), F.xxhash64(F.lit(i), *columns))
    blocks = F.explode(F.array_compact(F.array(*[block(i, columns) for i, columns in enumerate(BLOCKS)]))).alias("_block")
    values = F.struct(*COMPARED)
    untraced = rows.where(F.col(key).isNull()).withColumn("_alike", F.md5(F.to_json(F.struct(*COMPARED)).cast("binary")))
    asking = saved(untraced.select("_alike", *COMPARED).distinct().select("_alike", values.alias("own"), blocks), "asking")
    known = with_may_match(rows.where(F.col(key).isNotNull()).select(key, values.alias("theirs"), blocks), F.col("_block"), asking.select(F.col("_block").alias("hash")))
    known = known.where("may_match").groupBy("_block", "theirs").agg(F.min(key).alias("linked_key"))
    agreeing = sum((F.coalesce(F.col(f"own.{c}") == F.col(f"theirs.{c}"), F.lit(False)).cast("int") for c in COMPARED), F.lit(0))
    best = asking.join(shuffled(known), "_block").select("_alike", "linked_key", agreeing.alias("agreeing")).where(
        F.col("agreeing") >= len(COMPARED) - MAY_DIFFER).groupBy("_alike").agg(F.min(F.struct((-F.col("agreeing")).alias("order"), "linked_key")).alias("best"))
    links = saved_lookup(best.select("_alike", "best.linked_key", (-F.col("best.order")).cast("int").alias("agreeing")))
    return untraced.join(links, "_alike", "left").drop("_alike")


def link_quality(links: DataFrame, true_key: str) -> DataFrame:
    """Where the true keys are known: the share of them that was found, and the share of links that are right."""
    right = F.coalesce(F.col("linked_key") == F.col(true_key), F.lit(False))
    share = lambda n, of: F.when(of != 0, n / of)
    return links.agg(share(F.count_if(right), F.count(true_key)).alias("keys_found"), share(F.count_if(right), F.count("linked_key")).alias("links_right"))
