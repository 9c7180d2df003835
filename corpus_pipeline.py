"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written and read
again before the next one starts, so a lost executor or a restart repeats one stage at most.
All but the last return the columns of ``documents``, whatever those are called. Null and empty texts pass the filters;
mixing leaves them out, as they hold no words. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import line_dedup, mixing, packing, queries, similar_documents, toxicity
from wardbook.operators.joins import shuffled
from wardbook.session import saved


def own_columns(docs: DataFrame, used: tuple = ("doc_id", "text")) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but those ``used`` under names that no operator takes, and what gives them their own back."""
    named = {c: c if c in used else f"own_column_{i}" for i, c in enumerate(docs.columns)}
    return docs.select(*[F.col(c).alias(n) for c, n in named.items()]), lambda out: out.select(*[F.col(n).alias(c) for c, n in named.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    hidden, restore = own_columns(docs)
    return restore(toxicity.judge_toxicity(hidden, queries.category_labels(spark, folder)).where(~F.col("toxic")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; ``n_chars`` follows the text."""
    hidden, restore = own_columns(docs)
    kept = restore(line_dedup.drop_repeated_lines(hidden))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones, and all without words.

    Each row is a document of its own, also where ids are missing or repeated. One without an id
    stays only if no document of its group has one.
    """
    hidden, restore = own_columns(docs)
    rows = saved(hidden.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_documents.group_similar(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    first = groups.join(shuffled(rows.select("_row", "doc_id")), "_row").groupBy("component_id").agg(
        F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row"))
    return restore(rows.join(shuffled(first), "_row", "left_semi"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, or up to three times."""
    hidden, restore = own_columns(docs, ("doc_id", "text", "source"))
    mixed = mixing.mix(hidden.withColumns({"sources": F.array("source"), "size": mixing.word_count(F.col("text"))}))
    taken = mixed.where("taken > 0").withColumn("_time", F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))))
    return restore(taken)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return packing.pack(packing.tokenised_pieces(docs, queries.tokenizer_file("byte_bpe_50k.json"), 1024, 2), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
