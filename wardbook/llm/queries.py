"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import (centroid_clusters, contamination, exact_dedup, line_dedup, mixing, packing, repeated_passages, similar_documents,
                          token_counts, toxicity, url_rules, vector_search)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    documents = table(spark, folder, "documents").select("doc_id", F.array("source").alias("sources"),
                                                         mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(documents).select("doc_id", "size", "source_size", "target", "taken")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for each page's url."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.default_rules(spark)).select("page_id", "host", "path", "rule", "verdict")


def dedupe_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.dedupe_exact(table(spark, folder, "documents"))


def dedupe_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines that others hold first are gone."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    documents = table(spark, folder, "documents")
    counted = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                               token_counts.token_count(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    pieces = packing.tokenised_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024, 2)
    return packing.pack(pieces, 1024)


def category_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents as the categories the toxicity chain predicts: unfit for reading, then toxic."""
    return table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("unfit"), "toxic")


def judge_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each category for each document, and whether it is toxic."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.judge_toxicity(documents, category_labels(spark, folder)).drop("text")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.search(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document by shared four-word shingles."""
    return similar_documents.group_similar(table(spark, folder, "documents"), words=4, percent=85)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur again."""
    cut = repeated_passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), (F.col("n_removed") > 0).alias("shortened"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = contamination.find_contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector among forty, and how tight the clusters are."""
    clustered = centroid_clusters.cluster_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return clustered.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
