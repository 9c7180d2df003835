"""The stages from raw documents to packed sequences. All texts and labels are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import prose
from tests.test_plans import plan

# Names that the operators give to columns of their own.
CLASHING = ["toxic", "p_toxic", "n_lines", "n_dropped", "size", "sources", "target", "taken", "source_size", "component_id", "_row", "_time", "piece"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r, root = random.Random(9), tmp_path_factory.mktemp("corpus")
    texts = [(i, prose(i, 80) + (" blorf zark" if i % 5 == 0 else ""), f"s{i % 3}") for i in range(200)]
    texts += [(300 + i, prose(1, 78) + f" end {i}", "s1") for i in range(5)] + [(400, None, None), (401, "", "s1"), (402, "one line that repeats\n" + prose(402, 50), "s2"),
                                                                              (403, "one line that repeats\n" + prose(403, 50), "s2"), (None, prose(500, 40), "s0")]
    documents = spark.createDataFrame([(i, t, s, len(t or "")) for i, t, s in texts], "doc_id long, text string, source string, n_chars long")
    documents.withColumns({c: F.concat(F.lit(c), F.coalesce("doc_id", F.lit(-1))) for c in CLASHING}).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in r.sample(range(200), 150)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_each_stage_keeps_the_columns_of_its_input(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        assert out.where(" OR ".join(f"`{c}` <> concat('{c}', coalesce(doc_id, -1))" for c in CLASHING)).count() == 0, name


def test_what_each_stage_drops(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: Counter(r.doc_id for r in df.select("doc_id").collect())
    toxic = {i for i in range(0, 200, 5)}
    mild = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert set(ids(docs)) - set(ids(mild)) == toxic and len(ids(mild)) == len(ids(docs)) - 40
    lines = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    assert lines[402].text.startswith("one line") and lines[403].text == prose(403, 50) and lines[403].n_chars == len(prose(403, 50))
    apart = ids(corpus_pipeline.drop_near_copies(spark, docs, folder))
    assert sum(i in apart for i in [1, 300, 301, 302, 303, 304]) == 1 and apart[None] == 1 and len(apart) == len(ids(docs)) - 5
    mixed = ids(corpus_pipeline.mix_sources(spark, docs, folder))
    assert max(mixed.values()) <= 3 and 400 not in mixed and 401 not in mixed


def test_whole_pipeline(spark, folder, tmp_path):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024 and not set(packed.doc_id.dropna()) & set(range(0, 200, 5))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_copies_are_found_without_broadcasts(spark, folder):
    # What is joined there has a row per document, so it must not pass through the driver, however small its files are.
    text = plan(corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_mixing_leaves_texts_in_place(spark, folder):
    # Only the few documents with which a source reaches its target meet in one place; the others must not be shuffled with their texts.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")  # less than even these few documents take
    try:
        text = plan(corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
