"""Removal of lines that repeat across documents, with levelled sorted runs of line hashes.

The corpus is taken in batches of ascending doc_id. A run is a bucketed, sorted table of
the line keys one batch saw first, with the document that owns each. A batch merges
against the runs (an anti-join that needs no shuffle on their side), and what is left
becomes a new run. When a level holds ``fan_in`` runs they are compacted into one run of
the next level, so a batch meets few runs however many came before it.

Everything runs as DataFrame operations. Hashes are two 64-bit values per line; a line
that fills a third of the corpus is aggregated to one key before it is shuffled.
"""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import new_run_dir, saved

WHITE = " \t\n\x0b\x0c\r"
LAST = 2**63 - 1  # stands for a null id, which sorts after all others


class LineRuns:
    """Line keys seen so far: per level a list of runs, each a table bucketed and sorted by key."""

    def __init__(self, spark, fan_in: int = 3):
        self.spark, self.fan_in, self.levels, self.tables = spark, fan_in, [[]], []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, keys: DataFrame) -> tuple[str, str]:
        path, name = new_run_dir(self.spark, "line-run"), f"line_run_{uuid.uuid4().hex}"
        self.tables.append(name)
        keys.repartition(self.buckets, "k1").write.bucketBy(self.buckets, "k1").sortBy("k1", "k2").option(
            "path", path).saveAsTable(name)
        return name, path

    def add(self, lines: DataFrame) -> None:
        """Merge one batch of (k1, k2, doc): keys no earlier batch has become a new run."""
        fresh = lines.groupBy("k1", "k2").agg(F.min("doc").alias("owner"))
        for name, _ in [run for level in self.levels for run in level]:
            fresh = fresh.join(self.spark.table(name).hint("merge"), ["k1", "k2"], "left_anti")
        self.levels[0].append(self._write(fresh))
        for n, level in enumerate(self.levels):
            if len(level) >= self.fan_in:
                merged = self.spark.table(level[0][0])
                for name, _ in level[1:]:
                    merged = merged.unionByName(self.spark.table(name))
                if n + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[n + 1].append(self._write(merged))
                self.levels[n] = []

    def owners(self) -> DataFrame:
        """(k1, k2, owner): each key with the smallest document that holds it."""
        return self.spark.read.schema("k1 long, k2 long, owner long").parquet(*[path for level in self.levels for _, path in level])

    def close(self) -> None:
        """Forget the tables' names; the files stay for results that read them."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def line_key(line) -> F.Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), ascii_uppercase, ascii_lowercase)


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``documents`` with ``text`` reduced to the lines that stay, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` code points stays only in the smallest
    doc_id that holds it, with all its repeats there. A null or empty text is one empty
    line. Rows that share a doc_id count as one document; a null doc_id is one document
    that sorts last. All other columns are kept; columns already named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    spark = documents.sparkSession
    text, doc = F.coalesce("text", F.lit("")), F.coalesce("doc_id", F.lit(LAST))
    lines = documents.select(doc.alias("doc"), F.xxhash64(text).alias("_text"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    key = line_key(F.col("line"))
    lines = saved(lines.withColumn("key", key).select(
        "doc", "_text", "pos", F.when(F.char_length("key") >= min_chars, F.xxhash64("key")).alias("k1"),
        F.when(F.char_length("key") >= min_chars, F.xxhash64(F.lit(min_chars), F.reverse("key"))).alias("k2")), "line-keys")
    long_lines = lines.where(F.col("k1").isNotNull()).select("k1", "k2", "doc")
    cuts = lines.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01) or []
    runs, low = LineRuns(spark), None
    try:
        for high in [*sorted({int(c) for c in cuts if c < 2**62}), None]:
            part = long_lines if low is None else long_lines.where(F.col("doc") > low)
            runs.add(part if high is None else part.where(F.col("doc") <= high))
            low = high
        owners = runs.owners()
    finally:
        runs.close()
    # Only lines that some other document owns matter from here on.
    lost = lines.join(owners, ["k1", "k2"]).where(F.col("owner") != F.col("doc")).groupBy("doc", "_text").agg(
        F.array_sort(F.collect_set("pos")).alias("_lost"))
    kept = documents.drop("n_lines", "n_dropped").withColumns({"_doc": doc, "_hash": F.xxhash64(text)}).join(
        lost.hint("shuffle_hash"), (F.col("_doc") == F.col("doc")) & (F.col("_hash") == F.col("_text")), "left")
    all_lines = F.split(F.coalesce(documents["text"], F.lit("")), "\n")
    # The lines between one lost position and the next stay; slices keep this linear in the text.
    ends = F.concat(F.col("_lost"), F.array(F.size(all_lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform("_lost", lambda p: p + 1))
    left = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(all_lines, a + 1, b - a)))
    n_lines = F.size(all_lines).cast("long")
    columns = [F.when(F.col("_lost").isNull(), documents["text"]).otherwise(F.array_join(left, "\n")).alias("text")
               if c == "text" else documents[c] for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return kept.select(*columns, n_lines.alias("n_lines"), F.coalesce(F.size("_lost"), F.lit(0)).cast("long").alias("n_dropped"))
