"""Removal of byte passages that occur more than once in the corpus, by suffix arrays.

Every string of ``length`` bytes holds one anchor, the 64 bytes with the smallest hash, so
equal strings have equal anchors at equal distances. The strings around one anchor form a
span, and all of them contain its core. Only spans whose core occurs again can hold a repeat:

1. Spans that are equal as a whole repeat in full; no text moves for them.
2. Of spans that share a core but differ, one copy of each is sent to a shard. The shard's
   suffix array is built by induced sorting, and from it the common prefixes of neighbours, in
   text order; those of ``length`` bytes or more are repeats.
3. A passage that very many texts hold gives its core more differing spans than a shard takes.
   These are cut into narrower spans, which have longer cores, and go through the same steps.
   A span of a single string is its own core, so counting settles it.

Most of a corpus shares no core with anything and never leaves its place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import spans
from wardbook.session import saved
from wardbook.llm.suffix_array import common_prefixes, suffix_array

GRAM = 64
SHARD_BYTES = 3_000_000
NARROWER = 13  # spans that one of a crowded core is cut into
WINDOW = 4_000_000  # starts of strings in a long text that are looked at together


def text_spans(data: np.ndarray, at: np.ndarray, length: int, reach: int) -> tuple[np.ndarray, ...]:
    """(text index, first start, last start + 1, core hash, content hash) of every span; starts count from the text's own.

    A span holds the strings of up to ``reach`` neighbouring distances from their anchor.
    """
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    width, n = length - GRAM + 1, len(data)
    if n < length:
        return none
    running = spans.sums(data)
    here = np.arange(n - GRAM + 1)
    places = np.uint64((1 << int(n).bit_length()) - 1)
    key = (spans.span_hash(running, here, here + GRAM) & ~places) | here.astype(np.uint64)
    # Smallest key of each window: the end of one block and the start of the next.
    blocks = np.full(-(-len(key) // width) * width + width, 2**64 - 1, np.uint64)
    blocks[:len(key)] = key
    blocks = blocks.reshape(-1, width)
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    start = np.arange(n - length + 1)
    anchor = (np.minimum(tail[start], head[start + width - 1]) & places).astype(np.int64)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[start]
    fits = start + length <= at[row + 1]
    start, anchor, row = start[fits], anchor[fits], row[fits]
    if not len(start):
        return none
    part = (anchor - start) // reach
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    a, p = anchor[first], part[first]
    core_from, core_to = a - p * reach, a - np.minimum((p + 1) * reach - 1, width - 1) + length
    core = spans.mix(spans.span_hash(running, core_from, core_to) + p.astype(np.uint64))
    content = spans.mix(spans.span_hash(running, start[first], start[last] + length) ^ core)
    base = at[row[first]]
    return row[first], start[first] - base, start[last] + 1 - base, core.view(np.int64), content.view(np.int64)


def slice_spans(data: np.ndarray, at: np.ndarray, length: int, reach: int) -> tuple[np.ndarray, ...]:
    """``text_spans`` of a slice. A long text comes alone and is taken in windows; a span across their edge becomes two."""
    if len(data) <= WINDOW or len(at) > 2:
        return text_spans(data, at, length, reach)
    found = []
    for first in range(0, len(data), WINDOW):
        part = data[first:first + WINDOW + length - 1]
        row, start, stop, core, content = text_spans(part, np.array([0, len(part)]), length, reach)
        found.append((row, start + first, stop + first, core, content))
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text the starts of its strings of ``length`` bytes that also start anywhere else in ``texts``."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    begin = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.append(data.astype(np.int32) + 2, 0)
    symbols[begin + sizes] = 1
    order = suffix_array(symbols, 258)
    repeats = common_prefixes(symbols, order, ends=2) >= length
    repeats[order[:-1][repeats[order[1:]]]] = True
    return [np.flatnonzero(repeats[b:b + n]) for b, n in zip(begin, sizes)]


def _ranges(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]


def repeated_ranges(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """(key, a, b): ranges of bytes of ``texts`` (key, bytes) whose strings of ``length`` bytes all start elsewhere too."""
    @F.arrow_udf("array<struct<first: int, stop: int, core: long, content: long>>")
    def outline(column: pa.Array) -> pa.Array:
        out = []
        for _, data, at in spans.slices(column):
            row, *parts = slice_spans(data, at, length, reach)
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(at) - 1))).astype(np.int32)
            columns = [pa.array(p.astype(t)) for p, t in zip(parts, (np.int32, np.int32, np.int64, np.int64))]
            out.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["first", "stop", "core", "content"])))
        return pa.concat_arrays(out)

    found = saved(texts.select("key", F.inline(outline("bytes"))), "spans")
    contents = found.groupBy("core", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first", "stop")).alias("one"))
    cores = contents.groupBy("core").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("kinds"), F.sum(
        F.col("one.stop") - F.col("one.first") + length).alias("size")).where("n > 1")
    shared = saved(contents.join(cores, "core").select("core", "content", "copies", "kinds", (F.col("size") > SHARD_BYTES).alias("crowded"), "one.*"),
                   "shared-spans")
    differ = shared.where("kinds > 1")
    sizes = dict(differ.groupBy("crowded").agg(F.sum(F.col("stop") - F.col("first") + length)).collect())
    wanted = differ.groupBy("key").agg(F.collect_list(F.struct("core", "content", "crowded", "first", "stop")).alias("wanted"))
    pieces = texts.join(wanted.hint("shuffle_hash"), "key").select(
        F.inline(F.transform("wanted", lambda w: F.struct(w["core"].alias("core"), w["content"].alias("content"), w["crowded"].alias("crowded"), F.substring(
            "bytes", w["first"] + 1, w["stop"] - w["first"] + length - 1).alias("piece")))))
    if True in sizes:
        pieces = saved(pieces, "pieces")
    shards = max(1, -(-sizes.get(False, 0) // SHARD_BYTES))

    def repeats(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates("content")
        out = []
        for content, starts in zip(shard.content, repeated_starts(list(shard.piece), length)):
            if len(starts):
                a, b = _ranges(starts)
                out.append(pd.DataFrame({"content": content, "a": a, "b": b + length}))
        return pd.concat(out) if out else pd.DataFrame({"content": [], "a": [], "b": []}, dtype="int64")

    partly = pieces.where(~F.col("crowded")).groupBy(F.pmod("core", F.lit(shards)).alias("shard")).applyInPandas(repeats, "content long, a int, b int")
    if True in sizes:
        # Equal strings share a core, so the crowded spans only need each other.
        crowded = pieces.where("crowded").select(F.col("content").alias("key"), F.col("piece").alias("bytes"))
        partly = partly.unionByName(repeated_ranges(crowded, length, max(1, reach // NARROWER)).withColumnRenamed("key", "content"))
    fully = shared.where("copies > 1").select("content", F.lit(0).alias("a"), (F.col("stop") - F.col("first") - 1 + length).alias("b"))
    return found.join(saved(partly.unionByName(fully), "repeats"), "content").select(
        "key", (F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b")).alias("b"))


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """``documents`` plus n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in
    the same text or another; all copies go, the first too. Texts are UTF-8 bytes, null is
    empty, and texts shorter than ``length`` stay whole. Repeated rows are copies of each
    other. Columns named like the new ones are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.drop("n_bytes", "n_removed", "n_spans", "kept").withColumn("_doc", F.xxhash64("doc_id", text))

    reach = (length - GRAM + 1) // 2 + 1
    gone = repeated_ranges(documents.select(F.col("_doc").alias("key"), text.cast("binary").alias("bytes")), length, reach).groupBy(
        F.col("key").alias("_doc")).agg(F.collect_set(F.struct("a", "b")).alias("_gone"))

    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def cut(column: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for value, ranges in zip(column, gone):
            data = np.frombuffer(value.as_py(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int32)
            if ranges.is_valid:
                np.add.at(edge, ranges.values.field("a").to_numpy(), 1)
                np.add.at(edge, ranges.values.field("b").to_numpy(), -1)
            away = np.cumsum(edge[:-1], dtype=np.int32) > 0
            rows.append((int(away.sum()), int((away & ~np.append(False, away[:-1])).sum()), data[~away].tobytes()))
        removed, runs, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                          ["n_removed", "n_spans", "kept"])

    left = documents.join(gone.hint("shuffle_hash"), "_doc", "left").withColumn("_cut", cut(text.cast("binary"), F.col("_gone")))
    return left.select(*[c for c in documents.columns if c != "_doc"], F.octet_length(text).cast("long").alias("n_bytes"), "_cut.*")
