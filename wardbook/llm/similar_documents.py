"""Groups of documents whose word shingles overlap, by an exact Jaccard join.

1. Every text becomes a sorted array of shingle hashes. Equal sets are one entry from here on.
2. The range of hashes is cut into segments, as wide as the set's size band calls for. Two
   similar sets agree on whole segments, so the sets that share a segment with the smallest of
   them form its family. At the threshold itself a pair agrees on each segment with a chance of about 0.3. Large sets
   have 64 segments, those of about 130 to 250 shingles only some 30 to 40. Of pairs of the latter that lie exactly at
   80 per cent, up to about three in a hundred million stay unseen; at 85 per cent, about one in a billion.
3. A family is compared in tiles ordered by size. Hashed bitmaps bound the overlap of a pair
   from above; only pairs that could reach the threshold have their arrays intersected.

Links only matter for what they connect, so documents that are already connected are not
compared again. A family larger than a tile is dealt to many tiles that share a few members.
Documents those did not connect to the rest then meet only members with which they share one of
their rarest shingles, so texts that have a template in common but nothing else are told apart
without comparing all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import spans
from wardbook.operators.components import connected_components
from wardbook.operators.joins import shuffled
from wardbook.session import saved
from wardbook.llm.toxicity import LOWER

SEGMENTS = 64
TILE = 2_000  # sets compared in one task
BASKET = 500  # sets of small families that share one call, on average
SHARED = 24  # members of a large family that all its tiles hold
NO_ID = 1 << 62  # nodes from here on stand for documents without an id


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, hashes): per text the ascending hashes of its distinct shingles."""
    for first, data, at in spans.slices(column):
        data = LOWER[data]
        start, end, row = spans.words(data, at)
        word = spans.hashes(data, start, end)
        n = np.bincount(row, minlength=len(at) - 1)
        begin = np.cumsum(n) - n
        whole = len(word) - words + 1
        shingle = np.zeros(max(0, whole), np.uint64)
        for k in range(words if whole > 0 else 0):
            shingle = spans.mix(shingle + word[k:k + whole])
        inside = np.flatnonzero(row[:max(0, whole)] == row[words - 1:]) if whole > 0 else np.zeros(0, np.int64)
        rows, found = row[inside], shingle[inside]
        # A text with fewer words is one shingle of all of them.
        few = np.flatnonzero((n > 0) & (n < words))
        short = np.zeros(len(few), np.uint64)
        for k in range(words - 1):
            more = n[few] > k
            short[more] = spans.mix(short[more] + word[begin[few[more]] + k])
        rows, found = np.concatenate([rows, few]), np.concatenate([found, short])
        order = np.lexsort((found, rows))
        rows, found = rows[order], found[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
        yield first, np.append(0, np.cumsum(np.bincount(rows[new], minlength=len(at) - 1))), found[new]


def segment_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """One key per non-empty segment, for the set's own size band and for the next where a partner may lie there."""
    n, out = len(hashes), []
    own = int(np.floor(2 * np.log2(n)))
    for band in range(own, int(np.floor(2 * np.log2(n * 100 / percent))) + 1):
        top = 2 ** ((band + 1) / 2)
        width = min(120 / (100 - percent), 1.5 + top / 40)  # hashes expected in a segment
        cut = hashes[:np.searchsorted(hashes, np.uint64(min(2**64 - 1, int(2**64 * SEGMENTS * width / top))))]
        if len(cut):
            segment = (cut.astype(float) / 2**64 * (top / width)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
            out.append(spans.mix(np.add.reduceat(spans.mix(cut), starts) + np.uint64(band)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def links_in_tile(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the ``parts`` (a label per set) as far as similar pairs do; at most one per merged part."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    bits = 1 << int(np.clip(np.ceil(np.log2(2 * size.max())), 6, 12))
    marks = np.zeros((len(order), bits), bool)
    for i, o in enumerate(order):
        marks[i, (sets[o] & np.uint64(bits - 1)).astype(np.int64)] = True
    maps = np.packbits(marks, axis=1).view(np.uint64)
    label = np.unique(parts[order], return_inverse=True)[1]
    members = np.split(np.argsort(label, kind="stable"), np.cumsum(np.bincount(label))[:-1])
    open_, links = np.ones(len(order), bool), []
    for first in range(len(members)):
        if not open_[members[first][0]]:
            continue
        queue = list(members[first])
        open_[members[first]] = False
        while queue:
            d = queue.pop()
            low, high = np.searchsorted(size, [size[d] * percent / 100 - 1e-9, size[d] * 100 / percent + 1e-9])
            near = low + np.flatnonzero(open_[low:high])
            if not len(near):
                continue
            most = np.minimum(size[d] - np.bitwise_count(maps[d] & ~maps[near]).sum(axis=1, dtype=np.int64),
                              size[near] - np.bitwise_count(maps[near] & ~maps[d]).sum(axis=1, dtype=np.int64))
            for o in near[100 * most >= percent * (size[d] + size[near] - most)]:
                if open_[o]:
                    a, b = sets[order[d]], sets[order[o]]
                    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                    if 100 * both >= percent * (len(a) + len(b) - both):
                        links.append((int(order[d]), int(order[o])))
                        open_[members[label[o]]] = False
                        queue.extend(members[label[o]])
    return links


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between rows (family, basket, block, guests, node, part, hashes) of the same family and tile.

    Small families come by the basket, as a call for each would take longer than its comparisons.
    """
    def links(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile[tile["size"] > 0].drop_duplicates(["family", "node", "size", "key"]).sort_values("family", kind="stable")
        sets = [np.frombuffer(h, np.uint64) for h in tile.hashes]
        node, part, family = (tile[c].to_numpy() for c in ("node", "part", "family"))
        cuts = [0, *(np.flatnonzero(family[1:] != family[:-1]) + 1), len(tile)]
        found = [(first + a, first + b) for first, last in zip(cuts[:-1], cuts[1:]) if last - first > 1
                 for a, b in links_in_tile(sets[first:last], part[first:last], percent)]
        return pd.DataFrame({"a": node[[a for a, _ in found]], "b": node[[b for _, b in found]]}, dtype="int64")
    tile = [F.when(F.col("blocks") > 1, F.col("family")).alias("large"), "basket", "block", "guests"]
    return rows.groupBy(*tile).applyInPandas(links, "a long, b long")


def _labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with ``part`` set to the component their node belongs to."""
    found = connected_components(links)
    return rows.drop("part").join(shuffled(found), "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")


def _by_rare_shingle(rows: DataFrame, percent: int) -> DataFrame:
    """``rows`` of large families in smaller ones, such that every member ``apart`` meets all it may be similar to.

    Put two sets in one order. If they are similar, they agree on one of the first elements
    already: as many as one of them may lack, and one more. Here the shingles that fewest
    members apart hold come first, so a text that many share brings nobody together.
    """
    @F.arrow_udf("array<long>")
    def shingles(column: pa.Array) -> pa.Array:
        values = [np.frombuffer(h, np.int64) for h in column.to_pylist()]
        ends = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(values) if values else np.zeros(0, np.int64))

    each = rows.where("size > 0").select("family", "node", "key", "size", "apart", F.explode(shingles("hashes")).alias("shingle"))
    held = saved(each.where("apart").groupBy("family", "shingle").agg(F.count(F.lit(1)).alias("n")), "rare-shingles")
    own = Window.partitionBy("family", "node", "key")
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("n", "shingle"))  # after those that nobody apart holds
    first = each.join(shuffled(held), ["family", "shingle"]).withColumn("_place", place).where(
        F.col("_place") <= F.col("size") - F.ceil(F.col("size") * percent / 100 - 1e-9) + 1)
    groups = saved(first.select("family", "node", "key", "apart", F.xxhash64("family", "shingle").alias("group")), "rare-families")
    # Two similar texts share many rare shingles; of groups with the same members one is enough.
    met = groups.groupBy("group").agg(F.count(F.lit(1)).alias("_n"), F.count_if("apart").alias("_apart"), *[
        F.bit_xor(F.xxhash64(F.lit(seed), "node", "key")).alias(f"_who{seed}") for seed in (0, 1)]).where("_n > 1 AND _apart > 0")
    met = met.groupBy("_n", "_apart", "_who0", "_who1").agg(F.min("group").alias("group")).drop("_who0", "_who1")
    return rows.join(shuffled(groups.drop("apart").join(shuffled(met), "group")), ["family", "node", "key"]).drop("family").withColumnRenamed("group", "family")


def _tiles(rows: DataFrame) -> DataFrame:
    """Families dealt so that each member apart meets every other: ``rows`` have their family's size in _n and _apart."""
    rows = rows.withColumns({"blocks": F.ceil(F.col("_n") / TILE).cast("int"), "_chunks": F.ceil(F.col("_apart") / TILE).cast("int")})
    baskets = max(1, rows.count() // BASKET)
    rows = rows.withColumn("basket", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(baskets))))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    hosts = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("guests", every("_chunks"))
    guests = rows.where("apart AND blocks > 1").withColumn("guests", F.pmod(F.xxhash64("node", F.lit(2)), F.col("_chunks")).cast("int")).withColumn("block", every("blocks"))
    return hosts.unionByName(guests)


def group_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per document.

    Documents link when their sets of distinct ``words``-word shingles, with A-Z in lower case
    and words between ASCII white space, share at least ``percent`` per cent of their union.
    ``component_id`` is the smallest doc_id reachable by links. A text with fewer words is one
    shingle; one without words, or null, has none and links with nothing. Rows that share a
    doc_id are one node of the graph. Documents without an id link like others; their group's
    id is null if no member has one. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    node = F.coalesce("doc_id", F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64(text), 2))

    @F.arrow_udf("struct<size: long, key: long, check: long, segments: array<long>>")
    def outline(column: pa.Array) -> pa.Array:
        size, key, check, segments = [], [], [], []
        for _, at, hashes in shingle_sets(column, words):
            for a, b in zip(at[:-1], at[1:]):
                h = hashes[a:b]
                size.append(b - a)
                key.append(spans.mix(h).sum(dtype=np.uint64))
                check.append(spans.mix(h + np.uint64(1)).sum(dtype=np.uint64))
                segments.append(segment_keys(h, percent).view(np.int64) if len(h) else np.zeros(0, np.int64))
        ends = np.append(0, np.cumsum([len(s) for s in segments])).astype(np.int32)
        longs = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.array(size, np.int64)), longs(key), longs(check), pa.ListArray.from_arrays(
            ends, np.concatenate(segments) if segments else np.zeros(0, np.int64))], ["size", "key", "check", "segments"])

    @F.arrow_udf("binary")
    def hashes(column: pa.Array) -> pa.Array:
        return pa.array([h[a:b].tobytes() for _, at, h in shingle_sets(column, words) for a, b in zip(at[:-1], at[1:])], pa.binary())

    outlines = saved(documents.select("doc_id", node.alias("node"), outline(text).alias("o")).select("doc_id", "node", "o.*"), "outlines")
    # One document stands for all with the same set.
    first = saved(outlines.where("size > 0").groupBy("key", "check").agg(F.min("node").alias("first")), "equal-sets")
    whole = outlines.join(shuffled(first), ["key", "check"], "left")
    keys = whole.where(F.col("node") == F.col("first")).select("node", F.explode("segments").alias("segment"))
    hubs = keys.groupBy("segment").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("segment", "hub")
    # A family is one hub with every set that shares a segment with it; a set may be in several.
    families = saved(keys.join(shuffled(hubs), "segment").select("node", F.col("hub").alias("family")).distinct(), "families")
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("blocks"))
    places = families.join(shuffled(sizes), "family").groupBy("node").agg(F.collect_list(F.struct("family", "blocks")).alias("places"))
    members = documents.select(node.alias("node"), text.alias("text")).join(places.hint("shuffle_hash"), "node")
    members = members.withColumn("hashes", hashes("text")).select("node", "hashes", F.inline("places"))
    baskets = max(1, families.count() // BASKET)
    members = saved(members.select("node", "family", "blocks", "hashes", (F.octet_length("hashes") / 8).cast("long").alias("size"),
                                   F.xxhash64("hashes").alias("key"), F.col("node").alias("part"),
                                   F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"),
                                   F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(baskets))).alias("basket")), "members")
    large = members.where("blocks > 1")
    shared = large.withColumn("_n", F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("node", F.lit(1))))).where(
        F.col("_n") <= SHARED).drop("_n").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = saved(_compare(members.unionByName(shared).withColumn("guests", F.lit(0)), percent), "links")
    if large.limit(1).count():
        # Members of large families outside their family's main part still have to meet all that could be like them.
        placed = saved(_labelled(large, links), "members")
        main = placed.groupBy("family", "part").count().groupBy("family").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
        apart = placed.join(shuffled(main), "family").withColumn("apart", F.col("part") != F.col("main")).drop("main")
        if apart.where("apart").limit(1).count():
            links = links.unionByName(saved(_compare(_tiles(_by_rare_shingle(apart, percent)), percent), "links"))
    # Rows that share an id connect the sets they hold.
    same = outlines.join(shuffled(first), ["key", "check"]).where(F.col("node") != F.col("first")).select(F.col("node").alias("a"), F.col("first").alias("b"))
    repeated = same.join(shuffled(outlines.groupBy("node").count().where("count > 1").select(F.col("node").alias("a"))), "a", "left_semi")
    groups = connected_components(links.unionByName(repeated))
    found = whole.withColumn("_at", F.coalesce("first", "node")).join(shuffled(groups.withColumnRenamed("node", "_at")), "_at", "left")
    component = F.coalesce("component", "first", "node")
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.when(component < NO_ID, component).alias("component_id"))
