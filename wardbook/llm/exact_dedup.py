"""Exact deduplication through a cuckoo-filter index of live text digests.

The index is a DataFrame with one row per shard: a cuckoo table of 16-bit
fingerprints and, in the order the table points to, the stored digests with their
group size and the id that stays. A fingerprint hit is verified against the stored
digest, so answers are exact. Digests can leave again; a table that overflows is
rebuilt at twice the size from its stored digests.

Copies are counted per digest before anything reaches a shard, so a text that makes
up a third of the corpus is one entry, not a hot shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import saved

SLOTS = 4
KICK_ROUNDS = 200
SHARD_KEYS = 200_000
LAST = 2**63 - 1  # stands for a null id, which sorts after all others

INDEX = "shard int, buckets int, prints binary, slots binary, digests binary, keep_ids binary, copies binary"
ENTRIES = "digest binary, keep_id long, group_size long"


class CuckooTable:
    """Fingerprints in buckets of four, each pointing at a stored digest."""

    def __init__(self, digests: np.ndarray, buckets: int = 1):
        self.digests = digests  # (n, 4) unsigned 64-bit words
        self._build(buckets)

    def _build(self, buckets: int) -> None:
        while True:
            self.buckets = buckets
            self.prints = np.zeros((buckets, SLOTS), np.uint16)
            self.slots = np.full((buckets, SLOTS), -1, np.int32)
            if self._place(np.arange(len(self.digests), dtype=np.int32)):
                return
            buckets *= 2

    def _homes(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprint, first bucket, second bucket); each bucket follows from the other and the fingerprint."""
        prints = (digests[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (digests[:, 1] % np.uint64(self.buckets)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (prints.astype(np.int64) * 0x5BD1E995 & (self.buckets - 1))

    def _place(self, entries: np.ndarray) -> bool:
        """Give every entry a slot, moving others to their second bucket; False on overflow."""
        prints, bucket, _ = self._homes(self.digests[entries])
        for turn in range(KICK_ROUNDS):
            if not len(entries):
                return True
            _, one = np.unique(bucket, return_index=True)  # one entry per bucket and turn
            at, p, e = bucket[one], prints[one], entries[one]
            free = self.prints[at] == 0
            has = free.any(axis=1)
            slot = np.where(has, free.argmax(axis=1), (e + turn) % SLOTS)
            out_p, out_e = self.prints[at, slot].copy(), self.slots[at, slot].copy()
            self.prints[at, slot], self.slots[at, slot] = p, e
            rest = np.ones(len(entries), bool)
            rest[one] = False
            out_p, out_e, out_b = out_p[~has], out_e[~has], at[~has]
            entries = np.concatenate([entries[rest], out_e])
            prints = np.concatenate([prints[rest], out_p])
            bucket = np.concatenate([bucket[rest], self._other(out_b, out_p)])
        return not len(entries)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The stored entry of each digest, or -1. A fingerprint hit counts only if the digest itself agrees."""
        found = np.full(len(digests), -1, np.int64)
        if not len(self.digests):
            return found
        prints, first, second = self._homes(digests)
        for bucket in (first, second):
            for slot in range(SLOTS):
                hit = np.flatnonzero((self.prints[bucket, slot] == prints) & (found < 0))
                entry = self.slots[bucket[hit], slot]
                same = (self.digests[entry] == digests[hit]).all(axis=1)
                found[hit[same]] = entry[same]
        return found

    def insert(self, digests: np.ndarray) -> None:
        """Add digests that ``find`` does not know; on overflow the table doubles from its stored digests."""
        new = np.arange(len(self.digests), len(self.digests) + len(digests), dtype=np.int32)
        self.digests = np.concatenate([self.digests, digests])
        if len(self.digests) > 0.95 * SLOTS * self.buckets or not self._place(new):
            self._build(1 << int(np.ceil(np.log2(max(2, len(self.digests) / (0.9 * SLOTS))))))

    def delete(self, entries: np.ndarray) -> None:
        """Take entries out of the filter and close the gaps in the stored digests."""
        gone = np.zeros(len(self.digests) + 1, bool)
        gone[entries] = True
        leave = gone[self.slots] & (self.slots >= 0)
        self.prints[leave], self.slots[leave] = 0, -1
        moved = np.cumsum(~gone[:-1]).astype(np.int32) - 1
        self.slots = np.where(self.slots >= 0, moved[self.slots], -1).astype(np.int32)
        self.digests = self.digests[~gone[:-1]]


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4).copy()


def _apply(key, changes: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """One shard's table after its changes: positive copies arrive, negative ones leave."""
    if len(state):
        s = state.iloc[0]
        table = CuckooTable(np.zeros((0, 4), np.uint64))
        table.buckets, table.digests = int(s.buckets), _words([s.digests])
        table.prints = np.frombuffer(s.prints, np.uint16).reshape(-1, SLOTS).copy()
        table.slots = np.frombuffer(s.slots, np.int32).reshape(-1, SLOTS).copy()
        keep, copies = (np.frombuffer(x, np.int64).copy() for x in (s.keep_ids, s.copies))
    else:
        table, keep, copies = CuckooTable(np.zeros((0, 4), np.uint64)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    digests, n, ids = _words(changes.digest), changes.n.to_numpy(np.int64), changes.id.to_numpy(np.int64)
    entry = table.find(digests)
    known, new = entry >= 0, (entry < 0) & (n > 0)
    at = entry[known]
    copies[at] += n[known]
    # Arriving ids can only lower the id that stays; after a removal the caller names the new one.
    keep[at] = np.where(n[known] > 0, np.minimum(keep[at], ids[known]), ids[known])
    table.insert(digests[new])
    keep, copies = np.concatenate([keep, ids[new]]), np.concatenate([copies, n[new]])
    empty = np.flatnonzero(copies <= 0)
    if len(empty):
        table.delete(empty)
        keep, copies = np.delete(keep, empty), np.delete(copies, empty)
    return pd.DataFrame([{"shard": key[0], "buckets": table.buckets, "prints": table.prints.tobytes(),
                          "slots": table.slots.tobytes(), "digests": table.digests.tobytes(),
                          "keep_ids": keep.tobytes(), "copies": copies.tobytes()}])


def normal_digest(text) -> F.Column:
    """SHA-256 (32 bytes) of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def shards_for(documents: int) -> int:
    """Shards that hold about ``SHARD_KEYS`` digests each."""
    return max(8, -(-documents // SHARD_KEYS))


def empty_index(spark) -> DataFrame:
    return spark.createDataFrame([], INDEX)


def _update(index: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    changes = changes.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))
    return changes.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_apply, INDEX)


def insert(index: DataFrame, digests: DataFrame, shards: int) -> DataFrame:
    """The index with the rows of ``digests`` (doc_id, digest) added. ``shards`` must stay the same for one index."""
    return _update(index, digests.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.coalesce("doc_id", F.lit(LAST))).alias("id")), shards)


def delete(index: DataFrame, gone: DataFrame, live: DataFrame, shards: int) -> DataFrame:
    """The index without the rows of ``gone``; ``live`` are the rows that remain, which name each group's next keeper."""
    left = gone.groupBy("digest").agg((-F.count(F.lit(1))).alias("n"))
    heirs = live.join(left, "digest", "left_semi").groupBy("digest").agg(F.min(F.coalesce("doc_id", F.lit(LAST))).alias("id"))
    return _update(index, left.join(heirs, "digest", "left").select("digest", "n", F.coalesce("id", F.lit(LAST)).alias("id")), shards)


def entries(index: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of every live digest."""
    def rows(frames):
        for frame in frames:
            for s in frame.itertuples():
                keep = pd.Series(np.frombuffer(s.keep_ids, np.int64)).astype("Int64")
                yield pd.DataFrame({"digest": [s.digests[i:i + 32] for i in range(0, len(s.digests), 32)],
                                    "keep_id": keep.mask(keep == LAST), "group_size": np.frombuffer(s.copies, np.int64)})
    return index.select("digests", "keep_ids", "copies").mapInPandas(rows, ENTRIES)


def dedupe_exact(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    Texts are equal when they agree after turning each run of ASCII white space into one
    space; the row with the smallest doc_id stays. Null and empty texts are equal. A null
    doc_id sorts last. Of rows that repeat both text and doc_id exactly one stays. An empty
    table gives an empty result; other columns are not read.
    """
    digests = saved(documents.select("doc_id", normal_digest(F.col("text")).alias("digest"),
                                     F.monotonically_increasing_id().alias("row")), "digests")
    index = insert(empty_index(documents.sparkSession), digests, shards_for(digests.count()))
    repeated = digests.groupBy("digest", "doc_id").agg(F.min("row").alias("first"), F.max("row").alias("last")).where(
        F.col("first") < F.col("last")).select(F.col("digest").alias("same"), F.col("doc_id").alias("id"), "first")
    found = digests.join(entries(index), "digest")
    found = found.join(repeated, (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("id"))
                       & F.col("keep_id").eqNullSafe(F.col("id")), "left")
    return found.select("doc_id", "keep_id", "group_size",
                        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.coalesce("first", "row") == F.col("row"))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
