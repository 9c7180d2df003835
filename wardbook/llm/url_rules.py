"""URL filtering with a Bloom filter cascade.

A cascade answers "is this key listed?" exactly for every key of a known universe. Its
first Bloom filter encodes the listed keys, the second the corpus keys the first one
wrongly accepts, the third the listed keys the second wrongly accepts, and so on until
nothing is wrong. Pages are then judged where they lie, without a join or a shuffle.

A rule names a host and the start of a path. The universe is every (host or parent
domain, path prefix) that the corpus could look up, so millions of rules cost one scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.spans import mix
from wardbook.session import saved

BITS_PER_KEY, HASHES = 12, 6
FILTER_BYTES = 64 << 20  # size of the filters sent to executors at a time: about 45 million keys
WRONGLY_ACCEPTED = 0.004  # share of unlisted keys that a filter lets through
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))


@dataclass
class Cascade:
    """Bit arrays of the levels; odd levels hold listed keys, even levels unlisted ones."""

    levels: list[np.ndarray] = field(default_factory=list)

    @staticmethod
    def positions(a: np.ndarray, b: np.ndarray, level: int, bits: int) -> np.ndarray:
        """(keys, HASHES) bit positions of keys given as two 64-bit hashes."""
        step = mix(b.astype(np.uint64) + np.uint64(level)) | np.uint64(1)
        return (mix(a.astype(np.uint64) ^ step)[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(bits)

    def accepts(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits = self.levels[level]
        at = self.positions(a, b, level, len(bits) * 64)
        return ((bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Exact membership for keys of the universe the cascade was built over."""
        listed, open_ = np.zeros(len(a), bool), np.arange(len(a))
        for level in range(len(self.levels)):
            open_ = open_[self.accepts(level, a[open_], b[open_])]
            listed[open_] = level % 2 == 0
        return listed


def _longs(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """Cascade over the distinct keys (a, b) of ``listed`` and of ``others``, which share none."""
    cascade, inside, outside = Cascade(), listed, others
    while (keys := inside.count()) or not cascade.levels:
        level, words = len(cascade.levels), max(1, -(-keys * BITS_PER_KEY // 64))

        @F.arrow_udf("array<long>")
        def positions(a: pa.Array, b: pa.Array) -> pa.Array:
            at = Cascade.positions(_longs(a), _longs(b), level, words * 64)
            return pa.ListArray.from_arrays(np.arange(0, at.size + 1, HASHES, dtype=np.int32), at.ravel().astype(np.int64))

        bits = np.zeros(words, np.uint64)
        set_bits = inside.select(F.explode(positions("a", "b")).alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("bits"))
        for word, value in set_bits.toLocalIterator():
            bits[word] = value % 2**64
        cascade.levels.append(bits)

        @F.arrow_udf("boolean")
        def wrong(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(cascade.accepts(level, _longs(a), _longs(b)))

        inside, outside = saved(outside.where(wrong("a", "b")), "cascade"), inside
    return cascade


def decide(listed: Cascade, blocked: Cascade, part: int, parts: int):
    """Function of each row's keys: twice the place (from 1) of the first listed key of this part, plus 1 if blocked; else null."""
    @F.arrow_udf("int")
    def first_listed(a: pa.Array, b: pa.Array) -> pa.Array:
        sizes = np.diff(a.offsets.to_numpy())
        row = np.repeat(np.arange(len(a)), sizes)
        x, y = _longs(a.flatten()), _longs(b.flatten())
        mine = np.flatnonzero(y.view(np.int64) % parts == part)
        hit = mine[listed.contains(x[mine], y[mine])]
        rows, first = np.unique(row[hit], return_index=True)
        at = hit[first]
        out, none = np.zeros(len(a), np.int32), np.ones(len(a), bool)
        out[rows] = 2 * (at - (np.cumsum(sizes) - sizes)[rows] + 1) + blocked.contains(x[at], y[at])
        none[rows] = False
        return pa.array(out, mask=none)

    return first_listed


def host_and_path(url) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``pages`` with host, path, rule and verdict of each ``url``.

    ``rules`` has verdict (allow or block), host and path. A rule fits its host and all
    subdomains where the path starts with its own; the longest fitting rule decides, then
    the one with the longer host. Where none fits, rule is null and the verdict is
    ``default``. If one rule is given both verdicts, block wins. Repeated pages are judged
    alike, a null url has no host and fits no rule; columns named like the four new ones
    are replaced. Lists whose filters would outgrow ``filter_bytes`` are split by hash, and
    the pages are read once for each part.
    """
    keys = lambda c: (F.xxhash64(c), F.xxhash64(F.lit(1), F.reverse(c)))
    rule_keys = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy(F.concat("host", "path").alias("key")).agg(
        F.max((F.col("verdict") == "block").cast("int")).alias("block"))
    rule_keys = saved(rule_keys.select(keys("key")[0].alias("a"), keys("key")[1].alias("b"), "block", F.lit(1).alias("one")), "url-rules")
    # Path lengths that occur among the rules; URLs bound how many there can be.
    lengths = sorted(r[0] for r in rules.where("path IS NOT NULL").select(F.char_length("path")).distinct().collect())
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.char_length("path"))
    tries = F.flatten(F.transform(domains, lambda d: F.transform(fitting, lambda n: F.struct(
        (-F.char_length(d) - n).alias("order"), (-F.char_length(d)).alias("then"), F.concat(d, F.substring("path", F.lit(1), n)).alias("key")))))
    tried = pages.withColumn("_keys", F.transform(F.array_sort(tries), lambda t: t["key"]))
    universe = tried.select(F.explode("_keys").alias("key")).distinct().select(keys("key")[0].alias("a"), keys("key")[1].alias("b"))
    others = saved(universe.join(rule_keys, ["a", "b"], "left_anti"), "url-universe")
    allowed = saved(rule_keys.where("block = 0").select("a", "b"), "url-allowed")
    most = max(rule_keys.count(), int(others.count() * WRONGLY_ACCEPTED))
    parts = max(1, -(-most * BITS_PER_KEY // (8 * filter_bytes)))
    each = lambda n: F.transform("_keys", lambda k: keys(k)[n])
    judged = tried.withColumn("_found", F.lit(None).cast("int"))
    for part in range(parts):
        own = F.pmod("b", F.lit(parts)) == part
        listed = build_cascade(rule_keys.where(own).select("a", "b"), others.where(own))
        blocked = build_cascade(rule_keys.where(own & (F.col("block") == 1)).select("a", "b"), allowed.where(own))
        # Keys are tried from the longest rule on, so the smallest place decides.
        judged = judged.withColumn("_found", F.least("_found", decide(listed, blocked, part, parts)(each(0), each(1))))
        if part < parts - 1:
            judged = saved(judged, "url-part")
    return judged.withColumns({
        "rule": F.expr("get(_keys, CAST(_found DIV 2 AS INT) - 1)"),
        "verdict": F.when(F.col("_found").isNull(), default).when(F.col("_found") % 2 == 1, "block").otherwise("allow"),
    }).drop("_keys", "_found")


def default_rules(spark) -> DataFrame:
    return spark.createDataFrame(list(RULES), "verdict string, host string, path string")
