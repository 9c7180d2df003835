"""Packing tokenised documents into sequences of fixed length.

Only how many pieces there are of each length matters for a packing, so the plan is made
on that histogram. Patterns of up to three lengths that fill a sequence exactly are
enumerated, non-negative least squares fits how often each repeats, the counts are
rounded down to what the histogram holds, and the residual is packed best-fit, again by
length. Each piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardbook.session import saved
from wardbook.llm.token_counts import byte_letters

# How a byte-level vocabulary cuts text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SALTS = 256


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer file at ``path`` as ranks: its merges are numbered in order of rank."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    back = {c: b for b, c in enumerate(byte_letters())}
    special = {t.content: i for i, t in _tokenizer(path).get_added_tokens_decoder().items()}
    ranks = {bytes(back[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encode_text(text: str, path: str) -> list[int]:
    """Token ids of one text of any length."""
    try:
        return _encoding(path).encode(text, allowed_special="all")
    except ValueError:  # the faster library's pattern search gives up on runs of about a million spaces
        return _tokenizer(path).encode(text, add_special_tokens=False).ids


def token_ids(text, path: str, end_id: int) -> F.Column:
    """Ids of each text followed by ``end_id``, as little-endian unsigned 32-bit integers in one binary value."""
    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        return pa.array([np.array(encode_text(t.as_py() or "", path) + [end_id], "<u4").tobytes() for t in column], pa.binary())
    return encode(text)


def cut(documents: DataFrame, length: int) -> DataFrame:
    """One row per piece of at most ``length`` tokens: piece, start, length and its own ``ids``.

    Needs the ``ids`` of ``token_ids``. Only longer documents are cut; their first piece takes
    what is left over, so all others are full sequences.
    """
    n = (F.octet_length("ids") / 4).cast("long")
    head = (n - 1) % length + 1
    rows = documents.withColumns({"_head": head, "_ids": F.col("ids"), "_piece": F.explode(F.sequence(F.lit(0), ((n - head) / length).cast("int")))})
    start = F.when(F.col("_piece") == 0, 0).otherwise(F.col("_head") + (F.col("_piece") - 1) * length).cast("long")
    size = F.when(F.col("_piece") == 0, F.col("_head")).otherwise(length).cast("long")
    return rows.withColumns({"piece": F.col("_piece"), "start": start, "length": size}).withColumn(
        "ids", F.substring("_ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))).drop("_head", "_ids", "_piece")


def fitting_patterns(length: int) -> np.ndarray:
    """(patterns, 3) lengths that sum to ``length``; 0 is no document. The smallest of three
    comes from a widening series, which keeps their number near ``length`` times its logarithm."""
    small, step = [0], 1
    while small[-1] + step <= length // 3:
        small.append(small[-1] + step)
        step = max(1, small[-1] // 2)
    return np.array([(a, b, length - a - b) for a in small for b in range(max(a, 1), (length - a) // 2 + 1)], np.int64)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeats of each pattern, zero or more, whose lengths come nearest to ``counts`` (accelerated projected gradient)."""
    used = patterns > 0

    def lengths_of(x):
        return np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), len(counts))

    x = y = np.zeros(len(patterns))
    probe = np.ones(len(patterns))
    for _ in range(30):  # largest curvature by power iteration
        probe = (lengths_of(probe)[patterns] * used).sum(axis=1)
        top = np.linalg.norm(probe)
        probe /= top
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - ((lengths_of(y) - counts)[patterns] * used).sum(axis=1) / (1.05 * top))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        x, y = new, new + (before - 1) / t * (new - x)
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that hold ``counts[n]`` pieces of each length n.

    How much of the fit is worth keeping depends on the histogram: a smaller share leaves
    the residual more short pieces to fill gaps with. The plan with the fewest sequences wins.
    """
    patterns, part = fitting_patterns(len(counts) - 1), counts.copy()
    part[-1] = 0
    repeats = fit_repeats(patterns, part) if part.any() and len(patterns) else np.zeros(len(patterns))
    return min((_plan(counts, patterns, share * repeats) for share in (1, 0.75, 0.5, 0.25)), key=lambda plan: sum(n for _, n in plan))


def _plan(counts: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    length, left, plan = len(counts) - 1, counts.copy(), []
    if left[length]:
        plan.append(((length,), int(left[length])))
        left[length] = 0
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 1:
            break
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        n = min(int(repeats[i]), int((left[lengths] // times).min()))
        if n:
            left[lengths] -= n * times
            plan.append((tuple(int(v) for v in patterns[i] if v), n))
    # Residual: longest first, each into the sequences with the least room that still fits.
    room: dict[int, list] = defaultdict(list)
    for size in range(length, 0, -1):
        n = int(left[size])
        while n:
            space = min((r for r, g in room.items() if g and r >= size), default=None)
            if space is None:
                each = min(n, length // size)
                opened = n // each
                room[length - each * size].append(((size,) * each, opened))
                n -= each * opened
            else:
                held, times = room[space].pop()
                if times > n:
                    room[space].append((held, times - n))
                times = min(times, n)
                room[space - size].append(((*held, size), times))
                n -= times
    return plan + [g for groups in room.values() for g in groups]


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` plus sequence_id and offset, in as few sequences of ``length`` tokens as the plan finds.

    Needs doc_id, piece and length (1 to ``length``). Places in a sequence follow each other
    from 0 without a gap. Repeated rows are packed each; an empty table stays empty. Columns
    named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    groups = pieces.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(length + 1, np.int64)
    for size, n in groups.groupBy("length").agg(F.sum("n")).collect():
        counts[size] = n
    spots, taken, sequence = defaultdict(list), np.zeros(length + 1, np.int64), 0
    for lengths, times in plan_sequences(counts):
        offset = 0
        for size in lengths:
            spots[size].append((int(taken[size]), sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    # All intervals of ranks in one sorted table; a few rows per length and pattern.
    table = np.array([(size << 44 | first, seq - first, offset) for size in sorted(spots) for first, seq, offset in spots[size]],
                     np.int64).reshape(-1, 3)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(table[:, 0], size << 44 | rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(table[at, 1] + rank), pa.array(table[at, 2])], ["sequence_id", "offset"])

    before = groups.select(F.col("length").alias("_length"), F.col("_salt").alias("_part"), F.expr(
        "sum(n) OVER (PARTITION BY length ORDER BY _salt) - n").alias("_before"))
    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    ranked = pieces.withColumn("_rank", F.expr(f"row_number() OVER (PARTITION BY length, _salt ORDER BY {', '.join(order)}) - 1"))
    ranked = ranked.join(before, (F.col("length") == F.col("_length")) & (F.col("_salt") == F.col("_part")))
    placed = ranked.withColumn("_at", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*[c for c in pieces.columns if c != "_salt"], "_at.sequence_id", "_at.offset")


def tokenised_pieces(documents: DataFrame, path: str, length: int, end_id: int) -> DataFrame:
    """Pieces of every document with the checksum of their ids, written once so that packing never tokenises again.

    A null or empty text is one piece that holds only ``end_id``.
    """
    pieces = cut(documents.select("doc_id", token_ids(F.col("text"), path, end_id).alias("ids")), length)
    return saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
