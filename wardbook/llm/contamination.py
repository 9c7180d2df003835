"""Benchmark passages inside training texts, found through an FM-index of every shard.

Phrases are all runs of ten words of the benchmark items. A shard is a run of whole texts that
one task reads together. Its words become symbols, a text's words that no phrase uses become
separators, and the phrases are searched in the shard's index. Occurrences that touch or
overlap are merged into one span to remove.

Texts never move: the phrases are sent to them, a bounded block at a time, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import spans
from wardbook.llm.fm_index import FMIndex
from wardbook.session import saved

SHARD_BYTES = 8_000_000
BLOCK_PHRASES = 200_000  # phrases sent out at a time: about 20 MB
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
KINDS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
FOUND = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: int, stop: int>>>"


def text_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text index, hash) of each word: a run of letters, digits and all that isn't ASCII, A-Z in lower case."""
    start, end, row = spans.runs(KINDS[data], at)
    return start, end, row, spans.hashes(LOWER[data], start, end)


@dataclass
class Phrases:
    """Phrases as numbers of words; ``items[i]`` names the benchmark items that hold phrase i."""

    words: np.ndarray  # hashes in ascending order
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]  # length: (a phrase a row, its number)
    items: list[list[str]]

    @staticmethod
    def of(rows: list) -> Phrases:
        """From rows of (phrase, items), a phrase being a list of word hashes."""
        hashes = [np.array(r[0], np.int64).view(np.uint64) for r in rows]
        words = np.unique(np.concatenate(hashes)) if rows else np.zeros(0, np.uint64)
        sizes = np.array([len(h) for h in hashes], int)
        by_length = {int(n): (np.searchsorted(words, np.stack([hashes[i] for i in np.flatnonzero(sizes == n)])), np.flatnonzero(sizes == n))
                     for n in np.unique(sizes)}
        return Phrases(words, by_length, [r[1] for r in rows])


def occurrences(row: np.ndarray, hashes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, first word, last word + 1) of every occurrence in a shard, given each word's text and hash."""
    none = tuple(np.zeros(0, np.int64) for _ in range(3))
    if not len(phrases.words) or not len(row):
        return none
    number = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
    known = np.flatnonzero(phrases.words[number] == hashes)
    # Neighbouring known words of one text form a stretch; one shorter than every phrase holds none.
    begins = np.ones(len(known), bool)
    begins[1:] = (np.diff(known) > 1) | (row[known[1:]] != row[known[:-1]])
    stretch = np.cumsum(begins) - 1
    fits = np.bincount(stretch)[stretch] >= min(phrases.by_length) if len(known) else begins
    known, begins = known[fits], begins[fits]
    if not len(known):
        return none
    used, symbol = np.unique(number[known], return_inverse=True)
    place = np.arange(len(known)) + np.cumsum(begins)
    text = np.ones(place[-1] + 2, np.int64)  # 1 separates stretches
    text[-1], text[place] = 0, symbol + 2
    word = np.zeros(len(text), np.int64)
    word[place] = known
    index, out = FMIndex(text, len(used) + 2), []
    for length, (words, numbers) in phrases.by_length.items():
        at = np.minimum(np.searchsorted(used, words), len(used) - 1)
        here = (used[at] == words).all(axis=1)
        which, low, high = index.find(at[here] + 2)
        many = high - low
        rows = np.repeat(high - np.cumsum(many), many) + np.arange(many.sum())
        first = word[index.locate(rows)]
        out.append((np.repeat(numbers[here][which], many), first, first + length))
    return tuple(np.concatenate(x) for x in zip(*out))


def search_shard(data: np.ndarray, at: np.ndarray, phrases: Phrases, before: list) -> list[dict]:
    """What each text of a shard holds; ``before`` has the spans that earlier blocks of phrases found."""
    start, end, row, hashes = text_words(data, at)
    phrase, first, last = occurrences(row, hashes, phrases)
    edge = np.zeros(len(start) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last, -1)
    for i, known in enumerate(before):
        for span in known or ():
            edge[np.searchsorted(start, at[i] + span["start"])] += 1
            edge[np.searchsorted(start, at[i] + span["stop"])] -= 1
    hit = np.cumsum(edge[:-1]) > 0
    words, texts = np.bincount(row, minlength=len(at) - 1), len(at) - 1
    out = [{"n_words": int(n), "n_hit": int(h), "items": [], "spans": []} for n, h in zip(words, np.bincount(row[hit], minlength=texts))]
    for text, p in np.unique(np.column_stack([row[first], phrase]), axis=0) if len(first) else ():
        out[text]["items"].append(phrases.items[p])
    for found in out:
        found["items"] = sorted(set().union(*found["items"]))
    new = hit & np.append(True, ~hit[:-1] | (row[1:] != row[:-1]))[:len(hit)]
    stop = hit & np.append(~hit[1:] | (row[1:] != row[:-1]), True)[:len(hit)]
    for a, b in zip(np.flatnonzero(new), np.flatnonzero(stop)):
        out[row[a]]["spans"].append({"start": int(start[a] - at[row[a]]), "stop": int(end[b] - at[row[a]])})
    return out


def benchmark_phrases(items: DataFrame, length: int) -> DataFrame:
    """(phrase, items, block): each distinct run of ``length`` words, or a shorter item's whole sequence."""
    @F.arrow_udf("array<array<long>>")
    def windows(column: pa.Array) -> pa.Array:
        out = []
        for _, data, at in spans.slices(column):
            _, _, row, hashes = text_words(data, at)
            for words in np.split(hashes.view(np.int64), np.searchsorted(row, np.arange(1, len(at) - 1))):
                out.append([words[i:i + length].tolist() for i in range(max(1, len(words) - length + 1))] if len(words) else [])
        return pa.array(out, pa.list_(pa.list_(pa.int64())))

    phrases = items.select(F.col("item_id").cast("string").alias("item"), F.explode(windows("text")).alias("phrase"))
    phrases = saved(phrases.groupBy("phrase").agg(F.array_sort(F.collect_set("item")).alias("items")), "phrases")
    blocks = max(1, -(-phrases.count() // BLOCK_PHRASES))
    return phrases.withColumn("block", F.pmod(F.xxhash64("phrase"), F.lit(blocks)))


def find_contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """``documents`` plus n_words, n_hit, items and spans.

    ``items`` are benchmark items (item_id, text). A run of ``length`` consecutive item words, or
    a shorter item's whole sequence, counts where it occurs in a text: ``n_hit`` counts the
    text's words inside any occurrence, ``items`` names the items (as strings, in order), and
    ``spans`` has the bytes (start, stop) to remove. Words are runs of letters, digits and
    non-ASCII characters, A-Z in lower case. Null and empty texts have no words; an item
    without an id marks words but isn't named. Repeated rows count each, an empty table
    stays empty, and columns named like the new ones are replaced.
    """
    phrases = benchmark_phrases(items, length)
    documents = documents.drop("n_words", "n_hit", "items", "spans").withColumns({
        "_spans": F.lit(None).cast("array<struct<start: int, stop: int>>"), "_items": F.array().cast("array<string>")})
    for block in range(phrases.agg(F.coalesce(F.max("block") + 1, F.lit(1))).first()[0]):
        part = Phrases.of(phrases.where(F.col("block") == block).select("phrase", "items").collect())

        @F.arrow_udf(FOUND)
        def search(column: pa.Array, before: pa.Array) -> pa.Array:
            known, out = before.to_pylist(), []
            for first, data, at in spans.slices(column, SHARD_BYTES):
                out += search_shard(data, at, part, known[first:first + len(at) - 1])
            return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), (
                "spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))

        documents = documents.withColumn("_found", search("text", "_spans")).withColumns({
            "_spans": F.col("_found.spans"), "_items": F.array_union("_items", "_found.items")})
    return documents.select("*", "_found.n_words", "_found.n_hit", F.array_sort("_items").alias("items"), F.col("_spans").alias("spans")).drop(
        "_found", "_spans", "_items")


def without_spans(text, spans_) -> F.Column:
    """The text without the bytes of its spans; null stays null."""
    data = F.col(text).cast("binary")
    stops = F.concat(F.array(F.lit(0)), F.transform(spans_, lambda s: s["stop"]))
    starts = F.concat(F.transform(spans_, lambda s: s["start"]), F.array(F.octet_length(text)))
    pieces = F.zip_with(stops, starts, lambda a, b: F.decode(F.substring(data, a + 1, b - a), "UTF-8"))
    return F.when(F.size(spans_) == 0, F.col(text)).otherwise(F.array_join(pieces, ""))
