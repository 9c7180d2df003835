"""Grouping of spelling variants: words that differ by one letter, and the form most texts use.

Every word's neighbourhood is generated: each letter left out, and each replaced by any other
that the vocabulary uses. (A letter too many in one word is one left out in the other.) Blocked
Bloom filters over the vocabulary, one set for each word length, are sent to all tasks and
discard nearly all of these edits where they are made. Only the rest is shuffled, to an exact
join with the vocabulary that also removes the filters' errors.

A filter set holds a bounded number of words. A larger vocabulary is split by hash into several
sets that are probed in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.spans import mix
from wardbook.session import saved

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
PIECE = 1 << 16  # characters of a long text that are split into words at a time
SET_WORDS = 20_000_000  # words in one set of filters: about 50 MB
TASK_WORDS = 50_000  # words whose edits one task makes
WORDS_PER_BLOCK, BITS = 3.2, 4  # a block is 64 bits, of which each word sets up to four
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 2**64)
EDITS = 4_000_000  # edits looked up at a time


def words(documents: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``documents`` without text, a row for each ``word`` of it: every run of letters, A-Z in lower case."""
    # Pieces of a long text end with a run of letters, so no word is cut.
    pieces = F.when(F.char_length("text") <= PIECE, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}(?:{letters}+)?"), F.lit(0)))
    rest = [c for c in documents.columns if c not in ("text", "word")]
    found = documents.select(*rest, F.explode(pieces).alias("_piece"))
    return found.select(*rest, F.explode(F.regexp_extract_all(F.translate("_piece", ascii_uppercase, ascii_lowercase), F.lit(letters), F.lit(0))).alias("word"))


def powers(n: int) -> np.ndarray:
    """The first n powers of the step, modulo 2**64."""
    p = np.full(n, STEP, np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


def letter_values(codes: np.ndarray) -> np.ndarray:
    """A fixed odd number for each code point."""
    return mix(codes.astype(np.uint64) + np.uint64(1)) | np.uint64(1)


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, code points) of the words of each length; a word is a row of the second array."""
    text = np.array(column.to_pylist(), object)
    sizes = np.array([len(w) for w in text], int)
    for n in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == n)
        yield rows, np.frombuffer("".join(text[rows]).encode("utf-32-le"), "<u4").reshape(-1, n)


def word_hash(codes: np.ndarray) -> np.ndarray:
    """Sum of letter values times powers by place, from which the hash of any edit follows in one step."""
    return (letter_values(codes) * powers(codes.shape[1])).sum(axis=1, dtype=np.uint64)


def filter_place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, bits) of each hash in a filter of this many blocks."""
    h = mix(hashes)
    bits = np.zeros(len(h), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
    return (mix(h) % np.uint64(blocks)).astype(np.int64), bits


def neighbours(codes: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(word number, edit) for edits of words of one length that the filters let pass."""
    size = codes.shape[1]
    value, power = letter_values(codes), powers(size)
    part = value * power
    whole, upto = part.sum(axis=1, dtype=np.uint64), np.cumsum(part, axis=1, dtype=np.uint64)

    def passes(length: int, hashes: np.ndarray) -> np.ndarray:
        block, bits = filter_place(hashes.ravel(), len(filters[length]))
        return ((filters[length][block] & bits) == bits).reshape(hashes.shape)

    def spelled(found: np.ndarray) -> list[str]:
        text, n = found.astype("<u4").tobytes().decode("utf-32-le"), found.shape[1]
        return [text[i:i + n] for i in range(0, len(text), n)]

    if size - 1 in filters:
        left_out = upto - part + (whole[:, None] - upto) * np.uint64(BACK)
        first = np.ones(codes.shape, bool)  # of a letter written twice, leaving out either gives the same word
        first[:, 1:] = codes[:, 1:] != codes[:, :-1]
        word, place = np.nonzero(first & passes(size - 1, left_out))
        keep = np.arange(size) != place[:, None]
        yield word, spelled(codes[word][keep].reshape(-1, size - 1))
    if size in filters:
        for place in range(size):
            # The other word of the pair finds the replacement by a smaller letter.
            replaced = whole[:, None] + (letter_values(alphabet) - value[:, place, None]) * power[place]
            word, letter = np.nonzero((alphabet > codes[:, place, None]) & passes(size, replaced))
            edit = codes[word].copy()
            edit[:, place] = alphabet[letter]
            yield word, spelled(edit)


def build_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length of the words in ``vocabulary`` (word)."""
    sizes = {r["n"]: max(1, int(r["count"] / WORDS_PER_BLOCK)) for r in vocabulary.groupBy(F.char_length("word").alias("n")).count().collect()}

    @F.arrow_udf("struct<n: int, block: long, bits: long>")
    def place(column: pa.Array) -> pa.Array:
        n, block, bits = np.zeros(len(column), np.int32), np.zeros(len(column), np.int64), np.zeros(len(column), np.uint64)
        for rows, codes in by_length(column):
            n[rows] = codes.shape[1]
            block[rows], bits[rows] = filter_place(word_hash(codes), sizes[codes.shape[1]])
        return pa.StructArray.from_arrays([pa.array(n), pa.array(block), pa.array(bits.view(np.int64))], ["n", "block", "bits"])

    filters = {n: np.zeros(blocks, np.uint64) for n, blocks in sizes.items()}
    set_bits = vocabulary.select(place("word").alias("p")).groupBy("p.n", "p.block").agg(F.bit_or("p.bits").alias("bits")).toArrow()
    n, block, bits = (set_bits[c].to_numpy() for c in ("n", "block", "bits"))
    for length in filters:
        filters[length][block[n == length]] = bits[n == length].view(np.uint64)
    return filters


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): all ordered pairs of words in ``vocabulary`` (word, n) that differ by one letter."""
    alphabet = np.array(sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.split("word", "")).alias("c")).distinct().collect() if r[0]), np.uint32)
    size, found = vocabulary.count(), None
    sets, asking = max(1, -(-size // SET_WORDS)), vocabulary.select("word", "n").repartition(max(1, -(-size // TASK_WORDS)))
    for part in range(sets):
        filters = build_filters(vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(sets)) == part))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, codes in by_length(batch.column("word")):
                    some = max(1, EDITS // max(1, len(alphabet)))
                    for i in range(0, len(rows), some):
                        for word, edits in neighbours(codes[i:i + some], alphabet, filters):
                            which = pa.array(rows[i + word])
                            yield pa.RecordBatch.from_arrays([batch.column("word").take(which), batch.column("n").take(which), pa.array(edits, pa.string())],
                                                             ["word", "n", "edit"])

        edits = asking.mapInArrow(probe, "word string, n long, edit string")
        found = edits if found is None else found.unionByName(edits)
    exact = saved(found.distinct().join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit"), "near-words")
    return exact.select("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")).unionByName(
        exact.select(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def group_variants(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word with enough letters and occurrences.

    ``occurrences`` has a row for each ``word`` met. Words are near if one letter inserted,
    left out or replaced turns one into the other. ``form`` is the near word that occurs most
    (ties: the smallest in code-point order) if it occurs at least ``ratio`` times as often,
    else null; ``root`` is reached by following forms to the last. Null words are left out,
    and an empty table gives an empty result.
    """
    counts = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = saved(counts.where((F.char_length("word") >= min_chars) & (F.col("n") >= min_count)), "vocabulary")
    best = near_pairs(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    forms = saved(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "word-forms")
    # Each round doubles how far a word has followed its forms. Counts grow with every step, so chains end soon.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return forms.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
