"""Token counts of whole texts for a word-level BPE vocabulary.

Most words of a text are themselves one vocabulary entry. Which ones is proven once,
before any text is read: every entry that ends a word is encoded alone, and those that
give exactly their own token form the whole-word table. A text is then split at white
space, equal chunks are counted together, words in the table count one, and only the
rest goes through the tokenizer's merges, once per distinct word and worker.

Distinct chunks are told apart by a 64-bit hash within a slice of about two megabytes.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardbook.llm import spans

CACHE_ENTRIES = 1_000_000
# Printable Latin-1: unchanged by normalisation apart from case, and split alike by every regex engine.
PLAIN = re.compile("[!-~¡-¬®-ÿ]+")


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes
    stand for themselves, the others for the letters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(spare)) for b in range(256))


def whole_words(path: str) -> frozenset[str]:
    """Vocabulary words, in byte letters and without their end mark, that encode alone as one token."""
    tokenizer = Tokenizer.from_file(path)
    end = tokenizer.model.end_of_word_suffix or ""
    back = {c: b for b, c in enumerate(byte_letters())}
    texts = {}
    for token in tokenizer.get_vocab(with_added_tokens=False):
        word = token[:len(token) - len(end)] if end and token.endswith(end) else ""
        try:
            texts[word] = bytes(back[c] for c in word).decode()
        except (KeyError, UnicodeDecodeError):
            continue
    texts.pop("", None)
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return frozenset(w for w, e in zip(texts, encoded) if e.tokens == [w + end])


class ChunkCounter:
    """Tokens of a chunk without white space; remembers chunks and merged words."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.tokenizer, self.whole = Tokenizer.from_file(path), whole
        with open(path, encoding="utf-8") as f:
            split = json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        import regex
        self.words, self.letters = regex.compile(split), byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunks: dict[bytes, int] = {}
        self.merged: dict[str, int] = {}

    def _count(self, chunk: str) -> int:
        if any(s in chunk for s in self.special):
            return len(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        if PLAIN.fullmatch(chunk):
            words = self.words.findall(chunk.lower())
            if not chunk.isascii():
                words = [w.encode().decode("latin-1").translate(self.letters) for w in words]
        else:
            normal = self.tokenizer.normalizer.normalize_str(chunk)
            words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        total = 0
        for w in words:
            if w in self.whole:
                total += 1
            else:
                if (n := self.merged.get(w)) is None:
                    n = self.merged[w] = len(self.tokenizer.model.tokenize(w))
                total += n
        return total

    def __call__(self, chunks: list[bytes]) -> np.ndarray:
        if len(self.chunks) + len(self.merged) > CACHE_ENTRIES:
            self.chunks, self.merged = {}, {}
        out = np.empty(len(chunks), np.int64)
        for i, c in enumerate(chunks):
            if (n := self.chunks.get(c)) is None:
                n = self._count(c.decode())
                if len(c) < 64:
                    self.chunks[c] = n
            out[i] = n
        return out


@lru_cache(maxsize=1)
def _counter(path: str, whole: frozenset[str]) -> ChunkCounter:
    return ChunkCounter(path, whole)


def token_count(text, path: str) -> F.Column:
    """Tokens of each text, as the tokenizer file at ``path`` gives them without begin or end tokens.

    The file's vocabulary must mark word ends and drop white space. Whole texts are counted,
    without truncation; the names of special tokens inside a text count as one token, as the
    tokenizer's default has it. A null or empty text has none. ``path`` must be readable on
    every node.
    """
    whole = whole_words(path)

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        counter, out = _counter(path, whole), np.zeros(len(column), np.int64)
        for first, data, at in spans.slices(column):
            start, end, row = spans.words(data, at)
            if not len(start):
                continue
            _, one, which = np.unique(spans.hashes(data, start, end), return_index=True, return_inverse=True)
            raw = data.tobytes()
            tokens = counter([raw[a:b] for a, b in zip(start[one].tolist(), end[one].tolist())])[which]
            out[first:first + len(at) - 1] += np.bincount(row, tokens, len(at) - 1).astype(np.int64)
        return pa.array(out)

    return count(text)
