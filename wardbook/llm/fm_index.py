"""An FM-index over a sequence of symbols: counts and locates short sequences in it.

The symbol before each suffix, in suffix order, is held in a wavelet matrix of packed bits.
A phrase is searched from its last symbol to its first, each step being two rank lookups,
for any number of phrases at once. Only every sixteenth position of the text is stored; the
others are found by walking back to one of those.
"""

from __future__ import annotations

import numpy as np

STEP = 16


class Bits:
    """Packed bits with their running counts."""

    def __init__(self, bits: np.ndarray):
        room = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed = np.packbits(bits, bitorder="little")
        room[:len(packed)] = packed
        self.words = room.view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))[:-1]

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; ``text`` ends in its only smallest symbol.

    Suffixes are told apart by twice as many symbols each time; only those still tied are sorted again.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    rank, at, tied, key, reach = np.empty(n, np.int64), np.arange(n), order, text[order], 1
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[tied] = at[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        again = ~(new & np.append(new[1:], True))
        tied, at = tied[again], at[again]
        if not len(tied):
            return order
        key = rank[tied] * n + rank[tied + reach]
        within = np.argsort(key, kind="stable")
        tied, key = tied[within], key[within]
        order[at] = tied
        reach *= 2


class FMIndex:
    """Index of ``text``, whose symbols are below ``symbols`` and which ends in its only 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text)
        self.size, self.levels, last = len(text), [], text[order - 1]
        for bit in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), int((~ones).sum())))
            last = np.concatenate([last[~ones], last[ones]])
        first = np.append(0, np.cumsum(np.bincount(text, minlength=symbols)))[:symbols]
        self.shift = first - self._down(np.arange(symbols), np.zeros(symbols, np.int64))
        self.stored, self.places = Bits(order % STEP == 0), order[order % STEP == 0]

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            before = ones.rank(at)
            at = np.where(symbol >> bit & 1, zeros + before, at - before)
        return at

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first, last + 1): the rows of suffixes that begin with each phrase that occurs.
        ``phrases`` has one phrase a row, all of one length."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for symbol in phrases.T[::-1]:
            here = symbol[which]
            low, high = self._down(here, low) + self.shift[here], self._down(here, high) + self.shift[here]
            held = low < high
            which, low, high = which[held], low[held], high[held]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows start."""
        out, which, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(which):
            known = self.stored[rows]
            out[which[known]] = self.places[self.stored.rank(rows[known])] + steps
            which, at = which[~known], rows[~known]
            symbol = np.zeros(len(at), np.int64)
            for bit, ones, zeros in self.levels:
                here, before = ones[at], ones.rank(at)
                at = np.where(here, zeros + before, at - before)
                symbol |= here.astype(np.int64) << bit
            rows, steps = at + self.shift[symbol], steps + 1
        return out
