"""Suffix arrays by induced sorting, in array passes over buckets of the first symbol, and common prefixes of neighbours."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is."""
    step = np.zeros(len(text), np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int64) - text[:-1])
    step[-1] = 1
    decides = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decides[::-1])[::-1]] > 0


def _hand_out(items: np.ndarray, symbols: np.ndarray, waiting: list) -> None:
    """Append items to the list of their symbol, in order."""
    order = np.argsort(symbols, kind="stable")
    items, symbols = items[order], symbols[order]
    cuts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1])) if len(items) else []
    for a, b in zip(cuts, [*cuts[1:], len(items)]):
        waiting[symbols[a]].append(items[a:b])


def _bucket(waiting: list, text: np.ndarray, small: np.ndarray, symbol: int, want: bool) -> np.ndarray:
    """All suffixes of one type in a bucket: those induced so far, and in turn those they induce in it."""
    rounds = list(waiting[symbol])
    now = np.concatenate(rounds) if rounds else np.zeros(0, np.int64)
    while len(now):
        before = now[now > 0] - 1
        now = before[(text[before] == symbol) & (small[before] == want)]
        if len(now):
            rounds.append(now)
    return np.concatenate(rounds) if rounds else np.zeros(0, np.int64)


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """Order of all suffixes from the order of the leftmost-smaller ones (``seeds``)."""
    by_symbol: list = [[] for _ in range(symbols)]
    _hand_out(seeds, text[seeds], by_symbol)
    seeded = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in by_symbol]
    waiting: list = [[] for _ in range(symbols)]
    large = []
    for c in range(symbols):
        large.append(_bucket(waiting, text, small, c, False))
        before = np.concatenate([large[c], seeded[c]])
        before = before[before > 0] - 1
        before = before[~small[before] & (text[before] > c)]
        _hand_out(before, text[before], waiting)
    waiting, out = [[] for _ in range(symbols)], [None] * symbols
    waiting[text[-1]].append(np.array([len(text) - 1]))
    for c in range(symbols - 1, -1, -1):
        found = _bucket(waiting, text, small, c, True)
        before = np.concatenate([found, large[c][::-1]])
        before = before[before > 0] - 1
        before = before[small[before] & (text[before] < c)]
        _hand_out(before, text[before], waiting)
        out[c] = np.concatenate([large[c], found[::-1]])
    return np.concatenate(out)


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Start positions of all suffixes in order. ``text`` ends in its only 0 and holds values below ``symbols``.

    Leftmost-smaller suffixes are sorted first: one induction sorts the substrings between
    them, which get names in that order; repeated names are told apart by the names that
    follow, over twice the distance each time. A second induction places all others.
    """
    small = _smaller_than_next(text)
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = _induce(text, small, left, symbols)
    is_left = np.zeros(len(text), bool)
    is_left[left] = True
    order = order[is_left[order]]
    # Equal substrings: compare each with the one before it, symbol by symbol, up to the next leftmost-smaller start.
    place = np.searchsorted(left, order)
    ends = np.append(left[1:], len(text) - 1)[place] + 1
    size = ends - order
    differs = np.ones(len(order), bool)
    differs[1:] = size[1:] != size[:-1]
    open_, k = np.flatnonzero(~differs), 0
    while len(open_):
        open_ = open_[size[open_] > k]
        unlike = text[order[open_] + k] != text[order[open_ - 1] + k]
        differs[open_[unlike]] = True
        open_, k = open_[~unlike], k + 1
    name = np.empty(len(left), np.int64)
    name[place] = np.cumsum(differs) - 1
    reach, many = 1, len(left)
    while many and name.max() + 1 < many:
        after = np.zeros(many, np.int64)
        after[:-reach] = name[reach:] + 1
        both = name * (many + 1) + after
        name = np.unique(both, return_inverse=True)[1]
        reach *= 2
        if reach >= many:
            break
    return _induce(text, small, left[np.argsort(name, kind="stable")], symbols)


def common_prefixes(text: np.ndarray, order: np.ndarray, ends: int = 1) -> np.ndarray:
    """For each start, in text order, how many symbols its suffix shares with the next smaller one.

    Symbols below ``ends`` close a text and match nothing. Where both suffixes follow the same
    symbol, those one place earlier are neighbours too and share one symbol more, so only the
    other pairs are compared.
    """
    start = np.arange(len(text))
    smaller = np.full(len(text), -1)
    smaller[order[1:]] = order[:-1]
    compared = np.ones(len(text), bool)
    compared[1:] = (smaller[1:] < 1) | (text[:-1] != text[smaller[1:] - 1]) | (text[:-1] < ends)
    shared, k = np.zeros(len(text), np.int64), 0
    open_ = np.flatnonzero(compared & (smaller >= 0))
    while len(open_):
        symbol = text[open_ + k]
        open_ = open_[(symbol == text[smaller[open_] + k]) & (symbol >= ends)]
        k += 1
        shared[open_] = k
    last = np.maximum.accumulate(np.where(compared, start, 0))
    return shared[last] - (start - last)
