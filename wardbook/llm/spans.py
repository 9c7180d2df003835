"""Array views of Arrow text columns: where words lie and a 64-bit hash of any byte span.

Texts are handled as one run of UTF-8 bytes per slice, so splitting and hashing cost
a few array passes instead of a Python object per word. Slices hold whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts of about ``limit`` bytes; a longer text comes alone."""
    data, at = text_bytes(column)
    first, rows = 0, len(at) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def runs(kinds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text index) of every maximal run of bytes of one kind within a text; kind 0 separates."""
    change = np.ones(len(kinds) + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[at] = True
    edges = np.flatnonzero(change)
    held = np.flatnonzero(kinds[edges[:-1]]) if len(kinds) else np.zeros(0, np.int64)
    starts = edges[held]
    return starts, edges[held + 1], np.searchsorted(at, starts, "right") - 1


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text index) of every maximal run of bytes other than ASCII white space."""
    return runs(~SPACE[data], at)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the step and of its inverse, modulo 2**64."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 2**64)):
        p = np.full(1 << bits, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which ``span_hash`` reads the hash of any span."""
    up, _ = _powers(max(21, int(len(data)).bit_length()))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:len(data)], out=out[1:])
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    _, down = _powers(max(21, int(len(running) - 1).bit_length()))
    return mix((running[end] - running[start]) * down[start] + (end - start).astype(np.uint64))


def portions(start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, last + 1) of spans that cover about ``SLICE_BYTES`` together; spans are in ascending order."""
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SLICE_BYTES, "right")))
        yield i, j
        i = j


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``span_hash`` of spans in ascending order, worked on in portions however long the text."""
    out = np.empty(len(start), np.uint64)
    for i, j in portions(start, end):
        out[i:j] = span_hash(sums(data[start[i]:end[j - 1]]), start[i:j] - start[i], end[i:j] - start[i])
    return out
