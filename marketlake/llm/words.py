"""Vectorised word splitting and hashing over Arrow text buffers.

Texts are handled as slices of a megabyte of UTF-8 bytes, so that memory stays bounded
whatever the batch; a text longer than a slice forms a slice of its own.  Words are maximal runs
of bytes other than space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
#: Lower case, with ASCII punctuation and control characters read as space.
_PLAIN = np.where((np.arange(256) < 128) & ~np.isin(_FOLD, list(b"abcdefghijklmnopqrstuvwxyz0123456789")), 32, _FOLD).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n, grown on demand and kept per worker."""
    table = _powers[base]
    if len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@dataclass
class Slice:
    """Consecutive texts of a column: their bytes, the bounds of each text, and the first row's index."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES, fold: bool = False,
                plain: bool = False) -> Iterator[Slice]:
    """Cut a text column into slices of at most ``limit`` bytes or one text; NULL is empty.

    ``fold`` lower-cases A-Z; ``plain`` also reads ASCII punctuation as space.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        part = data[bounds[row]:bounds[stop]]
        yield Slice(row, _PLAIN[part] if plain else _FOLD[part] if fold else part, bounds[row:stop + 1] - bounds[row])
        row = stop


def word_spans(texts: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in the slice's bytes, and the index of each text's first word
    (one entry more than there are texts)."""
    inside = ~_SPACE[texts.data]
    starts, stops = inside.copy(), inside.copy()
    if len(inside):
        starts[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cuts = texts.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        starts[cuts] = inside[cuts]
        stops[cuts - 1] = inside[cuts - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(stops) + 1, np.searchsorted(begin, texts.bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words that stay within one text, and the word index each begins at.

    ``first`` is the third result of ``word_spans``.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = len(hashes) - n + 1
    out = np.zeros(total, np.uint64)
    for k in range(n):
        out = (out + hashes[k:k + total]) * np.uint64(_BASE)
    inside = np.zeros(len(hashes) + 1, np.int64)
    cuts = first[1:-1]
    np.add.at(inside, np.maximum(cuts - n + 1, 0), 1)
    np.add.at(inside, cuts, -1)
    at = np.flatnonzero(np.cumsum(inside)[:total] == 0)
    return mixed(out[at]), at
