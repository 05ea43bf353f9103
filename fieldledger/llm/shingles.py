"""Hashed word shingles of Arrow text batches, computed with array operations.

A word is a run of ASCII letters, digits or non-ASCII characters, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldledger.llm.common import byte_view, mix64

STRETCH = 1 << 20
_BASE = 0x9E3779B97F4A7C15
# One odd multiplier for each place in a shingle.
_POSITION = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, STRETCH + (STRETCH >> 3))
            inverse = pow(_BASE, -1, 1 << 64)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE, np.uint64)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse, np.uint64)], dtype=np.uint64)
        return self.up, self.down


_powers = _Powers()


def _word_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word; ``borders`` are offsets no word crosses."""
    inside = _WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = borders[borders < len(data)]
    begins[cut] = inside[cut]
    starts = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cut = borders[borders > 0] - 1
    ends[cut] = inside[cut]
    stops = np.flatnonzero(ends) + 1
    up, down = _powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mix64((total[stops] - total[starts]) * down[starts]), starts


def words(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For each text with a word, in order: its row and the hashes of its words."""
    data, at = byte_view(pc.utf8_lower(pc.fill_null(column, "")))
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + STRETCH, "right")) - 1)
        if at[last] - at[first] <= STRETCH:
            borders = at[first:last + 1] - at[first]
            hashes, starts = _word_hashes(data[at[first]:at[last]], borders)
            cuts = np.searchsorted(starts, borders)
            for row in range(first, last):
                own = hashes[cuts[row - first]:cuts[row - first + 1]]
                if len(own):
                    yield row, own
        else:
            own = np.concatenate(list(_long_text(data[at[first]:at[last]])))
            if len(own):
                yield first, own
        first = last


def _long_text(data: np.ndarray) -> Iterator[np.ndarray]:
    """Word hashes of one long text, stretch by stretch, cut between words."""
    at = 0
    while at < len(data):
        stop = min(len(data), at + STRETCH)
        while stop < len(data) and _WORD[data[stop]]:
            stop += 1
        yield _word_hashes(data[at:stop], np.array([0, stop - at]))[0]
        at = stop


def shingles(own: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text and how often each occurs.

    A text of fewer than ``width`` words is one shingle.
    """
    width = min(width, len(own))
    n = len(own) - width + 1
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += own[i:i + n] * _POSITION[i]
    return np.unique(mix64(total), return_counts=True)
