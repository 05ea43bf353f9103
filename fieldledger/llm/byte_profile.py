"""Word and character counts of texts from one pass over their UTF-8 bytes.

A table gives each byte its classes. The machine that reads them has two states, inside
and outside a word; a change of state opens or closes a word. Each closed word goes as a
span of bytes into a hash table, where a span only counts as known if all its bytes
agree with the span stored. Both steps run on arrays, for many texts at once.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from fieldledger.llm.common import byte_view, mix64, slices

STRETCH = 1 << 20
LONG_WORD = 256

SPACE, CAPITAL, SYMBOL, INNER = 1, 2, 4, 8
#: The classes of each byte: white space, A to Z, one of #$%&*|, and inner bytes of a code point.
CLASSES = np.zeros(256, np.uint8)
CLASSES[[0x20, *range(0x09, 0x0E)]] = SPACE
CLASSES[65:91] = CAPITAL
CLASSES[list(b"#$%&*|")] = SYMBOL
CLASSES[0x80:0xC0] = INNER

#: For a span's last eight bytes or fewer: which bits belong to it.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class SpanTable:
    """The different byte spans of each text, by open addressing."""

    def __init__(self, data: np.ndarray) -> None:
        self._bytes = np.concatenate([data, np.zeros(8, np.uint8)])
        # The eight bytes from every place on, as one number.
        self._eight = np.ndarray(len(data) + 1, "<u8", self._bytes, strides=(1,))
        self._resize(1024)

    def _resize(self, room: int) -> None:
        self._start = np.full(room, -1, np.int64)
        self._size, self._text = np.zeros(room, np.int64), np.zeros(room, np.int64)
        self._used = 0

    def _hashes(self, start: np.ndarray, size: np.ndarray, text: np.ndarray) -> np.ndarray:
        out = mix64(size.astype(np.uint64) + (text.astype(np.uint64) << np.uint64(32)))
        left, k = np.arange(len(start)), 0
        while len(left) and k < LONG_WORD:
            rest = size[left] - k
            out[left] = mix64(out[left] ^ self._eight[start[left] + k] & _MASKS[np.minimum(rest, 8)])
            left, k = left[rest > 8], k + 8
        for i in left:
            out[i] ^= np.uint64(zlib.crc32(self._bytes[start[i] + k:start[i] + size[i]]))
        return out

    def _equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether spans at ``a`` and ``b`` of the same size hold the same bytes."""
        out = np.ones(len(a), bool)
        left, k = np.flatnonzero(a != b), 0
        while len(left) and k < LONG_WORD:
            rest = size[left] - k
            same = (self._eight[a[left] + k] ^ self._eight[b[left] + k]) & _MASKS[np.minimum(rest, 8)] == 0
            out[left[~same]] = False
            left, k = left[same & (rest > 8)], k + 8
        for i in left:
            out[i] = self._bytes[a[i] + k:a[i] + size[i]].tobytes() == self._bytes[b[i] + k:b[i] + size[i]].tobytes()
        return out

    def insert(self, start: np.ndarray, size: np.ndarray, text: np.ndarray) -> None:
        if 2 * (self._used + len(start)) > len(self._start):
            held = self._start >= 0
            old = self._start[held], self._size[held], self._text[held]
            self._resize(1 << int(4 * (self._used + len(start))).bit_length())
            self.insert(*old)
        mask = len(self._start) - 1
        slot = (self._hashes(start, size, text) & np.uint64(mask)).astype(np.int64)
        left = np.arange(len(start))
        while len(left):
            at = slot[left]
            new = left[self._start[at] < 0]
            free = slot[new]
            # Of several spans that claim one slot the last keeps it; the others are compared with it.
            self._start[free], self._size[free], self._text[free] = start[new], size[new], text[new]
            same = (self._size[at] == size[left]) & (self._text[at] == text[left])
            same[same] = self._equal(self._start[at[same]], start[left[same]], size[left[same]])
            left = left[~same]
            slot[left] = (slot[left] + 1) & mask
        self._used = int((self._start >= 0).sum())

    def counts(self, texts: int) -> np.ndarray:
        """How many different spans each text has."""
        return np.bincount(self._text[self._start >= 0], minlength=texts)


def _profile(data: np.ndarray, borders: np.ndarray, out: np.ndarray) -> None:
    """Add to ``out`` (a row per count) the counts of texts that lie between ``borders``."""
    texts = len(borders) - 1
    table = SpanTable(data)

    def owner(places: np.ndarray) -> np.ndarray:
        return np.searchsorted(borders, places, "right") - 1

    inside, opened = False, np.zeros(0, np.int64)
    for at in range(0, len(data), STRETCH):
        seen = CLASSES[data[at:at + STRETCH]]
        now = (seen & SPACE) == 0
        before = np.concatenate([[inside], now[:-1]])
        fresh = np.zeros(len(now), bool)  # a new text begins here
        own = borders[(borders >= at) & (borders < at + len(now))] - at
        fresh[own] = True
        opens = np.concatenate([opened, np.flatnonzero(now & (~before | fresh)) + at])
        closes = np.flatnonzero(before & (~now | fresh)) + at
        inside = bool(now[-1])
        if at + len(now) == len(data) and inside:
            closes = np.append(closes, len(data))
        start, opened = opens[:len(closes)], opens[len(closes):]
        text = owner(start)
        table.insert(start, closes - start, text)
        out[0] += np.bincount(text, minlength=texts)
        for k, kind in enumerate((CAPITAL, SYMBOL, INNER), 2):
            out[k] += np.bincount(owner(np.flatnonzero(seen & kind) + at), minlength=texts)
    out[1] += table.counts(texts)


def profiles(column: pa.Array) -> dict[str, np.ndarray]:
    """For each text: words, distinct_words, capitals, symbols and code_points.

    Words are runs of anything but ASCII white space and differ by case. A null is an empty text.
    """
    data, at = byte_view(column)
    out = np.zeros((5, len(column)), np.int64)
    for first, last in slices(np.diff(at), STRETCH):
        if at[last] > at[first]:
            _profile(data[at[first]:at[last]], at[first:last + 1] - at[first], out[:, first:last])
    names = ("words", "distinct_words", "capitals", "symbols")
    return dict(zip(names, out, strict=False)) | {"code_points": np.diff(at) - out[4]}
