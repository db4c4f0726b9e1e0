"""Vectorised scanning of Arrow text columns: words, word hashes, n-grams.

A word is a run of bytes other than space and the ASCII controls 0x09 to 0x0D.
These bytes never occur inside a multi-byte UTF-8 character, so the UTF-8
buffer of an Arrow column can be scanned as it is, without Python strings.
Texts are scanned in blocks of about a megabyte, which bounds the memory
whatever the batch holds; only a single longer text makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_GRAM_VALUE = _RNG.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole word (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_RADIX, pow(_RADIX, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Block:
    """Some whole texts of a column, scanned together.

    ``first`` is the row of the first text in its column, ``cuts`` the byte
    offsets of the texts, ``starts``/``ends`` the byte spans of all words and
    ``words`` the index of each text's first word (one more entry than texts).
    """

    def __init__(self, data: np.ndarray, cuts: np.ndarray, first: int):
        self.data, self.cuts, self.first = data, cuts, first
        self.n = len(cuts) - 1
        space = _IS_SPACE[data]
        self.space = space
        edge = np.empty(len(data) + 1, bool)
        edge[0] = edge[-1] = True
        edge[1:-1] = space[:-1]
        edge[cuts] = True
        self.starts = np.flatnonzero(edge[:-1] & ~space)
        edge[1:-1] = space[1:]
        edge[cuts] = True
        self.ends = np.flatnonzero(edge[1:] & ~space) + 1
        self.words = np.searchsorted(self.starts, cuts)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Set flags per text, for one flag per byte."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.cuts])

    def count_words(self, flags: np.ndarray) -> np.ndarray:
        """Set flags per text, for one flag per word."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.words])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span."""
        size = 1 << max(20, int(len(self.data)).bit_length())
        up, down = _powers(size)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * up[:len(self.data)], out=self._sums[1:])
        return mixed((self._sums[ends] - self._sums[starts]) * down[starts])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.words))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n words from each word on, and whether all lie in its text."""
        h = self.hashes(self.starts, self.ends)
        total = len(h)
        out = np.zeros(total, np.uint64)
        for k in range(min(n, total)):
            out[:total - k] += h[k:] * _GRAM_VALUE[k]
        last = np.repeat(self.words[1:], np.diff(self.words))
        return mixed(out), np.arange(total) + n <= last


def seen_before_or_after(keys: np.ndarray) -> np.ndarray:
    """Flags the entries whose value occurs more than once."""
    order = np.argsort(keys)
    s = keys[order]
    same = s[1:] == s[:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


def covered(window_flags: np.ndarray, width: int) -> np.ndarray:
    """Flags the words inside any flagged window of ``width`` words."""
    steps = np.zeros(len(window_flags) + width + 1, np.int32)
    steps[:len(window_flags)] += window_flags
    steps[width:width + len(window_flags)] -= window_flags
    return np.cumsum(steps)[:len(window_flags)] > 0


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    cuts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    cuts = cuts.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[cuts[0]:cuts[-1]], cuts - cuts[0]


def blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[Block]:
    data, cuts = buffers(column)
    i, n = 0, len(cuts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(cuts, cuts[i] + BLOCK_BYTES, side="right")) - 1)
        yield Block(data[cuts[i]:cuts[j]], cuts[i:j + 1] - cuts[i], i)
        i = j
