"""Words and word runs of whole Arrow text columns as 64-bit hashes, without a loop over words.

The bytes of a slice of texts are hashed together: a running polynomial sum gives the
hash of any word from two lookups. Words, shingles and word offsets come back as numpy
arrays, so the operators that compare texts never build Python strings.

Two different words share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

# Bytes of text hashed at once; a single longer text is hashed alone.
SLICE_BYTES = 1 << 18


def byte_class(separators: str) -> np.ndarray:
    """True for every byte value that belongs to a word; all bytes of non-ASCII characters do."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in separators]] = False
    return table


# Words between ASCII white space, and words of ASCII letters, digits and non-ASCII characters.
SPACED_WORDS = byte_class(" \t\n\x0b\x0c\r")
ALPHANUMERIC_WORDS = byte_class("".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])).translate({c: None for c in range(0x41, 0x5B)}))


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """A fixed random number for each byte value; A-Z share those of a-z."""
    codes = np.random.default_rng(5).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes, or of one longer row."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


class Words:
    """The words of some texts: byte positions of their starts and ends, and the n + 1 offsets of each row's words."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray):
        inside = in_word[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:] = inside[:-1]
        after[:-1] = inside[1:]
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.bounds = np.searchsorted(self.starts, bounds)
        self._size = max(SLICE_BYTES, 1 << max(len(data) - 1, 0).bit_length())
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_codes()[data] * _powers(_BASE, self._size)[: len(data)], out=self._sums[1:])

    def hashes(self, most: int | None = None) -> np.ndarray:
        """A hash of each word with A-Z lower-cased, or of its first ``most`` bytes."""
        ends = self.ends if most is None else np.minimum(self.ends, self.starts + most)
        return mix((self._sums[ends] - self._sums[self.starts]) * _powers(_BASE_INVERSE, self._size)[self.starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased), and the n + 1 offsets of each row's words."""
    words = Words(data, bounds, in_word)
    return words.hashes(), words.bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words of each row, and the n + 1 offsets of each row's runs.

    A row of fewer words, but not none, has one run of all its words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= length, counts - length + 1, (counts > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    # A run starts at each of the first ``runs`` words of its row.
    starts = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    sizes = np.repeat(np.minimum(counts, length), runs)
    hashes = sizes.astype(np.uint64)
    for k in range(length):
        more = sizes > k
        if more.all():
            hashes = hashes * _STEP + words[starts + k]
        else:
            hashes[more] = hashes[more] * _STEP + words[starts[more] + k]
    return mix(hashes), out_bounds
