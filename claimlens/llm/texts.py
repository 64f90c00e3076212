"""Words and hashes of many texts at once, as arrays over their UTF-8 bytes.

Functions for user-defined column functions that work on Arrow columns. A column
is cut into blocks of whole texts, so memory follows the block size (or the
longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Bytes of words between whitespace: all but space and \t \n \v \f \r.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words of letters and digits; all of non-ASCII characters count as letters.
LETTERS = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    LETTERS[_low:_high] = True

#: Lower-cases A to Z and nothing else.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15  # any odd number with well-spread bits
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


@dataclass
class Block:
    """Consecutive texts of a column: row ``first + i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    _words: dict = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def words(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and each row's first word (with the number of words at the end)."""
        if id(letters) not in self._words:
            self._words[id(letters)] = self._find_words(letters)
        return self._words[id(letters)]

    def _find_words(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = letters[self.data]
        edge = np.zeros(len(inside) + 1, bool)  # where a text ends, a word ends
        edge[self.bounds] = True
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.bounds)

    @cached_property
    def _sums(self) -> np.ndarray:
        size = 1 << max(20, int(len(self.data)).bit_length())
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * _powers(size)[0][: len(self.data)], out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes; equal bytes give equal hashes in any block."""
        size = 1 << max(20, int(len(self.data)).bit_length())
        h = (self._sums[ends] - self._sums[starts]) * _powers(size)[1][starts]
        return mixed(h + (ends - starts).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def blocks(texts: pa.Array, *, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in blocks of about ``size`` bytes; null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        part = data[offsets[first]: offsets[last]]
        yield Block(first, LOWER[part] if lower else part, offsets[first: last + 1] - offsets[first])
        first = last


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``counts`` values each, in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
