"""Counts stored under 64-bit hashes, in five to six bytes an entry.

Entries are dealt to parts by their hashes' first bits and sorted by hash. The bits after
those say which bucket of the part an entry lies in, so that only 32 more are stored: a
search for something that is not there finds a wrong entry about once in a hundred
million times, however many entries there are. Most entries share a few combinations of
counts; a byte points to one of the part's 255 commonest, and the others are stored in full.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from claimlens.llm.arrays import mapped_array, write_array
from claimlens.llm.texts import mixed

#: Entries in a bucket, on average at most.
BUCKET = 16
COMMON = 255
_HEADER = 5


def row_hashes(columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of numbers, given as columns."""
    columns = columns.astype(np.uint64, copy=False)
    out = mixed(columns[0])
    for values in columns[1:]:
        out = mixed(out * np.uint64(3) + mixed(values))
    return out


def _places(keys: np.ndarray, part_bits: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash, and the 32 bits that follow."""
    inside = keys << np.uint64(part_bits)
    return (inside >> np.uint64(64 - bits)).astype(np.int64), ((inside << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def write_counts(folder: str, name: str, keys: np.ndarray, counts: np.ndarray, part_bits: int) -> None:
    """Store the counts (one row for each kind of count) of sorted distinct hashes of one part."""
    if not len(keys):
        return write_array(folder, name, np.zeros(0, np.uint8))
    bits = min(max(1, (len(keys) // BUCKET).bit_length()), 32 - part_bits)
    bucket, tails = _places(keys, part_bits, bits)
    _, first, row, uses = np.unique(row_hashes(counts), return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(-uses, kind="stable")[:COMMON]
    code = np.full(len(uses), COMMON, np.uint8)
    code[common] = np.arange(len(common))
    codes = code[row]
    others = np.flatnonzero(codes == COMMON)
    dtype = np.uint32 if counts.max() < 1 << 32 else np.uint64
    sections = [np.array([len(keys), bits, len(common), len(others), np.dtype(dtype).itemsize], np.uint32),
                np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype(np.uint32), tails, others.astype(np.uint32),
                counts[:, first[common]].astype(dtype), counts[:, others].astype(dtype), codes]
    write_array(folder, name, np.concatenate([np.ascontiguousarray(s).reshape(-1).view(np.uint8) for s in sections]))


@lru_cache(maxsize=None)
def _stored(folder: str, name: str, width: int) -> tuple | None:
    data = mapped_array(folder, name, np.uint8)
    if not len(data):
        return None
    entries, bits, common, others, size = np.frombuffer(data, np.uint32, _HEADER).tolist()
    at, out = 4 * _HEADER, [bits]
    dtype = np.dtype(f"u{size}")
    for length, kind in (((1 << bits) + 1, np.dtype("u4")), (entries, np.dtype("u4")), (others, np.dtype("u4")),
                         (width * common, dtype), (width * others, dtype), (entries, np.dtype("u1"))):
        out.append(np.frombuffer(data, kind, length, at))
        at += length * kind.itemsize
    return (*out[:4], out[4].reshape(width, common), out[5].reshape(width, others), out[6])


def find_counts(folder: str, name: str, keys: np.ndarray, width: int, part_bits: int) -> np.ndarray:
    """The ``width`` counts of each hash (in columns), 0 where the part lacks it."""
    found = np.zeros((width, len(keys)), np.int64)
    stored = _stored(folder, name, width)
    if stored is None:
        return found
    bits, starts, tails, others, common_rows, other_rows, codes = stored
    bucket, wanted = _places(keys, part_bits, bits)
    low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    high = end
    while (low < high).any():  # a binary search in all buckets at once
        middle = (low + high) // 2
        below = (low < high) & (tails[np.minimum(middle, len(tails) - 1)] < wanted)
        low, high = np.where(below, middle + 1, low), np.where(below, high, np.minimum(middle, high))
    hit = np.flatnonzero(low < end)
    hit = hit[tails[low[hit]] == wanted[hit]]
    code = codes[low[hit]]
    usual = code < COMMON
    found[:, hit[usual]] = common_rows[:, code[usual]]
    found[:, hit[~usual]] = other_rows[:, np.searchsorted(others, low[hit[~usual]])]
    return found
