"""Sort the suffixes of many short texts by induction, with arrays and queues on disk.

A suffix that starts at a local minimum of the text (its byte is smaller than the one
before, and the text rises after it) is a seed. Seeds are sorted first: the stretches
between them get names in order, names of stretches give names of pairs of stretches,
and so on until all seeds differ or the names span the depth of interest. All other
suffixes follow by induction: taking suffixes in order, the one that starts a byte
earlier goes to the queue of its own first byte, and queues keep their order. One pass
upwards sorts the suffixes on falling text, one pass downwards those on rising text.

The common prefix of neighbours is carried along: two suffixes that enter a queue one
after the other share one byte more than the suffixes they came from, which is the least
of all that lay between these.

Text, names and queues lie in unnamed temporary files mapped into memory, and are read
and written in runs; what a task holds itself is one batch, or the seeds.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

BATCH = 1 << 18


def on_disk(size: int, dtype) -> np.ndarray:
    """An array in an unnamed temporary file, which goes when the array does."""
    if not size:
        return np.zeros(0, dtype)
    return np.memmap(tempfile.TemporaryFile(), dtype, "w+", shape=(size,))


class Queues:
    """A priority queue on disk: suffixes leave by first byte, then in order of arrival.

    Each byte has its own run of the file. What has left stays readable.
    """

    def __init__(self, sizes: np.ndarray):
        self.first = np.cumsum(sizes) - sizes
        self.head, self.tail = self.first.copy(), self.first.copy()
        self.position, self.common = on_disk(int(sizes.sum()), np.int64), on_disk(int(sizes.sum()), np.uint8)
        #: Least common prefix since the last arrival in each queue; -1 before the first.
        self.least = np.full(256, -1)

    def push(self, source: np.ndarray, common: np.ndarray, byte: np.ndarray, depth: int) -> None:
        """Let the suffixes one byte before ``source`` in, where ``byte`` (their first) is not 0.

        ``source`` continues the order of all sources so far; ``common`` is what each shares
        with the one before.
        """
        present = np.flatnonzero(np.bincount(byte, minlength=256)[1:]) + 1
        order = np.argsort(byte, kind="stable")
        cuts = np.searchsorted(byte[order], np.append(present, 256))
        least = self.least
        before = least.copy()
        least[least >= 0] = np.minimum(least[least >= 0], common.min())
        for b, low, high in zip(present.tolist(), cuts[:-1], cuts[1:]):
            own = order[low:high]
            ends = np.append(0, own + 1)
            shared = np.minimum.reduceat(common, ends[ends < len(common)]).astype(np.int64)
            least[b] = shared[-1] if len(shared) > len(own) else depth
            shared = shared[: len(own)] + 1
            shared[0] = min(shared[0], before[b] + 1)
            at = slice(self.tail[b], self.tail[b] + len(own))
            self.position[at], self.common[at] = source[own] - 1, np.minimum(shared, depth)
            self.tail[b] = at.stop

    def pop(self, byte: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to a batch of the suffixes that wait under a byte."""
        at = slice(self.head[byte], min(self.tail[byte], self.head[byte] + BATCH))
        self.head[byte] = at.stop
        return np.array(self.position[at]), np.array(self.common[at])


def _common(text: np.ndarray, left: np.ndarray, right: np.ndarray, room: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that two suffixes of each pair share, up to ``depth`` and the ``room`` before a text ends."""
    words = np.lib.stride_tricks.sliding_window_view(text, 8)
    shared = np.zeros(len(left), np.int64)
    going = np.arange(len(left))
    for step in range(0, depth, 8):
        differing = (words[left[going] + step].view("<u8") ^ words[right[going] + step].view("<u8")).ravel()
        low = differing & (~differing + np.uint64(1))
        shared[going] += np.where(differing == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        going = going[differing == 0]
    return np.minimum(np.minimum(shared, room), depth)


def _seed_order(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """The seeds' order by the first ``depth`` bytes at least; equal ones stay in the order given.

    Stretches reach up to and including the next seed. Marking which bytes stand on rising
    text makes sure that none is the beginning of another.
    """
    ends = np.append(seeds[1:], seeds[-1:])
    closing = text[seeds] == 0
    name = np.zeros(len(seeds), np.uint64)
    length = np.where(closing, 0, ends - seeds + 1)
    for start in range(7 * ((int(length.max()) - 1) // 7), -1, -7):
        own = np.flatnonzero(length > start)
        key = np.zeros(len(own), np.uint64)
        for i in range(start, start + 7):
            at = np.minimum(seeds[own] + i, len(rising) - 1)
            key = (key << np.uint64(9)) | np.where(i < length[own], text[at].astype(np.uint64) * np.uint64(2) + rising[at], 0).astype(np.uint64)
        key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        if name[own].any():
            key = np.unique(key << np.uint64(32) | name[own], return_inverse=True)[1].astype(np.uint64)
        name[own] = key + np.uint64(1)
    text_number = np.cumsum(closing) - closing
    span = 1
    while 2 * span < depth + 2:
        after = np.zeros_like(name)
        same = text_number[span:] == text_number[:-span]
        after[: len(name) - span][same] = name[span:][same]
        distinct, name = np.unique(name << np.uint64(32) | after, return_inverse=True)
        name = name.astype(np.uint64) + np.uint64(1)
        span *= 2
        if len(distinct) == len(name):
            break
    return np.argsort(np.where(closing, 0, name), kind="stable")


def sorted_suffixes(texts: np.ndarray, ends: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of the texts in order of their first ``depth`` bytes, in runs.

    ``texts`` holds the texts' bytes one after the other (UTF-8, so never 0xFF); each is
    followed by one byte of any value, at ``ends``. A run is the suffixes' starts, and how
    many bytes each shares with the one before it, up to ``depth``.
    """
    if not len(ends):
        return
    size = len(texts)
    text = on_disk(size + depth + 8, np.uint8)
    text[:size] = texts + np.uint8(1)
    text[ends] = 0
    slope = np.sign(text[1: size + 1].astype(np.int16) - text[:size])
    slope[-1] = 1
    turning = np.where(slope != 0, np.arange(size), size)
    rising = slope[np.minimum.accumulate(turning[::-1])[::-1]] > 0
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    seeds = seeds[_seed_order(text, rising, seeds, depth)]
    room = lambda at: ends[np.searchsorted(ends, at)] - at
    seed_common = np.append(0, _common(text, seeds[:-1], seeds[1:], np.minimum(room(seeds[:-1]), room(seeds[1:])), depth))
    seed_first = np.searchsorted(text[seeds], np.arange(257))

    def seam(left: int, right: int) -> int:
        pair = np.array([left]), np.array([right])
        return int(_common(text, *pair, np.minimum(room(pair[0]), room(pair[1])), depth)[0])

    falling = Queues(np.bincount(text[:size][~rising], minlength=256))
    for byte in range(256):
        last = None
        while len((batch := falling.pop(byte))[0]):
            position, common = batch
            before = np.where(position > 0, text[position - 1], 0)
            falling.push(position, common, np.where(before >= byte, before, 0), depth)
            last = position[-1]
        for at in range(seed_first[byte], seed_first[byte + 1], BATCH):
            own = slice(at, min(at + BATCH, seed_first[byte + 1]))
            common = seed_common[own].copy()
            if last is not None:
                common[0] = seam(last, seeds[at])
                last = None
            falling.push(seeds[own], common, text[seeds[own] - 1], depth)

    upper = Queues(np.bincount(text[:size][rising], minlength=256))
    for byte in range(255, 0, -1):
        last = None
        while len((batch := upper.pop(byte))[0]):
            position, common = batch
            before = np.where(position > 0, text[position - 1], 0)
            upper.push(position, common, np.where(before <= byte, before, 0), depth)
            last = position[-1]
        shared = 0 if last is None or falling.tail[byte] == falling.first[byte] else seam(falling.position[falling.tail[byte] - 1], last)
        for stop in range(falling.tail[byte], falling.first[byte], -BATCH):
            own = slice(max(falling.first[byte], stop - BATCH), stop)
            position = falling.position[own][::-1]
            common = np.append(shared, falling.common[own][:0:-1])
            shared = falling.common[own.start]
            before = np.where(position > 0, text[position - 1], 0)
            upper.push(position, common, np.where(before < byte, before, 0), depth)

    for byte in range(1, 256):
        low, high = falling.first[byte], falling.tail[byte]
        if high > low:
            yield np.array(falling.position[low:high]), np.array(falling.common[low:high])
        first, stop = upper.first[byte], upper.tail[byte]
        if stop > first:
            position = np.array(upper.position[first:stop][::-1])
            common = np.append(0, upper.common[first + 1: stop][::-1])
            if high > low:
                common[0] = seam(falling.position[high - 1], position[0])
            yield position, common
