"""Encode texts as byte-level BPE tokens of a given vocabulary, and decode them again.

A text is cut into pieces by the vocabulary's split pattern. In a piece, the adjacent
pair of tokens with the least rank merges first, the leftmost of equals, until no pair
is in the vocabulary. A segment tree over the piece's bytes holds each live pair's
rank: its root names the next merge, and a merge changes three leaves, so a piece of n
bytes takes about n log n steps however long it is.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value,
the usual layout of tokenised training files.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the public rank files want a text cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are cut into pieces at once.
STRETCH = 1 << 20
#: Pieces whose tokens a worker remembers, and their greatest length in characters.
REMEMBERED, REMEMBERED_LENGTH = 3 << 17, 64

_NO_PAIR = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one piece."""
    size = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    following = list(range(1, size + 2))  # where the token after the one at a position starts
    preceding = list(range(-1, size))
    leaves = 1 << (size - 1).bit_length()
    tree = [_NO_PAIR] * (2 * leaves)  # rank and position of the least pair below each node; the root is node 1

    def pair(start: int) -> int:
        """Rank and position of the token at ``start`` merged with the next one."""
        middle = following[start]
        rank = ranks.get(piece[start: following[middle]]) if middle < size else None
        return _NO_PAIR if rank is None else rank << 32 | start

    def update(start: int, value: int) -> None:
        node = leaves + start
        while node and tree[node] != value:
            tree[node] = value
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1

    for start in range(size - 1):
        if (rank := ranks.get(piece[start: start + 2])) is not None:
            tree[leaves + start] = rank << 32 | start
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] != _NO_PAIR:
        start = tree[1] & 0xFFFFFFFF
        gone = following[start]
        following[start] = after = following[gone]
        preceding[after] = start
        update(gone, _NO_PAIR)
        update(start, pair(start))
        if start:
            update(preceding[start], pair(preceding[start]))
    tokens, start = [], 0
    while start < size:
        tokens.append(ranks[piece[start: following[start]]])
        start = following[start]
    return tokens


class _Pieces(dict):
    """The packed tokens of pieces, worked out when first asked for.

    When it is full, what was not asked for since it was last full is forgotten.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece) or np.array(merge_bytes(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


_SPACE_AFTER_WORD = regex.compile(r"(?<=\S)\s")


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Cut a text where no piece can cross: before white space that follows something else."""
    start = 0
    while start < len(text):
        cut = _SPACE_AFTER_WORD.search(text, start + STRETCH) if len(text) > start + STRETCH else None
        end = cut.start() if cut else len(text)
        yield start, end
        start = end


class Vocabulary:
    """A vocabulary that tasks encode and decode with; the driver reads its file once."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        # each worker process keeps its copy, with the pieces it has met, from task to task
        self._pieces = spark.sparkContext.broadcast(_Pieces(read_ranks(path)))
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """The packed token ids of a whole text; no bytes for an empty text or null.

        Texts that look like special tokens are encoded as ordinary text.
        """
        shared, pattern = self._pieces, self._pattern

        @F.arrow_udf("binary")
        def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            split, pieces = regex.compile(pattern).findall, shared.value
            for batch in texts:
                whole = (value.as_py() or "" for value in batch)
                yield pa.array([b"".join(b"".join(map(pieces.__getitem__, split(text, *ends))) for ends in _stretches(text))
                                for text in whole], pa.binary())
        return encoded(text)

    def decode(self, tokens: Column) -> Column:
        """The bytes that packed token ids stand for; null for null."""
        shared = self._pieces

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ranks = shared.value.ranks
            texts = np.empty(max(ranks.values(), default=-1) + 1, object)
            for token, rank in ranks.items():
                texts[rank] = token
            for batch in batches:
                ids = (value.as_py() for value in batch)
                yield pa.array([None if i is None else b"".join(texts[np.frombuffer(i, "<u4")]) for i in ids], pa.binary())
        return decoded(tokens)
