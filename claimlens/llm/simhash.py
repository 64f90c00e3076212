"""Group near-duplicate texts by SimHash, with vantage-point trees for the search.

A fingerprint has one bit for each bit of a text's shingle hashes, set where most
hashes have it set. Texts whose fingerprints differ in few bits are linked. All
such links are found among distinct fingerprints:

* A vantage-point tree, fitted on a bounded sample, cuts the space into shards: a
  node sends fingerprints within a radius of its vantage point inside, the others
  outside. By the triangle inequality two fingerprints within ``bits`` of each other
  can only be parted if the outer one lies within ``bits`` of the boundary; those are
  sent inside as well, so every link lies whole in some shard.
* A shard splits itself further in the same way until few fingerprints are left, and
  compares these exactly. It returns one row per linked fingerprint, not all pairs.

Every fingerprint goes through the tree; the sample only shapes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.rows import packed, unpacked
from claimlens.llm.texts import SPACED, Block, blocks
from claimlens.operators.graph import connected_components
from claimlens.session import work_dir

#: Distinct fingerprints that shape the tree of shards.
SAMPLE = 20_000
#: Distinct fingerprints of a shard, as far as the sample can tell.
SHARD_SIZE = 4_000
#: Fingerprints that are compared with each other directly.
LEAF = 512


def _shingle_hashes(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of each shingle of words joined by spaces, and each row's number of shingles."""
    starts, ends, rows = block.words(SPACED)
    kept = SPACED[block.data]
    kept[ends[ends < len(kept)]] = True  # one separator after each word
    data = np.where(SPACED[block.data], block.data, 0x20).astype(np.uint8)
    # a word that ends with its text has no separator of its own, but no shingle goes on from there
    place = np.append(0, np.cumsum(kept))
    joined = data[kept].tobytes()
    words = np.diff(rows)
    counts = np.where(words > 0, np.maximum(words - length + 1, 1), 0)
    first = np.repeat(rows[:-1], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.minimum(first + length, np.repeat(rows[1:], counts)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(place[starts[first]].tolist(), (place[ends[last] - 1] + 1).tolist())]
    return np.array(hashes, np.uint64), counts


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row, the bits that are set in more than half of its hashes; 0 for no hashes."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.int64)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1).view(">u8").ravel()
    return out


def simhash(text: Column, length: int = 3) -> Column:
    """The 64-bit fingerprint (as a signed long) of a text's shingles of ``length`` words, A-Z in lower case.

    Repeated shingles count each time; a text of fewer words is one shingle, and one
    without words, or null, has fingerprint 0.
    """
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = [_majority(*_shingle_hashes(block, length)) for block in blocks(texts, lower=True)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))
    return fingerprint(text)


class Tree:
    """A vantage-point tree over a sample; leaves are shards.

    Nodes are (vantage point, radius, inner, outer); a leaf is its number.
    """

    def __init__(self, sample: np.ndarray, leaf: int, bits: int):
        self.leaves = 0
        self.bits = bits
        self.root = self._grow(sample, max(leaf, 1), np.random.default_rng(1))

    def _grow(self, points: np.ndarray, leaf: int, rng: np.random.Generator):
        split = _split(points, self.bits, rng) if len(points) > leaf else None
        if split is None:
            self.leaves += 1
            return self.leaves - 1
        vantage, radius, inner, outer = split
        return vantage, radius, self._grow(points[inner], leaf, rng), self._grow(points[outer], leaf, rng)

    def shards(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard that holds some of the points, with these; a point near a boundary is in several."""
        waiting = [(self.root, points)]
        while waiting:
            node, own = waiting.pop()
            if not len(own):
                continue
            if isinstance(node, int):
                yield node, own
                continue
            vantage, radius, inner, outer = node
            distance = np.bitwise_count(own ^ vantage)
            waiting += [(inner, own[distance <= radius + self.bits]), (outer, own[distance > radius])]


def _split(points: np.ndarray, bits: int, rng: np.random.Generator):
    """A vantage point, a radius and who is inside (with the boundary) and outside; None if nothing parts them."""
    best = None
    for vantage in points[rng.integers(0, len(points), 4)]:
        distance = np.bitwise_count(points ^ vantage)
        radius = int(np.median(distance))
        for r in (radius - 1, radius, radius + 1):
            inner, outer = distance <= r + bits, distance > r
            larger = max(inner.sum(), outer.sum())
            if outer.any() and larger < 0.8 * len(points) and (best is None or inner.sum() + outer.sum() < best[0]):
                best = (inner.sum() + outer.sum(), vantage, r, inner, outer)
    return best and best[1:]


def _components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each node's component, for edges between numbers below ``size``."""
    label = np.arange(size)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        np.minimum.at(label, high, low)
        while (label != (label := label[label])).any():
            pass


def linked(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all distinct ``points`` within ``bits`` of each other: at most one a point and leaf."""
    rng, waiting, ends = np.random.default_rng(2), [points], []
    while waiting:
        own = waiting.pop()
        split = _split(own, bits, rng) if len(own) > LEAF else None
        if split is not None:
            waiting += [own[split[2]], own[split[3]]]
            continue
        label = np.arange(len(own))
        for first in range(0, len(own), LEAF):
            near = np.bitwise_count(own[first: first + LEAF, None] ^ own[None, first:]) <= bits
            a, b = np.nonzero(near)
            a, b = label[a + first], label[b + first]
            label = _components(len(own), a, b)[label]
        member = np.flatnonzero(label != np.arange(len(own)))
        ends.append((own[member], own[label[member]]))
    return tuple(np.concatenate(x) if ends else np.zeros(0, np.uint64) for x in (zip(*ends) if ends else ((), ())))


def fingerprint_links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Edges (a, b) that connect exactly those distinct ``fingerprint`` values within ``bits`` of each other."""
    distinct = fingerprints.select("fingerprint").distinct()
    size = distinct.count()
    # hashing again picks a reproducible sample whatever the fingerprints look like
    share = min(1.0, SAMPLE / max(size, 1))
    sample = distinct.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) <= int(share * (1 << 30))).orderBy("fingerprint").limit(2 * SAMPLE)
    points = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    tree = Tree(points, int(SHARD_SIZE * len(points) / max(size, 1)), bits)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, own in tree.shards(np.asarray(batch.column(0)).view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), shard)), pa.array(own.view(np.int64))], ["shard", "fingerprint"])

    def search(shard: pa.Table) -> pa.Table:
        a, b = linked(shard.column("fingerprint").to_numpy().view(np.uint64), bits)
        return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    shards = distinct.mapInArrow(scatter, "shard long, fingerprint long")
    return shards.groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(documents: DataFrame, *, length: int = 3, bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id with its ``fingerprint`` (a signed long), ``component`` and ``component_id``.

    A component is named by its least fingerprint; ``component_id`` is the smallest id that a
    chain of links reaches. Texts are linked if their
    fingerprints differ in ``bits`` bits or fewer; texts without words, null included, share
    fingerprint 0. Null ids are never the smallest; a group of none but null ids has a null
    component. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "simhash")
    documents.select(F.col(key), simhash(F.col(text), length).alias("fingerprint")).write.parquet(f"{folder}/fingerprints")
    rows = spark.read.parquet(f"{folder}/fingerprints")
    classes = rows.groupBy("fingerprint").agg(F.min(key).alias("least"))
    members = connected_components(fingerprint_links(rows, bits))
    joined = classes.join(members, classes.fingerprint == members.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(joined.join(least, "component").select("fingerprint", "component", "component_id"), "fingerprint").select(key, "fingerprint", "component", "component_id")


def representatives(documents: DataFrame, *, length: int = 3, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of repeated rows one is kept, and of documents without an id one in each group that has
    no other. Groups whose smallest ids are equal keep a document each.
    """
    spark = documents.sparkSession
    groups = near_duplicates(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), length=length, key="key", **options)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("key").isNull().alias("last"), "key", "fingerprint")).alias("id"))
    path = f"{work_dir(spark, 'representatives')}/first"
    first.select(F.struct("id.key", "id.fingerprint").alias("id")).write.parquet(path)
    # the fingerprint is computed again, which is cheaper than storing all texts beside it
    rows = packed(documents, id=F.struct(F.col(key).alias("key"), simhash(F.col(text), length).alias("fingerprint")))
    nth = F.row_number().over(Window.partitionBy("id").orderBy(F.lit(1)))
    return unpacked(rows.join(spark.read.parquet(path), "id").withColumn("nth", nth).filter("nth = 1"), documents.columns)
