"""Find benchmark passages in documents with a distributed positional inverted index.

The index is a table of postings: for each block of texts and each word in it, the
places where the word stands. It is written once and serves any number of benchmarks.
A search joins the words of a benchmark to the postings, so that only their lists are
moved, and each block's lists meet in one task. There a passage is sought from its
rarest word outwards: that word's places, moved back by its place in the passage, are
the candidate starts, and the lists of the next rarer words are intersected with them.
With ``slop`` the words may stand up to so many words from their places (a proximity
match).

A frequent word has one list for each block, so no task gets all of its places. The
benchmark is cut into parts that tasks write to and read from the shared folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.arrays import hash_order, shared_parts
from claimlens.llm.texts import LETTERS, blocks, lists
from claimlens.session import work_dir

WINDOW = 10
#: Bytes of text that share posting lists, and bytes of benchmark text that are sought together.
BLOCK_BYTES, PART_BYTES = 8 << 20, 4 << 20
#: The "word" whose places are where the texts of a block begin, and where the last one ends.
BOUNDARY = 0

_SPANS = "array<struct<start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def text_key(text: str) -> Column:
    """What identifies a text in the index: its MD5. Null is an empty text."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def write_index(documents: DataFrame, path: str, *, text: str = "text") -> None:
    """Write the postings of all texts: ``block``, ``term`` (a hash), ``gaps`` and ``keys``.

    ``gaps`` holds a word's first place in the block and then the distances from each place
    to the next. ``keys`` stands at the boundaries only: the keys of the block's texts.
    """
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch.column(0), lower=True, size=BLOCK_BYTES):
                starts, ends, rows = block.words(LETTERS)
                words = block.hashes(starts, ends)
                place = hash_order(words)
                words = words[place]
                first = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
                gaps = np.diff(place, prepend=0)
                gaps[first] = place[first]
                counts = np.append(len(rows), np.diff(np.append(first, len(words))))
                keys = b"".join(batch.column(1).slice(block.first, block.rows).to_pylist())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(counts), number)), pa.array(np.append(np.uint64(BOUNDARY), words[first]).view(np.int64)),
                    lists(pa.array(np.append(np.diff(rows, prepend=0), gaps).astype(np.int32)), counts),
                    pa.array([keys] + [None] * len(first), pa.binary())], ["block", "term", "gaps", "keys"])
                number += 1
    rows = documents.select(F.col(text), text_key(text))
    rows.mapInArrow(postings, "block long, term long, gaps array<int>, keys binary").write.option("compression", "zstd").parquet(path)


@dataclass
class Passages:
    """Windows of benchmark items: the numbers of their words (-1 past the end of a short one), and each one's item."""

    vocabulary: np.ndarray
    terms: np.ndarray
    items: pa.Array


def _write_passages(benchmark: DataFrame, folder: str, window: int, item: str, text: str) -> DataFrame:
    """Write all runs of ``window`` words of each item (a shorter item is one run) and return each part's words."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for block in blocks(batch.column(1), lower=True, size=PART_BYTES):
                starts, ends, rows = block.words(LETTERS)
                sizes = np.diff(rows)
                runs = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
                row = np.repeat(np.arange(block.rows), runs)
                start = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + rows[row]
                at = start[:, None] + np.arange(window)
                words = np.append(block.hashes(starts, ends), np.uint64(BOUNDARY))
                hashes = words[np.where(at < rows[row + 1][:, None], at, len(words) - 1)]
                part = uuid.uuid4().hex  # of this attempt alone, so that a repeated task disturbs no reader
                with store.open_output_stream(f"{path}/{part}") as out:
                    pq.write_table(pa.table({"item": batch.column(0).take(pa.array(block.first + row)),
                                             "terms": lists(pa.array(hashes.ravel()), np.full(len(row), window))}), out)
                terms = np.unique(np.append(hashes.ravel(), np.uint64(BOUNDARY))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(terms)), pa.array(terms)], ["part", "term"])
    rows = benchmark.select(F.col(item).cast("string"), F.col(text))
    size = rows.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    terms = work_dir(benchmark.sparkSession, "benchmark-terms") + "/terms"
    rows.repartition(1 + size // PART_BYTES).mapInArrow(write, "part string, term long").write.parquet(terms)
    return benchmark.sparkSession.read.schema("part string, term long").parquet(terms)


@lru_cache(maxsize=2)
def _read_passages(folder: str, part: str, window: int) -> Passages:
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{path}/{part}") as source:
        table = pq.read_table(source).combine_chunks()
    hashes = table["terms"].combine_chunks().flatten().to_numpy().reshape(-1, window)
    vocabulary = np.unique(hashes[hashes != BOUNDARY])
    return Passages(vocabulary, np.where(hashes != BOUNDARY, np.searchsorted(vocabulary, hashes), -1), table["item"].combine_chunks())


class PositionalIndex:
    """Sorted positions of each vocabulary term in a block of texts, from the block's posting lists.

    Texts lie ``gap`` positions apart, so that no match reaches from one to the next.
    """

    def __init__(self, postings: pa.Table, vocabulary: np.ndarray, gap: int):
        hashes = postings["term"].to_numpy().view(np.uint64)
        gaps = postings["gaps"].combine_chunks()
        sizes = pc.list_value_length(gaps).to_numpy()
        gaps = gaps.flatten().to_numpy().astype(np.int64)
        first = np.cumsum(sizes) - sizes
        places = np.cumsum(gaps)
        places -= np.repeat(places[first] - gaps[first], sizes)
        edge = int(np.flatnonzero(hashes == BOUNDARY)[0])
        rows = places[first[edge]: first[edge] + sizes[edge]]
        self.keys = postings["keys"][edge].as_py()
        self.n_words = np.diff(rows)
        self.text_starts = rows[:-1] + np.arange(1, len(rows)) * gap
        term = np.repeat(np.where(hashes == BOUNDARY, -1, np.searchsorted(vocabulary, hashes)), sizes)
        places, term = places[term >= 0], term[term >= 0]
        position = places + np.searchsorted(rows, places, "right") * gap
        self.size = int(rows[-1]) + (len(rows) + 1) * gap
        self.postings = np.sort(term * self.size + position)
        self.counts = np.bincount(term, minlength=len(vocabulary))
        self.firsts = np.cumsum(self.counts) - self.counts

    def near(self, term: np.ndarray, position: np.ndarray, slop: int) -> np.ndarray:
        """Whether each term occurs within ``slop`` of the position."""
        at = np.searchsorted(self.postings, term * self.size + position - slop)
        found = at < len(self.postings)
        found[found] = self.postings[at[found]] <= (term * self.size + position + slop)[found]
        return found

    def search(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every match: its passage, its text, and the word of the text where it starts."""
        if not self.postings.size or not terms.size:
            return (np.zeros(0, int),) * 3
        frequency = np.where(terms >= 0, self.counts[terms], self.size)
        alive = np.flatnonzero(frequency.min(axis=1) > 0)
        by_rarity = np.argsort(frequency[alive], axis=1, kind="stable")
        rarest = terms[alive, by_rarity[:, 0]]
        counts = self.counts[rarest]
        passage = np.repeat(np.arange(len(alive)), counts)
        nth = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
        anchor = self.postings[self.firsts[rarest][passage] + nth] % self.size
        shifts = np.arange(-slop, slop + 1)  # the rarest term itself may stand off its place
        start = (anchor[:, None] - by_rarity[passage, 0][:, None] + shifts).ravel()
        passage, anchor = np.repeat(passage, len(shifts)), np.repeat(anchor, len(shifts))
        for rank in range(1, terms.shape[1]):
            place = by_rarity[passage, rank]
            term = terms[alive[passage], place]
            kept = (term < 0) | self.near(term, start + place, slop)
            passage, start, anchor = passage[kept], start[kept], anchor[kept]
        text = np.searchsorted(self.text_starts, anchor, "right") - 1
        return alive[passage], text, start - self.text_starts[text]


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Union of spans, as maximal runs in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return [{"start": a, "end": b} for a, b in zip(starts[first].tolist(), reach[np.append(first[1:], len(reach)) - 1].tolist())]


def find_passages(index: str, benchmark: DataFrame, *, window: int = WINDOW, slop: int = 0,
                  item: str = "item_id", text: str = "text") -> DataFrame:
    """The texts of an index that hold a passage of the benchmark.

    Returns ``key`` (see :func:`text_key`), once for each distinct text, ``spans`` of words that match, and the
    sorted ids of the ``items`` they match.
    """
    spark = benchmark.sparkSession
    _, folder = shared_parts(spark, "benchmark")
    terms = _write_passages(benchmark, folder, window, item, text)

    def search(postings: pa.Table) -> pa.Table:
        part = postings["part"][0].as_py()
        sought = _read_passages(folder, part, window)
        index = PositionalIndex(postings, sought.vocabulary, window + 2 * slop)
        passage, row, word = index.search(sought.terms, slop)
        first = np.maximum(word - slop, 0)
        last = np.minimum(word + (sought.terms >= 0).sum(axis=1)[passage] + slop, index.n_words[row])
        order = np.argsort(row, kind="stable")
        texts, cuts = np.unique(row[order], return_index=True)
        own = np.split(order, cuts[1:]) if len(texts) else []
        return pa.table([
            pa.array([index.keys[16 * t: 16 * t + 16] for t in texts.tolist()], pa.binary()), pa.array([part] * len(texts), pa.string()),
            pa.array([_merged(first[o], last[o]) for o in own], _SPAN_TYPE),
            pa.array([sought.items.take(pa.array(np.unique(passage[o]))).unique().drop_null().to_pylist() for o in own], pa.list_(pa.string()))],
            ["key", "part", "spans", "items"])

    lists_of_terms = spark.read.parquet(index).join(terms, "term").select("block", "part", "term", "gaps", "keys")
    found = lists_of_terms.groupBy("block", "part").applyInArrow(search, f"key binary, part string, spans {_SPANS}, items array<string>")
    # copies of a text match alike, so one of them speaks for all
    found = found.groupBy("key", "part").agg(F.first("spans").alias("spans"), F.first("items").alias("items"))
    found = found.groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return found.select("key", F.arrow_udf(_union, _SPANS)("spans").alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))


def _union(spans: pa.Array) -> pa.Array:
    """The spans of all parts of a benchmark as maximal runs."""
    return pa.array([_merged(np.array([s["start"] for s in row], int), np.array([s["end"] for s in row], int)) for row in spans.to_pylist()], _SPAN_TYPE)


def _n_words(texts: pa.Array) -> pa.Array:
    counts = [np.diff(block.words(LETTERS)[2]) for block in blocks(texts)]
    return pa.array(np.concatenate([np.zeros(0, int), *counts]), pa.int32())


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, slop: int = 0,
                      text: str = "text", item: str = "item_id", item_text: str = "text",
                      out: str = "matches", index: str | None = None) -> DataFrame:
    """Add ``out``: the words of the text, its spans of words that match, and the ids of the items they match.

    ``index`` names an index that :func:`write_index` made of these documents or more; without
    it, one is written to the session's shared folder.

    A-Z is lower-cased; words are runs of letters, digits and non-ASCII characters. Null
    and empty texts have no words and match nothing; an item without words is never
    found, one without an id marks words but is not listed, and items of one id count
    once. Terms are compared by 64-bit hashes; a false match would need a whole passage
    of colliding terms. With ``slop`` a span is widened by as many words on each side.
    """
    if index is None:
        index = work_dir(documents.sparkSession, "postings") + "/index"
        write_index(documents, index, text=text)
    found = find_passages(index, benchmark, window=window, slop=slop, item=item, text=item_text)
    found = found.select(F.col("key").alias("_text_key"), F.struct("spans", "items").alias("_found"))
    nothing = F.array()
    matches = F.struct(F.col("_n_words").alias("n_words"), F.coalesce("_found.spans", nothing.cast(_SPANS)).alias("spans"),
                       F.coalesce("_found.items", nothing.cast("array<string>")).alias("items"))
    keyed = documents.withColumns({"_n_words": F.arrow_udf(_n_words, "int")(text), "_text_key": text_key(text)})
    return keyed.join(found, "_text_key", "left").withColumn(out, matches).drop("_text_key", "_n_words", "_found")


def hit_words(matches: Column) -> Column:
    """Number of a text's words that lie in a match."""
    return F.aggregate(matches["spans"], F.lit(0).cast("long"), lambda n, s: n + (s["end"] - s["start"]))
