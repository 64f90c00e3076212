"""Group words that differ by one typing error, and name each word's usual spelling.

Every word's neighbours are among its edits: each letter left out or replaced. Nearly
all edits are no words, so tasks first ask Bloom filters of the vocabulary, one for each
word length; only edits that pass are shuffled and joined with the vocabulary itself,
which removes what passed by mistake. A letter added needs no edits of its own: it is a
letter left out, seen from the longer word.

The filters are broadcast and never exceed ``filter_bytes`` together. A vocabulary too
large for them lets more edits pass to the join; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.texts import mixed
from claimlens.session import work_dir

#: Bits of a filter for each word, and how many of them a word sets, all within one 64-bit block.
BITS_PER_WORD, BITS_SET = 24, 4
#: Edits that a task tries at once.
TRIES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_EDITS = "word string, n long, edit string, shorter boolean"


def _codes(characters: np.ndarray) -> np.ndarray:
    return mixed(characters.astype(np.uint64) + np.uint64(1))


def _powers(length: int) -> np.ndarray:
    out = np.full(length + 1, _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length: the length, their places and a matrix of their characters."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == length)
        for some in np.array_split(places, -(-len(places) * length // TRIES)):
            text = "".join(words.take(pa.array(some)).to_pylist())
            yield length, some, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, length)


def _strings(characters: np.ndarray) -> list[str]:
    rows, length = characters.shape
    text = np.ascontiguousarray(characters).tobytes().decode("utf-32-le")
    return [text[i * length: (i + 1) * length] for i in range(rows)]


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in a filter, and the bits it sets there."""
    hashes = mixed(hashes)
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(BITS_SET):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return (hashes >> np.uint64(32)) % np.uint64(blocks), bits


@dataclass
class Filters:
    """A blocked Bloom filter and the characters in use, for each word length."""

    blocks: dict[int, np.ndarray]
    characters: dict[int, np.ndarray]

    def passes(self, length: int, hashes: np.ndarray) -> np.ndarray:
        own = self.blocks.get(length)
        if own is None:
            return np.zeros(len(hashes), bool)
        place, bits = _place(hashes, len(own))
        return own[place] & bits == bits

    def edits(self, length: int, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Edits of equally long words that may be words: whose edits they are, their characters, and whether they are shorter."""
        powers = _powers(length)
        terms = _codes(words) * powers[:-1]
        upto = np.cumsum(terms, axis=1)
        whole = upto[:, -1]
        down = np.uint64(pow(_BASE, -1, 1 << 64))  # moves what follows a left-out letter one place down
        others = self.characters[length]
        for i in range(length):
            # of a run of equal letters, only the first is left out
            hashes = upto[:, i] - terms[:, i] + (whole - upto[:, i]) * down
            found = self.passes(length - 1, hashes)
            if i:
                found &= words[:, i] != words[:, i - 1]
            found = np.flatnonzero(found)
            yield found, np.delete(words[found], i, axis=1), True
            for start in range(0, len(others), max(1, TRIES // len(words))):
                some = others[start: start + max(1, TRIES // len(words))]
                hashes = (whole - terms[:, i])[:, None] + _codes(some) * powers[i]
                found, new = np.nonzero(self.passes(length, hashes.ravel()).reshape(hashes.shape) & (words[:, i, None] != some))
                edited = words[found]
                edited[:, i] = some[new]
                yield found, edited, False


def _filters(vocabulary: DataFrame, filter_bytes: int) -> Filters:
    """Filters for the ``word`` column; what reaches the driver is bounded by ``filter_bytes`` and the characters there are."""
    length = F.char_length("word").alias("length")
    sizes = {r[0]: r[1] for r in vocabulary.groupBy(length).count().collect()}
    share = min(1.0, filter_bytes * 8 / max(BITS_PER_WORD * sum(sizes.values()), 1))
    blocks = {n: max(1, int(size * share * BITS_PER_WORD) // 64) for n, size in sizes.items()}

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, _, words in _by_length(batch.column(0)):
                place, bits = _place((_codes(words) * _powers(n)[:-1]).sum(axis=1, dtype=np.uint64), blocks[n])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), n, np.int32)), pa.array(place.view(np.int64)),
                                                  pa.array(bits.view(np.int64))], ["length", "place", "bits"])

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, _, words in _by_length(batch.column(0)):
                found = np.unique(words)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), n, np.int32)), pa.array(found.astype(np.int32))], ["length", "character"])

    words = vocabulary.select("word")
    filters = {n: np.zeros(size, np.uint64) for n, size in blocks.items()}
    set_ = words.mapInArrow(places, "length int, place long, bits long").groupBy("length", "place").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, place, bits = (set_[c].to_numpy() for c in ("length", "place", "bits"))
    characters = words.mapInArrow(used, "length int, character int").distinct().toArrow()
    of, character = (characters[c].to_numpy() for c in ("length", "character"))
    order, alphabet = np.argsort(length, kind="stable"), np.lexsort((character, of))
    for n, own in filters.items():
        mine = order[slice(*np.searchsorted(length[order], [n, n + 1]))]
        own[place[mine]] = bits[mine].view(np.uint64)
    return Filters(filters, {n: character[alphabet[slice(*np.searchsorted(of[alphabet], [n, n + 1]))]].astype(np.uint32) for n in filters})


def near_words(vocabulary: DataFrame, filter_bytes: int = 1 << 25) -> DataFrame:
    """Pairs (``word``, ``n``, ``near``, ``near_n``) of distinct words one letter added, left out or replaced apart.

    ``vocabulary`` has each ``word`` once, with its number of occurrences ``n``. Every pair
    is there twice, once from either side. The empty word is near none.
    """
    spark = vocabulary.sparkSession
    shared = spark.sparkContext.broadcast(_filters(vocabulary, filter_bytes))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            for length, places, words in _by_length(batch.column(0)):
                for found, edited, shorter in filters.edits(length, words):
                    if len(found) and edited.shape[1]:
                        own = batch.take(pa.array(places[found]))
                        yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(_strings(edited), pa.string()),
                                                          pa.array(np.full(len(found), shorter))], ["word", "n", "edit", "shorter"])

    # trying edits is heavy work on few bytes, so it is spread out first
    spread = vocabulary.select("word", F.col("n").cast("long").alias("n")).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "word")
    passed = spread.mapInArrow(edits, _EDITS)
    pairs = passed.join(vocabulary.select(F.col("word").alias("edit"), F.col("n").cast("long").alias("edit_n")), "edit")
    there = F.struct("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n"))
    back = F.struct(F.col("edit").alias("word"), F.col("edit_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.when(F.col("shorter"), F.array(there, back)).otherwise(F.array(there))).alias("pair")).select("pair.*")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Where following ``form`` from each word ends; each round doubles the steps taken."""
    spark = forms.sparkSession
    step, moved = 0, True
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/0")
    while moved:
        now = spark.read.parquet(f"{folder}/{step}")
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step += 1
        now.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(f"{folder}/{step}")
        moved = not spark.read.parquet(f"{folder}/{step}").filter("moved").isEmpty()
    return spark.read.parquet(f"{folder}/{step}").select("word", "root")


def spelling_variants(words: DataFrame, *, shortest: int = 5, least: int = 3, times: int = 2, word: str = "word") -> DataFrame:
    """Each distinct word with the spelling that it is probably a variant of.

    ``words`` has a row for each occurrence; words of fewer than ``shortest`` characters or
    ``least`` occurrences, and nulls, are left out. A word's ``form`` is the most frequent
    word near it (the smallest in code-point order of equals) if that occurs ``times`` as
    often or more, else null; ``root`` is where following the forms ends. ``n`` and
    ``form_n`` count occurrences and ``n_near`` the near words. ``times`` is 2 or more, so
    that no two words can be each other's form.
    """
    if times < 2:
        raise ValueError("times must be 2 or more")
    spark = words.sparkSession
    folder = work_dir(spark, "spelling")
    counted = words.select(F.col(word).alias("word")).filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted.filter(F.col("n") >= least).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("n") * times <= -F.col("best.rarity")
    judged = vocabulary.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rarity")).alias("form_n"))
    judged.write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    roots = _roots(judged.filter("form is not null"), f"{folder}/roots")
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
