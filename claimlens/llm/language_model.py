"""An interpolated modified Kneser-Ney model, counted in Spark and mapped into memory by its users.

Words are counted first and get numbers, the smaller the more frequent. N-grams are
then counted in one shuffle for each order, as sorted and compressed columns of such
numbers. The first brings equal n-grams of the highest order together, already summed in
each task, by a hash of all their words; so a word that starts a third of all n-grams is
spread over all tasks. Each further one adds up what they say about the n-grams that are
a word shorter: after how many different words each occurs, and how many different words
follow it once, twice or more often.

The model is a folder of sorted arrays of hashes with their counts, cut by the
hashes' first bits. Tasks that score texts map the arrays into memory and search
them, so a machine holds one copy whatever its number of tasks, and reads only the
pages it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.arrays import dealt_order, hash_order, mapped_array, shared_parts, summed, write_array
from claimlens.llm.hashed_counts import find_counts, row_hashes, write_counts
from claimlens.llm.texts import SPACED, Block, blocks

#: Words that a probability depends on at most, with the word itself.
ORDER = 3
#: Words or n-grams that a task gathers before it sums and sends them.
GRAMS_AT_ONCE = 2_000_000
#: The hash of the token that ends every text.
END = np.uint64(1)
#: Numbers of what stands before a text's first word and of words that the model lacks; its own words' numbers lie between.
START, UNKNOWN = np.uint64(1), np.uint64((1 << 64) - 1)
#: Counts of an n-gram below the highest order: different words before it, different words
#: that follow it once, twice, and more often, and the sum of these words' counts. N-grams at
#: the start of a text, which no word precedes, count by occurrences instead of words before.
COUNTS = 5
CHUNK = "part long, data binary"


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each token, and the number of tokens of each text (its words and an end)."""
    starts, ends, bounds = block.words(SPACED)
    sizes = np.diff(bounds) + 1
    token = np.full(len(starts) + block.rows, END)
    inner = np.ones(len(token), bool)
    inner[np.cumsum(sizes) - 1] = False
    token[inner] = np.maximum(block.hashes(starts, ends), END + np.uint64(1))
    return token, sizes


def _grams(numbers: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """The n-gram of numbers that ends at each token, in columns."""
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.stack([np.where(place >= back, np.roll(numbers, back), START) for back in range(order - 1, -1, -1)])


def _packed(columns: np.ndarray) -> bytes:
    """Columns of numbers, the first of them ascending, without the bytes that are zero in a whole column."""
    columns = np.array(columns, np.uint64, order="C")
    columns[0, 1:] -= columns[0, :-1].copy()
    used = [max(1, (int(c.max()).bit_length() + 7) // 8) for c in columns]
    planes = np.concatenate([c.view(np.uint8).reshape(-1, 8).T[:n] for c, n in zip(columns, used)])
    return np.array([columns.shape[1], *used], np.uint32).tobytes() + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(chunks: pa.ChunkedArray, width: int) -> np.ndarray:
    out = [np.zeros((width, 0), np.uint64)]
    for chunk in chunks:
        data = chunk.as_py()
        size, *used = np.frombuffer(data, np.uint32, width + 1).tolist()
        planes = np.frombuffer(pa.decompress(data[4 * width + 4:], size * sum(used), codec="zstd"), np.uint8).reshape(-1, size)
        columns = np.zeros((width, size, 8), np.uint8)
        for column, n, end in zip(columns, used, np.cumsum(used)):
            column[:, :n] = planes[end - n: end].T
        columns = columns.view(np.uint64)[..., 0]
        columns[0] = np.cumsum(columns[0])
        out.append(columns)
    return np.concatenate(out, axis=1)


def _by_part(keys: np.ndarray, part_bits: int) -> Iterator[tuple[int, slice]]:
    """The parts that hashes in order of their first bits fall into, each with its range."""
    parts = (keys >> np.uint64(64 - part_bits)).astype(np.int64)
    ends = np.append(np.flatnonzero(parts[1:] != parts[:-1]) + 1, len(parts))[: len(parts)]
    return zip(parts[ends - 1].tolist(), map(slice, np.append(0, ends[:-1]), ends))


def _sums(grams: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes of n-grams, these n-grams, and the sums of their counts."""
    keys, first, counts = summed(keys, counts, hash_order(keys))
    return keys, grams.take(first, axis=1), counts


def _chunks(keys: np.ndarray, grams: np.ndarray, counts: np.ndarray, part_bits: int) -> pa.Table:
    """One row for each part of sorted hashes, with its n-grams and counts as columns sorted by the first."""
    parts, data = [], []
    for part, own in _by_part(keys, part_bits):
        columns = np.vstack([grams[:, own], counts[..., own].astype(np.uint64)])
        parts.append(part)
        data.append(_packed(columns.take(np.argsort(columns[0]), axis=1)))
    return pa.table({"part": pa.array(parts, pa.int64()), "data": pa.array(data, pa.binary())})


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes by their first bits, equal neighbours once, and where each given one stands among them."""
    order, places = dealt_order(hashes), np.empty(len(hashes), np.int64)
    hashes = hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    places[order] = np.cumsum(new) - 1
    return hashes[new], places


@lru_cache(maxsize=None)
def _words(folder: str, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's words: sorted hashes, each one's place by falling frequency, and from which place on which frequency holds."""
    return (mapped_array(folder, f"words-{part}.hashes", np.uint64), mapped_array(folder, f"words-{part}.places", np.uint32),
            mapped_array(folder, f"words-{part}.frequencies", np.int64).reshape(2, -1))


def _numbered(folder: str, part_bits: int, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each token (given by hash), and how often it was counted."""
    wanted, places = _distinct(tokens)
    numbers, found = np.full(len(wanted), UNKNOWN), np.zeros(len(wanted), np.int64)
    for part, own in _by_part(wanted, part_bits):
        hashes, at_place, (starts, frequencies) = _words(folder, part)
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, wanted[own]), len(hashes) - 1)
            known, place = hashes[at] == wanted[own], at_place[at].astype(np.int64)
            numbers[own] = np.where(known, (place << part_bits).astype(np.uint64) + START + np.uint64(part + 1), UNKNOWN)
            found[own] = np.where(known, frequencies[np.searchsorted(starts, place, "right") - 1], 0)
    return numbers[places], found[places]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: where its arrays are, and the corpus-wide counts.

    ``counts`` says for each order, from single words on, how many n-grams have counts 1 to 4;
    ``pairs`` is how many different pairs of words there are.
    """

    folder: str
    part_bits: int
    tokens: int
    vocabulary: int
    pairs: int
    counts: tuple[tuple[int, ...], ...]

    def search(self, order: int, grams: np.ndarray) -> np.ndarray:
        """The stored counts of each n-gram, 0 where the model lacks it."""
        width = COUNTS if order < len(self.counts) else 1
        keys, places = _distinct(row_hashes(grams))
        found = [np.zeros((width, 0), np.int64)]
        found += (find_counts(self.folder, f"{order}-{part}", keys[own], width, self.part_bits) for part, own in _by_part(keys, self.part_bits))
        return np.concatenate(found, axis=1).take(places, axis=1)

    def with_context(self, order: int, grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts of the n-gram that ends at each token, and of the one that ends before it; ``first`` is where texts begin."""
        found = self.search(order, np.append(grams[-order:], np.full((order, 1), START), axis=1))
        context = np.concatenate([found[:, -1:], found[:, :-2]], axis=1)
        context[:, first] = found[:, -1:]
        return found[:, :-1], context

    def scores(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: tokens, known tokens, and log10 of its probability by add-one counts and by the model."""
        highest = len(self.counts)
        tokens, sizes = _tokens(block)
        numbers, frequency = _numbered(self.folder, self.part_bits, tokens)
        grams = _grams(numbers, sizes, highest)
        first = np.cumsum(sizes) - sizes
        of_token, context = self.with_context(1, grams, first)
        probability = np.full(len(tokens), 1 / (self.vocabulary + 1))  # lowest order: every word and one unseen are as likely
        if self.pairs:
            n, taken = self.counts[0], discounts(self.counts[0])
            left = (taken[1:] * [n[0], n[1], self.vocabulary - n[0] - n[1]]).sum() / self.pairs
            probability = (of_token[0] - taken[np.minimum(of_token[0], 3)]) / self.pairs + left * probability
        for order in range(2, highest + 1):
            found, following = self.with_context(order, grams, first) if order < highest else (self.search(order, grams), None)
            count, taken, total = found[0], discounts(self.counts[order - 1]), context[-1]
            seen = np.maximum(total, 1)
            probability = np.where(total > 0, (count - taken[np.minimum(count, 3)]) / seen + taken[1:] @ context[-4:-1] / seen * probability, probability)
            context = following
        add_one = np.log10((frequency + 1) / (self.tokens + self.vocabulary + 1))
        return (sizes, *(np.add.reduceat(x, first) for x in ((frequency > 0).astype(np.int64), add_one, np.log10(probability))))


def discounts(counts: tuple[int, ...]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more, given how many have counts 1 to 4.

    Where a small corpus leaves an estimate undefined or nothing to share, half a count
    of each is taken.
    """
    n1, n2, n3, n4 = counts
    found = [0.0]
    for k, (n, more) in enumerate(((n1, n2), (n2, n3), (n3, n4)), start=1):
        taken = k - (k + 1) * n1 / (n1 + 2 * n2) * more / n if n and n1 else 0.5
        found.append(taken if 0 < taken < k else 0.5)
    return np.array(found)


def train(documents: DataFrame, *, text: str = "text", order: int = ORDER) -> LanguageModel:
    """Count the model over all of ``documents`` and store it in the session's shared folder.

    A-Z is lower-cased, words stand between whitespace, and each text ends with an end
    token. A null text is empty: an end alone. A word's probability depends on the
    ``order - 1`` words before it. The number of parts, which bounds what a task holds,
    follows ``spark.sql.shuffle.partitions``.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    part_bits, folder = shared_parts(documents.sparkSession, "language-model")

    def counted(columns_of):
        """Sum what a function finds in each block of texts, and send it to the parts."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0

            def chunks():
                columns = np.concatenate(held, axis=1)
                held.clear()
                keys = columns[0] if len(columns) == 1 else row_hashes(columns)
                return _chunks(*_sums(columns, np.ones(len(keys), np.int64), keys), part_bits).to_batches()
            for batch in batches:
                for block in blocks(batch.column(0), lower=True):
                    held.append(columns_of(block))
                    size += held[-1].shape[1]
                    if size >= GRAMS_AT_ONCE:
                        yield from chunks()
                        size = 0
            if held:
                yield from chunks()
        return documents.select(text).mapInArrow(count, CHUNK)

    def of_parts(chunks: DataFrame):
        # packed parts are small, but not what they hold: a stated number keeps them from being put together
        return chunks.repartition(1 << part_bits, "part").groupBy("part")

    def number_words(part: pa.Table) -> pa.Table:
        number = part.column("part")[0].as_py()
        hashes, counts = _unpacked(part.column("data"), 2)
        hashes, _, counts = summed(hashes, counts.astype(np.int64), hash_order(hashes))
        by_frequency = np.argsort(-counts, kind="stable")
        places = np.empty(len(hashes), np.uint32)
        places[by_frequency] = np.arange(len(hashes))
        falling, starts = np.unique(-counts[by_frequency], return_index=True)
        for name, values in (("hashes", hashes), ("places", places), ("frequencies", np.stack([starts, -falling]))):
            write_array(folder, f"words-{number}.{name}", values)
        return pa.table({"words": pa.array([len(hashes)]), "tokens": pa.array([int(counts.sum())])})

    def merge(level: int):
        """Store the n-grams of a level, and say what they mean for those that are a word shorter."""
        def merge_part(part: pa.Table) -> pa.Table:
            number = part.column("part")[0].as_py()
            if number < 0:
                return part
            columns = _unpacked(part.column("data"), level + (1 if level == order else COUNTS))
            keys, grams, counts = _sums(columns[:level], columns[level:].astype(np.int64), row_hashes(columns[:level]))
            del columns
            write_counts(folder, f"{level}-{number}", keys, counts, part_bits)
            real = np.flatnonzero(counts[0])  # what stands before a text is followed by words, but does not occur
            grams, count = grams.take(real, axis=1), counts[0][real]
            # the corpus-wide counts ride along as a part of their own
            totals = pa.table({"part": pa.array([-level]), "data": pa.array([np.array([*((count == k).sum() for k in (1, 2, 3, 4)), len(count)], np.int64).tobytes()], pa.binary())})
            if level == 1:
                return totals
            none = np.zeros_like(count)
            said = np.concatenate([[np.where(grams[1] == START, count, 1), none, none, none, none],
                                   [none, count == 1, count == 2, count > 2, count]], axis=1)
            shorter = np.concatenate([grams[1:], grams[:-1]], axis=1)
            return pa.concat_tables([_chunks(*_sums(shorter, said, row_hashes(shorter)), part_bits), totals])
        return merge_part

    words = of_parts(counted(lambda block: _tokens(block)[0][None])).applyInArrow(number_words, "words long, tokens long")
    vocabulary, tokens = words.agg(F.sum("words"), F.sum("tokens")).first()

    def grams_of(block: Block) -> np.ndarray:
        hashes, sizes = _tokens(block)
        return _grams(_numbered(folder, part_bits, hashes)[0], sizes, order)
    chunks = counted(grams_of)
    for level in range(order, 0, -1):
        chunks = of_parts(chunks).applyInArrow(merge(level), CHUNK)
    totals = np.zeros((order, 5), np.int64)
    for level, data in chunks.collect():
        totals[-level - 1] += np.frombuffer(data, np.int64).reshape(-1, 5).sum(axis=0)
    return LanguageModel(folder, part_bits, tokens or 0, vocabulary or 0, int(totals[1, 4]), tuple(map(tuple, totals[:, :4].tolist())))


def score_texts(documents: DataFrame, model: LanguageModel, *, text: str = "text", out: str = "lm") -> DataFrame:
    """Add ``out``: ``n_tokens``, ``n_known`` tokens, and ``base_score`` and ``score``.

    These are log10 of the text's probability by add-one word counts and by the model; a
    text's perplexity is ``10 ** (-score / n_tokens)``.
    """
    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(b) for b in blocks(texts, lower=True, size=4 << 20)] or [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),) * 2]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["n_tokens", "n_known", "base_score", "score"])
    return documents.withColumn(out, score(F.col(text)))
