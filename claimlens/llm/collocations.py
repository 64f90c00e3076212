"""Mine phrases whose words stand together far more often than by chance.

Every prefix of a phrase keys a *stripe*: a counter of the words that follow it. A task
adds up the stripes of its texts, Spark brings equal prefixes together, where their
stripes are merged, and the merged stripes say how often each phrase occurs, how often
its beginnings do, and whether a longer phrase takes up all of a shorter one's
occurrences. Stripes travel in bundles: a text has so many different prefixes that a row
for each would cost more than what it holds.

Phrases grow by one word at a time. A phrase can only be frequent if what remains
without its first or its last word is; tasks look that up in a bitmap of fixed size.
A false hit there costs a little work and changes no result, as counts are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.arrays import hash_order, summed
from claimlens.llm.texts import Block, blocks, mixed
from claimlens.session import work_dir

#: Bits of the bitmap that says which phrases are frequent: 4 MB, whatever the corpus.
FILTER_BITS = 25
#: The stripe of a phrase that occurs this often is merged in so many parts, so that no task gets all that follows it.
COMMON, PARTS = 1_000_000, 64
#: Stripes are dealt to so many bundles for each language, or to as many as there are shuffle partitions, if more.
BUNDLES = 256
#: Distinct phrases that a task adds up before it passes them on.
PENDING = 1 << 19
#: Bytes of text that a task looks at together.
STRETCH = 1 << 20

_WORD = np.ones(256, bool)
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD[[0x09, 0x20]] = False
_WORD[_BREAK] = False

# words and their counts are joined by spaces, and those of a bundle's stripes by line ends, which no word holds:
# that takes half the space of arrays
_BUNDLES = "lang string, bundle int, prefixes string, words string, counts string"
_ENTRIES = "lang string, prefix string, word string, n long"


def _languages(langs: pa.Array) -> np.ndarray:
    """A number for each row's language that is the same in every task."""
    coded = langs.dictionary_encode()
    names = np.array([zlib.crc32(name.encode()) for name in coded.dictionary.to_pylist()], np.uint64)
    return mixed(names)[np.asarray(coded.indices)] if len(names) else np.zeros(0, np.uint64)


class _Phrases:
    """The phrases of ``length`` words of a block, by the number of the word that each begins with."""

    def __init__(self, block: Block, languages: np.ndarray):
        self.block = block
        self.starts, self.ends, rows = block.words(_WORD)
        self.row = np.repeat(np.arange(block.rows), np.diff(rows))
        self.words = block.hashes(self.starts, self.ends)
        self.languages = languages[block.first + self.row]
        # pieces are numbered by the breaks and the texts before them
        self.piece = np.append(0, np.cumsum(_BREAK[block.data]))[self.starts] + self.row

    def hashes(self, length: int) -> np.ndarray:
        """A hash of language and words for each word that ``length - 1`` others follow in the block."""
        size = max(0, len(self.words) - length + 1)
        out = self.languages[:size]
        for i in range(length):
            out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + self.words[i: i + size])
        return out

    def whole(self, length: int) -> np.ndarray:
        """Whether ``length`` words from each word on lie in one piece."""
        size = max(0, len(self.words) - length + 1)
        return self.piece[:size] == self.piece[length - 1: length - 1 + size]

    def text(self, first: np.ndarray, length: int) -> pa.Array:
        """The words from each of ``first`` on, joined by single spaces."""
        if not length or not len(first):
            return pa.array([""] * len(first), pa.large_string())
        words = (first[:, None] + np.arange(length)).ravel()
        sizes = self.ends[words] - self.starts[words] + 1
        sizes[length - 1:: length] -= 1  # no space after the last word
        ends = np.cumsum(sizes)
        data = self.block.data[np.minimum(np.arange(ends[-1]) + np.repeat(self.starts[words] - ends + sizes, sizes), len(self.block.data) - 1)]
        spaces = np.ones(len(words), bool)
        spaces[length - 1:: length] = False
        data[ends[spaces] - 1] = 0x20
        bounds = np.append(0, ends[length - 1:: length])
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(data))


def _stripes(length: int, frequent: np.ndarray | None = None, common: np.ndarray | None = None):
    """A function from batches of (lang, text) to the stripes of prefixes one word shorter than ``length``.

    Bitmaps tell which phrases one word shorter are frequent, and which so common that
    their stripes are cut into parts. The empty prefix always is.
    The stripe of the empty prefix also counts all words, under an empty word.
    """
    def flush(pending: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(pending).combine_chunks()
        _, first, counts = summed(table["hash"].to_numpy(), table["count"].to_numpy())
        table = table.take(pa.array(first)).set_column(4, "count", pa.array(counts))
        stripe = table["stripe"].to_numpy()
        order = np.argsort(stripe, kind="stable")
        table, stripe = table.take(pa.array(order)), stripe[order]
        start = np.flatnonzero(np.append(True, stripe[1:] != stripe[:-1]))
        bounds = pa.array(np.append(start, len(stripe)), pa.int32())
        heads = table.take(pa.array(start))
        text = lambda column: column.combine_chunks().cast(pa.string())
        joined = [pc.binary_join(pa.ListArray.from_arrays(bounds, text(table[name])), " ") for name in ("word", "count")]
        yield pa.record_batch([text(heads["lang"]), text(heads["prefix"]), heads["stripe"].combine_chunks(), *joined],
                              ["lang", "prefix", "stripe", "words", "counts"])

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in batches:
            languages = _languages(batch.column(0))
            for block in blocks(batch.column(1), lower=True, size=STRETCH):
                phrases = _Phrases(block, languages)
                found = phrases.whole(length)
                if length > 1:
                    known = _known(phrases.hashes(length - 1), frequent)
                    found &= known[:-1] & known[1:]
                at = np.flatnonzero(found)
                hashes, first, counts = summed(phrases.hashes(length)[at], np.ones(len(at), np.int64))
                at = at[first]
                prefix = phrases.hashes(length - 1)[at]
                part = (phrases.words[at + length - 1] % np.uint64(PARTS)).astype(np.int32)
                if length > 1:
                    part[~_known(prefix, common)] = 0
                table = pa.table({
                    "hash": hashes, "stripe": mixed(prefix + part.astype(np.uint64)), "lang": _taken(batch.column(0), block, phrases.row[at]),
                    "part": part, "count": counts, "prefix": phrases.text(at, length - 1), "word": phrases.text(at + length - 1, 1)})
                pending.append(table)
                if length == 1:
                    pending.append(_totals(batch.column(0), block, phrases, table.schema))
                size += len(at)
                if size > PENDING:
                    yield from flush(pending)
                    pending, size = [], 0
        if pending:
            yield from flush(pending)
    return stripes


def _bundled(stripes: pa.RecordBatch, bundles: int) -> pa.RecordBatch:
    """One row for each language and bundle that the stripes fall into."""
    langs = stripes["lang"].dictionary_encode()
    key = (stripes["stripe"].to_numpy() % np.uint64(bundles)).astype(np.int64) * len(langs.dictionary) + langs.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    key = key[order]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    bounds = pa.array(np.append(start, len(key)), pa.int32())
    joined = [pc.binary_join(pa.ListArray.from_arrays(bounds, stripes[name].take(pa.array(order))), "\n") for name in ("prefix", "words", "counts")]
    return pa.record_batch([stripes["lang"].take(pa.array(order[start])), pa.array(key[start] // len(langs.dictionary), pa.int32()), *joined],
                           ["lang", "bundle", "prefixes", "words", "counts"])


def _merger(least: int):
    """A function for ``applyInArrow`` that adds up a bundle's stripes and keeps entries of ``least`` or more, and totals."""
    def merge(bundle: pa.Table) -> pa.Table:
        def split(name: str) -> pa.Array:
            return pc.split_pattern(bundle[name].cast(pa.large_string()).combine_chunks(), "\n").flatten()
        prefixes, stripes = split("prefixes").dictionary_encode(), pc.split_pattern(split("words"), " ")
        words = stripes.flatten().dictionary_encode()
        counts = pc.split_pattern(split("counts"), " ").flatten().cast(pa.int64()).to_numpy()
        prefix = np.repeat(prefixes.indices.to_numpy(), stripes.value_lengths().to_numpy()).astype(np.uint64)
        entries = mixed(prefix << np.uint64(32) | words.indices.to_numpy().astype(np.uint64))  # still one value for each pair
        _, first, n = summed(entries, counts, hash_order(entries))
        kept = (n >= least) | (words.indices.to_numpy()[first] == pc.index(words.dictionary, "").as_py())
        first = first[kept]
        text = lambda coded, at: coded.dictionary.take(pa.array(at)).cast(pa.string())
        return pa.table({"lang": bundle["lang"][:1].take(pa.array(np.zeros(len(first), np.int64))), "prefix": text(prefixes, prefix[first]),
                         "word": text(words, words.indices.to_numpy()[first]), "n": n[kept]})
    return merge


def _taken(langs: pa.Array, block: Block, rows: np.ndarray) -> pa.Array:
    return langs.take(pa.array(block.first + rows)).cast(pa.large_string())


def _totals(langs: pa.Array, block: Block, phrases: _Phrases, schema: pa.Schema) -> pa.Table:
    """All words of each language, as an empty word."""
    languages, first, counts = summed(phrases.languages, np.ones(len(phrases.row), np.int64))
    nothing = phrases.text(first, 0)
    return pa.table([languages, mixed(languages), _taken(langs, block, phrases.row[first]), np.zeros(len(first), np.int32), counts,
                     nothing, nothing], schema)


def _known(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (frequent[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bitmap(phrases: DataFrame, length: int) -> np.ndarray:
    """Which hashes the phrases (lang, phrase) of ``length`` words have; at most 2 ** FILTER_BITS bits reach the driver."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = _languages(batch.column(0))
            for block in blocks(batch.column(1)):
                words = _Phrases(block, languages)
                bit = words.hashes(length)[::length] >> np.uint64(64 - FILTER_BITS)
                yield pa.RecordBatch.from_arrays([pa.array((bit >> np.uint64(6)).astype(np.int32)),
                                                  pa.array((np.uint64(1) << (bit & np.uint64(63))).view(np.int64))], ["place", "bits"])
    found = phrases.mapInArrow(bits, "place int, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    out[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def frequent_phrases(documents: DataFrame, *, longest: int = 5, least: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns ``lang``, ``length``, ``prefix`` (all words but the last), ``phrase`` and its
    number of occurrences ``n``, overlapping ones included; the phrase of length 0 counts
    all of a language's words. Words are what stands between spaces and tabs, with A-Z in
    lower case; phrases don't go beyond line ends or any of ``.,;:!?``. A null text has no
    words, and a null language is ``und``.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "phrases")
    rows = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    levels, shared = [], []
    for length in range(1, longest + 1):
        if levels:
            before = levels[-1].filter(F.col("length") == length - 1)
            shared = [spark.sparkContext.broadcast(_bitmap(before.filter(F.col("n") >= n).select("lang", "phrase"), length - 1)) for n in (least, COMMON)]
        # a stated number of partitions keeps bundles, which are small but hold much, from being put together
        bundles = rows.mapInArrow(_counter(length, max(BUNDLES, partitions), shared), _BUNDLES).repartition(partitions, "lang", "bundle")
        merged = bundles.groupBy("lang", "bundle").applyInArrow(_merger(least), _ENTRIES)
        phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
        kept = merged.select(
            "lang", F.when(F.col("word") == "", 0).otherwise(length).alias("length"), "prefix", phrase.alias("phrase"), "n")
        kept.write.parquet(f"{folder}/{length}")
        levels.append(spark.read.parquet(f"{folder}/{length}"))
    return reduce(DataFrame.union, levels)


def _counter(length: int, bundles: int, shared: list):
    """A function for ``mapInArrow`` from (lang, text) to bundled stripes, with the broadcast bitmaps opened in the task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripes in _stripes(length, *(bitmap.value for bitmap in shared))(batches):
            if stripes.num_rows:
                yield _bundled(stripes, bundles)
    return count


def collocations(documents: DataFrame, *, longest: int = 5, least: int = 100, first: int = 2000, **columns: str) -> DataFrame:
    """The ``first`` phrases of each language by how much more often their parts meet than by chance.

    A phrase of two words or more that occurs a times, cut into parts that occur l and r
    times among n words, scores 1000 a n / (l r), rounded down; its weakest cut counts, the
    earliest of equals. Phrases that a longer one always surrounds are left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to
    the more frequent phrase, then to the smaller in byte order. See
    :func:`frequent_phrases` for what counts as a word; an empty table has no phrases.
    """
    known = frequent_phrases(documents, longest=longest, least=least, **columns)
    phrases = known.filter("length > 1").select("lang", "length", "prefix", "phrase", F.col("n").alias("a"))

    # a longer phrase surrounds a shorter one if some phrase with one word more does
    rest = F.expr("substring(phrase, locate(' ', phrase) + 1)")
    inner = phrases.filter("length > 2").select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    phrases = phrases.join(inner, ["lang", "phrase"], "left").filter("within is null or within < a")

    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
                       F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("right"))
    counts = known.filter("length > 0")
    totals = known.filter("length = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    found = weakest.select("lang", "phrase", *(F.col(f"cut.{c}").alias(c) for c in ("a", "l", "r", "n", "score")))

    # the best of each slice first, so that no task ranks all phrases of a language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    sliced = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(sliced)).filter(F.col("rank") <= first)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.filter(F.col("rank") <= first).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
