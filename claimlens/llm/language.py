"""Identify the language of texts with a small bidirectional recurrent network over bytes.

Two layers of gated recurrent units read a text's bytes forwards and backwards.
Together they label every position with a probability for each language, and a
text's probabilities are the mean of those of its positions. Texts are read whole,
in pieces that are computed side by side; a piece starts without memory, so a text
gets the same result wherever it stands in a table.

Training is by backpropagation through time in numpy, on snippets of a bounded
number of documents for each language. Prediction runs in the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.texts import Block, blocks
from claimlens.session import work_dir

#: Documents to learn from for each language, and pieces taken of each, from anywhere in its text.
SAMPLE, PIECES = 400, 4
UNITS, PIECE = 8, 64
UNKNOWN = "und"


@dataclass
class Tagger:
    """Parameters: by direction, the gates' input for each byte, their recurrent weights, and the output weights.

    Gates are stacked as update, reset, candidate. Arrays hold units before pieces, so
    that each gate is one contiguous run.
    """

    languages: list[str]
    inputs: np.ndarray  # 2 x 3 units x 256
    recurrent: np.ndarray  # 2 x 3 units x units
    output: np.ndarray  # 2 x languages x units
    bias: np.ndarray  # languages x 1

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def states(self, pieces: np.ndarray, direction: int, keep: list | None = None) -> list[np.ndarray]:
        """The memory (units x pieces) after each byte of the pieces (length x pieces), in the text's order."""
        units = self.recurrent.shape[2]
        length, count = pieces.shape
        out: list = [None] * length
        memory = np.zeros((units, count), self.inputs.dtype)
        for t in range(length)[:: -1 if direction else 1]:
            own = self.recurrent[direction] @ memory
            given = self.inputs[direction].take(pieces[t], axis=1)
            gates = own[: 2 * units] + given[: 2 * units]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset, recalled = gates[:units], gates[units:], own[2 * units:]
            candidate = reset * recalled
            candidate += given[2 * units:]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((t, memory, update, reset, candidate, recalled))
            memory = memory - candidate
            memory *= update
            memory += candidate
            out[t] = memory
        return out

    def labels(self, forwards: np.ndarray, backwards: np.ndarray) -> np.ndarray:
        """Probability of each language (languages x pieces) at a position."""
        scores = self.output[0] @ forwards
        scores += self.output[1] @ backwards
        scores += self.bias
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def gradients(self, pieces: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy of the positions' labels, and its gradient for each parameter."""
        length, count = pieces.shape
        units, each = self.recurrent.shape[2], np.arange(count)
        kept: tuple[list, list] = ([], [])
        states = [self.states(pieces, d, kept[d]) for d in (0, 1)]
        errors, loss = [], 0.0
        for forwards, backwards in zip(*states):
            error = self.labels(forwards, backwards)
            loss -= float(np.log(error[language, each] + 1e-9).mean()) / length
            error[language, each] -= 1
            errors.append(error / (count * length))
        found = [np.zeros_like(p) for p in self.parameters]
        found[3][:] = sum(errors).sum(axis=1, keepdims=True)
        order = np.argsort(pieces.ravel(), kind="stable")
        present, first = np.unique(pieces.ravel()[order], return_index=True)
        for direction in (0, 1):
            later = np.zeros((units, count), self.inputs.dtype)
            at_inputs = np.empty((3 * units, length, count), self.inputs.dtype)
            for t, memory, update, reset, candidate, recalled in reversed(kept[direction]):
                found[2][direction] += errors[t] @ states[direction][t].T
                later = later + self.output[direction].T @ errors[t]
                at_candidate = later * (1 - update) * (1 - candidate * candidate)
                at_inputs[:units, t] = later * (memory - candidate) * update * (1 - update)
                at_inputs[units: 2 * units, t] = at_candidate * recalled * reset * (1 - reset)
                at_inputs[2 * units:, t] = at_candidate
                at_own = at_inputs[:, t].copy()
                at_own[2 * units:] *= reset
                found[1][direction] += at_own @ memory.T
                later = later * update + self.recurrent[direction].T @ at_own
            found[0][direction][:, present] = np.add.reduceat(at_inputs.reshape(3 * units, -1)[:, order], first, axis=1)
        return loss, found


def train(texts: list[str], languages: list[str], *, units: int = UNITS, steps: int = 250, batch: int = 256,
          rate: float = 0.02, seed: int = 0) -> Tagger:
    """Fit a tagger to texts of known language, each language equally often, with Adam."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = Tagger(names, normal(2, 3 * units, 256), normal(2, 3 * units, units), normal(2, len(names), units),
                   np.zeros((len(names), 1), np.float32))
    if len(names) < 2:
        return model
    data = {n: np.frombuffer(" ".join(t for t, own in zip(texts, languages) if own == n).ljust(PIECE + 1).encode(), np.uint8) for n in names}
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters]
    for step in range(1, steps + 1):
        language = rng.integers(0, len(names), batch)
        pieces = np.stack([data[names[k]][at: at + PIECE] for k, at in zip(language, (
            rng.random(batch) * np.array([len(data[names[k]]) - PIECE for k in language])).astype(int))], axis=1)
        _, gradients = model.gradients(pieces, language)
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for value, gradient, (mean, square) in zip(model.parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            value -= now * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def probabilities(model: Tagger, block: Block, pieces_at_once: int = 2048) -> np.ndarray:
    """Each text's mean probability of each language; 0 for an empty text."""
    lengths = np.diff(block.bounds)
    counts = -(-lengths // PIECE)
    row = np.repeat(np.arange(block.rows), counts)
    start = block.bounds[row] + PIECE * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
    total = np.zeros((len(model.languages), block.rows))
    for first in range(0, len(row), pieces_at_once):
        own = slice(first, first + pieces_at_once)
        place = start[own] + np.arange(PIECE)[:, None]
        inside = place < block.bounds[row[own] + 1]
        pieces = np.where(inside, block.data[np.minimum(place, len(block.data) - 1)], 0x20)
        found = np.zeros((len(total), pieces.shape[1]), np.float32)
        for forwards, backwards, counted in zip(model.states(pieces, 0), model.states(pieces, 1), inside):
            found += model.labels(forwards, backwards) * counted
        for language, sums in enumerate(found):
            total[language] += np.bincount(row[own], sums, block.rows)
    return (total / np.maximum(lengths, 1)).T


def learn_languages(documents: DataFrame, *, text: str = "text", language: str = "lang", key: str = "doc_id",
                    sample: int = SAMPLE) -> Tagger:
    """Train on pieces of about ``sample`` documents for each language, twice as many at most.

    Rows without text or language teach nothing. However many languages there are, each has
    its own full sample.
    """
    spark = documents.sparkSession
    path = f"{work_dir(spark, 'languages')}/counts"
    rows = documents.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")).filter("text IS NOT NULL AND language IS NOT NULL")
    # stored, so that Spark knows how small it is and need not shuffle the texts by language
    rows.groupBy("language").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    pick = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    starts = [F.pmod(F.xxhash64(F.lit(i), "key"), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1).cast("int") + 1 for i in range(PIECES)]
    taken = rows.join(spark.read.parquet(path), "language").filter(pick < F.lit(float(sample)) / F.col("n")).select(
        "language", F.array_join(F.array(*(F.substr("text", at, F.lit(PIECE)) for at in starts)), " ").alias("snippet"), pick.alias("pick"))
    order = F.row_number().over(Window.partitionBy("language").orderBy("pick", "snippet"))
    found = sorted(tuple(r) for r in taken.withColumn("nth", order).filter(F.col("nth") <= 2 * sample).select("language", "snippet").collect())
    return train([t for _, t in found], [name for name, _ in found])


def identify_languages(documents: DataFrame, model: Tagger, *, text: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``: a struct of ``lang`` and ``score``, its probability from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    where the model has learned no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        names = [*shared.value.languages, UNKNOWN]
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        if len(names) > 1:
            for block in blocks(texts, size=1 << 18):
                found = probabilities(shared.value, block)
                best[block.first: block.first + block.rows] = found.argmax(axis=1)
                score[block.first: block.first + block.rows] = found.max(axis=1)
        return pa.StructArray.from_arrays([pa.array([names[i] for i in best], pa.string()), pa.array(np.clip(score, 0, 1))], ["lang", "score"])

    lettered = F.col(text).rlike(r"\p{L}")
    unknown: Column = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return documents.withColumn(out, F.when(lettered, identify(F.col(text))).otherwise(unknown))
