"""Score texts for toxicity with a classifier that is indifferent to who is mentioned.

A logistic model adds up weights of word features: the word itself and its first
characters, so that inflected forms count as one. It is fitted in numpy on a bounded
number of labelled documents. Neutral mentions of a group tend to occur in abuse of
that group, and a plain fit learns to punish them. So each labelled sentence that
names a group is copied with another group's name in its place, and the fit pays for
every difference in score between the two (counterfactual regularisation). Tasks read the
labelled texts, whole, and send only their features to the fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.rows import bounded_sample
from claimlens.llm.texts import LETTERS, Block, blocks

#: Labelled documents to learn from at most.
SAMPLE = 5_000
FEATURE_BITS = 20
PREFIXES = (4, 5, 6)
#: A feature must occur in so many of the documents to get a weight.
SUPPORT = 5
#: Standard deviations by which its share among toxic texts must differ from that among others.
DEVIATIONS = 3.5

#: Names of groups of people; a name may be swapped for another of its line.
IDENTITY_TERMS = """
women men girls boys
muslims christians jews hindus buddhists sikhs atheists
muslim christian jewish hindu buddhist sikh atheist
black white asian latino arab african european american
gay lesbian straight bisexual transgender queer
immigrants refugees foreigners locals
disabled blind deaf autistic
elderly young
"""


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and rows of all words and their first characters."""
    starts, ends, bounds = block.words(LETTERS)
    row = np.repeat(np.arange(block.rows), np.diff(bounds))
    found = [block.hashes(starts, ends)]
    found += [block.hashes(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in PREFIXES]
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.tile(row, len(found))


def _present(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct (row, feature) pairs of the texts, as two arrays for each block of texts."""
    for block in blocks(pa.array(texts, pa.string()), lower=True):
        feature, row = _features(block)
        keys = np.unique((block.first + row) << FEATURE_BITS | feature)
        yield keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def counterfactuals(texts: Sequence[str | None], terms: str = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Each sentence that names a group, with its copy that names the next group of the same line."""
    other = {}
    for line in terms.split("\n"):
        names = line.split()
        other.update(zip(names, names[1:] + names[:1]))
    named = re.compile(r"\b(" + "|".join(sorted(other, key=len, reverse=True)) + r")\b", re.IGNORECASE)
    pairs = []
    for text in texts:
        for sentence in re.split(r"(?<=[.!?\n])\s+", text or ""):
            swapped = named.sub(lambda m: other[m[0].lower()], sentence)
            if swapped != sentence:
                pairs.append((sentence, swapped))
    return pairs


@dataclass
class Classifier:
    weights: np.ndarray  # by feature number
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; every distinct feature of a text counts once."""
        total = np.full(len(texts), self.bias)
        for block in blocks(texts, lower=True):
            feature, row = _features(block)
            telling = np.flatnonzero(self.weights[feature])
            keys = np.unique(row[telling] << FEATURE_BITS | feature[telling])
            total[block.first: block.first + block.rows] += np.bincount(
                keys >> FEATURE_BITS, self.weights[keys & ((1 << FEATURE_BITS) - 1)], block.rows)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def evidence(texts: Sequence[str | None], terms: str = IDENTITY_TERMS) -> list[tuple[bytes, bytes, int]]:
    """What each text teaches: its distinct features, what swapped names change, and how many sentences have one.

    A change is the sentence's number in the text, the feature, and a last bit that is 1
    for a feature of the copy. Features that both have cancel out and are left out.
    """
    out = []
    for text in texts:
        features = np.concatenate([np.zeros(0, np.int64), *(feature for _, feature in _present([text]))])
        pairs = counterfactuals([text], terms)
        sides = []
        for side in (0, 1):
            keys = [np.zeros(0, np.int64)]
            for row, feature in _present([p[side] for p in pairs]):
                keys.append(row << FEATURE_BITS | feature)
            sides.append(np.concatenate(keys))
        changes = np.concatenate([np.setdiff1d(*sides) << 1, np.setdiff1d(*sides[::-1]) << 1 | 1])
        out.append((features.astype(np.int32).tobytes(), changes.tobytes(), len(pairs)))
    return out


def _telling(row: np.ndarray, feature: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Features whose share among toxic and other texts differs by more than chance explains."""
    every = np.bincount(feature, minlength=1 << FEATURE_BITS)
    toxic = np.bincount(feature, label[row], 1 << FEATURE_BITS)
    n, n_toxic = len(label), label.sum()
    share = every / n
    spread = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / (n - n_toxic)))
    gap = np.abs(toxic / n_toxic - (every - toxic) / (n - n_toxic))
    return (every >= min(SUPPORT, n // 4 + 1)) & (gap > DEVIATIONS * spread)


def train(texts: Sequence[str | None], toxic: Sequence[int], *, terms: str = IDENTITY_TERMS, **options) -> Classifier:
    """Fit the classifier on labelled texts."""
    return fit(evidence(texts, terms), toxic, **options)


def fit(found: Sequence[tuple[bytes, bytes, int]], toxic: Sequence[int], *, swap_penalty: float = 1.0, sparsity: float = 2e-4,
        steps: int = 300, rate: float = 0.05) -> Classifier:
    """Fit the classifier on the :func:`evidence` of labelled texts by proximal gradient steps.

    ``sparsity`` clears weights that explain little. Both labels count the same in total, however rare one is. With fewer than two labels
    nothing can be learned, and every score is the share of toxic texts.
    """
    label = np.asarray(toxic, float)
    if len(set(toxic)) < 2:
        return Classifier(np.zeros(1 << FEATURE_BITS), 500.0 * (2 * label.mean() - 1) if len(label) else -500.0)
    features = [np.frombuffer(f, np.int32) for f, _, _ in found]
    row, feature = np.repeat(np.arange(len(found)), [len(f) for f in features]), np.concatenate(features)
    support = _telling(row, feature, label)
    number = np.cumsum(support) - 1
    row, feature = row[support[feature]], number[feature[support[feature]]]
    sentences = np.array([n for _, _, n in found])
    pairs = int(sentences.sum())
    changes = [np.frombuffer(c, np.int64) for _, c, _ in found]
    pair_row = np.repeat(np.cumsum(sentences) - sentences, [len(c) for c in changes])
    changes = np.concatenate(changes)
    pair_feature = changes >> 1 & ((1 << FEATURE_BITS) - 1)
    kept = support[pair_feature]
    pair_row, pair_feature = (pair_row + (changes >> FEATURE_BITS + 1))[kept], number[pair_feature[kept]]
    sign = 1.0 - 2 * (changes[kept] & 1)
    share = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    weights, bias = np.zeros(int(support.sum())), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[feature], len(label)), -500, 500)))
        error = share * (score - label)
        gradient = np.append(np.bincount(feature, error[row], len(weights)), error.sum())
        if pairs:
            gap = np.bincount(pair_row, sign * weights[pair_feature], pairs)
            gradient[:-1] += 2 * swap_penalty / pairs * np.bincount(pair_feature, sign * gap[pair_row], len(weights))
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        pace = rate / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        change = pace * mean / (1 - 0.9 ** step)
        weights, bias = weights - change[:-1], bias - change[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace[:-1] * sparsity, 0)
    whole = np.zeros(1 << FEATURE_BITS)
    whole[support] = weights
    return Classifier(whole, float(bias))


def learn_toxicity(documents: DataFrame, labels: DataFrame, *, text: str = "text", key: str = "doc_id", label: str = "toxic",
                   sample: int = SAMPLE, terms: str = IDENTITY_TERMS, **options) -> Classifier:
    """Fit on about ``sample`` labelled documents. Rows with a null id, text or label teach nothing."""
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("key IS NOT NULL AND label IS NOT NULL")
    picked = bounded_sample(known, sample, "key")

    @F.arrow_udf("struct<features: binary, changes: binary, sentences: int>")
    def taught(texts: pa.Array) -> pa.Array:
        columns = zip(*evidence(texts.to_pylist(), terms)) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int32()))],
                                          ["features", "changes", "sentences"])
    rows = (documents.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text IS NOT NULL")
            .join(picked, "key").select(taught("text").alias("taught"), "label").limit(2 * sample).collect())
    rows = sorted((*map(bytes, r["taught"][:2]), r["taught"][2], r["label"]) for r in rows)
    return fit([r[:3] for r in rows], [r[3] for r in rows], **options)


def score_toxicity(documents: DataFrame, model: Classifier, *, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``: the text's score from 0 to 1. Null and empty texts score by the model's bias alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))
    return documents.withColumn(out, score(F.col(text)))
