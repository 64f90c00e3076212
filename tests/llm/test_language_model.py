import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimlens.llm import language_model
from claimlens.llm.language_model import discounts, score_texts, train
from claimlens.llm.texts import blocks

SCHEMA = "doc_id long, text string, lm string, counts int"


def corpus(n=300, seed=0):
    rng = np.random.default_rng(seed)
    words = ["The", "É", "cat", "sat", "on", "a", "mat", "x,", "!"] + [f"w{i}" for i in range(80)]
    weights = 1 / np.arange(1, len(words) + 1)
    return [" ".join(rng.choice(words, rng.integers(0, 40), p=weights / weights.sum())) for _ in range(n)] + [None, "", " \n"]


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</end>"]


class Plain:
    """The same model counted with dictionaries."""

    def __init__(self, texts, order=2):
        self.counts, highest = Counter(), Counter()
        for t in texts:
            own = tokens(t)
            self.counts.update(own)
            padded = ["<start>"] * (order - 1) + own
            highest.update(zip(*(padded[i:] for i in range(order))))
        self.total, self.distinct = sum(self.counts.values()), len(self.counts)
        self.grams = {order: highest}
        for k in range(order - 1, 0, -1):
            self.grams[k] = Counter()
            for gram, c in self.grams[k + 1].items():
                self.grams[k][gram[1:]] += c if gram[1] == "<start>" else 1
        self.taken = {k: discounts(tuple(Counter(c.values())[n] for n in (1, 2, 3, 4))) for k, c in self.grams.items()}
        self.context, self.left = Counter(), Counter()
        for k, grams in self.grams.items():
            for gram, c in grams.items():
                self.context[gram[:-1]] += c
                self.left[gram[:-1]] += self.taken[k][min(c, 3)]

    def probability(self, *gram):
        low = self.probability(*gram[1:]) if len(gram) > 1 else 1 / (self.distinct + 1)
        before, c = gram[:-1], self.grams[len(gram)][gram]
        if not self.context[before]:
            return low
        return (c - self.taken[len(gram)][min(c, 3)]) / self.context[before] + self.left[before] / self.context[before] * low


@pytest.mark.parametrize("order, at_once", [(2, 2_000_000), (2, 500), (3, 2_000_000), (3, 500), (4, 500)])
def test_equals_a_model_of_dictionaries(spark, monkeypatch, order, at_once):
    monkeypatch.setattr(language_model, "GRAMS_AT_ONCE", at_once)
    learned, held = corpus(), corpus(40, 1) + ["unknown words only", "w1 unknown The"]
    model = train(spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(learned)], SCHEMA).repartition(5), order=order)
    plain = Plain(learned, order)
    assert (model.tokens, model.vocabulary, model.pairs) == (plain.total, plain.distinct, len(plain.grams[2]))
    for r in score_texts(spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(held)], SCHEMA), model).collect():
        own = tokens(r["text"])
        base = sum(math.log10((plain.counts[w] + 1) / (plain.total + plain.distinct + 1)) for w in own)
        padded = ["<start>"] * (order - 1) + own
        score = sum(math.log10(plain.probability(*gram)) for gram in zip(*(padded[i:] for i in range(order))))
        assert (r["lm"]["n_tokens"], r["lm"]["n_known"]) == (len(own), sum(plain.counts[w] > 0 for w in own))
        assert math.isclose(r["lm"]["base_score"], base, rel_tol=1e-9) and math.isclose(r["lm"]["score"], score, rel_tol=1e-9)


def test_probabilities_of_all_next_words_add_up_to_one():
    for order in (2, 3):
        plain = Plain(corpus(), order)
        for v in ("the", "w3", "<start>", "never seen"):
            before = ["<start>", v][1 - order:]
            assert math.isclose(sum(plain.probability(*before, w) for w in [*plain.counts, "one unseen"]), 1, rel_tol=1e-9)


def test_repeated_ngrams_are_looked_up_once(spark, monkeypatch):
    model = train(spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(corpus())], SCHEMA))
    looked_up, find = [], language_model.find_counts
    monkeypatch.setattr(language_model, "find_counts", lambda folder, name, keys, *rest: looked_up.append(len(keys)) or find(folder, name, keys, *rest))
    sizes, _, _, score = model.scores(next(blocks(pa.array(["the cat sat " * 1000] * 3))))
    assert sizes.tolist() == [3001] * 3 and score[0] == score[1] == score[2]
    assert sum(looked_up) < 50


def test_nothing_to_learn_from(spark):
    model = train(spark.createDataFrame([], SCHEMA))
    assert model.tokens == 0
    sizes, known, base, score = model.scores(next(blocks(pa.array(["a b", None]))))
    assert sizes.tolist() == [3, 1] and known.sum() == 0 and (base == 0).all() and (score == 0).all()
    assert score_texts(spark.createDataFrame([], SCHEMA), model).count() == 0
