import numpy as np
from pyspark.sql import functions as F

from claimlens.llm.language import Tagger, identify_languages, learn_languages, probabilities, train
from claimlens.llm.texts import Block

SCHEMA = "doc_id long, text string, lang string, language string, score int"
WORDS = {"aa": ["ba", "bo", "lumi", "kapa"], "bb": ["xerg", "zrst", "wuxx"], "é": ["ñandé", "çé", "œuf"]}


def text(rng, language, n=40):
    return " ".join(rng.choice(WORDS[language], n))


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    model = Tagger(["a", "b", "c"], rng.normal(0, .5, (2, 9, 256)), rng.normal(0, .5, (2, 9, 3)), rng.normal(0, .5, (2, 3, 3)), rng.normal(0, .5, (3, 1)))
    pieces, language = rng.integers(0, 4, (6, 4)), np.array([0, 1, 2, 1])
    gradients = model.gradients(pieces, language)[1]
    for value, gradient in zip(model.parameters, gradients):
        for at in [tuple(rng.integers(0, min(n, 4)) for n in value.shape) for _ in range(6)]:
            value[at] += 1e-5
            above = model.gradients(pieces, language)[0]
            value[at] -= 2e-5
            below = model.gradients(pieces, language)[0]
            value[at] += 1e-5
            assert np.isclose((above - below) / 2e-5, gradient[at], rtol=1e-3, atol=1e-7)


def test_held_out_texts_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, text(rng, name), name, "mine", 1) for i, name in enumerate(list(WORDS) * 30)]
    odd = [(1000, None, "aa", "", 0), (1001, "", None, "", 0), (1002, "12 .. 3", "aa", "", 0), (None, text(rng, "bb", 9000), None, None, None), (None, text(rng, "é"), "é", None, None)]
    model = learn_languages(spark.createDataFrame(rows[:60] + odd, SCHEMA), sample=15)
    got = {r["text"]: r["language"] for r in identify_languages(spark.createDataFrame(rows[60:] + odd, SCHEMA), model).collect()}
    assert all(got[t]["lang"] == name and 0.5 < got[t]["score"] <= 1 for _, t, name, *_ in rows[60:])
    assert [got[t]["lang"] for _, t, *_ in odd] == ["und", "und", "und", "bb", "é"]


def test_every_position_counts_and_neighbours_do_not():
    model = train(["ba bo lumi kapa " * 20, "xerg zrst wuxx " * 20], ["aa", "bb"], steps=60)
    own, other = (np.frombuffer(x.encode(), np.uint8) for x in ("ba bo lumi kapa " * 8 + "xerg zrst wuxx " * 24, "wuxx " * 31))
    alone = probabilities(model, Block(0, own, np.array([0, len(own)])))
    beside = probabilities(model, Block(0, np.concatenate([other, own]), np.array([0, 0, len(other), len(other) + len(own)])))
    assert np.allclose(alone[0], beside[2], atol=1e-5) and (beside[0] == 0).all()
    assert 0.1 < alone[0][0] < 0.45


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = learn_languages(empty)
    assert identify_languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "words", None, None, None)], SCHEMA)
    assert identify_languages(one, model).select(F.col("language.lang")).first()[0] == "und"


def test_every_language_gets_its_own_sample(spark, monkeypatch):
    from claimlens.llm import language as module
    taught = {}
    monkeypatch.setattr(module, "train", lambda texts, names: taught.update({n: names.count(n) for n in names}))
    languages = [f"l{i}" for i in range(300)]
    rows = [(i, f"{name} text {i}", name, "", 0) for i, name in enumerate(languages * 8)] + [(7, "the same id", "hot", "", 0)] * 500
    learn_languages(spark.createDataFrame(rows, SCHEMA), sample=10)
    assert all(taught[name] == 8 for name in languages) and taught.get("hot", 0) <= 20
