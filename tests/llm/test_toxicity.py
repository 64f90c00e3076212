import numpy as np
import pyarrow as pa

from claimlens.llm.toxicity import counterfactuals, learn_toxicity, score_toxicity, train

SCHEMA = "doc_id long, text string, toxicity string, toxic int"
CALM = [f"plain{i}" for i in range(60)]
RUDE = ["foul", "foulest", "fouling", "vilesome"]  # made-up words stand for abuse


def text(rng, toxic, group=None, n=60):
    words = list(rng.choice(CALM, n))
    if toxic:
        words[5], words[20] = rng.choice(RUDE, 2)
    if group:
        words[10] = group
    return " ".join(words[:30]) + ". " + " ".join(words[30:]) + "."


def samples(n=400, seed=0):
    """Made-up texts where abuse names one group most of the time and calm texts rarely do."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        toxic = i % 4 == 0
        group = "women" if rng.random() < (0.9 if toxic else 0.05) else "men" if rng.random() < 0.3 else None
        out.append((text(rng, toxic, group), int(toxic)))
    return out


def test_swapped_sentences():
    assert counterfactuals(["Women vote. Nothing here.\nOld MEN too", None, ""]) == [("Women vote.", "men vote."), ("Old MEN too", "Old girls too")]


def test_neutral_mentions_do_not_raise_the_score():
    texts, labels = zip(*samples())
    rng = np.random.default_rng(9)
    calm = text(rng, False, "men")
    pair = pa.array([calm, calm.replace("men", "women")])
    gaps = []
    for penalty in (0.0, 1.0):
        model = train(texts, labels, swap_penalty=penalty)
        scores = model.scores(pair)
        gaps.append(abs(np.diff(np.log(scores / (1 - scores)))[0]))
        held, truth = zip(*samples(seed=1))
        assert ((model.scores(pa.array(held)) > 0.7) == np.array(truth, bool)).mean() > 0.95
    assert gaps[1] < 0.5 * gaps[0]


def test_scores_in_spark_with_odd_rows(spark):
    rows = [(i, t, "mine", n) for i, (t, n) in enumerate(samples())]
    odd = [(None, None, "", 1), (5000, "", "", None), (5000, "foul " * 20_000, "", 1), (5001, None, None, 0)]
    table = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    labels = spark.createDataFrame([(i, n) for i, _, _, n in rows + odd], "doc_id long, toxic int")
    scored = score_toxicity(table, learn_toxicity(table, labels)).collect()
    assert len(scored) == len(rows) + 7 and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert np.mean([(r["toxicity"] >= 0.7) == (r["toxic"] == 1) for r in scored if r["text"]]) > 0.95
    assert len({r["toxicity"] for r in scored if not r["text"]}) == 1


def test_learns_from_the_end_of_long_texts(spark):
    rng = np.random.default_rng(5)
    rows = [(i, text(rng, False, n=4_000) + " " + text(rng, i % 4 == 0), "mine", int(i % 4 == 0)) for i in range(120)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = learn_toxicity(table, table.select("doc_id", "toxic"))
    assert ((model.scores(pa.array([r[1] for r in rows])) > 0.7) == [r[3] == 1 for r in rows]).mean() > 0.95


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = learn_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(empty, model).count() == 0
    assert model.scores(pa.array(["any", None])).max() < 0.01
