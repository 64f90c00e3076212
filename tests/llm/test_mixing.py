import math
import re

import pytest
from pyspark.sql import functions as F

from claimlens.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, target string, cut int"


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes, weights=(5.0, 2.0, 1.0), most=3):
    """Share all words by weight; again and again, cut what is too large and share the excess."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    budget, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        left = budget - sum(most * sizes[s] for s in capped)
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target | {s: most * sizes[s] for s in capped}
        capped |= over


@pytest.fixture(scope="module")
def rows():
    out = []
    for source, n in (("b", 400), ("a", 30), ("ä", 60), (None, 50), ("z", 25), ("A", 4)):
        out += [(len(out) + i, " ".join(["w"] * (1 + (i * 7) % 13)), source, "x", 1) for i in range(n)]
    return out + [out[0], out[0], (None, None, "b", None, None), (None, "", None, None, None), (5000, "  \x0b", "b", "", 0)]


def test_targets_and_taken_words(spark, rows):
    got = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r[2]] = sizes.get(r[2], 0) + words(r[1])
    expected = expected_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r["size"] == words(r["text"]) and r["source_size"] == sizes[r["source"]]
        assert math.isclose(r["target"], expected[r["source"]], rel_tol=1e-9)
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 3 * 13


def test_reruns_agree_and_rows_are_repeated(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    pick = lambda df: sorted(map(str, df.select("doc_id", "source", "copies").collect()))
    assert pick(mix_sources(table)) == pick(mix_sources(table.repartition(5, "text")))
    mix = mixed_documents(table)
    assert mix.columns == table.columns
    assert mix.count() == mix_sources(table).agg(F.sum("copies")).first()[0]


def test_empty_table_and_texts_without_words(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert mix_sources(table).count() == 0
    silent = spark.createDataFrame([(1, None, "a", "", 0), (2, " ", "a", "", 0)], SCHEMA)
    assert [r.copies for r in mix_sources(silent).collect()] == [1, 1]
