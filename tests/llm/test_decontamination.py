import hashlib
import re

import pytest

from claimlens.llm import decontamination
from claimlens.llm.decontamination import benchmark_matches, find_passages, hit_words, write_index

SCHEMA = "doc_id long, text string, matches string, item_id int"
ITEMS = "item_id long, text string, extra string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    own, hit, names = words(text), set(), set()
    for name, body, _ in items:
        sought = words(body)
        size = min(window, len(sought))
        for i in range(len(sought) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j: j + size] == sought[i: i + size]:
                    hit.update(range(j, j + size))
                    names.update([str(name)] if name is not None else [])
    return len(own), len(hit), sorted(names)


def tables(spark):
    items = [(1, "one two three four five six", ""), (20, "Élan, vital! 7up", ""), (3, "one two three", None), (None, "seven eight nine ten", ""),
             (5, None, ""), (6, "...", ""), (20, "x x x x x", ""), (7, "solo", "")]
    texts = [None, "", "ONE two, three four", "two three four five six seven eight nine ten eleven", "élan vital 7up", "ÉLAN vital 7up",
             "x x x x x x x", "one two", "three four", "solo", "a b solo c", "one two three " * 3000, "\n".join(["filler"] * 4000) + " one two three four"]
    rows = [(i, t, "mine", 0) for i, t in enumerate(texts)] + [(2, texts[2], None, None)] * 3
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows, spark.createDataFrame(items, ITEMS), items


@pytest.mark.parametrize("size", [4 << 20, 20])
def test_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(decontamination, "PART_BYTES", size)
    docs, rows, benchmark, items = tables(spark)
    found = benchmark_matches(docs, benchmark, window=4)
    got = [(r["doc_id"], r["matches"]["n_words"], r["n"], r["matches"]["items"])
           for r in found.withColumn("n", hit_words(found["matches"])).collect()]
    assert sorted(got) == sorted((r[0], *brute(r[1], items, 4)) for r in rows)


def test_proximity_allows_words_off_their_place(spark):
    docs = spark.createDataFrame([(1, "one two very three four", "", 0), (2, "four one three two", "", 0), (3, "one two a b c three four", "", 0)], SCHEMA)
    benchmark = spark.createDataFrame([(1, "one two three four", "")], ITEMS)
    near = {r["doc_id"]: bool(r["matches"]["items"]) for r in benchmark_matches(docs, benchmark, window=4, slop=1).collect()}
    assert near == {1: True, 2: False, 3: False}


def test_an_index_serves_several_benchmarks(spark, tmp_path):
    docs, rows, benchmark, items = tables(spark)
    write_index(docs, str(tmp_path / "index"))
    for sought in (items[:3], items[3:]):
        found = find_passages(str(tmp_path / "index"), spark.createDataFrame(sought, ITEMS), window=4)
        got = {r["key"]: r["items"] for r in found.collect()}
        assert got == {hashlib.md5((r[1] or "").encode()).digest(): brute(r[1], sought, 4)[2] for r in rows if brute(r[1], sought, 4)[1]}


def test_empty_tables(spark):
    docs, rows, benchmark, _ = tables(spark)
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert all(r["matches"]["items"] == [] for r in benchmark_matches(docs, benchmark.limit(0)).collect())
