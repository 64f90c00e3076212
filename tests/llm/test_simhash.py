import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from claimlens.llm import simhash as module
from claimlens.llm.simhash import Tree, linked, near_duplicates, representatives, simhash

SCHEMA = "doc_id long, text string, fingerprint string, row int, node string"


def slow_fingerprint(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def slow_components(prints, bits):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(len(prints)):
                if (prints[i] ^ prints[j]).bit_count() <= bits and label[j] > label[i]:
                    label[j], changed = label[i], True
    return label


def texts():
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß!", "A"]
    out = [None, "", " \n", "one", "One two", "one  two\x0b", "ONE two three", "x" * 5000]
    for _ in range(25):
        words = pick.choices(vocabulary, k=pick.randint(3, 400))
        out.append(" ".join(words))
        for _ in range(pick.randint(0, 3)):
            words = words[:-1] + [pick.choice(vocabulary)]
            out.append("\n".join(words))
    return out + out[:4]


def test_fingerprints_and_groups_equal_brute_force(spark):
    rows = [(i * 3 % 1009, t, "mine", 0, "n") for i, t in enumerate(texts())]
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    rows.sort(key=lambda r: r[0])
    prints = [slow_fingerprint(r[1]) for r in rows]
    for row, value, label in zip(rows, prints, slow_components(prints, 2)):
        assert got[row[0]]["fingerprint"] % (1 << 64) == value
        assert got[row[0]]["component_id"] == rows[label][0]


def test_links_connect_what_is_near_in_any_split(monkeypatch):
    monkeypatch.setattr(module, "LEAF", 20)
    random_ = np.random.default_rng(3)
    far = random_.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = np.bitwise_xor(far[:150, None], np.left_shift(np.uint64(1), random_.integers(0, 64, (150, 4), dtype=np.uint64))).ravel()
    dense = far[0] ^ np.arange(256, dtype=np.uint64)
    points = np.unique(np.concatenate([far, near, dense]))
    whole = np.arange(len(points))
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    expected = module._components(len(points), *near.T)
    a, b = linked(points, 2)
    assert (module._components(len(points), np.searchsorted(points, a), np.searchsorted(points, b)) == expected).all()
    ends = [linked(own, 2) for _, own in Tree(points[::3], 10, 2).shards(points)]
    a, b = (np.searchsorted(points, np.concatenate(x)) for x in zip(*ends))
    assert len(ends) > 4 and (module._components(len(points), a, b) == expected).all() and len(whole) > len(set(expected))


def test_one_of_each_group_stays(spark):
    rows = [(i, t, "mine", 0, "n") for i, t in enumerate(texts())] + [(0, None, "", 1, None)] * 3 + [(None, "alone in this", "", 1, None)] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    groups = near_duplicates(table)
    kept = representatives(table)
    assert kept.columns == table.columns
    assert kept.count() == groups.agg(F.countDistinct("component_id")).first()[0] + 1


def test_groups_with_the_same_smallest_id_keep_a_document_each(spark):
    rows = [(i, text, "", 0, "") for text in (texts()[10], texts()[-8]) for i in (1, 2, 3)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert near_duplicates(table).select("component").distinct().count() == 2
    assert sorted(r["text"] for r in representatives(table).collect()) == sorted({r[1] for r in rows})


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(table).count() == 0 and representatives(table).count() == 0
    assert table.select(simhash(F.col("text"))).count() == 0
