import random
from collections import Counter

import pytest

from claimlens.llm.spelling import near_words, spelling_variants


def near(a, b):
    """Whether one character added, left out or replaced turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def slow_variants(words, shortest, least, times):
    count = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= shortest and n >= least}
    others = {w: [o for o in count if near(w, o)] for w in count}
    form = {}
    for word, n in count.items():
        best = min(others[word], key=lambda o: (-count[o], o), default=None)
        form[word] = best if best is not None and count[best] >= times * n else None
    out = set()
    for word, n in count.items():
        root = word
        while form[root] is not None:
            root = form[root]
        out.add((word, form[word], root, n, len(others[word]), count.get(form[word])))
    return out


def words():
    pick = random.Random(4)
    out = [None, "", "a", "aaaaa", "aaaaaa", "aaaaaaa"] * 5 + ["x" * 3000] * 3 + ["x" * 2999] * 9 + ["😀bcdef"] * 4 + ["￿bcdef"] * 9 + ["bcdef"] * 40
    for _ in range(150):
        word = "".join(pick.choice("abé") for _ in range(pick.randint(3, 9)))
        out += [word] * pick.choice([1, 2, 3, 3, 6, 12, 50, 200])
    return out


@pytest.mark.parametrize("times", [2, 5])
def test_variants_equal_brute_force(spark, times):
    table = spark.createDataFrame([(w, 1, "other") for w in words()], "word string, n int, form string").repartition(3)
    expected = slow_variants(words(), 5, 3, times)
    assert len(expected) > 30 and len({row[2] for row in expected}) < len(expected)
    assert set(map(tuple, spelling_variants(table, times=times).collect())) == expected


def test_a_full_filter_only_costs_work(spark):
    vocabulary = list(dict.fromkeys(w for w in words() if w))
    table = spark.createDataFrame([(w, i) for i, w in enumerate(vocabulary)], "word string, n long")
    pairs = {(a, b) for a in vocabulary for b in vocabulary if near(a, b)}
    for size in (1, 1 << 20):
        found = [(r["word"], r["near"]) for r in near_words(table, size).collect()]
        assert len(found) == len(set(found)) and set(found) == pairs


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
