import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimlens.llm import substring_dedup, suffix_sort
from claimlens.llm.substring_dedup import SEGMENT, anchor_groups, remove_repeats, segments, split_frequent
from claimlens.llm.suffix_sort import sorted_suffixes
from claimlens.llm.texts import blocks

SCHEMA = "doc_id long, text string, repeats string, part int"


def shared(a, b, depth):
    n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return min(n, depth)


@pytest.mark.parametrize("batch", [1 << 18, 3])
def test_suffixes_are_sorted_with_their_common_prefixes(monkeypatch, batch):
    monkeypatch.setattr(suffix_sort, "BATCH", batch)
    pick = random.Random(1)
    for trial in range(200):
        alphabet, depth = pick.choice([b"ab", b"a", b"abcd", b"\x00\xfe\x80a"]), pick.choice([4, 10, 100])
        texts = [bytes(pick.choices(alphabet, k=pick.randint(1, 25))) for _ in range(pick.randint(1, 6))]
        data, ends = b"".join(t + b"|" for t in texts), np.cumsum([len(t) + 1 for t in texts]) - 1
        runs = list(sorted_suffixes(np.frombuffer(data, np.uint8), ends, depth))
        position, common = (np.concatenate(x) for x in zip(*runs))
        suffixes = [data[p: ends[np.searchsorted(ends, p)]] for p in position]
        assert sorted(position) == sorted(set(range(len(data))) - set(ends))
        for before, after, n in zip(suffixes, suffixes[1:], common[1:]):
            assert before[:depth] <= after[:depth] and n == shared(before, after, depth)


def brute(rows, length):
    """Kept bytes of each distinct (id, text), by a table of the earliest start of every string."""
    last = 1 << 62
    first = {}
    texts = {(i, t or ""): (t or "").encode() for i, t, *_ in rows}
    for (i, _), body in texts.items():
        for at in range(len(body) - length + 1):
            place = (last if i is None else i, at)
            first[body[at: at + length]] = min(place, first.get(body[at: at + length], place))
    kept = {}
    for (i, t), body in texts.items():
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - length + 1):
            if first[body[at: at + length]] < (last if i is None else i, at):
                gone[at: at + length] = True
        kept[i, t] = (bytes(np.frombuffer(body, np.uint8)[~gone]), int(gone.sum()), int((np.diff(np.append(0, gone)) == 1).sum()))
    return kept


@pytest.mark.parametrize("at_once, frequent, sorted_at_once", [(200_000, 10_000, 1 << 24), (40, 10_000, 1 << 24), (200_000, 4, 3000), (40, 1, 500)])
def test_equals_brute_force(spark, monkeypatch, at_once, frequent, sorted_at_once):
    monkeypatch.setattr(substring_dedup, "SEGMENTS_AT_ONCE", at_once)
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    monkeypatch.setattr(substring_dedup, "SORTED_AT_ONCE", sorted_at_once)
    pick = random.Random(4)
    line = lambda n: "".join(pick.choices("abcdefgh é日\n", k=n))
    passages = [line(n) for n in (50, 90, 99, 100, 101, 160, 700)]
    texts = [None, "", "é", "a" * 99, "a" * 100, "a" * 101, "a" * 400, "ab" * 200, line(3000) * 2]
    texts += ["".join(pick.choice([line(pick.randint(0, 150)), pick.choice(passages)]) for _ in range(pick.randint(1, 9))) for _ in range(60)]
    texts += [texts[-1]] * 20 + [texts[-2] + "x", "x" + texts[-2]]
    rows = [(i * 7 % 1009, t, "mine", 1) for i, t in enumerate(texts)]
    rows += [rows[20], rows[20], (None, texts[30], "", None), (None, texts[31] + "tail", "", None), (rows[25][0], texts[40], "", 0)]
    expected = brute(rows, 100)
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert len(got) == len(rows)
    for r in got:
        kept, removed, spans = expected[r["doc_id"], r["text"] or ""]
        assert bytes(r["repeats"]["kept"]) == kept, (r["doc_id"], (r["text"] or "")[:60])
        assert sum(s["end"] - s["start"] for s in r["repeats"]["spans"]) == removed
        assert len(r["repeats"]["spans"]) == spans


def test_a_passage_between_different_texts_does_not_fill_one_shard():
    pick = random.Random(2)
    line = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passage = line(300)
    block = next(blocks(pa.array([line(200) + passage + line(200) for _ in range(300)])))
    anchor, start, end = segments(block, 100)
    contents = lambda anchor, content: max(Counter(a for a, _ in set(zip(anchor.tolist(), content.tolist()))).values())
    assert contents(anchor, block.hashes(start, end)) > 250
    values, counts = np.unique(anchor, return_counts=True)
    split, content, first, last = split_frequent(block, anchor, start, end, np.isin(anchor, values[counts > 20]), 100)
    assert contents(split, content) <= 20
    strings = lambda start, end: sorted(at for a, b in zip(start, end) for at in range(a, b - 99))
    assert strings(first, last) == strings(start, end)


def test_a_shard_is_sorted_in_groups_of_bounded_size():
    pick = np.random.default_rng(3)
    found = np.zeros(4000, SEGMENT)
    found["anchor"] = pick.integers(0, 1 << 63, 1000, dtype=np.uint64)[pick.integers(0, 1000, 4000)]
    found["content"], found["start"], found["size"] = np.arange(4000), np.arange(4000), 5
    texts = np.repeat(np.arange(4000) % 251, 5).astype(np.uint8)
    pieces = ((found[i: i + 50], texts[5 * i: 5 * i + 250]) for i in range(0, 4000, 50))
    groups = list(anchor_groups(pieces, 1, 20_000))
    assert max(own.nbytes + text.nbytes for own, text in groups) <= 20_000
    assert sorted(np.concatenate([own["start"] for own, _ in groups])) == list(range(4000))
    assert sum(len(np.unique(own["anchor"])) for own, _ in groups) == len(np.unique(found["anchor"]))
    for own, text in groups:
        assert (text == np.repeat(own["start"] % 251, 5)).all()


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
