import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from claimlens.llm import collocations as module
from claimlens.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def slow_collocations(rows, longest, least, first):
    total, count = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i: i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    found = {}
    for (lang, *words), a in candidates.items():
        inside = any(lang == other[0] and len(other) > len(words) + 1 and b >= a and words == list(other[i: i + len(words)])
                     for other, b in candidates.items() for i in range(1, len(other)))
        if not inside:
            cuts = [(count[(lang, *words[:k])], count[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * total[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score)
            for lang, phrases in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:first])}


def texts():
    pick = random.Random(3)
    words = [*"abcdefg", "É", "Zoë", "x-1", "(q)", "\x00", "\x1f"]
    out = [(None, "en"), ("", None), (" .,\n", "en"), ("one", None), ("Of Course\tof  course. of\ncourse", "und"), ("a b c d e " * 3000, "de")]
    for _ in range(400):
        body = "".join(pick.choice(words) + pick.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\r\n"]) for _ in range(pick.randint(0, 60)))
        out.append((body + pick.choice(["", "by and large a b", "New York City"]), pick.choice(["en", "en", "de", None, "und", ""])))
    return out


def test_phrases_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "COMMON", 300)
    rows = [(i, *row, "mine", "7") for i, row in enumerate(texts() * 2)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = slow_collocations([row[1:3] for row in rows], 5, 20, 50)
    assert len(expected) > 100
    assert set(map(tuple, collocations(table, least=20, first=50).collect())) == expected


def test_small_stretches_and_a_full_bitmap_change_nothing(monkeypatch):
    rows = texts()
    batch = pa.record_batch([pa.array([lang or "und" for _, lang in rows]), pa.array([text for text, _ in rows])], ["lang", "text"])

    full = np.full(1 << module.FILTER_BITS - 6, (1 << 64) - 1, np.uint64)

    def counted():
        out = Counter()
        for length, bitmaps in ((1, ()), (3, (full, full))):
            for stripes in module._stripes(length, *bitmaps)(iter([batch])):
                for s in stripes.to_pylist():
                    out.update({(s["lang"], s["prefix"], word): int(n) for word, n in zip(s["words"].split(" "), s["counts"].split(" "))})
        return out

    whole = counted()
    assert whole["de", "", ""] > 15000 and whole["de", "a b", "c"] >= 3000
    monkeypatch.setattr(module, "STRETCH", 100)
    monkeypatch.setattr(module, "PENDING", 50)
    assert counted() == whole


def test_a_task_sends_a_row_for_each_bundle_not_for_each_prefix():
    texts = [" ".join(f"w{i * j % 997}" for j in range(200)) for i in range(1, 200)]
    batch = pa.record_batch([pa.array(["en", "de"] * 99 + ["en"]), pa.array(texts)], ["lang", "text"])
    full = SimpleNamespace(value=np.full(1 << module.FILTER_BITS - 6, (1 << 64) - 1, np.uint64))
    sent = pa.Table.from_batches(module._counter(2, 8, [full, full])(iter([batch])))
    assert sent.num_rows == 2 * 8

    expected = Counter()
    for lang, text in zip(batch["lang"].to_pylist(), texts):
        words = text.split(" ")
        expected.update(zip([lang] * len(words), words, words[1:]))
    found = {}
    for i in range(sent.num_rows):
        for r in module._merger(2)(pa.concat_tables([sent[i: i + 1]] * 2)).to_pylist():
            found[r["lang"], r["prefix"], r["word"]] = r["n"] // 2
    assert found == expected


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
