"""The jobs' columns against plain Python, over small tables with odd rows."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from claimlens.llm import jobs

SPACED = r"[^\x20\x09-\x0D]+"
LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts():
    rng = np.random.default_rng(3)
    words = ["The", "été", "x#1", "a&b", "end.", "naïve", "日本"] + [f"word{i}" for i in range(60)]
    made = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 150, 40)]
    passage = " ".join(rng.choice(words, 60))
    shared = [f"{made[i]} {passage} {made[i + 1]}" for i in range(0, 8, 2)]
    lines = ["one line\n\none line\n \nanother\none line", "again and again and again and again", "ab" * 200, "\n\t ", "", None, None]
    return [*made, *shared, *lines, made[3], made[3], made[5] + " more", "One", "one"]


@pytest.fixture(scope="module")
def documents():
    sources = ["web", "books", None, "code", "web", "web"]
    return [{"doc_id": 3 * i + 1, "text": t, "lang": [None, "en", "fr"][i % 3], "source": sources[i % 6], "n_chars": None if t is None else len(t)}
            for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def benchmark(documents):
    words = re.findall(LETTERS, documents[2]["text"] + " " + documents[7]["text"])
    return [(1, " ".join(words[:15]).upper()), (2, "one, line!"), (3, "never seen before"), (10, None), (11, "..."), (12, documents[9]["text"])]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, documents, benchmark):
    path = tmp_path_factory.mktemp("tables")
    pq.write_table(pa.Table.from_pylist(documents), path / "documents.parquet")
    pq.write_table(pa.table({"item_id": [i for i, _ in benchmark], "text": [t for _, t in benchmark]}), path / "benchmark.parquet")
    pq.write_table(pa.table({"page_id": [2 * d["doc_id"] for d in documents], "url": ["http://h/"] * len(documents),
                             "html": [d["text"] for d in documents]}), path / "pages.parquet")
    return str(path)


def result(frame, key="doc_id"):
    return {r[key]: r.asDict() for r in frame.collect()}


def check(frame, expected, key="doc_id"):
    """Every expected row and column, and no other row."""
    rows = result(frame, key)
    assert rows.keys() == expected.keys()
    for k, columns in expected.items():
        assert {c: rows[k][c] for c in columns} == columns


def test_text_without_repeats(spark, folder, documents):
    seen, expected = set(), {}
    for d in documents:
        data = (d["text"] or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - 99):
            if data[i: i + 100] in seen:
                gone[i + 1: i + 101] = True
            seen.add(data[i: i + 100])
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        expected[d["doc_id"]] = {"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": int((gone[1:] & ~gone[:-1]).sum()),
                                 "kept_sha256": hashlib.sha256(kept).hexdigest()}
    assert sum(e["n_spans"] for e in expected.values()) > 5
    check(jobs.text_without_repeats(spark, folder), expected)


def test_source_mix(spark, folder, documents):
    sizes = {d["doc_id"]: len(re.findall(SPACED, d["text"] or "")) for d in documents}
    own = Counter()
    for d in documents:
        own[d["source"]] += sizes[d["doc_id"]]
    weights = dict(zip(sorted(own, key=lambda s: (s is None, s or "")), (5, 2, 1, 5)))
    free, left, targets = set(own), sum(own.values()), {}
    while free:
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if shares[s] > 3 * own[s]}
        if not over:
            targets.update(shares)
            break
        targets.update({s: 3 * own[s] for s in over})
        left -= sum(3 * own[s] for s in over)
        free -= over
    rows, taken = result(jobs.source_mix(spark, folder)), Counter()
    assert rows.keys() == sizes.keys()
    for d in documents:
        r = rows[d["doc_id"]]
        assert (r["size"], r["source_size"]) == (sizes[d["doc_id"]], own[d["source"]])
        assert math.isclose(r["target"], targets[d["source"]]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[d["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 2 * max(sizes.values()) for s in own)
    assert result(jobs.source_mix(spark, folder)) == rows


def test_contaminated_documents(spark, folder, documents, benchmark):
    windows = {}
    for item, text in benchmark:
        words = re.findall(LETTERS, lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i: i + 10]), set()).add(str(item))
    expected = {}
    for d in documents:
        words, hit, items = re.findall(LETTERS, lower(d["text"])), set(), set()
        for window, of in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i: i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= of
        expected[d["doc_id"]] = {"n_words": len(words), "n_hit": len(hit), "n_items": len(items), "contaminated": bool(hit),
                                 "items_sha256": hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()}
    assert sum(e["contaminated"] for e in expected.values()) > 3
    check(jobs.contaminated_documents(spark, folder), expected)


def test_document_shards(spark, folder, documents):
    rows = result(jobs.document_shards(spark, folder))
    assert rows.keys() == {d["doc_id"] for d in documents}
    for d in documents:
        data, r = (d["text"] or "").encode(), rows[d["doc_id"]]
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "rows", None)
    counts = Counter(r["shard"] for r in rows.values())
    assert set(counts) <= set(range(24)) and max(counts.values()) - min(counts[s] for s in range(24)) <= 1
    assert {(r["shard"], r["slot"]) for r in rows.values()} == {(s, i) for s, n in counts.items() for i in range(n)}


def test_document_perplexity(spark, folder, documents):
    held = {d["doc_id"]: zlib.crc32(str(d["doc_id"]).encode()) % 7 == 2 for d in documents}
    tokens = {d["doc_id"]: re.findall(SPACED, lower(d["text"])) + [None] for d in documents}
    counts = Counter(t for d, own in tokens.items() if not held[d] for t in own)
    total = sum(counts.values())
    rows = result(jobs.document_perplexity(spark, folder))
    assert rows.keys() == tokens.keys() and any(held.values())
    for d, own in tokens.items():
        r = rows[d]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[d], len(own), sum(t in counts for t in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel_tol=1e-9)
        assert r["score"] < 0


def test_document_quality(spark, folder, documents):
    expected = {}
    for d in documents:
        text = d["text"] or ""
        words, lines, repeated = re.findall(SPACED, text), [x for x in text.split("\n") if re.search(SPACED, x)], set()
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        for i, w in enumerate(windows):
            repeated.update(range(i, i + 3) if often[w] > 1 else ())
        expected[d["doc_id"]] = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
                                 "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
                                 "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words)}
    frame = jobs.document_quality(spark, folder).cache()
    check(frame, expected)
    assert not any(r["kept"] and r["base_failed"] for r in frame.collect())


def test_near_duplicate_documents(spark, folder, documents):
    prints = {}
    for d in documents:
        words = re.findall(SPACED, lower(d["text"]))
        shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[d["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {d: d for d in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                least[a] = least[b] = min(least[a], least[b])
    check(jobs.near_duplicate_documents(spark, folder),
          {d: {"fingerprint": f"{p:016x}", "component_id": least[d]} for d, p in prints.items()})


def test_page_archives(spark, folder, documents):
    first, expected = {}, {}
    for d in documents:
        page, data = 2 * d["doc_id"], (d["text"] or "").encode()
        response = first.setdefault(data, page)
        expected[page] = {"payload_bytes": len(data), "payload_digest": base64.b32encode(hashlib.sha1(data).digest()).decode(),
                          "record_type": "response" if response == page else "revisit", "refers_to": None if response == page else response}
    check(jobs.page_archives(spark, folder), expected, "page_id")
