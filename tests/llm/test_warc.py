import base64
import gzip
import hashlib
import io

from claimlens.llm.warc import read_archives, records, resolve_revisits, resolved_pages, write_archives

SCHEMA = "page_id long, url string, html string, digest string, page int"


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def pages():
    bodies = ["<p>é</p>", "", None, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 300_000, "\x00\r\n", "tail\r\n\r\n"]
    rows = [(i, f"http://h/{i} \r\nX: y" if i % 3 else None, bodies[i % len(bodies)], "mine", i) for i in range(40, 0, -1)]
    return rows + [rows[0]] * 3 + [(None, "u", "only", None, None), (None, "u", "tail\r\n\r\n", None, None)]


def test_round_trip_and_revisits(spark, tmp_path):
    rows = pages()
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(6), path)
    got = resolve_revisits(read_archives(spark, path)).collect()
    as_id = lambda x: None if x is None else int(x)
    assert sorted((str(as_id(r["page"])), r["digest"], r["payload_bytes"]) for r in got) == sorted(
        (str(r[0]), digest(r[2] or ""), len((r[2] or "").encode())) for r in rows)
    first = {}
    for page, _, html, *_ in rows:
        first[html or ""] = min(filter(None, (page, first.get(html or ""))), default=None)
    by_digest = {digest(k): v for k, v in first.items()}
    for d, page in by_digest.items():
        same = [r for r in got if r["digest"] == d]
        responses = [r for r in same if r["record_type"] == "response"]
        assert [as_id(r["page"]) for r in responses] == [page]
        assert all(as_id(r["response_page"]) == page for r in same if r["record_type"] == "revisit")
    assert len({r["record_id"] for r in got}) == len(rows)


def test_archives_are_plain_warc(spark, tmp_path):
    path = tmp_path / "archives"
    write_archives(spark.createDataFrame(pages(), SCHEMA), str(path))
    kinds = []
    for file in path.glob("part-*"):
        for fields, block in records(io.BufferedReader(gzip.open(file))):
            kinds.append(fields["warc-type"])
            assert block.startswith(b"HTTP/1.1 200 OK\r\n")
    assert len(kinds) == len(pages()) and kinds.count("response") == 7


def test_small_payloads_can_stay_responses(spark):
    rows = spark.createDataFrame([(1, "u", "ab", "", 0), (2, "u", "ab", "", 0), (3, "u", "abcd", "", 0), (4, "u", "abcd", "", 0)], SCHEMA)
    got = {r["page"]: r["refers_to"] is None for r in resolved_pages(rows, min_bytes=3).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False}


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_stay_small_enough_to_read(spark, tmp_path, monkeypatch):
    from claimlens.llm import warc
    monkeypatch.setattr(warc, "BYTES_PER_FILE", 1_000_000)
    write_archives(spark.createDataFrame(pages(), SCHEMA).coalesce(1), str(tmp_path / "archives"))
    sizes = [len(gzip.open(file).read()) for file in (tmp_path / "archives").glob("part-*")]
    assert len(sizes) > 10 and max(sizes) < 1_100_000
