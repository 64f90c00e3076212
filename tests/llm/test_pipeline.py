from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, matches string, toxicity int, size int, row int"


def make_folder(spark, path):
    """Made-up documents: calm and abusive ones, copies, a benchmark passage and odd rows."""
    body = lambda i: " ".join(f"word{(i * 37 + j * j * (i % 13 + 1)) % 997}" for j in range(60))
    passage = "what is the capital of the land beyond the seven hills"
    rows = [(i, body(i) + (" fouling " if i % 5 == 0 else "")) for i in range(300)]
    rows += [(1000 + i, body(1)) for i in range(40)] + [(2000, body(901) + " " + passage + "."), (None, None), (None, ""), (3, body(3))]
    rows = [(i, t, None if t is None else "en", f"s{(i or 0) % 4}" if t else None, len(t or ""), "mine", 1, None, 2) for i, t in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return rows


def test_each_stage_takes_effect(spark, tmp_path):
    rows = make_folder(spark, tmp_path)
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    names, kept = documents.columns, [Counter(r[0] for r in rows)]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, documents, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        documents = spark.read.parquet(f"{tmp_path}/{number}")
        assert documents.columns == names or number == 4
        kept.append(Counter(r[0] for r in documents.select("doc_id").collect()))
    toxic, single, clean, mixed, sharded = kept[1:]
    assert all(i % 5 for i in toxic if i is not None and i < 300) and toxic.total() == len(rows) - 60
    assert not any(i in single for i in range(1000, 1040)) and single[3] == 1
    assert single[2000] == 1 and clean == single - Counter([2000])
    assert set(mixed) <= set(clean) and max(mixed.values()) <= 3
    assert sharded == mixed
    sizes = documents.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()
    assert max(r.n for r in sizes) - min(r.n for r in sizes) <= 1


def test_empty_documents(spark, tmp_path):
    make_folder(spark, tmp_path)
    documents = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, str(tmp_path)).count() == 0
