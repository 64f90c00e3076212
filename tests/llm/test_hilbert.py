from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlens.llm.hilbert import hilbert_index, hilbert_shards, write_shards

SCHEMA = "doc_id long, place string, size int, slice string, shard string"


@pytest.mark.parametrize("axes,bits", [(2, 1), (2, 3), (3, 2), (3, 3), (4, 2)])
def test_curve_visits_every_cell_and_moves_one_step_at_a_time(spark, axes, bits):
    cells = spark.range(1 << axes * bits).select(
        *(F.shiftright("id", a * bits).bitwiseAND((1 << bits) - 1).alias(f"x{a}") for a in range(axes)))
    visited = sorted((r["at"], tuple(r)[:axes]) for r in cells.withColumn(
        "at", hilbert_index([F.col(f"x{a}") for a in range(axes)], bits)).collect())
    assert [at for at, _ in visited] == list(range(1 << axes * bits))
    for (_, here), (_, there) in zip(visited, visited[1:]):
        assert sum(abs(a - b) for a, b in zip(here, there)) == 1


def table(spark, n=1000):
    rows = [(i if i % 50 else None, None if i % 11 == 0 else f"p{i % 7}", i % 13 if i % 17 else None, "x", None) for i in range(n)]
    return spark.createDataFrame(rows + rows[:3] * 5, SCHEMA)


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = table(spark)
    got = hilbert_shards(rows.repartition(5), [F.col("place"), F.col("size")], 24).collect()
    assert len(got) == rows.count() == 1015
    counts = Counter(r["shard"] for r in got)
    assert sorted(counts) == list(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, i) for s, n in counts.items() for i in range(n)}
    along = [r["curve"] for r in sorted(got, key=lambda r: (r["shard"], r["slot"]))]
    assert along == sorted(along)


def test_shards_prune_by_every_dimension(spark):
    grid = spark.range(4096).select(F.col("id").alias("doc_id"), (F.col("id") % 64).alias("x"), F.floor(F.col("id") / 64).alias("y"))
    spans = (hilbert_shards(grid, [F.col("x"), F.col("y")], 16).groupBy("shard")
             .agg((F.max("x") - F.min("x") + 1).alias("x"), (F.max("y") - F.min("y") + 1).alias("y")).collect())
    assert all(r["x"] <= 32 and r["y"] <= 32 for r in spans)


def test_few_rows_and_written_files(spark, tmp_path):
    assert hilbert_shards(table(spark).limit(0), [F.col("place")], 24).count() == 0
    few = hilbert_shards(spark.createDataFrame([(1, None, None, None, None)] * 2, SCHEMA), [F.col("place")], 24)
    assert [r["slot"] for r in few.collect()] == [0, 0]
    write_shards(few, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
