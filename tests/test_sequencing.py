"""Sequencing gives the same result however a claim's time is cut into chunks."""

import time

import pytest
from pyspark.sql import functions as F

from claimlens.jobs import raw_tables
from claimlens.operators import sequencing as seq
from claimlens.operators.facts import payout_facts, status_steps
from compare import same_rows


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return raw_tables(spark, sf001)


LONG = 10**10  # seconds; all rows of a key in one chunk


@pytest.mark.parametrize("corrected", [False, True])
def test_steps_do_not_depend_on_the_chunks(raw, corrected):
    logs = raw["raw_claim_logs"]
    whole = status_steps(logs, corrected=corrected, as_of="2024-06-30", chunk_seconds=LONG)
    for seconds in (6 * 3600, seq.DEFAULT_CHUNK_SECONDS):
        same_rows(whole.collect(), status_steps(logs, corrected=corrected, as_of="2024-06-30", chunk_seconds=seconds).collect())


def test_payout_ranks_do_not_depend_on_the_chunks(raw):
    p = raw["raw_claim_payouts"]
    same_rows(payout_facts(p, with_rank=True, chunk_seconds=LONG).collect(),
              payout_facts(p, with_rank=True, chunk_seconds=3600).collect())


def test_later_minimum_equals_brute_force(spark, raw):
    logs = raw["raw_claim_logs"].filter(F.col("ClaimId").isNotNull() & F.col("TransitionDate").isNotNull())
    got = seq.min_over_later(logs.select("ClaimId", "TransitionDate", "IngestedAt"), "ClaimId",
                             "TransitionDate", "IngestedAt", "later", chunk_seconds=3600)
    a, b = logs.alias("a"), logs.alias("b")
    brute = (a.join(b, (F.col("a.ClaimId") == F.col("b.ClaimId"))
                    & (F.col("b.TransitionDate") > F.col("a.TransitionDate")), "left")
             .groupBy(F.col("a.ClaimId"), F.col("a.TransitionDate"), F.col("a.IngestedAt"))
             .agg(F.min("b.IngestedAt").alias("later")))
    # Rows repeated in all three columns collapse in the brute force; compare distinct rows.
    same_rows(got.distinct().collect(), brute.collect())


def test_steps_law(raw):
    steps = status_steps(raw["raw_claim_logs"], chunk_seconds=3600)
    bad = (steps.groupBy("claim_id").agg(F.count(F.lit(1)).alias("n"), F.max("step_sequence").alias("mx"),
                                         F.count_distinct("step_sequence").alias("d"))
           .filter((F.col("n") != F.col("mx")) | (F.col("n") != F.col("d"))))
    assert bad.count() == 0


def test_dominant_key_with_nulls_and_ties_matches_brute_force(spark):
    import datetime as dt
    import random
    from claimlens.operators.sequencing import KEY_MAX, KEY_MIN, KEY_ROWS, NEXT, PREV, RANK, SEQ, sequence_within
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    # Invented rows: claim "hot" owns most rows (spread over many hours, with NULL times and
    # repeated instants), "cold" a few, and a NULL claim id a few more.
    rows = []
    for i in range(600):
        t = None if i % 97 == 0 else base + dt.timedelta(minutes=rnd.randrange(0, 5000, 7))
        rows.append(("hot", t, f"c{i % 5}"))
    rows += [("cold", base + dt.timedelta(hours=h), "x") for h in (3, 1, 2, 2)]
    rows += [(None, base, "n"), (None, None, "n")]
    df = spark.createDataFrame(rows, "k string, t timestamp, tb string")
    by_key = {}
    for k, t, tb in rows:
        by_key.setdefault(k, []).append((t, tb))
    expected = []
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0] is not None, x[0] or base, x[1]))
        times = [t for t, _ in items]
        present = [t for t in times if t is not None]
        for i, (t, tb) in enumerate(items):
            rank = 1 + sum(1 for u in times if (u is None and t is not None) or (u is not None and t is not None and u < t))
            expected.append((k, t, tb, i + 1, times[i - 1] if i else None, times[i + 1] if i + 1 < len(times) else None,
                             rank, min(present) if present else None, max(present) if present else None, len(items)))
    cols = ["k", "t", "tb", SEQ, PREV, NEXT, RANK, KEY_MIN, KEY_MAX, KEY_ROWS]
    for seconds in (LONG, 3600, 60):
        got = sequence_within(df, "k", "t", ["tb"], chunk_seconds=seconds).collect()
        same_rows([tuple(r[c] for c in cols) for r in got], expected)


def test_later_minimum_of_a_very_large_claim(spark):
    n = 90_000
    rows = spark.range(n).select(F.lit("one").alias("k"), F.timestamp_seconds(F.col("id") + 1_700_000_000).alias("t"),
                                 ((F.col("id") * 7919) % n).alias("v"))
    started = time.monotonic()
    least = seq.min_over_later(rows, "k", "t", "v", "later").agg(F.sum("later"), F.count("later")).first()
    assert time.monotonic() - started < 30
    expected, running = 0, n
    for i in range(n - 1, 0, -1):
        running = min(running, i * 7919 % n)
        expected += running
    assert tuple(least) == (expected, n - 1)
