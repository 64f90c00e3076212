"""Sampling, clusters, the workflow chain and approximations against brute-force answers."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.jobs import raw_tables
from claimlens.operators import graph
from claimlens.operators.graph import connected_components, linked_claim_clusters
from claimlens.operators.markov import absorption_probabilities, expected_steps_to_terminal, status_moves
from claimlens.operators.sampling import claim_audit_sample
from compare import duck


def test_stratified_sample_sizes_and_reproducibility(spark, sf001):
    claims = raw_tables(spark, sf001)["raw_claims"]
    a = claim_audit_sample(claims, fraction=0.01, seed=11).collect()
    b = claim_audit_sample(claims, fraction=0.01, seed=11).collect()
    c = claim_audit_sample(claims, fraction=0.01, seed=12).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)
    strata = defaultdict(set)
    for r in claims.groupBy("ClaimId").agg(F.min("InsuranceVertical").alias("v")).collect():
        strata[r.v].add(r.ClaimId)
    got = defaultdict(list)
    for r in a:
        got[r.insurance_vertical].append(r.claim_id)
    for v, ids in strata.items():
        assert len(got[v]) == math.ceil(0.01 * len(ids))
        assert set(got[v]) <= ids and len(set(got[v])) == len(got[v])


def test_sample_with_tiny_buckets_matches_exact_rank(spark):
    # Invented units spread over two strata, one NULL.
    from claimlens.operators.sampling import stratified_sample
    rows = [(f"u{i:04d}", None if i % 3 == 0 else "A") for i in range(3000)]
    units = spark.createDataFrame(rows, "unit string, stratum string")
    got = stratified_sample(units, "unit", "stratum", fraction=0.05, seed=3)
    keyed = units.withColumn("k", F.xxhash64(F.lit(3), F.col("unit")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)))
    exact = []
    for stratum in (None, "A"):
        part = sorted((r.k, r.unit) for r in keyed.collect() if r.stratum == stratum)
        exact += [(u, stratum) for _, u in part[:math.ceil(0.05 * len(part))]]
    assert sorted(got.collect(), key=str) == sorted(exact, key=str)


def test_clusters_match_union_find(spark, sf001):
    claims = raw_tables(spark, sf001)["raw_claims"]
    rows = claims.select("ClaimId", "ClaimReference", "QuoteId").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        find(r.ClaimId)
        for key in (("r", r.ClaimReference), ("q", r.QuoteId)):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(r.ClaimId)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = r.ClaimId
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    expected = sorted((n, min(c), len(c)) for c in comps.values() if len(c) >= 2 for n in c)
    got = sorted(tuple(r) for r in linked_claim_clusters(claims).collect())
    assert got == expected


def _brute_chain(moves):
    terminal = {"closed", "declined", "settled", "withdrawn", "invalid", "duplicate complaint"}
    states = sorted({m[0] for m in moves} | {m[1] for m in moves})
    out = defaultdict(float)
    for a, b, n in moves:
        if a not in terminal:
            out[(a, b)] += n
    transient = sorted({a for (a, _) in out})
    idx = {s: i for i, s in enumerate(states)}
    p = np.eye(len(states))
    for s in transient:
        p[idx[s], idx[s]] = 0.0
    tot = defaultdict(float)
    for (a, _), n in out.items():
        tot[a] += n
    for (a, b), n in out.items():
        p[idx[a], idx[b]] += n / tot[a]
    # Absorption by repeated squaring of the chain with absorbing states made sticky.
    q = p.copy()
    for _ in range(40):
        q = q @ q
    return transient, [s for s in states if s not in transient], q, idx


def test_absorption_matches_power_iteration(spark, sf001):
    steps = jobs.pipeline(spark, sf001, corrected=True).steps
    moves_df = status_moves(steps)
    moves = [tuple(r) for r in moves_df.collect()]
    transient, absorbing, q, idx = _brute_chain(moves)
    got = {(r.from_state, r.absorbing_state): r.probability for r in absorption_probabilities(moves_df).collect()}
    for s in transient:
        for a in absorbing:
            want = q[idx[s], idx[a]]
            assert got.get((s, a), 0.0) == pytest.approx(want, abs=1e-9)
    expected = {r.from_state: r.expected_moves for r in expected_steps_to_terminal(moves_df).collect()}
    assert set(expected) == set(transient)
    assert all(v is None or v >= 1.0 for v in expected.values())


def test_approximations_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute("SELECT CurrentStatusCategory, count(DISTINCT ClaimId) FROM raw_claim_logs GROUP BY 1").fetchall())
    for r in jobs.approx_distinct_claims_by_status(spark, sf001).collect():
        assert abs(r.approx_claims - exact[r.status_category]) <= 0.05 * exact[r.status_category]
    counts = con.execute("SELECT CurrentStatusLabel, count(*) FROM raw_claim_logs WHERE CurrentStatusLabel IS NOT NULL "
                         "GROUP BY 1 ORDER BY 2 DESC").fetchall()
    n = sum(c for _, c in counts)
    c20 = counts[19][1] if len(counts) >= 20 else 0
    top = {r.status_label: r.approx_rows for r in jobs.approx_top_status_labels(spark, sf001).collect()}
    truth = dict(counts)
    assert len(top) == min(20, len(counts))
    for label, c in counts:
        if c > c20 + 0.002 * n:
            assert label in top
    for label, approx in top.items():
        assert abs(approx - truth[label]) <= 0.001 * n
        assert truth[label] >= c20 - 0.002 * n


def test_clusters_on_built_rows(spark):
    # Invented claims: A-B share a reference, B-C share a quote (chain A-B-C), D repeats itself
    # with NULL keys, E shares nothing, F-G share a quote and F appears twice.
    rows = [("A", "R1", "Q1"), ("B", "R1", "Q2"), ("C", "R3", "Q2"), ("D", None, None), ("D", None, None),
            ("E", "R5", "Q5"), ("F", "R6", "Q6"), ("F", "R6", "Q6"), ("G", "R7", "Q6")]
    claims = spark.createDataFrame(rows, "ClaimId string, ClaimReference string, QuoteId string")
    got = sorted(tuple(r) for r in linked_claim_clusters(claims).collect())
    assert got == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("F", "F", 2), ("G", "F", 2)]


def test_claims_that_share_nothing_take_no_part_in_the_search(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(graph, "connected_components", lambda edges, *ends: searched.append(edges.count()) or connected_components(edges, *ends))
    rows = [(f"C{i:03}", f"R{i}", f"Q{i}") for i in range(200)] + [("Z", "R7", None), ("Z", "R7", "Q9")]
    claims = spark.createDataFrame(rows, "ClaimId string, ClaimReference string, QuoteId string")
    got = sorted(tuple(r) for r in linked_claim_clusters(claims).collect())
    assert got == [("C007", "C007", 3), ("C009", "C007", 3), ("Z", "C007", 3)]
    assert searched == [2]


def test_chain_on_built_moves(spark):
    # Invented chain: from "a", half the moves go to "settled", half to "b"; from "b" all go back to
    # "a" once and to "declined" three times; moves out of terminal states are ignored.
    moves = spark.createDataFrame(
        [("a", "settled", 2), ("a", "b", 2), ("b", "a", 1), ("b", "declined", 3), ("settled", "a", 5)],
        "from_state string, to_state string, moves bigint")
    got = {(r.from_state, r.absorbing_state): r.probability for r in absorption_probabilities(moves).collect()}
    # h(a) = 1/2 + 1/2 h(b), h(b) = 1/4 h(a) for settled: h(a) = 4/7.
    assert got[("a", "settled")] == pytest.approx(4 / 7)
    assert got[("a", "declined")] == pytest.approx(3 / 7)
    assert got[("b", "settled")] == pytest.approx(1 / 7)
    steps = {r.from_state: r.expected_moves for r in expected_steps_to_terminal(moves).collect()}
    # t(a) = 1 + 1/2 t(b), t(b) = 1 + 1/4 t(a): t(a) = 12/7, t(b) = 10/7.
    assert steps["a"] == pytest.approx(12 / 7) and steps["b"] == pytest.approx(10 / 7)


def test_chain_with_a_closed_loop_has_no_certain_absorption(spark):
    # Invented chain where "x" and "y" only move between each other.
    moves = spark.createDataFrame([("x", "y", 1), ("y", "x", 1), ("a", "x", 1), ("a", "closed", 1)],
                                  "from_state string, to_state string, moves bigint")
    got = {(r.from_state, r.absorbing_state): r.probability for r in absorption_probabilities(moves).collect()}
    assert got == {("a", "closed"): pytest.approx(0.5)}
    steps = {r.from_state: r.expected_moves for r in expected_steps_to_terminal(moves).collect()}
    assert steps == {"a": None, "x": None, "y": None}
