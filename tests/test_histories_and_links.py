"""Statuses in force, conformance, sequences, activity, linkage, reserve ranges and settlement speed over made-up rows."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.operators import hazards, linkage
from claimlens.operators.as_of import in_force_each, payout_status_in_force
from claimlens.operators.conformance import STANDARD, workflow_conformance
from claimlens.operators.reserve_range import reserve_range
from claimlens.operators.sequences import frequent_status_sequences, status_paths
from claimlens.plans.activity import active_claims_by_period, update_activity
from claimlens.plans.incremental import distinct_transitions
from claimlens.plans.reference_sql import sql_text
from claimlens.schemas import CLAIMS, PAYOUTS, SCHEMAS, STATUS_LOG
from compare import check_against_sql, duck, same_rows

UTC = dt.timezone.utc
CATEGORIES = [*STANDARD, "settled", "Closed", "Action Required", " Settled", None]


def at(hours):
    return None if hours is None else dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=hours)


def transitions(count=900):
    """Rows of (claim, hours, category, label) with ties, repeats, nulls and one claim that has half of them."""
    pick = random.Random(2)
    rows = [(pick.choice(["hot", *"abcdefghij", "lone", None]) if i % 2 else "hot", pick.choice([None, *range(0, 4000, 7)]),
             pick.choice(CATEGORIES), pick.choice(["x", "y", None])) for i in range(count)]
    return rows + rows[:100] + [("planned", i, step, "") for i, step in enumerate(STANDARD)] + [("blank", 1, None, None)]


def log(spark, rows):
    return spark.createDataFrame([(c, "r", at(h), "auto", category, label, at((h or 0) + 5 + i % 500)) for i, (c, h, category, label) in enumerate(rows)],
                                 SCHEMAS[STATUS_LOG]).repartition(3)


def histories(rows):
    """Each claim's distinct (hours, category, label) in order, nulls first."""
    out = defaultdict(set)
    for claim, hours, category, label in rows:
        if claim is not None and hours is not None:
            out[claim].add((hours, category, label))
    first = lambda v: (v is not None, v or "")
    return {claim: sorted(steps, key=lambda s: (s[0], first(s[1]), first(s[2]))) for claim, steps in out.items()}


def test_status_in_force_equals_looking_it_up(spark):
    rows, pick = transitions(), random.Random(3)
    claims = [("hot", "r1"), ("hot", "r1"), ("a", "r1"), ("b", "r2"), ("never", "r3"), (None, "r4"), ("c", None)]
    paid = [(pick.choice(["r1", "r2", "r3", "r4", "R1", None]), f"p{i}", pick.choice([None, -5, *range(0, 4100, 7)])) for i in range(400)] * 2
    table = spark.createDataFrame([(c, r, *[None] * 8) for c, r in claims], SCHEMAS[CLAIMS])
    payouts = spark.createDataFrame([(r, None, at(h), p, "Completed", 1.5, at(0)) for r, p, h in paid], SCHEMAS[PAYOUTS])
    known, expected = histories(rows), []
    for reference, payment, hours in paid:
        for claim in sorted({c for c, r in claims if r == reference is not None and c}) or [None]:
            before = [s for s in known.get(claim, ()) if hours is not None and s[0] <= hours]
            since, category, label = before[-1] if before else (None, None, None)
            expected.append((reference, payment, "Completed", at(hours), 1.5, claim, category, label, at(since)))
    got = payout_status_in_force(table, log(spark, rows), payouts, chunk_seconds=86_400 * 9)
    same_rows(got.collect(), expected)


def test_states_of_several_tables_are_looked_up_together(spark):
    pick = random.Random(4)
    times = lambda count: [(pick.choice(["hot", "a", "b", None]), pick.choice([None, *range(0, 900, 6)])) for _ in range(count)]
    events, colours, sizes = times(150), [(*t, pick.choice(["red", "blue"])) for t in times(90)], [(*t, pick.randrange(9)) for t in times(60)]
    table = lambda rows, kind: spark.createDataFrame([(k, at(h), s) for k, h, s in rows], f"id string, at timestamp, state {kind}")
    asked = spark.createDataFrame([(k, at(h), i) for i, (k, h) in enumerate(events)], "id string, at timestamp, n int")

    def latest(states, key, hours):
        found = [(h, s) for k, h, s in states if k == key is not None and None not in (h, hours) and h <= hours]
        return (at(max(found)[0]).timestamp(), max(found)[1]) if found else None
    found = in_force_each(asked, {"colour": table(colours, "string"), "size": table(sizes, "int")}, "id", "at", chunk_seconds=86_400 * 5)
    told = lambda state: state and (state.since.timestamp(), state.state)
    assert {r.n: (told(r["colour"]), told(r["size"])) for r in found.collect()} == {
        i: (latest(colours, k, h), latest(sizes, k, h)) for i, (k, h) in enumerate(events)}
    # one shuffle for the events, one for the chunks, and two to carry states from chunk to chunk
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") <= 4


def test_status_in_force_equals_reference_sql(spark, sf0001):
    check_against_sql(jobs.payout_status_in_force(spark, sf0001), duck(sf0001), sql_text("payout_status_in_force"))


def longest_match(path, standard):
    """Length of the longest common subsequence, by the usual table."""
    best = [[0] * (len(standard) + 1) for _ in range(len(path) + 1)]
    for i, j in itertools.product(range(len(path)), range(len(standard))):
        same = path[i] is not None and path[i].lower() == standard[j].lower()
        best[i + 1][j + 1] = best[i][j] + 1 if same else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_conformance_equals_alignment(spark):
    rows = transitions()
    got = {r["claim_id"]: tuple(r)[1:] for r in workflow_conformance(distinct_transitions(log(spark, rows))).collect()}
    expected = {}
    for claim, steps in histories(rows).items():
        matched = longest_match([s[1] for s in steps], STANDARD)
        expected[claim] = (len(steps), matched, len(steps) - matched, 6 - matched, len(steps) + 6 - 2 * matched)
    assert got == expected and got["planned"] == (6, 6, 0, 0, 0) and len({g[1] for g in got.values()}) > 2


def test_sequences_equal_counting(spark):
    pick = random.Random(5)
    rows = [(f"c{i}", h, pick.choice(["A", "B", "C", None]), "") for i in range(30) for h in range(pick.randint(0, 7))]
    logs = distinct_transitions(log(spark, rows + rows[:20] + [("loop", h, "AB"[h % 2], "") for h in range(200)]))
    paths = {r["ClaimId"]: r["path"] for r in status_paths(logs).collect()}
    steps = histories(rows)
    for claim, path in paths.items():
        if claim != "loop":
            assert path == [k for k, _ in itertools.groupby(s[1] for s in steps[claim] if s[1])]

    def contains(path, sequence):
        rest = iter(path)
        return all(step in rest for step in sequence)
    expected = {}
    for length in range(2, 8):
        for sequence in itertools.product("ABC", repeat=length):
            claims = sum(contains(path, sequence) for path in paths.values())
            if 10 * claims >= len(paths):
                expected[sequence] = (claims, pytest.approx(100 * claims / len(paths)))
    got = {tuple(r["sequence"]): (r["claims"], r["support_pct"]) for r in frequent_status_sequences(logs).collect()}
    assert got == expected and ("A", "A") in got


def test_activity_of_any_period_comes_from_daily_summaries(spark, tmp_path):
    rows = [(f"c{i % 3000}" if i % 50 else None, (i * 37) % 9000, "A", "") for i in range(20_000)]
    logs = log(spark, rows)
    path = str(tmp_path / "activity")
    update_activity(spark, logs.filter(F.col("IngestedAt") < F.lit(dt.datetime(2024, 6, 1, tzinfo=UTC))), path, unit="month")
    got = active_claims_by_period(update_activity(spark, logs, path, unit="month")).collect()
    again = active_claims_by_period(update_activity(spark, logs, path, unit="month")).collect()
    assert sorted(got) == sorted(again)

    starts = {"day": lambda d: d, "week": lambda d: d - dt.timedelta(days=d.weekday()), "month": lambda d: d.replace(day=1),
              "quarter": lambda d: d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1), "year": lambda d: d.replace(month=1, day=1)}
    count, claims = defaultdict(int), defaultdict(set)
    for claim, hours, *_ in rows:
        for grain, start in starts.items():
            count[grain, start(at(hours).date())] += 1
            claims[grain, start(at(hours).date())] |= {claim} - {None}
    assert {(r["grain"], r["period_start"]): r["transitions"] for r in got} == count
    for r in got:
        exact = len(claims[r["grain"], r["period_start"]])
        assert abs(r["approx_claims"] - exact) <= 0.05 * exact


def people():
    """Invented claimants: (claim, first name, last name, birth date, email, phone, postcode)."""
    pick, out = random.Random(7), []
    for i in range(120):
        person = [f"Ann-{i % 9}", f"Lee{i}", dt.date(1980, 1, 1 + i % 28), f"mail{i}@example.com", f"0555 000{i:04}", f"AB{i % 30}"]
        for copy in range(pick.choice([1, 1, 2, 3])):
            row = [pick.choice([v, v, v, None]) for v in person]
            row[1] = row[1] and pick.choice([row[1], row[1].upper(), f" {row[1]} "])
            out.append((f"{pick.randrange(1 << 30):08x}", *row))
    return out + [("x1", "", " ", None, "None@Example.com", "0555-0000000", "-"), ("x2", "", "", None, "none@example.com", "05550000000", "")]


def test_linkage_equals_comparing_all_pairs(spark):
    rows = people()

    def plain(i, value):
        if value is None or i == 2:
            return value
        value = "".join(value.lower().replace("-", "").split())
        return None if value in ("", "none@example.com", "05550000000") else value
    known = [(r[0], [plain(i, v) for i, v in enumerate(r[1:])]) for r in rows]
    pairs = {}
    for (a, x), (b, y) in itertools.combinations(sorted(known), 2):
        agree = [None if u is None or v is None else u == v for u, v in zip(x, y)]
        if agree[3] or agree[4] or (agree[2] and agree[5]):
            pairs[a, b] = agree
    share, m, u = 0.5, [0.9] * 6, [0.1] * 6

    def weight(agree):
        match, other = share, 1 - share
        for i, same in enumerate(agree):
            if same is not None:
                match, other = match * (m[i] if same else 1 - m[i]), other * (u[i] if same else 1 - u[i])
        return match / (match + other)
    for _ in range(25):
        w = {p: weight(a) for p, a in pairs.items()}
        share = sum(w.values()) / len(w)
        rates = [[sum(f(w[p]) for p, a in pairs.items() if a[i]) / sum(f(w[p]) for p, a in pairs.items() if a[i] is not None) for i in range(6)]
                 for f in (lambda x: x, lambda x: 1 - x)]
        m, u = rates
    table = spark.createDataFrame(rows, "ClaimId string, FirstName string, LastName string, BirthDate date, Email string, Phone string, Postcode string")
    found, model = linkage.linked_claimants(linkage.candidate_pairs(table))
    got = {(r[0], r[1]): r[2] for r in found.collect()}
    assert len(pairs) > 50 and got == {p: pytest.approx(weight(a), abs=1e-9) for p, a in pairs.items()}
    assert model.share == pytest.approx(share)
    groups = defaultdict(set)
    for r in linkage.claimant_groups(found).collect():
        groups[r["group_id"]].add(r["claim_id"])
    assert all({a, b} <= next(g for g in groups.values() if a in g) for (a, b), p in got.items() if p >= 0.9)
    assert linkage.linked_claimants(linkage.candidate_pairs(table.limit(0)))[0].count() == 0


def test_reserve_range_follows_the_payouts(spark):
    losses = [dt.date(2023, 11, 5), dt.date(2024, 2, 1), dt.date(2024, 5, 1)]
    claims = spark.createDataFrame([(f"c{i}", f"r{i}", *[None] * 5, d, None, None) for i, d in enumerate(losses)], SCHEMAS[CLAIMS])
    paid = [("r0", -1000, 2.0)] * 300 + [("r0", 10, 1.0)] * 300 + [("r1", 1000, 3.0)] * 200 + [("r1", 2500, 1.0)] * 200 + [("r2", 3300, 5.0)] * 4
    payouts = spark.createDataFrame([(r, None, at(h), "p", "Completed", a, at(0)) for r, h, a in paid], SCHEMAS[PAYOUTS])
    got = {r["loss_quarter"]: tuple(r)[1:] for r in reserve_range(claims, payouts, as_of=dt.date(2024, 6, 30)).collect()}
    assert got[dt.date(2023, 10, 1)] == (0.0, 0.0, 0.0, 0.0)
    draw = np.random.default_rng(0)
    a, b, c, d, e = (amount * draw.poisson(n, 40_000) for amount, n in ((2, 300), (1, 300), (3, 200), (1, 200), (5, 4)))
    # known at ages 0 to 2: a, a + b, a + b; c, c + d; e
    latest = e * ((a + b + c + d) / (a + c)) - e
    reserve, *spread = got[dt.date(2024, 4, 1)]
    assert reserve == pytest.approx(20 * 1700 / 1200 - 20, abs=0.01)
    for value, p, off in zip(spread, (0.05, 0.5, 0.95), (0.04, 0.1, 0.04)):
        assert np.quantile(latest, max(p - off, 0)) <= value <= np.quantile(latest, min(p + off, 1))
    again = reserve_range(claims.repartition(3), payouts.repartition(5), as_of=dt.date(2024, 6, 30)).collect()
    assert {r["loss_quarter"]: tuple(r)[1:] for r in again} == got


def test_hazards_maximise_the_partial_likelihood(spark):
    pick, x, duration, settled = random.Random(4), [], [], []
    rows, claims = [], []
    for i in range(300):
        vertical, kind, covered = pick.choice(["Pet", "pet ", "Cyber"]), pick.choice(["Theft", "Loss", None]), pick.random() < 0.7
        days = min(170, int(pick.expovariate(1 / (40 if vertical == "Cyber" else 15))) + 1)
        end = pick.choice(["Settled", "Settled", "Closed", None])
        rows += [(f"c{i}", 0, "Submitted", "")] + ([(f"c{i}", 24 * days, end, "")] * 2 if end else [])
        claims.append((f"c{i}", "r", "q", vertical, "Open", kind, *[dt.date(2024, 1, 5 if covered else 1)] * 2, dt.date(2024, 1, 2), dt.date(2024, 2, 1)))
        x.append([covered, covered, kind == "Loss", kind == "Theft", vertical == "Cyber", vertical != "Cyber"])
        duration.append(days if end else 181)
        settled.append(end == "Settled")
    x, duration, settled = np.array(x, float), np.array(duration), np.array(settled)
    got = hazards.settlement_speed_factors(spark.createDataFrame(claims + claims[:9], SCHEMAS[CLAIMS]), log(spark, rows), as_of=dt.date(2024, 6, 30)).collect()
    assert [r["factor"] for r in got] == ["loss in cover", "report in cover", "type: loss", "type: theft", "vertical: cyber", "vertical: pet"]
    assert [r["claims"] for r in got] == x.sum(0).tolist() and [r["settled"] for r in got] == x[settled].sum(0).tolist()
    beta = np.log([r["hazard_ratio"] for r in got])
    slope = -beta
    for i in np.flatnonzero(settled):
        at_risk = duration >= duration[i]
        risk = np.exp(x[at_risk] @ beta)
        slope = slope + x[i] - risk @ x[at_risk] / risk.sum()
    # the likelihood is concave, so no slope means the greatest value
    assert np.abs(slope).max() < 1e-6 and beta[4] < beta[5]
