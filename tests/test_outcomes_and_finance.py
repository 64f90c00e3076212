"""Funnel, survival, notes, reconciliation, reserves and rewritten tables over made-up rows, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlens.operators import finance, outcomes
from claimlens.operators.facts import renamed_steps
from claimlens.operators.rollups import workflow_rollup
from claimlens.plans.canonical import master_changes, rebuild_canonical
from claimlens.plans.pipeline import Pipeline
from claimlens.schemas import CLAIMS, PAYOUTS, SCHEMAS, STATUS_LOG

DAY = dt.date(2024, 1, 1)


def at(day):
    return dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def claims(spark, *rows):
    """Rows of (claim, reference, quote, vertical, loss date)."""
    return spark.createDataFrame([(c, r, q, v, "Open", "Loss", DAY, loss, DAY, DAY) for c, r, q, v, loss in rows], SCHEMAS[CLAIMS])


def log(spark, *rows):
    """Rows of (claim, reference, day, category, label)."""
    return spark.createDataFrame([(c, r, at(d), "auto", cat, label, at(d)) for c, r, d, cat, label in rows], SCHEMAS[STATUS_LOG])


def payouts(spark, *rows):
    """Rows of (reference, quote, day, payment, status, amount)."""
    return spark.createDataFrame([(r, q, at(d), p, s, float(a) if a is not None else None, at(d)) for r, q, d, p, s, a in rows], SCHEMAS[PAYOUTS])


def test_handler_notes(spark):
    labels = ["Paid - called - twice", " - no base", "no note - ", "a - b", "a-b", None, "é - ß "]
    got = outcomes.handler_notes(log(spark, *(("a", "r", 0, "Closed", x) for x in labels))).collect()
    assert sorted((r.base_label, r.note, r.note_chars) for r in got) == [("Paid", "called - twice", 14), ("a", "b", 1), ("é", "ß ", 2)]


def test_milestone_funnel(spark):
    logs = log(spark, ("a", "r", 0, "Submitted", "x"), ("a", "r", 4, "Settled", "Not approved"), ("b", "r", 0, "Submitted", "x"), ("b", "r", 9, "Settled", "x"))
    facts = claims(spark, *((c, "r", "q", "Pet", DAY) for c in "abc")).select(F.col("ClaimId").alias("claim_id"), F.col("InsuranceVertical").alias("insurance_vertical"))
    got = {r.milestone: tuple(r)[2:] for r in outcomes.milestone_funnel(facts, workflow_rollup(renamed_steps(logs))).collect()}
    assert got["settled"] == (3, 2, pytest.approx(200 / 3), 6.5, 4)
    assert got["approved"] == (3, 1, pytest.approx(100 / 3), 4.0, 4) and got["paid"] == (3, 0, 0.0, None, None)


def test_survival_counts_open_claims_while_observed(spark):
    logs = log(spark, ("a", "r", 0, "Submitted", ""), ("a", "r", 2, "Closed", ""), ("a", "r", 2, "Closed", ""), ("b", "r", 0, "Submitted", ""),
               ("b", "r", 5, "Settled", ""), ("c", "r", 7, "Submitted", ""), ("d", "r", 20, "Closed", ""))
    got = outcomes.resolution_survival(claims(spark, *((c, "r", "q", "Pet", DAY) for c in "abc")), logs, as_of=dt.date(2024, 1, 11))
    # c is watched for 3 days: at risk on day 2, no longer on day 5
    assert sorted(map(tuple, got.collect())) == [("Pet", 2, 3, 1, pytest.approx(2 / 3)), ("Pet", 5, 1, 1, 0.0)]


def test_reconciliation_counts_each_payment_once(spark):
    rows = payouts(spark, ("R", "q", 0, "p1", "Completed", 10), ("r", "q", 1, "p1", "COMPLETED", 10), ("r", "q", 2, "p2", "completed", 5),
                   ("r", "q", 3, "p2", "Reversed", -5), ("r", "q", 4, None, "NOT_COMPLETED", 7), ("s", "q", 0, "p3", "Pending", None), (None, "q", 0, "p4", "Completed", 1))
    assert sorted(map(tuple, finance.reconciled_payouts(rows).collect())) == [("r", 32.0, 15.0, 5.0, 10.0), ("s", 0.0, 0.0, 0.0, 0.0)]


def test_orphans_find_their_claim(spark):
    known = claims(spark, ("a", "ra", "q1", "Pet", DAY), ("b", "rb", "q1", "Pet", DAY), ("c", None, "q2", "Pet", DAY))
    logs = log(spark, ("c", "rc", 0, "Submitted", ""), ("x", "rx", 0, "Submitted", ""))
    rows = payouts(spark, ("RA ", "q2", 0, "p", "Completed", 3), ("RA ", "q2", 0, "p", "Failed", 3), ("rc", None, 0, "p", "x", 1), (None, "q1", 0, "p", "x", 1),
                   ("rx", None, 0, "p", "x", 1), ("ra", "q1", 0, "p", "x", 1))
    got = {(r.claim_reference, r.quote_id): tuple(r)[2:] for r in finance.rematched_orphans(known, logs, rows).collect()}
    assert got == {("RA ", "q2"): ("reference", 1, "a", 2, 3.0), ("rc", None): ("log", 1, "c", 1, 0.0),
                   (None, "q1"): ("quote", 2, None, 1, 0.0), ("rx", None): (None, 0, None, 1, 0.0)}


def test_reserves_by_chain_ladder(spark):
    quarter = [dt.date(2023, 11, 5), dt.date(2024, 2, 1), dt.date(2024, 5, 1)]
    known = claims(spark, *((f"c{i}", f"r{i}", "q", "Pet", d) for i, d in enumerate(quarter)))
    rows = payouts(spark, ("r0", "q", -20, "p", "Completed", 100), ("r0", "q", 10, "p", "Completed", 50), ("r0", "q", 100, "p", "Completed", 30),
                   ("r1", "q", 40, "p", "Completed", 200), ("r1", "q", 120, "p", "Completed", 40), ("r2", "q", 130, "p", "Completed", 10), ("r2", "q", 130, "p", "Failed", 10))
    triangle = finance.paid_triangle(known, rows, as_of=dt.date(2024, 6, 30))
    # ages 0 to 1: (150 + 240) / (100 + 200) = 1.3; ages 1 to 2: 180 / 150 = 1.2
    got = sorted(map(tuple, finance.chain_ladder(triangle, finance.development_factors(triangle)).collect()))
    assert got == [(dt.date(2023, 10, 1), 180.0, 1.0, 180.0, 0.0), (dt.date(2024, 1, 1), 240.0, pytest.approx(1.2), 288.0, 48.0),
                   (dt.date(2024, 4, 1), 10.0, pytest.approx(1.56), 15.6, 5.6)]


def test_canonical_tables_do_not_change_when_rebuilt(spark, tmp_path):
    verticals = ["Car Rental", "Car Rental", "car  rental ", " Pet", "pet", None]
    tables = {CLAIMS: claims(spark, *((f"c{i % 5}", "r", "q", v, DAY) for i, v in enumerate(verticals))),
              STATUS_LOG: log(spark, ("a", "r", 0, "closed", ""), ("a", "r", 0, "Closed", ""), ("b", "r", 0, "Closed", "")),
              PAYOUTS: payouts(spark, ("r", "q", 0, "p", "Failed", 1))}
    report = {(r.column_name, r.raw_value): r.canonical_value for r in rebuild_canonical(tables, str(tmp_path / "a")).collect()}
    assert report["InsuranceVertical", "car  rental "] == "Car Rental" and report["InsuranceVertical", "pet"] == "Pet"
    once = {n: spark.read.parquet(str(tmp_path / "a" / f"{n}.parquet")) for n in tables}
    assert once[STATUS_LOG].count() == 2
    rebuild_canonical(once, str(tmp_path / "b"))
    for name, table in once.items():
        again = spark.read.parquet(str(tmp_path / "b" / f"{name}.parquet"))
        assert again.count() == table.count() and again.exceptAll(table).count() == 0


def test_changes_of_the_master(spark):
    known = claims(spark, ("a", "ra", "q", "Pet", DAY), ("b", "rb", "q", "Pet", DAY), ("b", "rb", "q", "Pet", DAY))
    logs = log(spark, ("a", "ra", 0, "Submitted", "x"), ("a", "ra", 40, "Submitted", "x"), ("b", "rb", 0, "Submitted", "x"))
    none = spark.createDataFrame([], SCHEMAS[PAYOUTS])
    month = lambda m: dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc)
    got = master_changes(known, logs, none, month(2), month(3), as_of="2024-06-30").collect()
    assert [(r.claim_id, r.change, r.changed_columns) for r in got] == [
        ("a", "changed", ["ops_last_transition_ts", "ops_avg_days_between_steps", "ops_total_steps_count", "ops_time_to_latest_status"])]
    assert {r.change for r in master_changes(known, logs, none, month(1), month(3), as_of="2024-06-30").collect()} == {"new"}
    assert master_changes(known, logs, none, month(3), month(3), as_of="2024-06-30").count() == 0


def test_the_master_lies_by_claim(spark):
    none = spark.createDataFrame([], SCHEMAS[PAYOUTS])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        master = Pipeline(claims(spark, ("a", "ra", "q", "Pet", DAY)), log(spark, ("a", "ra", 0, "Submitted", "x")), none,
                          as_of="2024-06-30", corrected=True).master
        shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                    for df in (master, master.groupBy("claim_id").agg(F.collect_set(F.struct(*master.columns))))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffles[0] == shuffles[1] > 0


def test_values_that_only_change_places_are_no_change(spark):
    # two versions of one claim swap their quotes: each column keeps its set of values
    day = lambda d: dt.date(2024, 1, d)
    rows = [("a", "r1", "q1", day(1)), ("a", "r2", "q2", day(1)), ("a", "r1", "q2", dt.date(2024, 2, 9)), ("b", "r", None, day(1)), ("b", "r", "q", dt.date(2024, 2, 9))]
    known = spark.createDataFrame([(c, r, q, "Pet", "Open", "Illness", reported, None, None, None) for c, r, q, reported in rows], SCHEMAS[CLAIMS])
    month = lambda m: dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc)
    none = [spark.createDataFrame([], SCHEMAS[name]) for name in (STATUS_LOG, PAYOUTS)]
    got = master_changes(known, *none, month(2), month(3), as_of="2024-06-30").collect()
    assert {r.claim_id: r.changed_columns for r in got} == {"a": ["reported_date"], "b": ["quote_id", "reported_date"]}
