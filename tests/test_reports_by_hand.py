"""Reports over a handful of made-up claims, with results worked out by hand."""

import datetime as dt
import random
import statistics

import pytest

from claimlens.operators import reports
from claimlens.operators.rollups import workflow_rollup
from claimlens.schemas import CLAIMS, SCHEMAS, STATUS_LOG

DAY = dt.date(2024, 1, 1)


def at(day, hour=12):
    return dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def claims(spark, *verticals):
    rows = [(c, f"r{c}", "q", v, "Open", "Loss", DAY, DAY, DAY, DAY) for c, v in verticals]
    return spark.createDataFrame(rows, SCHEMAS[CLAIMS])


def log(spark, *steps):
    rows = [(c, "r", at(day), "auto", category, "label", at(day)) for c, day, category in steps]
    return spark.createDataFrame(rows, SCHEMAS[STATUS_LOG])


@pytest.fixture(scope="module")
def renamed():
    from claimlens.operators.facts import renamed_steps
    return renamed_steps


def test_backlog_counts_claims_open_on_sundays(spark):
    # 2024-01-01 is a Monday: days 0 to 6 end on Sunday 7 January.
    logs = log(spark, ("a", 0, "Submitted"), ("a", 8, "Closed"), ("b", 1, "Submitted"), ("b", 2, "Settled"),
               ("c", 9, "Submitted"), ("c", 16, "Settled"), ("c", 16, "Processing"))
    got = reports.weekly_open_backlog(claims(spark, ("a", "Pet"), ("b", "Pet"), ("c", "Pet")), logs, last_week_end=dt.date(2024, 1, 21))
    # On day 16 c has a terminal and an active step at one time; terminal wins.
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2024, 1, 7), "Pet", 1, 2), (dt.date(2024, 1, 14), "Pet", 1, 1)]


def test_reopened_claims(spark, renamed):
    logs = log(spark, ("a", 0, "Submitted"), ("a", 1, "Settled"), ("a", 5, "Processing"), ("a", 6, "Closed "), ("a", 8, "Action Required"),
               ("b", 0, "Submitted"), ("b", 3, "Settled"), ("b", 4, "Closed"))
    got = reports.claim_reopen_cycles(renamed(logs), claims(spark, ("a", "Pet"), ("b", "Pet"))).collect()
    assert [(r.claim_id, r.insurance_vertical, r.reopens, r.days_closed_before_reopen, r.final_category) for r in got] == [
        ("a", "Pet", 2, 4, "Action Required")]
    assert got[0].first_reopen_ts.replace(tzinfo=dt.timezone.utc) == at(5)


def test_payments_after_settlement(spark, renamed):
    logs = log(spark, *((c, 0, "Settled") for c in "abcd"), ("e", 0, "Closed"))
    master = spark.createDataFrame(
        [("a", "Pet", at(14)), ("a", "Pet", at(14)), ("b", "Pet", at(15)), ("c", "Pet", None), ("d", "Pet", at(-3)), ("e", "Pet", at(1))],
        "claim_id string, insurance_vertical string, fin_first_payout_ts timestamp")
    got = reports.payout_sla_breaches(master, workflow_rollup(renamed(logs))).collect()
    # a is exported twice and counts once; d was paid early; e never settled
    assert [tuple(r) for r in got] == [(DAY, "Pet", 4, 2, 1, 1, 50.0)]


def test_payout_outliers(spark):
    amounts = [10.0, 12.0, 14.0, 16.0, 100.0]
    rows = [(f"c{i}", "r", "Pet", "Vet", 1, a) for i, a in enumerate(amounts)] + [("x", "r", "Pet", "Vet", 0, 9e9), ("y", "r", "Cyber", "Loss", 1, 5.0)]
    master = spark.createDataFrame(rows, "claim_id string, claim_reference string, insurance_vertical string, claim_type_category string, "
                                         "fin_has_completed_payout_flag int, fin_total_payout_amount_usd double")
    got = reports.payout_amount_outliers(master).collect()
    # median 14, deviations 4 2 0 2 86: their median is 2
    assert [r.claim_id for r in got] == ["c4"] and got[0].robust_z == pytest.approx(86 / (1.4826 * 2))


def test_profile_lists_columns_of_an_empty_table(spark):
    from claimlens.operators.quality import column_profile
    got = column_profile(spark.createDataFrame([], "a int, b string"), "t").collect()
    assert sorted(map(tuple, got)) == [("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)]


def test_ids_with_a_newline_are_refused(spark):
    from claimlens.sources.ingest import validate_claims
    rows = claims(spark, ("a" * 64, "Pet"), ("a" * 64 + "\n", "Pet"))
    bad = {r.ClaimId: r.reason for r in validate_claims(rows.withColumn("ClaimReference", rows.ClaimId)).collect()}
    assert bad["a" * 64] is None and bad["a" * 64 + "\n"] is not None


def test_exact_medians_equal_plain_medians(spark):
    pick = random.Random(5)
    groups = {"one": [3.5], "two": [1.0, 2.0], "far apart": [-1e9, -2.0, 7.25, 1e12], "equal": [4.0] * 50, "around zero": [-0.5, -0.25, 0.0, 0.25],
              None: [round(pick.lognormvariate(6, 2), 2) for _ in range(2000)], "close": [1000 + i / 100 for i in range(501)] * 2}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("two", None), ("nothing", None)]
    frame = spark.createDataFrame(rows, "g string, v double").selectExpr("struct(g) as g", "v")
    got = {r["g"]["g"]: r["median"] for r in reports.exact_medians(frame, "g", "v").collect()}
    assert got == {g: statistics.median(values) for g, values in groups.items()}
