"""Hand-derived results on a four-claim fixture, plus boundary cases."""

import datetime as dt

import pytest

from claimlens.plans.pipeline import Pipeline
from claimlens.schemas import CLAIMS_SCHEMA, PAYOUTS_SCHEMA, STATUS_LOG_SCHEMA

D = dt.date
T = dt.datetime

# Invented claims: C1 settles and is paid, C2 is stuck, C3 has no log or payout,
# C4 has two final transitions at the same time, C9 appears only in the log.
CLAIMS = [
    ("C1", "R1", "Q1", "Travel", "Closed", "Delay", D(2024, 1, 1), D(2023, 12, 30), D(2023, 7, 1), D(2024, 6, 30)),
    ("C2", "R2", "Q2", "Travel", "Open", "Baggage", D(2024, 1, 1), D(2023, 12, 31), D(2023, 1, 1), D(2023, 12, 31)),
    ("C3", "R3", "Q3", "Rental", "Open", "Damage", D(2024, 1, 1), None, D(2024, 1, 1), None),
    ("C4", "R4", "Q4", "Rental", "Closed", "Damage", D(2024, 1, 1), D(2023, 12, 31), D(2024, 1, 1), D(2024, 12, 31)),
]
LOGS = [
    ("C1", "R1", T(2024, 1, 1, 23), "auto", "Submitted", "Claim submitted"),
    ("C1", "R1", T(2024, 1, 2, 1), "manual", "Action Required", "Missing documents"),
    ("C1", "R1", T(2024, 1, 9, 1), "manual", "Processing", "Claim approved"),
    ("C1", "R1", T(2024, 1, 11, 23), "auto", "Settled", "Claim paid"),
    ("C2", "R2", T(2024, 1, 1), "auto", "Submitted", "Claim submitted"),
    ("C2", "R2", T(2024, 1, 16), "manual", "Under Assessment", "Unpaid invoice review"),
    ("C4", "R4", T(2024, 1, 1), "auto", "Submitted", "Claim submitted"),
    ("C4", "R4", T(2024, 1, 4), "auto", "Closed", "Claim closed"),
    ("C4", "R4", T(2024, 1, 4), "auto", "Settled", "Claim settled"),
    ("C9", "R9", T(2024, 1, 5), "auto", "Submitted", "Claim submitted"),
]
PAYOUTS = [
    ("R1", "Q1", T(2024, 1, 12), "P1", "Failed", 100.0),
    ("R1", "Q1", T(2024, 1, 12), "P2", "Pending", 100.0),
    ("R1", "Q1", T(2024, 1, 14), "P2", "Completed", 100.0),
    ("R1", "Q1", T(2024, 1, 15), "P2", "COMPLETED", 100.0),
    ("R2", "Q2", T(2024, 1, 20), "P3", "Failed", 40.0),
    ("R4", "Q4", T(2024, 1, 6), "P4", "Completed", 50.0),
]


@pytest.fixture(scope="module")
def pipe(spark):
    logs_schema = STATUS_LOG_SCHEMA.fieldNames()[:-1]
    pay_schema = PAYOUTS_SCHEMA.fieldNames()[:-1]
    from pyspark.sql import types as Ty
    claims = spark.createDataFrame(CLAIMS, CLAIMS_SCHEMA)
    logs = spark.createDataFrame(LOGS, Ty.StructType([STATUS_LOG_SCHEMA[c] for c in logs_schema]))
    payouts = spark.createDataFrame(PAYOUTS, Ty.StructType([PAYOUTS_SCHEMA[c] for c in pay_schema]))
    return Pipeline(claims, logs, payouts, as_of="2024-06-30", chunk_seconds=3600)


def by(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r)
    return out


def test_claim_facts(pipe):
    f = {r.claim_id: r for r in pipe.facts.collect()}
    assert (f["C1"].report_date_within_policy, f["C1"].loss_date_within_policy, f["C1"].is_current) == (True, True, True)
    assert (f["C2"].report_date_within_policy, f["C2"].loss_date_within_policy, f["C2"].is_current) == (False, True, False)
    assert (f["C3"].report_date_within_policy, f["C3"].loss_date_within_policy, f["C3"].is_current) == (False, False, False)
    assert (f["C4"].report_date_within_policy, f["C4"].loss_date_within_policy, f["C4"].is_current) == (True, False, True)


def test_steps(pipe):
    s = by(pipe.steps.orderBy("claim_id", "step_sequence").collect(), "claim_id")
    assert [r.days_in_step for r in s["C1"]] == [None, 1, 7, 2]
    assert [r.days_in_step for r in s["C2"]] == [None, 15]
    assert [r.days_in_step for r in s["C4"]] == [None, 3, 0]
    assert [r.is_current_step for r in s["C4"]] == [False, True, True]


def test_rollups(pipe):
    w = {r.claim_id: r for r in pipe.workflow.collect()}
    assert (w["C1"].reached_approved_flag, w["C1"].reached_settled_flag, w["C1"].reached_payment_complete_flag) == (1, 1, 1)
    assert (w["C2"].reached_approved_flag, w["C2"].reached_settled_flag, w["C2"].reached_payment_complete_flag) == (0, 0, 1)
    assert (w["C4"].reached_approved_flag, w["C4"].reached_settled_flag, w["C4"].reached_payment_complete_flag) == (0, 1, 0)
    assert [w[c].avg_days_between_steps for c in ("C1", "C2", "C4")] == [3.33, 15.0, 1.5]
    assert [(w[c].total_steps_count, w[c].cnt_action_required_status, w[c].cnt_doc_missing_status)
            for c in ("C1", "C2", "C4")] == [(4, 1, 1), (2, 0, 0), (3, 0, 0)]
    p = {r.claim_reference: r for r in pipe.payments.collect()}
    assert (p["R1"].total_payout_amount_usd, p["R1"].total_payouts, p["R1"].total_payout_attempts) == (200.0, 1, 2)
    assert (p["R2"].total_payout_amount_usd, p["R2"].total_payouts, p["R2"].total_payout_attempts) == (0.0, 0, 1)
    assert (p["R4"].total_payout_amount_usd, p["R4"].total_payouts, p["R4"].total_payout_attempts) == (50.0, 1, 1)
    assert (p["R1"].avg_payout_days, p["R1"].min_payout_steps_to_first_payout,
            p["R1"].max_payout_steps_to_last_payout, p["R1"].time_to_latest_payout) == (2.5, 3, 4, 3)
    assert (p["R2"].avg_payout_days, p["R2"].min_payout_steps_to_first_payout, p["R2"].time_to_latest_payout) == (None, None, 0)
    assert (p["R4"].avg_payout_days, p["R4"].min_payout_steps_to_first_payout, p["R4"].time_to_latest_payout) == (0.0, 1, 0)


def test_master(pipe):
    m = by(pipe.master.collect(), "claim_id")
    assert {c: len(v) for c, v in m.items()} == {"C1": 1, "C2": 1, "C3": 1, "C4": 2}
    assert (m["C1"][0].biz_time_to_latest_payout_from_settled, m["C1"][0].biz_time_to_latest_payout_from_claim_start) == (-4, -14)
    assert (m["C4"][0].biz_time_to_latest_payout_from_settled, m["C4"][0].biz_time_to_latest_payout_from_claim_start) == (-2, -5)
    assert m["C3"][0].biz_time_to_latest_payout_from_settled is None
    assert m["C3"][0].ops_total_steps_count is None and m["C3"][0].ops_reached_settled_flag == 0


def test_kpis(pipe):
    eff = {r.insurance_vertical: r for r in pipe.workflow_efficiency().collect()}
    assert tuple(eff["Travel"])[1:] == (3.0, 5.0, 12.5, 50.0, 0.5)
    assert tuple(eff["Rental"])[1:] == (3.0, 1.0, 3.0, 66.7, 0.0)
    summ = {r.insurance_vertical: r for r in pipe.summary().collect()}
    assert tuple(summ["Travel"])[2:] == (2, 12.5, 3.0, 50.0, 50.0, 200.0, 8.5, 0.5, 1)
    assert tuple(summ["Rental"])[2:] == (3, 3.0, 3.0, 66.7, 66.7, 100.0, 1.5, 0.0, 0)
    fr = {r.insurance_vertical: r for r in pipe.friction_correlation().collect()}
    assert tuple(fr["Travel"])[1:4] == pytest.approx((1.0, -1.0, -1.0))
    assert tuple(fr["Rental"])[1:4] == (None, None, None)
    st = pipe.step_timing().collect()
    assert len(st) == 9
    bn = pipe.bottlenecks().collect()
    assert len(bn) == 10
    assert tuple(bn[0]) == ("Travel", "Under Assessment", 0, 15.0, 15, 1, 1)


def test_corrected_master_has_one_row_per_claim(spark, pipe):
    corrected = Pipeline(pipe.claims, pipe.logs, pipe.payouts, as_of="2024-06-30", corrected=True)
    m = corrected.master.collect()
    assert sorted(r.claim_id for r in m) == ["C1", "C2", "C3", "C4"]
    summ = {r.insurance_vertical: r for r in corrected.summary().collect()}
    assert summ["Rental"].total_claims == 2 and summ["Rental"].total_payout_usd == 50.0
