"""Boundary cases of the published definitions, on small invented rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as Ty

from claimlens.plans.pipeline import Pipeline
from claimlens.schemas import CLAIMS_SCHEMA, PAYOUTS_SCHEMA, STATUS_LOG_SCHEMA
from claimlens.session import work_dir
from claimlens.sources.readers import read_payouts

D, T = dt.date, dt.datetime
LOG_SCHEMA = Ty.StructType(STATUS_LOG_SCHEMA.fields[:-1])
PAY_SCHEMA = Ty.StructType(PAYOUTS_SCHEMA.fields[:-1])


def claim(cid, ref, vertical="Travel"):
    return (cid, ref, "Q" + cid, vertical, "Open", "Delay", D(2024, 1, 1), D(2024, 1, 1), D(2023, 1, 1), D(2025, 1, 1))


def pipeline(spark, claims, logs, payouts, corrected=False):
    return Pipeline(spark.createDataFrame(claims, CLAIMS_SCHEMA), spark.createDataFrame(logs, LOG_SCHEMA),
                    spark.createDataFrame(payouts, PAY_SCHEMA), as_of="2024-06-30", corrected=corrected)


def test_stuck_needs_more_than_14_days_and_active_status(spark):
    # Invented claims: A waits exactly 14 days, B 15 days, C 15 days but ends Payment Complete,
    # E 15 days into Duplicate (not a terminal category), F 15 days into Closed.
    logs = []
    for cid, days, cat in [("A", 14, "Under Assessment"), ("B", 15, "Under Assessment"),
                           ("C", 15, "Payment Complete"), ("E", 15, "Duplicate"), ("F", 15, "Closed")]:
        logs += [(cid, "R" + cid, T(2024, 1, 1), "auto", "Submitted", "Claim submitted"),
                 (cid, "R" + cid, T(2024, 1, 1) + dt.timedelta(days=days), "manual", cat, "x")]
    p = pipeline(spark, [claim(c, "R" + c) for c in "ABCEF"], logs, [])
    summary = p.summary().collect()[0]
    assert summary.claims_stuck_14days == 3  # B, C and E
    terminal = {r.claim_id: r.ops_is_terminal_status for r in p.master.collect()}
    assert terminal == {"A": 0, "B": 0, "C": 0, "E": 0, "F": 1}


def test_only_seven_days_counts_as_slow(spark):
    logs = [("A", "RA", T(2024, 1, 1), "auto", "Submitted", "s"), ("A", "RA", T(2024, 1, 7), "auto", "Processing", "p"),
            ("B", "RB", T(2024, 1, 1), "auto", "Submitted", "s"), ("B", "RB", T(2024, 1, 8), "auto", "Processing", "p")]
    p = pipeline(spark, [claim("A", "RA"), claim("B", "RB")], logs, [])
    rows = {r.status_category: r for r in p.bottlenecks().collect()}
    assert rows["Processing"].claims_stuck == 2
    assert rows["Processing"].claims_stuck_7plus_days == 1


def test_action_required_customer_is_not_counted(spark):
    logs = [("A", "RA", T(2024, 1, 1), "auto", "Action Required - Customer", "x"),
            ("A", "RA", T(2024, 1, 2), "auto", "ACTION REQUIRED", "x"),
            ("A", "RA", T(2024, 1, 3), "auto", "Action Required ", "x")]
    wf = pipeline(spark, [claim("A", "RA")], logs, []).workflow.collect()[0]
    assert wf.cnt_action_required_status == 1


def test_null_time_is_first_and_not_current(spark):
    logs = [("A", "RA", None, "auto", "Submitted", "s"), ("A", "RA", T(2024, 1, 3), "auto", "Processing", "p"),
            ("A", "RA", T(2024, 1, 5), "auto", "Settled", "p")]
    steps = sorted(pipeline(spark, [claim("A", "RA")], logs, []).steps.collect(), key=lambda r: r.step_sequence)
    assert steps[0].transition_ts is None and steps[0].step_sequence == 1 and steps[0].is_current_step is None
    assert steps[1].prev_transition_ts is None and steps[1].days_in_step is None
    assert steps[2].days_in_step == 2 and steps[2].is_current_step is True


def test_completed_payout_with_null_amount(spark):
    pays = [("RA", "QA", T(2024, 1, 5), "P1", "Completed", None)]
    p = pipeline(spark, [claim("A", "RA")], [], pays)
    assert p.payments.collect()[0].total_payout_amount_usd is None
    assert p.master.collect()[0].fin_total_payout_amount_usd == 0.0


def test_shared_reference_gives_both_claims_the_payout(spark):
    pays = [("RX", "Q", T(2024, 1, 5), "P1", "Completed", 80.0)]
    master = pipeline(spark, [claim("A", "RX"), claim("B", "RX")], [], pays).master.collect()
    assert sorted((r.claim_id, r.fin_total_payout_amount_usd) for r in master) == [("A", 80.0), ("B", 80.0)]


def test_malformed_values_become_null_or_raise_when_strict(spark):
    # Invented payout rows with a bad date and a bad amount.
    folder = work_dir(spark, "t-bad-csv")
    path = os.path.join(folder, "payouts.csv")
    with open(path, "w") as f:
        f.write("ClaimReference,QuoteId,TransactionDate,PaymentReference,PayoutStatus,PayoutAmount\n")
        f.write("R1,Q1,not-a-date,P1,Completed,12.5\n")
        f.write("R1,Q1,2024-01-02 00:00:00,P1,Completed,twelve\n")
    rows = sorted(read_payouts(spark, path).collect(), key=lambda r: r.TransactionDate is not None)
    assert rows[0].TransactionDate is None and rows[0].PayoutAmount == 12.5
    assert rows[1].PayoutAmount is None
    with pytest.raises(Exception):
        read_payouts(spark, path, strict=True).collect()


def test_empty_inputs_give_empty_outputs_with_full_schemas(spark):
    p = pipeline(spark, [], [], [])
    sizes = {name: (df.count(), len(df.columns)) for name, df in p.datasets().items()}
    assert all(n == 0 for n, _ in sizes.values())
    assert sizes["int_claim_master"][1] == 35 and sizes["kpi_summary_dashboard"][1] == 11
