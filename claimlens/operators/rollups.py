"""Per-claim rollups of the workflow log and of the payout ledger.

Both are grouped aggregations, planned as a map-side partial aggregate plus
a final merge, so a claim or reference with many rows is reduced before the
shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.measures import MONEY, epoch_day, money
from claimlens.operators.facts import STEP_TIEBREAK, payout_facts

WORKFLOW_COLUMNS = (
    "claim_id", "first_transition_ts", "last_transition_ts", "reached_approved_flag",
    "reached_approve_flag_first_ts", "reached_settled_flag", "reached_settled_flag_first_ts",
    "reached_payment_complete_flag", "reached_payment_complete_flag_first_ts",
    "avg_days_between_steps", "total_steps_count", "cnt_action_required_status",
    "cnt_doc_missing_status",
)

PAYMENT_COLUMNS = (
    "claim_reference", "has_any_payout_flag", "has_completed_payout_flag",
    "total_payout_amount_usd", "total_payouts", "total_payout_attempts", "avg_payout_days",
    "min_payout_steps_to_first_payout", "max_payout_steps_to_last_payout",
    "time_to_latest_payout", "first_transaction_ts", "last_transaction_ts", "first_payout_ts",
    "last_payout_ts",
)


def workflow_rollup(transitions: DataFrame, *, last_step: bool = False) -> DataFrame:
    """One row per claim: first and last transition, milestones, pace and friction.

    Takes transitions in any order. ``avg_days_between_steps`` is the mean gap
    between consecutive transitions in whole elapsed seconds divided by 86400,
    rounded to 2 places; the gaps of ordered times add up to last minus first,
    so nothing needs sorting.

    With ``last_step`` a struct of that name follows: the transition with the
    greatest time, ties broken by :data:`~claimlens.operators.facts.STEP_TIEBREAK`.
    """
    ts = F.col("transition_ts")
    approved = rules.is_approved()
    settled = rules.is_settled()
    paid = rules.is_paid()
    latest = [F.max(F.struct("transition_ts", *STEP_TIEBREAK)).alias("last_step")] if last_step else []
    agg = transitions.groupBy("claim_id").agg(
        F.min(ts).alias("first_transition_ts"),
        F.max(ts).alias("last_transition_ts"),
        F.max(rules.flag(approved)).alias("reached_approved_flag"),
        F.min(F.when(approved, ts)).alias("reached_approve_flag_first_ts"),
        F.max(rules.flag(settled)).alias("reached_settled_flag"),
        F.min(F.when(settled, ts)).alias("reached_settled_flag_first_ts"),
        F.max(rules.flag(paid)).alias("reached_payment_complete_flag"),
        F.min(F.when(paid, ts)).alias("reached_payment_complete_flag_first_ts"),
        F.count(ts).alias("_timed"),
        F.count(F.lit(1)).cast("int").alias("total_steps_count"),
        F.count_if(rules.is_action_required()).alias("cnt_action_required_status"),
        F.count_if(rules.is_document_friction()).alias("cnt_doc_missing_status"),
        *latest,
    )
    elapsed = F.unix_timestamp("last_transition_ts") - F.unix_timestamp("first_transition_ts")
    avg_gap = F.round(F.try_divide(elapsed.cast("double"), (F.col("_timed") - 1) * F.lit(86400.0)), 2)
    return agg.withColumn("avg_days_between_steps", avg_gap).select(
        *WORKFLOW_COLUMNS, *(["last_step"] if last_step else []))


def payout_rollup(payouts_ranked: DataFrame) -> DataFrame:
    """One row per claim reference: paid amount, payments, attempts and timing.

    Expects :func:`claimlens.operators.facts.payout_facts` with ``with_rank``.
    Amounts of completed rows are summed (a payment completed twice adds
    twice); ``total_payouts`` and ``total_payout_attempts`` count distinct
    payment references among completed rows and among all rows. The two
    distinct counts come from a first aggregation by (reference, payment) and
    a second by reference; both are partially aggregated before shuffling.
    """
    completed = rules.is_completed_payout()
    ts = F.col("transaction_ts")
    completed_with_time = completed & ts.isNotNull() & F.col("first_transaction_ts").isNotNull()
    per_payment = payouts_ranked.groupBy("claim_reference", "payment_reference").agg(
        F.max(rules.flag(completed)).alias("_completed"),
        F.sum(F.when(completed, money("payout_amount_usd")).otherwise(F.lit(0).cast(MONEY))).alias("_amount"),
        F.sum(F.when(completed_with_time,
                     epoch_day(ts) - epoch_day("first_transaction_ts"))).alias("_days_sum"),
        F.count_if(completed_with_time).alias("_days_n"),
        F.min(F.when(completed, F.col("payment_status_rank"))).alias("_min_rank"),
        F.max(F.when(completed, F.col("payment_status_rank"))).alias("_max_rank"),
        F.min(ts).alias("_first_ts"),
        F.max(ts).alias("_last_ts"),
        F.min(F.when(completed, ts)).alias("_first_paid"),
        F.max(F.when(completed, ts)).alias("_last_paid"),
    )
    ref = per_payment.groupBy("claim_reference").agg(
        F.max("_completed").alias("has_completed_payout_flag"),
        F.sum("_amount").cast("double").alias("total_payout_amount_usd"),
        F.count(F.when(F.col("_completed") == 1, F.col("payment_reference"))).alias("total_payouts"),
        F.count("payment_reference").alias("total_payout_attempts"),
        F.sum("_days_sum").alias("_days_sum"),
        F.sum("_days_n").alias("_days_n"),
        F.min("_min_rank").alias("min_payout_steps_to_first_payout"),
        F.max("_max_rank").alias("max_payout_steps_to_last_payout"),
        F.min("_first_ts").alias("first_transaction_ts"),
        F.max("_last_ts").alias("last_transaction_ts"),
        F.min("_first_paid").alias("first_payout_ts"),
        F.max("_last_paid").alias("last_payout_ts"),
    )
    return ref.select(
        "claim_reference",
        F.lit(1).alias("has_any_payout_flag"),
        "has_completed_payout_flag",
        "total_payout_amount_usd",
        "total_payouts",
        "total_payout_attempts",
        F.try_divide(F.col("_days_sum").cast("double"), F.col("_days_n").cast("double")).alias("avg_payout_days"),
        "min_payout_steps_to_first_payout",
        "max_payout_steps_to_last_payout",
        F.abs(F.datediff("first_transaction_ts", "last_transaction_ts")).alias("time_to_latest_payout"),
        "first_transaction_ts", "last_transaction_ts", "first_payout_ts", "last_payout_ts",
    )


def payment_rollup_from_raw(payouts: DataFrame) -> DataFrame:
    """Payout rollup straight from conformed landing rows."""
    return payout_rollup(payout_facts(payouts, with_rank=True))
