"""Fact tables: claims, status steps and payout transactions.

Each fact is one row per landing row (repeats kept) with analytic column
names. Status steps and payouts are sequenced in time within their claim or
claim reference by :func:`claimlens.operators.sequencing.sequence_within`, so
a bulk claim with a large share of the log does not serialise on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.measures import as_of_date, days
from claimlens.operators import sequencing as seq

# Tie-breakers for status steps at the same instant (ascending, NULL first).
STEP_TIEBREAK = ("status_category", "status_label", "TransitionType", "claim_reference")
# Tie-breakers for payout rows at the same instant (ascending, NULL first).
PAYOUT_TIEBREAK = ("payment_reference", "payout_status", "payout_amount_usd", "quote_id")

CLAIM_COLUMNS = ("claim_id", "claim_reference", "quote_id", "insurance_vertical", "claim_status",
                 "claim_type_category", "reported_date", "loss_date", "policy_start_date",
                 "policy_end_date")
STEP_COLUMNS = ("claim_id", "claim_reference", "transition_ts", "TransitionType", "status_category",
                "status_label", "step_sequence", "prev_transition_ts", "days_in_step",
                "is_current_step")
PAYOUT_COLUMNS = ("claim_reference", "quote_id", "transaction_ts", "payment_reference",
                  "payout_status", "payout_amount_usd", "payment_sequence")


def within(value, start, end):
    """True when ``value`` lies in [start, end]; false, never NULL, if any is NULL."""
    return F.coalesce(F.col(value).between(F.col(start), F.col(end)), F.lit(False))


def claim_facts(claims: DataFrame, as_of=None) -> DataFrame:
    """Claim facts with policy-coverage flags.

    ``report_date_within_policy`` and ``loss_date_within_policy`` test the
    dates against the inclusive policy period; ``is_current`` tells whether
    the policy ends on or after ``as_of`` (today when None).
    """
    renamed = claims.select(
        F.col("ClaimId").alias("claim_id"),
        F.col("ClaimReference").alias("claim_reference"),
        F.col("QuoteId").alias("quote_id"),
        F.col("InsuranceVertical").alias("insurance_vertical"),
        F.col("ClaimStatus").alias("claim_status"),
        F.col("ClaimTypeCategory").alias("claim_type_category"),
        F.to_date("ReportedDate").alias("reported_date"),
        F.to_date("LossDate").alias("loss_date"),
        F.to_date("PolicyStartDate").alias("policy_start_date"),
        F.to_date("PolicyEndDate").alias("policy_end_date"),
    )
    return renamed.select(
        *CLAIM_COLUMNS,
        within("reported_date", "policy_start_date", "policy_end_date").alias("report_date_within_policy"),
        within("loss_date", "policy_start_date", "policy_end_date").alias("loss_date_within_policy"),
        F.coalesce(F.col("policy_end_date") >= as_of_date(as_of), F.lit(False)).alias("is_current"),
    )


def renamed_steps(logs: DataFrame) -> DataFrame:
    """The log's transitions under their analytic names, not yet in order."""
    return logs.select(
        F.col("ClaimId").alias("claim_id"),
        F.col("ClaimReference").alias("claim_reference"),
        F.col("TransitionDate").cast("timestamp").alias("transition_ts"),
        F.col("TransitionType"),
        F.col("CurrentStatusCategory").alias("status_category"),
        F.col("CurrentStatusLabel").alias("status_label"),
    )


def status_steps(logs: DataFrame, *, corrected: bool = False, as_of=None,
                 chunk_seconds: int = seq.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Sequence each claim's status transitions in time.

    Default rules: ``days_in_step`` is the calendar days since the previous
    transition (the wait before entering the status) and every row at the
    claim's latest time is current, so tied final rows are all current.

    With ``corrected`` the tie order is fixed by :data:`STEP_TIEBREAK`, only
    the last row is current, and ``days_in_step`` is the time spent in the
    status: calendar days to the next transition, or to ``as_of`` on the last.
    """
    steps = renamed_steps(logs)
    ordered = seq.sequence_within(steps, "claim_id", "transition_ts", STEP_TIEBREAK,
                                  chunk_seconds=chunk_seconds)
    if corrected:
        is_last = F.col(seq.SEQ) == F.col(seq.KEY_ROWS)
        days_in_step = F.when(is_last, days("transition_ts", as_of_date(as_of))) \
            .otherwise(days("transition_ts", F.col(seq.NEXT)))
        current = is_last
    else:
        days_in_step = days(F.col(seq.PREV), "transition_ts")
        current = F.col("transition_ts") == F.col(seq.KEY_MAX)
    return ordered.select(
        "claim_id", "claim_reference", "transition_ts", "TransitionType", "status_category",
        "status_label",
        F.col(seq.SEQ).alias("step_sequence"),
        F.col(seq.PREV).alias("prev_transition_ts"),
        days_in_step.cast("int").alias("days_in_step"),
        current.alias("is_current_step"),
    )


def payout_facts(payouts: DataFrame, *, with_rank: bool = False,
                 chunk_seconds: int = seq.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Payout transactions numbered by time within each claim reference.

    With ``with_rank`` helper columns follow: ``payment_status_rank`` (1 plus
    the reference's rows with an earlier time, NULL earliest), the reference's
    first and last transaction time.
    """
    renamed = payouts.select(
        F.col("ClaimReference").alias("claim_reference"),
        F.col("QuoteId").alias("quote_id"),
        F.col("TransactionDate").cast("timestamp").alias("transaction_ts"),
        F.col("PaymentReference").alias("payment_reference"),
        F.col("PayoutStatus").alias("payout_status"),
        F.col("PayoutAmount").cast("double").alias("payout_amount_usd"),
    )
    ordered = seq.sequence_within(renamed, "claim_reference", "transaction_ts", PAYOUT_TIEBREAK,
                                  chunk_seconds=chunk_seconds)
    cols = [*PAYOUT_COLUMNS[:-1], F.col(seq.SEQ).alias("payment_sequence")]
    if with_rank:
        cols += [F.col(seq.RANK).alias("payment_status_rank"),
                 F.col(seq.KEY_MIN).alias("first_transaction_ts"),
                 F.col(seq.KEY_MAX).alias("last_transaction_ts")]
    return ordered.select(*cols)
