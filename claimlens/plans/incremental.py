"""Incremental maintenance: dedup ledgers, the claim master upsert and status history.

Landed rows are applied in batches by their landing time (``IngestedAt``),
oldest first. Each batch is written idempotently (see
:mod:`claimlens.plans.merge`), the last committed batch is read back from
storage on start, and a run resumes after it, so a stop between batches
loses nothing and a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import sequencing as seq
from claimlens.operators.selection import ChosenKeys
from claimlens.plans.merge import DedupLedger, KeyedSnapshots
from claimlens.plans.pipeline import Pipeline

STATUS_KEYS = ("ClaimId", "ClaimReference", "TransitionDate", "TransitionType",
               "CurrentStatusCategory", "CurrentStatusLabel")
PAYOUT_KEYS = ("ClaimReference", "QuoteId", "TransactionDate", "PaymentReference", "PayoutStatus",
               "PayoutAmount")

def batch_of(landed_at: str, unit: str = "day"):
    """The batch id of a landing time: its UTC day (yyyymmdd), month (yyyymm) or quarter (yyyyq)."""
    col = F.col(landed_at)
    if unit == "day":
        return F.date_format(col, "yyyyMMdd").cast("long")
    if unit == "month":
        return F.date_format(col, "yyyyMM").cast("long")
    if unit == "quarter":
        return (F.year(col) * 10 + F.quarter(col)).cast("long")
    raise ValueError(f"unknown batch unit {unit!r}")


def landed_in(landed_at: str, batch: int, unit: str) -> tuple[Column, Column]:
    """Whether a row landed in a batch, and whether it landed before the batch's end.

    Written as ranges of the landing time, which reach the scan.
    """
    if unit == "day":
        start = dt.datetime.strptime(str(batch), "%Y%m%d")
        end = start + dt.timedelta(days=1)
    else:
        year, part = (batch // 100, batch % 100) if unit == "month" else (batch // 10, batch % 10 * 3 - 2)
        start = dt.datetime(year, part, 1)
        month = part + (1 if unit == "month" else 3)
        end = dt.datetime(year + (month > 12), (month - 1) % 12 + 1, 1)
    at = F.col(landed_at)
    before = at < F.lit(end.replace(tzinfo=dt.timezone.utc))
    return (at >= F.lit(start.replace(tzinfo=dt.timezone.utc))) & before, before


def batch_ids(*frames_and_cols, unit: str = "day") -> list[int]:
    """Distinct batch ids of the given (frame, landing column) pairs, ascending.

    Only the ids reach the driver: one per calendar day or month.
    """
    ids = None
    for df, col in frames_and_cols:
        part = df.select(batch_of(col, unit).alias("b")).filter(F.col("b").isNotNull())
        ids = part if ids is None else ids.union(part)
    return [r["b"] for r in ids.distinct().orderBy("b").collect()]


def merge_landed(ledger: DedupLedger, landed: DataFrame, landed_at: str = "IngestedAt", *,
                 unit: str = "day", resume_after: int | None = None) -> DedupLedger:
    """Merge landed rows into ``ledger`` batch by batch, skipping committed batches."""
    for b in batch_ids((landed, landed_at), unit=unit):
        if resume_after is not None and b <= resume_after:
            continue
        ledger.merge(landed.filter(landed_in(landed_at, b, unit)[0]), b)
    ledger.compact()
    return ledger


def _named_ledger(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in renames.items()],
                     "first_ingested_at", "copies")


def status_log_ledger(spark: SparkSession, logs: DataFrame, path: str, *, unit: str = "month") -> DataFrame:
    """Distinct transitions with first landing time and copy count, merged batch by batch."""
    ledger = merge_landed(DedupLedger(spark, path, STATUS_KEYS, "IngestedAt"), logs, unit=unit)
    return _named_ledger(ledger.read(), {
        "ClaimId": "claim_id", "ClaimReference": "claim_reference", "TransitionDate": "transition_ts",
        "TransitionType": "transition_type", "CurrentStatusCategory": "status_category",
        "CurrentStatusLabel": "status_label"})


def payout_ledger(spark: SparkSession, payouts: DataFrame, path: str, *, unit: str = "month") -> DataFrame:
    """Distinct payout rows with first landing time and copy count, merged batch by batch."""
    ledger = merge_landed(DedupLedger(spark, path, PAYOUT_KEYS, "IngestedAt"), payouts, unit=unit)
    return _named_ledger(ledger.read(), {
        "ClaimReference": "claim_reference", "QuoteId": "quote_id", "TransactionDate": "transaction_ts",
        "PaymentReference": "payment_reference", "PayoutStatus": "payout_status",
        "PayoutAmount": "payout_amount_usd"})


def restrict_to_claim_ids(claims: DataFrame, logs: DataFrame, payouts: DataFrame,
                          ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Claims, transitions and payouts of the claim ids in ``ids`` (column ``ClaimId``)."""
    chosen = ChosenKeys(ids.select("ClaimId"))
    c, lg = chosen.rows(claims), chosen.rows(logs)
    refs = c.select("ClaimReference").filter(F.col("ClaimReference").isNotNull()).distinct()
    p = payouts.join(refs, "ClaimReference", "left_semi")
    return c, lg, p


def incremental_claim_master(spark: SparkSession, claims: DataFrame, logs: DataFrame,
                             payouts: DataFrame, path: str, *, as_of, unit: str = "day") -> DataFrame:
    """Keep the corrected claim master current batch by batch, upserting touched claims only.

    Batch 0 loads every claim with no landed log or payout. Each later batch
    recomputes, from all rows landed up to it, the master rows of the claims
    whose id (logs) or reference (payouts) occurs in the batch, and replaces
    those claims' rows. Returns the current target, read back from storage.
    """
    target = KeyedSnapshots(spark, path, "claim_id")
    last = target.last_batch()
    no_logs, no_payouts = logs.filter(F.lit(False)), payouts.filter(F.lit(False))
    if last is None:
        target.upsert(Pipeline(claims, no_logs, no_payouts, as_of=as_of, corrected=True).master, 0)
        last = 0
    for b in batch_ids((logs, "IngestedAt"), (payouts, "IngestedAt"), unit=unit):
        if b <= last:
            continue
        now, so_far = landed_in("IngestedAt", b, unit)
        paid = ChosenKeys(payouts.filter(now).select("ClaimReference"))
        touched = logs.filter(now).select("ClaimId").union(paid.rows(claims).select("ClaimId"))
        c, lg, p = restrict_to_claim_ids(claims, logs.filter(so_far),
                                         payouts.filter(so_far), touched)
        target.upsert(Pipeline(c, lg, p, as_of=as_of, corrected=True).master, b)
    target.compact()
    return target.read().distinct()


HISTORY_TIEBREAK = ("CurrentStatusCategory", "CurrentStatusLabel", "TransitionType", "ClaimReference")


def distinct_transitions(logs: DataFrame) -> DataFrame:
    """The transitions that make up the claims' histories: with a claim and a time, redeliveries dropped."""
    return logs.filter(F.col("ClaimId").isNotNull() & F.col("TransitionDate").isNotNull()).select(*STATUS_KEYS).distinct()


def status_history(logs: DataFrame, **seq_options) -> DataFrame:
    """Type-2 history of each claim's workflow status.

    Distinct transitions (ignoring the landing time) with a claim id and a
    time, ordered per claim by time and the tie-breakers; each holds from its
    own time until the next one's, the last being current.
    """
    ordered = seq.sequence_within(distinct_transitions(logs), "ClaimId", "TransitionDate", HISTORY_TIEBREAK, **seq_options)
    return ordered.select(
        F.col("ClaimId").alias("claim_id"),
        F.col("CurrentStatusCategory").alias("status_category"),
        F.col("CurrentStatusLabel").alias("status_label"),
        F.col("TransitionDate").alias("valid_from"),
        F.col(seq.NEXT).alias("valid_to"),
        (F.col(seq.SEQ) == F.col(seq.KEY_ROWS)).alias("is_current"),
        # Kept so that a later merge can rebuild the touched claims' transitions.
        "TransitionType", "ClaimReference",
    )


def merge_status_history(history: DataFrame, new_logs: DataFrame, **seq_options) -> DataFrame:
    """Merge new transitions into a history built by :func:`status_history`.

    Only the claims that occur in ``new_logs`` are rebuilt: their existing
    intervals are turned back into transitions, united with the new rows
    (repeats collapse), and re-sequenced, which closes the open interval or
    splits the one a late transition falls in. Other claims keep their rows.
    """
    touched = _claims_of(new_logs).distinct()
    return (history.join(touched, "claim_id", "left_anti")
            .unionByName(rebuilt_histories(history.join(touched, "claim_id", "left_semi"), new_logs, **seq_options)))


def _claims_of(logs: DataFrame) -> DataFrame:
    return logs.filter(F.col("ClaimId").isNotNull()).select(F.col("ClaimId").alias("claim_id"))


def rebuilt_histories(history: DataFrame, new_logs: DataFrame, **seq_options) -> DataFrame:
    """``history``, which holds only claims that occur in ``new_logs``, with these transitions merged in."""
    old = history.select(
        F.col("claim_id").alias("ClaimId"), "ClaimReference", F.col("valid_from").alias("TransitionDate"),
        "TransitionType", F.col("status_category").alias("CurrentStatusCategory"),
        F.col("status_label").alias("CurrentStatusLabel"))
    return status_history(old.unionByName(new_logs.select(*STATUS_KEYS)), **seq_options)


def incremental_status_history(spark: SparkSession, logs: DataFrame, path: str, *, unit: str = "day") -> DataFrame:
    """Keep the status history in a stored table, merging landed transitions batch by batch.

    Each batch replaces the histories of the claims it touches; a run resumes after the
    last batch that was stored.
    """
    target = KeyedSnapshots(spark, path, "claim_id")
    last = target.last_batch()
    for b in batch_ids((logs, "IngestedAt"), unit=unit):
        new = logs.filter(landed_in("IngestedAt", b, unit)[0])
        if last is None:
            target.upsert(status_history(new), b)
        elif b > last:
            target.upsert(rebuilt_histories(target.read(ChosenKeys(_claims_of(new))), new), b)
        last = max(b, last or b)
    if last is None:
        return status_history(logs)
    target.compact()
    return target.read()


def history_columns(history: DataFrame) -> DataFrame:
    """The published columns of a status history."""
    return history.select("claim_id", "status_category", "status_label", "valid_from", "valid_to",
                          "is_current")

