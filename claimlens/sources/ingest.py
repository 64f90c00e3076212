"""Schema-checked loading of landing tables with a quarantine for bad rows.

Each row gets the first rule it fails as ``reason`` (NULL when it passes) and
an ``is_valid`` flag. Repeated rows are found by grouping on the compared
columns, never by sorting a group of copies in one task: each distinct row is
counted once with its copies and then expanded back, the first copy passing
and the others marked ``duplicate_row``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.schemas import CLAIMS, PAYOUTS, STATUS_LOG
from claimlens.sources.readers import read_table
from claimlens.sources.sinks import write_parquet_table

HEX64 = r"\A[0-9a-f]{64}\z"
# Copies of one row are generated in blocks of this size.
COPY_BLOCK = 4096


def _hex64(col: str) -> Column:
    return F.coalesce(F.col(col).rlike(HEX64), F.lit(False))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, or NULL."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(list(checks)):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def validate(df: DataFrame, checks: Sequence[tuple[str, Column]], *,
             order_within_copies: str | None = None) -> DataFrame:
    """One row per input row with ``is_valid`` and ``reason``.

    Rows equal in every column (or in every column but ``order_within_copies``)
    are copies; when they pass every check, the first copy is valid and the
    rest are ``duplicate_row``. With ``order_within_copies`` the kept copy is
    one with the earliest value of that column.
    """
    compared = [c for c in df.columns if c != order_within_copies]
    order = [order_within_copies] if order_within_copies else []
    # One struct is the key of both groupings and of the join, so the second grouping is not shuffled again to be joined.
    keyed = df.select(F.struct(*[F.col(f"`{c}`") for c in compared]).alias("_key"), *order)
    counted = keyed.groupBy("_key", *order).agg(F.count(F.lit(1)).alias("_n"))
    if order_within_copies:
        earliest = counted.groupBy("_key").agg(F.min(order_within_copies).alias("_keep_at"))
        counted = counted.join(earliest, "_key").select("_key.*", *order, "_n", "_keep_at")
        keeps_one = F.col(order_within_copies) == F.col("_keep_at")
    else:
        counted = counted.select("_key.*", "_n")
        keeps_one = F.lit(True)
    reason = first_failure(checks)
    # Copies are expanded block by block, so no array grows with the number of copies.
    n = F.col("_n")
    blocks = counted.withColumn("_reason", reason).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(COPY_BLOCK)).cast("long"))).alias("_block"))
    first = F.col("_block") * F.lit(COPY_BLOCK) + 1
    last = F.least(n, (F.col("_block") + 1) * F.lit(COPY_BLOCK))
    expanded = blocks.select("*", F.explode(F.sequence(first, last)).alias("_copy"))
    final_reason = F.when(F.col("_reason").isNotNull(), F.col("_reason")) \
        .when(keeps_one & (F.col("_copy") == 1), F.lit(None).cast("string")) \
        .otherwise(F.lit("duplicate_row"))
    return expanded.select(*[F.col(f"`{c}`") for c in df.columns],
                           final_reason.isNull().alias("is_valid"), final_reason.alias("reason"))


def claim_checks() -> list[tuple[str, Column]]:
    """Rules for claims, in the order they are reported."""
    return [
        ("bad_claim_id", ~_hex64("ClaimId")),
        ("missing_reference", F.col("ClaimReference").isNull()),
        ("missing_reported_date", F.col("ReportedDate").isNull()),
        ("bad_policy_period", F.col("PolicyStartDate") > F.col("PolicyEndDate")),
    ]


def status_log_checks() -> list[tuple[str, Column]]:
    """Rules for status transitions, in the order they are reported."""
    return [
        ("bad_claim_id", ~_hex64("ClaimId")),
        ("missing_time", F.col("TransitionDate").isNull()),
        ("missing_category", F.col("CurrentStatusCategory").isNull()),
    ]


def payout_checks() -> list[tuple[str, Column]]:
    """Rules for payout transactions, in the order they are reported."""
    return [
        ("bad_reference", ~_hex64("ClaimReference")),
        ("missing_payment_reference", F.col("PaymentReference").isNull()),
        ("missing_time", F.col("TransactionDate").isNull()),
        ("missing_amount", F.col("PayoutAmount").isNull()),
    ]


def validate_claims(claims: DataFrame) -> DataFrame:
    return validate(claims, claim_checks())


def validate_status_log(logs: DataFrame) -> DataFrame:
    return validate(logs, status_log_checks(), order_within_copies="IngestedAt")


def validate_payouts(payouts: DataFrame) -> DataFrame:
    return validate(payouts, payout_checks())


VALIDATORS = {CLAIMS: validate_claims, STATUS_LOG: validate_status_log, PAYOUTS: validate_payouts}


def ingest(spark: SparkSession, name: str, source: str, clean_path: str, quarantine_path: str,
           *, fmt: str | None = None) -> DataFrame:
    """Load ``source`` under the declared schema of table ``name`` and split it.

    Valid rows go to ``clean_path`` and failing rows, with their reason, to
    ``quarantine_path``; both are replaced on every run. A missing declared
    column raises before anything is written. Returns the validated rows as
    written (re-read from storage).
    """
    raw = read_table(spark, name, source, fmt=fmt, require_landing=(name != CLAIMS))
    checked = VALIDATORS[name](raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet_table(checked.filter("is_valid").drop("is_valid", "reason"), clean_path)
        write_parquet_table(checked.filter(~F.col("is_valid")).drop("is_valid"), quarantine_path)
    finally:
        checked.unpersist()
    clean = spark.read.parquet(clean_path).select("*", F.lit(True).alias("is_valid"),
                                                  F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(quarantine_path).select(*raw.columns, F.lit(False).alias("is_valid"), "reason")
    return clean.unionByName(bad)
