"""As-of joins: what was in force for a key at a given moment.

A window over a key would sort all of a claim's history in one task. Keys are cut into
chunks of time instead: a window within each chunk finds the state set there, and a
small table with one row per chunk carries the last state of earlier chunks forward.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.master import left_join_non_null
from claimlens.operators.sequencing import DEFAULT_CHUNK_SECONDS


def in_force_each(events: DataFrame, states: dict[str, DataFrame], key: str, time: str, *,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``events`` with a struct of ``since`` and ``state`` for each name in ``states``: that table's latest row for the key at or before the event.

    All tables have the columns ``key`` and ``time``; those of ``states`` also have ``state``,
    and of equal times the greatest state counts. Events whose key or time is null, or that
    come before any state, get null; states with a null key or time are ignored. All states
    are looked up together, so the events are shuffled once.
    """
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    columns = [F.col(f"`{c}`").alias(c) for c in events.columns]
    chunk = lambda t: F.floor(F.unix_micros(t) / F.lit(chunk_seconds * 1_000_000))
    # events that cannot have a state are spread over many chunks of their own
    nowhere = F.lit(-(1 << 40)) - F.pmod(F.xxhash64(*columns), F.lit(1 << 12))
    both = events.select(F.col(key).alias("k"), F.when(known, F.col(time)).alias("t"), F.when(known, chunk(time)).otherwise(nowhere).alias("chunk"),
                         F.struct(*columns).alias("event"))
    for name, table in states.items():
        told = table.filter(known).select(F.col(key).alias("k"), F.col(time).alias("t"), chunk(time).alias("chunk"),
                                          F.struct(F.col(time).alias("since"), "state").alias(name))
        both = both.unionByName(told, allowMissingColumns=True)

    # the greatest state of equal times comes last, and the events of that time after it
    so_far = Window.partitionBy("k", "chunk").orderBy("t", F.col("event").isNotNull(), *states).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("k").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.filter(F.col("t").isNotNull()).groupBy("k", "chunk").agg(*(F.max(name).alias(name) for name in states))
    chunks = chunks.select("k", "chunk", *(F.last(name, ignorenulls=True).over(earlier).alias(f"{name}_before") for name in states))
    found = both.select("k", "chunk", "event", *(F.last(name, ignorenulls=True).over(so_far).alias(name) for name in states))
    carried = reduce(or_, (F.col(f"{name}_before").isNotNull() for name in states))
    joined = found.filter(F.col("event").isNotNull()).join(chunks.filter(carried), ["k", "chunk"], "left")
    return joined.select(*(F.col("event").getField(c).alias(c) for c in events.columns),
                         *(F.coalesce(name, f"{name}_before").alias(name) for name in states))


def in_force(events: DataFrame, states: DataFrame, key: str, time: str, *, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``events`` with ``since`` and ``state`` of the one table ``states``; see :func:`in_force_each`."""
    found = in_force_each(events, {"_found": states}, key, time, chunk_seconds=chunk_seconds)
    return found.select(*(F.col(f"`{c}`") for c in events.columns), "_found.since", "_found.state")


def payout_status_in_force(claims: DataFrame, logs: DataFrame, payouts: DataFrame, **options) -> DataFrame:
    """Every payout row with each claim of its reference and the status that the claim was in at that moment."""
    owners = claims.select("ClaimReference", "ClaimId").filter(F.col("ClaimId").isNotNull()).distinct()
    paid = payouts.select("ClaimReference", "PaymentReference", "PayoutStatus", F.col("TransactionDate").alias("at"), "PayoutAmount")
    reference = paid.withColumn("reference", F.col("ClaimReference"))
    events = left_join_non_null(reference, owners.withColumnRenamed("ClaimReference", "reference"), "reference").drop("reference")
    states = logs.select("ClaimId", F.col("TransitionDate").alias("at"), F.struct("CurrentStatusCategory", "CurrentStatusLabel").alias("state"))
    return in_force(events, states, "ClaimId", "at", **options).select(
        F.col("ClaimReference").alias("claim_reference"), F.col("PaymentReference").alias("payment_reference"),
        F.col("PayoutStatus").alias("payout_status"), F.col("at").alias("transaction_ts"), F.col("PayoutAmount").alias("payout_amount_usd"),
        F.col("ClaimId").alias("claim_id"), F.col("state.CurrentStatusCategory").alias("status_category"),
        F.col("state.CurrentStatusLabel").alias("status_label"), F.col("since").alias("status_since"))
