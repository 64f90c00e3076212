"""Distinct active claims for any period, from one stored summary a day.

A day's summary is its number of transitions and a sketch of the claims that had one.
Sketches merge: a claim that was active on several days of a period counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans.incremental import batch_ids, landed_in
from claimlens.plans.merge import KeyedSnapshots

#: Registers of a sketch as a power of 2; the standard error is about 0.8 %.
SKETCH_SIZE = 14
GRAINS = ("day", "week", "month", "quarter", "year")


def daily_activity(logs: DataFrame) -> DataFrame:
    """One mergeable summary for each UTC day with transitions."""
    return logs.filter(F.col("TransitionDate").isNotNull()).groupBy(F.to_date("TransitionDate").alias("day")).agg(
        F.count("*").alias("transitions"), F.hll_sketch_agg("ClaimId", SKETCH_SIZE).alias("claims"))


def merged_activity(summaries: DataFrame, *by) -> DataFrame:
    """Summaries added up for each value of ``by``."""
    return summaries.groupBy(*by).agg(F.sum("transitions").alias("transitions"), F.hll_union_agg("claims").alias("claims"))


def update_activity(spark: SparkSession, logs: DataFrame, path: str, *, unit: str = "day") -> DataFrame:
    """Add landed transitions to the stored summaries batch by batch, and return these.

    A batch rewrites the summaries of those days only that its rows belong to, late rows
    included. A run goes on after the last batch stored, so no row counts twice.
    """
    target = KeyedSnapshots(spark, path, "day")
    last = target.last_batch()
    for batch in batch_ids((logs, "IngestedAt"), unit=unit):
        if last is not None and batch <= last:
            continue
        new = daily_activity(logs.filter(landed_in("IngestedAt", batch, unit)[0]))
        if last is not None:
            new = merged_activity(new.unionByName(target.read().join(new.select("day"), "day", "left_semi")), "day")
        target.upsert(new, batch)
        last = target.last_batch()
    if last is None:
        return daily_activity(logs)
    target.compact()
    return target.read()


def active_claims_by_period(summaries: DataFrame) -> DataFrame:
    """Transitions and approximate distinct claims of every day, week, month, quarter and year."""
    periods = F.explode(F.array(*(F.struct(F.lit(grain).alias("grain"), (F.col("day") if grain == "day" else F.trunc("day", grain)).alias("period_start"))
                                  for grain in GRAINS)))
    return merged_activity(summaries.withColumn("period", periods), "period").select(
        "period.*", "transitions", F.hll_sketch_estimate("claims").alias("approx_claims"))
