"""Sequences of statuses that many claims go through, with other steps in between."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import work_dir


def status_paths(transitions: DataFrame) -> DataFrame:
    """Each claim's statuses in order, without nulls, equal neighbours once; claims without any are left out."""
    steps = transitions.filter(F.col("CurrentStatusCategory").isNotNull()).select("ClaimId", "TransitionDate", "CurrentStatusCategory").distinct()
    ordered = steps.groupBy("ClaimId").agg(F.array_sort(F.collect_list(F.struct("TransitionDate", "CurrentStatusCategory"))).alias("steps"))
    changes = F.filter("steps", lambda step, i: (i == 0) | (step["CurrentStatusCategory"] != F.get("steps", i - 1)["CurrentStatusCategory"]))
    return ordered.select("ClaimId", F.transform(changes, lambda step: step["CurrentStatusCategory"]).alias("path"))


def frequent_status_sequences(transitions: DataFrame, percent: int = 10) -> DataFrame:
    """Sequences of two statuses or more that at least ``percent`` % of claims with a path contain, of any length."""
    spark = transitions.sparkSession
    path = f"{work_dir(spark, 'paths')}/paths"
    status_paths(transitions).select(F.transform("path", lambda s: F.array(s)).alias("sequence")).write.parquet(path)
    paths = spark.read.parquet(path)
    claims = paths.count()
    # a hair less than asked for, as the exact share is compared below
    miner = PrefixSpan(minSupport=max(0.0, percent / 100 - 1e-9), maxPatternLength=(1 << 31) - 1)
    found = miner.findFrequentSequentialPatterns(paths)
    return found.filter((F.size("sequence") > 1) & (100 * F.col("freq") >= percent * claims)).select(
        F.flatten("sequence").alias("sequence"), F.col("freq").alias("claims"), (100.0 * F.col("freq") / max(claims, 1)).alias("support_pct"))
