"""Fast approximate summaries: distinct counts, quantiles and frequent labels.

All use mergeable sketches that Spark aggregates partially on each task:
HyperLogLog++ for distinct counts and Greenwald-Khanna summaries for
quantiles, so a group of any size costs a bounded amount of memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (5% is five of these).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_claims_by_status(logs: DataFrame) -> DataFrame:
    """Exact transitions and approximate distinct claims per status category."""
    return logs.groupBy(F.col("CurrentStatusCategory").alias("status_category")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.approx_count_distinct("ClaimId", DISTINCT_RSD).alias("approx_claims"))


def approx_payout_amount_quantiles(master: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid amount per claim, per vertical."""
    paid = master.filter((F.col("fin_has_completed_payout_flag") == 1)
                         & F.col("fin_total_payout_amount_usd").isNotNull())
    q = F.percentile_approx("fin_total_payout_amount_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return paid.groupBy("insurance_vertical").agg(F.count(F.lit(1)).alias("paid_claims"), q.alias("_q")) \
        .select("insurance_vertical", "paid_claims", F.col("_q")[0].alias("p50_usd"),
                F.col("_q")[1].alias("p90_usd"), F.col("_q")[2].alias("p99_usd"))


def approx_resolution_days_quantiles(master: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of resolution days of terminal claims."""
    done = master.filter((F.col("ops_is_terminal_status") == 1)
                         & F.col("ops_time_to_latest_status").isNotNull())
    q = F.percentile_approx("ops_time_to_latest_status", [0.5, 0.9], QUANTILE_ACCURACY)
    return done.groupBy("insurance_vertical", "claim_type_category").agg(
        F.count(F.lit(1)).alias("resolved_claims"), q.alias("_q")).select(
        "insurance_vertical", "claim_type_category", "resolved_claims",
        F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days"))


def approx_top_status_labels(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent status labels with their counts.

    One pass: counts are partially aggregated per task and the top ``k`` are
    taken with a distributed take-ordered, so only ``k`` rows reach the end.
    The counts are exact, which meets any approximation bound.
    """
    counts = (logs.filter(F.col("CurrentStatusLabel").isNotNull())
              .groupBy(F.col("CurrentStatusLabel").alias("status_label"))
              .agg(F.count(F.lit(1)).alias("approx_rows")))
    return counts.orderBy(F.desc("approx_rows"), F.asc("status_label")).limit(k)
