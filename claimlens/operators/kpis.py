"""KPI reports over the claim master and the status steps.

Every report is a grouped aggregation with map-side partial aggregation.
Reports over single steps first count equal steps of a claim, so a claim with
very many transitions joins the master as a few rows. Quantiles of days are
exact: they come from the number of steps for each number of days, a table
that does not grow with the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.measures import days, money_sum, rate_pct, safe_corr
from claimlens.operators.master import left_join_non_null

SUMMARY_METRICS = (
    "total_claims", "avg_resolution_days", "avg_workflow_steps", "settled_rate_pct",
    "payout_rate_pct", "total_payout_usd", "avg_days_current_status", "avg_doc_friction",
    "claims_stuck_14days",
)


def _days_and_claims(pairs: DataFrame, keys: list[str], percents: dict[str, int],
                     claims: dict[str, Column]) -> DataFrame:
    """Mean and quantiles of ``days_in_step`` and numbers of distinct claims for each group.

    ``pairs`` has one row for each distinct (group, claim, days) with its number of steps
    ``n``. A quantile is the least number of days that so many percent of the steps do not
    exceed. ``claims`` are conditions on a claim's row of most days in the group; each counts
    the claims that meet it. Everything comes from one pass over ``pairs``.
    """
    slowest = F.row_number().over(Window.partitionBy("claim_id", *keys).orderBy(F.desc_nulls_last("days_in_step"))) == 1
    timed = F.when(F.col("days_in_step").isNotNull(), F.col("n"))
    by_days = pairs.withColumn("slowest", slowest).groupBy(F.struct(*keys).alias("group"), "days_in_step").agg(
        F.sum(timed).alias("n"), *(F.count_if(F.col("slowest") & condition).alias(name) for name, condition in claims.items()))
    group = Window.partitionBy("group")
    by_days = by_days.withColumn("up_to", F.sum("n").over(group.orderBy("days_in_step"))).withColumn("all", F.sum("n").over(group))
    return by_days.groupBy("group").agg(
        (F.sum(F.col("days_in_step") * F.col("n")) / F.sum("n")).alias("avg_days"),
        *(F.min(F.when(100 * F.col("up_to") >= percent * F.col("all"), F.col("days_in_step"))).alias(name)
          for name, percent in percents.items()),
        *(F.sum(name).alias(name) for name in claims)).select("group.*", "avg_days", *percents, *claims)


def step_timing(master: DataFrame, steps: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Days per status by vertical, status and current flag, with payout completion.

    ``payout_completion_rate_pct`` is the share of distinct claims with a
    completed payout times 0.1 (so 0 to 0.1, as the established report defines it);
    with ``corrected`` it is times 100.
    """
    factor = 100.0 if corrected else 0.1
    alike = steps.groupBy("claim_id", "status_category", "is_current_step", "days_in_step").agg(F.count(F.lit(1)).alias("_steps"))
    rows = master.groupBy("claim_id", "insurance_vertical").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("fin_has_completed_payout_flag").alias("_paid"))
    pairs = rows.join(alike, "claim_id", "left").withColumn("n", F.col("_rows") * F.coalesce("_steps", F.lit(1)))
    found = _days_and_claims(
        pairs, ["insurance_vertical", "status_category", "is_current_step"],
        {"median_days_in_status": 50, "p95_days_in_status": 95},
        {"claims_in_status": F.col("claim_id").isNotNull(), "_paid": F.col("claim_id").isNotNull() & (F.col("_paid") == 1)})
    return found.select(
        "insurance_vertical", "status_category", "is_current_step", F.col("avg_days").alias("avg_days_in_status"),
        "median_days_in_status", "p95_days_in_status", "claims_in_status",
        F.try_divide(F.col("_paid").cast("double") * F.lit(factor), F.col("claims_in_status").cast("double"))
        .alias("payout_completion_rate_pct"))


def workflow_efficiency(master: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Steps per claim, days per step, resolution days, settled rate and document friction.

    ``avg_days_between_steps`` divides each claim's first-to-last calendar days
    by its step count; with ``corrected`` by its number of gaps (steps - 1),
    claims with one step contributing nothing.
    """
    span = days("ops_first_transition_ts", "ops_last_transition_ts").cast("double")
    steps = F.col("ops_total_steps_count").cast("double")
    per_step = F.try_divide(span, steps - F.lit(1.0)) if corrected else F.try_divide(span, steps)
    return master.groupBy("insurance_vertical").agg(
        F.round(F.avg("ops_total_steps_count"), 1).alias("avg_steps_per_claim"),
        F.round(F.avg(per_step), 1).alias("avg_days_between_steps"),
        F.round(F.avg("ops_time_to_latest_status"), 1).alias("avg_resolution_days"),
        F.round(rate_pct("ops_reached_settled_flag"), 1).alias("settled_rate_pct"),
        F.round(F.avg("ops_cnt_doc_missing_status"), 1).alias("avg_doc_friction"),
    )


def bottlenecks(steps: DataFrame, master: DataFrame, *, slow_days: int = 7) -> DataFrame:
    """Days before (or, with corrected steps, in) each status, by vertical, status and settlement.

    Log rows without a claim group under a NULL vertical and flag. Rows come
    ordered by ``avg_days_stuck`` descending, NULL last.
    """
    alike = steps.groupBy("claim_id", "status_category", "days_in_step").agg(F.count(F.lit(1)).alias("_steps"))
    rows = (master.groupBy("claim_id", "insurance_vertical", "ops_reached_settled_flag")
            .agg(F.count(F.lit(1)).alias("_rows")))
    pairs = (left_join_non_null(alike, rows, "claim_id")
             .withColumn("n", F.col("_steps") * F.coalesce("_rows", F.lit(1))))
    known = F.col("claim_id").isNotNull()
    found = _days_and_claims(
        pairs, ["insurance_vertical", "status_category", "ops_reached_settled_flag"], {"p90_days_stuck": 90},
        {"claims_stuck": known, "claims_stuck_7plus_days": known & (F.col("days_in_step") >= slow_days)})
    return found.select(
        "insurance_vertical", "status_category", "ops_reached_settled_flag", F.round("avg_days", 1).alias("avg_days_stuck"),
        "p90_days_stuck", "claims_stuck", "claims_stuck_7plus_days").orderBy(F.desc_nulls_last("avg_days_stuck"))


def friction_correlation(master: DataFrame) -> DataFrame:
    """Pearson correlations of friction with payout, delay and resolution time per vertical."""
    return master.groupBy("insurance_vertical").agg(
        safe_corr("ops_cnt_doc_missing_status", "fin_total_payout_amount_usd").alias("doc_friction_payout_corr"),
        safe_corr("ops_cnt_action_required_status", "ops_days_in_latest_step").alias("action_friction_delay_corr"),
        safe_corr("ops_total_steps_count", "ops_time_to_latest_status").alias("steps_resolution_corr"),
        F.avg("fin_total_payout_amount_usd").alias("avg_payout_usd"),
        F.avg("ops_cnt_doc_missing_status").alias("avg_doc_requests"),
    )


def summary_metrics(stuck_days: int = 14):
    """The headline KPI aggregates, in report order."""
    stuck = (F.col("ops_days_in_latest_step") > stuck_days) & (F.col("ops_is_terminal_status") == 0)
    return [
        F.count(F.lit(1)).alias("total_claims"),
        F.round(F.avg("ops_time_to_latest_status"), 1).alias("avg_resolution_days"),
        F.round(F.avg("ops_total_steps_count"), 1).alias("avg_workflow_steps"),
        F.round(rate_pct("ops_reached_settled_flag"), 1).alias("settled_rate_pct"),
        F.round(rate_pct("fin_has_completed_payout_flag"), 1).alias("payout_rate_pct"),
        money_sum("fin_total_payout_amount_usd", 0).alias("total_payout_usd"),
        F.round(F.avg("ops_days_in_latest_step"), 1).alias("avg_days_current_status"),
        F.round(F.avg("ops_cnt_doc_missing_status"), 1).alias("avg_doc_friction"),
        F.count_if(F.coalesce(stuck, F.lit(False))).alias("claims_stuck_14days"),
    ]


def summary(master: DataFrame, *, stuck_days: int = 14) -> DataFrame:
    """Headline KPIs per vertical, with the count of claims idle beyond ``stuck_days``."""
    return master.groupBy("insurance_vertical").agg(*summary_metrics(stuck_days)).select(
        F.lit("Summary").alias("report_type"), "insurance_vertical", *SUMMARY_METRICS)


def summary_by_claim_type(master: DataFrame, *, stuck_days: int = 14) -> DataFrame:
    """Headline KPIs per vertical and claim type."""
    return master.groupBy("insurance_vertical", "claim_type_category").agg(
        *summary_metrics(stuck_days))
