"""The wide claim master: facts, current step, workflow and payout rollups.

Three left joins: the payout rollup on ``claim_reference``, then the workflow
rollup and the current step on ``claim_id`` (one shuffle of each side on the
same key). The master thus lies by claim, and what groups or joins it by claim
needs no further shuffle. Claims whose reference is NULL can never match
a payout; they are spread over the join's partitions by a row hash instead of
piling into the single partition that NULL keys hash to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.measures import as_of_date, days
from claimlens.operators.facts import CLAIM_COLUMNS

MASTER_COLUMNS = (
    *CLAIM_COLUMNS,
    "ops_latest_status_category", "ops_latest_status_label", "ops_days_in_latest_step",
    "ops_is_terminal_status", "ops_first_transition_ts", "ops_last_transition_ts",
    "ops_avg_days_between_steps", "ops_total_steps_count", "ops_time_to_latest_status",
    "ops_reached_settled_flag", "ops_reached_payment_complete_flag",
    "ops_cnt_action_required_status", "ops_cnt_doc_missing_status",
    "fin_has_any_payout_flag", "fin_has_completed_payout_flag", "fin_total_payout_amount_usd",
    "fin_total_payouts", "fin_avg_payout_days", "fin_min_payout_steps_to_first_payout",
    "fin_max_payout_steps_to_last_payout", "fin_time_to_latest_payout", "fin_first_payout_ts",
    "fin_last_payout_ts", "biz_time_to_latest_payout_from_settled",
    "biz_time_to_latest_payout_from_claim_start",
)

_PAYMENT_FIELDS = (
    "has_any_payout_flag", "has_completed_payout_flag", "total_payout_amount_usd",
    "total_payouts", "avg_payout_days", "min_payout_steps_to_first_payout",
    "max_payout_steps_to_last_payout", "time_to_latest_payout", "first_payout_ts",
    "last_payout_ts",
)


def left_join_non_null(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, NULL keys never matching.

    NULL keys all hash to one shuffle partition. Here a left row with a NULL
    key joins on a stand-in value (a hash of the row) together with a flag
    that no right row carries, so it still cannot match, and NULL-key rows
    spread over all partitions instead of one. One join, no second pass.
    """
    is_null = F.col(key).isNull()
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]).cast("string")
    keyed_left = left.withColumn("_jk", F.when(is_null, spread).otherwise(F.col(key))) \
        .withColumn("_jn", is_null)
    keyed_right = (right.filter(F.col(key).isNotNull()).withColumnRenamed(key, "_jk")
                   .withColumn("_jn", F.lit(False)))
    return keyed_left.join(keyed_right, ["_jk", "_jn"], "left").drop("_jk", "_jn")


def claim_master(facts: DataFrame, steps: DataFrame | None, workflow: DataFrame, payments: DataFrame | None,
                 *, corrected: bool = False, as_of=None) -> DataFrame:
    """One row per claim fact and current step (claims without a log keep one row).

    With the default rules every step tied at a claim's latest time is current,
    so such claims repeat. With ``corrected`` the current step is the rollup's
    ``last_step`` (``steps`` is not read), held until ``as_of``, and the two
    ``biz_`` lags are signed forward: positive when the payout comes later.
    Without ``payments`` every claim is treated as having no payout.
    """
    latest = {"ops_latest_status_category": "status_category", "ops_latest_status_label": "status_label"}
    wf = workflow.select(
        "claim_id",
        F.col("first_transition_ts").alias("ops_first_transition_ts"),
        F.col("last_transition_ts").alias("ops_last_transition_ts"),
        F.col("avg_days_between_steps").alias("ops_avg_days_between_steps"),
        F.col("total_steps_count").alias("ops_total_steps_count"),
        F.col("reached_settled_flag").alias("_settled"),
        F.col("reached_payment_complete_flag").alias("_paid"),
        F.col("cnt_action_required_status").alias("_actions"),
        F.col("cnt_doc_missing_status").alias("_docs"),
        F.col("reached_settled_flag_first_ts").alias("_settled_ts"),
        *([*(F.col(f"last_step.{c}").alias(n) for n, c in latest.items()),
           days("last_step.transition_ts", as_of_date(as_of)).cast("int").alias("ops_days_in_latest_step")] if corrected else []),
    )
    joined = facts.select(*CLAIM_COLUMNS)
    if payments is not None:
        pay = payments.select("claim_reference", *[F.col(c).alias(f"_p_{c}") for c in _PAYMENT_FIELDS])
        joined = left_join_non_null(joined, pay, "claim_reference")
    else:
        absent = {"first_payout_ts": "timestamp", "last_payout_ts": "timestamp",
                  "total_payout_amount_usd": "double", "avg_payout_days": "double",
                  "total_payouts": "long"}
        joined = joined.select("*", *[F.lit(None).cast(absent.get(c, "int")).alias(f"_p_{c}")
                                      for c in _PAYMENT_FIELDS])
    joined = joined.join(wf, "claim_id", "left")
    if not corrected:
        current = steps.filter(F.col("is_current_step")).select(
            "claim_id", *(F.col(c).alias(n) for n, c in latest.items()),
            F.col("days_in_step").alias("ops_days_in_latest_step"))
        joined = joined.join(current, "claim_id", "left")

    def fin(name):
        return F.coalesce(F.col(f"_p_{name}"), F.lit(0))

    last_paid = F.col("_p_last_payout_ts")
    if corrected:
        from_settled = days("_settled_ts", last_paid)
        from_start = days("ops_first_transition_ts", last_paid)
    else:
        from_settled = days(last_paid, "_settled_ts")
        from_start = days(last_paid, "ops_first_transition_ts")
    return joined.select(
        *CLAIM_COLUMNS,
        "ops_latest_status_category", "ops_latest_status_label", "ops_days_in_latest_step",
        rules.flag(rules.is_terminal("ops_latest_status_category")).alias("ops_is_terminal_status"),
        "ops_first_transition_ts", "ops_last_transition_ts", "ops_avg_days_between_steps",
        "ops_total_steps_count",
        F.abs(F.datediff("ops_first_transition_ts", "ops_last_transition_ts")).alias("ops_time_to_latest_status"),
        F.coalesce("_settled", F.lit(0)).alias("ops_reached_settled_flag"),
        F.coalesce("_paid", F.lit(0)).alias("ops_reached_payment_complete_flag"),
        F.coalesce("_actions", F.lit(0)).cast("long").alias("ops_cnt_action_required_status"),
        F.coalesce("_docs", F.lit(0)).cast("long").alias("ops_cnt_doc_missing_status"),
        fin("has_any_payout_flag").cast("int").alias("fin_has_any_payout_flag"),
        fin("has_completed_payout_flag").cast("int").alias("fin_has_completed_payout_flag"),
        fin("total_payout_amount_usd").cast("double").alias("fin_total_payout_amount_usd"),
        fin("total_payouts").cast("long").alias("fin_total_payouts"),
        fin("avg_payout_days").cast("double").alias("fin_avg_payout_days"),
        fin("min_payout_steps_to_first_payout").cast("int").alias("fin_min_payout_steps_to_first_payout"),
        fin("max_payout_steps_to_last_payout").cast("int").alias("fin_max_payout_steps_to_last_payout"),
        fin("time_to_latest_payout").cast("int").alias("fin_time_to_latest_payout"),
        F.col("_p_first_payout_ts").alias("fin_first_payout_ts"),
        last_paid.alias("fin_last_payout_ts"),
        from_settled.cast("int").alias("biz_time_to_latest_payout_from_settled"),
        from_start.cast("int").alias("biz_time_to_latest_payout_from_claim_start"),
    )
