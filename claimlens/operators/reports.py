"""Operational and financial reports over the claim master and status steps.

Drill-downs of the KPI alerts, workflow maps (transition matrix and path
variants), cohorts, backlogs, payment-retry and cash-flow views. All are
compositions of joins, windows over bounded groups and partially aggregated
group-bys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.measures import days, lower_median, money_sum, rate_pct
from claimlens.operators.master import left_join_non_null


def stuck_claims_list(master: DataFrame, *, stuck_days: int = 14) -> DataFrame:
    """Master rows behind the stuck-claim alert: not terminal, latest step after a long wait."""
    return master.filter((F.col("ops_is_terminal_status") == 0)
                         & (F.col("ops_days_in_latest_step") > stuck_days)).select(
        "claim_id", "claim_reference", "insurance_vertical", "ops_latest_status_category",
        "ops_latest_status_label", "ops_days_in_latest_step", "ops_last_transition_ts")


def settlement_payout_mismatches(master: DataFrame) -> DataFrame:
    """Claims settled without a completed payout, and paid without ever settling."""
    flags = master.select("claim_id", "claim_reference", "ops_reached_settled_flag",
                          "fin_has_completed_payout_flag").distinct()
    settled, paid = F.col("ops_reached_settled_flag") == 1, F.col("fin_has_completed_payout_flag") == 1
    return (flags.filter(settled != paid)
            .select("claim_id", "claim_reference",
                    F.when(settled, F.lit("settled_unpaid")).otherwise(F.lit("paid_unsettled")).alias("mismatch")))


def status_transition_matrix(transitions: DataFrame) -> DataFrame:
    """Moves between consecutive status categories of a claim, with the days between.

    Takes transitions in any order. Moves are counted per claim first, so that
    distinct claims need no second pass over the moves.
    """
    from claimlens.operators import sequencing as seq
    from claimlens.operators.facts import STEP_TIEBREAK
    moves = seq.sequence_within(transitions.filter(F.col("claim_id").isNotNull()), "claim_id", "transition_ts",
                                STEP_TIEBREAK, carry="status_category").filter(F.col(seq.SEQ) > 1)
    between = days(F.col(seq.PREV), "transition_ts")
    per_claim = moves.groupBy("claim_id", F.col(seq.PREV_VALUE).alias("from_category"),
                              F.col("status_category").alias("to_category")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(between).alias("days"), F.count(between).alias("timed"))
    return per_claim.groupBy("from_category", "to_category").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("claims"),
        F.try_divide(F.sum("days").cast("double"), F.sum("timed")).alias("avg_days"))


def claim_path_variants(steps: DataFrame) -> DataFrame:
    """Distinct ordered paths of status categories, with claim counts and resolution days.

    A claim's path is identified by its length and two order-aware 64-bit
    fingerprints summed over its steps (positional hashes), which aggregate
    partially like any sum; only one representative claim per distinct path
    has its path materialised as an array.
    """
    s = steps.filter(F.col("claim_id").isNotNull()).select(
        "claim_id", "step_sequence", "status_category", "transition_ts")
    elem = F.struct(F.col("step_sequence"), F.col("status_category"))
    h1 = F.xxhash64(elem, F.lit("path-a")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("path-b"), elem).cast("decimal(38,0)")
    per_claim = s.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("_len"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"),
        days(F.min("transition_ts"), F.max("transition_ts")).alias("_days"))
    total = per_claim.agg(F.count(F.lit(1)).alias("_all"))
    variants = per_claim.groupBy("_len", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg("_days").alias("avg_resolution_days"),
        F.min("claim_id").alias("_rep"))
    reps = variants.select(F.col("_rep").alias("claim_id"))
    rep_paths = (s.join(reps, "claim_id", "left_semi").groupBy("claim_id")
                 .agg(F.sort_array(F.collect_list(F.struct("step_sequence", "status_category"))).alias("_p"))
                 .select(F.col("claim_id").alias("_rep"),
                         F.transform("_p", lambda x: x["status_category"]).alias("path")))
    out = (variants.join(rep_paths, "_rep").withColumn("_one", F.lit(1))
           .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one"))
    return out.select("path", "claims",
                      (F.lit(100.0) * F.col("claims") / F.col("_all")).alias("share_pct"),
                      "avg_resolution_days")


def payout_attempts_distribution(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Claims by number of payout attempts per vertical, with the completed share."""
    pay = payments.select("claim_reference", "total_payout_attempts", "has_completed_payout_flag")
    joined = left_join_non_null(facts.select("insurance_vertical", "claim_reference"), pay, "claim_reference")
    attempts = F.coalesce(F.col("total_payout_attempts"), F.lit(0)).cast("long")
    return joined.groupBy("insurance_vertical", attempts.alias("attempts")).agg(
        F.count(F.lit(1)).alias("claims"),
        rate_pct(F.coalesce(F.col("has_completed_payout_flag"), F.lit(0))).alias("completed_rate_pct"))


def payout_retry_outcomes(payouts: DataFrame) -> DataFrame:
    """References with a failed attempt: attempts, failures and completion after the first failure."""
    rows = payouts.filter(F.col("ClaimReference").isNotNull())
    failed = rules.is_failed_payout("PayoutStatus")
    done = rules.is_completed_payout("PayoutStatus")
    per_attempt = rows.groupBy("ClaimReference", "PaymentReference").agg(
        F.max(failed.cast("int")).alias("_failed"),
        F.min(F.when(failed, F.col("TransactionDate"))).alias("_first_fail"),
        F.max(F.when(done, F.col("TransactionDate"))).alias("_last_done"))
    per_ref = per_attempt.groupBy("ClaimReference").agg(
        F.count("PaymentReference").alias("attempts"),
        F.count(F.when(F.col("_failed") == 1, F.col("PaymentReference"))).alias("failed_attempts"),
        F.max(F.when(F.col("PaymentReference").isNotNull(), F.col("_failed"))).alias("_any_failed"),
        F.min("_first_fail").alias("first_failure_ts"),
        F.max("_last_done").alias("_last_done"))
    return per_ref.filter(F.col("_any_failed") == 1).select(
        F.col("ClaimReference").alias("claim_reference"), "attempts", "failed_attempts",
        "first_failure_ts",
        F.coalesce(F.col("_last_done") > F.col("first_failure_ts"), F.lit(False)).alias("completed_after_failure"))


def doc_friction_impact(master: DataFrame) -> DataFrame:
    """Settlement, resolution days and payout by document-friction bucket per vertical."""
    n = F.col("ops_cnt_doc_missing_status")
    bucket = F.when(n >= 3, F.lit("3+")).otherwise(n.cast("string"))
    return master.groupBy("insurance_vertical", bucket.alias("friction_bucket")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.round(rate_pct("ops_reached_settled_flag"), 1).alias("settled_rate_pct"),
        F.round(F.avg("ops_time_to_latest_status"), 1).alias("avg_resolution_days"),
        F.round(F.avg("fin_total_payout_amount_usd"), 2).alias("avg_payout_usd"))


def monthly_claim_cohorts(master: DataFrame) -> DataFrame:
    """Cohorts by reported month and vertical: counts, rates, paid total and resolution days."""
    month = F.trunc("reported_date", "month")
    return master.groupBy(month.alias("report_month"), "insurance_vertical").agg(
        F.count(F.lit(1)).alias("claims"),
        F.round(rate_pct("ops_reached_settled_flag"), 1).alias("settled_rate_pct"),
        F.round(rate_pct("fin_has_completed_payout_flag"), 1).alias("payout_rate_pct"),
        money_sum("fin_total_payout_amount_usd", 2).alias("total_payout_usd"),
        F.round(F.avg("ops_time_to_latest_status"), 1).alias("avg_resolution_days"))


def settlement_to_payout_lag(master: DataFrame) -> DataFrame:
    """Days from first settlement to last payout per vertical, and payments before settlement."""
    lag = F.col("biz_time_to_latest_payout_from_settled")
    rows = master.filter(lag.isNotNull())
    return rows.groupBy("insurance_vertical").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg(lag).alias("avg_lag_days"),
        lower_median("biz_time_to_latest_payout_from_settled").cast("int").alias("median_lag_days"),
        F.count_if(lag < 0).alias("paid_before_settlement"))


def coverage_outcome_rates(master: DataFrame) -> DataFrame:
    """Outcomes of claims inside and outside cover per vertical."""
    def inside(d):
        return F.coalesce(F.col(d).between(F.col("policy_start_date"), F.col("policy_end_date")),
                          F.lit(False))

    declined = F.coalesce(F.lower(F.trim("ops_latest_status_category")) == "declined", F.lit(False))
    return master.groupBy("insurance_vertical", inside("reported_date").alias("report_in_policy"),
                          inside("loss_date").alias("loss_in_policy")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.round(rate_pct("ops_reached_settled_flag"), 1).alias("settled_rate_pct"),
        F.round(rate_pct(declined.cast("int")), 1).alias("declined_rate_pct"),
        money_sum("fin_total_payout_amount_usd", 2).alias("paid_usd"))


def step_timing_by_transition_type(steps: DataFrame) -> DataFrame:
    """Days spent in each status by how it was entered (automatic or manual)."""
    rows = steps.filter(F.col("days_in_step").isNotNull()).withColumn(
        "transition_type", F.lower(F.trim("TransitionType")))
    return rows.groupBy("status_category", "transition_type").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg("days_in_step").alias("avg_days"),
        lower_median("days_in_step").cast("int").alias("median_days"),
        F.max("days_in_step").alias("max_days"))


def claim_status_disagreements(master: DataFrame) -> DataFrame:
    """Claims whose claim-system status contradicts the workflow's current status."""
    rows = master.filter(F.col("ops_latest_status_category").isNotNull()).select(
        "claim_id", "claim_status", "ops_latest_status_category", "ops_is_terminal_status").distinct()
    s = F.lower(F.trim("claim_status"))
    kind = (F.when((s == "closed") & (F.col("ops_is_terminal_status") == 0), F.lit("closed_but_active"))
            .when((s == "open") & (F.col("ops_is_terminal_status") == 1), F.lit("open_but_ended")))
    return (rows.withColumn("disagreement", kind).filter(F.col("disagreement").isNotNull())
            .select("claim_id", "claim_status", "ops_latest_status_category", "disagreement"))


def claim_vertical(claims: DataFrame, key: str) -> DataFrame:
    """The smallest non-NULL vertical of the claim rows sharing ``key`` (one row per key value)."""
    return (claims.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min("InsuranceVertical").alias("insurance_vertical")))


def daily_payout_cashflow(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Completed payouts per day and vertical: amount, payments and references."""
    done = payouts.filter(F.col("TransactionDate").isNotNull()
                          & rules.is_completed_payout("PayoutStatus"))
    verticals = claim_vertical(claims, "ClaimReference")
    rows = left_join_non_null(done, verticals, "ClaimReference")
    return rows.groupBy(F.to_date("TransactionDate").alias("day"), "insurance_vertical").agg(
        F.coalesce(money_sum("PayoutAmount"), F.lit(0.0)).alias("paid_usd"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("ClaimReference").alias("claim_references"))


def week_end(ts_col):
    """The Sunday ending the week that contains a time's UTC date."""
    return F.next_day(F.date_sub(F.to_date(ts_col), 1), "Sun")


def weekly_open_backlog(claims: DataFrame, logs: DataFrame, *, first_week_end=dt.date(2023, 1, 1),
                        last_week_end=dt.date(2024, 6, 30), **seq_options) -> DataFrame:
    """Claims open at each Sunday cut-off and claims started that week, per vertical.

    A claim's state changes only at its own transitions, so instead of testing
    every claim at every cut-off, each open spell becomes a +1 on the week it
    starts to show and a -1 on the week the next state replaces it. A running
    sum over each vertical's weeks (a bounded series) gives the open count,
    and the weeks between changes are filled by expanding each change to the
    weeks it covers.
    """
    from claimlens.operators import sequencing as seq
    rows = logs.filter(F.col("ClaimId").isNotNull() & F.col("TransitionDate").isNotNull())
    per_time = rows.groupBy("ClaimId", "TransitionDate").agg(
        F.max(rules.is_terminal("CurrentStatusCategory").cast("int")).alias("_term"))
    states = seq.sequence_within(per_time, "ClaimId", "TransitionDate", **seq_options)
    states = states.select("ClaimId", (F.col("_term") == 0).alias("_open"),
                           week_end("TransitionDate").alias("_from"),
                           week_end(F.col(seq.NEXT)).alias("_until"))
    spells = states.filter(F.col("_open") & (F.col("_until").isNull() | (F.col("_until") > F.col("_from"))))
    verticals = claim_vertical(claims, "ClaimId")
    changes = (spells.select("ClaimId", F.col("_from").alias("week_end"), F.lit(1).alias("d"),
                             F.lit(0).alias("n"))
               .unionByName(spells.filter(F.col("_until").isNotNull())
                            .select("ClaimId", F.col("_until").alias("week_end"), F.lit(-1).alias("d"),
                                    F.lit(0).alias("n")))
               .unionByName(rows.groupBy("ClaimId").agg(F.min("TransitionDate").alias("_start"))
                            .select("ClaimId", week_end("_start").alias("week_end"), F.lit(0).alias("d"),
                                    F.lit(1).alias("n"))))
    weekly = (changes.join(verticals, "ClaimId", "left")
              .groupBy("insurance_vertical", "week_end").agg(F.sum("d").alias("d"), F.sum("n").alias("n")))
    series = Window.partitionBy("insurance_vertical").orderBy("week_end")
    weekly = weekly.select(
        "insurance_vertical", "week_end", "n",
        F.sum("d").over(series.rowsBetween(Window.unboundedPreceding, 0)).alias("open_claims"),
        F.lead("week_end").over(series).alias("_next_week"))
    last = F.lit(last_week_end)
    until = F.least(F.coalesce(F.date_sub(F.col("_next_week"), 7), last), last)
    expanded = weekly.select(
        "insurance_vertical", "open_claims", "n", F.col("week_end").alias("_change_week"),
        F.explode(F.sequence(F.col("week_end"), F.greatest(until, F.col("week_end")),
                             F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    out = expanded.select(
        "week_end", "insurance_vertical", F.col("open_claims").cast("long").alias("open_claims"),
        F.when(F.col("week_end") == F.col("_change_week"), F.col("n")).otherwise(F.lit(0))
        .cast("long").alias("new_claims"))
    return out.filter((F.col("week_end") >= F.lit(first_week_end)) & (F.col("week_end") <= last)
                      & ((F.col("open_claims") > 0) | (F.col("new_claims") > 0)))


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of a number in each group: ``group`` and ``median``.

    Values are first counted in bins a thousandth of their size wide, which tells the bins
    that hold the two middle values. Only values in these bins are then counted one by one,
    so no task or buffer gets all values of a group. NULL values are left out.
    """
    size = F.floor(F.log1p(F.abs(F.col(value))) * 1000)
    binned = rows.filter(F.col(value).isNotNull()).select(
        F.col(group), F.col(value).cast("double").alias("_v"), F.when(F.col(value) < 0, -size).otherwise(size).alias("_bin"))
    upwards = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = (binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_upto", F.sum("_n").over(upwards)).withColumn("_all", F.sum("_n").over(Window.partitionBy(group))))
    ranks = bins.select(group, "_bin", (F.col("_upto") - F.col("_n")).alias("_before"), "_upto",
                        F.expr("(_all + 1) div 2").alias("_low"), F.expr("_all div 2 + 1").alias("_high"))
    ranks = ranks.filter((F.col("_before") < F.col("_high")) & (F.col("_upto") >= F.col("_low"))).drop("_upto")
    counted = (binned.join(ranks, [group, "_bin"])
               .groupBy(group, "_bin", "_before", "_low", "_high", "_v").agg(F.count(F.lit(1)).alias("_n")))
    within = Window.partitionBy(group, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_before") + F.sum("_n").over(within)
    placed = counted.select(group, "_v", "_low", "_high", last.alias("_last"), (last - F.col("_n")).alias("_ahead"))

    def at(rank: str):
        return F.max(F.when((F.col("_ahead") < F.col(rank)) & (F.col("_last") >= F.col(rank)), F.col("_v")))
    return placed.groupBy(group).agg(((at("_low") + at("_high")) / 2).alias("median"))


def payout_amount_outliers(master: DataFrame, *, threshold: float = 3.5) -> DataFrame:
    """Paid claims whose total payout is extreme for their vertical and claim type.

    robust_z = (amount - median) / (1.4826 * MAD), with exact medians (the
    mean of the two middle values for an even count). Groups with a zero MAD
    give no rows.
    """
    paid = master.filter((F.col("fin_has_completed_payout_flag") == 1)
                         & F.col("fin_total_payout_amount_usd").isNotNull()).select(
        "claim_id", "claim_reference", "insurance_vertical", "claim_type_category",
        F.col("fin_total_payout_amount_usd").alias("amount_usd"),
        F.struct("insurance_vertical", "claim_type_category").alias("_g"))
    med = exact_medians(paid, "_g", "amount_usd").withColumnRenamed("median", "_m")
    dev = paid.join(med, "_g").withColumn("_ad", F.abs(F.col("amount_usd") - F.col("_m")))
    mad = exact_medians(dev, "_g", "_ad").withColumnRenamed("median", "_mad")
    scored = dev.join(mad.filter(F.col("_mad") > 0), "_g").withColumn(
        "robust_z", (F.col("amount_usd") - F.col("_m")) / (F.lit(1.4826) * F.col("_mad")))
    return scored.filter(F.abs("robust_z") > threshold).select(
        "claim_id", "claim_reference", "insurance_vertical", "claim_type_category", "amount_usd", "robust_z")


def claim_reopen_cycles(steps: DataFrame, claims: DataFrame, **seq_options) -> DataFrame:
    """Claims whose workflow left a terminal status for an active one, and how often.

    Over steps with a claim id and a category, in step order. A reopen is a
    move from a terminal category (lower-cased, trimmed) to a non-terminal
    one. One row per claim with at least one reopen: the number of reopens,
    the time of the first, the calendar days it followed the terminal step,
    the claim's final category and its vertical (smallest non-NULL of its
    claim rows).
    """
    from claimlens.functions.rules import TERMINAL_CATEGORIES
    from claimlens.operators import sequencing as seq
    from claimlens.operators.facts import STEP_TIEBREAK
    kept = steps.filter(F.col("claim_id").isNotNull() & F.col("status_category").isNotNull())
    ordered = seq.sequence_within(kept, "claim_id", "transition_ts", STEP_TIEBREAK, carry="status_category", **seq_options)
    rows = ordered.select("claim_id", F.col(seq.SEQ).alias("n"), F.col(seq.KEY_ROWS).alias("rows"), "transition_ts",
                          "status_category", F.col(seq.PREV).alias("prev_ts"), F.col(seq.PREV_VALUE).alias("prev_category"))
    def terminal(c):
        return F.lower(F.trim(c)).isin(*TERMINAL_CATEGORIES)

    reopened = rows.filter(F.col("n") > 1).filter(terminal("prev_category") & ~terminal("status_category"))
    per_claim = reopened.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("reopens"),
        F.min_by(F.struct("transition_ts", "prev_ts"), "n").alias("first"))
    final = rows.filter(F.col("n") == F.col("rows")).select("claim_id", F.col("status_category").alias("final_category"))
    verticals = claim_vertical(claims, "ClaimId").withColumnRenamed("ClaimId", "claim_id")
    return (per_claim.join(final, "claim_id", "left").join(verticals, "claim_id", "left")
            .select("claim_id", "insurance_vertical", "reopens",
                    F.col("first.transition_ts").alias("first_reopen_ts"),
                    days(F.col("first.prev_ts"), F.col("first.transition_ts")).alias("days_closed_before_reopen"),
                    "final_category"))


def payout_sla_breaches(master: DataFrame, workflow: DataFrame, *, sla_days: int = 14) -> DataFrame:
    """Timeliness of the first payment after settlement, per vertical and settlement month.

    Over claims that reached settlement: ``paid_on_time`` when the
    first completed payout came no more than ``sla_days`` calendar days after
    the first settled transition (earlier payments count as on time),
    ``paid_late`` when it came later, ``unpaid`` when none completed.
    """
    settled = workflow.select("claim_id", F.col("reached_settled_flag_first_ts").alias("_settled_ts"))
    # a claim that was exported twice counts once in each vertical
    rows = (master.groupBy("claim_id", "insurance_vertical").agg(F.min("fin_first_payout_ts").alias("fin_first_payout_ts"))
            .join(settled, "claim_id").filter(F.col("_settled_ts").isNotNull()))
    lag = days("_settled_ts", "fin_first_payout_ts")
    on_time = F.col("fin_first_payout_ts").isNotNull() & (lag <= sla_days)
    late = F.col("fin_first_payout_ts").isNotNull() & (lag > sla_days)
    return rows.groupBy(F.trunc(F.to_date("_settled_ts"), "month").alias("settled_month"), "insurance_vertical").agg(
        F.count(F.lit(1)).alias("settled_claims"),
        F.count_if(on_time).alias("paid_on_time"),
        F.count_if(late).alias("paid_late"),
        F.count_if(F.col("fin_first_payout_ts").isNull()).alias("unpaid"),
        F.round(rate_pct(on_time.cast("int")), 1).alias("on_time_rate_pct"))
