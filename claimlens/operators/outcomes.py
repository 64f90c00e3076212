"""Milestones, time to resolution and handler notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.measures import as_of_date, days, lower_median, rate_pct
from claimlens.operators.reports import claim_vertical

# What separates a status label from a note that a handler has appended.
NOTE_MARK = " - "
# Milestones with the rollup's flag and first time.
MILESTONES = (
    ("approved", "reached_approved_flag", "reached_approve_flag_first_ts"),
    ("settled", "reached_settled_flag", "reached_settled_flag_first_ts"),
    ("paid", "reached_payment_complete_flag", "reached_payment_complete_flag_first_ts"),
)


def handler_notes(logs: DataFrame) -> DataFrame:
    """Transitions whose label carries a note: the label up to the first ' - ', and all that follows."""
    label = F.col("CurrentStatusLabel")
    mark = F.instr(label, NOTE_MARK)
    note = F.substr(label, mark + len(NOTE_MARK))
    return logs.filter((mark > 1) & (F.char_length(label) >= mark + len(NOTE_MARK))).select(
        F.col("ClaimId").alias("claim_id"), F.col("TransitionDate").alias("transition_ts"),
        F.col("CurrentStatusCategory").alias("status_category"), F.substr(label, F.lit(1), mark - 1).alias("base_label"),
        note.alias("note"), F.char_length(note).cast("int").alias("note_chars"))


def milestone_funnel(facts: DataFrame, workflow: DataFrame) -> DataFrame:
    """Claims that reach each milestone per vertical, and the days from their first transition to it."""
    each = F.explode(F.array(*(
        F.struct(F.lit(name).alias("milestone"), F.coalesce(F.col(flag), F.lit(0)).alias("flag"),
                 F.when(F.col(flag) == 1, days("first_transition_ts", first)).alias("days"))
        for name, flag, first in MILESTONES)))
    rows = (facts.select("claim_id", "insurance_vertical").join(workflow, "claim_id", "left")
            .select("insurance_vertical", each.alias("m")).select("insurance_vertical", "m.*"))
    return rows.groupBy("insurance_vertical", "milestone").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("flag").cast("long").alias("reached"),
        rate_pct("flag").alias("reached_rate_pct"), F.avg("days").alias("avg_days"), lower_median("days").cast("int").alias("median_days"))


def claim_lives(logs: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Days from each claim's start to its resolution, or to ``as_of`` while it is open.

    ``resolved`` is the first terminal transition, and ``settled`` says whether one of that
    moment is a settlement.
    """
    at = F.col("TransitionDate")
    ended = F.min(F.when(rules.is_terminal("CurrentStatusCategory"), F.struct(at.alias("at"), (F.lower("CurrentStatusCategory") != "settled").alias("otherwise"))))
    lives = logs.filter(F.col("ClaimId").isNotNull() & (F.to_date(at) <= as_of_date(as_of))).groupBy("ClaimId").agg(F.min(at).alias("started"), ended.alias("ended"))
    return lives.select("ClaimId", F.col("ended.at").alias("resolved"), F.coalesce(~F.col("ended.otherwise"), F.lit(False)).alias("settled"),
                        days("started", F.coalesce(F.to_date("ended.at"), as_of_date(as_of))).alias("days"))


def resolution_survival(claims: DataFrame, logs: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Kaplan-Meier estimate per vertical of the share of claims unresolved after so many days.

    An open claim counts for as long as it was observed, up to ``as_of``.
    """
    by_days = (claim_lives(logs, as_of=as_of).join(claim_vertical(claims, "ClaimId"), "ClaimId", "left")
               .groupBy("insurance_vertical", "days")
               .agg(F.count(F.lit(1)).alias("claims"), F.count("resolved").alias("resolved")))
    vertical = Window.partitionBy("insurance_vertical")
    at_risk = F.sum("claims").over(vertical.orderBy(F.desc("days")))
    share = F.product(1 - F.col("resolved") / F.col("at_risk")).over(vertical.orderBy("days"))
    return (by_days.withColumn("at_risk", at_risk).withColumn("unresolved_share", share).filter("resolved > 0")
            .select("insurance_vertical", "days", "at_risk", "resolved", "unresolved_share"))
