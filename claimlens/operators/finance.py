"""Reconciling payouts, finding their claims, and reserving for what is still to be paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.functions.measures import money, money_sum


def reconciled_payouts(payouts: DataFrame) -> DataFrame:
    """Per claim reference: the reported total, and what was really paid and reversed, each payment once."""
    status = F.upper("PayoutStatus")
    paid = rules.is_completed_payout("PayoutStatus") & ~status.contains("NOT_COMPLETED")
    payments = payouts.filter(F.col("ClaimReference").isNotNull()).groupBy(
        F.lower("ClaimReference").alias("claim_reference"), "PaymentReference").agg(
        F.sum(F.when(rules.is_completed_payout("PayoutStatus"), money("PayoutAmount"))).alias("reported"),
        F.max(F.when(paid, money("PayoutAmount"))).alias("paid"),
        F.max(F.coalesce(status.contains("REVERSED"), F.lit(False))).alias("reversed"))
    total = lambda c: F.coalesce(F.round(F.sum(c), 2), F.lit(0)).cast("double")
    return payments.groupBy("claim_reference").agg(
        total(F.col("reported")).alias("reported_usd"), total(F.col("paid")).alias("paid_usd"),
        total(F.when(F.col("reversed"), F.col("paid"))).alias("reversed_usd"),
        total(F.when(~F.col("reversed"), F.col("paid"))).alias("net_usd"))


def _quarter(date: Column) -> Column:
    """Number of the calendar quarter since year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def _last_quarter(as_of: dt.date) -> int:
    return as_of.year * 4 + (as_of.month - 1) // 3


def paid_losses(claims: DataFrame, payouts: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Each completed payout's amount ``usd`` with its loss quarter ``q`` and its age ``a`` in quarters."""
    last = _last_quarter(as_of)
    losses = claims.filter(F.col("ClaimReference").isNotNull()).groupBy("ClaimReference").agg(F.min("LossDate").alias("loss"))
    return (payouts.filter(rules.is_completed_payout("PayoutStatus") & F.col("PayoutAmount").isNotNull() & F.col("TransactionDate").isNotNull())
            .join(losses.filter(F.col("loss").isNotNull()), "ClaimReference")
            .select(_quarter(F.col("loss")).alias("q"), _quarter(F.to_date("TransactionDate")).alias("p"), money("PayoutAmount").alias("usd"))
            .filter((F.col("q") <= last) & (F.col("p") <= last))
            .select("q", F.greatest(F.col("p") - F.col("q"), F.lit(0)).alias("a"), "usd"))


def cumulated(by_age: DataFrame, *by: str, as_of: dt.date) -> DataFrame:
    """Amount paid up to each age that is known at ``as_of``, from the amounts ``usd`` at each age (separately for each ``by``)."""
    ages = F.explode(F.sequence(F.lit(0), F.lit(_last_quarter(as_of)) - F.col("q"))).alias("a")
    known = by_age.select(*by, "q").distinct().select(*by, "q", ages)
    up_to = F.sum(F.coalesce("usd", F.lit(0))).over(Window.partitionBy(*by, "q").orderBy("a"))
    return known.join(by_age, [*by, "q", "a"], "left").select(*by, "q", "a", up_to.alias("paid"))


def paid_triangle(claims: DataFrame, payouts: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Amount paid for each loss quarter ``q`` up to each age ``a`` in quarters that is known at ``as_of``."""
    return cumulated(paid_losses(claims, payouts, as_of=as_of).groupBy("q", "a").agg(F.sum("usd").alias("usd")), as_of=as_of)


def development_factors(triangle: DataFrame, *by: str) -> DataFrame:
    """By how much paid losses grow from each age to the next, over the quarters where both are known."""
    later = F.lead("paid").over(Window.partitionBy(*by, "q").orderBy("a"))
    pairs = triangle.withColumn("later", later).filter(F.col("later").isNotNull())
    return pairs.groupBy(*by, "a").agg(F.coalesce(F.try_divide(F.sum("later").cast("double"), F.sum("paid").cast("double")), F.lit(1.0)).alias("f"))


def projected(triangle: DataFrame, factors: DataFrame, *by: str) -> DataFrame:
    """Each loss quarter's ``paid`` amount, factor ``to_ultimate`` and ``ultimate`` cost, unrounded."""
    to_ultimate = F.product("f").over(Window.partitionBy(*by).orderBy(F.desc("a")))  # one row per age in quarters
    latest = triangle.groupBy(*by, "q").agg(F.max("a").alias("a"), F.max_by("paid", "a").cast("double").alias("paid"))
    return latest.join(factors.select(*by, "a", to_ultimate.alias("to_ultimate")), [*by, "a"], "left").withColumn(
        "to_ultimate", F.coalesce("to_ultimate", F.lit(1.0))).withColumn("ultimate", F.col("paid") * F.col("to_ultimate"))


def first_day(quarter: str) -> Column:
    """The first day of a numbered quarter."""
    return F.make_date(F.floor(F.col(quarter) / 4).cast("int"), (F.col(quarter) % 4 * 3 + 1).cast("int"), F.lit(1))


def chain_ladder(triangle: DataFrame, factors: DataFrame) -> DataFrame:
    """Final cost and outstanding reserve of each loss quarter by the chain-ladder method."""
    rows = projected(triangle, factors)
    return rows.select(first_day("q").alias("loss_quarter"), F.round("paid", 2).alias("paid_usd"), F.col("to_ultimate").alias("factor_to_ultimate"),
                       F.round("ultimate", 2).alias("ultimate_usd"), F.round(F.col("ultimate") - F.col("paid"), 2).alias("reserve_usd"))


def rematched_orphans(claims: DataFrame, logs: DataFrame, payouts: DataFrame) -> DataFrame:
    """The claim that payouts without a matching reference most likely belong to.

    The first rule that finds any claim decides: the same reference but for case and spaces
    at the ends, such a reference in the claim's log, or the same quote.
    """
    plain = lambda c: F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    known = claims.select("ClaimReference").filter(F.col("ClaimReference").isNotNull()).distinct()
    orphans = payouts.join(known, "ClaimReference", "left_anti").groupBy("ClaimReference", "QuoteId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(money_sum(F.when(rules.is_completed_payout("PayoutStatus"), F.col("PayoutAmount"))), F.lit(0.0)).alias("completed_amount_usd"))
    groups = orphans.select(F.struct("ClaimReference", "QuoteId").alias("orphan"), plain("ClaimReference").alias("reference"), F.col("QuoteId").alias("quote"))
    of_log = logs.join(claims.select("ClaimId").distinct(), "ClaimId", "left_semi")
    found = None
    for order, (rule, key, rows, value) in enumerate((("reference", "reference", claims, plain("ClaimReference")),
                                                      ("log", "reference", of_log, plain("ClaimReference")),
                                                      ("quote", "quote", claims, F.col("QuoteId")))):
        candidates = rows.select(value.alias(key), "ClaimId").filter(F.col(key).isNotNull() & F.col("ClaimId").isNotNull()).distinct()
        matches = groups.filter(F.col(key).isNotNull()).join(candidates, key).select(
            "orphan", F.struct(F.lit(order).alias("order"), F.lit(rule).alias("rule")).alias("by"), "ClaimId")
        found = matches if found is None else found.union(matches)
    counted = found.groupBy("orphan", "by").agg(F.count(F.lit(1)).alias("candidates"), F.min("ClaimId").alias("claim"))
    first = counted.groupBy("orphan").agg(F.min(F.struct("by", "candidates", "claim")).alias("m"))
    return (orphans.withColumn("orphan", F.struct("ClaimReference", "QuoteId")).join(first, "orphan", "left")
            .select(F.col("ClaimReference").alias("claim_reference"), F.col("QuoteId").alias("quote_id"), F.col("m.by.rule").alias("matched_by"),
                    F.coalesce("m.candidates", F.lit(0)).cast("long").alias("candidates"),
                    F.when(F.col("m.candidates") == 1, F.col("m.claim")).alias("claim_id"), "rows", "completed_amount_usd"))


def reserve_adequacy(master: DataFrame, claims: DataFrame, payouts: DataFrame, estimates: DataFrame) -> DataFrame:
    """What customers claimed and what was first reserved for finished claims, against what was paid, per vertical.

    A claim counts its latest claimed amount, its earliest reserve and the net payments of
    all its references; ties in time go to the greater amount.
    """
    finished = master.filter("ops_is_terminal_status = 1").select(F.col("claim_id").alias("ClaimId")).distinct()
    at = F.col("EstimatedAt")
    told = estimates.filter(at.isNotNull()).groupBy("ClaimId").agg(
        F.max(F.when(F.col("ClaimedAmount").isNotNull(), F.struct(at, money("ClaimedAmount").alias("usd")))).alias("claimed"),
        F.min(F.when(F.col("ReserveAmount").isNotNull(), F.struct(at, (-money("ReserveAmount")).alias("usd")))).alias("reserved"))
    told = told.filter("claimed is not null and reserved is not null").select("ClaimId", F.col("claimed.usd").alias("claimed"), (-F.col("reserved.usd")).alias("reserved"))
    references = claims.filter(F.col("ClaimReference").isNotNull()).select("ClaimId", F.lower("ClaimReference").alias("claim_reference")).distinct()
    paid = references.join(reconciled_payouts(payouts), "claim_reference").groupBy("ClaimId").agg(F.sum(money("net_usd")).alias("paid"))
    verticals = claims.groupBy("ClaimId").agg(F.min("InsuranceVertical").alias("insurance_vertical"))
    rows = finished.join(told, "ClaimId").join(verticals, "ClaimId", "left").join(paid, "ClaimId", "left").withColumn("paid", F.coalesce("paid", F.lit(0)))
    sums = rows.groupBy("insurance_vertical").agg(
        F.count("*").alias("claims"), *(F.sum(c).cast("double").alias(f"{c}_usd") for c in ("claimed", "reserved", "paid")),
        F.count_if(F.round("paid", 2) > F.round("reserved", 2)).alias("under_reserved_claims"))
    return sums.select("insurance_vertical", "claims", "claimed_usd", "reserved_usd", "paid_usd", F.try_divide("paid_usd", "claimed_usd").alias("paid_to_claimed"),
                       F.try_divide("paid_usd", "reserved_usd").alias("paid_to_reserved"), "under_reserved_claims")
