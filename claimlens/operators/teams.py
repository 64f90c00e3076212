"""Where claims wait and with whom: status histories beside the assignments to teams and handlers.

A claim's time is cut wherever its status or its assignment changes. Each piece then has
one status and one assignment, both found by one as-of join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.operators import sequencing as seq
from claimlens.operators.as_of import in_force_each
from claimlens.operators.reports import week_end


def team_name(column: str) -> Column:
    """A team's name in lower case, without white space at its ends."""
    return F.regexp_replace(F.lower(column), r"(?U)^\s+|\s+$", "")


def held_pieces(logs: DataFrame, assignments: DataFrame, status: Column, *, before: Column, **options) -> DataFrame:
    """Pieces of each claim's time from ``at`` until ``until`` (null: open), with ``status``, ``team`` and ``handler``.

    ``status`` is computed from the log's rows, the greatest of equal times counting;
    ``since`` is when it was entered. A piece before the first assignment has neither team
    nor handler, and ``assigned`` is false. Changes from ``before`` on are left out.
    """
    recent = F.col("at").isNotNull() & (F.col("at") < before) & F.col("ClaimId").isNotNull()
    entered = logs.select("ClaimId", F.col("TransitionDate").alias("at"), status.alias("state")).filter(recent)
    given = assignments.select("ClaimId", F.col("AssignedAt").alias("at"), F.struct("TeamName", "HandlerId").alias("state")).filter(recent)
    # a chunk's changes lie in one task, which then passes on one row for the chunk
    changes = seq.chunked(entered.select("ClaimId", "at").union(given.select("ClaimId", "at")), "ClaimId", "at", seq.DEFAULT_CHUNK_SECONDS)
    changes = changes.select("ClaimId", "at", "_chunk").repartition("ClaimId", "_chunk").distinct().select("ClaimId", "at")
    pieces = seq.sequence_within(changes, "ClaimId", "at").select("ClaimId", "at", F.col(seq.NEXT).alias("until"))
    found = in_force_each(pieces, {"entered": entered, "given": given}, "ClaimId", "at", **options).filter(F.col("entered").isNotNull())
    return found.select(
        "ClaimId", "at", "until", "entered.since", F.col("entered.state").alias("status"), F.col("given").isNotNull().alias("assigned"),
        team_name("given.state.TeamName").alias("team"), F.col("given.state.HandlerId").alias("handler"))


def team_bottlenecks(logs: DataFrame, assignments: DataFrame, *, as_of: dt.date, **options) -> DataFrame:
    """Hours that claims spent in each active status under each team, and the part spent waiting for a handler."""
    end = F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
    pieces = held_pieces(logs, assignments, F.struct(F.col("CurrentStatusCategory").alias("category")), before=end, **options)
    length = F.unix_micros(F.coalesce("until", end)) - F.unix_micros("at")
    active = pieces.select("ClaimId", F.col("team").alias("team_name"), F.col("status.category").alias("status_category"),
                           F.col("assigned") & F.col("handler").isNull(), length).toDF("ClaimId", "team_name", "status_category", "queued", "micros")
    per_claim = active.filter(~rules.is_terminal("status_category")).groupBy("team_name", "status_category", "ClaimId").agg(
        F.sum("micros").alias("held"), F.sum(F.when(F.col("queued"), F.col("micros")).otherwise(0)).alias("queued"))
    hours = lambda c: (F.sum(c) / 3_600_000_000).cast("double")
    return per_claim.groupBy("team_name", "status_category").agg(
        F.count("*").alias("claims"), hours("held").alias("held_hours"), hours("queued").alias("queued_hours"))


def team_workload(logs: DataFrame, assignments: DataFrame, *, first: dt.date, last: dt.date, idle_days: int = 14, **options) -> DataFrame:
    """Open claims of each team at the end of each week (Sundays from ``first`` to ``last``), and who works on them."""
    end = F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
    pieces = held_pieces(logs, assignments, rules.is_terminal("CurrentStatusCategory").cast("int"), before=end, **options).filter("status = 0")
    # the Sundays that end while the piece lasts
    start = F.greatest(week_end("at"), F.lit(first))
    stop = F.date_sub(F.coalesce(week_end("until"), F.lit(last + dt.timedelta(days=7))), 7)
    weeks = pieces.withColumn("start", start).withColumn("stop", stop).filter("start <= stop").select(
        "team", "handler", "since", F.explode(F.expr("sequence(start, stop, interval 7 days)")).alias("week_end"))
    idle = F.datediff("week_end", F.to_date("since")) > idle_days
    by_handler = weeks.groupBy("week_end", "team", "handler").agg(F.count("*").alias("open"), F.count_if(idle).alias("idle"))
    return by_handler.groupBy("week_end", F.col("team").alias("team_name")).agg(
        F.sum("open").alias("open_claims"), F.coalesce(F.sum(F.when(F.col("handler").isNull(), F.col("open"))), F.lit(0)).cast("long").alias("waiting_claims"),
        F.sum("idle").alias("idle_claims"), F.count("handler").alias("handlers"))
