"""How far each claim's history departs from the standard workflow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The steps of a claim that goes as planned, in order.
STANDARD = ("Submitted", "Under Assessment", "Processing", "Payment Processing", "Payment Complete", "Settled")


def workflow_conformance(transitions: DataFrame, standard: Sequence[str] = STANDARD) -> DataFrame:
    """Steps of each claim that match the standard workflow in order, and how many are extra or missing.

    ``transitions`` holds each distinct transition once (``ClaimId``, ``TransitionDate``,
    ``CurrentStatusCategory`` and any others). The most matches are found one standard step
    after the other: for each number of matches, a claim keeps the earliest moment at which
    so many steps can have been matched. This takes one aggregation for each standard step
    and never needs a claim's history in one place. ``standard`` names no step twice.
    """
    # transitions of equal time follow each other by category, null first
    steps = transitions.select("ClaimId", F.lower("CurrentStatusCategory").alias("category"),
                               F.struct("TransitionDate", "CurrentStatusCategory").alias("place"))
    nowhere = F.lit(None).cast(steps.schema["place"].dataType)
    names = [f"matched_{n}" for n in range(1, len(standard) + 1)]
    claims = steps.groupBy("ClaimId").agg(F.count("*").alias("steps"), *(nowhere.alias(n) for n in names))
    for number, step in enumerate(standard, 1):
        here = F.col("category") == step.lower()
        earliest = [F.min(F.when(here if i == 0 else here & (F.col("place") > F.col(names[i - 1])), F.col("place"))) for i in range(number)]
        known = [F.first(n) for n in names]
        claims = steps.join(claims, "ClaimId").groupBy("ClaimId").agg(F.first("steps").alias("steps"), *(
            (F.least(known[i], earliest[i]) if i < number else known[i]).alias(n) for i, n in enumerate(names)))
    matched = sum((F.col(n).isNotNull().cast("long") for n in names), F.lit(0).cast("long"))
    counted = claims.select(F.col("ClaimId").alias("claim_id"), "steps", matched.alias("matched_steps"))
    return (counted.withColumn("extra_steps", F.col("steps") - F.col("matched_steps"))
            .withColumn("missing_steps", len(standard) - F.col("matched_steps"))
            .withColumn("distance", F.col("extra_steps") + F.col("missing_steps")))
