"""Rewrite the raw tables with one spelling per value, and explain changes of the claim master."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.plans.pipeline import Pipeline
from claimlens.schemas import CLAIMS, PAYOUTS, STATUS_LOG

# The columns whose values are names, and split groups when they are spelled in several ways.
NAMED_COLUMNS = {
    CLAIMS: ("InsuranceVertical", "ClaimStatus", "ClaimTypeCategory"),
    STATUS_LOG: ("TransitionType", "CurrentStatusCategory"),
    PAYOUTS: ("PayoutStatus",),
}


def canonical_values(table: DataFrame, column: str) -> DataFrame:
    """Each value of a column with the spelling that most rows use, spaces tidied and case ignored."""
    counts = table.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    tidy = F.regexp_replace(F.regexp_replace("raw_value", r"(?U)\s+", " "), "^ | $", "")
    counts = counts.withColumn("tidy", tidy).withColumn("alike", F.lower("tidy"))
    chosen = (counts.groupBy("alike", "tidy").agg(F.sum("rows").alias("n")).groupBy("alike")
              .agg(F.min(F.struct((-F.col("n")).alias("n"), "tidy")).alias("best")))
    return counts.join(chosen, "alike").select("raw_value", F.col("best.tidy").alias("canonical_value"), "rows")


def rebuild_canonical(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the tables to ``<root>/<name>.parquet`` with canonical values and each distinct row once.

    Returns every value with its canonical spelling and number of rows.
    """
    spark = tables[CLAIMS].sparkSession
    report = None
    for name, columns in NAMED_COLUMNS.items():
        rewritten = tables[name]
        for column in columns:
            path = f"{root}/spellings/{name}-{column}"
            canonical_values(tables[name], column).write.mode("overwrite").parquet(path)
            spelling = spark.read.parquet(path)
            rewritten = rewritten.join(spelling.select(F.col("raw_value").alias(column), F.col("canonical_value").alias(f"_{column}")), column, "left")
            part = spelling.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
            report = part if report is None else report.union(part)
        rewritten = rewritten.select(*(F.col(f"_{c}" if c in columns else c).alias(c) for c in tables[name].columns))
        rewritten.distinct().write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return report


def master_changes(claims: DataFrame, logs: DataFrame, payouts: DataFrame, before: dt.datetime, after: dt.datetime, *, as_of) -> DataFrame:
    """Claims that are new in the corrected master between two times, or changed, and in which columns.

    The master is computed from what had been reported and had landed by each time. Days in
    the latest step grow by themselves and are not compared; money is compared in cents.
    """
    def master_at(time: dt.datetime, name: str) -> DataFrame:
        landed = F.col("IngestedAt") < F.lit(time)
        master = Pipeline(claims.filter(F.col("ReportedDate") < F.lit(time.date())), logs.filter(landed), payouts.filter(landed),
                          as_of=as_of, corrected=True).master
        cents = F.round(F.col("fin_total_payout_amount_usd") * 100).cast("long")
        compared = [c for c in master.columns if c not in ("claim_id", "ops_days_in_latest_step")]
        return master.withColumn("fin_total_payout_amount_usd", cents).groupBy("claim_id").agg(
            F.sort_array(F.collect_set(F.struct(*compared))).alias(name))

    def values(rows: str, column: str):
        # a struct keeps null as a value of the set
        return F.sort_array(F.array_distinct(F.transform(rows, lambda row: F.struct(row.getField(column)))))

    old, new = master_at(before, "old"), master_at(after, "new")
    compared = new.schema["new"].dataType.elementType.names
    # most claims have the same rows at both times, and their columns need no look
    both = new.join(old, "claim_id", "left").filter(F.col("old").isNull() | (F.col("old") != F.col("new")))
    known = F.col("old").isNotNull()
    changed = F.array_compact(F.array(*(F.when(known & (values("new", c) != values("old", c)), F.lit(c)) for c in compared)))
    return (both.select("claim_id", F.when(known, "changed").otherwise("new").alias("change"), changed.alias("changed_columns"))
            .filter((F.col("change") == "new") | (F.size("changed_columns") > 0)))
