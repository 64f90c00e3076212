"""Data-quality checks over the landing tables.

Orphans, repeats, conflicting versions, late arrivals and vocabulary and
column profiles. Every check is a join or grouped aggregation; anti joins
first set aside rows whose key is NULL (they can never match), so NULL keys
do not pile into one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions import rules
from claimlens.functions.measures import money_sum
from claimlens.operators import sequencing as seq
from claimlens.operators.master import left_join_non_null


def _not_matching(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``key`` equals no non-NULL value of ``keys`` (NULL keys included)."""
    present = keys.filter(F.col(key).isNotNull()).select(key).distinct()
    unmatched = rows.filter(F.col(key).isNotNull()).join(present, key, "left_anti")
    return unmatched.unionByName(rows.filter(F.col(key).isNull()))


def policy_coverage_exceptions(facts: DataFrame) -> DataFrame:
    """Distinct claim facts reported or lost outside the policy period, with which date fails."""
    rows = facts.distinct().filter(~F.col("report_date_within_policy") | ~F.col("loss_date_within_policy"))
    exception = (F.when(~F.col("report_date_within_policy") & ~F.col("loss_date_within_policy"), "both")
                 .when(~F.col("report_date_within_policy"), "report").otherwise("loss"))
    return rows.select("claim_id", "insurance_vertical", "reported_date", "loss_date",
                       "policy_start_date", "policy_end_date", exception.alias("exception"))


def duplicate_completed_payments(payouts: DataFrame) -> DataFrame:
    """Payment references completed two or more times within a claim reference."""
    done = payouts.filter(F.col("PaymentReference").isNotNull()
                          & rules.is_completed_payout("PayoutStatus"))
    return (done.groupBy("ClaimReference", "PaymentReference").agg(
        F.count(F.lit(1)).alias("completed_rows"),
        money_sum("PayoutAmount").alias("summed_amount_usd"),
        F.max("PayoutAmount").alias("max_amount_usd"))
        .filter(F.col("completed_rows") >= 2)
        .select(F.col("ClaimReference").alias("claim_reference"),
                F.col("PaymentReference").alias("payment_reference"),
                "completed_rows", "summed_amount_usd", "max_amount_usd"))


def orphan_status_logs(claims: DataFrame, logs: DataFrame) -> DataFrame:
    """Transitions whose claim id matches no claim, per claim id (NULL ids always orphan)."""
    orphans = _not_matching(logs.select("ClaimId", "TransitionDate"), "ClaimId", claims.select("ClaimId"))
    return orphans.groupBy("ClaimId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("TransitionDate").alias("first_transition_ts"),
        F.max("TransitionDate").alias("last_transition_ts"),
    ).withColumnRenamed("ClaimId", "claim_id")


def orphan_payouts(claims: DataFrame, payouts: DataFrame) -> DataFrame:
    """Payout rows whose claim reference matches no claim, with completed amounts."""
    orphans = _not_matching(payouts.select("ClaimReference", "PayoutStatus", "PayoutAmount"),
                            "ClaimReference", claims.select("ClaimReference"))
    done = rules.is_completed_payout("PayoutStatus")
    return orphans.groupBy("ClaimReference").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(done).alias("completed_rows"),
        F.coalesce(money_sum(F.when(done, F.col("PayoutAmount"))), F.lit(0.0)).alias("completed_amount_usd"),
    ).withColumnRenamed("ClaimReference", "claim_reference")


def claims_without_status_log(claims: DataFrame, logs: DataFrame, payouts: DataFrame) -> DataFrame:
    """Claims with no transition at all, and whether any payout exists for their references."""
    log_ids = logs.filter(F.col("ClaimId").isNotNull()).select("ClaimId").distinct()
    lonely = claims.select("ClaimId", "ClaimReference").join(log_ids, "ClaimId", "left_anti")
    refs = (payouts.filter(F.col("ClaimReference").isNotNull()).select("ClaimReference").distinct()
            .withColumn("_paid", F.lit(True)))
    flagged = left_join_non_null(lonely, refs, "ClaimReference")
    return flagged.groupBy("ClaimId").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.coalesce(F.max("_paid"), F.lit(False)).alias("has_payout"),
    ).withColumnRenamed("ClaimId", "claim_id")


def tied_latest_transitions(logs: DataFrame) -> DataFrame:
    """Claims whose latest transition time is shared by two or more rows.

    Two partial aggregations: per (claim, time) and then per claim keeping
    the latest time's counts, so no claim's rows are gathered in one place.
    """
    rows = logs.filter(F.col("ClaimId").isNotNull() & F.col("TransitionDate").isNotNull())
    per_time = rows.groupBy("ClaimId", "TransitionDate").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("CurrentStatusCategory").alias("cats"))
    latest = per_time.groupBy("ClaimId").agg(
        F.max("TransitionDate").alias("latest_ts"),
        F.max_by(F.struct("n", "cats"), "TransitionDate").alias("at"))
    return (latest.filter(F.col("at.n") >= 2)
            .select(F.col("ClaimId").alias("claim_id"), "latest_ts",
                    F.col("at.n").alias("rows_at_latest"),
                    F.col("at.cats").alias("categories_at_latest")))


def conflicting_claim_versions(claims: DataFrame) -> DataFrame:
    """Claim ids with differing raw versions and the names of the columns that differ.

    A column differs when it takes two values, NULL counting as a value:
    its minimum and maximum differ, or it is NULL on some rows only.
    """
    cols = [c for c in claims.columns]
    aggs = [F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(F.struct(*cols)).alias("versions")]
    for c in cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = claims.groupBy("ClaimId").agg(*aggs).filter(F.col("versions") >= 2)
    differs = [F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                      | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("raw_rows"))), F.lit(c))
               for c in cols]
    return grouped.select(F.col("ClaimId").alias("claim_id"), "versions", "raw_rows",
                          F.array_compact(F.array(*differs)).alias("differing_columns"))


def late_arriving_transitions(logs: DataFrame, **seq_options) -> DataFrame:
    """Transitions that landed after a later transition of the same claim had landed."""
    rows = logs.filter(F.col("ClaimId").isNotNull() & F.col("TransitionDate").isNotNull()).select(
        "ClaimId", "TransitionDate", "IngestedAt", "CurrentStatusCategory")
    marked = seq.min_over_later(rows, "ClaimId", "TransitionDate", "IngestedAt", "_later_ingest",
                                **seq_options)
    late = marked.filter(F.col("_later_ingest") < F.col("IngestedAt"))
    delay = (F.unix_micros("IngestedAt") - F.unix_micros("TransitionDate")).cast("double") / F.lit(3.6e9)
    return late.select(F.col("ClaimId").alias("claim_id"), F.col("TransitionDate").alias("transition_ts"),
                       F.col("IngestedAt").alias("ingested_at"),
                       F.col("CurrentStatusCategory").alias("status_category"),
                       delay.alias("delay_hours"))


def label_vocabulary_profile(logs: DataFrame) -> DataFrame:
    """Every (category, label) pair with its row and claim counts and first and last use."""
    return logs.groupBy("CurrentStatusCategory", "CurrentStatusLabel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ClaimId").alias("claims"),
        F.min("TransitionDate").alias("first_seen"),
        F.max("TransitionDate").alias("last_seen"),
    ).select(F.col("CurrentStatusCategory").alias("status_category"),
             F.col("CurrentStatusLabel").alias("status_label"),
             "rows", "claims", "first_seen", "last_seen",
             F.char_length("CurrentStatusLabel").cast("int").alias("label_chars"))


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)  # -0.0 and 0.0 are one value
    return col.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, NULL count and exact distinct count of every column of ``df``.

    Values are unpivoted to (column, value) pairs and counted in two partially
    aggregated steps, so one pass serves all columns and no column's distinct
    values are gathered in one task.
    """
    cols = df.columns
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols
    ])).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "null_count", "distinct_count")]
    return names.join(profile, "column_name", "left").select(F.lit(table_name).alias("table_name"), "column_name", *counts)


def raw_tables_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per (table, column)."""
    out = None
    for name in sorted(tables):
        prof = column_profile(tables[name], name)
        out = prof if out is None else out.unionByName(prof)
    return out
