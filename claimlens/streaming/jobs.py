"""Structured Streaming jobs over landing folders.

Each job reads a landing folder of Parquet files as a stream, keeps its
per-key state in Spark's state store (checkpointed, so a restarted query
resumes where it stopped), and publishes changed rows through
``foreachBatch`` into a batch-partitioned table: rewriting a micro-batch
after a failure replaces exactly the partition it wrote before, so the
published table never double counts. Readers take the newest row per key.

No watermark is set: late rows, however late, must update past results, so
state is kept for every key. It lives in the RocksDB state store provider,
off the JVM heap and checkpointed incrementally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import rules
from claimlens.operators import sequencing as seq
from claimlens.operators.selection import ChosenKeys
from claimlens.plans.merge import BATCH, KeyedSnapshots
from claimlens.schemas import PAYOUTS_SCHEMA, STATUS_LOG_SCHEMA


def _landing_stream(spark: SparkSession, folder: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


# Micro-batches after which a published table is folded into one row set per key.
COMPACT_EVERY = 50


def _publish(snapshots: KeyedSnapshots):
    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.upsert(batch, batch_id)
        _compact_at_times(batch_id, snapshots)
    return write


def _compact_at_times(batch_id: int, *tables: KeyedSnapshots) -> None:
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        for table in tables:
            table.compact()


# State lives in RocksDB, off the JVM heap, so per-key state can outgrow executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(updates: DataFrame, write, checkpoint: str, *, name: str) -> None:
    updates.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (updates.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_status_updates(logs: DataFrame) -> DataFrame:
    """Per claim: the latest transition by (time, landing time, category, label) and rows seen."""
    rows = logs.filter(F.col("ClaimId").isNotNull() & F.col("TransitionDate").isNotNull())
    latest = F.max(F.struct("TransitionDate", "IngestedAt", "CurrentStatusCategory", "CurrentStatusLabel"))
    return rows.groupBy("ClaimId").agg(latest.alias("latest"), F.count(F.lit(1)).alias("rows_seen"))


def current_status(spark: SparkSession, landing: str, table: str, checkpoint: str, *,
                   files_per_batch: int = 1) -> DataFrame:
    """Follow the status log and keep every claim's current workflow status."""
    snaps = KeyedSnapshots(spark, table, "ClaimId")
    stream = _landing_stream(spark, landing, STATUS_LOG_SCHEMA, files_per_batch)
    _run(current_status_updates(stream), _publish(snaps), checkpoint, name="current_status")
    return snaps.read().select(
        F.col("ClaimId").alias("claim_id"),
        F.col("latest.CurrentStatusCategory").alias("status_category"),
        F.col("latest.CurrentStatusLabel").alias("status_label"),
        F.col("latest.TransitionDate").alias("transition_ts"),
        "rows_seen")


def transitions_per_day_updates(logs: DataFrame) -> DataFrame:
    """Per (day, category, claim): transitions and automatic transitions."""
    rows = logs.filter(F.col("TransitionDate").isNotNull())
    auto = F.coalesce(F.lower(F.trim("TransitionType")) == "auto", F.lit(False))
    return rows.groupBy(F.to_date("TransitionDate").alias("day"), "CurrentStatusCategory", "ClaimId").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_if(auto).alias("auto_transitions"))


def transitions_per_day(spark: SparkSession, landing: str, table: str, checkpoint: str, *,
                        files_per_batch: int = 1) -> DataFrame:
    """Count transitions per day and status as the log lands; late rows update past days."""
    snaps = KeyedSnapshots(spark, table, ["day", "CurrentStatusCategory", "ClaimId"])
    stream = _landing_stream(spark, landing, STATUS_LOG_SCHEMA, files_per_batch)
    _run(transitions_per_day_updates(stream), _publish(snaps), checkpoint, name="transitions_per_day")
    return snaps.read().groupBy("day", F.col("CurrentStatusCategory").alias("status_category")).agg(
        F.sum("transitions").cast("long").alias("transitions"),
        F.sum("auto_transitions").cast("long").alias("auto_transitions"),
        F.count("ClaimId").alias("claims"))


def payout_totals_updates(payouts: DataFrame) -> DataFrame:
    """Per (reference, payment): completed amount and rows and latest time, repeats dropped."""
    rows = payouts.filter(F.col("ClaimReference").isNotNull()).dropDuplicates()
    done = rules.is_completed_payout("PayoutStatus")
    return rows.groupBy("ClaimReference", "PaymentReference").agg(
        F.sum(F.when(done, F.col("PayoutAmount").cast("decimal(38,6)"))).alias("amount"),
        F.count_if(done).alias("completed_rows"),
        F.max("TransactionDate").alias("last_ts"))


def payout_totals(spark: SparkSession, landing: str, table: str, checkpoint: str, *,
                  files_per_batch: int = 1) -> DataFrame:
    """Per-reference completed totals and attempts, ignoring redelivered rows."""
    snaps = KeyedSnapshots(spark, table, ["ClaimReference", "PaymentReference"])
    stream = _landing_stream(spark, landing, PAYOUTS_SCHEMA, files_per_batch)
    _run(payout_totals_updates(stream), _publish(snaps), checkpoint, name="payout_totals")
    return snaps.read().groupBy(F.col("ClaimReference").alias("claim_reference")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("completed_amount_usd"),
        F.sum("completed_rows").cast("long").alias("completed_rows"),
        F.count("PaymentReference").alias("payment_attempts"),
        F.max("last_ts").alias("last_transaction_ts"))


def _idle_spells(times: DataFrame, idle: dt.timedelta, until: dt.datetime) -> DataFrame:
    """Times after which an open claim had no transition for longer than ``idle``, within the time before ``until``."""
    steps = seq.sequence_within(times, "ClaimId", "TransitionDate")
    due = F.col("TransitionDate") + F.lit(idle)
    resumed = F.col(seq.NEXT)
    return steps.filter(~F.col("ended") & (due < F.coalesce(resumed, F.lit(until)))).select(
        "ClaimId", F.col("TransitionDate").alias("idle_since"), F.col("category").alias("status_category"), due.alias("alert_at"), resumed.alias("resumed_at"))


def idle_claim_alerts(spark: SparkSession, landing: str, table: str, checkpoint: str, *, until: dt.datetime,
                      idle: dt.timedelta = dt.timedelta(days=14), files_per_batch: int = 1) -> DataFrame:
    """Follow the status log and keep an alert for each time that an open claim stood still for longer than ``idle``.

    Each micro-batch judges the claims that it touches again and replaces their alerts, so a
    late transition withdraws an alert that it disproves, and one that moves a claim closes
    its alert. A claim that no further row reaches is alerted once ``idle`` has passed
    before ``until``, the present; transitions from then on are ignored. What the stream has
    seen lies in ``table``/times, the alerts in ``table``/alerts.
    """
    times, alerts = KeyedSnapshots(spark, f"{table}/times", ["ClaimId", "TransitionDate"]), KeyedSnapshots(spark, f"{table}/alerts", "ClaimId")
    rows = _landing_stream(spark, landing, STATUS_LOG_SCHEMA, files_per_batch).filter(
        F.col("ClaimId").isNotNull() & (F.col("TransitionDate") < F.lit(until)))
    seen = rows.groupBy("ClaimId", "TransitionDate").agg(
        F.max("CurrentStatusCategory").alias("category"), F.max(rules.is_terminal("CurrentStatusCategory")).alias("ended"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        times.upsert(batch, batch_id)
        touched = ChosenKeys(times.parts().filter(F.col(BATCH) == batch_id).select("ClaimId"))
        found = _idle_spells(times.read(touched), idle, until)
        # a claim without alerts keeps one empty row, which replaces those it had
        alerts.upsert(touched.keys.join(found, "ClaimId", "left"), batch_id)
        _compact_at_times(batch_id, times, alerts)

    _run(seen, judge, checkpoint, name="idle_claim_alerts")
    return alerts.read().filter(F.col("idle_since").isNotNull()).select(F.col("ClaimId").alias("claim_id"), "idle_since", "status_category", "alert_at", "resumed_at")
