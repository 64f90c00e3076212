"""Merges, upserts and history: idempotent under replays and independent of batch size."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.jobs import AS_OF, raw_tables
from claimlens.plans.incremental import (STATUS_KEYS, history_columns, incremental_claim_master,
                                         merge_landed, merge_status_history, status_history)
from claimlens.plans.merge import DedupLedger
from claimlens.session import work_dir
from compare import same_rows


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return raw_tables(spark, sf0001)


def test_ledger_replay_and_batch_size(spark, raw):
    logs = raw["raw_claim_logs"]
    monthly = merge_landed(DedupLedger(spark, work_dir(spark, "t-ledger-m"), STATUS_KEYS, "IngestedAt"),
                           logs, unit="month")
    before = monthly.read().collect()
    # Replaying a committed batch changes nothing.
    first = logs.select(F.date_format("IngestedAt", "yyyyMM").cast("long").alias("b")).agg(F.min("b")).first()[0]
    monthly.merge(logs.filter(F.date_format("IngestedAt", "yyyyMM").cast("long") == first), first)
    same_rows(before, monthly.read().collect())
    quarterly = merge_landed(DedupLedger(spark, work_dir(spark, "t-ledger-q"), STATUS_KEYS, "IngestedAt"),
                             logs, unit="quarter")
    same_rows(before, quarterly.read().collect())
    # The base holds each transition once, and a batch that it contains is not merged again.
    stored = spark.read.parquet(f"{monthly.path}/bases/{monthly.base()}")
    same_rows(before, stored.collect())
    monthly.merge(logs, first)
    same_rows(before, monthly.read().collect())


def test_incremental_master_equals_full_master(spark, raw):
    c, lg, p = raw["raw_claims"], raw["raw_claim_logs"], raw["raw_claim_payouts"]
    path = work_dir(spark, "t-upsert")
    got = incremental_claim_master(spark, c, lg, p, path, as_of=AS_OF, unit="quarter")
    full = jobs.Pipeline(c, lg, p, as_of=AS_OF, corrected=True).master.distinct()
    same_rows(got.collect(), full.collect())
    # A restart after the last batch resumes and changes nothing.
    again = incremental_claim_master(spark, c, lg, p, path, as_of=AS_OF, unit="quarter")
    same_rows(got.collect(), again.collect())


def test_history_merge_equals_full_build(spark, raw):
    logs = raw["raw_claim_logs"]
    cut = F.col("IngestedAt") < F.lit("2023-10-01").cast("timestamp")
    early = status_history(logs.filter(cut))
    merged = merge_status_history(early, logs.filter(~cut))
    merged_again = merge_status_history(merged, logs.filter(~cut))
    full = status_history(logs)
    same_rows(history_columns(merged).collect(), history_columns(full).collect())
    same_rows(history_columns(merged_again).collect(), history_columns(full).collect())
    bad = (history_columns(full).groupBy("claim_id").agg(F.count_if("is_current").alias("c"))
           .filter(F.col("c") != 1))
    assert bad.count() == 0


def test_ingest_writes_and_replaces_both_tables(spark, sf0001):
    import os
    from claimlens.sources.ingest import ingest
    from claimlens.sources.readers import MissingColumnError, table_path
    base = work_dir(spark, "t-ingest")
    clean, bad = os.path.join(base, "clean"), os.path.join(base, "bad")
    first = ingest(spark, "raw_claim_logs", table_path(sf0001, "raw_claim_logs"), clean, bad).count()
    n_clean, n_bad = spark.read.parquet(clean).count(), spark.read.parquet(bad).count()
    again = ingest(spark, "raw_claim_logs", table_path(sf0001, "raw_claim_logs"), clean, bad)
    assert (spark.read.parquet(clean).count(), spark.read.parquet(bad).count()) == (n_clean, n_bad)
    assert first == again.count() == raw_tables(spark, sf0001)["raw_claim_logs"].count()
    # A table missing a declared column is refused before anything is written.
    partial = os.path.join(base, "partial.parquet")
    raw_tables(spark, sf0001)["raw_claim_logs"].drop("TransitionType").write.parquet(partial)
    with pytest.raises(MissingColumnError):
        ingest(spark, "raw_claim_logs", partial, os.path.join(base, "c2"), os.path.join(base, "b2"))


def test_snapshot_compaction_keeps_current_rows(spark):
    from claimlens.plans.merge import KeyedSnapshots
    # Invented upserts: key "a" rewritten by batch 2, key "b" only in batch 1.
    snaps = KeyedSnapshots(spark, work_dir(spark, "t-snap"), "k")
    snaps.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 1)
    snaps.upsert(spark.createDataFrame([("a", 2), ("a", 3)], "k string, v int"), 2)
    before = sorted(tuple(r) for r in snaps.read().collect())
    assert before == [("a", 2), ("a", 3), ("b", 1)]
    snaps.compact()
    assert sorted(tuple(r) for r in snaps.read().collect()) == before
    assert snaps.last_batch() == 2


def test_a_stop_during_compaction_loses_nothing(spark):
    # Made-up upserts; the second base lacks the marker of a finished write.
    from claimlens.plans.merge import KeyedSnapshots
    snaps = KeyedSnapshots(spark, work_dir(spark, "t-stop"), "k")
    snaps.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 1)
    snaps.compact()
    snaps.upsert(spark.createDataFrame([("a", 2)], "k string, v int"), 2)
    (spark.createDataFrame([("a", 2)], "k string, v int").write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{snaps.path}/bases/2"))
    assert snaps.base() == 1
    assert sorted(tuple(r) for r in snaps.read().collect()) == [("a", 2), ("b", 1)]
    snaps.compact()
    assert snaps.base() == 2
    assert sorted(tuple(r) for r in snaps.read().collect()) == [("a", 2), ("b", 1)]


def test_stored_history_equals_full_build(spark, raw):
    from claimlens.plans.incremental import incremental_status_history
    logs, path = raw["raw_claim_logs"], work_dir(spark, "t-history")
    full = history_columns(status_history(logs)).collect()
    early = logs.filter(F.col("IngestedAt") < F.lit("2023-10-01").cast("timestamp"))
    incremental_status_history(spark, early, path, unit="quarter")
    for _ in range(2):
        same_rows(history_columns(incremental_status_history(spark, logs, path, unit="quarter")).collect(), full)


def test_ingest_validates_rows_once_for_both_tables(spark, tmp_path):
    from claimlens.schemas import STATUS_LOG_SCHEMA
    from claimlens.sources import ingest as module
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        seen.add(1)
        return False

    # Made-up transitions: one landed twice, one without a time.
    at = [dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    rows = [("a" * 64, "r", at[0], "auto", "Submitted", "x", at[1]), ("a" * 64, "r", at[0], "auto", "Submitted", "x", at[2]),
            ("b" * 64, None, None, "auto", "Submitted", "x", at[2])]
    spark.createDataFrame(rows, STATUS_LOG_SCHEMA).write.parquet(str(tmp_path / "log"))
    with pytest.MonkeyPatch.context() as patch:
        checks = module.status_log_checks()
        patch.setattr(module, "status_log_checks", lambda: [*checks, ("counted", counted("ClaimId"))])
        got = module.ingest(spark, "raw_claim_logs", str(tmp_path / "log"), str(tmp_path / "clean"), str(tmp_path / "bad"))
    found = sorted((r["ClaimId"][0], r["IngestedAt"].day, r["reason"] or "") for r in got.collect())
    assert found == [("a", 2, ""), ("a", 3, "duplicate_row"), ("b", 3, "missing_time")]
    assert seen.value == 3
