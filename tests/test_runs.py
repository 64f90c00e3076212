"""Published runs, spot checks, models and every query over the odd-rows tables."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.functions.measures import days
from claimlens.jobs import raw_tables
from claimlens.operators.models import fit_label_classifier, label_training_rows
from compare import same_rows


def test_full_run_counts_match_queries(spark, sf0001):
    counts = {r.dataset: r.row_count for r in jobs.claims_full_run(spark, sf0001).collect()}
    assert len(counts) == 14
    for name in ("fact_claim", "fact_claim_status", "agg_payout", "int_claim_master", "kpi_step_timing"):
        assert counts[name] == getattr(jobs, name)(spark, sf0001).count()
    raw = raw_tables(spark, sf0001)
    assert counts["raw_claim_logs"] == raw["raw_claim_logs"].count()


def test_command_line_traces_claims_to_a_folder(spark, sf0001, tmp_path, capsys):
    from claimlens.__main__ import main
    claim = raw_tables(spark, sf0001)["raw_claims"].first().ClaimId
    main(["claim_spotcheck", sf0001, "--claim-ids", claim, "--out", str(tmp_path)])
    assert claim[:20] in capsys.readouterr().out
    assert spark.read.option("header", True).csv(str(tmp_path / "fact_claim.csv")).select("claim_id").distinct().count() == 1
    with pytest.raises(SystemExit):
        main(["fact_claim", sf0001, "--claim-ids", claim])


def test_label_classifier_held_out_accuracy(spark, sf001):
    rows = label_training_rows(raw_tables(spark, sf001)["raw_claim_logs"])
    train, test = rows.randomSplit([0.8, 0.2], seed=5)
    model = fit_label_classifier(train)
    scored = model.transform(test)
    acc = scored.select(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("weight")).otherwise(0.0))
                        / F.sum("weight")).first()[0]
    # Some labels (for example "Claim paid") occur under two categories, so perfect accuracy is
    # impossible; the model must still clearly beat always answering the most frequent category.
    shares = test.groupBy("category").agg(F.sum("weight").alias("w")).collect()
    baseline = max(r.w for r in shares) / sum(r.w for r in shares)
    assert acc > 0.7 and acc > baseline + 0.3


@pytest.mark.parametrize("name", ["settlement_outcome_model", "resolution_time_model", "payout_amount_model",
                                  "stuck_risk_scores", "claim_segments"])
def test_models_score_every_open_claim(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    rows = df.collect()
    assert rows
    for col in ("settle_probability", "stuck_probability"):
        if col in df.columns:
            assert all(0.0 <= r[col] <= 1.0 for r in rows)


def test_models_beat_simple_guesses_on_held_out_claims(spark, data_root):
    from claimlens.operators import models
    folder = os.path.join(data_root, "sf0.1")
    p = jobs.pipeline(spark, folder, corrected=True)
    claims = models.landmark_claims(p.master, p.transitions).persist()
    fold = F.pmod(F.xxhash64("claim_id"), F.lit(4)) == 0
    learned, held = claims.filter(~fold), models.finished(claims).filter(fold)

    def errors(model, label, predicted):
        """Mean squared errors of the model and of always guessing the mean."""
        known = models.finished(learned).agg(F.avg(label.cast("double"))).first()[0]
        rows = model.transform(held).filter(label.isNotNull())
        return rows.agg(F.avg((label.cast("double") - predicted) ** 2), F.avg((label.cast("double") - known) ** 2)).first()

    chance = vector_to_array("probability")[1]
    for model, label, predicted in (
            (models.fit_settlement(learned), F.col("ops_reached_settled_flag"), chance),
            (models.fit_resolution(learned), days("first_ts", "resolved_ts"), F.col("prediction")),
            (models.fit_payout(learned), F.col("paid_usd"), F.col("prediction"))):
        own, simple = errors(model, label, predicted)
        assert own < simple, (label, own, simple)
    rows = models.waiting_steps(p.steps, p.master).withColumn("late", (F.col("days_in_step") > 14).cast("double"))
    past = rows.filter(~F.col("is_current_step") & F.col("late").isNotNull())
    share = past.filter(~fold).agg(F.sum(F.col("late") * F.col("weight")) / F.sum("weight")).first()[0]
    own, simple = models.fit_stuck(rows.filter(~fold)).transform(past.filter(fold)).agg(
        F.sum((F.col("late") - chance) ** 2 * F.col("weight")), F.sum((F.col("late") - share) ** 2 * F.col("weight"))).first()
    assert own < simple
    claims.unpersist()


def test_upkeep_jobs_go_on_in_their_store(spark, sf0001, tmp_path):
    for job, unit in ((jobs.raw_claims_ingest_validate, None), (jobs.status_log_dedup_merge, None), (jobs.claim_status_history_scd2, "quarter")):
        store = str(tmp_path / job.__name__)
        options = {"unit": unit} if unit else {}
        first = job(spark, sf0001, store=store, **options).collect()
        before = {path.name for path in (tmp_path / job.__name__).rglob("*.parquet")}
        same_rows(job(spark, sf0001, store=store, **options).collect(), first)
        # a replay replaces tables or finds nothing new; it adds no second copy
        assert len({path.name for path in (tmp_path / job.__name__).rglob("*.parquet")}) <= len(before)


def test_command_line_keeps_a_store(spark, sf0001, tmp_path, capsys):
    from claimlens.__main__ import main
    for _ in range(2):
        main(["raw_payouts_ingest_validate", sf0001, "--store", str(tmp_path)])
    assert {path.name for path in tmp_path.iterdir()} == {"clean", "quarantine"}
    with pytest.raises(SystemExit):
        main(["fact_claim", sf0001, "--store", str(tmp_path)])
