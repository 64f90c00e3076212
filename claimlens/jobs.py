"""Runnable jobs: each takes a SparkSession and a folder of landing tables.

The folder holds ``raw_claims.parquet``, ``raw_claim_logs.parquet`` and
``raw_claim_payouts.parquet``. Every job returns a lazy DataFrame; the caller
decides whether to collect, count or write it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans.pipeline import Pipeline
from claimlens.schemas import CLAIMS, PAYOUTS, STATUS_LOG
from claimlens.session import configure
from claimlens.sources.readers import load_raw

# Reporting date of the landed data: every duration "to date" ends here.
AS_OF = dt.date(2024, 6, 30)


def raw_tables(spark: SparkSession, folder: str):
    """The three landing tables of ``folder``, conformed to their declared schemas.

    Also pins the session settings the jobs rely on (UTC calendar days,
    adaptive execution); see :mod:`claimlens.session`.
    """
    configure(spark)
    return load_raw(spark, folder)


def pipeline(spark: SparkSession, folder: str, *, corrected: bool = False, as_of=AS_OF) -> Pipeline:
    """A pipeline over the landing tables of ``folder``."""
    raw = raw_tables(spark, folder)
    return Pipeline(lambda: raw[CLAIMS], lambda: raw[STATUS_LOG], lambda: raw[PAYOUTS],
                    as_of=as_of, corrected=corrected)


# Facts, rollups and master ---------------------------------------------------

def fact_claim(spark, folder):
    return pipeline(spark, folder).facts


def fact_claim_status(spark, folder):
    return pipeline(spark, folder).steps


def fact_claim_payout(spark, folder):
    return pipeline(spark, folder).payout_facts


def agg_logs(spark, folder):
    return pipeline(spark, folder).workflow


def agg_payout(spark, folder):
    return pipeline(spark, folder).payments


def int_claim_master(spark, folder):
    return pipeline(spark, folder).master


def fact_claim_status_corrected(spark, folder):
    return pipeline(spark, folder, corrected=True).steps


def int_claim_master_corrected(spark, folder):
    return pipeline(spark, folder, corrected=True).master


# KPI reports -----------------------------------------------------------------

def kpi_step_timing(spark, folder):
    return pipeline(spark, folder).step_timing()


def kpi_workflow_efficiency(spark, folder):
    return pipeline(spark, folder).workflow_efficiency()


def kpi_bottleneck_analysis(spark, folder):
    return pipeline(spark, folder).bottlenecks()


def kpi_friction_correlation(spark, folder):
    return pipeline(spark, folder).friction_correlation()


def kpi_summary_dashboard(spark, folder):
    return pipeline(spark, folder).summary()


def kpi_step_timing_corrected(spark, folder):
    return pipeline(spark, folder, corrected=True).step_timing()


def kpi_workflow_efficiency_corrected(spark, folder):
    return pipeline(spark, folder, corrected=True).workflow_efficiency()


def kpi_bottleneck_analysis_corrected(spark, folder):
    return pipeline(spark, folder, corrected=True).bottlenecks()


def kpi_friction_correlation_corrected(spark, folder):
    return pipeline(spark, folder, corrected=True).friction_correlation()


def kpi_summary_dashboard_corrected(spark, folder):
    return pipeline(spark, folder, corrected=True).summary()


def kpi_summary_by_claim_type(spark, folder):
    from claimlens.operators.kpis import summary_by_claim_type
    return summary_by_claim_type(pipeline(spark, folder).master)


# Data quality --------------------------------------------------------------

def _raw(spark, folder):
    return raw_tables(spark, folder)


def policy_coverage_exceptions(spark, folder):
    from claimlens.operators.quality import policy_coverage_exceptions as run
    return run(pipeline(spark, folder).facts)


def duplicate_completed_payments(spark, folder):
    from claimlens.operators.quality import duplicate_completed_payments as run
    return run(_raw(spark, folder)[PAYOUTS])


def orphan_status_logs(spark, folder):
    from claimlens.operators.quality import orphan_status_logs as run
    raw = _raw(spark, folder)
    return run(raw[CLAIMS], raw[STATUS_LOG])


def orphan_payouts(spark, folder):
    from claimlens.operators.quality import orphan_payouts as run
    raw = _raw(spark, folder)
    return run(raw[CLAIMS], raw[PAYOUTS])


def claims_without_status_log(spark, folder):
    from claimlens.operators.quality import claims_without_status_log as run
    raw = _raw(spark, folder)
    return run(raw[CLAIMS], raw[STATUS_LOG], raw[PAYOUTS])


def tied_latest_transitions(spark, folder):
    from claimlens.operators.quality import tied_latest_transitions as run
    return run(_raw(spark, folder)[STATUS_LOG])


def conflicting_claim_versions(spark, folder):
    from claimlens.operators.quality import conflicting_claim_versions as run
    return run(_raw(spark, folder)[CLAIMS])


def late_arriving_transitions(spark, folder):
    from claimlens.operators.quality import late_arriving_transitions as run
    return run(_raw(spark, folder)[STATUS_LOG])


def label_vocabulary_profile(spark, folder):
    from claimlens.operators.quality import label_vocabulary_profile as run
    return run(_raw(spark, folder)[STATUS_LOG])


def raw_tables_profile(spark, folder):
    from claimlens.operators.quality import raw_tables_profile as run
    return run(_raw(spark, folder))


# Reports ---------------------------------------------------------------------

def stuck_claims_list(spark, folder):
    from claimlens.operators.reports import stuck_claims_list as run
    return run(pipeline(spark, folder).ops_master)


def settlement_payout_mismatches(spark, folder):
    from claimlens.operators.reports import settlement_payout_mismatches as run
    return run(pipeline(spark, folder).master)


def status_transition_matrix(spark, folder):
    from claimlens.operators.reports import status_transition_matrix as run
    return run(pipeline(spark, folder).transitions)


def claim_path_variants(spark, folder):
    from claimlens.operators.reports import claim_path_variants as run
    return run(pipeline(spark, folder, corrected=True).steps)


def payout_attempts_distribution(spark, folder):
    from claimlens.operators.reports import payout_attempts_distribution as run
    p = pipeline(spark, folder)
    return run(p.facts, p.payments)


def payout_retry_outcomes(spark, folder):
    from claimlens.operators.reports import payout_retry_outcomes as run
    return run(_raw(spark, folder)[PAYOUTS])


def doc_friction_impact(spark, folder):
    from claimlens.operators.reports import doc_friction_impact as run
    return run(pipeline(spark, folder, corrected=True).master)


def weekly_open_backlog(spark, folder):
    from claimlens.operators.reports import weekly_open_backlog as run
    raw = _raw(spark, folder)
    return run(raw[CLAIMS], raw[STATUS_LOG])


def monthly_claim_cohorts(spark, folder):
    from claimlens.operators.reports import monthly_claim_cohorts as run
    return run(pipeline(spark, folder, corrected=True).master)


def settlement_to_payout_lag(spark, folder):
    from claimlens.operators.reports import settlement_to_payout_lag as run
    return run(pipeline(spark, folder, corrected=True).master)


def coverage_outcome_rates(spark, folder):
    from claimlens.operators.reports import coverage_outcome_rates as run
    return run(pipeline(spark, folder, corrected=True).master)


def step_timing_by_transition_type(spark, folder):
    from claimlens.operators.reports import step_timing_by_transition_type as run
    return run(pipeline(spark, folder, corrected=True).steps)


def claim_status_disagreements(spark, folder):
    from claimlens.operators.reports import claim_status_disagreements as run
    return run(pipeline(spark, folder, corrected=True).ops_master)


def daily_payout_cashflow(spark, folder):
    from claimlens.operators.reports import daily_payout_cashflow as run
    raw = _raw(spark, folder)
    return run(raw[CLAIMS], raw[PAYOUTS])


# Ingest, merges and incremental upkeep ---------------------------------------

# ``store`` is the folder that holds a job's tables from one call to the next: a further call
# replaces, replays or resumes what is there. Without it a job starts anew in a fresh folder.

def _ingested(spark, folder, name, columns, store):
    """Run the ingest of one landing table into the tables ``clean`` and ``quarantine`` of ``store``."""
    import os
    from claimlens.session import work_dir
    from claimlens.sources.ingest import ingest
    from claimlens.sources.readers import table_path
    configure(spark)
    base = store or work_dir(spark, f"ingest-{name}")
    checked = ingest(spark, name, table_path(folder, name), os.path.join(base, "clean"),
                     os.path.join(base, "quarantine"))
    return checked.select(*columns)


def raw_claims_ingest_validate(spark, folder, store: str | None = None):
    return _ingested(spark, folder, CLAIMS, [F.col("ClaimId").alias("claim_id"), "is_valid", "reason"], store)


def raw_status_log_ingest_validate(spark, folder, store: str | None = None):
    return _ingested(spark, folder, STATUS_LOG,
                     [F.col("ClaimId").alias("claim_id"), F.col("TransitionDate").alias("transition_ts"),
                      F.col("IngestedAt").alias("ingested_at"), "is_valid", "reason"], store)


def raw_payouts_ingest_validate(spark, folder, store: str | None = None):
    return _ingested(spark, folder, PAYOUTS,
                     [F.col("ClaimReference").alias("claim_reference"),
                      F.col("PaymentReference").alias("payment_reference"),
                      F.col("TransactionDate").alias("transaction_ts"), "is_valid", "reason"], store)


def status_log_dedup_merge(spark, folder, store: str | None = None):
    from claimlens.plans.incremental import status_log_ledger
    from claimlens.session import work_dir
    return status_log_ledger(spark, _raw(spark, folder)[STATUS_LOG], store or work_dir(spark, "status-ledger"))


def payout_ledger_dedup_merge(spark, folder, store: str | None = None):
    from claimlens.plans.incremental import payout_ledger
    from claimlens.session import work_dir
    return payout_ledger(spark, _raw(spark, folder)[PAYOUTS], store or work_dir(spark, "payout-ledger"))


def claim_master_incremental_upsert(spark, folder, store: str | None = None, unit: str = "quarter"):
    """Incremental master over landing batches of a ``unit``: day, month or quarter (the target does not depend on it)."""
    from claimlens.plans.incremental import incremental_claim_master
    from claimlens.session import work_dir
    raw = _raw(spark, folder)
    return incremental_claim_master(spark, raw[CLAIMS], raw[STATUS_LOG], raw[PAYOUTS],
                                    store or work_dir(spark, "master-upsert"), as_of=AS_OF, unit=unit)


def claim_status_history_scd2(spark, folder, store: str | None = None, unit: str = "quarter"):
    """Status history merged into a stored table from landing batches of a ``unit``: day, month or quarter."""
    from claimlens.plans.incremental import history_columns, incremental_status_history
    from claimlens.session import work_dir
    return history_columns(incremental_status_history(
        spark, _raw(spark, folder)[STATUS_LOG], store or work_dir(spark, "status-history"), unit=unit))


# Approximate summaries, sampling, graphs and chains --------------------------------

def approx_distinct_claims_by_status(spark, folder):
    from claimlens.operators.approx import approx_distinct_claims_by_status as run
    return run(_raw(spark, folder)[STATUS_LOG])


def approx_payout_amount_quantiles(spark, folder):
    from claimlens.operators.approx import approx_payout_amount_quantiles as run
    return run(pipeline(spark, folder, corrected=True).master)


def approx_resolution_days_quantiles(spark, folder):
    from claimlens.operators.approx import approx_resolution_days_quantiles as run
    return run(pipeline(spark, folder, corrected=True).ops_master)


def approx_top_status_labels(spark, folder):
    from claimlens.operators.approx import approx_top_status_labels as run
    return run(_raw(spark, folder)[STATUS_LOG])


def stratified_claim_audit_sample(spark, folder, seed: int = 2024):
    from claimlens.operators.sampling import claim_audit_sample
    return claim_audit_sample(_raw(spark, folder)[CLAIMS], fraction=0.01, seed=seed)


def linked_claim_clusters(spark, folder):
    from claimlens.operators.graph import linked_claim_clusters as run
    return run(_raw(spark, folder)[CLAIMS])


def status_absorption_probabilities(spark, folder):
    from claimlens.operators.markov import absorption_probabilities, status_moves
    return absorption_probabilities(status_moves(pipeline(spark, folder).transitions))


def expected_steps_to_terminal(spark, folder):
    from claimlens.operators.markov import expected_steps_to_terminal as run
    from claimlens.operators.markov import status_moves
    return run(status_moves(pipeline(spark, folder).transitions))


def payout_amount_outliers(spark, folder):
    from claimlens.operators.reports import payout_amount_outliers as run
    return run(pipeline(spark, folder, corrected=True).master)


# Whole runs, replays and drill-downs -------------------------------------------

def claims_full_run(spark, folder, out: str | None = None, single_file: bool = True):
    """Publish all fourteen datasets as ``<out>/<dataset>.csv``; return their row counts.

    Without ``out`` they go to a fresh folder under the session's checkpoint folder.
    """
    from claimlens.plans.runs import run_and_publish
    from claimlens.session import work_dir
    return run_and_publish(pipeline(spark, folder), out or work_dir(spark, "full-run"), single_file=single_file)


def review_claim_ids(spark, folder) -> DataFrame:
    """Claims worth a manual review: conflicting raw versions or tied latest transitions."""
    from claimlens.operators.quality import conflicting_claim_versions as conflicts
    from claimlens.operators.quality import tied_latest_transitions as ties
    raw = _raw(spark, folder)
    return (conflicts(raw[CLAIMS]).select(F.col("claim_id").alias("ClaimId"))
            .union(ties(raw[STATUS_LOG]).select(F.col("claim_id").alias("ClaimId"))).distinct())


def claim_spotcheck(spark, folder, claim_ids: list[str] | None = None, out: str | None = None):
    """Master rows of chosen claims, rebuilt from their rows; the nine datasets are published to ``out``.

    Without ``claim_ids`` the claims worth a manual review are taken.
    """
    from claimlens.plans.runs import spot_check
    from claimlens.session import work_dir
    raw = _raw(spark, folder)
    return spot_check(raw[CLAIMS], raw[STATUS_LOG], raw[PAYOUTS],
                      review_claim_ids(spark, folder) if claim_ids is None else claim_ids,
                      out or work_dir(spark, "spot-check"), as_of=AS_OF)


def claim_timeline_drilldown(spark, folder, claim_ids: list[str] | None = None):
    """Transitions and payouts of chosen claims (or those worth a manual review) on one time line."""
    from claimlens.plans.runs import claim_timeline
    raw = _raw(spark, folder)
    return claim_timeline(raw[CLAIMS], raw[STATUS_LOG], raw[PAYOUTS],
                          review_claim_ids(spark, folder) if claim_ids is None else claim_ids)


def kpi_summary_point_in_time(spark, folder):
    from claimlens.plans.runs import point_in_time_summary
    raw = _raw(spark, folder)
    return point_in_time_summary(raw[CLAIMS], raw[STATUS_LOG], raw[PAYOUTS],
                                 dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                                 as_of=dt.date(2023, 12, 31))


# Learned models ------------------------------------------------------------------

def _landmark_claims(spark, folder):
    from claimlens.operators.models import landmark_claims
    p = pipeline(spark, folder, corrected=True)
    return landmark_claims(p.master, p.transitions)


def settlement_outcome_model(spark, folder):
    from claimlens.operators.models import settlement_outcome
    return settlement_outcome(_landmark_claims(spark, folder))


def resolution_time_model(spark, folder):
    from claimlens.operators.models import resolution_time
    return resolution_time(_landmark_claims(spark, folder))


def payout_amount_model(spark, folder):
    from claimlens.operators.models import payout_amount
    return payout_amount(_landmark_claims(spark, folder))


def stuck_risk_scores(spark, folder):
    from claimlens.operators.models import stuck_risk
    p = pipeline(spark, folder, corrected=True)
    return stuck_risk(p.steps, p.master)


def claim_segments(spark, folder):
    from claimlens.operators.models import claim_segments as run
    return run(pipeline(spark, folder, corrected=True).master)


def status_label_classifier(spark, folder):
    from claimlens.operators.models import status_label_classifier as run
    return run(_raw(spark, folder)[STATUS_LOG])


# Added analyses -----------------------------------------------------------------

def claim_reopen_cycles(spark, folder):
    """Claims reopened after a terminal status, per claim."""
    from claimlens.operators.reports import claim_reopen_cycles as run
    return run(pipeline(spark, folder).transitions, _raw(spark, folder)[CLAIMS])


def payout_sla_breaches(spark, folder):
    """First payment within 14 days of settlement, per vertical and settlement month (corrected master)."""
    from claimlens.operators.reports import payout_sla_breaches as run
    p = pipeline(spark, folder, corrected=True)
    return run(p.master, p.workflow)


def handler_note_profile(spark, folder):
    from claimlens.operators.outcomes import handler_notes
    return handler_notes(_raw(spark, folder)[STATUS_LOG])


def milestone_funnel(spark, folder):
    from claimlens.operators.outcomes import milestone_funnel as run
    p = pipeline(spark, folder)
    return run(p.facts, p.workflow)


def resolution_survival_curve(spark, folder):
    from claimlens.operators.outcomes import resolution_survival
    raw = _raw(spark, folder)
    return resolution_survival(raw[CLAIMS], raw[STATUS_LOG], as_of=AS_OF)


def payout_ledger_reconciliation(spark, folder):
    from claimlens.operators.finance import reconciled_payouts
    return reconciled_payouts(_raw(spark, folder)[PAYOUTS])


def orphan_payout_rematch(spark, folder):
    from claimlens.operators.finance import rematched_orphans
    raw = _raw(spark, folder)
    return rematched_orphans(raw[CLAIMS], raw[STATUS_LOG], raw[PAYOUTS])


def chain_ladder_reserves(spark, folder, out: str | None = None):
    """Reserves per loss quarter; the triangle and the development factors are written to ``out``."""
    from claimlens.operators import finance
    from claimlens.session import work_dir
    raw, root = _raw(spark, folder), out or work_dir(spark, "reserves")
    finance.paid_triangle(raw[CLAIMS], raw[PAYOUTS], as_of=AS_OF).write.mode("overwrite").parquet(f"{root}/triangle.parquet")
    triangle = spark.read.parquet(f"{root}/triangle.parquet")
    finance.development_factors(triangle).write.mode("overwrite").parquet(f"{root}/factors.parquet")
    return finance.chain_ladder(triangle, spark.read.parquet(f"{root}/factors.parquet"))


def canonical_tables_rebuild(spark, folder, out: str | None = None):
    """Rewrite the raw tables to ``out`` with one spelling per value; return the spellings."""
    from claimlens.plans.canonical import rebuild_canonical
    from claimlens.session import work_dir
    return rebuild_canonical(_raw(spark, folder), out or work_dir(spark, "canonical"))


def claim_master_change_report(spark, folder):
    """What changed in the corrected master during the second quarter of 2024."""
    from claimlens.plans.canonical import master_changes
    raw = _raw(spark, folder)
    start, end = (dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (4, 7))
    return master_changes(raw[CLAIMS], raw[STATUS_LOG], raw[PAYOUTS], start, end, as_of=AS_OF)


def payout_status_in_force(spark, folder):
    from claimlens.operators.as_of import payout_status_in_force as run
    raw = _raw(spark, folder)
    return run(raw[CLAIMS], raw[STATUS_LOG], raw[PAYOUTS])


def workflow_conformance(spark, folder):
    from claimlens.operators.conformance import workflow_conformance as run
    from claimlens.plans.incremental import distinct_transitions
    return run(distinct_transitions(_raw(spark, folder)[STATUS_LOG]))


def claimant_record_linkage(spark, folder, out: str | None = None):
    """Pairs of claims that one person may have made; the model and groups of claims are written to ``out``."""
    from claimlens.operators.linkage import FIELDS, candidate_pairs, claimant_groups, linked_claimants
    from claimlens.session import work_dir
    root = out or work_dir(spark, "claimants")
    candidate_pairs(_table(spark, folder, "raw_claimants")).write.mode("overwrite").parquet(f"{root}/candidates.parquet")
    pairs, model = linked_claimants(spark.read.parquet(f"{root}/candidates.parquet"))
    rates = [(f, model.share, model.in_matches[f], model.in_others[f]) for f in FIELDS]
    spark.createDataFrame(rates, "field string, match_share double, agrees_in_matches double, agrees_in_others double").write.mode(
        "overwrite").parquet(f"{root}/model.parquet")
    claimant_groups(pairs).write.mode("overwrite").parquet(f"{root}/groups.parquet")
    return pairs


def active_claims_by_period(spark, folder, store: str | None = None, unit: str = "quarter"):
    """Active claims of every period from the daily summaries in ``store``, which landed rows are added to first."""
    from claimlens.plans.activity import active_claims_by_period as run
    from claimlens.plans.activity import update_activity
    from claimlens.session import work_dir
    return run(update_activity(spark, _raw(spark, folder)[STATUS_LOG], store or work_dir(spark, "activity"), unit=unit))


def reserve_range_bootstrap(spark, folder):
    from claimlens.operators.reserve_range import reserve_range
    raw = _raw(spark, folder)
    return reserve_range(raw[CLAIMS], raw[PAYOUTS], as_of=AS_OF)


def settlement_speed_factors(spark, folder):
    from claimlens.operators.hazards import settlement_speed_factors as run
    raw = _raw(spark, folder)
    return run(raw[CLAIMS], raw[STATUS_LOG], as_of=AS_OF)


def frequent_status_sequences(spark, folder):
    from claimlens.operators.sequences import frequent_status_sequences as run
    from claimlens.plans.incremental import distinct_transitions
    return run(distinct_transitions(_raw(spark, folder)[STATUS_LOG]))


def _table(spark, folder, name: str) -> DataFrame:
    """A table without a declared schema."""
    from claimlens.sources.readers import table_path
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def team_bottleneck_report(spark, folder):
    from claimlens.operators.teams import team_bottlenecks
    return team_bottlenecks(_raw(spark, folder)[STATUS_LOG], _table(spark, folder, "raw_claim_assignments"), as_of=AS_OF)


def team_weekly_workload(spark, folder):
    """Each team's open claims at the end of every week since the start of 2023."""
    from claimlens.operators.teams import team_workload
    return team_workload(_raw(spark, folder)[STATUS_LOG], _table(spark, folder, "raw_claim_assignments"), first=dt.date(2023, 1, 1), last=AS_OF)


def reserve_adequacy_report(spark, folder):
    from claimlens.operators.finance import reserve_adequacy
    raw = _raw(spark, folder)
    return reserve_adequacy(pipeline(spark, folder, corrected=True).ops_master, raw[CLAIMS], raw[PAYOUTS], _table(spark, folder, "raw_claim_estimates"))
