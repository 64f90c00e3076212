"""Reference SQL of the published datasets, for cross-checking with DuckDB.

The ``.sql`` files in the ``sql`` folder beside each query's code
(``claimlens/operators/sql``, ``claimlens/plans/sql``, ``claimlens/sources/sql``)
state what each dataset computes in plain SQL over the three landing tables
registered as views under their names. They are not
used to compute anything in Spark; the tests run them in DuckDB and compare
the results with the DataFrame operators.
"""

from __future__ import annotations

from importlib import resources

# Intermediate datasets in dependency order.
CHAIN = ("fact_claim", "status_base", "fact_claim_status", "fact_claim_payout", "agg_logs",
         "agg_payout", "int_claim_master")


SQL_PACKAGES = ("claimlens.operators", "claimlens.plans", "claimlens.sources")


def sql_text(name: str) -> str:
    """The text of one reference SQL file."""
    for package in SQL_PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise FileNotFoundError(f"no reference SQL named {name!r}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _fill(text: str, *, corrected: bool, as_of: str) -> str:
    return (text.replace("@AS_OF@", as_of)
            .replace("@SIGN@", "-" if corrected else "")
            .replace("@GAPS@", "- 1" if corrected else "")
            .replace("@RATE@", "100.0" if corrected else "0.1")
            .replace("@SUMMARY_METRICS@", _strip_comments(sql_text("summary_metrics"))))


def with_chain(final: str, *, corrected: bool = False, as_of: str = "2024-06-30") -> str:
    """``final`` preceded by the intermediate datasets as common table expressions."""
    ctes = []
    for name in CHAIN:
        body_name = "fact_claim_status_corrected" if (corrected and name == "fact_claim_status") else name
        body = _fill(_strip_comments(sql_text(body_name)), corrected=corrected, as_of=as_of)
        ctes.append(f"{name} AS (\n{body}\n)")
    final = _fill(final, corrected=corrected, as_of=as_of)
    if final.upper().startswith("WITH "):
        # The final query's own common table expressions follow the chain's.
        return "WITH " + ",\n".join(ctes) + ",\n" + final[len("WITH "):]
    return "WITH " + ",\n".join(ctes) + "\n" + final


def reference_sql(name: str, *, corrected: bool = False, as_of: str = "2024-06-30") -> str:
    """A complete DuckDB query for the dataset ``name``."""
    if name in CHAIN:
        final = f"SELECT * FROM {name}"
    else:
        final = _strip_comments(sql_text(name))
    return with_chain(final, corrected=corrected, as_of=as_of)


# Datasets whose reference SQL reads the default chain.
DEFAULT_CHAIN_QUERIES = (
    "fact_claim", "fact_claim_status", "fact_claim_payout", "agg_logs", "agg_payout", "int_claim_master",
    "kpi_step_timing", "kpi_workflow_efficiency", "kpi_bottleneck_analysis", "kpi_friction_correlation",
    "kpi_summary_dashboard", "kpi_summary_by_claim_type", "policy_coverage_exceptions", "stuck_claims_list",
    "duplicate_completed_payments", "orphan_status_logs", "orphan_payouts", "claims_without_status_log",
    "tied_latest_transitions", "label_vocabulary_profile", "late_arriving_transitions",
    "settlement_payout_mismatches", "payout_attempts_distribution", "payout_retry_outcomes",
    "daily_payout_cashflow", "conflicting_claim_versions", "raw_claims_ingest_validate",
    "raw_status_log_ingest_validate", "raw_payouts_ingest_validate", "status_log_dedup_merge",
    "payout_ledger_dedup_merge", "claim_status_history_scd2", "claim_timeline_drilldown", "raw_tables_profile",
    "weekly_open_backlog", "approx_top_status_labels", "claims_full_run", "claim_spotcheck",
    "payout_status_in_force", "team_bottleneck_report", "team_weekly_workload",
)
# Datasets whose reference SQL reads the corrected chain, published under their own names.
CORRECTED_CHAIN_QUERIES = (
    "status_transition_matrix", "claim_path_variants", "doc_friction_impact", "monthly_claim_cohorts",
    "settlement_to_payout_lag", "coverage_outcome_rates", "step_timing_by_transition_type",
    "claim_status_disagreements", "approx_payout_amount_quantiles", "approx_resolution_days_quantiles",
    "payout_amount_outliers", "claim_master_incremental_upsert", "claim_reopen_cycles", "payout_sla_breaches",
    "reserve_adequacy_report",
)
# Datasets with a corrected variant published as ``<name>_corrected``.
CORRECTED_VARIANTS = ("fact_claim_status", "int_claim_master", "kpi_summary_dashboard", "kpi_step_timing",
                      "kpi_workflow_efficiency", "kpi_friction_correlation", "kpi_bottleneck_analysis")


def reference_queries() -> dict[str, str]:
    """Reference SQL of every dataset that has one, by published name."""
    out = {name: reference_sql(name) for name in DEFAULT_CHAIN_QUERIES}
    out.update({name: reference_sql(name, corrected=True) for name in CORRECTED_CHAIN_QUERIES})
    out.update({f"{name}_corrected": reference_sql(name, corrected=True) for name in CORRECTED_VARIANTS})
    out["kpi_summary_point_in_time"] = point_in_time_sql()
    return out


def point_in_time_sql(cutoff: str = "2024-01-01 00:00:00", as_of: str = "2023-12-31") -> str:
    """The headline KPI report over rows landed before ``cutoff`` (UTC)."""
    day = cutoff[:10]
    restricted = (
        f"raw_claims AS (SELECT * FROM raw_claims WHERE ReportedDate < DATE '{day}'),\n"
        f"raw_claim_logs AS (SELECT * FROM raw_claim_logs WHERE IngestedAt < TIMESTAMPTZ '{cutoff}+00'),\n"
        f"raw_claim_payouts AS (SELECT * FROM raw_claim_payouts WHERE IngestedAt < TIMESTAMPTZ '{cutoff}+00')")
    chain = reference_sql("kpi_summary_dashboard", as_of=as_of)
    return "WITH " + restricted + ",\n" + chain[len("WITH "):]
