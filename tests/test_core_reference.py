"""The core datasets agree with their reference SQL run in DuckDB."""

import pytest

from claimlens import jobs
from claimlens.plans.reference_sql import reference_sql
from compare import check_against_sql, duck

CASES = [
    ("fact_claim", False), ("fact_claim_status", False), ("fact_claim_payout", False),
    ("agg_logs", False), ("agg_payout", False), ("int_claim_master", False),
    ("kpi_step_timing", False), ("kpi_workflow_efficiency", False),
    ("kpi_bottleneck_analysis", False), ("kpi_friction_correlation", False),
    ("kpi_summary_dashboard", False), ("kpi_summary_by_claim_type", False),
    ("fact_claim_status", True), ("int_claim_master", True), ("kpi_step_timing", True),
    ("kpi_workflow_efficiency", True), ("kpi_bottleneck_analysis", True),
    ("kpi_friction_correlation", True), ("kpi_summary_dashboard", True),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,corrected", CASES)
def test_matches_reference_sql(spark, sf001, con, name, corrected):
    job = getattr(jobs, name + ("_corrected" if corrected else ""))
    df = job(spark, sf001)
    check_against_sql(df, con, reference_sql(name, corrected=corrected))
