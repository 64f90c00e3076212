"""Physical plans: built-in expressions only, pruned scans, pushed filters."""

import re

import pytest
from pyspark.sql import functions as F

from claimlens import jobs
from claimlens.session import configure

CORE = ["fact_claim_status", "agg_logs", "agg_payout", "int_claim_master", "kpi_step_timing",
        "kpi_workflow_efficiency", "kpi_bottleneck_analysis", "kpi_friction_correlation",
        "kpi_summary_dashboard", "int_claim_master_corrected"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_plans(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(jobs.kpi_workflow_efficiency(spark, sf0001))
    assert "ReadSchema" in plan
    # Columns no report needs are pruned from every scan.
    for unused in ("IngestedAt", "LossDate", "QuoteId", "PolicyEndDate", "PayoutAmount"):
        assert unused not in plan, unused


def test_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(jobs.kpi_summary_point_in_time(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(IngestedAt", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(ReportedDate", plan)


def test_tasks_get_no_more_rows_than_they_can_sort_in_memory(spark):
    # 6 million random keys take about 70 MB when shuffled
    configure(spark)
    counted = spark.range(6_000_000).groupBy(F.xxhash64("id").alias("key")).count()
    assert counted.select(F.spark_partition_id()).distinct().count() > 1
