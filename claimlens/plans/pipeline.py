"""The claim analytics pipeline: raw tables to facts, rollups, master and KPIs.

``build`` returns every dataset as a lazy DataFrame by name; nothing runs
until a dataset is written or collected. ``run_and_publish`` writes all of
them as CSV (the batch job), and ``trace_claims`` restricts the raw inputs to
chosen claims first and rebuilds their non-KPI datasets (the spot check).
Every window, group and join up to the master is keyed by claim, so a
restricted run equals the same claims' slice of a full run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators import kpis
from claimlens.operators.facts import claim_facts, payout_facts, renamed_steps, status_steps
from claimlens.operators.master import claim_master
from claimlens.operators.rollups import payout_rollup, workflow_rollup
from claimlens.schemas import CLAIMS, PAYOUTS, STATUS_LOG

RAW_DATASETS = (CLAIMS, STATUS_LOG, PAYOUTS)
CORE_DATASETS = ("fact_claim", "fact_claim_status", "fact_claim_payout", "agg_logs", "agg_payout",
                 "int_claim_master")
KPI_DATASETS = ("kpi_step_timing", "kpi_workflow_efficiency", "kpi_bottleneck_analysis",
                "kpi_friction_correlation", "kpi_summary_dashboard")


class Pipeline:
    """Lazy datasets of one run over three raw tables.

    Attributes are built on first use and shared, so the steps feeding the
    master, the step-timing and the bottleneck reports are one plan.
    """

    def __init__(self, claims, logs, payouts, *, as_of=None, corrected: bool = False, **seq_options):
        # Inputs may be DataFrames or zero-argument callables returning one, read on first use.
        self._inputs = {"claims": claims, "logs": logs, "payouts": payouts}
        self.as_of, self.corrected, self.seq_options = as_of, corrected, seq_options
        self._cache: dict[str, DataFrame] = {}

    def _input(self, name: str):
        value = self._inputs[name]
        if callable(value) and not isinstance(value, DataFrame):
            value = self._inputs[name] = value()
        return value

    @property
    def claims(self) -> DataFrame:
        return self._input("claims")

    @property
    def logs(self) -> DataFrame:
        return self._input("logs")

    @property
    def payouts(self) -> DataFrame | None:
        return self._input("payouts")

    def _memo(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def facts(self) -> DataFrame:
        return self._memo("facts", lambda: claim_facts(self.claims, self.as_of))

    @property
    def transitions(self) -> DataFrame:
        """The log under its analytic names, not yet in order."""
        return renamed_steps(self.logs)

    @property
    def steps(self) -> DataFrame:
        return self._memo("steps", lambda: status_steps(
            self.logs, corrected=self.corrected, as_of=self.as_of, **self.seq_options))

    @property
    def payout_rows(self) -> DataFrame:
        return self._memo("payout_rows", lambda: payout_facts(
            self._payouts(), with_rank=True, **self.seq_options))

    @property
    def payout_facts(self) -> DataFrame:
        return self.payout_rows.drop("payment_status_rank", "first_transaction_ts",
                                     "last_transaction_ts")

    @property
    def workflow(self) -> DataFrame:
        return self._claims_log.drop("last_step")

    @property
    def _claims_log(self) -> DataFrame:
        return self._memo("claims_log", lambda: workflow_rollup(self.transitions, last_step=self.corrected))

    @property
    def payments(self) -> DataFrame:
        return self._memo("payments", lambda: payout_rollup(self.payout_rows))

    @property
    def master(self) -> DataFrame:
        return self._memo("master", lambda: claim_master(
            self.facts, None if self.corrected else self.steps, self._claims_log, self.payments,
            corrected=self.corrected, as_of=self.as_of))

    @property
    def ops_master(self) -> DataFrame:
        """The master without the payout join, for reports that read no ``fin_`` column.

        The payout rollup has one row per reference, so leaving it out changes
        no row and no ``ops_`` column; it saves scanning and rolling up payouts.
        """
        return self._memo("ops_master", lambda: claim_master(
            self.facts, None if self.corrected else self.steps, self._claims_log, None,
            corrected=self.corrected, as_of=self.as_of))

    def _payouts(self) -> DataFrame:
        if self.payouts is not None:
            return self.payouts
        from claimlens.schemas import PAYOUTS_SCHEMA
        spark = self.claims.sparkSession
        return spark.createDataFrame([], PAYOUTS_SCHEMA)

    def step_timing(self) -> DataFrame:
        return kpis.step_timing(self.master, self.steps, corrected=self.corrected)

    def workflow_efficiency(self) -> DataFrame:
        return kpis.workflow_efficiency(self.ops_master, corrected=self.corrected)

    def bottlenecks(self) -> DataFrame:
        return kpis.bottlenecks(self.steps, self.ops_master)

    def friction_correlation(self) -> DataFrame:
        return kpis.friction_correlation(self.master)

    def summary(self) -> DataFrame:
        return kpis.summary(self.master)

    def datasets(self, *, include_raw: bool = True, include_kpis: bool = True) -> dict[str, DataFrame]:
        """Datasets by published name."""
        out: dict[str, DataFrame] = {}
        if include_raw:
            out[CLAIMS] = self.claims
            out[STATUS_LOG] = self.logs
            out[PAYOUTS] = self._payouts()
        out.update({
            "fact_claim": self.facts,
            "fact_claim_status": self.steps,
            "fact_claim_payout": self.payout_facts,
            "agg_logs": self.workflow,
            "agg_payout": self.payments,
            "int_claim_master": self.master,
        })
        if include_kpis:
            out.update({
                "kpi_step_timing": self.step_timing(),
                "kpi_workflow_efficiency": self.workflow_efficiency(),
                "kpi_bottleneck_analysis": self.bottlenecks(),
                "kpi_friction_correlation": self.friction_correlation(),
                "kpi_summary_dashboard": self.summary(),
            })
        return out


def build(claims: DataFrame, logs: DataFrame, payouts: DataFrame | None, *, as_of=None,
          corrected: bool = False, **seq_options) -> dict[str, DataFrame]:
    """All datasets of a run, lazily, by name."""
    return Pipeline(claims, logs, payouts, as_of=as_of, corrected=corrected,
                    **seq_options).datasets()


def restrict_to_claims(claims: DataFrame, logs: DataFrame, payouts: DataFrame,
                       claim_ids: Iterable[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep the chosen claims, their transitions and the payouts of their references.

    Ids are matched exactly. The id list becomes an ``isin`` filter that
    Spark pushes into the scans; payouts are kept by a semi join to the
    references of the kept claim rows, so no reference list is formed on the
    driver.
    """
    ids = [str(i) for i in claim_ids]
    chosen = F.col("ClaimId").isin(ids) if ids else F.lit(False)
    kept_claims = claims.filter(chosen)
    kept_logs = logs.filter(chosen)
    refs = kept_claims.select(F.col("ClaimReference").alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    kept_payouts = payouts.join(refs, payouts["ClaimReference"] == refs["_ref"], "left_semi")
    return kept_claims, kept_logs, kept_payouts


def trace_claims(claims: DataFrame, logs: DataFrame, payouts: DataFrame,
                 claim_ids: Iterable[str], *, as_of=None) -> dict[str, DataFrame]:
    """The nine non-KPI datasets computed from the chosen claims' rows only."""
    c, lg, p = restrict_to_claims(claims, logs, payouts, claim_ids)
    return Pipeline(c, lg, p, as_of=as_of).datasets(include_kpis=False)
