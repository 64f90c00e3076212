"""What speeds up or delays settlement: a Cox proportional-hazards model of all claims.

The model needs, for each number of days, sums over all claims that were still open then.
Claims that lasted equally long and share all factors count as one row, and tasks add up
the rows; only sums for each day and factor reach the driver, which takes Newton steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.facts import claim_facts
from claimlens.operators.outcomes import claim_lives
from claimlens.session import work_dir


def claim_factors(claims: DataFrame) -> DataFrame:
    """The distinct factors of each claim: its verticals and types, and whether loss and report fall into the cover."""
    plain = lambda c: F.regexp_replace(F.lower(c), r"(?U)^\s+|\s+$", "")
    factors = F.explode(F.array(
        F.concat(F.lit("vertical: "), plain("insurance_vertical")), F.concat(F.lit("type: "), plain("claim_type_category")),
        F.when(_true("loss_date_within_policy"), "loss in cover"), F.when(_true("report_date_within_policy"), "report in cover"), F.lit("")))
    rows = claim_facts(claims).filter(F.col("claim_id").isNotNull()).select("claim_id", factors.alias("factor")).filter("factor is not null")
    return rows.groupBy("claim_id").agg(F.array_remove(F.array_sort(F.collect_set("factor")), "").alias("factors"))


def _true(flag: str) -> Column:
    return F.coalesce(F.col(flag).cast("int") == 1, F.lit(False))


def _added_up(rows: DataFrame, vectors, size: int, width: int) -> np.ndarray:
    """The sum over all rows of what ``vectors`` makes of a batch: ``size`` vectors of ``width`` numbers."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(vectors, batches), np.zeros((size, width)))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["i", "sums"])

    found, out = rows.mapInArrow(part, "i long, sums array<double>").toArrow(), np.zeros((size, width))
    np.add.at(out, found["i"].to_numpy(), np.array(found["sums"].to_pylist()).reshape(-1, width))
    return out


class _Risks:
    """Sums over all claims of their risk under given coefficients, from rows of (``days``, ``places`` of factors, ``claims``)."""

    def __init__(self, rows: DataFrame, factors: int, days: np.ndarray):
        self.rows, self.factors, self.days = rows.select("days", "places", "claims"), factors, days

    def _parts(self, beta: np.ndarray):
        """A function from a batch to each row's day, factors as 0 or 1, and risk."""
        days = self.days

        def parts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            places, x = batch.column(1), np.zeros((len(batch), len(beta)))
            x[np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy()), places.flatten().to_numpy()] = 1
            return np.searchsorted(days, batch.column(0).to_numpy()), x, batch.column(2).to_numpy() * np.exp(x @ beta)
        return parts

    def at_risk(self, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each day, the total risk of claims that last as long or longer, and the part of each factor."""
        parts, size, width = self._parts(beta), len(self.days), 1 + self.factors

        def by_day(batch: pa.RecordBatch) -> np.ndarray:
            (day, x, risk), out = parts(batch), np.zeros((size, width))
            np.add.at(out, day, np.column_stack([risk, x * risk[:, None]]))
            return out
        later = np.cumsum(_added_up(self.rows, by_day, size, width)[::-1], axis=0)[::-1]
        return later[:, 0], later[:, 1:]

    def products(self, beta: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """For each two factors, the risk of claims with both, weighted by their days."""
        parts = self._parts(beta)

        def by_factors(batch: pa.RecordBatch) -> np.ndarray:
            day, x, risk = parts(batch)
            return x.T @ (x * (risk * weight[day])[:, None])
        return _added_up(self.rows, by_factors, self.factors, self.factors)


def fit_hazards(rows: DataFrame, days: np.ndarray, settled: np.ndarray, with_factor: np.ndarray) -> np.ndarray:
    """Coefficients that maximise the partial likelihood (ties as Breslow) less half the sum of their squares.

    ``settled`` counts settlements on each of ``days``, and ``with_factor`` those of each factor.
    """
    risks, beta = _Risks(rows, len(with_factor), days), np.zeros(len(with_factor))

    def state(beta: np.ndarray):
        total, by_factor = risks.at_risk(beta)
        return with_factor @ beta - settled @ np.log(total) - beta @ beta / 2, total, by_factor / total[:, None]

    value, total, mean = state(beta)
    while True:
        gradient = with_factor - settled @ mean - beta
        curvature = risks.products(beta, np.cumsum(settled / total)) - (mean * settled[:, None]).T @ mean + np.eye(len(beta))
        step = np.linalg.solve(curvature, gradient)
        while (new := state(beta + step))[0] < value and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            return beta
        value, total, mean = new


def settlement_speed_factors(claims: DataFrame, logs: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Claims and settlements with each factor, and how many times faster (above 1) or slower it makes settlement.

    Open claims, and those that ended otherwise, count as unsettled for as long as they lasted.
    """
    spark = claims.sparkSession
    lives = claim_lives(logs, as_of=as_of).join(claim_factors(claims).withColumnRenamed("claim_id", "ClaimId"), "ClaimId")
    path = f"{work_dir(spark, 'hazards')}/alike"
    lives.groupBy("days", "factors").agg(F.count("*").alias("claims"), F.count_if("settled").alias("settled")).write.parquet(path)
    alike = spark.read.parquet(path)
    by_factor = alike.select(F.explode("factors").alias("factor"), "claims", "settled").groupBy("factor").agg(
        F.sum("claims").alias("claims"), F.sum("settled").alias("settled")).orderBy("factor").collect()
    by_day = alike.groupBy("days").agg(F.sum("settled").alias("settled")).orderBy("days").collect()
    schema = "factor string, claims long, settled long, hazard_ratio double"
    if not by_factor:
        return spark.createDataFrame([], schema)
    names = F.array(*(F.lit(r["factor"]) for r in by_factor))
    rows = alike.withColumn("places", F.transform("factors", lambda f: F.array_position(names, f).cast("int") - 1))
    beta = fit_hazards(rows, np.array([r["days"] for r in by_day]), np.array([r["settled"] for r in by_day], float), np.array([r["settled"] for r in by_factor], float))
    return spark.createDataFrame([(r["factor"], r["claims"], r["settled"], float(np.exp(b))) for r, b in zip(by_factor, beta)], schema)
