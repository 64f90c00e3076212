"""How uncertain outstanding reserves are: a Poisson bootstrap over the payouts.

A resample counts each payout a random number of times, on average once. Resamples don't
depend on each other, so all are drawn in one pass and projected side by side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.measures import money_sum
from claimlens.operators import finance

QUANTILES = {"reserve_p05": 0.05, "reserve_p50": 0.5, "reserve_p95": 0.95}


def resampled_losses(losses: DataFrame, samples: int, seed: int) -> DataFrame:
    """Amounts ``usd`` for each ``sample``, loss quarter ``q`` and age ``a``, with every payout reweighted.

    Payouts of one quarter, age and amount are drawn together: their counts add up to a
    Poisson number too. What is drawn depends on them and ``seed`` alone, so a rerun agrees.
    """
    alike = losses.groupBy("q", "a", "usd").agg(F.count("*").alias("n"))
    counted = alike.select("q", "a", (F.col("usd") * 1_000_000).cast("long").alias("micros"), "n", F.xxhash64(F.lit(seed), "q", "a", "usd").alias("key"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q, a, micros, n, key = (column.to_numpy() for column in batch.columns)
            cells, cell = np.unique(np.stack([q, a]), axis=1, return_inverse=True)
            totals = np.zeros((cells.shape[1], samples), np.int64)
            for i, own in enumerate(cell.ravel().tolist()):
                totals[own] += micros[i] * np.random.Generator(np.random.Philox(key=int(key[i]) % (1 << 64))).poisson(n[i], samples)
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(samples, dtype=np.int32), len(totals))), pa.array(np.repeat(cells[0], samples)),
                                              pa.array(np.repeat(cells[1], samples)), pa.array(totals.ravel())], ["sample", "q", "a", "micros"])

    drawn = counted.mapInArrow(draw, "sample int, q int, a int, micros long")
    return drawn.groupBy("sample", "q", "a").agg((F.sum(F.col("micros").cast("decimal(28,0)")) / 1_000_000).alias("usd"))


def reserve_range(claims: DataFrame, payouts: DataFrame, *, as_of: dt.date, samples: int = 1000, seed: int = 1) -> DataFrame:
    """The reserve of each loss quarter, and of all together (null), with quantiles of the resampled reserves."""
    losses = finance.paid_losses(claims, payouts, as_of=as_of)
    triangle = finance.cumulated(losses.groupBy("q", "a").agg(F.sum("usd").alias("usd")), as_of=as_of)
    exact = finance.chain_ladder(triangle, finance.development_factors(triangle)).select("loss_quarter", "reserve_usd")
    exact = exact.unionByName(exact.agg(F.lit(None).cast("date").alias("loss_quarter"), money_sum("reserve_usd", 2).alias("reserve_usd")).filter("reserve_usd is not null"))

    drawn = finance.cumulated(resampled_losses(losses, samples, seed), "sample", as_of=as_of)
    reserves = finance.projected(drawn, finance.development_factors(drawn, "sample"), "sample").select(
        "sample", finance.first_day("q").alias("loss_quarter"), (F.col("ultimate") - F.col("paid")).alias("reserve"))
    # summed as decimals, so that the order of rows makes no difference
    whole = reserves.groupBy("sample").agg(F.lit(None).cast("date").alias("loss_quarter"), money_sum("reserve").alias("reserve"))
    spread = reserves.unionByName(whole).groupBy("loss_quarter").agg(*(F.percentile("reserve", q).alias(name) for name, q in QUANTILES.items()))
    return exact.join(spread.withColumnRenamed("loss_quarter", "of"), F.col("loss_quarter").eqNullSafe(F.col("of"))).select(
        "loss_quarter", "reserve_usd", *QUANTILES)
