"""Reproducible stratified sampling without sorting a whole stratum.

Each unit gets a pseudo-random 64-bit key from a seeded hash of its id, so
the same seed and input give the same sample on any cluster layout. From a
stratum of n units the ceil(fraction * n) units with the smallest keys are
chosen: a uniform sample without replacement. The k-th smallest key of a
stratum is found in two passes instead of a sort of the stratum: a histogram
of keys over fixed buckets (one small row per stratum and bucket) locates the
bucket holding the cut, and only that bucket's units are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of key buckets per stratum for locating the cut.
KEY_BUCKETS = 4096


def stratified_sample(units: DataFrame, unit: str, stratum: str, *, fraction: float = 0.01,
                      seed: int = 0) -> DataFrame:
    """Exactly ceil(fraction * n) distinct units per stratum, chosen uniformly at random."""
    # Key in [0, 2^63): the hash with its sign bit dropped; ties broken by the unit id.
    keyed = units.select(unit, stratum).withColumn(
        "_key", F.xxhash64(F.lit(int(seed)), F.col(unit)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)))
    keyed = keyed.withColumn("_bucket", F.floor(F.col("_key") / F.lit(float(2 ** 63) / KEY_BUCKETS))
                             .cast("long"))
    sizes = keyed.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    per_stratum = Window.partitionBy(stratum)
    cum = Window.partitionBy(stratum).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    sizes = sizes.select(
        stratum, "_bucket", "_n",
        F.ceil(F.sum("_n").over(per_stratum) * F.lit(float(fraction))).alias("_want"),
        (F.sum("_n").over(cum) - F.col("_n")).alias("_before"))
    # Buckets wholly inside the sample, and the one bucket where the cut falls.
    plan = sizes.filter(F.col("_before") < F.col("_want")).select(
        stratum, "_bucket", (F.col("_want") - F.col("_before")).alias("_room"), "_n")
    # Strata are joined as one-field structs so that a NULL stratum matches itself.
    plan = plan.withColumn("_s", F.struct(F.col(stratum))).drop(stratum)
    chosen = keyed.withColumn("_s", F.struct(F.col(stratum))).join(plan, ["_s", "_bucket"], "inner")
    in_bucket = Window.partitionBy(stratum, "_bucket").orderBy("_key", unit)
    ranked = chosen.withColumn("_r", F.when(F.col("_room") >= F.col("_n"), F.lit(1))
                               .otherwise(F.row_number().over(in_bucket)))
    return ranked.filter(F.col("_r") <= F.col("_room")).select(unit, stratum)


def claim_audit_sample(claims: DataFrame, *, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A stratified audit sample of distinct claims by vertical.

    A claim's stratum is the smallest non-NULL vertical of its rows.
    """
    units = (claims.filter(F.col("ClaimId").isNotNull()).groupBy("ClaimId")
             .agg(F.min("InsuranceVertical").alias("insurance_vertical")))
    return stratified_sample(units, "ClaimId", "insurance_vertical", fraction=fraction, seed=seed) \
        .select(F.col("ClaimId").alias("claim_id"), "insurance_vertical")
