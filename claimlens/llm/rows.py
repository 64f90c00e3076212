"""Carry whole input rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` as one struct column ``row`` beside computed ``columns``, so that names cannot clash."""
    fields = [F.col(_quoted(c)).alias(c) for c in rows.columns]
    return rows.select(F.struct(*fields).alias("row"), *(c.alias(n) for n, c in columns.items()))


def unpacked(rows: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The packed rows' ``columns`` again, followed by ``added``; an added column replaces its namesake."""
    taken = {name.lower() for name in added}
    kept = [F.col("row").getField(c).alias(c) for c in columns if c.lower() not in taken]
    return rows.select(*kept, *(c.alias(n) for n, c in added.items()))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def bounded_sample(rows: DataFrame, size: int, *identity: str) -> DataFrame:
    """About ``size`` rows, at most twice as many, picked by a hash of the ``identity`` columns.

    Reruns pick the same rows, except where more than twice ``size`` rows share one identity.
    """
    share = min(1.0, size / max(rows.count(), 1))
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), *identity), F.lit(1 << 30)) <= int(share * (1 << 30))).limit(2 * size)
