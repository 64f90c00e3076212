"""Exact running totals over a whole table without sorting it in one task.

A running total needs every earlier row. Sorting a group in one task would not
survive a group that holds a third of the table, so the order key is first cut
into ranges. One small sum per range gives the total before each range; the
rows of a range are then summed in order among themselves. Both windows see
bounded slices, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: Sequence[str], ranges: str, order: Sequence[str],
                  value: str, out: str, *, ties: bool = True) -> DataFrame:
    """Add ``out``: the total of ``value`` in the row's group up to and including the row.

    ``ranges`` names a column that never decreases along ``order`` and cuts a
    group into slices that one task can sort. Neither it nor the ``group``
    columns may be null. With ``ties``, rows of equal order share one total;
    without, each row gets its own (their order among themselves is arbitrary).
    """
    keys = [*group, ranges]
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_slice"))
    earlier = Window.partitionBy(*group).orderBy(ranges).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order)
    frame = within.rangeBetween if ties else within.rowsBetween
    total = F.col("_before") + F.sum(value).over(frame(Window.unboundedPreceding, Window.currentRow))
    return rows.join(starts, keys).withColumn(out, total).drop("_before")
