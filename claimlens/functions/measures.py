"""Scalar and aggregate building blocks shared by the operators.

All are thin compositions of Spark built-ins, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def days(start, end) -> Column:
    """Calendar days from ``start`` to ``end`` (UTC dates), NULL if either is NULL."""
    return F.datediff(_c(end), _c(start))


def abs_days(a, b) -> Column:
    """Absolute calendar days between two instants."""
    return F.abs(F.datediff(_c(a), _c(b)))


def as_of_date(as_of) -> Column:
    """A literal date for an ``as_of`` given as a date, datetime or ISO text; today if None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.lit(as_of).cast("date")


def safe_corr(x, y) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL when fewer than two rows qualify or either side is constant; the
    plain ``corr`` raises on a zero variance under ANSI mode.
    """
    x, y = _c(x), _c(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def rate_pct(flag_col) -> Column:
    """100 times the mean of a 0/1 flag."""
    return F.lit(100.0) * F.avg(_c(flag_col))


def percentile_disc(name: str, q: float) -> Column:
    """Exact discrete percentile: the value at position ceil(q*n) of the n sorted values.

    Spark keeps one count per distinct value and merges partial results, so
    the memory is bounded by the distinct values of a group, not its rows.
    """
    return F.expr(f"percentile_disc({float(q)!r}) WITHIN GROUP (ORDER BY `{name}`)")


def lower_median(name: str) -> Column:
    """The value at position ceil(n/2) of the n sorted non-NULL values."""
    return percentile_disc(name, 0.5)


def epoch_day(col) -> Column:
    """Days since 1970-01-01 of an instant's UTC date."""
    return F.unix_date(F.to_date(_c(col)))


# Money is summed as a decimal with this scale, so sums are exact and do not
# depend on the order in which partitions are merged.
MONEY = "decimal(38,6)"


def money(col) -> Column:
    """An amount as an exact decimal."""
    return _c(col).cast(MONEY)


def money_sum(col, places: int | None = None) -> Column:
    """Exact sum of amounts as a double, optionally rounded half-up to ``places``."""
    total = F.sum(money(col))
    if places is not None:
        total = F.round(total, places)
    return total.cast("double")
