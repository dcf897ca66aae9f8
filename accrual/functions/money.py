"""Exact money arithmetic on Spark decimals.

Amounts are ``DECIMAL(18,2)``. A prorated share multiplies before it divides,
so ``amount * days`` is exact and the single division rounds half away from
zero at 11 decimals (Spark's decimal division rounds ``HALF_UP``). Sums of
slices are exact decimal sums; a total is rounded once, half away from zero, to
cents with ``round`` (never ``bround``, which rounds ties to even).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accrual.sources.schemas import SLICE_MONEY, TOTAL_MONEY

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prorate(amount: ColumnOrName, days: ColumnOrName, total_days: ColumnOrName) -> Column:
    """``amount * days / total_days`` as ``DECIMAL(38,11)``, NULL for a NULL amount."""
    share = (_col(amount).cast("decimal(18,2)") * _col(days).cast("int")) / _col(total_days).cast("int")
    return share.cast(SLICE_MONEY)


def daily_rate(amount: ColumnOrName, total_days: ColumnOrName) -> Column:
    """An amount spread evenly over ``total_days`` days, to 13 decimals."""
    return (_col(amount).cast("decimal(18,2)") / _col(total_days).cast("int")).cast("decimal(38,13)")


def round_cents(value: ColumnOrName) -> Column:
    """Round half away from zero to cents, typed ``DECIMAL(38,2)``."""
    return F.round(_col(value), 2).cast(TOTAL_MONEY)


def exact_sum(value: ColumnOrName) -> Column:
    """Exact decimal sum widened to 38 digits; NULL when every input is NULL."""
    return F.sum(_col(value))


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(_col(value), F.lit(0).cast(TOTAL_MONEY))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    d = _col(denominator).cast("double")
    return F.when(d != 0, _col(numerator).cast("double") / d)
