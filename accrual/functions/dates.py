"""Column expressions for billing periods and calendar months.

A billing period is two ``DATE`` columns, inclusive at both ends. Month values
are always the first day of the month as a ``DATE`` (``trunc``, not
``date_trunc``, which would give a timestamp).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(day: ColumnOrName) -> Column:
    """First day of the calendar month holding ``day``."""
    return F.trunc(_col(day), "month")


def usable_period(start: ColumnOrName = "billing_start_date",
                  end: ColumnOrName = "billing_end_date") -> Column:
    """True when both dates are set and the period does not run backwards."""
    s, e = _col(start), _col(end)
    return s.isNotNull() & e.isNotNull() & (e >= s)


def period_days(start: ColumnOrName = "billing_start_date",
                end: ColumnOrName = "billing_end_date") -> Column:
    """Inclusive length in days: ``end - start + 1`` (NULL if a date is NULL)."""
    return (F.datediff(_col(end), _col(start)) + F.lit(1)).cast("int")


def months_between_inclusive(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Array of the first days of every month from ``start``'s to ``end``'s.

    Only meaningful for usable periods; callers guard with :func:`usable_period`
    because ``sequence`` rejects a descending range.
    """
    return F.sequence(month_of(start), month_of(end), F.expr("INTERVAL 1 MONTH"))


def overlap_days(start: ColumnOrName, end: ColumnOrName, month: ColumnOrName) -> Column:
    """Days of the period ``[start, end]`` that fall inside ``month`` (inclusive)."""
    m = _col(month)
    return (F.datediff(F.least(_col(end), F.last_day(m)), F.greatest(_col(start), m))
            + F.lit(1)).cast("int")


def whole_months_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole calendar months from month ``earlier`` to month ``later`` (both month starts)."""
    return F.months_between(_col(later), _col(earlier)).cast("int")


def add_months(month: ColumnOrName, n: int) -> Column:
    return F.add_months(_col(month), n)
