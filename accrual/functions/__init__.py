"""Column expressions: month arithmetic, proration and cent rounding."""

from accrual.functions.dates import (
    month_of, months_between_inclusive, overlap_days, period_days, usable_period,
    whole_months_between,
)
from accrual.functions.money import daily_rate, exact_sum, prorate, ratio, round_cents, zero_if_null

__all__ = [
    "daily_rate", "exact_sum", "month_of", "months_between_inclusive", "overlap_days",
    "period_days", "prorate", "ratio", "round_cents", "usable_period", "whole_months_between",
    "zero_if_null",
]
