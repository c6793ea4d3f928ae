"""Reusable DataFrame operators: aggregates, windows, orderings, projections and filters."""

from epitrend.operators.aggregates import (
    grand_total,
    latest_by_key,
    peak_by_key,
    peak_by_period,
    period_key,
    ratio_of_peaks,
    sum_to_level,
)
from epitrend.operators.windows import (
    change_since_previous,
    increments,
    previous_by_value,
    previous_value,
    with_previous,
)

__all__ = [
    "change_since_previous",
    "grand_total",
    "increments",
    "latest_by_key",
    "peak_by_key",
    "peak_by_period",
    "period_key",
    "previous_by_value",
    "previous_value",
    "ratio_of_peaks",
    "sum_to_level",
    "with_previous",
]
